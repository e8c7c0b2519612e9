"""Discovery of queries and jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from panelrisk import plans


def catalog(package: ModuleType = plans) -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions under `package` whose first parameters are `(spark, input_dir)`."""
    entry_points = {}
    for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
        for name, function in vars(importlib.import_module(module.name)).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.name
                and not name.startswith("_")
                and list(inspect.signature(function).parameters)[:2]
                == ["spark", "input_dir"]
            ):
                entry_points[name] = function
    return entry_points
