"""Convert Python values to Spark SQL literals for use in generated expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape dollar signs to prevent Spark's ${variable} substitution.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def text(value: str) -> str:
    """Return `value` as an escaped SQL string literal."""
    return f"'{value.translate(_ESCAPES)}'"


def texts(values: Iterable[str]) -> str:
    """Return comma-separated string literals for `IN (...)` and `array(...)`."""
    return ", ".join(map(text, values))


def double(value: float) -> str:
    """Return a full-precision double literal. Without the `D` suffix it would parse as a decimal."""
    return f"({float(value)!r}D)"


def constant(value: dict | list, data_type: str) -> Column:
    """Return a nested value of type `data_type`, which the optimiser folds into a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
