"""Run one query or job on the tables of an input folder."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from types import ModuleType

from panelrisk import plans
from panelrisk.plans.catalog import catalog
from panelrisk.runtime import build_session
from panelrisk.sources.outputs import OutputFolder

MAX_DISPLAY_ROWS = 24


def build_parser(package: ModuleType = plans) -> argparse.ArgumentParser:
    """Build one subcommand per query or job, with its simple keyword-only parameters as options."""
    parser = argparse.ArgumentParser(prog="panelrisk", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in catalog(package).items():
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=docstring)
        command.set_defaults(function=function)
        command.add_argument(
            "--input", required=True, help="the folder that holds the tables"
        )
        command.add_argument("--output", required=True, help="the folder to write to")
        command.add_argument(
            "--csv", action="store_true", help="also write the result as CSV"
        )
        for parameter in inspect.signature(function).parameters.values():
            arg_type = {int: int, str | None: str}.get(parameter.annotation)
            if arg_type and parameter.kind is parameter.KEYWORD_ONLY:
                option = "--" + parameter.name.replace("_", "-")
                command.add_argument(option, type=arg_type, default=parameter.default)
    return parser


def main(argv: Sequence[str] | None = None, package: ModuleType = plans) -> None:
    """Run the selected query or job, write its result to `results/NAME` and show the first rows."""
    options = vars(build_parser(package).parse_args(argv))
    function, input_dir, as_csv = (
        options.pop(name) for name in ("function", "input", "csv")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"panelrisk {function.__name__}")
    output = OutputFolder(spark, options.pop("output"))
    if "output_dir" in inspect.signature(function).parameters:
        options["output_dir"] = output.path
    result = output.write_result(
        function.__name__, function(spark, input_dir, **options)
    )
    if as_csv:
        output.write_report(function.__name__, result)
    result.show(MAX_DISPLAY_ROWS, truncate=40)
