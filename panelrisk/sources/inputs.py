"""Read input tables, each a file or directory named `NAME.parquet` or `NAME.csv` (with headers).

Tapes and documents may instead be raw files in `tapes/` and `documents/`. In a data pack, the panel
is split into a train file and an unlabelled test file, and audit findings are stored separately.
"""

from collections.abc import Container, Iterator
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators.ranking import with_row_number
from panelrisk.settings import Settings
from panelrisk.sources import files
from panelrisk.sources.documents import read_document_files
from panelrisk.sources.schemas import (
    LABEL_SCHEMA,
    PANEL_SCHEMA,
    TABLE_SCHEMAS,
    Schema,
    to_ddl,
)
from panelrisk.sources.tapes import read_tape_files

TRAIN_FILE = "loan_months_train"
TEST_FILE = "loan_months_test"
GROUND_TRUTH = "ground_truth/audit_findings"

_TABLE_SOURCE_FILES = {
    "loan_months": [TRAIN_FILE, TEST_FILE],
    "audit_findings": [GROUND_TRUTH],
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {"header": "true", "nullValue": "NA", "escape": '"', "mode": "FAILFAST"},
}
_RAW_FILE_READERS = {
    "tape_lines": ("tapes", read_tape_files),
    "pack_documents": ("documents", read_document_files),
}


class SchemaError(ValueError):
    """Raised when a table does not match its declared schema."""


def conform_to_schema(
    df: DataFrame, schema: Schema, source: str, *extra_exprs: str
) -> DataFrame:
    """Select and cast the `schema` columns in order, with NaN as null, then add `extra_exprs`."""
    actual_types = dict(df.dtypes)
    if missing := [name for name in schema if name not in actual_types]:
        raise SchemaError(f"{source} lacks the columns {missing}")

    def cast_column(name: str, dtype: str) -> str:
        expr = name if actual_types[name] == dtype else f"CAST({name} AS {dtype})"
        return (
            f"nanvl({expr}, NULL) AS {name}"
            if dtype == "double"
            else f"{expr} AS {name}"
        )

    return df.selectExpr(
        *(cast_column(name, dtype) for name, dtype in schema.items()), *extra_exprs
    )


def require_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Return `df` if its column names, order and types match `schema`, or raise SchemaError."""
    if df.dtypes != list(schema.items()):
        raise SchemaError(
            f"{source} must have the columns {list(schema.items())}, not {df.dtypes}"
        )
    return df


def read_with_record_ids(spark: SparkSession, *paths: str) -> DataFrame:
    """Build `loan_months` from panel CSV files that lack `record_id` and possibly labels.

    IDs follow arrival order: position in `paths`, then file name, then line. Write the result
    to storage to keep the IDs stable.
    """
    dfs = []
    for path_index, path in enumerate(paths):
        df = spark.read.load(path, "csv", **_READ_OPTIONS["csv"])
        null_labels = [
            f"NULL AS {name}" for name in LABEL_SCHEMA if name not in df.columns
        ]
        df = df.selectExpr(
            "*", *null_labels, files.FILE_NAME_EXPR, files.FILE_POSITION_EXPR
        )
        arrival_expr = f"struct({path_index} AS path_no, file_name, place) AS arrival"
        dfs.append(
            conform_to_schema(df, PANEL_SCHEMA | LABEL_SCHEMA, path, arrival_expr)
        )
    numbered_df = with_row_number(reduce(DataFrame.unionByName, dfs), ["arrival"])
    return numbered_df.selectExpr("position AS record_id", *PANEL_SCHEMA, *LABEL_SCHEMA)


class InputFolder:
    """Reads a loan book's input tables with their declared schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether table `name` exists as Parquet, CSV or raw files."""
        return any(self._layouts(name)) or self.delivered_files(name) is not None

    def delivered_files(self, name: str) -> str | None:
        """Return the raw file directory for table `name`, or None if there is none."""
        if name in _RAW_FILE_READERS:
            raw_dir = f"{self.path}/{_RAW_FILE_READERS[name][0]}"
            if files.exists(self.spark, raw_dir):
                return raw_dir
        return None

    def table(self, name: str, exclude: Container[str] = ()) -> DataFrame:
        """Read table `name` without the `exclude` columns. All other columns are required."""
        if raw_dir := self.delivered_files(name):
            return _RAW_FILE_READERS[name][1](self.spark, raw_dir)
        schema = {
            column: dtype
            for column, dtype in TABLE_SCHEMAS[name].items()
            if column not in exclude
        }
        fmt, parts = self._layout(name)

        def read_part(part: str) -> DataFrame:
            df = self._as_stored(part, fmt)
            if part == TEST_FILE:
                df = df.drop(*LABEL_SCHEMA).selectExpr(
                    "*", *(f"NULL AS {label}" for label in LABEL_SCHEMA)
                )
            return conform_to_schema(df, schema, part)

        return reduce(DataFrame.union, map(read_part, parts))

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read table `name` as a file stream. Its directory may initially be empty."""
        (fmt, parts), schema = self._layout(name), TABLE_SCHEMAS[name]
        if parts != [name]:
            raise ValueError(
                f"{name} is part of a data pack here, in which no files arrive"
            )
        # A streaming schema must list partition columns last, as a batch scan does.
        if self.version(name)[0]["n_files"]:
            batch_df = self._as_stored(name, fmt)
            conform_to_schema(batch_df, schema, name)
            schema = {
                column: schema.get(column, dtype) for column, dtype in batch_df.dtypes
            }
        elif fmt == "parquet":
            schema = dict(
                sorted(
                    schema.items(), key=lambda column: column[0] == "reporting_month"
                )
            )
        reader = self.spark.readStream.format(fmt).schema(to_ddl(schema))
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch,
            enforceSchema=False,
            **_READ_OPTIONS[fmt],
        )
        # Streaming a single file requires a glob; on a directory it would break partition discovery.
        path = f"{self.path}/{name}.{fmt}"
        if files.is_file(self.spark, path):
            path = f"{self.path}/{{{name}.{fmt}}}"
        return conform_to_schema(reader.load(path), TABLE_SCHEMAS[name], name)

    def settings(self) -> Settings:
        """The default settings, with the overrides in the folder's `settings.json`."""
        return Settings.from_dict(
            files.read_json(self.spark, f"{self.path}/settings.json") or {}
        )

    def version(self, name: str) -> list[dict]:
        """Return file metadata for table `name`, used to detect changes to its files."""
        fmt, parts = self._layout(name)
        return [
            files.get_path_metadata(self.spark, f"{self.path}/{part}.{fmt}")
            for part in parts
        ]

    def _layouts(self, name: str) -> Iterator[tuple[str, list[str]]]:
        """Yield (file format, part names) for each layout in which the table exists."""
        for parts, fmt in product(
            filter(None, [[name], _TABLE_SOURCE_FILES.get(name)]), _READ_OPTIONS
        ):
            if files.exists(self.spark, f"{self.path}/{parts[0]}.{fmt}"):
                yield fmt, parts

    def _layout(self, name: str) -> tuple[str, list[str]]:
        for layout in self._layouts(name):
            return layout
        raise FileNotFoundError(
            f"{self.path} holds neither {name}.parquet nor {name}.csv"
        )

    def _as_stored(self, part: str, fmt: str) -> DataFrame:
        path = f"{self.path}/{part}.{fmt}"
        options = _READ_OPTIONS[fmt]
        # Multiline CSV is not splittable, so enable it only for directories, which parallelize by file.
        if fmt == "csv" and not files.is_file(self.spark, path):
            options = options | {"multiLine": "true"}
        return self.spark.read.load(path, fmt, **options)
