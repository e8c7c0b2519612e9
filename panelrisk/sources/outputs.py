"""The output folder where jobs publish results and share intermediate data.

tables/NAME    Parquet tables for downstream jobs
results/NAME   Parquet results of jobs and queries
reports/NAME   human-readable CSV reports with headers
models/NAME    fitted models and their parameters
logs/NAME      append-only JSON Lines logs
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelrisk.runtime import (
    map_concurrently,
    create_scratch_dir,
    create_small_dataframe,
)
from panelrisk.sources import files
from panelrisk.sources.partitioned import PartitionedTable

_LOG_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers. Nulls become empty fields and empty strings become `""`."""
    df.write.csv(path, mode="overwrite", **_CSV_OPTIONS)


class OutputFolder:
    """A job's output location. Defaults to a scratch directory deleted on application exit."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else create_scratch_dir(spark)

    def table_path(self, name: str) -> str:
        """Return the path of table `name`."""
        return f"{self.path}/tables/{name}"

    def model_path(self, name: str) -> str:
        """Return the path of model `name`."""
        return f"{self.path}/models/{name}"

    def write_parameters(self, name: str, parameters: dict | Sequence) -> None:
        """Write `parameters` to `NAME.json` in the models directory."""
        files.write_json(self.spark, self.model_path(f"{name}.json"), parameters)

    def read_parameters(self, name: str) -> dict | list | None:
        """Return the parameters saved as `name`, or None if there are none."""
        return files.read_json(self.spark, self.model_path(f"{name}.json"))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table `name` and read it back."""
        df.write.parquet(self.table_path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.table_path(name))

    def read_table(self, name: str) -> DataFrame:
        """Read table `name`."""
        return self.spark.read.parquet(self.table_path(name))

    def partitioned_table(
        self, name: str, partition_col: str, in_place: bool = False
    ) -> PartitionedTable:
        """Open table `name` for appends and upserts. It does not have to exist yet."""
        return PartitionedTable(
            self.spark, self.table_path(name), partition_col, in_place
        )

    def record_source(self, name: str, source: dict) -> None:
        """Mark table `name` as complete for `source`. Overwriting the table removes the marker."""
        files.write_json(self.spark, f"{self.table_path(name)}/_source.json", source)

    @contextmanager
    def updating(self, name: str, source: dict) -> Iterator[None]:
        """Mark table `name` as incomplete during an in-place update, and complete on success."""
        if files.exists(self.spark, f"{self.table_path(name)}/_source.json"):
            self.record_source(name, {})
        yield
        self.record_source(name, source)

    def has_table(self, name: str, source: dict) -> bool:
        """Return whether table `name` is complete and was built from `source`."""
        return (
            files.read_json(self.spark, f"{self.table_path(name)}/_source.json")
            == source
        )

    def write_result(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the result of job or query `name` and read it back."""
        df.write.parquet(f"{self.path}/results/{name}", mode="overwrite")
        return self.read_result(name)

    def read_result(self, name: str) -> DataFrame:
        """Read the result of job or query `name`."""
        return self.spark.read.parquet(f"{self.path}/results/{name}")

    def write_report(self, name: str, df: DataFrame) -> None:
        """Overwrite report `name`."""
        write_csv(df, f"{self.path}/reports/{name}")

    def write_reports(self, **builders: Callable[[], DataFrame]) -> None:
        """Build and write several reports concurrently."""
        map_concurrently(
            lambda name: self.write_report(name, builders[name]()), builders
        )

    def read_report(self, name: str, schema: StructType | str) -> DataFrame:
        """Read report `name`, preserving the values exactly as written."""
        # With the default nullValue (the empty string), Spark would also read "" as null.
        return self.spark.read.csv(
            f"{self.path}/reports/{name}",
            schema,
            nullValue="\0",
            multiLine=True,
            **_CSV_OPTIONS,
        )

    def append_log(self, name: str, entries: DataFrame, batch_id: str | int) -> None:
        """Append a batch of entries to log `name`. The write is idempotent per `batch_id`."""
        path = f"{self.path}/logs/{name}/batch={batch_id}"
        entries.write.json(
            path, mode="overwrite", timestampFormat=_LOG_TIMESTAMP_FORMAT
        )

    def read_log(self, name: str, schema: str | None = None) -> DataFrame:
        """Read log `name` with its `batch` column, or with only the `schema` columns if given.

        With a schema, a missing log reads as empty. Entries appended later are not included.
        """
        path = f"{self.path}/logs/{name}"
        if schema is None:
            return self.spark.read.json(path)
        empty_df = create_small_dataframe(self.spark, [], schema)
        if not files.exists(self.spark, path):
            return empty_df
        return self.spark.read.json(path, schema).select(empty_df.columns)
