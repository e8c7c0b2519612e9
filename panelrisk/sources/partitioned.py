"""Crash-safe upserts into a plain partitioned Parquet table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelrisk.functions.dates import MAX_MONTHS
from panelrisk.runtime import collect_bounded
from panelrisk.sources import files

MAX_PARTITIONS = MAX_MONTHS


class PartitionedTable:
    """A single-writer Parquet table partitioned by one non-null column.

    Overwriting a partition deletes it before its replacement is in place, so a crash in between
    would lose rows. New partitions are therefore fully staged in `PATH.staged` first, and that
    state is recorded in `PATH.json`. If publishing is interrupted, readers load those partitions
    from staging and the next writer completes the copy.

    `in_place` skips the rebalance before writing. This avoids a shuffle, but only suits input
    already clustered by partition, since each task writes a file to every partition it has rows for.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_col: str, in_place: bool = False
    ):
        self.spark = spark
        self.path = path
        self.partition = partition_col
        self.in_place = in_place
        self._state = files.read_json(spark, f"{path}.json") or {"status": "absent"}

    @property
    def exists(self) -> bool:
        """Whether the table has been fully written."""
        return self._state["status"] in ("ready", "staged", "staged whole")

    def read(self) -> DataFrame:
        """Read the table, including staged partitions, without modifying any files."""
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self.path}")
        if self._state["status"] == "ready":
            return self._load(self.path)
        staged = self._load(f"{self.path}.staged")
        if self._state["status"] == "staged whole":
            return staged
        return (
            self._load(self.path)
            .filter(~self._in_partitions_of(staged))
            .unionByName(staged)
        )

    def touched_by(self, changes: DataFrame) -> DataFrame:
        """Publish staged data, then read the partitions affected by `changes`. Writer only."""
        self._publish()
        return self.read().filter(self._in_partitions_of(changes))

    def create(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Create or overwrite the table. Never overwrites files the table does not manage.

        `transform` is applied after any rebalancing, within the write tasks.
        """
        if self._state["status"] == "absent" and files.exists(self.spark, self.path):
            raise FileExistsError(self.path)
        df = transform(self._balanced(df))
        self._record(df.schema, "creating")
        self._write(df, self.path, "overwrite")
        self._record(df.schema, "ready")

    def append(self, df: DataFrame) -> None:
        """Append rows without rewriting existing files."""
        if not self.exists:
            self.create(df)
            return
        self._publish()
        self._write(self._balanced(df), self.path, "append")

    def replace_partitions(
        self, df: DataFrame, partitions_to_clear: Sequence = ()
    ) -> None:
        """Overwrite the partitions present in `df`, which may derive from `touched_by`.

        Any of `partitions_to_clear` with no rows in `df` are emptied. Dynamic partition overwrite
        only replaces partitions that receive rows, so this requires a full table rewrite.
        """
        if not self.exists:
            self.create(df)
            return
        self._publish()
        staging_path = f"{self.path}.staged"
        status = "staged"
        self._write(self._balanced(df), staging_path, "overwrite")
        if partitions_to_clear:
            remaining_df = self.read().filter(
                ~self._in_partitions_of(self._load(staging_path))
            )
            should_clear = F.col(self.partition).isin(*partitions_to_clear)
            if not remaining_df.filter(should_clear).isEmpty():
                self._write(remaining_df.filter(~should_clear), staging_path, "append")
                status = "staged whole"
        self._record(self._schema, status)
        self._publish()

    def upsert(self, changes: DataFrame, keys: list[str]) -> None:
        """Upsert `changes`, matching on `keys`. `changes` must have one row per key."""
        if self.exists:
            unchanged_df = self.touched_by(changes).join(
                changes.select(keys), keys, "left_anti"
            )
            changes = unchanged_df.unionByName(changes)
        self.replace_partitions(changes)

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._state["schema"])

    def _load(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self._schema)
            .parquet(path)
            .select(self._schema.names)
        )

    def _in_partitions_of(self, df: DataFrame) -> Column:
        partitions_df = df.select(self.partition).distinct()
        values = collect_bounded(
            partitions_df, MAX_PARTITIONS, "the list of partitions"
        )
        return F.col(self.partition).isin([value for (value,) in values])

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Unless `in_place`, rebalance to avoid small files and split large partitions across tasks."""
        return df if self.in_place else df.hint("rebalance", self.partition)

    def _write(
        self, df: DataFrame, path: str, mode: str, overwrite_mode: str = "static"
    ) -> None:
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(path, mode=mode, partitionBy=self.partition, compression="zstd")

    def _publish(self) -> None:
        """Copy any staged partitions into the table."""
        if overwrite_mode := {"staged": "dynamic", "staged whole": "static"}.get(
            self._state["status"]
        ):
            self._write(
                self._load(f"{self.path}.staged"),
                self.path,
                "overwrite",
                overwrite_mode,
            )
            self._record(self._schema, "ready")

    def _record(self, schema: StructType, status: str) -> None:
        self._state = {"status": status, "schema": schema.jsonValue()}
        files.write_json(self.spark, f"{self.path}.json", self._state)
