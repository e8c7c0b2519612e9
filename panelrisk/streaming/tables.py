"""A keyed merge-on-read table for streaming output, with update cost proportional to batch size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelrisk.sources import files

BATCH_COLUMN = "_batch"
MIN_PENDING_BATCHES, MAX_PENDING_BATCHES = 4, 256

# Maps a column's name and data type to the aggregate that merges a key's values across batches.
MergeFn = Callable[[str, str], Column]


def latest(name: str, _kind: str) -> Column:
    """Take the value from the latest batch containing the key (upsert semantics)."""
    return F.max_by(name, BATCH_COLUMN)


def total(name: str, kind: str) -> Column:
    """Sum a numeric column, or combine a boolean column with logical OR."""
    return F.bool_or(name) if kind == "boolean" else F.sum(name)


class StreamTable:
    """A snapshot plus subsequent batches, stored as Parquet directories and merged by key on read.

    A batch writes only its own rows. Once the pending batches hold as many rows as the snapshot,
    they are compacted into a new one. The `table.json` manifest lists the committed directories, so
    an interrupted write has no effect and a replayed batch is ignored. Directories that are no
    longer referenced are reused.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], merge: MergeFn):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.merge = merge
        initial_state = {"last_batch": -1, "snapshot": {}, "pending": {}}
        self._state = files.read_json(spark, f"{path}/table.json") or initial_state

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return batch_id <= self._state["last_batch"]

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return one row per key. If `among` is given, only its keys are merged and returned.

        Files are sorted by key, and filters on the keys are pushed down to the scan.
        """
        return self._merged(among).drop(BATCH_COLUMN)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a batch, which must have at most one row per key."""
        if self.has(batch_id):
            return
        dir_name = f"batch-{len(self._state['pending'])}"
        pending = self._state["pending"]
        tagged_df = batch_df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        pending = pending | self._write(
            tagged_df.sortWithinPartitions(self.keys), dir_name
        )
        self._record(
            last_batch=batch_id, pending=pending, schema=tagged_df.schema.jsonValue()
        )
        reached_snapshot_size = sum(pending.values()) >= sum(
            self._state["snapshot"].values()
        )
        if len(pending) >= (
            MIN_PENDING_BATCHES if reached_snapshot_size else MAX_PENDING_BATCHES
        ):
            dir_name = (
                "snapshot-b"
                if "snapshot-a" in self._state["snapshot"]
                else "snapshot-a"
            )
            self._record(
                snapshot=self._write(self._merged().sort(self.keys), dir_name),
                pending={},
            )

    def _merged(self, among: DataFrame | None = None) -> DataFrame:
        if not self.has(0):
            raise FileNotFoundError(f"no batch has reached {self.path} yet")
        schema = StructType.fromJson(self._state["schema"])
        committed_dirs = self._state["snapshot"] | self._state["pending"]
        paths = [f"{self.path}/{name}" for name in committed_dirs]
        df = self.spark.read.schema(schema).parquet(*paths)
        if among is not None:
            df = df.join(among.select(self.keys), self.keys, "left_semi")
        if len(paths) == 1:
            return df
        agg_exprs = [
            (F.max(name) if name == BATCH_COLUMN else self.merge(name, kind)).alias(
                name
            )
            for name, kind in df.dtypes
            if name not in self.keys
        ]
        return df.groupBy(self.keys).agg(*agg_exprs).select(schema.names)

    def _write(self, df: DataFrame, dir_name: str) -> dict[str, int]:
        path = f"{self.path}/{dir_name}"
        df.write.parquet(path, mode="overwrite")
        return {dir_name: self.spark.read.schema(df.schema).parquet(path).count()}

    def _record(self, **changes) -> None:
        self._state |= changes
        files.write_json(self.spark, f"{self.path}/table.json", self._state)
