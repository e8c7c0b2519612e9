"""Helpers for Spark session setup, shared scratch storage and concurrent actions."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrisk.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 12
HASH_TABLE_BYTES = 64 * 2**20  # maximum build-side size per task in a hash join

# Performance tuning only. None of these settings affects results.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": str(HASH_TABLE_BYTES),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
_checkpoint_lock = threading.Lock()


def build_session(app_name: str = "panelrisk") -> SparkSession:
    """Get or create the CLI's Spark session. Master and resources are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_join_strategy(spark: SparkSession, n_bytes: int) -> str:
    """Return the cheapest safe join hint for a join side of `n_bytes`, assuming no key skew."""
    if n_bytes <= spark._jconf.autoBroadcastJoinThreshold():
        return "broadcast"
    return (
        "shuffle_hash"
        if n_bytes <= HASH_TABLE_BYTES * get_shuffle_partitions(spark)
        else "merge"
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, which all executors must be able to reach.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder on shared storage"
                )
            sc.setCheckpointDir(configured_dir or _local_temp_dir())
        return configured_dir or sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    files.create_temp_dir(spark, scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


class RollingTable:
    """A repeatedly checkpointed DataFrame that retains only its latest checkpoint.

    Spark would keep every checkpoint until garbage collection, or indefinitely. Only checkpoints
    written by `store` are deleted, the last one on exit from the `with` block.
    """

    def __init__(self, rows: DataFrame):
        self.rows, self._own_folder = rows, None

    def __enter__(self) -> "RollingTable":
        return self

    def __exit__(self, *_) -> None:
        self._remove_own_folder()

    def store(self, rows: DataFrame) -> None:
        """Checkpoint `rows`, which may derive from `self.rows`, then delete the old checkpoint."""
        result_df = materialize(rows)
        self._remove_own_folder()
        self.rows = result_df
        self._own_folder = (
            result_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )

    def _remove_own_folder(self) -> None:
        if self._own_folder:
            spark = self.rows.sparkSession
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self._own_folder)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
            self._own_folder = None


def release_shuffles(rows: DataFrame) -> None:
    """Clean up the shuffle files for `rows` without waiting for garbage collection.

    Pass the same DataFrame instance that was stored or collected, once it has no more readers.
    """
    rows.rdd.cleanShuffleDependencies(blocking=True)


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and free its shuffle files. Use when they are far larger than the result."""
    result_df = materialize(rows)
    release_shuffles(rows)
    return result_df


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, if it has few splits."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table to the driver, raising ValueError if it exceeds `limit` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"{description} has more than {limit:,} rows")
    return collected


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(*actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Model fits and small reports are chains of short jobs that leave most of a cluster idle.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        inherit_properties = inheritable_thread_target(SparkSession.active())
        futures = [pool.submit(inherit_properties(action)) for action in actions]
        return [future.result() for future in futures]


def map_concurrently(action: Callable[[Any], Any], items: Iterable) -> list:
    """Apply `action` to each item using `run_concurrently`."""
    return run_concurrently(*(lambda item=item: action(item) for item in items))


def once(action: Callable[[], Any]) -> Callable[[], Any]:
    """Memoize `action` across threads: the first caller runs it and the rest wait for its result."""
    cached_action = cache(action)
    lock = threading.Lock()

    def wrapper():
        with lock:
            return cached_action()

    return wrapper


def _local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="panelrisk-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
