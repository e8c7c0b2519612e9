"""An LSM-style index of all line hashes seen so far, stored as levels of sorted runs.

A run is a Parquet table, bucketed and sorted by hash. All runs share the same bucketing, so a batch
is shuffled once and sort-merge joined to each run without shuffling the run. A batch's new hashes
form a level-0 run, and `fan_in` runs on one level are compacted into one run on the next. Both the
number of runs read per batch and the number of rewrites per hash are therefore logarithmic.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.runtime import get_shuffle_partitions
from panelrisk.sources import files


class LineIndex:
    """A persistent line hash index, created or reopened in `folder`. Supports a single writer.

    A run is committed once `manifest.json` lists it, so an interrupted job leaves the index
    unchanged. Files are never deleted; only the manifest's `levels` are needed for further batches.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 3):
        if fan_in < 2:
            raise ValueError("a compaction merges at least two runs")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fan_in = fan_in
        manifest = files.read_json(spark, f"{self.folder}/manifest.json") or {}
        self.n_buckets: int = manifest.get("n_buckets", get_shuffle_partitions(spark))
        self.levels: list[list[str]] = manifest.get("levels", [[]])
        self.batches: dict[str, str] = manifest.get("batches", {})

    def admit(self, batch_name: str, lines: DataFrame) -> DataFrame:
        """Insert the `line_hash` values of `lines`; return the new ones with their minimum `doc_id`.

        Idempotent: reusing a `batch_name` leaves the index unchanged and returns the first result.
        """
        if batch_name not in self.batches:
            self._compact()
            new_hashes = lines.groupBy("line_hash").agg(F.min("doc_id").alias("doc_id"))
            with ExitStack() as stack:
                for run in (run for level in reversed(self.levels) for run in level):
                    existing = stack.enter_context(self._bucketed(run))
                    new_hashes = new_hashes.join(
                        existing.hint("merge"), "line_hash", "left_anti"
                    )
                self.batches[batch_name] = self._write_run(new_hashes)
            self.levels[0].append(self.batches[batch_name])
            self._save()
        reader = self.spark.read.schema(lines.select("line_hash", "doc_id").schema)
        return reader.parquet(self._path(self.batches[batch_name]))

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fan_in:
                hashes = self.spark.read.schema("line_hash binary").parquet(
                    *map(self._path, runs)
                )
                merged_run = self._write_run(hashes)
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(merged_run)
                runs.clear()
                self._save()

    def _write_run(self, df: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        writer = df.repartition(self.n_buckets, "line_hash").write
        writer = writer.bucketBy(self.n_buckets, "line_hash").sortBy("line_hash")
        with self._table_name() as name:
            writer.saveAsTable(name, "parquet", path=self._path(run))
        return run

    @contextmanager
    def _bucketed(self, run: str) -> Iterator[DataFrame]:
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} (line_hash binary) USING parquet CLUSTERED BY (line_hash)"
                f" SORTED BY (line_hash) INTO {self.n_buckets} BUCKETS LOCATION {{path}}",
                path=self._path(run),
            )
            yield self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. The drop keeps the files."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _path(self, run: str) -> str:
        return f"{self.folder}/{run}"

    def _save(self) -> None:
        manifest = {
            "n_buckets": self.n_buckets,
            "levels": self.levels,
            "batches": self.batches,
        }
        files.write_json(self.spark, f"{self.folder}/manifest.json", manifest)
