"""Helpers for starting streaming queries and deduplicating streams without hot keys."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelrisk.runtime import SESSION_SETTINGS
from panelrisk.sources.outputs import OutputFolder

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: OutputFolder,
    name: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the streaming query `name`, checkpointed alongside its output tables.

    The query polls for new files at `trigger_interval`, such as "5 minutes". Without an interval it
    processes the available data and stops. State grows with the loan book, so it is stored in
    RocksDB rather than on the heap, unless the session configures its own state store provider.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    writer = writer.option("checkpointLocation", f"{output.path}/streams/{name}")
    conf = stream_df.sparkSession.conf
    if conf.get(_STATE_STORE_PROVIDER_KEY, None):
        return writer.start()
    conf.set(_STATE_STORE_PROVIDER_KEY, SESSION_SETTINGS[_STATE_STORE_PROVIDER_KEY])
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_STORE_PROVIDER_KEY)


def deduplicate_map_side(
    stream_df: DataFrame, keys: list[str], least: str | None = None
) -> DataFrame:
    """Keep the first row per key in each Arrow batch, in ascending order of column `least` if given.

    Spark does not combine streaming rows before shuffling them to the state store. This stateless
    step prevents a row that is sent millions of times from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(least) if least else batch
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield batch.take(first_indices["_place_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row received for each key, dropping duplicates however late they arrive."""
    return deduplicate_map_side(stream_df, keys).dropDuplicates(keys)
