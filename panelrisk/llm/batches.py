"""Apply kernels to texts and sorted groups in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrisk.llm.joins import unique_column_name
from panelrisk.llm.text import whole_text

SLICE_BYTES = 2**19
_ROWS_PER_BATCH = 2048


def slice_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about `n_bytes` of text in the last column, never splitting a text."""
    for batch in batches:
        slice_ids = np.cumsum(pc.binary_length(batch.columns[-1]).to_numpy()) // n_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    keep_columns: Sequence[Column | str],
    kernel: Callable[[pa.Array], Sequence],
    schema: StructType | str,
    n_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `kernel` to the texts and return `keep_columns` plus its outputs, typed by `schema`."""
    df = docs.select(
        *keep_columns, whole_text().alias(unique_column_name(docs, "whole_text"))
    )
    kernel_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    output_schema = StructType([*df.schema.fields[:-1], *kernel_schema.fields])
    dtypes = to_arrow_schema(kernel_schema).types
    names = output_schema.names

    def process_batches(batches):
        for batch in slice_batches(batches, n_bytes):
            *passthrough, texts = batch.columns
            outputs = zip(kernel(texts), dtypes, strict=True)
            yield pa.record_batch(
                [*passthrough, *(pa.array(v, dtype) for v, dtype in outputs)], names
            )

    return df.mapInArrow(process_batches, output_schema)


def map_sorted_groups(
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[Column | str],
    group_func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Group by `keys` and apply `group_func` to each key and its values, sorted by `order_by`.

    Unlike `applyInArrow`, this streams groups without buffering them, with low per-group overhead.
    """
    output_schema = StructType.fromDDL(schema)
    n_keys = len(keys)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches):
        records = chain.from_iterable(
            zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
        )
        groups = groupby(records, lambda record: record[:n_keys])
        results = (
            group_func(key, (record[n_keys:] for record in group))
            for key, group in groups
        )
        for rows in batched(chain.from_iterable(results), _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(map(pa.array, zip(*rows), arrow_schema.types)), arrow_schema
            )

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    value_columns = (name for name in df.columns if name not in keys)
    return sorted_df.select(*keys, *value_columns).mapInArrow(
        process_batches, output_schema
    )


def to_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group `values` into `n_lists` lists by `parent_indices`, which must be sorted ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of `lists` and the parent list index of each value."""
    return lists.flatten().to_numpy(), pc.list_parent_indices(lists).to_numpy()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def count_pairs(
    group_ids: np.ndarray, items: np.ndarray, n_items: int
) -> tuple[np.ndarray, ...]:
    """Return sorted distinct (group, item) pairs with counts. Items must be below `n_items`."""
    pairs, counts = np.unique(group_ids * n_items + items, return_counts=True)
    return *np.divmod(pairs, max(n_items, 1)), counts
