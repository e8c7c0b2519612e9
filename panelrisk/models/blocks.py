"""A large training set, stored as blocks of binned rows that tasks read with NumPy."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.domain import KEY_COLUMNS
from panelrisk.functions.hashing import uniform
from panelrisk.functions.literals import constant
from panelrisk.models.bins import Bins
from panelrisk.models.categories import ALL_FOLDS, loan_fold
from panelrisk.models.encoding import SLOTS, TreeEncoder, n_partitions
from panelrisk.runtime import materialize_and_release
from panelrisk.settings import TrainingConfig

BLOCKS_SCHEMA = "set_aside boolean, packed binary, labels binary, hashes binary"
_BINNING_SAMPLE_ROWS = (
    20_000  # about this many rows place the edges of the bins, all classes alike
)
_PARTITION_ROWS = 250_000


@dataclass(frozen=True)
class Block:
    """Rows that are all fitted or all `set_aside`, with the `hashes` of their keys."""

    set_aside: bool
    packed: np.ndarray
    labels: np.ndarray
    hashes: np.ndarray
    margins: np.ndarray | None = None

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["Block"]:
        """The blocks of a partition. They have `margins` if their table has that column."""
        for row in (row for batch in batches for row in batch.to_struct_array()):
            labels = np.frombuffer(row["labels"].as_py(), np.int16)
            hashes = np.frombuffer(row["hashes"].as_py(), np.uint32)
            packed = np.frombuffer(row["packed"].as_buffer(), np.uint8).reshape(
                -1, len(labels)
            )
            margins = (
                np.frombuffer(row["margins"].as_py()) if "margins" in row else None
            )
            yield cls(row["set_aside"].as_py(), packed, labels, hashes, margins)

    def as_batch(self, **more: pa.Array) -> pa.RecordBatch:
        """The block as a row of its table, followed by `more` columns."""
        arrays = {
            name: own for name, own in vars(self).items() if isinstance(own, np.ndarray)
        }
        columns = {name: [own.tobytes()] for name, own in arrays.items()}
        return pa.record_batch({"set_aside": [self.set_aside]} | columns | more)


def build_binned_dataset(
    rows: DataFrame,
    class_sizes: Sequence[int],
    training: TrainingConfig,
    encoder: TreeEncoder,
    class_no: Column,
    set_aside: Column,
) -> tuple[DataFrame, Bins]:
    """Every one of `rows`, stored in blocks, and their bins. Rows `set_aside` move no edge.

    Rows are packed where they are read, and only then dealt out evenly.
    """
    rows, slots_of = _prepare_inputs(rows, encoder, class_no, set_aside)
    shares = [
        _BINNING_SAMPLE_ROWS / len(class_sizes) / max(size, 1) for size in class_sizes
    ]
    is_drawn = uniform("hash") < constant(shares, "array<double>")[F.col("label")]
    sample = rows.filter("NOT set_aside").filter(is_drawn).toArrow()
    bins = Bins.fit(slots_of(sample), encoder.arities)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sides = np.array(batch["hash"]).astype(np.uint32), np.array(
                batch["set_aside"]
            )
            parts = bins.pack(slots_of(batch)), np.array(batch["label"]), hashes
            for side in np.unique(sides).tolist():
                yield Block(
                    side, *(part.compress(sides == side, -1) for part in parts)
                ).as_batch()

    n_tasks = n_partitions(
        sum(class_sizes), replace(training, rows_per_partition=_PARTITION_ROWS)
    )
    pieces = rows.mapInArrow(pack, BLOCKS_SCHEMA).repartition(n_tasks)
    return (
        materialize_and_release(pieces.mapInArrow(_concat_blocks, BLOCKS_SCHEMA)),
        bins,
    )


def make_rng(*seeds: int) -> np.random.Generator:
    """Random numbers that depend on `seeds` alone, so that every pass can draw them again."""
    return np.random.default_rng([len(seeds), *(seed % 2**64 for seed in seeds)])


def random_from_hashes(hashes: np.ndarray, *seeds: int) -> np.ndarray:
    """A random number below 2**32 for each row, which no partitioning or order can change."""
    factor, offset = make_rng(*seeds).integers(0, 2**32, 2, np.uint32)
    return hashes * (factor | 1) + offset


def _prepare_inputs(
    rows: DataFrame, encoder: TreeEncoder, class_no: Column, set_aside: Column
) -> tuple[DataFrame, Callable[[pa.RecordBatch | pa.Table], np.ndarray]]:
    """The columns that blocks are made of, and the way from a batch of those to its slots."""
    fold = F.when(set_aside, ALL_FOLDS).otherwise(loan_fold())
    n_slots = len(encoder.arities)
    marks = {
        "label": class_no.cast("short"),
        "set_aside": set_aside,
        "hash": F.xxhash64(*KEY_COLUMNS),
    }
    marks = [mark.alias(name) for name, mark in marks.items()]
    if isinstance(encoder.categories.entries, dict):
        return (
            rows.select(*encoder.features, fold.alias("fold"), *marks),
            encoder.slot_reader(),
        )
    rows = encoder.with_slots(rows, fold).select(SLOTS, *marks)
    return rows, lambda batch: np.array(pc.list_flatten(batch[SLOTS])).reshape(
        -1, n_slots
    )


def _concat_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sides = {}
    for piece in Block.read(batches):
        sides.setdefault(piece.set_aside, []).append(
            (piece.packed, piece.labels, piece.hashes)
        )
    for side, pieces in sides.items():
        yield Block(
            side, *(np.concatenate(parts, axis=-1) for parts in zip(*pieces))
        ).as_batch()
