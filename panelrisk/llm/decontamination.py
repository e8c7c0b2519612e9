"""Detect benchmark contamination, including split or reordered items, by greedy string tiling.

A seed is the Karp-Rabin hash of a word n-gram of the minimum tile length. The corpus is scanned
once against a fixed-size Bloom filter of the benchmark's seeds, keeping only the words covered by
seeds that pass. Those seeds are joined with the items' seeds, and document-item pairs that share
enough of them are tiled. Texts are never shuffled, and the benchmark may be of any size.

A common phrase, such as "which of the following", would pair every document containing it with
every item containing it. Its seeds are excluded from the join and assumed to be shared, so no match
is lost.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.evaluation import evaluate_once
from panelrisk.llm.batches import to_list_array, map_texts
from panelrisk.llm.joins import lookup, with_group_totals, join_verdicts
from panelrisk.llm.text import row_key
from panelrisk.llm.tiling import Tile, greedy_string_tiling
from panelrisk.llm.words import Words, window_hashes
from panelrisk.runtime import materialize

_TILES_SCHEMA = "array<struct<item_start: int, text_start: int, n_words: int>>"
_BITS_PER_SEED = 4


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds and tuning options for matching documents to benchmark items."""

    min_tile_words: int = 4  # a shorter item is tiled at its own length
    min_coverage: float = 0.5  # fraction of the item's words that tiles must cover
    min_covered_words: int = (
        10  # capped at item length; avoids matching on a few common words
    )
    filter_words: int = (
        2**20
    )  # Bloom filter size in 64-bit words; saturation only affects speed
    stock_uses: int = (
        16  # benchmark frequency above which a seed is common; only affects speed
    )

    def __post_init__(self):
        if self.min_tile_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError("a tile needs a word, and the coverage must lie in (0, 1]")

    def suffices(self, n_covered: str) -> str:
        """Return a SQL predicate for whether `n_covered` of `item_words` meets both thresholds."""
        return (
            f"{n_covered} / item_words >= {float(self.min_coverage)}D"
            f" AND {n_covered} >= least(item_words, {self.min_covered_words})"
        )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Find the items of `benchmark` (`item_id`, `text`) contained in each document.

    Words are lowercased runs of letters and digits, so matching ignores case, spacing and
    punctuation. In scripts without spaces, each character is a word. Texts are never truncated.
    An item shorter than a tile must appear contiguously, and only items with no words can never
    match. A null or empty document is clean. Duplicate documents are all returned, duplicate items
    count once, and null ids are treated like any other id. Other columns are ignored. An empty
    corpus produces no rows, and an empty benchmark leaves every document clean.

    Returns `doc_id`, `contaminated`, the best-covered `item_id` (the smallest in a tie) and its
    `coverage` (0 if clean), and `matches`: every matched item with its coverage and its `tiles`,
    whose starts are 0-based word offsets.
    """
    excerpts, matches = _find_matches(docs, benchmark, tiling)
    ranked_sql = (
        "sort_array(collect_list(struct(-coverage AS rank, item_id, coverage, tiles)))"
    )
    matches_by_doc = matches.groupBy("row_key").agg(
        F.expr(
            f"transform({ranked_sql}, m -> struct(m.item_id, m.coverage, m.tiles)) AS matches"
        )
    )
    return (
        excerpts.select("row_key")
        .join(matches_by_doc, "row_key", "left")
        .selectExpr(
            "row_key.doc_id",
            "matches IS NOT NULL AS contaminated",
            "matches[0].item_id AS item_id",
            "coalesce(matches[0].coverage, 0D) AS coverage",
            "coalesce(matches, array()) AS matches",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the rows that `detect_contamination` reports as clean, with all their columns."""
    _, matches = _find_matches(docs, benchmark, tiling)
    return join_verdicts(docs, matches.select("row_key").distinct(), "left_anti")[0]


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig
) -> tuple[DataFrame, DataFrame]:
    items = _prepare_benchmark_items(benchmark, tiling.min_tile_words)
    item_seeds = items.selectExpr(
        "item", "size(item_hashes) AS item_words", "posexplode(seeds) AS (start, seed)"
    )
    seed_widths = items.select(
        F.least(F.size("item_hashes"), F.lit(tiling.min_tile_words))
    ).distinct()
    widths = sorted(
        {tiling.min_tile_words, *(width for (width,) in seed_widths.collect())}
    )
    excerpts = _extract_candidate_excerpts(
        docs, _build_bloom_filter(item_seeds, tiling.filter_words), widths
    )

    # Every tiled word is covered by a joined or assumed seed, so this upper bound loses no match.
    doc_seeds = excerpts.selectExpr("row_key", "explode(seeds) AS seed")
    shared_seeds = lookup(
        doc_seeds, _drop_common_seeds(item_seeds, tiling), "seed", "row_key"
    )
    coverage_bounds = shared_seeds.groupBy("row_key", "item", "item_words").agg(
        (F.max("n_presumed") + F.count("*") * tiling.min_tile_words).alias(
            "most_covered"
        )
    )
    candidates = coverage_bounds.filter(tiling.suffices("most_covered"))

    words = (
        excerpts.filter("size(hashes) > 0")
        .select("row_key", "positions", "hashes")
        .distinct()
    )
    pairs = materialize(candidates.join(words, "row_key"))
    pairs = lookup(pairs, items.drop("seeds"), "item", "row_key")
    tiled = pairs.select(
        "row_key",
        "item_id",
        "item_words",
        _make_tiling_udf(tiling.min_tile_words)(
            "item_hashes", "hashes", "positions"
        ).alias("tiles"),
    ).withColumn(
        "n_covered", F.expr("aggregate(tiles, 0, (n, tile) -> n + tile.n_words)")
    )
    matches = tiled.filter(tiling.suffices("n_covered"))
    return excerpts, matches.withColumn("coverage", F.expr("n_covered / item_words"))


def _hash_seeds(
    hashes: np.ndarray, owners: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each `width`-word window that lies within one text."""
    windows = window_hashes(hashes, width)
    starts = np.flatnonzero(owners[: len(windows)] == owners[width - 1 :])
    return starts, windows[starts]


def _prepare_benchmark_items(benchmark: DataFrame, max_width: int) -> DataFrame:
    def hash_items(texts: pa.Array) -> list[list[np.ndarray]]:
        words = Words.alphanumeric(texts)
        item_hashes = np.split(words.hashes(), words.offsets[1:-1])
        seeds = (
            window_hashes(item, min(len(item) or 1, max_width)) for item in item_hashes
        )
        return [
            [hashes.view(np.int64) for hashes in column]
            for column in (item_hashes, seeds)
        ]

    distinct_items = benchmark.select("item_id", "text").distinct()
    schema = "item_hashes array<bigint>, seeds array<bigint>"
    items = map_texts(distinct_items, ["item_id"], hash_items, schema).filter(
        "size(seeds) > 0"
    )
    return materialize(items.withColumn("item", F.monotonically_increasing_id()))


def _drop_common_seeds(seeds: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Drop common seeds and add `n_presumed`, the number of item words they cover.

    Each item's most frequent seeds are dropped first, but never so many that the dropped seeds
    alone could meet the match thresholds.
    """
    with_counts = with_group_totals(seeds, "seed", "item", F.count("*").alias("uses"))
    seeds_by_item = with_counts.groupBy("item", "item_words").agg(
        F.expr("sort_array(collect_list(struct(start, seed, uses))) AS seeds")
    )
    starts = f"sequence(word - {tiling.min_tile_words - 1}, word)"
    max_uses = f"array_max(transform({starts}, start -> get(seeds, start).uses))"
    word_uses = (
        f"sort_array(transform(sequence(0, item_words - 1), word -> {max_uses}), false)"
    )
    cutoff = (
        f"filter(word_uses, (uses, n_before) -> {tiling.suffices('(n_before + 1)')})[0]"
    )
    with_cutoff = seeds_by_item.withColumn(
        "word_uses", evaluate_once(F.expr(word_uses))
    ).withColumn(
        "bar", evaluate_once(F.greatest(F.expr(cutoff), F.lit(tiling.stock_uses)))
    )
    with_presumed = with_cutoff.withColumn(
        "n_presumed", F.expr("size(filter(word_uses, n -> n > bar))")
    )
    selective_seeds = F.expr(
        "explode(filter(seeds, one -> one.uses <= bar).seed) AS seed"
    )
    return with_presumed.select("item", "item_words", "n_presumed", selective_seeds)


def _build_bloom_filter(seeds: DataFrame, n_words: int) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's high bits pick a word, its low bits which to set."""
    bits = (
        f"shiftleft(1L, int(shiftright(seed, {6 * k}) & 63))"
        for k in range(_BITS_PER_SEED)
    )
    block_index = F.shiftrightunsigned("seed", 32) % n_words
    blocks = (
        seeds.groupBy(block_index).agg(F.expr(f"bit_or({' | '.join(bits)})")).toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[blocks.column(0).to_numpy()] = blocks.column(1).to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    blocks = bloom_filter[((seeds >> 32) % len(bloom_filter)).view(np.int64)]
    hits = np.flatnonzero(blocks)
    for k in range(_BITS_PER_SEED):
        hits = hits[blocks[hits] >> (seeds[hits] >> 6 * k & 63) & 1 == 1]
    return hits


def _extract_candidate_excerpts(
    docs: DataFrame, bloom_filter: np.ndarray, widths: Sequence[int]
) -> DataFrame:
    """Extract each document's seeds that pass the Bloom filter, and the words they cover.

    Only these words can be part of a tile.
    """

    def extract_excerpts(texts: pa.Array) -> list[pa.Array]:
        words = Words.alphanumeric(texts)
        seed_hits = []
        covered = []
        hashes, owners = words.hashes(), words.owners()
        for width in widths:
            starts, seeds = _hash_seeds(hashes, owners, width)
            hits = _probe_bloom_filter(bloom_filter, seeds)
            seed_hits.append(np.c_[owners[starts[hits]], seeds[hits].view(np.int64)])
            covered.append((starts[hits, None] + np.arange(width)).ravel())
        doc_seeds = np.unique(np.vstack(seed_hits), axis=0)
        word_indices = np.unique(np.hstack(covered))
        positions = (word_indices - words.offsets[owners[word_indices]]).astype(
            np.int32
        )
        return [
            to_list_array(doc_seeds[:, 1], doc_seeds[:, 0], len(texts)),
            to_list_array(positions, owners[word_indices], len(texts)),
            to_list_array(
                hashes[word_indices].view(np.int64), owners[word_indices], len(texts)
            ),
        ]

    schema = "seeds array<bigint>, positions array<int>, hashes array<bigint>"
    return materialize(map_texts(docs, [row_key()], extract_excerpts, schema))


def _make_tiling_udf(min_words: int):
    def find_tiles(
        item: np.ndarray, hashes: np.ndarray, positions: np.ndarray
    ) -> list[Tile]:
        gaps = (
            np.flatnonzero(np.diff(positions) > 1) + 1
        )  # sentinels stop tiles spanning gaps
        text, positions = np.insert(hashes, gaps, 0), np.insert(positions, gaps, 0)
        tiles = greedy_string_tiling(
            item.view(np.uint64), text.view(np.uint64), min(min_words, len(item))
        )
        return sorted(
            tile._replace(text_start=int(positions[tile.text_start])) for tile in tiles
        )

    @F.arrow_udf(_TILES_SCHEMA)
    def tile_pairs(items: pa.Array, hashes: pa.Array, positions: pa.Array) -> pa.Array:
        columns = (
            column.to_numpy(zero_copy_only=False)
            for column in (items, hashes, positions)
        )
        arrow_type = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int32())))
        return pa.array(list(map(find_tiles, *columns)), arrow_type)

    return (
        tile_pairs.asNondeterministic()
    )  # stops a downstream filter from re-evaluating the UDF
