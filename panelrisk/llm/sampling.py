"""Deterministic, size-limited sampling for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.hashing import uniform
from panelrisk.runtime import materialize


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows, one for each of the `doc_id` values with the smallest hashes.

    Duplicate ids resolve to the maximum row, so the sample is stable across partitionings and
    retries. Finding the cutoff reads only the ids and sorts only a prefiltered set of candidates.
    """
    id_hash = uniform("doc_id", F.lit("sample"))
    hashes = df.select(id_hash.alias("draw"))
    n_ids = hashes.agg(F.approx_count_distinct("draw")).first()[0]
    candidates = hashes.filter(F.col("draw") * n_ids < 2 * max_rows + 100).distinct()
    cutoff = candidates.orderBy("draw").limit(max_rows).agg(F.max("draw")).first()[0]
    sampled = df.filter(id_hash <= F.lit(cutoff).cast("double"))
    return (
        sampled.groupBy("doc_id")
        .agg(F.max(F.struct(*df.columns)).alias("row"))
        .select("row.*")
    )


def stratified_sample(df: DataFrame, stratum_col: str, max_rows: int) -> DataFrame:
    """Sample each stratum as in `bounded_sample`.

    `stratum_col` must be non-null and have low cardinality. `max_rows` is split evenly across
    strata, and the unused quota of small strata is redistributed. Each stratum gets at least one
    row, even if there are more strata than `max_rows`.
    """

    def map_stratum(mapping: dict) -> Column:
        return F.create_map(
            *(F.lit(item) for pair in mapping.items() for item in pair)
        )[key]

    key = F.col(stratum_col)
    id_hash = uniform("doc_id", F.lit("sample"))
    hashes = materialize(df.select(key, id_hash.alias("draw")).distinct())
    sizes = dict(hashes.groupBy(key).count().collect())
    quotas = {}
    n_remaining = max_rows
    if not sizes:
        return df.limit(0)
    for stratum in sorted(sizes, key=lambda stratum: (sizes[stratum], stratum)):
        quotas[stratum] = min(
            sizes[stratum], max(n_remaining // (len(sizes) - len(quotas)), 1)
        )
        n_remaining -= quotas[stratum]

    candidates = hashes.filter(
        F.col("draw") * map_stratum(sizes) < 2 * map_stratum(quotas) + 100
    )
    smallest_hashes = F.slice(
        F.sort_array(F.collect_list("draw")), 1, map_stratum(quotas)
    )
    cutoffs = dict(candidates.groupBy(key).agg(F.array_max(smallest_hashes)).collect())
    sampled = df.filter(id_hash <= map_stratum(cutoffs)).groupBy(key, "doc_id")
    return sampled.agg(F.max(F.struct(*df.columns)).alias("row")).select("row.*")
