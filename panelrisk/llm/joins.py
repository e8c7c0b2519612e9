"""Join helpers that keep partitions balanced when join keys are skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.text import row_key
from panelrisk.runtime import choose_join_strategy, materialize, get_shuffle_partitions

ROW_BYTES = 96  # Estimated hash table entry size for a row key and a few numeric fields


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, *aggs: Column, having: str = "true"
) -> DataFrame:
    """Add the per-`key` aggregates `aggs` to `df`, keeping only groups that satisfy `having`.

    A window would put each group in one task. Instead, the aggregates are computed map-side and
    joined back on the key and a salt derived from the `salt_by` column, which splits large groups
    across tasks. `df` is read twice.
    """
    salted = _add_salt(df, salt_by)
    groups = (
        salted.groupBy(key)
        .agg(*aggs, F.collect_set("salt").alias("salt"))
        .filter(having)
    )
    return salted.join(
        groups.withColumn("salt", F.explode("salt")), [key, "salt"]
    ).drop("salt")


def lookup(df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Inner join `df` with `lookup_df` on `key`, salting by the `salt_by` column to avoid skew.

    Each `lookup_df` row is replicated only for the salts that occur with its key. `df` is read
    twice.
    """
    salted = _add_salt(df, salt_by)
    salted_lookup = salted.select(key, "salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "salt"]).drop("salt")


def join_verdicts(
    docs: DataFrame, verdicts: DataFrame, how: str, extra_bytes: Column | int = 0
) -> tuple[DataFrame, Column]:
    """Join `docs` with `verdicts`, which has at most one row for each `row_key`.

    Returns the joined DataFrame and the verdict as a struct column whose name does not collide with
    any in `docs`. The join strategy depends on the estimated size of `verdicts`, with `extra_bytes`
    per row for array columns: if it is small the texts are not shuffled, and otherwise they are
    shuffled once.
    """
    materialized = materialize(verdicts)
    n_bytes = materialized.agg(F.sum(F.lit(extra_bytes) + ROW_BYTES)).first()[0] or 0
    verdict_col = unique_column_name(docs, "verdict")
    packed = materialized.select(F.struct("*").alias(verdict_col))
    packed = packed.hint(choose_join_strategy(docs.sparkSession, n_bytes))
    return docs.join(packed, row_key() == F.col(verdict_col)["row_key"], how), F.col(
        verdict_col
    )


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Select one row of `docs` per `row_key` in `keys`, where `repeats` is each key's row count."""
    keys = materialize(keys.select("row_key", "repeats"))
    unique_docs, _ = join_verdicts(docs, keys.filter("repeats = 1"), "left_semi")
    if keys.filter("repeats > 1").isEmpty():
        return unique_docs
    duplicates, verdict = join_verdicts(docs, keys.filter("repeats > 1"), "inner")
    first_row = F.first(F.struct(*quoted_columns(docs))).alias("row")
    return unique_docs.union(
        duplicates.groupBy(verdict["row_key"]).agg(first_row).select("row.*")
    )


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return the columns of `df`, backtick-quoted so any name can be reselected after a join."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    n_salts = get_shuffle_partitions(df.sparkSession)
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)).cast("int")
    )
