"""Hot key detection and salted joins, to avoid straggler tasks on skewed data.

A stuck feed can send the same loan-month millions of times. Which keys are considered hot affects
only how rows are distributed across tasks, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.runtime import get_shuffle_partitions

# A key is hot at roughly 5,000 rows or more; one with 20,000 is missed less than once in 10^8 runs.
SAMPLE_FRACTION = 0.002
MIN_SAMPLED_ROWS = 10
# A key outside the top 1,000 cannot account for more than about 0.1% of the rows.
MAX_HOT_KEYS = 1000
MAX_SALTS = 2048


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of `columns` in a table, stored as hashes."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()

    @classmethod
    def find(cls, rows: DataFrame, columns: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample. Only `columns` are scanned."""
        top_keys = (
            rows.select(*columns)
            .sample(SAMPLE_FRACTION, seed=0)
            .groupBy(F.xxhash64(*columns).alias("hash"))
            .count()
            .filter(f"count >= {MIN_SAMPLED_ROWS}")
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
        )
        return cls(tuple(columns), tuple(row["hash"] for row in top_keys.collect()))

    @property
    def is_hot(self) -> Column:
        """Boolean column that is true for rows with a hot key."""
        return F.xxhash64(*self.columns).isin(list(self.hashes))

    def join(
        self,
        skewed_df: DataFrame,
        other_df: DataFrame,
        on: list[str],
        how: str,
        spread_by: Sequence[str],
    ) -> DataFrame:
        """Run a salted join (inner or any left type), where `skewed_df` contains the hot keys.

        Rows with a hot key are salted by hashing the `spread_by` columns, which must vary within
        the key. Matching rows in `other_df` are replicated once per salt value.
        """
        if not self.hashes:
            return skewed_df.join(other_df, on, how)
        n_salts = min(8 * get_shuffle_partitions(skewed_df.sparkSession), MAX_SALTS)
        salts_per_key = F.when(self.is_hot, n_salts).otherwise(1)
        salted = skewed_df.withColumn(
            "_salt", F.pmod(F.xxhash64(*spread_by), salts_per_key).cast("int")
        )
        replicated = other_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
        )
        return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


# Disables salting, for tables known to have at most a few rows per loan-month.
NO_HOT_LOANS = HotKeys(("loan_id",))


def find_hot_loans(rows: DataFrame) -> HotKeys:
    """Detect hot `loan_id` keys. Pass the result to operators as `hot` to avoid resampling."""
    return HotKeys.find(rows, ["loan_id"])
