"""Row hashes and hash-based random values, deterministic across partitionings and retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_bucket(column: str) -> Column:
    """Return a bucket in 0..99 from the first eight hex digits of the column's MD5."""
    return F.expr(f"int(bigint(conv(substring(md5({column}), 1, 8), 16, 10)) % 100)")


def portable_random_key(columns: list[str], seed: int) -> Column:
    """Return a pseudorandom sort key reproducible outside Spark: the MD5 of `a|b|seed`."""
    return F.md5(F.concat_ws("|", *columns, F.lit(str(seed))))


def uniform(*columns: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on `columns`."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def content_hash(columns: Sequence[str]) -> Column:
    """Return a null-aware 64-bit hash. Plain `xxhash64` skips nulls, losing their positions."""
    return F.xxhash64(*(part for name in columns for part in (F.isnull(name), name)))
