"""Column expressions for document text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"


def whole_text() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def row_key() -> Column:
    """Return a row key that works even if `doc_id` is null or reused. Duplicate rows share it."""
    return F.struct("doc_id", F.xxhash64(whole_text()).alias("text_hash")).alias(
        "row_key"
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
