"""Line-level deduplication: remove lines seen in an earlier document, such as menus and notices."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.evaluation import evaluate_once
from panelrisk.llm.joins import quoted_columns, unique_column_name, join_verdicts
from panelrisk.llm.line_index import LineIndex
from panelrisk.llm.text import WHITESPACE, ascii_lower, row_key, whole_text
from panelrisk.runtime import materialize, create_scratch_dir


def dedup_lines(
    docs: DataFrame, min_key_chars: int = 10, n_batches: int = 4
) -> DataFrame:
    """Deduplicate lines across `docs`, keeping each in the smallest `doc_id` that contains it.

    Texts are split on line feeds without truncation. Lines are compared by a 128-bit hash of their
    key: the line trimmed of ASCII whitespace, with A to Z lowercased. Lines with keys shorter than
    `min_key_chars` code points are always kept, as are duplicates within the first document that
    contains a key. Documents are added to a new `LineIndex` in `n_batches` id ranges; the number
    of batches does not affect the result.

    A null or empty text counts as one empty line. Rows that share an id, including duplicate rows,
    are treated as one document when assigning lines, and null ids sort last. Every row is returned,
    even if all its lines are removed, and empty input gives empty output. `text` is replaced by the
    retained lines, `n_lines` and `n_dropped` are added or replaced, and other columns are unchanged.
    """
    index = LineIndex(docs.sparkSession, create_scratch_dir(docs.sparkSession))
    return dedup_lines_incremental(docs, index, "corpus", min_key_chars, n_batches)


def drop_repeated_lines(docs: DataFrame, min_retained_ratio: float = 0.2) -> DataFrame:
    """Apply `dedup_lines` and keep rows retaining at least `min_retained_ratio` of their characters.

    Rows below the threshold were near-duplicates of earlier documents. Their remaining text is not
    a usable document and would no longer be detected as a duplicate. Null and empty texts lose no
    characters, so they are kept.
    """
    length_col = unique_column_name(docs, "chars_before")
    deduped = dedup_lines(docs.withColumn(length_col, F.char_length(whole_text())))
    deduped = deduped.withColumn("text", evaluate_once(F.col("text")))
    return deduped.filter(
        F.char_length("text") >= min_retained_ratio * F.col(length_col)
    ).drop(length_col)


def dedup_lines_incremental(
    docs: DataFrame,
    index: LineIndex,
    load_name: str,
    min_key_chars: int = 10,
    n_batches: int = 1,
) -> DataFrame:
    """Like `dedup_lines`, but also remove lines from earlier loads in `index`, regardless of id.

    Idempotent for the same `docs` and `load_name`, so a failed job can be rerun.
    """
    lines = materialize(_hash_lines(docs, min_key_chars))
    batch_number = _batch_number(docs, n_batches)
    new_hashes = [
        index.admit(
            f"{load_name}/{i + 1}-of-{n_batches}", lines.filter(batch_number == i)
        )
        for i in range(n_batches)
    ]
    owners = reduce(DataFrame.union, new_hashes).toDF("owned_hash", "owner")
    # The join key includes the document id, so a line shared by all documents does not cause skew.
    duplicates = lines.join(
        owners, F.expr("line_hash = owned_hash AND doc_id <=> owner"), "left_anti"
    )
    lines_to_drop = duplicates.groupBy(
        F.struct("doc_id", "text_hash").alias("row_key")
    ).agg(F.collect_set("line_no").alias("line_nos"))
    return _remove_lines(docs, lines_to_drop)


def _hash_lines(docs: DataFrame, min_key_chars: int) -> DataFrame:
    lines = docs.select(row_key(), F.split(whole_text(), "\n").alias("lines"))
    lines = lines.select("row_key", F.posexplode("lines").alias("line_no", "line"))
    stripped = F.btrim("line", F.lit(WHITESPACE))
    line_hash = F.unhex(F.substring(F.sha2(ascii_lower(stripped), 256), 1, 32))
    has_min_length = (
        F.char_length(F.substring(stripped, 1, min_key_chars)) == min_key_chars
    )
    return lines.filter(has_min_length).select(
        "row_key.*", "line_no", line_hash.alias("line_hash")
    )


def _batch_number(docs: DataFrame, n_batches: int) -> Column:
    """Assign batches by equal-width id ranges, which are deterministic unlike approximate quantiles."""
    min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    if min_id is None:
        return F.lit(n_batches - 1)
    bounds = [min_id + (max_id - min_id) * i // n_batches for i in range(1, n_batches)]
    exceeds_bound = (
        F.coalesce(F.col("doc_id") > bound, F.lit(True)).cast("int") for bound in bounds
    )
    return sum(exceeds_bound, F.lit(0))


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    docs = docs.drop("n_lines", "n_dropped")
    joined, verdict = join_verdicts(
        docs, lines_to_drop, "left", extra_bytes=4 * F.size("line_nos")
    )
    lines_col = unique_column_name(joined, "lines")
    lines = F.col(lines_col)
    dropped_line_nos = F.coalesce(verdict["line_nos"], F.array())
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_line_nos
    )
    deduped = joined.withColumn(
        lines_col, evaluate_once(F.split(whole_text(), "\n"))
    ).withColumns(
        {
            "text": F.array_join(
                F.transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
            ),
            "n_lines": F.size(lines).cast("bigint"),
            "n_dropped": F.size(dropped_line_nos).cast("bigint"),
        }
    )
    return deduped.select(*quoted_columns(docs), "n_lines", "n_dropped")
