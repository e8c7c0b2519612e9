"""Exact deduplication by recipes of content-defined chunks, in built-in functions only.

A text is cut where its own bytes say so. Each distinct chunk gets an identifier that is verified
against its bytes, and two texts are equal exactly if their ordered identifiers, their recipes, are.
No document is shuffled. A chunk travels once from each task that holds it, for the verification;
after that only recipes move.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.evaluation import evaluate_once
from panelrisk.llm.joins import ROW_BYTES, select_one_row_per_key, with_group_totals
from panelrisk.llm.text import WHITESPACE, row_key, whole_text
from panelrisk.runtime import choose_join_strategy, materialize

# Read in this encoding, every byte is one character, so a regular expression can cut bytes.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


@dataclass(frozen=True)
class ChunkingConfig:
    """Where texts are cut and how chunks are fingerprinted. No result depends on any of it."""

    min_bytes: int = 512
    max_bytes: int = 8192
    anchor_bytes: int = 5  # an anchor turns up every 4 ** anchor_bytes bytes or so
    fingerprint_bits: int = 64

    def pattern(self) -> str:
        """One chunk: up to the first anchor beyond `min_bytes`, or else up to `max_bytes`.

        An anchor is a run of bytes that each lie in a fixed, random quarter of the byte values.
        """
        anchor = ""
        for place in range(self.anchor_bytes):
            shuffled = sorted(
                range(256), key=lambda v: hashlib.sha256(bytes([place, v])).digest()
            )
            anchor += "[" + "".join(f"\\x{value:02x}" for value in shuffled[:64]) + "]"
        longest_lead = self.max_bytes - self.anchor_bytes
        return (
            f"(?s).{{{self.min_bytes},{longest_lead}}}?{anchor}|.{{1,{self.max_bytes}}}"
        )


def group_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group the documents whose texts are identical once all ASCII white space is deleted.

    Of each group the row with the most code points stays, then the smallest `doc_id`, a null id
    last. Null, empty and blank texts form one group. Repeated rows each count and each come back,
    and only one of them is `kept`. Other columns are ignored, and no rows give no rows. Texts are
    compared whole, however long.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (of the text without white
    space).
    """
    copies = _rank_duplicates(docs, chunking).withColumn(
        "copy", F.expr("explode(sequence(1, repeats))")
    )
    return copies.selectExpr(
        "row_key.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row_key = keeper AND copy = 1 AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """The rows that `exact_groups` keeps, with all their columns."""
    return select_one_row_per_key(
        docs, _rank_duplicates(docs, chunking).filter("row_key = keeper")
    )


def split_into_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Each text, less its white space, as numbered chunks. An empty text is one empty chunk."""
    squeezed = docs.select(
        row_key(),
        F.char_length(whole_text()).alias("n_chars"),
        evaluate_once(_remove_whitespace(whole_text()).cast("binary")).alias("content"),
    )
    pieces = F.regexp_extract_all(
        F.decode("content", _SINGLE_BYTE_CHARSET), F.lit(chunking.pattern()), 0
    )
    cut = squeezed.withColumn("text_sha256", F.sha2("content", 256)).select(
        "row_key",
        "n_chars",
        "text_sha256",
        F.posexplode_outer(pieces).alias("position", "chunk"),
    )
    cut = cut.fillna({"position": 0, "chunk": ""}).withColumn(
        "chunk", F.encode("chunk", _SINGLE_BYTE_CHARSET)
    )
    fingerprint = F.shiftrightunsigned(
        F.xxhash64("chunk"), 64 - chunking.fingerprint_bits
    )
    return cut.withColumn("fingerprint", fingerprint)


def build_chunk_recipes(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """The `recipe` of each distinct row, and how often the row `repeats`.

    A chunk's identifier is its fingerprint, with its rank among the different chunks that have the
    same fingerprint. Such collisions are so rare that their table is nearly always broadcast.
    """
    pieces = split_into_chunks(docs, chunking)
    contents = pieces.groupBy("fingerprint").agg(
        F.collect_set("chunk").alias("variants")
    )
    collisions = materialize(
        contents.filter("size(variants) > 1").withColumn(
            "variants", F.sort_array("variants")
        )
    )
    variants = collisions.select(F.explode("variants").alias("chunk"))
    n_bytes = variants.agg(F.sum(F.octet_length("chunk") + ROW_BYTES)).first()[0] or 0
    collisions = collisions.hint(choose_join_strategy(docs.sparkSession, n_bytes))

    step = "struct(position, fingerprint, coalesce(array_position(variants, chunk), 1) AS variant)"
    return (
        pieces.join(collisions, "fingerprint", "left")
        .withColumn("step", F.expr(step))
        .groupBy("row_key", "n_chars", "text_sha256")
        .agg(
            F.sort_array(F.collect_set("step")).alias("recipe"),
            F.count_if(F.col("step.position") == 0).alias("repeats"),
        )
    )


def _rank_duplicates(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    return with_group_totals(
        materialize(build_chunk_recipes(docs, chunking)),
        "recipe",
        "row_key",
        F.expr(
            "min(struct(-n_chars, row_key.doc_id IS NULL, row_key)).row_key AS keeper"
        ),
        F.sum("repeats").alias("group_size"),
    )


def _remove_whitespace(text: Column) -> Column:
    """Plain replacements work on the bytes; a regular expression would decode the text first."""
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text
