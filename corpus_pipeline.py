"""Training corpus pipeline: quality filtering, deduplication, decontamination and domain mixing.

Every stage takes `(spark, docs, input_dir)` and fits any model it needs on its input `docs`.
Stages use the nullable columns `doc_id`, `text`, `lang`, `source` and `n_chars`, and drop all
others. Texts are never truncated. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.decontamination import drop_contaminated
from panelrisk.llm.jaccard_join import drop_near_duplicates
from panelrisk.llm.line_dedup import drop_repeated_lines
from panelrisk.llm.mixing import mix_corpus
from panelrisk.llm.quality import QualityClassifier
from panelrisk.llm.queries import LANGUAGE_MIX, language_labels, read_table
from panelrisk.runtime import create_scratch_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that fail the quality classifier or have no words. Duplicates are kept."""
    docs = docs.select(COLUMNS)
    return QualityClassifier.fit(docs).keep(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep each repeated line only in its first document, and recompute `n_chars`.

    Rows that retain under 20% of their characters are dropped as near duplicates. All other rows
    are kept, including duplicate rows, and null texts become empty strings.
    """
    cleaned = drop_repeated_lines(docs.select(COLUMNS))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint")).select(
        COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Texts with no words form a single cluster. Identical rows are also deduplicated.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop rows that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, input_dir, "benchmark")
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Resample rows to match the target language mix, excluding texts with no words.

    If `lang` is null, the language is inferred from the text. Adds `domain`, `rate` and `copy_no`.
    """
    docs = docs.select(COLUMNS)
    return mix_corpus(docs, language_labels(docs), LANGUAGE_MIX)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("domain_mixing", mix_to_targets),
]


def run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `input_dir` and return the final output.

    Each stage's output is written as Parquet and read back by the next. Outputs go to new folders
    in `output_dir`, or by default to shared scratch space that lasts until the application exits.
    """
    base_dir = output_dir or create_scratch_dir(spark)
    docs = read_table(spark, input_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{base_dir}/{stage_number}_{name}"
        stage(spark, docs, input_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
