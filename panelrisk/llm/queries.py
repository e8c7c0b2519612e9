"""Queries that run each operator with default parameters on the full tables in an input directory.

Expects `documents`, `pages`, `labels`, `benchmark` and `conversations`, stored as `NAME.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.conversation_trie import ConversationTrie, number_turns
from panelrisk.llm.decontamination import detect_contamination
from panelrisk.llm.exact_dedup import group_exact_duplicates
from panelrisk.llm.html_extraction import extract_main_text
from panelrisk.llm.jaccard_join import cluster_near_duplicates
from panelrisk.llm.language_model import LanguageModel
from panelrisk.llm.license_templates import BASE_PHRASES
from panelrisk.llm.licenses import scan_licenses
from panelrisk.llm.line_dedup import dedup_lines
from panelrisk.llm.merkle import build_manifest
from panelrisk.llm.mixing import MixtureConfig, mix_corpus, compute_mixing_rates
from panelrisk.llm.quality import QualityClassifier
from panelrisk.llm.simhash import simhash_components
from panelrisk.llm.text import in_fold
from panelrisk.llm.toxicity import score_toxicity

TOXICITY_THRESHOLD = 0.7
LANGUAGE_MIX = MixtureConfig({"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2})


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `input_dir`."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def language_labels(docs: DataFrame) -> DataFrame:
    """Build the labelled table for `LANGUAGE_MIX`, using each document's `lang` as its domain."""
    return docs.select("doc_id", "text", F.col("lang").alias("domain"))


def exact_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and mark the one to keep."""
    return group_exact_duplicates(read_table(spark, input_dir, "documents"))


def jaccard_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count its matches."""
    return cluster_near_duplicates(read_table(spark, input_dir, "documents"))


def lm_scoring(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a language model trained on six of seven corpus folds."""
    docs = read_table(spark, input_dir, "documents")
    held_out = in_fold(7, 2)
    model, scores = LanguageModel.fit_and_score(docs, ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity, with evidence, after training on two thirds of the labels."""
    labels = read_table(spark, input_dir, "labels")
    held_out = in_fold(3, 1)
    scored = score_toxicity(
        read_table(spark, input_dir, "documents"), labels.filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "terms", "neighbours"
    )


def decontamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which benchmark items each document contains, and their positions."""
    docs = read_table(spark, input_dir, "documents")
    return detect_contamination(docs, read_table(spark, input_dir, "benchmark"))


def quality_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained only on heuristic labels."""
    docs = read_table(spark, input_dir, "documents")
    return QualityClassifier.fit(docs).classify(docs)


def html_extraction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, input_dir, "pages"))
    return extracted.withColumn("n_chars", F.char_length("text").cast("bigint"))


def line_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate lines across documents, returning line counts and a hash of the remaining text."""
    deduplicated = dedup_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each document with its declared licences, and locate the base phrase matches."""
    scanned = scan_licenses(read_table(spark, input_dir, "documents"))
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def domain_mixing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's sampling rate for the target language mix."""
    docs = read_table(spark, input_dir, "documents")
    return compute_mixing_rates(docs, language_labels(docs), LANGUAGE_MIX)


def mixed_corpus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample the documents to match the target language mix."""
    docs = read_table(spark, input_dir, "documents")
    return mix_corpus(docs, language_labels(docs), LANGUAGE_MIX)


def merkle_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the Merkle root of the corpus and an inclusion proof for each document."""
    return build_manifest(read_table(spark, input_dir, "documents"))


def conversation_prefixes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every distinct conversation prefix, with the number of words saved by sharing it."""
    turns = number_turns(read_table(spark, input_dir, "conversations"))
    return ConversationTrie.of(turns).with_ending_digests().drop("node", "parent")


def simhash_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate component."""
    return simhash_components(read_table(spark, input_dir, "documents"))
