"""Tests for tokenization against `str.split`, batch slicing and joins on a skewed key."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from panelrisk.llm.batches import slice_batches
from panelrisk.llm.joins import lookup, with_group_totals
from panelrisk.llm.words import Words
from tests.books import configured


def test_words_and_hashes_match_str_split():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaaaaaab\0é \n", k=rng.randrange(90))) for _ in range(500)
    ]
    words = Words.between_spaces(pa.array(texts).slice(3))
    expected = [text.split() for text in texts[3:]]
    flat_words = [word for doc_words in expected for word in doc_words]
    assert words.strings().to_pylist() == flat_words and list(words.counts()) == list(
        map(len, expected)
    )
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


def test_punctuation_of_any_script_separates_words():
    words = Words.alphanumeric(pa.array(["«Été», don’t stop_2 漢字、かな", ""]))
    assert words.strings().to_pylist() == ["été", "don", "t", "stop", "2", *"漢字かな"]


def test_only_scripts_without_spaces_are_split_by_character():
    words = Words.alphanumeric(pa.array(["ไทย", "a\U00020000b слово 한국어 शब्द"]))
    assert words.strings().to_pylist() == [
        *"ไทย",
        *"a\U00020000b",
        "слово",
        "한국어",
        "शब्द",
    ]
    assert list(words.counts()) == [3, 6]


def test_slice_batches_bounds_size_without_splitting_texts():
    texts = ["x" * length for length in (0, 30, 30, 30, 500, 30, 0)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 64)
    ]
    assert sum(slices, []) == texts and all(
        len("".join(slice_texts[1:])) < 64 for slice_texts in slices
    )


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    counts_df = skewed_df.groupBy("key").agg(F.count("*").alias("n"))
    with (
        configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        configured(spark, "spark.sql.shuffle.partitions", "32"),
    ):
        for joined_df in (
            with_group_totals(skewed_df, "key", "id", F.count("*").alias("n")),
            lookup(skewed_df, counts_df, "key", "id"),
        ):
            actual = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
            assert list(actual.n) == [10_000 if key == 0 else 1 for key in actual.key]
            assert len(actual) == 20_000 and actual.task.value_counts().max() < 2500
