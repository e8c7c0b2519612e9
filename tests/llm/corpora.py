"""Builders for small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.runtime import create_small_dataframe

OTHER_TABLES = ("benchmark", "conversations", "labels", "pages")
_FUNCTION_WORDS = "the of and to in is that with for it".split()
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()

# Column names the operators use internally, included to test for name collisions.
_CLASHING_NAMES = """batch block bucket chances chunk content copy coverage fingerprint hashes item
    keep key label line line_hash lines mass matches n node position repeats root row row_key salt
    score seed terms text_hash token toxic verdict verdict_ whole_text words odd.name""".split()


def prose(n_words: int, seed: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate sentences from function words and random pseudowords."""
    rng, words = random.Random(seed), []
    for index in range(n_words):
        pseudoword = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else pseudoword
        word = word.capitalize() if index % 9 == 0 else word
        words.append(f"{word}." if index % 9 == 8 else word)
    return " ".join(words)


RUSSIAN_TEXT = (
    "Рано утром мы вышли из дома и долго шли по узкой дороге к реке. На берегу уже стояли рыбаки,"
    " но клевало плохо, и они не спешили. Мы развели костёр, вскипятили воду и стали ждать, когда"
    " поднимется солнце. К полудню туман рассеялся, а за лесом показалась деревня."
)
POLISH_TEXT = (
    "Wczesnym rankiem wyszliśmy z domu, żeby zdążyć nad rzekę przed południem. Na brzegu stali już"
    " wędkarze, ale ryby brały słabo, więc nikt się nie spieszył. Rozpaliliśmy ognisko,"
    " zagotowaliśmy wodę, czekając, aż mgła się podniesie."
)

# Nulls, blanks, a very long text and word, duplicate rows, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, prose(60_000, 9004).replace(". ", ".\n")),
    (9005, "x" * 200_000),
    (9006, prose(40, 9006)),
    (9006, prose(40, 9006)),
    (9007, prose(40, 9007)),
    (9007, prose(41, 9008)),
    (None, prose(40, 9009)),
    (None, None),
    (-9010, "\0 ÀÉ İ \U0001f600 K 漢字、かな"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) pairs, adding colliding column names."""
    docs_df = create_small_dataframe(
        spark, rows, "doc_id long, text string"
    ).repartition(3)
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in _CLASHING_NAMES)
    )


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by `doc_id`."""
    return {row.doc_id: row for row in df.collect()}


def ids(rows) -> list:
    """Return the first field of every row, in a null-safe sort order."""
    return sorted((row[0] for row in rows), key=repr)


def write_corpus(output_dir: Path, sample_dir: str, rows: list[tuple]) -> str:
    """Write `rows` as the documents table and copy the other tables from `sample_dir`."""
    for name in OTHER_TABLES:
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet"),
            output_dir / f"{name}.parquet",
        )
    schema = pq.read_schema(f"{sample_dir}/documents.parquet")
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / "documents.parquet"
    )
    return str(output_dir)


def read_table_rows(input_dir: str, name: str = "documents") -> list[tuple]:
    """Read one table from `input_dir` as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()
    ]


def run_reference_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a reference query in DuckDB against the documents in `input_dir`."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{input_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(sql))
