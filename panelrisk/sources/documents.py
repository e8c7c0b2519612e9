"""Read, write and parse a loan book's documents: the JSON rule catalogue and Markdown glossary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.runtime import collect_bounded
from panelrisk.sources.files import FILE_NAME_EXPR, write_text

RULE_CATALOGUE = "validation_rules.json"
GLOSSARY = "data_dictionary.md"
MAX_DOCUMENTS = 100
RULE_ENTRY_SCHEMA = (
    "struct<id:string,name:string,severity:string,fields:array<string>,logic:string>"
)

# Matches a Markdown table row with a field name in the first cell and a `|` closing the second.
_DEFINITION_PATTERN = r"(?s)\A\|\s*([a-z_0-9]+)\s*\|\s*(.+?)\s*\|"


def read_document_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under `path` as a (file_name, file_text) row."""
    documents = spark.read.text(path, wholetext=True)
    return documents.selectExpr(FILE_NAME_EXPR, "value AS file_text")


def write_document_files(documents: DataFrame, output_dir: str) -> None:
    """Collect the documents and write each under its file name, rejecting path traversal."""
    for name, content in collect_bounded(
        documents, MAX_DOCUMENTS, "the list of documents"
    ):
        if name in ("", ".", "..") or not set(name).isdisjoint("/\\"):
            raise ValueError(f"{name!r} is not the name of a file")
        write_text(documents.sparkSession, f"{output_dir}/{name}", [content])


def parse_rule_catalogue(documents: DataFrame) -> DataFrame:
    """Return one row per catalogue entry: id, name, severity, fields and logic."""
    parsed = F.from_json(
        "file_text", f"rules array<{RULE_ENTRY_SCHEMA}>", {"mode": "FAILFAST"}
    )
    return documents.filter(F.col("file_name") == RULE_CATALOGUE).select(
        F.inline(parsed["rules"])
    )


def parse_rule_entries(catalogues: DataFrame) -> DataFrame:
    """Parse each entry's `id`, `severity` and `condition` from the JSON column `file_text`.

    `condition` is an optional SQL predicate that is true when a record violates a custom rule.
    """
    schema = "rules array<struct<id:string,severity:string,condition:string>>"
    return catalogues.select(
        F.inline(F.from_json("file_text", schema, {"mode": "FAILFAST"}).rules)
    )


def parse_glossary(documents: DataFrame) -> DataFrame:
    """Return each field's definition and line number, keeping the last of any duplicates."""
    lines = documents.filter(F.col("file_name") == GLOSSARY).select(
        F.posexplode(F.split("file_text", "\n")).alias("offset", "line")
    )
    entries = lines.filter(F.col("line").rlike(_DEFINITION_PATTERN)).select(
        F.regexp_extract("line", _DEFINITION_PATTERN, 1).alias("field"),
        F.regexp_extract("line", _DEFINITION_PATTERN, 2).alias("definition"),
        F.expr("offset + 1 AS line_no"),
    )
    return entries.groupBy("field").agg(
        F.expr("max_by(definition, line_no) AS definition"),
        F.expr("max(line_no) AS line_no"),
    )
