"""Finding licence statements with a positional index of rare words, in built-in functions only.

One pass counts in how many documents each template word occurs. The index lists, for the words of
highest IDF, where they stand in which template. In a second pass each such word of a document says
where a template would have to start. There the template's other words are sought at their relative
positions, and its key phrases are verified. The index is as small as the templates and travels in
the plan, so that pass shuffles nothing.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.evaluation import evaluate_once
from panelrisk.functions.literals import constant
from panelrisk.llm.license_templates import TEMPLATES, Template
from panelrisk.llm.text import ascii_lower, whole_text

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_OUTPUT_FIELDS = ("template", "label", "n_words", "score")
_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_SCHEMA = """array<struct<
    label: string, slack: int, key_phrases: array<string>, pattern: string, yields_to: array<int>,
    words: array<struct<word: string, offset: int, share: double>>>>"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.6
) -> DataFrame:
    """Each document's `doc_id`, `n_words` and `matches`, in order of position.

    Words are runs of digits, letters and non-ASCII characters, with A to Z in lower case. A match
    has the template's `first_word` in the document (from 0), its position in `templates` as
    `template`, its `label`, its `n_words`, and a `score` of at least `min_score`: the share of the
    template's IDF that was found in place. Matches may overlap, and all are listed but those that
    yield to a longer one there, as CC BY-NC does to CC BY-NC-ND.

    Texts are read whole, however long. A null or empty one has no words and no matches. Rows are
    scanned one by one, so null ids and repeated rows come back as they are. Of equally good
    alignments the first counts. Other columns are ignored, and no rows give no rows.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must lie in (0, 1]")
    words = F.regexp_extract_all(ascii_lower(whole_text()), F.lit(WORD_PATTERN), 0)
    split = docs.select("doc_id", "text", evaluate_once(words).alias("words"))
    vocabulary = {word for template in templates for word in _tokenise(template.text)}
    idf = _compute_idf(split, docs.count(), vocabulary)
    weighted = [
        _build_weighted_template(template, templates, idf) for template in templates
    ]

    alignments = _find_candidate_alignments(
        _build_postings(weighted, min_score), len(templates)
    )
    table = constant(weighted, _TEMPLATES_SCHEMA)
    compared = F.transform(
        alignments, lambda place: _score_alignment(place, table[place["template"]])
    )
    matches = F.filter(compared, lambda match: match["score"] >= min_score)
    found = split.withColumn("matches", evaluate_once(F.sort_array(matches)))
    found = found.withColumn(
        "matches", evaluate_once(_deduplicate_alignments(F.col("matches")))
    )
    return found.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        _drop_superseded_matches(F.col("matches"), len(templates)).alias("matches"),
    )


def _tokenise(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _compute_idf(
    split: DataFrame, n_docs: int, vocabulary: set[str]
) -> dict[str, float]:
    """The smoothed IDF of each word of `vocabulary`, over all documents."""
    present = F.array_distinct(
        F.filter("words", lambda word: word.isin(*sorted(vocabulary)))
    )
    counts = split.select(F.explode(present).alias("word")).groupBy("word").count()
    found = dict(counts.collect())
    return {
        word: 1 + math.log((1 + n_docs) / (1 + found.get(word, 0)))
        for word in vocabulary
    }


def _normalise_phrase(text: str) -> str:
    return f" {' '.join(_tokenise(text))} "


def _is_superseded_by(template: Template, other: Template) -> bool:
    """Whether `other` names another licence by saying all that `template` must, and more."""
    said = all(
        _normalise_phrase(phrase) in _normalise_phrase(other.text)
        for phrase in template.key_phrases
    )
    more = any(
        _normalise_phrase(phrase) not in _normalise_phrase(template.text)
        for phrase in other.key_phrases
    )
    return template.yields and other.label != template.label and said and more


def _build_weighted_template(
    template: Template, templates: Sequence[Template], idf: dict[str, float]
) -> dict:
    words = _tokenise(template.text)
    total = sum(idf[word] for word in words)
    return {
        "label": template.label,
        "slack": template.slack,
        "key_phrases": list(map(_normalise_phrase, template.key_phrases)),
        "pattern": template.pattern,
        "yields_to": [
            number
            for number, other in enumerate(templates)
            if _is_superseded_by(template, other)
        ],
        "words": [
            {"word": word, "offset": offset, "share": idf[word] / total}
            for offset, word in enumerate(words)
        ],
    }


def _build_postings(templates: list[dict], min_score: float) -> dict[str, list[dict]]:
    """Index each template's rarest words, so many that the rest cannot reach `min_score`.

    Every match therefore holds an indexed word, and the index loses none.
    """
    postings = defaultdict(list)
    for number, template in enumerate(templates):
        rest = 1.0
        for entry in sorted(template["words"], key=lambda entry: -entry["share"]):
            postings[entry["word"]].append(
                {"template": number, "offset": entry["offset"]}
            )
            rest -= entry["share"]
            if rest < min_score - 1e-6:
                break
    return postings


def _find_candidate_alignments(
    postings: dict[str, list[dict]], n_templates: int
) -> Column:
    """The distinct pairs of a `template` and the `start` that an indexed word implies for it."""
    words = F.col("words")
    index = constant(postings, _POSTINGS_SCHEMA)
    hits = F.transform(
        words, lambda word, position: F.when(word.isin(*postings), position)
    )

    # Each pair is packed into one number, since arrays of numbers are made distinct by hashing.
    def implied(position: Column) -> Column:
        return F.transform(
            index[words[position]],
            lambda post: (position - post["offset"]).cast("long") * n_templates
            + post["template"],
        )

    def unpacked(pair: Column) -> Column:
        template = F.pmod(pair, F.lit(n_templates))
        start = F.floor(pair / n_templates)
        return F.struct(
            template.cast("int").alias("template"), start.cast("int").alias("start")
        )

    pairs = F.array_distinct(F.flatten(F.transform(F.array_compact(hits), implied)))
    return F.transform(pairs, unpacked)


def _score_alignment(place: Column, template: Column) -> Column:
    """How well `template` fits at `place`. The score is null if a key phrase is missing."""
    start = place["start"]
    slack = template["slack"]
    n_words = F.size(template["words"])

    def around(first: Column, length: Column | int) -> Column:
        low = F.greatest(first - slack, F.lit(0))
        return F.slice(
            "words", low + 1, F.greatest(first + length + slack - low, F.lit(0))
        )

    def add_if_in_place(score: Column, entry: Column) -> Column:
        in_place = F.array_contains(around(start + entry["offset"], 1), entry["word"])
        return score + F.when(in_place, entry["share"]).otherwise(0.0)

    passage = F.concat(
        F.lit(" "), F.array_join(around(start, n_words), " "), F.lit(" ")
    )
    verified = F.forall(
        template["key_phrases"], lambda phrase: F.contains(passage, phrase)
    )
    verified &= template["pattern"].isNull() | F.regexp_like(
        "text", template["pattern"]
    )
    score = F.round(F.aggregate(template["words"], F.lit(0.0), add_if_in_place), 6)
    return F.struct(
        place["template"].alias("template"),
        start.alias("start"),
        slack.alias("slack"),
        template["label"].alias("label"),
        n_words.alias("n_words"),
        template["yields_to"].alias("yields_to"),
        F.when(verified, score).alias("score"),
    )


def _deduplicate_alignments(matches: Column) -> Column:
    """Of one template's alignments that lie within its slack of each other, keep the better."""

    def is_best(match: Column, position: Column) -> Column:
        def rivals(other: Column) -> Column:
            near = F.abs(other["start"] - match["start"]) <= match["slack"]
            return (other["template"] == match["template"]) & near

        before = F.get(matches, position - 1)
        after = F.get(matches, position + 1)
        beaten = rivals(before) & (before["score"] >= match["score"])
        beaten |= rivals(after) & (after["score"] > match["score"])
        return ~beaten.eqNullSafe(True)

    def placed(match: Column) -> Column:
        first_word = (
            F.greatest(match["start"], F.lit(0)).cast("bigint").alias("first_word")
        )
        fields = (match[name].alias(name) for name in (*_OUTPUT_FIELDS, "yields_to"))
        return F.struct(first_word, *fields)

    return F.sort_array(F.transform(F.filter(matches, is_best), placed))


def _drop_superseded_matches(places: Column, n_templates: int) -> Column:
    """Without the matches that yield to one that overlaps them, which is among their neighbours."""

    def end(match: Column) -> Column:
        return match["first_word"] + match["n_words"]

    def stands(match: Column, position: Column) -> Column:
        def prevails(other: Column) -> Column:
            start = F.greatest(match["first_word"], other["first_word"])
            shared = F.least(end(match), end(other)) - start
            is_longer = F.array_contains(match["yields_to"], other["template"])
            return is_longer & (2 * shared > match["n_words"])

        nearby = F.slice(
            places, F.greatest(position - n_templates, F.lit(1)), 2 * n_templates + 2
        )
        return ~F.exists(nearby, prevails)

    return F.transform(
        F.filter(places, stands), lambda match: match.dropFields("yields_to")
    )
