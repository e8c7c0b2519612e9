"""Mixing a corpus to target weights over domains that documents belong to by degrees.

A hashed naive Bayes classifier, learnt from a labelled table, gives each document its chance of
each domain. A document of n tokens that is drawn at the rate r is expected to add r * n * chance
tokens to a domain. The rates are fitted so that those totals meet the targets. Everything runs in
built-in functions, and only one number per domain and step is collected.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.hashing import uniform
from panelrisk.llm.joins import quoted_columns, join_verdicts
from panelrisk.llm.sampling import stratified_sample
from panelrisk.llm.text import row_key, whole_text
from panelrisk.runtime import materialize

MAX_WEIGHTS = 2**22  # the classifier is broadcast: 32 MiB of doubles at most
OTHER_DOMAIN = "(other)"  # all labelled domains that the mixture does not name
_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class MixtureConfig:
    """The wanted weight of each domain, and how the mix is fitted and drawn."""

    weights: Mapping[str, float]
    size: float = 1.0  # tokens of the mix, as a multiple of the tokens of the corpus
    max_rate: float = (
        math.inf
    )  # how often a document may be repeated, even if a target is missed
    seed: int = 0
    max_examples: int = (
        20_000  # labelled rows that the classifier learns from, of all domains
    )
    n_buckets: int = 2**16
    max_steps: int = 200
    tolerance: float = 1e-5  # on each domain's tokens, as a share of the corpus

    def __post_init__(self):
        if not self.weights or min(self.weights.values()) < 0 or self.size < 0:
            raise ValueError(
                "a mixture needs weights and a size, none of them negative"
            )
        if self.max_steps < 1:
            raise ValueError("the fit needs a step")
        if (len(self.weights) + 1) * self.n_buckets > MAX_WEIGHTS:
            raise ValueError(f"domains times buckets may be at most {MAX_WEIGHTS:,}")


def compute_mixing_rates(
    docs: DataFrame, labelled: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """How often to draw each document so that the expected tokens per domain meet the weights.

    `labelled` has `doc_id`, `text` and `domain`. Its domains without a weight are learnt as OTHER,
    whose target is 0. Weighted domains of which it holds no word are left out and the other weights
    are scaled up; with none left, every rate is the mixture's size. Targets that no rates can meet
    are approached by least squares.

    Tokens are runs between ASCII white space, in the whole text however long. A null, empty or
    blank text has none and gets the rate 0. Repeated rows each count and come back alike, and a
    null id is an id like any other. Other columns are ignored, and no rows give no rows.

    Returns `doc_id`, `n_tokens`, `posteriors` (domain and chance), the likeliest `domain` (the
    first by name in a tie), `rate` and `n_copies`, a repeatable draw whose mean is the rate. Every
    row also has the `gap` and `converged` of `fit_rates`.
    """
    rated = _assign_sampling_rates(docs, labelled, mixture)
    rows = rated.withColumn("copy", F.expr("explode(sequence(1, repeats))"))
    drawn = ["domain", "rate", "n_copies", "gap", "converged"]
    return rows.select("row_key.doc_id", "n_tokens", "posteriors", *drawn)


def mix_corpus(
    docs: DataFrame, labelled: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """The mixed corpus: each row of `docs` as often as `mixing_rates` draws it.

    `domain`, `rate` and `copy_no` (from 1) are added or replaced; all other columns stay.
    """
    drawn = _assign_sampling_rates(docs, labelled, mixture).filter("n_copies > 0")
    docs = docs.drop("domain", "rate", "copy_no")
    rows, draw = join_verdicts(
        docs, drawn.select("row_key", "domain", "rate", "n_copies"), "inner"
    )
    return rows.select(
        *quoted_columns(docs),
        draw["domain"].alias("domain"),
        draw["rate"].alias("rate"),
        F.explode(F.sequence(F.lit(1), draw["n_copies"])).alias("copy_no"),
    )


def fit_rates(
    members: DataFrame, shares: Sequence[float], mixture: MixtureConfig
) -> DataFrame:
    """Add a `rate` to stored rows with a `mass` of tokens and one of `chances` for each share.

    Accelerated projected gradient descent minimises the sum over domains of (expected - wanted
    tokens)^2 / present tokens, over rates from 0 to `max_rate`. That scaling bounds the curvature
    by 1, so the step needs no tuning. It starts from equal rates, and so ends near them. Each step
    is one aggregation.

    Also adds the widest `gap` that is left between a domain's expected and wanted tokens, as a
    share of the corpus, and whether the descent had `converged` before `max_steps` ended it.
    """
    chances = [F.col("chances")[number] for number in range(len(shares))]

    def expected_tokens(rows: DataFrame, rate: Column) -> list[float]:
        totals = rows.agg(
            F.array(*(F.sum(F.col("mass") * rate * chance) for chance in chances))
        )
        return [total or 0.0 for total in totals.first()[0]]

    start = F.when(F.col("mass") > 0, float(mixture.size)).otherwise(0.0)
    rows = members.withColumns({"rate": start, "ahead": start})
    present = expected_tokens(members, F.lit(1)) if shares else []
    if not (n_tokens := sum(present)):
        return rows.drop("ahead").withColumns(
            {"gap": F.lit(0.0), "converged": F.lit(True)}
        )
    wanted = [share * mixture.size * n_tokens for share in shares]
    expected, last_loss, run = (
        [mixture.size * tokens for tokens in present],
        math.inf,
        0,
    )

    for step in range(1, mixture.max_steps + 1):
        gaps = [have - want for have, want in zip(expected, wanted)]
        slopes = [gap / max(tokens, 1.0) for gap, tokens in zip(gaps, present)]
        loss = math.sumprod(gaps, slopes)
        run = run + 1 if loss < last_loss else 1
        last_loss = loss
        gradient = sum(chance * slope for chance, slope in zip(chances, slopes))
        descended = F.greatest(F.col("ahead") - gradient, F.lit(0.0))
        projected = F.when(
            F.col("mass") > 0, F.least(descended, F.lit(float(mixture.max_rate)))
        )
        rows = rows.withColumns(
            {"before": F.col("rate"), "rate": projected.otherwise(0.0)}
        )
        momentum = (F.col("rate") - F.col("before")) * ((run - 1) / (run + 2))
        rows = rows.withColumn("ahead", F.col("rate") + momentum).drop("before")
        if step % _STEPS_PER_CHECKPOINT == 0:
            rows = materialize(rows)
        previous, expected = expected, expected_tokens(rows, F.col("ahead"))
        stalled = math.dist(previous, expected) <= 0.01 * mixture.tolerance * n_tokens
        if converged := stalled or max(map(abs, gaps)) <= mixture.tolerance * n_tokens:
            break
    reached = expected_tokens(rows, F.col("rate"))
    gap = max(abs(have - want) for have, want in zip(reached, wanted)) / n_tokens
    return rows.drop("ahead").withColumns(
        {"gap": F.lit(gap), "converged": F.lit(converged)}
    )


def _assign_sampling_rates(
    docs: DataFrame, labelled: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    domains, classifier = _fit_classifier(labelled, mixture)
    members = materialize(
        _predict_domain_probabilities(docs, classifier, len(domains), mixture.n_buckets)
    )
    weights = [mixture.weights.get(domain, 0.0) for domain in domains]
    shares = [weight / sum(weights) for weight in weights] if any(weights) else []

    names = F.array(*map(F.lit, domains)).cast("array<string>")
    posteriors = F.zip_with(
        names,
        "chances",
        lambda name, p: F.struct(name.alias("domain"), p.alias("chance")),
    )
    likeliest = F.array_position("chances", F.array_max("chances")).cast("int") - 1
    n_copies = F.floor(F.col("rate") + uniform("row_key", F.lit(mixture.seed)))
    return fit_rates(members, shares, mixture).withColumns(
        {
            "posteriors": posteriors,
            "domain": F.get(names, likeliest),
            "n_copies": n_copies,
        }
    )


def _hash_tokens(docs: DataFrame, key: Column, n_buckets: int) -> DataFrame:
    """A row for each piece of text between white space. Only an empty piece has no `bucket`."""
    split = docs.select(key, F.split(whole_text(), r"\s+").alias("pieces"))
    pieces = split.select(
        split.columns[0], F.posexplode("pieces").alias("position", "piece")
    )
    bucket = F.when(F.col("piece") != "", F.pmod(F.hash("piece"), F.lit(n_buckets)))
    return pieces.withColumn("bucket", bucket)


def _fit_classifier(
    labelled: DataFrame, mixture: MixtureConfig
) -> tuple[list[str], DataFrame]:
    """The domains that have examples, and each bucket's add-one log-likelihood under each."""
    names = sorted({OTHER_DOMAIN, *mixture.weights})
    domain = F.when(F.col("domain").isin(names), F.col("domain")).otherwise(
        OTHER_DOMAIN
    )
    known = labelled.filter("domain IS NOT NULL").select(
        "doc_id", "text", domain.alias("domain")
    )
    worded = known.filter(whole_text().rlike(r"\S"))
    examples = stratified_sample(worded, "domain", mixture.max_examples)
    tokens = _hash_tokens(examples, F.col("domain"), mixture.n_buckets).filter(
        "bucket IS NOT NULL"
    )
    by_domain = F.array(*(F.count_if(F.col("domain") == name) for name in names))
    counts = materialize(tokens.groupBy("bucket").agg(by_domain.alias("counts")))
    totals = counts.agg(*(F.sum(F.col("counts")[i]) for i in range(len(names)))).first()
    n_used = counts.count()

    seen = [number for number, total in enumerate(totals) if total]
    logs = (F.log((F.col("counts")[i] + 1) / (totals[i] + n_used)) for i in seen)
    classifier = counts.select(
        "bucket", F.array(*logs).cast("array<double>").alias("logs")
    )
    return [names[number] for number in seen], classifier


def _predict_domain_probabilities(
    docs: DataFrame, classifier: DataFrame, n_domains: int, n_buckets: int
) -> DataFrame:
    """Each distinct row's `chances`. Its tokens are summed in the task that read them.

    Words are far from independent, so log-likelihoods are divided by the root of their number.
    Without that, every document of some length would belong to one domain entirely.
    """
    tokens = _hash_tokens(docs, row_key(), n_buckets).join(
        F.broadcast(classifier), "bucket", "left"
    )
    sums = (F.coalesce(F.sum(F.col("logs")[i]), F.lit(0.0)) for i in range(n_domains))
    summed = tokens.groupBy("row_key.doc_id", "row_key.text_hash").agg(
        F.count_if(F.col("position") == 0).alias("repeats"),
        F.count("bucket").alias("mass"),
        F.array(*sums).cast("array<double>").alias("logs"),
    )
    scaled = "(x - array_max(logs)) / sqrt(greatest(mass, 1) * repeats)"
    return summed.withColumn(
        "odds", F.expr(f"transform(logs, x -> exp({scaled}))")
    ).selectExpr(
        "struct(doc_id, text_hash) AS row_key",
        "repeats",
        "mass",
        "mass DIV repeats AS n_tokens",
        "transform(odds, x -> x / aggregate(odds, 0D, (total, y) -> total + y)) AS chances",
    )
