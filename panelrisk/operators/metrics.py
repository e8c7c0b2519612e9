"""Evaluation metrics for any number of models in a single job.

A scored table has non-null `score` and `label` (0 or 1) columns, plus grouping columns that
identify each row's model and segment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.domain import (
    PROBABILITY_COLUMNS,
    KEY_COLUMNS,
    MODEL_FAMILIES,
    STATES,
    TARGETS,
    Target,
)
from panelrisk.functions.literals import double
from panelrisk.functions.numeric import round_for_ranking
from panelrisk.operators.quantiles import with_decile_bins
from panelrisk.operators.ranking import with_running_totals
from panelrisk.operators.splits import label_observed_sql
from panelrisk.settings import Calendar

# The grouping columns that identify a model.
MODEL_KEY = ["target", "model"]

TARGET_PRECISION = 0.9
CHAMPION_MARGIN = (
    0.02  # the baseline must beat the trees' AUC by more than this to be champion
)
MIN_PROBABILITY = 1e-6  # keeps log loss finite for confidently wrong predictions

# Two sketches of 500 quantiles, each with rank error up to 1/5000, bound the AUC error at 0.0025.
_SKETCH_POINTS = 500
_SKETCH_ACCURACY = 5000


def logged_scores(
    score_log: DataFrame,
    calendar: Calendar,
    targets: Sequence[Target] = TARGETS,
    families: Sequence[str] = MODEL_FAMILIES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot a labelled score log into a scored table with `target` and `model` columns.

    Rows whose outcome has not been observed over the target's full horizon are excluded.
    """
    score_structs = ", ".join(
        f"""struct('{target.name}' AS target, '{family}' AS model,
                   IF({label_observed_sql(target, calendar.observed_end)}, {target.label}, NULL) AS label,
                   {family}_{target.name} AS score)"""
        for target in targets
        for family in families
    )
    scored_df = score_log.selectExpr(
        f"inline(array({score_structs}))", *KEY_COLUMNS, *keep
    )
    return scored_df.filter("label IS NOT NULL AND score IS NOT NULL")


def threshold_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves: one row per distinct score, highest first."""
    return _count_by_threshold(scored_df, group_cols).selectExpr(
        *group_cols,
        "position_upto AS position",
        "score AS threshold",
        "positives_upto AS true_positives",
        "n_upto - positives_upto AS false_positives",
        "positives_upto / n_upto AS precision",
        "try_divide(positives_upto, positives_total) AS recall",
        "try_divide(n_upto - positives_upto, n_total - positives_total) AS false_positive_rate",
    )


def ranking_metrics(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact metrics per group, without binning.

    Returns `n`, `base_rate`, `mean_score`, `brier`, and four metrics that are null unless both
    classes are present: `roc_auc` (ties count half), `pr_auc` (average precision), `f1_best` and
    `recall_at_p90`.
    """
    return (
        _count_by_threshold(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(*_ranking_aggregates())
    )


def binary_metrics(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `ranking_metrics` plus `precision_top10`, the precision in the top score decile.

    The cutoff can fall among tied scores, so rows are ranked individually with ties broken by key.
    """
    ranked_df = with_running_totals(
        scored_df.select(*group_cols, "score", "label", *KEY_COLUMNS),
        [F.desc("score"), *KEY_COLUMNS],
        {"positives": "label", "n": "1"},
        group_cols,
    )
    running_total_cols = ("positives_upto", "positives_total", "n_upto", "n_total")
    thresholds = ranked_df.groupBy(*group_cols, "score").agg(
        F.expr("sum(label) AS positives"),
        F.expr("count(*) AS n"),
        F.expr(
            "sum(IF(n_upto <= greatest(n_total div 10, 1), label, 0)) AS top_positives"
        ),
        *(F.expr(f"max({name}) AS {name}") for name in running_total_cols),
    )
    precision_top10 = F.expr(
        "sum(top_positives) / greatest(max(n_total) div 10, 1) AS precision_top10"
    )
    return thresholds.groupBy(*group_cols).agg(*_ranking_aggregates(), precision_top10)


def approximate_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC per group to within 0.0025, from one aggregate that shuffles only sketches.

    Each class is approximated by evenly spaced quantiles of its scores. Unlike fixed bins, this
    bounds the error regardless of the score distribution.
    """
    fractions = ", ".join(
        double((k + 0.5) / _SKETCH_POINTS) for k in range(_SKETCH_POINTS)
    )
    class_quantiles = scored_df.groupBy(*group_cols, "label").agg(
        F.count("*").alias("n_class"),
        F.expr(
            f"percentile_approx(score, array({fractions}), {_SKETCH_ACCURACY}) AS points"
        ),
    )
    points = class_quantiles.select(
        *group_cols, "label", "n_class", F.explode("points").alias("score")
    )
    # Count lower-ranked negatives under both tie-break orders, so ties count half in the average.
    negatives_below = [
        F.expr("sum(1 - label)").over(
            Window.partitionBy(*group_cols).orderBy("score", tie_break)
        )
        for tie_break in (F.asc("label"), F.desc("label"))
    ]
    positives, negatives = (f"max(IF(label = {label}, n_class, 0))" for label in (1, 0))
    return (
        points.withColumn("beaten", (negatives_below[0] + negatives_below[1]) / 2)
        .groupBy(*group_cols)
        .agg(
            F.expr(f"{positives} + {negatives} AS n"),
            F.expr(f"{positives} AS n_positive"),
            F.expr(
                f"""IF(min(label) < max(label), sum(label * beaten) / {_SKETCH_POINTS**2}, NULL)
                    AS roc_auc"""
            ),
        )
    )


def reliability_curve(
    df: DataFrame, probability_col: str, group_cols: list[str]
) -> DataFrame:
    """Compute mean predicted probability and observed rate by decile. Tied values share a bin."""
    counts = df.groupBy(
        *group_cols, round_for_ranking(F.col(probability_col)).alias("value")
    ).agg(F.count("*").alias("n_rows"), F.sum("label").alias("positives"))
    bins = (
        with_decile_bins(counts, group_cols, "n_rows")
        .groupBy(*group_cols, "bin_no")
        .agg(
            F.expr("sum(n_rows) AS n"),
            F.expr("sum(value * n_rows) / sum(n_rows) AS mean_pred"),
            F.expr("sum(positives) / sum(n_rows) AS obs_rate"),
        )
    )
    bin_rank = F.row_number().over(Window.partitionBy(group_cols).orderBy("bin_no"))
    return bins.withColumn("bin_no", bin_rank)


def choose_champions(metrics: DataFrame) -> DataFrame:
    """Pivot `roc_auc` to one column per model family and select each target's `champion`."""
    aucs = metrics.groupBy("target").agg(
        *(
            F.expr(f"max(IF(model = '{m}', roc_auc, NULL)) AS {m}_auc")
            for m in MODEL_FAMILIES
        )
    )
    champion = (
        f"IF(linear_auc - trees_auc > {double(CHAMPION_MARGIN)}, 'linear', 'trees')"
    )
    return aucs.withColumn("champion", F.expr(champion))


def calibration_gain(calibrated_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the Brier score on the holdout fold before and after calibration."""
    return (
        calibrated_df.filter("fold = 'holdout'")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_holdout"),
            F.expr("avg(pow(score - label, 2)) AS brier_raw"),
            F.expr("avg(pow(calibrated - label, 2)) AS brier_calibrated"),
        )
    )


def next_state_metrics(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute log loss, accuracy and macro F1 of `PROBABILITY_COLUMNS` against `next_state`.

    The prediction is the most probable state, with ties broken alphabetically. Macro F1 averages
    over the states that are observed or predicted.
    """
    state_cols = sorted(zip(STATES, PROBABILITY_COLUMNS))
    argmax_cases = " ".join(
        f"WHEN {prob_col} THEN '{state}'" for state, prob_col in state_cols
    )
    true_prob_cases = " ".join(
        f"WHEN '{state}' THEN {prob_col}" for state, prob_col in state_cols
    )
    prediction = F.expr(
        f"CASE greatest({', '.join(PROBABILITY_COLUMNS)}) {argmax_cases} END AS guess"
    )
    confusion_matrix = df.groupBy(*group_cols, "next_state", prediction).agg(
        F.count("*").alias("n_rows"),
        F.expr(
            f"-sum(ln(greatest(CASE next_state {true_prob_cases} END, {double(MIN_PROBABILITY)}))) AS loss"
        ),
    )
    # Counting each cell under both its actual and predicted state gives 2 TP + FP + FN per state.
    state_totals = (
        confusion_matrix.selectExpr("*", "explode(array(next_state, guess)) AS state")
        .groupBy(*group_cols, "state")
        .agg(
            F.expr("sum(n_rows) AS mentions"),
            F.expr("sum(IF(guess = next_state, n_rows, 0)) AS hits"),
            F.expr("sum(loss) AS loss"),
        )
    )
    return state_totals.groupBy(*group_cols).agg(
        F.expr("sum(mentions) div 2 AS n"),
        F.expr("sum(loss) / sum(mentions) AS log_loss"),
        F.expr("sum(hits) / sum(mentions) AS accuracy"),
        F.expr("avg(hits / mentions) AS macro_f1"),
    )


def _count_by_threshold(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows and positives per distinct score, with running totals by descending score."""
    counts = scored_df.groupBy(*group_cols, "score").agg(
        F.expr("sum(label) AS positives"), F.expr("count(*) AS n")
    )
    sum_exprs = {"positives": "positives", "n": "n", "position": "1"}
    return with_running_totals(counts, [F.desc("score")], sum_exprs, group_cols)


def _ranking_aggregates() -> list[Column]:
    """Build the aggregate expressions that compute ranking metrics from per-threshold counts."""
    precision = "positives_upto / n_upto"
    recall = "try_divide(positives_upto, positives_total)"
    n_pairs = "max(double(positives_total) * (n_total - positives_total))"
    two_class_metrics = {
        "roc_auc": f"try_divide(sum((n - positives) * (positives_upto - positives / 2)), {n_pairs})",
        "pr_auc": f"try_divide(sum(positives * ({precision})), sum(positives))",
        "f1_best": "max(2 * positives_upto / (n_upto + positives_total))",
        "recall_at_p90": f"max(IF({precision} >= {double(TARGET_PRECISION)}, {recall}, 0D))",
    }
    has_both_classes = "bool_or(positives_total BETWEEN 1 AND n_total - 1)"
    squared_errors = "positives * pow(1 - score, 2) + (n - positives) * pow(score, 2)"
    metric_exprs = {
        "n": "sum(n)",
        "base_rate": "sum(positives) / sum(n)",
        "mean_score": "sum(n * score) / sum(n)",
        "brier": f"sum({squared_errors}) / sum(n)",
        **{
            name: f"IF({has_both_classes}, {expr}, NULL)"
            for name, expr in two_class_metrics.items()
        },
    }
    return [F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()]
