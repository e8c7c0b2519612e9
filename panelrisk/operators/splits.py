"""Train/validation splits that prevent leakage: the two share neither loans nor months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.domain import KEY_COLUMNS, TARGETS, Target
from panelrisk.functions.dates import shift_month
from panelrisk.functions.hashing import percent_bucket, portable_random_key
from panelrisk.operators.ranking import top_k
from panelrisk.settings import Calendar


class LeakageError(ValueError):
    """Raised when a loan appears in both the training and validation splits."""


def period(calendar: Calendar) -> Column:
    """Return the `period` column: 'train' for labelled months and 'test' for later ones."""
    return F.expr(
        f"IF(reporting_month <= '{calendar.labelled_end}', 'train', 'test') AS period"
    )


def is_held_out(calendar: Calendar) -> Column:
    """Return a condition matching loans held out from training, based only on `loan_id`."""
    return percent_bucket("loan_id") >= calendar.train_percent


def in_train_split(calendar: Calendar) -> Column:
    """Return a condition matching training loans in the training months."""
    return calendar.train_months.condition & ~is_held_out(calendar)


def in_val_split(calendar: Calendar) -> Column:
    """Return a condition matching held-out loans in the labelled months after training."""
    return calendar.validation_months.condition & is_held_out(calendar)


def with_split(rows: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the loan's `bucket` and `loan_group`, and the row's `split`."""
    group_sql = f"IF(bucket < {calendar.train_percent}, 'train', 'val')"
    split_sql = f"""
        CASE WHEN reporting_month > '{calendar.labelled_end}' THEN 'test'
             WHEN loan_group = IF(reporting_month <= '{calendar.train_end}', 'train', 'val')
             THEN loan_group
             ELSE 'unused' END"""
    return (
        rows.withColumn("bucket", percent_bucket("loan_id"))
        .withColumn("loan_group", F.expr(group_sql))
        .withColumn("split", F.expr(split_sql))
    )


def require_disjoint(rows: DataFrame) -> None:
    """Raise LeakageError if any loan has rows in both the train and val `split`."""
    n_overlapping = (
        rows.groupBy("loan_id")
        .agg(F.expr("bool_or(split = 'train') AND bool_or(split = 'val') AS in_both"))
        .filter("in_both")
        .count()
    )
    if n_overlapping:
        raise LeakageError(
            f"{n_overlapping:,} loans are in both training and validation"
        )


def label_observed_sql(target: Target, as_of_month: str) -> str:
    """Return a SQL condition that the target's full horizon has elapsed by `as_of_month`."""
    return f"reporting_month <= '{shift_month(as_of_month, -target.horizon)}'"


def filter_observed_outcomes(
    rows: DataFrame, target: Target, as_of_month: str
) -> DataFrame:
    """Keep rows whose outcome was observed by `as_of_month`, and add the outcome as `label`."""
    observed_sql = (
        f"{target.label} IS NOT NULL AND {label_observed_sql(target, as_of_month)}"
    )
    return rows.filter(observed_sql).withColumn("label", F.col(target.label))


def training_rows(rows: DataFrame, target: Target, calendar: Calendar) -> DataFrame:
    """Return the train fold with `label`, using only outcomes observed by the training cutoff."""
    return filter_observed_outcomes(rows, target, calendar.train_end).filter(
        in_train_split(calendar)
    )


def validation_rows(rows: DataFrame, target: Target, calendar: Calendar) -> DataFrame:
    """Return the validation rows whose outcome is fully observed, with `label`."""
    return filter_observed_outcomes(rows, target, calendar.observed_end).filter(
        in_val_split(calendar)
    )


def with_calibration_folds(rows: DataFrame, model_columns: list[str]) -> DataFrame:
    """Add `fold`: 'calibrate' for the earlier half of the months, and 'holdout' for the rest.

    Months are split separately for each model, as identified by `model_columns`. The number of
    models is small and fixed, so the cutoffs are safe to broadcast.
    """
    months = rows.groupBy(model_columns).agg(
        F.expr("sort_array(collect_set(reporting_month)) AS months")
    )
    cutoffs = months.selectExpr(
        *model_columns, "months[int(size(months) / 2)] AS _first_holdout"
    )
    fold = F.expr("IF(reporting_month < _first_holdout, 'calibrate', 'holdout')")
    return (
        rows.join(F.broadcast(cutoffs), model_columns)
        .withColumn("fold", fold)
        .drop("_first_holdout")
    )


def target_folds(
    rows: DataFrame, calendar: Calendar, targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Return the `fold` (train, calibrate or holdout) and `label` per target and loan-month."""

    def unpivot_labels(split_filter: Column, as_of_month: str) -> DataFrame:
        labels_sql = ", ".join(
            f"'{target.name}', IF({label_observed_sql(target, as_of_month)}, {target.label}, NULL)"
            for target in targets
        )
        stack_sql = f"stack({len(targets)}, {labels_sql}) AS (target, label)"
        return (
            rows.filter(split_filter)
            .selectExpr(*KEY_COLUMNS, stack_sql)
            .filter("label IS NOT NULL")
        )

    columns = ["target", *KEY_COLUMNS, "fold", "label"]
    train = unpivot_labels(in_train_split(calendar), calendar.train_end)
    validation = unpivot_labels(in_val_split(calendar), calendar.observed_end)
    return (
        train.withColumn("fold", F.lit("train"))
        .select(columns)
        .unionByName(with_calibration_folds(validation, ["target"]).select(columns))
    )


def sample(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a deterministic sample of loan-months, numbered by `position`.

    For a given seed, a smaller sample is a prefix of a larger one.
    """
    keyed = rows.withColumn("_draw", portable_random_key(KEY_COLUMNS, seed))
    return top_k(keyed, ["_draw", *KEY_COLUMNS], size).drop("_draw")
