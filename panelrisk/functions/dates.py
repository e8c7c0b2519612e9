"""Helpers for `YYYY-MM` month strings and timestamp strings. All are time zone independent."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelrisk.functions.literals import text

DAYS_PER_MONTH = 30.44  # average month length
MAX_MONTHS = 120_000  # number of months representable as YYYY-MM
MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


class MonthRange(NamedTuple):
    """An inclusive range of reporting months. A bound of None leaves that side unbounded."""

    first: str | None = None
    last: str | None = None

    @property
    def condition(self) -> Column:
        """A predicate that is true when `reporting_month` is within the range."""
        bounds = ((">=", self.first), ("<=", self.last))
        predicates = [
            f"reporting_month {op} {text(month)}" for op, month in bounds if month
        ]
        return F.expr(" AND ".join(predicates) or "true")


ALL_MONTHS = MonthRange()


def shift_month(month: str, n_months: int) -> str:
    """Return the month `n_months` after `month`.

    Shifting the constant in a comparison, rather than the column, allows predicate pushdown.
    """
    year, index = divmod(int(month[:4]) * 12 + int(month[5:]) - 1 + n_months, 12)
    return f"{year:04d}-{index + 1:02d}"


def to_month_index(month: str) -> Column:
    """Convert the SQL expression `month` to a month index, for differences and cheap aggregates."""
    return F.expr(
        f"int(substring({month}, 1, 4)) * 12 + int(substring({month}, 6, 2)) - 1"
    )


def format_month_index(index: str) -> Column:
    """Format a month index as `YYYY-MM`. This is the inverse of `to_month_index`."""
    return F.expr(
        f"concat(lpad({index} div 12, 4, '0'), '-', lpad({index} % 12 + 1, 2, '0'))"
    )


def try_parse_date(column: str) -> Column:
    """Parse `YYYY-MM-DD`, with optional `HH:MM:SS` after `T` or a space, to a date or null."""
    return F.when(
        F.col(column).rlike(_TIME_PATTERN), F.expr(f"try_cast({column} AS date)")
    )


def stale_months(month: str, updated_at: str) -> Column:
    """Return the months from `updated_at` to the start of `month`, or null if unparseable.

    The gap is floored to whole days first, so any time after midnight subtracts one day.
    """
    month_start = F.expr(f"try_cast({month} AS date)")
    past_midnight = F.expr(f"int(substring({updated_at}, 12) > '00:00:00')")
    return (
        F.datediff(month_start, try_parse_date(updated_at)) - past_midnight
    ) / DAYS_PER_MONTH
