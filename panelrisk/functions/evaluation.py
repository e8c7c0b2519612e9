"""Helpers to avoid repeated evaluation of expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression for `withColumn` so it is evaluated only once per row.

    Spark inlines a regular column's expression into every filter and lambda that references it.
    Generators are not inlined, so this uses one that yields exactly one row.
    """
    return F.explode(F.array(expr))
