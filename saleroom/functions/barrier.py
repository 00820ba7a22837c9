"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def optimization_barrier(expr: Column) -> Column:
    """Wrap an expression in a generator so Catalyst cannot inline it into downstream filters and joins."""
    return explode(array(expr))
