"""Expressions over structs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_fields_once(struct_col: Column) -> Column:
    """Expand a struct's fields into columns that are evaluated once per row.

    Predicate pushdown inlines a column's expression into each pushed filter, which then re-evaluates it.
    Using a generator prevents this, because Spark does not push down filters on generator output.
    """
    return F.inline(F.array(struct_col))
