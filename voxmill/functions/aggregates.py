"""Aggregate expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum a value over the rows matching an optional condition. An empty sum is 0, not null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.zeroifnull(F.sum(value if condition is None else F.when(condition, value)))


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a composite sort key that orders by each column ascending, with nulls last."""
    return F.struct(
        *(part for name in columns for part in (F.isnull(name), F.col(name)))
    )
