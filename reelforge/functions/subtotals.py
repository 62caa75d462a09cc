"""Grouping labels for rollup reports, where a row counts towards its own groups and a subtotal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_LABEL = "all"


def with_total(labels: Column) -> Column:
    """Return the distinct labels in an array, plus `TOTAL_LABEL`."""
    return F.array_union(F.coalesce(labels, F.array()), F.array(F.lit(TOTAL_LABEL)))


def year_periods(year: Column) -> Column:
    """Return a year's period labels: the zero-padded four-digit year and `TOTAL_LABEL`."""
    return F.array(F.lpad(year.cast("string"), 4, "0"), F.lit(TOTAL_LABEL))
