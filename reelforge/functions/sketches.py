"""Fixed-size sketches for approximate aggregation, avoiding the full shuffle of an exact result."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 buckets take at most 16 kB and give a standard error of 0.8%.
_BUCKET_BITS = 14


def build_hll_sketch(values: Column) -> Column:
    """Build a HyperLogLog sketch of distinct non-null values, mergeable with `hll_union_agg`."""
    return F.hll_sketch_agg(values, _BUCKET_BITS)


def estimate_distinct_count(sketch: Column, row_count: Column) -> Column:
    """Return the sketch's distinct count estimate, capped at its input `row_count`."""
    return F.least(F.hll_sketch_estimate(sketch), row_count)
