"""Approximate distinct counts using bounded-size Theta sketches that can be stored and merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from retailmart.functions.columns import ColumnOrName

# A sketch retains the 2^14 smallest hashes (128 KB). Counts are exact up to that cardinality and
# have a standard error of 0.8% above it, regardless of input order.
SKETCH_SIZE_LOG2 = 14


def sketch_agg(value: ColumnOrName) -> Column:
    """Aggregate a group's values into a Theta sketch. Values must be non-null."""
    # Sketches ignore empty strings, so hash first to count them like any other ID.
    return theta_sketch_agg(xxhash64(value), SKETCH_SIZE_LOG2)


def sketch_union_agg(sketch: ColumnOrName) -> Column:
    """Aggregate a group's sketches into their union."""
    return theta_union_agg(sketch, SKETCH_SIZE_LOG2)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Estimate the number of distinct values from a sketch."""
    return theta_sketch_estimate(sketch)
