"""Exact running totals and ranks per group, even when one group holds a third of all rows.

A Spark window processes each group in a single task. :func:`apply_skew_aware_window` does that for
non-skewed groups only. A hot group is split into ordered slices that are processed in parallel,
each offset by the totals of the preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    row_number,
    sequence,
    spark_partition_id,
)

from retailmart.functions.numbers import or_zero
from retailmart.operators.joins import lookup_join
from retailmart.schema import BIGINT
from retailmart.session import get_shuffle_partitions
from retailmart.storage.scratch import materialize

# Groups of up to this many rows are never split.
MIN_HOT_ROWS_SETTING = "spark.retailmart.window.minHotRows"
DEFAULT_MIN_HOT_ROWS = 100_000

# Use more slices than tasks so that hash partitioning distributes them evenly.
SLICES_PER_TASK = 4


@dataclass(frozen=True)
class UnslicedWindow:
    """Window measures for groups that fit in one task. Values and sort keys must be non-null."""

    by: str

    def running(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        value_col: str,
        last: Sequence[int] = (),
    ) -> DataFrame:
        """Add running aggregates of ``value_col``. ``order_by`` must have no ties within a group.

        ``position`` is 1-based, ``running_sum`` includes the current row, and ``group_rows``
        and ``group_sum`` cover the whole group. For each n in ``last``, ``sum_last_<n>`` is a
        rolling sum over the current row and up to n - 1 preceding rows.
        """
        window = Window.partitionBy(self.by).orderBy(*order_by)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {
            "group_rows": count("*").over(full_window),
            "group_sum": F.sum(value_col).over(full_window),
        }
        return df.withColumns(_running_measures(window, value_col, last) | totals)

    def rank(
        self, df: DataFrame, value_col: str, descending: bool = False
    ) -> DataFrame:
        """Add ``rank`` by ``value_col`` within each group. Ties share a rank and leave gaps."""
        window = Window.partitionBy(self.by).orderBy(
            desc(value_col) if descending else value_col
        )
        return df.withColumn("rank", F.rank().over(window).cast(BIGINT))

    def sum_to_date(self, df: DataFrame, date_col: str, value_col: str) -> DataFrame:
        """Add ``sum_to_date``: the group's cumulative sum by ``date_col``, including ties."""
        window = Window.partitionBy(self.by).orderBy(date_col)
        return df.withColumn("sum_to_date", F.sum(value_col).over(window))


@dataclass(frozen=True)
class SlicedWindow:
    """The same measures as :class:`UnslicedWindow`, for the few groups too large for one task."""

    by: str
    slices: int

    def running(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        value_col: str,
        last: Sequence[int] = (),
    ) -> DataFrame:
        partitioned = df.repartitionByRange(self.slices, self.by, *order_by)
        # Range boundaries are sampled, so materialize to give every consumer the same slices.
        sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))

        # These broadcasts hold a few rows per slice, so they scale with task count, not data size.
        offsets = broadcast(self._offsets(sliced, value_col))
        slice_window = Window.partitionBy(self.by, "_slice").orderBy(*order_by)
        result = (
            sliced.withColumns(_running_measures(slice_window, value_col, last))
            .join(offsets, [self.by, "_slice"])
            .withColumn("position", col("position") + col("_rows_before"))
            .withColumn("running_sum", col("running_sum") + col("_sum_before"))
        )
        for n in last:
            sum_col = f"sum_last_{n}"
            carryover = broadcast(
                self._carried_over(sliced, offsets, order_by, value_col, n)
            )
            result = (
                result.join(carryover, [self.by, "position"], "left")
                .withColumn(sum_col, col(sum_col) + or_zero("_carried"))
                .drop("_carried")
            )
        return _align_schema(
            result, UnslicedWindow(self.by).running(df, order_by, value_col, last)
        )

    def rank(
        self, df: DataFrame, value_col: str, descending: bool = False
    ) -> DataFrame:
        higher_count = col("group_sum") - col("running_sum")
        lower_count = col("running_sum") - col("_step")
        rank = ((higher_count if descending else lower_count) + 1).alias("rank")
        ranks = self._steps(df, value_col, count("*")).select(self.by, value_col, rank)
        return lookup_join(df, ranks, [self.by, value_col])

    def sum_to_date(self, df: DataFrame, date_col: str, value_col: str) -> DataFrame:
        total = col("running_sum").alias("sum_to_date")
        totals = self._steps(df, date_col, F.sum(value_col)).select(
            self.by, date_col, total
        )
        result = lookup_join(df, totals, [self.by, date_col])
        return _align_schema(
            result, UnslicedWindow(self.by).sum_to_date(df, date_col, value_col)
        )

    def _steps(self, df: DataFrame, order_col: str, agg_expr: Column) -> DataFrame:
        """Compute running totals per sort key, pre-aggregating ties so they cannot cause skew."""
        aggregated = df.groupBy(self.by, order_col).agg(agg_expr.alias("_step"))
        return apply_skew_aware_window(
            aggregated,
            self.by,
            lambda subset, strategy: strategy.running(subset, [order_col], "_step"),
        )

    def _offsets(self, sliced: DataFrame, value_col: str) -> DataFrame:
        """Return each slice's start and end offsets within its group, plus the group totals."""
        group_window = Window.partitionBy(self.by)
        running_window = group_window.orderBy("_slice")
        return (
            sliced.groupBy(self.by, "_slice")
            .agg(count("*").alias("_rows"), F.sum(value_col).alias("_sum"))
            .select(
                self.by,
                "_slice",
                (F.sum("_rows").over(running_window) - col("_rows")).alias(
                    "_rows_before"
                ),
                (F.sum("_sum").over(running_window) - col("_sum")).alias("_sum_before"),
                F.sum("_rows").over(running_window).alias("_end"),
                F.sum("_rows").over(group_window).alias("group_rows"),
                F.sum("_sum").over(group_window).alias("group_sum"),
            )
        )

    def _carried_over(
        self,
        sliced: DataFrame,
        offsets: DataFrame,
        order_by: Sequence[str],
        value_col: str,
        n: int,
    ) -> DataFrame:
        """Return the contribution of earlier slices to each position's ``n``-row rolling sum."""
        reverse_window = Window.partitionBy(self.by, "_slice").orderBy(
            *map(desc, order_by)
        )
        target_positions = sequence(col("_end") + 1, col("_end") + n - col("_from_end"))
        return (
            sliced.withColumn("_from_end", row_number().over(reverse_window))
            .filter(col("_from_end") < n)
            .join(offsets, [self.by, "_slice"])
            .withColumn("position", explode(target_positions))
            .groupBy(self.by, "position")
            .agg(F.sum(value_col).alias("_carried"))
        )


WindowStrategy = UnslicedWindow | SlicedWindow


def apply_skew_aware_window(
    df: DataFrame,
    group_col: str,
    window_fn: Callable[[DataFrame, WindowStrategy], DataFrame],
) -> DataFrame:
    """Apply ``window_fn(df, strategy)``, choosing the strategy by group size.

    ``group_col`` must be non-null. ``df`` is materialized to scratch storage so that group sizes
    can be measured first without recomputing it.
    """
    df = materialize(df)
    hot_groups = find_hot_groups(df, group_col)
    if not hot_groups:
        return window_fn(df, UnslicedWindow(group_col))
    num_tasks = math.ceil(
        sum(hot_groups.values()) * get_shuffle_partitions(df.sparkSession)
    )
    is_hot = col(group_col).isin(list(hot_groups))
    unsliced = window_fn(df.filter(~is_hot), UnslicedWindow(group_col))
    sliced = window_fn(
        df.filter(is_hot), SlicedWindow(group_col, SLICES_PER_TASK * num_tasks)
    )
    return unsliced.unionByName(sliced)


def find_hot_groups(df: DataFrame, group_col: str) -> dict[object, float]:
    """Map each hot group to its fraction of all rows.

    A hot group exceeds one task's share of the rows, so there are fewer hot groups than tasks.
    """
    spark = df.sparkSession
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    total_rows = df.count()
    if total_rows <= min_hot_rows:
        return {}
    threshold = max(min_hot_rows, total_rows // get_shuffle_partitions(spark))
    group_sizes = df.groupBy(group_col).count().filter(col("count") > threshold)
    return {group: size / total_rows for group, size in group_sizes.collect()}


def _running_measures(
    window: WindowSpec, value_col: str, last: Sequence[int]
) -> dict[str, Column]:
    def sum_from(start: int) -> Column:
        return F.sum(value_col).over(window.rowsBetween(start, Window.currentRow))

    return {
        "position": row_number().over(window).cast(BIGINT),
        "running_sum": sum_from(Window.unboundedPreceding),
        **{f"sum_last_{n}": sum_from(1 - n) for n in last},
    }


def _align_schema(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Cast ``df`` to the schema of ``reference_df``, since adding partial sums widens decimals."""
    return df.select(
        [col(field.name).cast(field.dataType) for field in reference_df.schema]
    )
