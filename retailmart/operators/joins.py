"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest

from retailmart.schema import EXACT, get_collation


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per value of ``on``.

    Adaptive query execution broadcasts a side if its runtime size allows, and otherwise splits
    skewed partitions across tasks. Splitting requires both sides to come directly from a shuffle,
    which is not true of a DataFrame just aggregated by the join key. Wrapping the key in
    ``greatest(key, key)`` hides that partitioning, so the skew join optimization still applies.
    """
    join_keys = _to_column_names(on)
    return df.join(
        lookup_df.withColumns({key: _wrap_join_key(key) for key in join_keys}),
        join_keys,
        how,
    )


def semi_join(df: DataFrame, other_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key occurs in ``other_df``, which may contain duplicate keys."""
    return lookup_join(
        df, other_df.select(_to_column_names(on)).distinct(), on, "left_semi"
    )


def rejoin_preserving_partitioning(
    df: DataFrame, enriched_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``enriched_df`` (``df`` plus extra columns) with the partitioning of ``df``.

    ``key_cols`` must form a unique, non-null key, and ``df`` should be partitioned by it. Its other
    columns are then shuffled only if the extra columns depend on them.
    """
    # Collated data is never stored partitioned by key, so there is no partitioning to preserve.
    if get_collation(df) != EXACT:
        return enriched_df
    extra_cols = [name for name in enriched_df.columns if name not in df.columns]
    return df.join(
        enriched_df.select(*key_cols, *extra_cols), list(key_cols), "left"
    ).select(enriched_df.columns)


@cache
def _wrap_join_key(key: str) -> Column:
    return greatest(key, key)


def _to_column_names(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
