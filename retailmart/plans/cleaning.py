"""Clean staged rows into base table rows.

Every table goes through the same steps, configured by its :class:`CleaningRule`:

1. *drop* rows that are unusable because an essential field is missing;
2. *quarantine* rows missing a field that the base table requires but that could be backfilled;
3. deduplicate by key and fill in defaults.

If a rule sets ``highest``, deduplication keeps the version with the highest value in that column.
Otherwise all versions of a key must match, and if they conflict, all of them are quarantined.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from retailmart import tables
from retailmart.functions.columns import any_null
from retailmart.functions.dates import placeholder_to_null
from retailmart.functions.numbers import or_zero
from retailmart.functions.text import blank_to_null, fold_case
from retailmart.operators.dedup import (
    deduplicate_by_preference,
    preference,
    deduplicate_with_conflict_flag,
)
from retailmart.operators.joins import lookup_join
from retailmart.operators.merge import ACTION, INSERTED, UNCHANGED, UPDATED
from retailmart.schema import STRING_ARRAY, Field, Table

CONFLICT_REASON = "conflicting_versions"
# Metadata column listing which columns of a stored row were null in the source.
DEFAULTED_COLUMNS = "defaulted_columns"

# Returns the cleaned rows of a base table, either from storage or computed on the fly.
BaseTableReader = Callable[[Table], DataFrame]


@dataclass(frozen=True)
class CleaningRule:
    """Cleaning configuration for one table."""

    table: Table
    drop_without: tuple[str, ...]
    quarantine_without: tuple[str, ...] = ()
    highest: str | None = None
    defaults: Mapping[str, str | int] = field(default_factory=dict)
    placeholder_dates: tuple[str, ...] = ()
    blank_texts: tuple[str, ...] = ()

    @property
    def can_quarantine(self) -> bool:
        return not self.highest or bool(self.quarantine_without)

    @property
    def remembers_defaults(self) -> bool:
        """Whether the ranking column has a default that a merge could mistake for a real value."""
        return self.highest in self.defaults

    @property
    def stored(self) -> Table:
        """The table definition, including any metadata column needed by later merges."""
        extended_table = self.table.extended(Field(DEFAULTED_COLUMNS, STRING_ARRAY))
        return extended_table if self.remembers_defaults else self.table

    @cached_property
    def dropped(self) -> Column:
        return any_null(self.drop_without)

    @cached_property
    def incomplete(self) -> Column:
        return ~self.dropped & any_null(self.quarantine_without)

    @cached_property
    def eligible(self) -> Column:
        """Predicate for rows that are neither dropped nor incomplete."""
        return ~any_null(self.drop_without + self.quarantine_without)

    def fill(self, df: DataFrame) -> DataFrame:
        """Fill in defaults and convert missing-value placeholders to null."""
        return df.withColumns(
            {c: self._filled[c] for c in df.columns if c in self._filled}
        )

    @cached_property
    def _filled(self) -> dict[str, Column]:
        return {
            **{
                name: coalesce(name, lit(value))
                for name, value in self.defaults.items()
            },
            **{name: placeholder_to_null(name) for name in self.placeholder_dates},
            **{name: blank_to_null(name) for name in self.blank_texts},
        }


_RULES = (
    CleaningRule(
        tables.ORDERS,
        drop_without=(
            "order_id",
            "customer_id",
            "order_purchase_timestamp",
            "order_estimated_delivery_date",
        ),
        defaults={"order_status": "unknown"},
        placeholder_dates=(
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
        ),
    ),
    CleaningRule(
        tables.CUSTOMERS,
        drop_without=("customer_id", "customer_unique_id", "customer_state"),
        quarantine_without=("customer_zip_code_prefix",),
        defaults={"customer_city": "Unknown"},
    ),
    CleaningRule(
        tables.PRODUCTS,
        drop_without=("product_id",),
        defaults=dict.fromkeys(tables.PRODUCT_MEASURES, 0),
    ),
    CleaningRule(
        tables.SELLERS,
        drop_without=("seller_id", "seller_state"),
        quarantine_without=("seller_zip_code_prefix",),
        defaults={"seller_city": "Unknown"},
    ),
    CleaningRule(
        tables.ORDER_ITEMS,
        drop_without=("order_id", "product_id", "seller_id", "shipping_limit_date"),
        quarantine_without=("order_item_id",),
        highest="shipping_limit_date",
        defaults={"price": 0, "freight_value": 0},
    ),
    CleaningRule(
        tables.ORDER_PAYMENTS,
        drop_without=("order_id",),
        quarantine_without=("payment_sequential",),
        highest="payment_value",
        defaults={
            "payment_type": "unknown",
            "payment_installments": 1,
            "payment_value": 0,
        },
    ),
    CleaningRule(
        tables.ORDER_REVIEWS,
        drop_without=("review_id", "order_id", "review_creation_date"),
        highest="review_creation_date",
        defaults={"review_score": 0},
        blank_texts=("review_comment_title", "review_comment_message"),
    ),
)

RULES = {rule.table: rule for rule in _RULES}


def clean(staged: DataFrame, table: Table, through: str | None = None) -> DataFrame:
    """Return one cleaned row per key, regardless of row order or duplicates in ``staged``.

    Set ``through`` to the last column needed to avoid shuffling the columns after it.
    """
    return (
        clean_with_conflict_flag(staged, table, through)
        .filter("NOT conflicting")
        .drop("conflicting")
    )


def clean_with_conflict_flag(
    staged: DataFrame, table: Table, through: str | None = None
) -> DataFrame:
    """Return one row per eligible key, which is its base row unless flagged ``conflicting``."""
    rule = RULES[table]
    eligible = staged.filter(rule.eligible)
    if rule.highest:
        # Deduplicate before filling defaults so that a default cannot outrank a real value.
        deduplicated = rule.fill(
            deduplicate_by_preference(eligible, table, rule.highest, through)
        )
        return deduplicated.withColumn("conflicting", lit(False))
    # Fill defaults first so that a null and its default do not count as a conflict.
    return deduplicate_with_conflict_flag(rule.fill(eligible), table)


def clean_with_defaulted_columns(staged: DataFrame, table: Table) -> DataFrame:
    """Clean a table whose rule sets ``highest``, recording each row's ``defaulted_columns``."""
    rule = RULES[table]
    deduplicated = deduplicate_by_preference(
        staged.filter(rule.eligible), table, rule.highest
    )
    null_columns = array_compact(
        array([when(isnull(name), name) for name in rule.defaults])
    )
    return rule.fill(deduplicated.withColumn(DEFAULTED_COLUMNS, null_columns))


def compute_version_upserts(
    existing: DataFrame, staged: DataFrame, table: Table
) -> DataFrame:
    """Return the upserts that make ``existing`` match a full clean of old and new staged rows.

    ``existing`` comes from :func:`clean_with_defaulted_columns`, so versions rank on source values.
    A preferred version that is identical after filling defaults replaces the row, marked 'kept'.
    """
    rule, key = RULES[table], list(table.key)
    source_values = {
        name: when(array_contains(DEFAULTED_COLUMNS, name), None).otherwise(col(name))
        for name in rule.defaults
    }

    def to_version_struct(df: DataFrame, name: str) -> DataFrame:
        df = df.withColumn("shown", struct(table.attributes)).withColumns(source_values)
        rank = preference(table, rule.highest).alias("rank")
        return df.select(*key, struct("shown", DEFAULTED_COLUMNS, rank).alias(name))

    new = to_version_struct(clean_with_defaulted_columns(staged, table), "new")
    old = to_version_struct(existing.join(new, key, "left_semi"), "old")
    is_changed = col("new.shown") != col("old.shown")
    action = (
        when(isnull("old"), INSERTED).when(is_changed, UPDATED).otherwise(UNCHANGED)
    )
    return (
        new.join(old, key, "left")
        .filter("old IS NULL OR new.rank < old.rank")
        .select(*key, "new.shown.*", f"new.{DEFAULTED_COLUMNS}", action.alias(ACTION))
    )


def get_quarantined_rows(
    staged: DataFrame, table: Table, conflicts: DataFrame | None = None
) -> DataFrame:
    """Return all quarantined staged rows with their source values and quarantine reason.

    If the conflicting keys are already known, pass them as ``conflicts``, one row per key.
    """
    rule = RULES[table]
    reason = "missing_" + "_or_".join(rule.quarantine_without)
    incomplete = with_quarantine_reason(staged.filter(rule.incomplete), reason)
    if rule.highest:
        return incomplete
    if conflicts is None:
        conflicts = clean_with_conflict_flag(staged, table).filter("conflicting")
    conflicting_rows = lookup_join(
        staged.filter(rule.eligible), conflicts, table.key, "left_semi"
    )
    return incomplete.unionByName(
        with_quarantine_reason(conflicting_rows, CONFLICT_REASON)
    )


def with_quarantine_reason(df: DataFrame, reason: str) -> DataFrame:
    """Add the ``quarantine_reason`` column."""
    return df.withColumn("quarantine_reason", lit(reason))


def with_case_insensitive_text(staged: DataFrame, table: Table) -> DataFrame:
    """Normalize case and trailing spaces in the staged string columns.

    Cleaning, joining and grouping the result matches a database with a case-insensitive collation,
    except that the output is lowercase.
    """
    rule = RULES[table]
    df = staged if rule.highest else rule.fill(staged)
    return df.withColumns({name: fold_case(name) for name in table.max_lengths})


def get_strict_candidates(staged: DataFrame, table: Table) -> DataFrame:
    """Return the rows that cleaning would produce if nothing were quarantined."""
    rule = RULES[table]
    candidates = staged.filter(~rule.dropped)
    if rule.highest:
        return rule.fill(deduplicate_by_preference(candidates, table, rule.highest))
    return rule.fill(candidates).distinct()


def count_constraint_violations(candidates: DataFrame, table: Table) -> DataFrame:
    """Return one row counting candidates, rows missing a required value, and duplicate keys."""
    is_incomplete = any_null(RULES[table].quarantine_without)
    return (
        candidates.groupBy(*table.key)
        .agg(count("*").alias("versions"), count_if(is_incomplete).alias("incomplete"))
        .select(
            or_zero(F.sum("versions")).alias("candidate_rows"),
            or_zero(F.sum("incomplete")).alias("null_rows"),
            count_if(col("versions") > 1).alias("broken_keys"),
        )
    )


def row_accounting(staged: DataFrame, table: Table) -> DataFrame:
    """Return a one-row breakdown of staged rows into dropped, quarantined, duplicate and kept."""
    rule = RULES[table]
    if rule.highest:
        key_is_kept = bool_or(rule.eligible)
    else:
        version = when(rule.eligible, struct(table.attributes))
        key_is_kept = F.min(version) == F.max(version)
    counts_by_key = (
        rule.fill(staged)
        .groupBy(*table.key)
        .agg(
            count("*").alias("staged"),
            count_if(rule.dropped).alias("dropped"),
            when(key_is_kept, count_if(rule.eligible)).alias("of_kept_key"),
        )
    )
    totals = (
        or_zero(F.sum(name)).alias(name)
        for name in ("staged", "dropped", "of_kept_key")
    )
    return counts_by_key.select(
        *totals, count("of_kept_key").alias("kept_keys")
    ).selectExpr(
        "staged AS staged_rows",
        "dropped AS dropped_rows",
        "staged - dropped - of_kept_key AS quarantined_rows",
        "of_kept_key - kept_keys AS duplicate_rows",
        "kept_keys AS base_rows",
    )
