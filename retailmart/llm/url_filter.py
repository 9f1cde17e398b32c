"""URL filtering in pure Spark SQL, using host and path rules and a blocklist of any size.

A blocked Bloom filter of the blocklist is broadcast and rules out most URLs map-side. Only the
possible matches are shuffled for an exact hash join against the blocklist.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from retailmart.llm.bloom import MAX_BLOCKS, split_by_keys
from retailmart.llm.columns import clean_text, unpack_rows, with_struct_fields
from retailmart.operators.frames import union_all
from retailmart.operators.joins import lookup_join
from retailmart.session import apply_defaults
from retailmart.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` (lowercase) or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` for each row's ``url``.

    The longest matching rule applies, with block rules taking precedence on ties. If no rule
    matches, a URL is blocked when its canonical form equals that of a ``url`` in ``blocklist``.
    A URL that is null or lacks "://" has an empty host and path, is never listed, and is allowed.
    Each row of ``pages`` is returned exactly once, even if either input has duplicates. Existing
    columns with these five names are replaced.
    """
    apply_defaults(pages.sparkSession)
    blocked_keys = materialize(
        _with_url_key(blocklist.select("url")).select("key").dropna().distinct()
    )
    df = _with_url_key(pages.select(struct("*").alias("row"), "url"))
    candidates_df, unmatched_df = split_by_keys(df, blocked_keys, max_blocks)
    lookup_df = blocked_keys.withColumn("listed", lit(True)).hint("shuffle_hash")
    df = union_all([lookup_join(candidates_df, lookup_df, "key", "left"), unmatched_df])

    url = clean_text("row.url")
    url_cols = {
        "host": extract_host(url),
        "path": extract_path(url),
        "listed": isnotnull("listed"),
    }
    df = df.withColumns(url_cols).withColumn("rule", _best_rule(rules))
    blocklist_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    output_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("rule.name"),
        "listed": col("listed"),
        "verdict": coalesce("rule.verdict", blocklist_verdict),
    }
    return unpack_rows(df, output_cols)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first "://" up to "/", "?" or "#"."""
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host up to "?" or "#"."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, "www.", default port, trailing slash, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(extract_path(url), r"/\z", "")
    params = split(regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&")
    retained_params = F.filter(
        params, lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER)
    )
    query = nullif(array_join(sort_array(retained_params), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def _with_url_key(df: DataFrame) -> DataFrame:
    return with_struct_fields(
        df, struct(canonicalize_url(clean_text("url")).alias("key"))
    )


def _best_rule(rules: Sequence[Rule]) -> Column:
    host = concat(lit("."), "host")
    path = col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    match_exprs = [
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    ]
    return coalesce(*match_exprs, lit(None).cast("struct<name string, verdict string>"))
