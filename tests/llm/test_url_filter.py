"""Tests for URL classification. All URLs and embedded credentials are fictitious."""

import pytest
from pyspark.sql.functions import col, format_string

from retailmart.llm import bloom
from retailmart.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from retailmart.operators.frames import create_local_frame
from tests.llm.support import collect_sorted, get_query_plan, with_conflicting_columns
from tests.support.compare import values

RULES = [
    Rule(ALLOW, "test"),
    Rule(BLOCK, "shop.test", "/en/"),
    Rule(ALLOW, "www.shop.test", "/en/"),
    Rule(ALLOW, "tie.example", "/"),
    Rule(BLOCK, "example", "/tied"),
]


def make_urls(spark, urls):
    return create_local_frame(spark, "page_id int, url string", list(enumerate(urls)))


def make_numbered_urls(spark, *range_args):
    return spark.range(*range_args).select(
        "id", format_string("http://a.b/%d", "id").alias("url")
    )


def test_uses_longest_matching_rule_and_falls_back_to_blocklist(spark):
    cases = {
        None: ("", "", None, ALLOW),
        "shop.test/en/": ("", "", None, ALLOW),
        "://": ("", "", None, ALLOW),
        "http://SHOP.test/en/A?b=/c#d": ("shop.test", "/en/A", "shop.test/en/", BLOCK),
        "http://a.www.shop.test/en/": (
            "a.www.shop.test",
            "/en/",
            "www.shop.test/en/",
            ALLOW,
        ),
        "http://myshop.test/en/": ("myshop.test", "/en/", "test/", ALLOW),
        "http://shop.test/EN/": ("shop.test", "/EN/", "test/", ALLOW),
        "http://shop.test?next=http://x.test/": ("shop.test", "", None, ALLOW),
        "http://shop.test:81/en/": ("shop.test:81", "/en/", None, ALLOW),
        "http://É.example/a\nb": ("É.example", "/a\nb", None, ALLOW),
        "http://tie.example/tied": ("tie.example", "/tied", "example/tied", BLOCK),
        "http://bad.example/x?b=2&a=1": ("bad.example", "/x", None, BLOCK),
        "http://bad.example/x?a=1": ("bad.example", "/x", None, ALLOW),
        f"http://bad.example/{'x' * 200_000}": (
            "bad.example",
            f"/{'x' * 200_000}",
            None,
            ALLOW,
        ),
    }
    non_canonical_url = (
        "HTTPS://me:pw@WWW.Bad.Example.:443/x/?a=1&utm_source=mail&b=2#top"
    )
    blocklist = make_urls(
        spark,
        [non_canonical_url, non_canonical_url, "http://myshop.test/en/", None, ""],
    )
    pages = with_conflicting_columns(
        make_urls(spark, cases), "host", "Verdict", "block", "words", "listed"
    )

    rows = collect_sorted(classify_urls(pages, blocklist, RULES), "page_id")

    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        cases.values()
    )
    assert {(row.block, row.key) for row in rows} == {("extra", "extra")}


@pytest.mark.parametrize("max_blocks", [1, bloom.MAX_BLOCKS], ids=["overfull", "roomy"])
def test_classification_is_exact_regardless_of_bloom_filter_saturation(
    spark, max_blocks, capsys, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pages = make_numbered_urls(spark, 3000).union(make_numbered_urls(spark, 1))

    classified_df = classify_urls(
        pages, make_numbered_urls(spark, 0, 9000, 3), max_blocks=max_blocks
    )

    plan = get_query_plan(classified_df, capsys)
    assert "ShuffledHashJoin" in plan and "Python" not in plan
    assert values(classified_df.filter("verdict = 'block'"), "id") == [
        0,
        *range(0, 3000, 3),
    ]
    assert classified_df.count() == 3001


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(23_200).select("id", col("id").cast("string").alias("key"))

    positives, negatives = (
        values(df, "id") for df in bloom.split_by_keys(keys, keys.filter("id < 3200"))
    )

    assert sorted(positives + negatives) == list(range(23_200))
    assert positives[:3200] == list(range(3200))
    assert len(positives) - 3200 < 60


def test_empty_tables(spark):
    empty_df = make_urls(spark, [])
    page_df = make_urls(spark, ["http://a.example/"])

    assert values(classify_urls(page_df, empty_df), "verdict") == [ALLOW]
    assert classify_urls(empty_df, page_df, RULES).collect() == []


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="deny"):
        Rule("deny", "test")
