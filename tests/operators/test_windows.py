"""Compare unsliced and sliced window results with a row-by-row Python reference."""

import random
from collections import namedtuple
from decimal import Decimal

import pytest

from retailmart.operators.frames import create_local_frame
from retailmart.operators.windows import (
    MIN_HOT_ROWS_SETTING,
    SlicedWindow,
    UnslicedWindow,
    find_hot_groups,
    apply_skew_aware_window,
)
from tests.support.compare import assert_same_rows

SCHEMA = "team string, moment int, id int, amount decimal(18,2)"
Row = namedtuple("Row", "team moment id amount")

AMOUNTS = [
    Decimal(amount) for amount in ("-2.50", "0.00", "1.00", "1.00", "1.00", "9.99")
]

_rng = random.Random(3)
ROWS = sorted(
    Row(team, _rng.randrange(12), row_id, _rng.choice(AMOUNTS))
    for row_id, team in enumerate(["hot"] * 60 + ["small"] * 7 + ["single"])
)


@pytest.fixture
def rows(spark):
    return create_local_frame(spark, SCHEMA, ROWS)


@pytest.fixture(
    params=[UnslicedWindow("team"), SlicedWindow("team", 12)], ids=["whole", "sliced"]
)
def groups(request):
    return request.param


def get_group_rows(row):
    return [other for other in ROWS if other.team == row.team]


def total(rows):
    return sum(row.amount for row in rows)


def running_measures(row, *last):
    group = get_group_rows(row)
    cumulative_rows = group[: group.index(row) + 1]
    rolling_sums = (total(cumulative_rows[-n:]) for n in last)
    return (
        *row,
        len(cumulative_rows),
        total(cumulative_rows),
        *rolling_sums,
        len(group),
        total(group),
    )


def test_running_measures_span_multiple_slices(rows, groups):
    result_df = groups.running(rows, ["moment", "id"], "amount", last=[1, 3, 20])

    assert_same_rows(result_df, [running_measures(row, 1, 3, 20) for row in ROWS])
    assert dict(result_df.dtypes)["running_sum"] == "decimal(28,2)"


@pytest.mark.parametrize("sign", [1, -1], ids=["ascending", "descending"])
def test_ties_share_a_rank_and_leave_a_gap(rows, groups, sign):
    ranked_df = groups.rank(rows, "amount", descending=sign < 0)

    def count_preceding(row):
        return sum(
            sign * other.amount < sign * row.amount for other in get_group_rows(row)
        )

    expected = [(row.id, 1 + count_preceding(row)) for row in ROWS]
    assert_same_rows(ranked_df.select("id", "rank"), expected)


def test_sum_to_date_includes_rows_with_equal_sort_key(rows, groups):
    result_df = groups.sum_to_date(rows, "moment", "amount")

    expected = [
        (row.id, total(r for r in get_group_rows(row) if r.moment <= row.moment))
        for row in ROWS
    ]
    assert_same_rows(result_df.select("id", "sum_to_date"), expected)


def test_only_groups_above_skew_threshold_are_sliced(rows, configure):
    assert find_hot_groups(rows, "team") == {}
    configure({MIN_HOT_ROWS_SETTING: "5"})
    assert find_hot_groups(rows, "team") == {"hot": 60 / 68}

    result_df = apply_skew_aware_window(
        rows, "team", lambda df, window: window.running(df, ["moment", "id"], "amount")
    )

    assert_same_rows(result_df, map(running_measures, ROWS))
