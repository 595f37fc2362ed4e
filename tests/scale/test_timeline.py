from __future__ import annotations

from collections import Counter

import pytest

from oddsloom.activity.timeline import sequence_bets
from oddsloom.functions.expressions import named_columns
from oddsloom.operators.running import (
    PRECEDING_ROWS_FRAME,
    over_clause,
    with_preceding_aggregates,
)
from tests.support import assert_rows, settings, shuffled_bytes

# Too low to broadcast all 1,000 markets, including their IDs.
SMALL_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "16k"}


def test_bets_are_numbered_with_one_shuffle(spark, busy, all_bets):
    with settings(spark, SMALL_BROADCAST_CONF), shuffled_bytes(spark) as shuffle_size:
        numbered = sequence_bets(busy.bets, busy.contracts).toArrow()
    assert numbered["bet_no"].to_pylist() == list(range(1, 1001)) * 100
    assert shuffle_size() < 1.3 * all_bets


def test_bet_numbers_are_contiguous_with_duplicate_market(spark, busy):
    bets = busy.bets.filter("userId = md5('0')")
    contracts = busy.contracts
    with settings(spark, SMALL_BROADCAST_CONF):
        numbered = sequence_bets(
            bets, contracts.union(contracts.filter("id = md5('500')"))
        ).toArrow()
    assert numbered["bet_no"].to_pylist() == list(range(1, 1002))


@pytest.fixture
def skewed(spark):
    return spark.range(0, 3000, numPartitions=2).select(
        *named_columns(
            k="IF(id % 5 = 0, id % 70, 33)",
            tie="element_at(array(NULL, 0D, double('NaN')), int(id % 3 + 1))",
        ),
        *named_columns(
            place="id * 7919 % 3001", v="IF(id % 11 = 0, NULL, id % 13 - 4)"
        ),
    )


@pytest.mark.parametrize(
    ("keys", "shown"),
    [([], "true"), (["k"], "true"), (["k"], "place < 90"), (["k"], "false")],
)
def test_preceding_aggregates_match_plain_window_for_any_boundary_sample(
    skewed, keys, shown
):
    order_by = ["tie", "place"]
    sample_df = skewed.filter(shown)
    over_preceding = over_clause(keys, order_by, PRECEDING_ROWS_FRAME)
    expected_columns = named_columns(
        s=f"coalesce(sum(v) {over_preceding}, 0)",
        m=f"max(v) {over_preceding}",
        t=f"sum(v) {over_clause(keys)}",
    )
    result = with_preceding_aggregates(
        skewed,
        keys,
        order_by,
        sums={"s": "v"},
        maxima={"m": "v"},
        totals={"t": "v"},
        outline=sample_df,
    )
    assert_rows(result.drop("tie"), skewed.select("k", "place", "v", *expected_columns))


def test_boundary_sample_spreads_hot_key_across_partitions(skewed):
    result = with_preceding_aggregates(
        skewed, ["k"], ["place"], sums={"s": "1L"}, outline=skewed
    )
    rows = result.selectExpr(
        "k", "place", "s", "spark_partition_id() AS task"
    ).collect()
    assert rows == sorted(rows)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2


def test_input_too_small_to_range_partition_is_still_sorted(skewed):
    small_df = skewed.filter("place < 15")
    rows = (
        with_preceding_aggregates(
            small_df, ["place"], ["k"], sums={"s": "1L"}, outline=small_df
        )
        .select("place", "s")
        .collect()
    )
    assert len(rows) > 10 and rows == sorted(rows)
