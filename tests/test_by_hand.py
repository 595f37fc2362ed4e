"""Test report jobs against hand-computed results, using small inputs that cover the boundary values."""

from __future__ import annotations

import math
from datetime import date

import pytest

from oddsloom.churn.features import feature_columns
from oddsloom.churn.frame import outlier_columns
from oddsloom.churn.reports import COMMENT_COUNT_COLUMNS
from oddsloom.functions.expressions import named_columns
from oddsloom.functions.times import epoch_ms
from oddsloom.plans.catalog import JOBS
from oddsloom.sources.tables import write_table
from tests.support import (
    DAY,
    NOW,
    assert_rows,
    bet,
    comment,
    market,
    tuples,
    write_tables,
)

LAST_BET_TIME = NOW - 40 * DAY


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given input tables."""
    return lambda name, **tables: JOBS[name](
        spark, write_tables(tmp_path / name, **tables)
    )


@pytest.fixture(scope="module")
def features_dir(spark, tmp_path_factory) -> str:
    """Write feature and anchor tables for users u00 to u19 and return their directory.

    All counts are 0 for even users and 1 for odd users. Two users are special cases: u00 is an outlier with 100
    bets in 7 days, and u19, idle for exactly 30 days, is outside the cohort. Users up to u11 are idle for 2 days,
    u12 for -1, and the others for 40.
    """
    output_dir = tmp_path_factory.mktemp("features")
    idle_days_expr = "CASE WHEN id < 12 THEN 2L WHEN id = 12 THEN -1 WHEN id = 19 THEN 30 ELSE 40 END"
    columns = dict.fromkeys(feature_columns(), "id % 2") | {
        "userId": "format_string('u%02d', id)",
        "daysSinceLastBet": idle_days_expr,
        "numBetsLast7Days": "IF(id = 0, 100, id % 2)",
    }
    users_df = spark.range(20, numPartitions=2).select(*named_columns(columns))
    anchors_df = users_df.select(
        "userId",
        *named_columns(first_time="0L", anchor=f"{NOW} - daysSinceLastBet * {DAY}"),
    )
    write_table(users_df, f"{output_dir}/churn_features.parquet")
    write_table(anchors_df, f"{output_dir}/churn_anchors.parquet")
    return str(output_dir)


@pytest.fixture
def report(spark, features_dir):
    """Return a function that runs a job on the stored features, with no other tables available."""
    return lambda name: JOBS[name](
        spark, f"{features_dir}/no tables here", features_dir=features_dir
    )


def test_feature_preview(report):
    preview_df = report("feature_preview").select("userId", "daysSinceFirstBet")
    assert tuples(preview_df) == [(f"u0{i}", NOW // DAY) for i in range(5)]


def test_feature_summary(report):
    rows = {row[:2]: row[2:] for row in tuples(report("feature_summary"))}
    assert len(rows) == 32 + 34
    assert rows["joined", "numBetsLast30Days"] == pytest.approx(
        (20, 0.5, math.sqrt(5 / 19), 0, 0, 0.5, 1, 1)
    )
    assert rows["final", "numBetsLast7Days"] == pytest.approx(
        (18, 0.5, math.sqrt(4.5 / 17), 0, 0, 0.5, 1, 1)
    )
    assert rows["final", "firstBetTime"] == (18, 0, None, 0, 0, 0, 0, 0)


def test_outlier_report(report):
    default_stats = (
        0.5 + 3 * math.sqrt(5 / 19),
        9 / 19 + 3 * math.sqrt(5 / 19),
        0,
        0,
        0,
    )
    skewed_stats = (
        5.5 + 3 * math.sqrt(9405 / 19),
        109 / 19 + 3 * math.sqrt((10_009 - 109**2 / 19) / 18),
        1,
        1,
        1,
    )
    expected = [
        (name, *(skewed_stats if name == "numBetsLast7Days" else default_stats))
        for name in outlier_columns()
    ]
    assert_rows(report("outlier_report"), expected)


def test_class_balance(report):
    cohort_rows = [("cohort", 0, 13, 13 / 19), ("cohort", 1, 6, 6 / 19)]
    assert_rows(
        report("class_balance"),
        [*cohort_rows, ("final", 0, 12, 2 / 3), ("final", 1, 6, 1 / 3)],
    )


def test_comment_value_frequencies_break_ties_by_value(report):
    expected = [
        (name, value, 9, value + 1)
        for name in COMMENT_COUNT_COLUMNS
        for value in (0, 1)
    ]
    assert_rows(report("comment_value_frequencies"), expected)


def test_recency_curve(report):
    assert_rows(report("recency_curve"), [(-1, 1, 1), (2, 11, 2), (40, 6, 3)])


def test_feature_correlations(report):
    rows = {row[:2]: row[2:] for row in tuples(report("feature_correlations"))}
    assert len(rows) == 36 and rows["Streak7DayPlus", "daysSinceLastBet"] == (
        18,
        0,
        None,
    )
    assert rows["numBetsLast30Days", "numBetsLast7Days"] == pytest.approx(
        (18, 4.5 / 17, 1)
    )
    assert rows["daysSinceLastBet", "numBetsLast7Days"][1] == pytest.approx(
        (132 - 129) / 2 / 17
    )


def test_pair_bins_put_maximum_in_last_bin_and_constant_in_first(report):
    bins_df = report("feature_pair_bins").filter(
        "feature_a = 'Streak7DayPlus' AND feature_b = 'daysSinceLastBet'"
    )
    assert_rows(bins_df.drop("feature_a", "feature_b"), [(0, 0, 12), (0, 9, 6)])


def test_long_tail_transforms(report):
    logs = [math.log(101), *[math.log(2)] * 9, *[0.0] * 9]
    mean = sum(logs) / 19
    stddev = math.sqrt(sum((value - mean) ** 2 for value in logs) / 18)
    result_df = report("long_tail_transforms").filter(
        "feature = 'numBetsLast7Days' AND userId < 'u03'"
    )
    expected = [
        ("u00", 100, logs[0], 1 + 0.82 * 99, 1.0),
        ("u01", 1, logs[1], 1.0, 0.5),
        ("u02", 0, 0.0, 0.0, 0.0),
    ]
    assert_rows(
        result_df.drop("feature"),
        [(*row[:3], (row[2] - mean) / stddev, *row[3:]) for row in expected],
    )


def test_churn_by_profit_puts_ties_in_same_decile_and_ignores_later_resolutions(
    spark, features_dir, tmp_path
):
    contracts = [
        market(resolutionTime=LAST_BET_TIME),
        market("late", resolutionTime=LAST_BET_TIME + 1),
    ]
    bets = [
        bet("u01"),
        bet("u13"),
        bet("u02", shares=0.0),
        bet("u03", "late", shares=6.0),
        bet("u14", "late"),
    ]
    data_dir = write_tables(tmp_path, bets=bets, contracts=contracts)
    deciles = [
        (1, 1, 0, 0.0, -1.0, -1.0),
        (3, 2, 1, 0.5, 1.0, 1.0),
        (8, 1, 0, 0.0, 5.0, 5.0),
    ]
    result_df = JOBS["churn_by_profit"](spark, data_dir, features_dir=features_dir)
    assert_rows(result_df, [(0, 14, 5, 5 / 14, None, None), *deciles])


def test_cohort_funnel(spark, features_dir, tmp_path):
    idle_days = {
        "u00": 40,
        "u01": 31,
        "u02": 119,
        "u19": 40,
        "stranger": 40,
        "edge": 30,
        "gone": 120,
        "new": 29,
    }
    bets = [bet(user, time=NOW - days * DAY) for user, days in idle_days.items()] + [
        bet("gone", time=0)
    ]
    result_df = JOBS["cohort_funnel"](
        spark, write_tables(tmp_path, bets=bets), features_dir=features_dir
    )
    single_user_rows = [
        (status, 1, 1)
        for status in (
            "idle_30",
            "too_new",
            "no_known_market",
            "left_cohort",
            "outlier",
        )
    ]
    assert_rows(result_df, [*single_user_rows, ("long_gone", 1, 2), ("kept", 2, 2)])


def test_raw_field_profile(run):
    # The last two lines are deliberately not valid JSON objects.
    lines = [
        '{"a": 1, "A": {"a": 2}}',
        '{"a": "1"}',
        '{"a": null, "A": []}',
        '{"a": true}',
        "{}",
        "[{}]",
        '{"a": 1',
    ]
    result_df = run(
        "raw_field_profile",
        bet_lines=[{"line_id": n, "shard": 1, "line": x} for n, x in enumerate(lines)],
    )
    assert_rows(
        result_df,
        [("bets", "a", 1, 1, 1, 1, 1, 0, 0), ("bets", "A", 3, 0, 0, 0, 0, 1, 1)],
    )


def test_market_profit_summary(run):
    shares_by_user = {"b": 5.0, "a": 5.0, "barely": 1.0000005, "loser": 0.0}
    bets = [bet(user, shares=shares) for user, shares in shares_by_user.items()] + [
        bet("unknown", amount=None)
    ]
    contracts = [
        market(),
        market("lost", resolution="NO"),
        market("open", isResolved=False),
    ]
    result_df = run(
        "market_profit_summary",
        bets=[*bets, bet(market="lost"), bet(market="open")],
        contracts=contracts,
    )
    assert_rows(
        result_df,
        [
            ("m", 4, 2, 8.0, 7.0000005, 2.00000025, "a", 0.5),
            ("lost", 1, 0, 0.0, -1.0, -1.0, None, None),
        ],
    )


def test_tag_profit_by_month(run):
    march_start = epoch_ms(date(2024, 3, 1))
    contracts = [
        market("m", groupSlugs=["x", "x", None, "X"], resolutionTime=march_start - 1),
        market("n", groupSlugs=["x"], resolutionTime=march_start),
        market("o", groupSlugs=["x"], resolutionTime=march_start, resolution="NO"),
        market("timeless", groupSlugs=["x"]),
    ]
    bets = [
        *(bet(market=contract["id"]) for contract in contracts),
        bet("v", "n", shares=4.0),
    ]
    expected = [(tag, date(2024, 2, 1), 1, 1, 1, 1.0) for tag in "xX"] + [
        ("x", date(2024, 3, 1), 3, 2, 2, 3.0)
    ]
    assert_rows(run("tag_profit_by_month", bets=bets, contracts=contracts), expected)


def test_realised_profit_curve(run):
    times = (0, DAY - 1, DAY, 5 * DAY)
    share_counts = (0.0, 0.0, 6.0, 0.0)
    contracts = [market(str(time), resolutionTime=time) for time in times]
    bets = [
        bet(market=str(time), shares=shares)
        for time, shares in zip(times, share_counts, strict=True)
    ]
    expected_by_day = {
        1: (-2.0, -2.0, 0.0, 2.0),
        2: (5.0, 3.0, 3.0, 0.0),
        6: (-1.0, 2.0, 3.0, 1.0),
    }
    result_df = run("realised_profit_curve", bets=bets, contracts=contracts)
    assert_rows(
        result_df,
        [
            ("u", date(1970, 1, day), *metrics)
            for day, metrics in expected_by_day.items()
        ],
    )


def test_orphan_bets(run):
    bets = [
        bet(),
        bet(market=None),
        *[bet(market="M", time=5, amount=-2.0)] * 2,
        bet(None, "M", 9, amount=None),
    ]
    result_df = run(
        "orphan_bets",
        bets=[*bets, bet(None, "", None, amount=None)],
        contracts=[market()],
    )
    assert_rows(result_df, [("M", 3, 1, 4.0, 5, 9), ("", 1, 0, 0.0, None, None)])


def test_market_outcome_features(run):
    resolution_times = {
        "won": LAST_BET_TIME,
        "even": LAST_BET_TIME,
        "early": LAST_BET_TIME - 30 * DAY - 1,
        "late": LAST_BET_TIME + 1,
    }
    contracts = [
        market(name, resolutionTime=time) for name, time in resolution_times.items()
    ]
    contracts += [
        market(name, resolution=name, resolutionTime=LAST_BET_TIME - 30 * DAY)
        for name in ("NO", "CANCEL")
    ]
    bets = [bet(market=contract["id"], time=LAST_BET_TIME) for contract in contracts]
    bets += [bet(market="even", time=0, outcome="NO"), bet("v", "late", LAST_BET_TIME)]
    assert_rows(
        run("market_outcome_features", bets=bets, contracts=contracts),
        [("u", 4, 1, 1, 1), ("v", 0, 0, 0, 0)],
    )


def test_history_examples(run):
    start = NOW - 70 * DAY
    bets = [
        bet(time=time) for time in (start, start + 30 * DAY, start + 61 * DAY, NOW)
    ] + [bet("new", time=NOW - DAY)]
    comments = [comment(time=start), comment("after", time=start + 30 * DAY + 1)]
    contracts = [market(creatorId="u", createdTime=start - 1)]
    result_df = run(
        "history_examples", bets=bets, market_comments=comments, contracts=contracts
    )
    expected = [
        (start, 1, 1, 1, 1, 1, 30, False, 0),
        (start + 30 * DAY, 1, 2, 2, 1, 0, 31, False, 1),
        (start + 61 * DAY, 1, 1, 1, 0, 0, 9, True, None),
    ]
    assert_rows(result_df.drop("userId", "bet_date"), expected)


def test_churn_rate_backfill(run):
    month_start = epoch_ms(date(2023, 6, 1))
    ages_by_user = {
        "active": (31, 29),
        "young": (30, 1),
        "edge": (30,),
        "idle": (31, 0),
        "far": (119,),
        "gone": (120,),
    }
    bets = [
        bet(user, time=month_start - days * DAY)
        for user, ages in ages_by_user.items()
        for days in ages
    ]
    rows = {row[0]: row[1:] for row in tuples(run("churn_rate_backfill", bets=bets))}
    assert len(rows) == 30 and rows[date(2022, 2, 1)] == (0, 0, 0, None)
    assert rows[date(2023, 6, 1)] == (6, 1, 2, 2 / 3)


def test_active_users_daily(run):
    days_by_user = {"a": (0, 0, 30), "b": (0, 31), "c": (6,), "d": (7,)}
    bets = [
        bet(user, time=day * DAY) for user, days in days_by_user.items() for day in days
    ]
    result_df = run("active_users_daily", bets=bets).selectExpr(
        "unix_date(bet_date)", "* EXCEPT (bet_date)"
    )
    expected = [(0, 3, 2, 2, 2, 2, 0), (6, 1, 1, 3, 3, 1, 0), (7, 1, 1, 2, 4, 1, 0)]
    assert_rows(result_df, [*expected, (30, 1, 1, 1, 3, 0, 0), (31, 1, 1, 2, 4, 0, 1)])


def test_retention_cohorts(run):
    january = date(1970, 1, 1)
    february = date(1970, 2, 1)
    bets = [
        bet("a", time=0),
        bet("a", time=59 * DAY),
        bet("b", time=31 * DAY - 1),
        bet("c", time=31 * DAY),
    ]
    expected = [
        (january, 0, 2, 2, 1.0),
        (january, 1, 2, 0, 0.0),
        (january, 2, 2, 1, 0.5),
    ]
    assert_rows(
        run("retention_cohorts", bets=bets),
        [*expected, (february, 0, 1, 1, 1.0), (february, 1, 1, 0, 0.0)],
    )


def test_survival_curve(run):
    times_by_user = {
        "a": (0, DAY - 1),
        "b": (NOW - 30 * DAY,),
        "c": (0, DAY),
        "d": (NOW - 36 * DAY, NOW - 31 * DAY),
    }
    result_df = run(
        "survival_curve",
        bets=[
            bet(user, time=time)
            for user, times in times_by_user.items()
            for time in times
        ],
    )
    assert_rows(result_df, [(0, 4, 1, 1, 0.75), (1, 2, 1, 0, 0.375), (5, 1, 1, 0, 0.0)])


def test_return_rates_count_only_pauses_observed_for_full_horizon(run):
    ages_by_user = {"quick": (32, 30), "slow": (90, 58), "recent": (31, 29)}
    bets = [
        bet(user, time=NOW - days * DAY)
        for user, ages in ages_by_user.items()
        for days in ages
    ]
    expected = [
        (2, 6, 2, 0, 3, 1 / 3),
        (29, 4, 0, 1, 1, 1.0),
        (30, 3, 0, 1, 1, 1.0),
        (32, 2, 1, 0, 1, 1.0),
    ]
    assert_rows(
        run("pause_return_rates", bets=bets), [*expected, (58, 1, 0, 1, 0, None)]
    )


def test_return_rates_are_robust_to_single_late_return(run):
    bets = [bet(str(user), time=NOW - (1 + user % 200) * DAY) for user in range(999)]
    bets += [bet("back", time=NOW - days * DAY) for days in (260, 50)]
    rows = run("pause_return_rates", bets=bets).filter("pause_days <= 170").collect()
    assert len(rows) == 170 and all(
        row.return_chance == 0 and row.num_followed >= 4 for row in rows
    )


def test_topic_diversity_and_supply(run):
    contracts = [
        market(
            "m",
            groupSlugs=["b", "a", "a", None],
            createdTime=LAST_BET_TIME - 30 * DAY - 1,
            closeTime=LAST_BET_TIME,
        ),
        market(
            "n",
            groupSlugs=["b", "a", "A"],
            createdTime=LAST_BET_TIME - 30 * DAY,
            closeTime=LAST_BET_TIME + 1,
        ),
        market("bare"),
        market("too early", groupSlugs=["b"]),
        market(
            "reopened",
            groupSlugs=["a"],
            createdTime=LAST_BET_TIME - 2 * DAY + 1,
            isResolved=False,
            resolutionTime=0,
        ),
        market("future", groupSlugs=["a"], createdTime=LAST_BET_TIME + 1),
    ]
    bets = [
        bet(time=LAST_BET_TIME),
        bet(time=LAST_BET_TIME),
        bet(market="n", time=LAST_BET_TIME - 30 * DAY),
        bet("v", "bare", LAST_BET_TIME),
    ]
    bets += [
        bet(market="bare", time=LAST_BET_TIME),
        bet(market="too early", time=LAST_BET_TIME - 30 * DAY - 1),
    ]
    entropy = -0.8 * math.log(0.4) - 0.2 * math.log(0.2)
    diversity_df = run("topic_diversity", bets=bets, contracts=contracts)
    assert_rows(
        diversity_df, [("u", 3, 3, entropy, "a", 2 / 3), ("v", 1, 0, 0.0, None, None)]
    )
    assert_rows(
        run("preferred_topic_supply", bets=bets, contracts=contracts),
        [("u", "a", 2, 2, 1)],
    )
