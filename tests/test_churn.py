from __future__ import annotations

import statistics
from datetime import date

import pytest

from oddsloom.churn.checks import DataQualityError
from oddsloom.churn.cohort import compute_user_lifespans
from oddsloom.churn.features import (
    feature_columns,
    build_feature_table,
    build_user_features,
)
from oddsloom.churn.frame import ModelFrame, outlier_columns
from oddsloom.churn.outliers import trim_outliers_iteratively
from oddsloom.functions.expressions import named_columns
from oddsloom.plans import churn
from oddsloom.study import StudyConfig
from tests.support import (
    DAY,
    HOUR,
    NOW,
    assert_rows,
    bet,
    comment,
    history,
    market,
    write_tables,
)

LAST_BET_TIME = NOW - 40 * DAY


def _compute_features_by_user(
    spark, bets, contracts=None, comments=(), **options
) -> dict:
    rows = build_user_features(
        history(spark, bets, contracts, comments), **options
    ).collect()
    return {row.userId: row for row in rows}


def test_cohort_boundaries(spark):
    cases = dict.fromkeys([(31, 29), (31, 31), (200, 119), (31, -1)], True)
    cases |= dict.fromkeys([(30, 29), (90, 30), (200, 120)], False)
    bets = [
        bet(str(span), time=NOW - days * DAY - HOUR) for span in cases for days in span
    ]
    result_df = compute_user_lifespans(history(spark, bets).bets).select(
        "daysSinceFirstBet", "daysSinceLastBet", "inCohort"
    )
    assert_rows(result_df, [(*span, in_cohort) for span, in_cohort in cases.items()])


def test_window_start_is_inclusive(spark):
    times = [LAST_BET_TIME - n * DAY for n in range(8)] + [LAST_BET_TIME - 7 * DAY - 1]
    row = _compute_features_by_user(spark, [bet(time=time) for time in times])["u"]
    assert (row.numBetsLast7Days, row.bettingDaysLast7Days) == (8, 8)
    assert (row.numBetsLast30Days, row.bettingDaysLast30Days) == (9, 9)


def test_streak_allows_gap_of_exactly_one_day(spark):
    offsets_by_user = {
        "lone": [0],
        "broken": [0, DAY, 2 * DAY, 3 * DAY + 1, 3 * DAY + HOUR],
        "short": [0, 23 * HOUR, 46 * HOUR],
        "bridged": [0, 2 * DAY],
    }
    bets = [
        bet(user, time=LAST_BET_TIME - offset)
        for user, offsets in offsets_by_user.items()
        for offset in offsets
    ]
    rows = _compute_features_by_user(
        spark, [*bets, bet("bridged", "unknown", LAST_BET_TIME - DAY)]
    )
    streaks = {user: row.dailyStreak for user, row in rows.items()}
    assert streaks == {"lone": 0, "broken": 2, "short": 1, "bridged": 0}


def test_bets_per_market_ignores_markets_outside_window(spark):
    counts = {"a": 1, "b": 2, "c": 3, "d": 10}
    bets = [
        bet(market=name, time=LAST_BET_TIME)
        for name, n in counts.items()
        for _ in range(n)
    ]
    bets += [
        bet(market="e", time=LAST_BET_TIME - 8 * DAY),
        bet("lone", "a", LAST_BET_TIME),
    ]
    rows = _compute_features_by_user(spark, bets, [market(name) for name in "abcde"])
    actual = [
        rows["u"][f"{stat}BetsPerMarket7Days"]
        for stat in ("median", "std", "min", "max")
    ]
    assert actual == pytest.approx([2.5, statistics.stdev(counts.values()), 1, 10])
    assert (rows["u"].numMarkets7Days, rows["u"].numMarkets30Days) == (4, 5)
    assert rows["lone"].stdBetsPerMarket7Days is None


def test_market_ages_are_floored_after_aggregating(spark):
    ages_by_user = {
        "signed": [-1, 47],
        "low": [0, 1, 25, 47],
        "high": [0, 23, 25, 47],
        "whole": [0, 24, 48],
    }
    bets = [
        bet(user, time=LAST_BET_TIME + hours * HOUR)
        for user, ages in ages_by_user.items()
        for hours in ages
    ]
    rows = _compute_features_by_user(spark, bets, [market(createdTime=LAST_BET_TIME)])
    for user, hours in ages_by_user.items():
        expected = [
            agg_func(hours) // 24
            for agg_func in (statistics.median, statistics.stdev, min, max)
        ]
        actual = [
            rows[user][f"{stat}MarketAgeLast7Days"]
            for stat in ("median", "std", "min", "max")
        ]
        assert actual == expected


@pytest.mark.parametrize(
    ("capped", "expected"), [(False, (2, 3, 1)), (True, (1, 0, 0))]
)
def test_activity_after_last_bet_counts_unless_capped(spark, capped, expected):
    comments = [
        comment("at", time=LAST_BET_TIME, likes=None),
        comment("after", time=LAST_BET_TIME + 5 * DAY, likes=3),
    ]
    contracts = [market(creatorId="u", createdTime=LAST_BET_TIME + 1)]
    row = _compute_features_by_user(
        spark, [bet(time=LAST_BET_TIME)], contracts, comments, cap_at_anchor=capped
    )["u"]
    actual = (
        row.numCommentsLast7Days,
        row.numCommentLikesLast7Days,
        row.numContractsCreatedLast7Days,
    )
    assert actual == expected
    assert (row.numCommentsAfterLastBet, row.numContractsCreatedAfterLastBet) == (1, 1)


def test_unknown_markets_count_for_cohort_but_not_anchor(spark):
    bets = [
        bet(time=NOW - 200 * DAY),
        bet(market="unknown", time=NOW - 5 * DAY),
        bet("v", "unknown", LAST_BET_TIME),
    ]
    assert {
        user: row.daysSinceLastBet
        for user, row in _compute_features_by_user(spark, bets).items()
    } == {"u": 200}


def test_study_config_overrides_as_of_date_windows_and_streak_gap(spark):
    config = StudyConfig(
        as_of=date(2024, 7, 16), windows=(3, 90), streak_gap_ms=2 * DAY
    )
    bets = [bet(time=LAST_BET_TIME - n * DAY) for n in (0, 2, 4, 70, 91)]
    features_df = build_feature_table(history(spark, bets), config)
    assert features_df.columns == feature_columns(config)
    result_df = features_df.select(
        "daysSinceLastBet", "numBetsLast3Days", "bettingDaysLast90Days", "dailyStreak"
    )
    assert_rows(result_df, [(50, 2, 4, 4.0)])


@pytest.mark.parametrize("windows", [(), (0, 7), (7, 7)])
def test_invalid_windows_are_rejected(windows):
    with pytest.raises(ValueError, match="windows"):
        StudyConfig(windows=windows)


def test_trimming_drops_outlier_and_constant_column_drops_all_rows(spark):
    def count_retained_rows(**overrides: str) -> int:
        columns = dict.fromkeys(outlier_columns(), "id % 2") | overrides
        columns |= {
            "daysSinceFirstBet": "50",
            "daysSinceLastBet": "40",
            "dailyStreak": "0",
        }
        return ModelFrame(spark.range(20).select(*named_columns(columns))).final.count()

    assert count_retained_rows() == 20
    assert count_retained_rows(numBetsLast7Days="IF(id = 0, 100, 0)") == 19
    assert count_retained_rows(numCommentsLast7Days="3") == 0


def test_iterative_trimming_detects_masked_outliers(spark):
    counts = [1, 2] * 15 + [50, 10**9]
    rows = [(str(i), count, 4) for i, count in enumerate(counts)]
    users_df = spark.createDataFrame(rows, "userId string, a long, same long")
    result_df = trim_outliers_iteratively(users_df, ["a", "same"]).select(
        "a", "dropped_round"
    )
    assert_rows(result_df, zip(counts, [None] * 30 + [2, 1], strict=True))


def test_iterative_trimming_keeps_value_equal_to_threshold(spark):
    users_df = spark.range(3).selectExpr("string(id) AS userId", "id AS a")
    assert (
        trim_outliers_iteratively(users_df, ["a"], sigmas=1)
        .filter("dropped_round IS NOT NULL")
        .isEmpty()
    )


def test_windows_missing_market_age_are_reported_and_fail_strict_checks(
    spark, tmp_path
):
    bets = [
        bet(market="ageless", time=LAST_BET_TIME),
        bet(time=LAST_BET_TIME - 10 * DAY),
        bet("v", time=LAST_BET_TIME),
    ]
    data_dir = write_tables(
        tmp_path, bets=bets, contracts=[market(), market("ageless", createdTime=None)]
    )
    churn.churn_features(spark, data_dir, data_dir)
    assert_rows(
        spark.read.parquet(f"{data_dir}/incomplete_windows.parquet"), [("u", 7)]
    )
    with pytest.raises(DataQualityError, match="^user_window_7: 1$"):
        churn.feature_checks(spark, data_dir, strict=True)


def test_strict_checks_allow_dirty_bets_but_reject_duplicate_market_ids(
    spark, tmp_path
):
    dirty_data_dir = write_tables(
        tmp_path / "a",
        bets=[bet(None), bet(None)],
        contracts=[market(resolutionTime=1)],
    )
    failed_df = churn.feature_checks(spark, dirty_data_dir, strict=True).filter(
        "NOT passed"
    )
    assert_rows(
        failed_df, [("bet_null_key", 2, 2, False), ("bet_repeated", 2, 1, False)]
    )
    with pytest.raises(DataQualityError, match="market_repeated_id: 1"):
        churn.feature_checks(
            spark, write_tables(tmp_path / "b", contracts=[market()] * 2), strict=True
        )
