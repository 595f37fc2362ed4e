"""Per-user activity features over the lookback windows before each user's last bet.

Bets, comments and market creations are joined to the user anchors, filtered to the widest window,
and unioned into one event table. Each window is then a conditional aggregate over that table. Only
market age and per-market features need one row per bet; counts mostly use daily pre-aggregated rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

from oddsloom.churn.cohort import (
    USER_COLUMNS,
    build_anchored_spans,
    prefilter_window_events,
    compute_user_anchors,
    weight_bets_by_market_matches,
)
from oddsloom.functions.expressions import named_columns
from oddsloom.functions.times import (
    DAY_MS,
    count_lookback_dates,
    days,
    in_lookback,
    whole_days,
)
from oddsloom.operators.joins import (
    get_hot_dimension_rows,
    join_dimension,
    prefilter_by_keys,
    with_market_columns,
)
from oddsloom.operators.spans import coalesce_events
from oddsloom.sources.scratch import materialize
from oddsloom.sources.tables import History
from oddsloom.study import DEFAULT_STUDY, StudyConfig

_BET, _COMMENT, _MARKET = range(3)
_STATISTICS = ("median", "std", "min", "max")

LEAKAGE_COLUMNS = ("numCommentsAfterLastBet", "numContractsCreatedAfterLastBet")


def _window_column_names(study: StudyConfig, *patterns: str) -> list[str]:
    return [pattern.format(n) for n in study.windows for pattern in patterns]


def count_columns(study: StudyConfig = DEFAULT_STUDY) -> list[str]:
    """Return the leading columns of the feature table: the user ID and the day and event counts."""
    return [
        "userId",
        "daysSinceLastBet",
        *_window_column_names(study, "numContractsCreatedLast{}Days"),
        *_window_column_names(study, "numCommentLikesLast{}Days"),
        *_window_column_names(study, "numCommentsLast{}Days"),
        *_window_column_names(study, "bettingDaysLast{}Days", "numBetsLast{}Days"),
        "dailyStreak",
    ]


def feature_columns(study: StudyConfig = DEFAULT_STUDY) -> list[str]:
    """Return all columns of the feature table in schema order."""
    per_market_patterns = [name + "BetsPerMarket{}Days" for name in _STATISTICS]
    return [
        *count_columns(study),
        *_window_column_names(study, "numMarkets{}Days", *per_market_patterns),
        *_window_column_names(
            study, *(name + "MarketAgeLast{}Days" for name in _STATISTICS)
        ),
    ]


def _build_window_columns(
    study: StudyConfig, columns: Callable[[int], dict[str, str]]
) -> list[Column]:
    return [column for n in study.windows for column in named_columns(columns(n))]


def _in_window(window_days: int) -> str:
    return in_lookback("createdTime", "anchor", window_days)


def _age_in_window(window_days: int) -> str:
    return f"IF({_in_window(window_days)}, age_ms, NULL)"


def _in_days(duration: str) -> str:
    return f"CAST({whole_days(duration)} AS DOUBLE)"


def recent_events(history: History, study: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Return cohort users' events from the start of their widest window onward, joined to their anchors.

    Bets on unknown markets are excluded. ``age_ms`` is the market's age when the bet was placed.
    """
    cohort = compute_user_anchors(history.bets, history.contracts, study)
    scan_ranges = _plan_scan_ranges(cohort, study)
    bets = history.bets.selectExpr(
        "userId", "createdTime", f"{_BET} AS kind", "contractId"
    )
    bets = prefilter_window_events(bets, cohort, max(study.windows))
    comments = history.comments.selectExpr(
        "userId", "createdTime", f"{_COMMENT} AS kind", "likes"
    )
    markets = history.contracts.selectExpr(
        "creatorId AS userId", "createdTime", f"{_MARKET} AS kind"
    )
    non_bet_events = comments.unionByName(markets, True)
    in_scan_range = " OR ".join(scan_ranges)
    hot_anchors = {
        time_filter: get_hot_dimension_rows(
            bets.unionByName(non_bet_events, True).filter(time_filter),
            anchors,
            "userId",
        )
        for time_filter, anchors in scan_ranges.items()
    }

    def join_anchors(events: DataFrame) -> DataFrame:
        joined_dfs = (
            join_dimension(
                events.filter(time_filter),
                anchors,
                "userId",
                busiest=hot_anchors[time_filter],
            )
            for time_filter, anchors in scan_ranges.items()
        )
        return reduce(DataFrame.unionByName, joined_dfs).filter(
            _in_window(max(study.windows))
        )

    return (
        with_market_columns(
            join_anchors(bets),
            history.contracts,
            "createdTime AS opened",
            busiest_in=bets.filter(in_scan_range),
        )
        .selectExpr("* EXCEPT (opened)", "createdTime - opened AS age_ms")
        .unionByName(join_anchors(non_bet_events), allowMissingColumns=True)
    )


def _plan_scan_ranges(anchors: DataFrame, study: StudyConfig) -> dict[str, DataFrame]:
    """Map literal ``createdTime`` scan predicates to the anchors whose windows overlap each range.

    Cohort users have bet recently, so older events can be skipped, except for the few users whose recent
    bets were all on unknown markets. Their anchors are materialized separately so that Spark knows the
    table is small and can join it without shuffling the older events.
    """
    lookback_ms = max(study.windows) * DAY_MS
    cutoff_ms = study.as_of_ms - study.gone_from_days * DAY_MS
    scan_ranges = {f"createdTime >= {cutoff_ms - lookback_ms}": anchors}
    min_anchor = anchors.selectExpr("min(anchor)").first()[0]
    if min_anchor is not None and min_anchor < cutoff_ms:
        older_range = f"createdTime >= {min_anchor - lookback_ms} AND createdTime < {cutoff_ms - lookback_ms}"
        scan_ranges[older_range] = materialize(anchors.filter(f"anchor < {cutoff_ms}"))
    return scan_ranges


def bundled_events(history: History, study: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Return pre-aggregated :func:`recent_events` without market data; each row represents ``weight`` events.

    A user's events of the same kind and UTC day normally fall in the same windows, so they are aggregated into one
    row with their latest time and total ``likes``. The anchor is attached in the same shuffle that computes it.
    Only groups that straddle a window start or the anchor are re-read and joined as individual events.
    """
    bets = weight_bets_by_market_matches(history.bets, history.contracts).selectExpr(
        "*", f"{_BET} AS kind", "0L AS likes"
    )
    comments = history.comments.selectExpr(
        "userId", "createdTime", f"{_COMMENT} AS kind", "likes"
    )
    markets = history.contracts.selectExpr(
        "creatorId AS userId", "createdTime", f"{_MARKET} AS kind", "0L AS likes"
    )
    non_bet_events = coalesce_events(comments.unionByName(markets))
    non_bet_events = non_bet_events.dropna(subset=["userId", "createdTime"]).selectExpr(
        "*", "1L AS weight"
    )
    events = bets.unionByName(non_bet_events).select(
        "*", *named_columns(day=whole_days("createdTime"))
    )
    first_day = whole_days(f"anchor - {days(max(study.windows))}")
    join_keys = ("userId", "kind", "day")
    boundaries = ["anchor + 1", *(f"anchor - {days(n)}" for n in study.windows)]
    crosses_boundary = " OR ".join(
        f"(min(start_time) < {boundary} AND max(end_time) >= {boundary})"
        for boundary in boundaries
    )
    daily_totals = materialize(
        build_anchored_spans(events, study, is_bet=f"kind = {_BET}")
        # Recompute the day column to keep it out of the shuffle.
        .selectExpr("* EXCEPT (day)", f"{whole_days('start_time')} AS day")
        .filter(f"weight > 0 AND day >= {first_day}")
        .groupBy(*USER_COLUMNS, "kind", "day")
        .agg(
            *named_columns(
                createdTime="max(end_time)",
                weight="sum(weight * num_events)",
                likes="sum(likes * num_events)",
                cut_from=f"IF({crosses_boundary}, min(start_time), NULL)",
            )
        )
    )
    result = daily_totals.filter("cut_from IS NULL").drop("cut_from")
    rescan_start = daily_totals.selectExpr("min(cut_from)").first()[0]
    if rescan_start is not None:
        boundary_days = daily_totals.filter("cut_from IS NOT NULL").select(
            *USER_COLUMNS, "kind", "day"
        )
        candidates = prefilter_by_keys(
            events.filter(f"createdTime >= {rescan_start}L AND weight > 0"),
            boundary_days,
            *join_keys,
        )
        result = result.unionByName(
            join_dimension(candidates, boundary_days, *join_keys)
        )
    return result.filter(_in_window(max(study.windows))).selectExpr(
        "* EXCEPT (day)", "CAST(NULL AS BIGINT) AS age_ms"
    )


def aggregate_window_totals(
    events: DataFrame, study: StudyConfig = DEFAULT_STUDY, cap_at_anchor: bool = False
) -> DataFrame:
    """Compute all counts and the min, max and standard deviation of market age in one aggregation per user.

    Windows have no upper bound unless ``cap_at_anchor`` is set, so they include comments and markets
    created after the last bet. :data:`LEAKAGE_COLUMNS` counts those separately. If ``events`` has a
    ``weight`` column, each row counts that many times.
    """
    weight = "weight" if "weight" in events.columns else "1L"

    def count_events(kind: int, condition: str) -> str:
        return f"coalesce(sum(IF(kind = {kind} AND {condition}, {weight}, NULL)), 0L)"

    def window_aggs(n: int) -> dict[str, str]:
        in_window = _in_window(n) + (
            " AND createdTime <= anchor" if cap_at_anchor else ""
        )
        return {
            f"numContractsCreatedLast{n}Days": count_events(_MARKET, in_window),
            f"numCommentLikesLast{n}Days": f"sum(IF({in_window}, coalesce(likes, 0), 0))",
            f"numCommentsLast{n}Days": count_events(_COMMENT, in_window),
            f"bettingDaysLast{n}Days": count_lookback_dates(
                "createdTime", "anchor", n, only=f"kind = {_BET}"
            ),
            f"numBetsLast{n}Days": count_events(_BET, in_window),
            # Round to microseconds so that a standard deviation of exactly k days never floors to k - 1.
            f"stdMarketAgeLast{n}Days": _in_days(
                f"round(stddev_samp({_age_in_window(n)}), 3)"
            ),
            f"minMarketAgeLast{n}Days": _in_days(f"min({_age_in_window(n)})"),
            f"maxMarketAgeLast{n}Days": _in_days(f"max({_age_in_window(n)})"),
        }

    return events.groupBy(*USER_COLUMNS).agg(
        *_build_window_columns(study, window_aggs),
        *named_columns(
            daysSinceLastBet=study.days_since("anchor"),
            numCommentsAfterLastBet=count_events(_COMMENT, "createdTime > anchor"),
            numContractsCreatedAfterLastBet=count_events(
                _MARKET, "createdTime > anchor"
            ),
        ),
    )


def compute_bets_per_market(
    events: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Compute the number of markets bet on and bets-per-market statistics for each user and window."""

    def distribution_aggs(n: int) -> dict[str, str]:
        return {
            f"numMarkets{n}Days": f"count(bets_{n})",
            f"medianBetsPerMarket{n}Days": f"median(bets_{n})",
            f"stdBetsPerMarket{n}Days": f"stddev_samp(bets_{n})",
            f"minBetsPerMarket{n}Days": f"min(bets_{n})",
            f"maxBetsPerMarket{n}Days": f"max(bets_{n})",
        }

    return (
        events.filter(f"kind = {_BET}")
        .groupBy("userId", "contractId")
        .agg(
            *_build_window_columns(
                study, lambda n: {f"bets_{n}": f"nullif(count_if({_in_window(n)}), 0)"}
            )
        )
        .groupBy("userId")
        .agg(*_build_window_columns(study, distribution_aggs))
    )


def compute_median_market_age(
    events: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Compute the median market age at bet time, floored to days, for each user and window.

    Ages are pre-aggregated into one-day buckets, so the median buffers two values per bucket rather
    than one per bet. The result is still exact: two middle values in the same bucket always floor to
    that day, and otherwise they are the maximum of one bucket and the minimum of another.
    """

    def daily_aggs(n: int) -> dict[str, str]:
        return {
            f"bets_{n}": f"count({_age_in_window(n)})",
            f"least_{n}": f"min({_age_in_window(n)})",
            f"greatest_{n}": f"max({_age_in_window(n)})",
        }

    def median_agg(n: int) -> dict[str, str]:
        age = f"IF(upper_end, greatest_{n}, least_{n})"
        weight = f"IF(upper_end, greatest(bets_{n} - 1, 0), least(bets_{n}, 1))"
        return {
            f"medianMarketAgeLast{n}Days": _in_days(
                f"percentile({age}, 0.5D, {weight})"
            )
        }

    return (
        events.filter("age_ms IS NOT NULL")
        .groupBy("userId", *named_columns(age_days=whole_days("age_ms")))
        .agg(*_build_window_columns(study, daily_aggs))
        .select("*", *named_columns(upper_end="explode(array(false, true))"))
        .groupBy("userId")
        .agg(*_build_window_columns(study, median_agg))
    )


def build_user_features(
    history: History, study: StudyConfig = DEFAULT_STUDY, cap_at_anchor: bool = False
) -> DataFrame:
    """Build all :func:`feature_columns`, plus the anchor, first bet time and leakage counts."""
    events = materialize(recent_events(history, study))
    return (
        aggregate_window_totals(events, study, cap_at_anchor)
        .join(compute_bets_per_market(events, study), "userId", "left")
        .join(compute_median_market_age(events, study), "userId", "left")
    )


def build_feature_table(
    history: History, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Build the feature table with its output schema, exactly :func:`feature_columns`."""
    return build_user_features(history, study).select(*feature_columns(study))


def build_user_totals(
    history: History,
    study: StudyConfig = DEFAULT_STUDY,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Build the selected ``columns`` of :func:`aggregate_window_totals`, whose features suffice for most models.

    Individual bets are joined to their markets only if a market age column is requested.
    """
    count_only_columns = {*USER_COLUMNS, *count_columns(study), *LEAKAGE_COLUMNS}
    events = (
        bundled_events if count_only_columns.issuperset(columns) else recent_events
    )(history, study)
    return aggregate_window_totals(events, study).select(*columns)
