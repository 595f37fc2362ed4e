"""Labelled training examples for each user and betting day, with point-in-time features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.markets import IS_DATED_BET
from oddsloom.functions.times import days, whole_days
from oddsloom.operators.joins import join_dimension
from oddsloom.operators.running import over_clause
from oddsloom.sources.tables import History
from oddsloom.study import DEFAULT_STUDY, StudyConfig

_SHORT, _LONG = 7, 30
_BET, _COMMENT, _MARKET = range(3)

# Maps each count feature to its event type and lookback window in days.
_COUNT_FEATURES = {
    f"bets_{_SHORT}": (_BET, _SHORT),
    f"bets_{_LONG}": (_BET, _LONG),
    f"comments_{_LONG}": (_COMMENT, _LONG),
    f"markets_created_{_LONG}": (_MARKET, _LONG),
}
EXAMPLE_FEATURES = (
    "bets_7",
    "bets_30",
    "betting_days_30",
    "comments_30",
    "markets_created_30",
)


def build_daily_examples(
    history: History, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Return one example per established user and betting date, anchored at that date's last bet.

    A lookback window covers whole days plus a partial first and last day. Events are therefore
    pre-aggregated per user and day, split at the few window boundaries that fall on that day, and
    the daily counts are summed over each window. This avoids a range join of events to anchors.

    The label is null when the as-of date is too early to determine the outcome.
    """
    user_window = over_clause(["userId"], ["day"])

    def range_sum(expr: str, start_offset: int, end_offset: int) -> str:
        frame = f"RANGE BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING"
        return f"coalesce(sum({expr}) {over_clause(['userId'], ['day'], frame)}, 0)"

    def window_sum(name: str, daily_template: str = "{}") -> str:
        _, n = _COUNT_FEATURES[name]
        first_day, full_day, last_day = (
            daily_template.format(f"{part}_{name}") for part in ("tail", "all", "head")
        )
        return f"{range_sum(first_day, n, n)} + {range_sum(full_day, n - 1, 1)} + {last_day}"

    features = {name: window_sum(name) for name in _COUNT_FEATURES}
    features[f"betting_days_{_LONG}"] = window_sum(
        f"bets_{_LONG}", daily_template="least({}, 1)"
    )
    label = f"CASE WHEN {study.is_inactive('idle_days')} THEN 1Y WHEN NOT censored THEN 0Y END"
    return (
        _aggregate_daily_counts(history, study)
        .select("*", *named_columns(features, began=f"min(first_bet) {user_window}"))
        .filter("anchor_time IS NOT NULL")
        .select("*", *named_columns(next_bet=f"lead(first_bet) {user_window}"))
        .filter(f"{study.days_since('began')} > {study.established_after_days}")
        .select(
            "userId",
            *named_columns(bet_date="date_from_unix_date(day)"),
            "anchor_time",
            *EXAMPLE_FEATURES,
            *named_columns(
                idle_days=whole_days(
                    f"coalesce(next_bet, {study.as_of_ms}L) - anchor_time"
                ),
                censored="next_bet IS NULL",
            ),
        )
        .select("*", *named_columns(inactive=label))
    )


def _aggregate_daily_counts(history: History, study: StudyConfig) -> DataFrame:
    """Count events per user, day and feature: ``all`` covers the full day, ``head`` ends at the day's
    anchor, and ``tail`` begins at the start of a later anchor's lookback window.
    """

    def select_past_events(df: DataFrame, user_col: str, event_type: int) -> DataFrame:
        day = f"CAST({whole_days('createdTime')} AS INT)"
        events = df.select(
            *named_columns(userId=user_col, day=day, kind=str(event_type)),
            "createdTime",
        )
        return events.filter(f"{IS_DATED_BET} AND createdTime < {study.as_of_ms}L")

    bets = select_past_events(history.bets, "userId", _BET)
    events = bets.unionByName(
        select_past_events(history.comments, "userId", _COMMENT)
    ).unionByName(select_past_events(history.contracts, "creatorId", _MARKET))
    lookbacks = (0, _SHORT, _LONG)
    window_boundaries = (
        bets.groupBy("userId", "day")
        .agg(*named_columns(anchor="max(createdTime)"))
        .select("*", *named_columns(back=f"explode(array{lookbacks})"))
        .groupBy("userId", *named_columns(day="day - back"))
        .agg(
            *named_columns(
                {
                    f"cut_{n}": f"max(IF(back = {n}, anchor - {days(n)}, NULL))"
                    for n in lookbacks
                }
            )
        )
    )
    count_exprs = {}
    for name, (event_type, n) in _COUNT_FEATURES.items():
        count_exprs[f"all_{name}"] = f"count_if(kind = {event_type})"
        count_exprs[f"head_{name}"] = (
            f"count_if(kind = {event_type} AND createdTime <= cut_0)"
        )
        count_exprs[f"tail_{name}"] = (
            f"count_if(kind = {event_type} AND createdTime >= cut_{n})"
        )
    bet_time = f"IF(kind = {_BET}, createdTime, NULL)"
    return (
        join_dimension(events, window_boundaries, "userId", "day", how="left")
        .groupBy("userId", "day")
        .agg(
            *named_columns(
                count_exprs,
                first_bet=f"min({bet_time})",
                anchor_time=f"max({bet_time})",
            )
        )
    )
