"""Active user counts, retention, churn and survival metrics.

Bets are pre-aggregated to one row per user and day or month before any window function runs, and
unpartitioned windows process only one row per calendar day or month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from oddsloom.churn.cohort import compute_user_lifespans
from oddsloom.functions.expressions import named_columns
from oddsloom.functions.markets import IS_DATED_BET
from oddsloom.functions.times import (
    DAY_MS,
    day_index_to_date,
    month_index_to_date,
    days,
    month_index,
    utc_date,
    whole_days,
)
from oddsloom.operators.running import over_clause
from oddsloom.operators.spans import bet_spans, merge_spans
from oddsloom.study import DEFAULT_STUDY, StudyConfig

ACTIVE_WINDOW_DAYS = (1, 7, 30)

_BET_MONTH = month_index(utc_date("createdTime"))


def count_daily_active_users(
    bets: DataFrame,
    window_days: Sequence[int] = ACTIVE_WINDOW_DAYS,
    away_days: int = 30,
) -> DataFrame:
    """Return exact active user counts per betting date, for each trailing window in ``window_days``.

    Each user-day adds +1 once the user's previous betting day has left the window, and -1 when it
    leaves the window itself. A running sum of these deltas avoids a distinct count per date.
    """
    gap = f"day - lag(day) {over_clause(['userId'], ['day'])}"
    daily_activity = (
        bets.filter(IS_DATED_BET)
        .groupBy("userId", *named_columns(day=whole_days("createdTime")))
        .agg(*named_columns(bets="count(*)"))
        .select("*", *named_columns(gap=gap))
        .groupBy("day", "gap")
        .agg(*named_columns(users="count(*)", bets="sum(bets)"))
    )
    deltas = ["day, 0, users"]
    for n in window_days:
        deltas += [
            f"day + greatest(0, {n} - gap), {n}, users",
            f"day + {n}, {n}, -users",
        ]
    return (
        daily_activity.selectExpr(
            "gap",
            "bets",
            f"stack({len(deltas)}, {', '.join(deltas)}) AS (day, span, users)",
        )
        .groupBy("day")
        .agg(
            *named_columns(
                {f"change_{n}": f"sum(IF(span = {n}, users, 0))" for n in window_days}
            ),
            *named_columns(
                num_bets="sum(IF(span = 0, bets, 0))",
                new_users="sum(IF(span = 0 AND gap IS NULL, users, 0))",
                returning_users=f"sum(IF(span = 0 AND gap > {away_days}, users, 0))",
            ),
        )
        .select(
            *named_columns(bet_date=day_index_to_date("day")),
            "num_bets",
            *named_columns(
                {
                    f"users_{n}": f"sum(change_{n}) {over_clause([], ['day'])}"
                    for n in window_days
                }
            ),
            "new_users",
            "returning_users",
        )
        .filter("num_bets > 0")
    )


def compute_monthly_retention(bets: DataFrame) -> DataFrame:
    """Return the share of each monthly cohort that bet in its first month and in each later month."""
    cohort_activity = (
        bets.filter(IS_DATED_BET)
        .select("userId", *named_columns(month=_BET_MONTH))
        .distinct()
        .select("*", *named_columns(began=f"min(month) {over_clause(['userId'])}"))
        .groupBy("began", "month")
        .agg(*named_columns(users="count(*)"))
    )
    num_active = "coalesce(users[began + months_since], 0)"
    return (
        cohort_activity.groupBy("began")
        .agg(
            *named_columns(
                users="map_from_entries(collect_list(struct(month, users)))",
                last="max(month)",
            )
        )
        .select("began", "users", *named_columns(latest=f"max(last) {over_clause([])}"))
        .select(
            "*", *named_columns(months_since="explode(sequence(0, latest - began))")
        )
        .select(
            *named_columns(cohort_month=month_index_to_date("began")),
            "months_since",
            *named_columns(
                cohort_size="users[began]",
                num_active=num_active,
                retention=f"{num_active} / users[began]",
            ),
        )
    )


def compute_monthly_churn(
    bets: DataFrame,
    start_date: date = date(2022, 2, 1),
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Return cohort counts and the inactive rate at each month start, from ``start_date`` to the as-of date.

    A user's state is forward-filled until the next month in which they bet, so each user
    contributes one row per month and the bets are scanned once.
    """
    first_month, last_month = (
        d.year * 12 + d.month - 1 for d in (start_date, study.as_of)
    )
    user_window = over_clause(["userId"], ["month"])
    user_snapshots = (
        bets.filter(f"{IS_DATED_BET} AND {_BET_MONTH} < {last_month}")
        .groupBy(
            "userId", *named_columns(month=f"greatest({_BET_MONTH}, {first_month - 1})")
        )
        .agg(
            *named_columns(first_time="min(createdTime)", last_time="max(createdTime)")
        )
        .select(
            "month",
            "last_time",
            *named_columns(
                began=f"min(first_time) {user_window}",
                until=f"lead(month, 1, {last_month}) {user_window}",
            ),
        )
        .filter("month < until")
        .select(
            "began",
            "last_time",
            *named_columns(as_of="explode(sequence(month + 1, until))"),
        )
    )
    month_spine = bets.sparkSession.range(
        first_month, last_month + 1, numPartitions=1
    ).toDF("as_of")
    as_of_ms = f"unix_date({month_index_to_date('as_of')}) * {days(1)}"
    tenure_days = whole_days(f"{as_of_ms} - began")
    idle_days = whole_days(f"{as_of_ms} - last_time")
    return (
        user_snapshots.unionByName(month_spine, allowMissingColumns=True)
        .groupBy(*named_columns(as_of_date=month_index_to_date("as_of")))
        .agg(
            *named_columns(
                num_users="count(began)",
                num_active=f"count_if({study.is_active_member(tenure_days, idle_days)})",
                num_inactive=f"count_if({study.is_inactive_member(idle_days)})",
            )
        )
        .select(
            "*",
            *named_columns(
                inactive_rate="try_divide(num_inactive, num_active + num_inactive)"
            ),
        )
    )


def _kaplan_meier(
    durations: DataFrame, duration_alias: str, event_count_alias: str
) -> DataFrame:
    """Return the Kaplan-Meier survival curve over ``days``. Rows where ``ended`` is false are right-censored."""
    # The logarithm is undefined when every at-risk row has an event, which can only happen at the longest duration.
    product_limit = f"exp(sum(log1p(-ends / num_at_risk)) {over_clause([], ['days'])})"
    return (
        durations.groupBy("days")
        .agg(*named_columns(spells="count(*)", ends="count_if(ended)"))
        .select(
            "*",
            *named_columns(num_at_risk=f"sum(spells) {over_clause([], ['days DESC'])}"),
        )
        .select(
            *named_columns({duration_alias: "days"}),
            "num_at_risk",
            *named_columns({event_count_alias: "ends"}),
            *named_columns(
                num_censored="spells - ends",
                survival=f"IF(ends = num_at_risk, 0D, {product_limit})",
            ),
        )
    )


def estimate_lifetime_survival(
    bets: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the survival curve of user lifetimes. Users who are not yet inactive are right-censored."""
    lifetime = whole_days("unix_millis(lastBetTime) - unix_millis(firstBetTime)")
    users = compute_user_lifespans(bets, study).select(
        *named_columns(days=lifetime, ended=study.is_inactive())
    )
    return _kaplan_meier(users, "lifetime_days", "num_churned")


def estimate_return_rates(
    bets: DataFrame, study: StudyConfig = DEFAULT_STUDY, horizon_days: int = 30
) -> DataFrame:
    """Estimate the probability of a bet within ``horizon_days`` of reaching each inactivity gap length (1+ days).

    ``num_at_risk`` counts the gaps that reached that length. Of those, ``num_returned`` ended on that day and
    ``num_censored`` were still open at that length on the as-of date. ``return_chance`` is an unweighted share of
    the ``num_followed`` gaps that reached that length at least a full horizon before the as-of date, so every gap
    counts equally. It is null if there are no such gaps.
    """
    max_gap_ms = DAY_MS - 1
    sessions = merge_spans(
        bet_spans(bets.filter(f"createdTime < {study.as_of_ms}L"), max_gap_ms),
        max_gap_ms,
    )
    next_bet = f"lead(start_time) {over_clause(['userId'], ['start_time'])}"
    gap_days = whole_days(f"coalesce({next_bet}, {study.as_of_ms}L) - end_time")
    gaps = sessions.select(
        *named_columns(
            length=gap_days,
            ended=f"int({next_bet} IS NOT NULL)",
            known=study.days_since("end_time"),
        )
    )
    # A gap counts toward every length up to a cutoff, so emit deltas at the cutoffs and take descending running sums.
    deltas = f"""stack(3,
        length, 1, ended, 0, 0,
        least(length, known - {horizon_days}), 0, 0, 1, ended,
        length - {horizon_days}, 0, 0, 0, -ended) AS (pause_days, pauses, returns, followed, back)"""
    desc_window = over_clause([], ["pause_days DESC"])
    return (
        gaps.selectExpr(deltas)
        .filter("pause_days > 0")
        .groupBy("pause_days")
        .agg(
            *named_columns(
                {
                    name: f"sum({name})"
                    for name in ("pauses", "returns", "followed", "back")
                }
            )
        )
        .select(
            "pause_days",
            *named_columns(num_at_risk=f"sum(pauses) {desc_window}"),
            *named_columns(num_returned="returns", num_censored="pauses - returns"),
            *named_columns(num_followed=f"sum(followed) {desc_window}"),
            *named_columns(
                return_chance=f"try_divide(sum(back) {desc_window}, sum(followed) {desc_window})"
            ),
        )
        .filter("num_returned + num_censored > 0")
    )
