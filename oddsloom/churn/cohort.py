"""Who is under study, and the instant that each user's look-back windows end at."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.markets import IS_DATED_BET
from oddsloom.functions.times import days, period_index, whole_days
from oddsloom.operators.joins import join_dimension, marked, prefilter_by_keys
from oddsloom.operators.running import PRECEDING_ROWS_FRAME, over_clause
from oddsloom.operators.spans import coalesce_events, partial_spans
from oddsloom.sources.scratch import materialize
from oddsloom.study import DEFAULT_STUDY, StudyConfig

_NUM_TIME_BUCKETS = 8

USER_COLUMNS = ("userId", "first_time", "anchor", "dailyStreak")


def compute_user_lifespans(
    bets: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Each bettor's first and last bet, the days since them, and whether they are in the cohort."""
    return (
        bets.filter(IS_DATED_BET)
        .groupBy("userId")
        .agg(
            *named_columns(
                numBets="count(*)",
                firstBetTime="timestamp_millis(min(createdTime))",
                lastBetTime="timestamp_millis(max(createdTime))",
                daysSinceFirstBet=study.days_since("min(createdTime)"),
                daysSinceLastBet=study.days_since("max(createdTime)"),
            )
        )
        .select("*", *named_columns(inCohort=study.in_cohort()))
    )


def compute_user_anchors(
    bets: DataFrame, contracts: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """One row per cohort user who has bet on a known market.

    All bets decide who is in the cohort and give ``first_time``. Only those on known markets give
    the ``anchor``, which is the latest of them, and ``dailyStreak``, the whole days spanned by the
    streak that ends there.

    The result is stored, because joining it back to all events can only avoid shuffling them if
    its size is known.
    """
    spans = build_anchored_spans(weight_bets_by_market_matches(bets, contracts), study)
    return materialize(
        spans.filter("end_time = anchor").select(*USER_COLUMNS).distinct()
    )


def weight_bets_by_market_matches(bets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each dated bet's user, time and ``weight``: the rows that its market has in ``contracts``, 0 if unknown.

    One sieve finds the bets that may name an absent or repeated market. A second holds the known markets that pass
    the first, so a bet that passes only the first surely names an absent one. Only those that pass both are joined.
    """
    bets = coalesce_events(bets)
    irregular = materialize(
        bets.selectExpr("contractId", "0L AS copies")
        .union(contracts.selectExpr("id", "1L"))
        .groupBy("contractId")
        .agg(*named_columns(copies="sum(copies)"))
        .filter("contractId IS NOT NULL AND copies != 1")
    )
    dated = bets.filter(IS_DATED_BET).select("userId", "contractId", "createdTime")
    known = prefilter_by_keys(
        contracts.selectExpr("id AS contractId"), irregular, "contractId"
    )
    dated = marked(dated, irregular, "contractId", flag="maybe_irregular")
    dated = marked(dated, known, "contractId", flag="maybe_known")
    unsure = "(maybe_irregular AND maybe_known)"
    return (
        join_dimension(dated.filter(unsure), irregular, "contractId", how="left")
        .unionByName(
            dated.filter(f"NOT {unsure}").select(
                "*", *named_columns(copies="IF(maybe_irregular, 0L, 1L)")
            )
        )
        .select(
            "userId",
            "createdTime",
            *named_columns(weight="IF(contractId IS NULL, 0L, coalesce(copies, 1L))"),
        )
    )


def build_anchored_spans(
    events: DataFrame, study: StudyConfig = DEFAULT_STUDY, is_bet: str = "true"
) -> DataFrame:
    """The :func:`partial_spans` of the cohort's ``events``, each with its user's columns of :func:`user_anchors`.

    The events are :func:`weighted_bets`, and any others that ``is_bet`` tells apart from them. They are shuffled
    once, as spans of a day, so a very busy account is hardly heavier than a daily visitor.
    """
    periods = events.select(
        "*", *named_columns(_period=period_index("createdTime", study.streak_gap_ms))
    )
    last_known = f"max(IF({is_bet} AND weight > 0, end_time, NULL))"
    of_user = over_clause(["userId"])
    pause = f"start_time - {last_known} {over_clause(['userId'], ['start_time'], PRECEDING_ROWS_FRAME)}"
    opens = f"IF({is_bet} AND weight > 0, IF({pause} <= {study.streak_gap_ms}L, NULL, start_time), NULL)"
    in_cohort = study.in_cohort(
        study.days_since("first_time"), study.days_since("_last_time")
    )
    return (
        partial_spans(periods)
        .selectExpr("* EXCEPT (end_time)", "end_time - start_time AS _length")
        # Ids are most of a span's bytes, and compress in the shuffle only where they repeat close together.
        .sortWithinPartitions("userId", "start_time")
        # Left to the windows, the shuffle would also carry their arguments.
        .repartition("userId")
        .selectExpr("* EXCEPT (_length)", "start_time + _length AS end_time")
        .select("*", *named_columns(_opens=opens))
        .select(
            "*",
            *named_columns(
                first_time=f"min(IF({is_bet}, start_time, NULL)) {of_user}",
                anchor=f"{last_known} {of_user}",
                _last_time=f"max(IF({is_bet}, end_time, NULL)) {of_user}",
                _streak_start=f"max(_opens) {of_user}",
            ),
        )
        .filter(f"{in_cohort} AND anchor IS NOT NULL")
        .select(
            "*",
            *named_columns(
                dailyStreak=f"CAST({whole_days('anchor - _streak_start')} AS DOUBLE)"
            ),
        )
        .drop("_period", "_opens", "_last_time", "_streak_start")
    )


def prefilter_window_events(
    events: DataFrame, anchors: DataFrame, window_days: int
) -> DataFrame:
    """All ``events`` from the start of their user's window on, and some earlier ones, without shuffling any.

    Time is cut into a few slots, and events are sifted by user and slot. Where the cuts lie decides only how
    many needless events are left for the exact join.
    """
    start = f"anchor - {days(window_days)}"
    low, high = anchors.selectExpr(
        f"approx_percentile({start}, array(0.01D, 0.99D))"
    ).first()[0] or (0, 0)

    def slot(time: str) -> str:
        return f"IF({time} < {low}L, -1L, (least({time}, {high}L) - {low}L) DIV {(high - low) // _NUM_TIME_BUCKETS + 1}L)"

    covered = anchors.select(
        "userId",
        *named_columns(
            _slot=f"explode(sequence({slot(start)}, {_NUM_TIME_BUCKETS - 1}L))"
        ),
    )
    placed = events.select("*", *named_columns(_slot=slot("createdTime")))
    return prefilter_by_keys(placed, covered, "userId", "_slot").drop("_slot")
