"""Backtest the churn study on historical as-of dates and compare its risk scores with actual outcomes.

Each date uses only records created before it, so it has its own cohort, anchors, outlier thresholds and model.
Scans are still shared across dates: the bets are read twice in total, and each event is replicated only for the
few dates whose lookback window contains it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsloom.churn.frame import outlier_columns
from oddsloom.functions.expressions import double, named_columns
from oddsloom.functions.markets import IS_DATED_BET
from oddsloom.functions.times import (
    count_lookback_dates,
    days,
    epoch_ms,
    in_lookback,
    utc_date,
    whole_days,
)
from oddsloom.models.evaluation import probability_scores
from oddsloom.models.formulas import CLASSIFIER_PREDICTORS, IDLE_DAYS, LABEL
from oddsloom.models.logistic import LogitModel, fit_logits, sigmoid
from oddsloom.operators.joins import join_dimension, with_market_columns
from oddsloom.sources.scratch import materialize
from oddsloom.sources.tables import History
from oddsloom.study import DEFAULT_STUDY, StudyConfig

_BET, _COMMENT, _MARKET = range(3)


def month_starts(start_date: date, end_date: date) -> tuple[date, ...]:
    """Return the first day of each month, from the month of ``start_date`` through that of ``end_date``."""
    months = range(
        12 * start_date.year + start_date.month - 1, 12 * end_date.year + end_date.month
    )
    return tuple(date(month // 12, month % 12 + 1, 1) for month in months)


def run_backtest(
    history: History,
    dates: Sequence[date],
    study: StudyConfig = DEFAULT_STUDY,
    predictors: Sequence[str] = CLASSIFIER_PREDICTORS,
) -> DataFrame:
    """Return one row per date and user active on that date, with ``risk``, ``went_quiet`` and the date's metrics.

    ``went_quiet`` marks users who placed no bets from that date until the inactivity threshold had passed. ``auc``
    and ``brier`` evaluate ``risk`` against it. Both metrics and ``risk`` are null for a date whose model has no
    unique finite maximum likelihood estimate. ``predictors`` may be any columns of :func:`compute_snapshot_counts`.
    """
    if not dates:
        raise ValueError("name at least one date")
    as_of_times = sorted(set(map(epoch_ms, dates)))
    snapshots = materialize(compute_snapshot_counts(history, as_of_times, study))
    models = [
        LogitModel(tuple(predictors), f"as_of = {as_of}L") for as_of in as_of_times
    ]
    fits = fit_logits(_build_model_frames(snapshots, study), LABEL, models)
    when_clauses = " ".join(
        f"WHEN {as_of}L THEN {fit.log_odds}"
        for as_of, fit in zip(as_of_times, fits, strict=True)
    )
    scored = snapshots.filter(f"{IDLE_DAYS} < {study.inactive_after_days}").select(
        "as_of",
        "userId",
        IDLE_DAYS,
        *named_columns(log_odds=f"CASE as_of {when_clauses} END", actual="went_quiet"),
    )
    return scored.join(
        F.broadcast(probability_scores(scored, ["as_of"])), "as_of", "left"
    ).select(
        *named_columns(as_of_date=utc_date("as_of")),
        "userId",
        IDLE_DAYS,
        *named_columns(risk=sigmoid("log_odds"), went_quiet="actual"),
        "auc",
        "brier",
    )


def compute_snapshot_counts(
    history: History, as_of_times: Sequence[int], study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Return idle days, tenure, event and betting-day counts, and ``went_quiet`` per ``as_of`` and cohort user."""
    # A bet becomes visible to a snapshot only once both the bet and its market exist.
    bets = with_market_columns(
        history.bets.filter(IS_DATED_BET),
        history.contracts,
        "createdTime AS opened",
        how="left",
    ).select(
        "userId",
        "createdTime",
        *named_columns(
            known_from="IF(opened IS NULL, NULL, greatest(createdTime, opened))"
        ),
    )
    anchors = materialize(_anchors_by_date(bets, as_of_times, study))
    comments = history.comments.selectExpr(
        "userId", "createdTime", f"{_COMMENT} AS kind"
    )
    markets = history.contracts.selectExpr(
        "creatorId AS userId", "createdTime", f"{_MARKET} AS kind"
    )
    events = (
        comments.unionByName(markets)
        .select("*", *named_columns(known_from="createdTime"))
        .unionByName(bets.select("*", *named_columns(kind=str(_BET))))
        .filter(f"createdTime < {max(as_of_times)}L")
    )
    in_snapshot = f"known_from < look.as_of AND {in_lookback('createdTime', 'look.anchor', max(study.windows))}"
    count_exprs = {}
    for n in study.windows:
        for name, event_type in (
            ("numBets", _BET),
            ("numComments", _COMMENT),
            ("numContractsCreated", _MARKET),
        ):
            count_exprs[f"{name}Last{n}Days"] = (
                f"count_if(kind = {event_type} AND {in_lookback('createdTime', 'anchor', n)})"
            )
        count_exprs[f"bettingDaysLast{n}Days"] = count_lookback_dates(
            "createdTime", "anchor", n, only=f"kind = {_BET}"
        )
    return (
        join_dimension(events, anchors, "userId")
        .selectExpr(
            "userId",
            "createdTime",
            "kind",
            f"inline(filter(looks, look -> {in_snapshot}))",
        )
        .groupBy("as_of", "userId", "first_time", "anchor", "went_quiet")
        .agg(
            *named_columns(
                {
                    IDLE_DAYS: whole_days("as_of - anchor"),
                    "daysSinceFirstBet": whole_days("as_of - first_time"),
                }
            ),
            *named_columns(count_exprs),
        )
    )


def _anchors_by_date(
    bets: DataFrame, as_of_times: Sequence[int], study: StudyConfig
) -> DataFrame:
    """Return a ``looks`` array per user, with their first bet and anchor for each date they are in the cohort.

    Bets are pre-aggregated into buckets between consecutive dates, so row size is bounded regardless of bet volume.
    """

    def bucket_index(time_col: str) -> str:
        return " + ".join(f"int({time_col} >= {as_of}L)" for as_of in as_of_times)

    def filter_times(field: str, condition: str) -> str:
        return f"filter(stretches.{field}, time -> time {condition})"

    in_horizon = f"BETWEEN as_of AND as_of + {days(study.inactive_after_days + 1)} - 1"
    snapshot_struct = f"""struct(
        as_of AS as_of,
        array_min({filter_times("first", "< as_of")}) AS first_time,
        array_max({filter_times("last", "< as_of")}) AS last_time,
        array_max(filter(stretches, stretch -> stretch.known_from < as_of).last) AS anchor,
        tinyint(size({filter_times("first", in_horizon)}) = 0) AS went_quiet)"""
    in_cohort = study.in_cohort(
        whole_days("look.as_of - look.first_time"),
        whole_days("look.as_of - look.last_time"),
    )
    snapshot_array = f"transform(array({', '.join(f'{as_of}L' for as_of in as_of_times)}), as_of -> {snapshot_struct})"
    return (
        bets.groupBy(
            "userId",
            *named_columns(
                placed_in=bucket_index("createdTime"),
                known_in=bucket_index("known_from"),
            ),
        )
        .agg(
            *named_columns(
                first="min(createdTime)",
                last="max(createdTime)",
                known_from="max(known_from)",
            )
        )
        .groupBy("userId")
        .agg(*named_columns(stretches="collect_list(struct(first, last, known_from))"))
        .select(
            "userId",
            *named_columns(
                looks=f"filter({snapshot_array}, look -> {in_cohort} AND look.anchor IS NOT NULL)"
            ),
        )
    )


def _build_model_frames(snapshots: DataFrame, study: StudyConfig) -> DataFrame:
    """Return the labelled cohort for each date, excluding that date's upper outliers."""
    columns = outlier_columns(study)
    sigmas = double(study.outlier_sigmas)
    thresholds = {
        f"{name}_limit": f"avg({name}) + {sigmas} * stddev_samp({name})"
        for name in columns
    }
    return (
        snapshots.join(
            F.broadcast(snapshots.groupBy("as_of").agg(*named_columns(thresholds))),
            "as_of",
        )
        .filter(
            " AND ".join(
                [study.in_cohort(), *(f"{name} < {name}_limit" for name in columns)]
            )
        )
        .select(
            *snapshots.columns,
            *named_columns({LABEL: f"tinyint({study.is_inactive()})"}),
        )
    )
