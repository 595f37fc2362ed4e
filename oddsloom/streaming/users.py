"""Live tables of user activity, over a stream of bets that may arrive out of order.

Each batch is pre-aggregated, then merged with the stored rows of only the users in that batch. This
avoids the skew of a stateful function keyed by user, which would send all of a user's bets to one task.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import MapType

from oddsloom.activity.timeline import STREAK_DAYS
from oddsloom.churn.cohort import prefilter_window_events
from oddsloom.functions.expressions import named_columns
from oddsloom.functions.markets import IS_DATED_BET
from oddsloom.functions.times import DAY_MS, in_lookback, whole_days
from oddsloom.operators.joins import join_dimension
from oddsloom.operators.running import over_clause
from oddsloom.operators.spans import SPAN_SCHEMA, bet_spans, merge_spans
from oddsloom.schemas import LONG, STRING, schema_of
from oddsloom.sources.batch_log import BatchLog
from oddsloom.sources.keyed import KeyedTable
from oddsloom.sources.scratch import cached
from oddsloom.streaming.base import LiveTable
from oddsloom.study import DEFAULT_STUDY, StudyConfig

_USER_KEY = ["userId"]
_USER_DAY_KEY = ["userId", "day"]


class _UserTable(LiveTable):
    """Base class for live tables that need only the user and timestamp of each dated bet."""

    def __init__(
        self, spark: SparkSession, folder: str, study: StudyConfig = DEFAULT_STUDY
    ) -> None:
        super().__init__(spark, folder)
        self.study = study

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(IS_DATED_BET).select("userId", "createdTime")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.select("userId").distinct()) as batch_users:
            # Materialize the cache so Spark has the size statistics to decide on a broadcast join.
            batch_users.count()
            self.update(batch, batch_users, batch_id)

    @abstractmethod
    def update(self, bets: DataFrame, batch_users: DataFrame, batch_id: int) -> None:
        """Apply a batch of ``bets``, whose distinct user ids are ``batch_users``."""


def _upsert_spans(
    table: KeyedTable,
    bets: DataFrame,
    batch_users: DataFrame,
    batch_id: int,
    max_gap_ms: int,
) -> None:
    """Replace all spans of the batch's users, so that merged spans leave no stale rows."""
    spans = bet_spans(bets, max_gap_ms).unionByName(
        table.read(before=batch_id, only=batch_users)
    )
    table.merge(merge_spans(spans, max_gap_ms), version=batch_id)


class UserActivity(_UserTable):
    """Track each user's first and last bet, and their bet and betting-day counts per lookback window.

    A user's row holds daily bet counts for recent dates, which cover all of a window except its partial
    first day. For that day, recent bet timestamps are stored by user and date, so a batch rewrites only the
    dates it has bets on. A user's last bet time never decreases, so dates outside all windows are deleted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, study: StudyConfig = DEFAULT_STUDY
    ) -> None:
        super().__init__(spark, folder, study)
        window_columns = [
            f"{metric}Last{n}Days"
            for n in study.windows
            for metric in ("numBets", "bettingDays")
        ]
        metric_types = dict.fromkeys(
            ["firstBetTime", "lastBetTime", "numBets", *window_columns], LONG
        )
        users_schema = schema_of(
            userId=STRING, **metric_types, days=MapType(LONG, LONG)
        )
        bet_times_schema = schema_of(
            userId=STRING, day=LONG, createdTime=LONG, bets=LONG
        )
        self.instants = KeyedTable(
            spark, f"{folder}/instants", bet_times_schema, _USER_DAY_KEY
        )
        self.users = KeyedTable(spark, f"{folder}/users", users_schema, _USER_KEY)

    def update(self, bets: DataFrame, batch_users: DataFrame, batch_id: int) -> None:
        bets = bets.select(
            "*", *named_columns(day=whole_days("createdTime"), bets="1L")
        )
        with cached(
            self._combined(bets, self.users.read(before=batch_id, only=batch_users))
        ) as users:
            anchors = users.select("userId", "lastBetTime")
            max_window_days = max(self.study.windows)
            candidate_bets = prefilter_window_events(
                bets,
                anchors.withColumnRenamed("lastBetTime", "anchor"),
                max_window_days,
            )
            with cached(
                join_dimension(candidate_bets, anchors, "userId")
                .filter(_in_window_expr(max_window_days))
                .drop("lastBetTime")
            ) as recent_bets:
                stored_bet_times = self.instants.read(
                    before=batch_id, only=recent_bets.select(*_USER_DAY_KEY).distinct()
                )
                self.instants.merge(
                    recent_bets.unionByName(stored_bet_times)
                    .groupBy(*_USER_DAY_KEY, "createdTime")
                    .agg(*named_columns(bets="sum(bets)")),
                    deleted=users.select(
                        "userId", *named_columns(day="explode(expired)")
                    ),
                    version=batch_id,
                )
            self.users.merge(self._with_window_counts(users, anchors), version=batch_id)

    def _combined(self, bets: DataFrame, stored: DataFrame) -> DataFrame:
        """Add the batch to the stored user totals, listing stored dates now outside all windows in ``expired``."""
        cutoff_day_expr = _window_start_day_expr(max(self.study.windows))
        merged_days_expr = "map_zip_with(new_days, coalesce(days, map()), (day, a, b) -> coalesce(a, 0) + coalesce(b, 0))"
        batch_totals = (
            bets.groupBy(*_USER_DAY_KEY)
            .agg(
                *named_columns(
                    first="min(createdTime)", last="max(createdTime)", bets="count(*)"
                )
            )
            .groupBy("userId")
            .agg(
                *named_columns(
                    first="min(first)", last="max(last)", new_bets="sum(bets)"
                ),
                *named_columns(
                    new_days="map_from_entries(collect_list(struct(day, bets)))"
                ),
            )
        )
        totals = batch_totals.join(stored, "userId", "left").select(
            "userId",
            *named_columns(
                firstBetTime="least(first, firstBetTime)",
                lastBetTime="greatest(last, lastBetTime)",
            ),
            *named_columns(
                numBets="new_bets + coalesce(numBets, 0)",
                all_days=merged_days_expr,
                stored_days="map_keys(days)",
            ),
        )
        return totals.selectExpr(
            "* EXCEPT (all_days, stored_days)",
            f"map_filter(all_days, (day, bets) -> day >= {cutoff_day_expr}) AS days",
            f"filter(stored_days, day -> day < {cutoff_day_expr}) AS expired",
        )

    def _with_window_counts(self, users: DataFrame, anchors: DataFrame) -> DataFrame:
        windows = self.study.windows
        first_days = anchors.select(
            "userId",
            *named_columns(
                day=f"explode(array({', '.join(map(_window_start_day_expr, windows))}))"
            ),
        )
        first_day_aggs = {
            f"early_{n}": f"sum(IF(day = {_window_start_day_expr(n)} AND {_in_window_expr(n)}, bets, 0))"
            for n in windows
        }
        bet_times = join_dimension(
            self.instants.read(only=first_days), anchors, "userId"
        )
        first_day_counts = bet_times.groupBy("userId").agg(
            *named_columns(first_day_aggs)
        )
        count_exprs = {}
        for n in windows:
            first_day_expr = f"coalesce(early_{n}, 0)"
            later_days_expr = (
                f"map_filter(days, (day, bets) -> day > {_window_start_day_expr(n)})"
            )
            count_exprs[f"numBetsLast{n}Days"] = (
                f"aggregate(map_values({later_days_expr}), {first_day_expr}, (a, b) -> a + b)"
            )
            count_exprs[f"bettingDaysLast{n}Days"] = (
                f"size({later_days_expr}) + least({first_day_expr}, 1)"
            )
        return users.join(first_day_counts, "userId", "left").select(
            "*", *named_columns(count_exprs)
        )

    def read(self) -> DataFrame:
        return self.users.read().drop("days")


def _in_window_expr(n: int) -> str:
    return in_lookback("createdTime", "lastBetTime", n)


def _window_start_day_expr(n: int) -> str:
    return f"({whole_days('lastBetTime')} - {n})"


class Streaks(_UserTable):
    """Track each user's betting streaks. A late bet may extend a streak or merge two."""

    def __init__(
        self, spark: SparkSession, folder: str, study: StudyConfig = DEFAULT_STUDY
    ) -> None:
        super().__init__(spark, folder, study)
        self.streaks = KeyedTable(spark, f"{folder}/streaks", SPAN_SCHEMA, _USER_KEY)

    def update(self, bets: DataFrame, batch_users: DataFrame, batch_id: int) -> None:
        _upsert_spans(
            self.streaks, bets, batch_users, batch_id, self.study.streak_gap_ms
        )

    def read(self) -> DataFrame:
        return self.streaks.read().select("*", *named_columns(streak_days=STREAK_DAYS))


class InactivityAlerts(_UserTable):
    """Emit an alert for each inactivity gap, with the user's return time if they came back.

    The watermark is the latest bet time across all users. Bets are grouped into sessions (``spells``) split
    at inactivity gaps, and a session triggers an alert once the watermark passes its end by the inactivity
    timeout. A late bet inside a gap updates or retracts the alert. The watermark is stored with the alerts
    as ``clock``, and the end times of open sessions are logged, so a batch can find the sessions that have
    timed out without a full scan.
    """

    def __init__(
        self, spark: SparkSession, folder: str, study: StudyConfig = DEFAULT_STUDY
    ) -> None:
        super().__init__(spark, folder, study)
        self._patience_ms = (study.inactive_after_days + 1) * DAY_MS
        alerts_schema = schema_of(
            userId=STRING, last_bet_time=LONG, alert_time=LONG, return_time=LONG
        )
        self.spells = KeyedTable(spark, f"{folder}/spells", SPAN_SCHEMA, _USER_KEY)
        self.alerts = KeyedTable(spark, f"{folder}/alerts", alerts_schema, _USER_KEY)
        self.open_ends = BatchLog(
            spark, f"{folder}/open_ends", schema_of(userId=STRING, end_time=LONG)
        )

    def update(self, bets: DataFrame, batch_users: DataFrame, batch_id: int) -> None:
        max_event_time = bets.selectExpr("max(createdTime)").first()[0]
        if max_event_time is None:
            return
        previous_watermark = self.alerts.note(before=batch_id).get(
            "clock", max_event_time
        )
        watermark = max(previous_watermark, max_event_time)
        was_open, is_open = (
            f"end_time > {time_ms - self._patience_ms}"
            for time_ms in (previous_watermark, watermark)
        )
        _upsert_spans(self.spells, bets, batch_users, batch_id, self._patience_ms - 1)
        self.open_ends.append(
            self.spells.written_in(batch_id).filter(is_open), batch_id
        )
        newly_timed_out = self.open_ends.read_before(batch_id).filter(
            f"{was_open} AND NOT {is_open}"
        )
        affected_users = batch_users.unionByName(
            newly_timed_out.select("userId")
        ).distinct()
        candidate_alerts = self.spells.read(only=affected_users).select(
            "userId",
            *named_columns(
                last_bet_time="end_time",
                alert_time=f"end_time + {self._patience_ms}L",
                return_time=f"lead(start_time) {over_clause(_USER_KEY, ['start_time'])}",
            ),
        )
        triggered_alerts = candidate_alerts.filter(f"alert_time <= {watermark}")
        self.alerts.merge(
            triggered_alerts,
            deleted=batch_users,
            version=batch_id,
            note={"clock": watermark},
        )

    def read(self) -> DataFrame:
        idle_days_expr = whole_days(
            f"coalesce(return_time, {self.alerts.note().get('clock', 0)}) - last_bet_time"
        )
        return self.alerts.read().select("*", *named_columns(idle_days=idle_days_expr))
