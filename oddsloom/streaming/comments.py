"""Link each comment to its author's recent bets on the same market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.times import HOUR_MS, period_index
from oddsloom.operators.joins import join_dimension, prefilter_by_keys
from oddsloom.operators.running import with_trailing_aggregates
from oddsloom.schemas import DOUBLE, LONG, STRING, schema_of
from oddsloom.sources.batch_log import BatchLog
from oddsloom.sources.keyed import KeyedTable
from oddsloom.sources.scratch import cached
from oddsloom.streaming.base import LiveTable

_POSITION_KEY = ["userId", "contractId"]
_POSITION_TIME_KEY = [*_POSITION_KEY, "createdTime"]
_TRADES_SCHEMA = schema_of(
    userId=STRING, contractId=STRING, createdTime=LONG, bets=LONG, amount=DOUBLE
)
_LINKS_SCHEMA = schema_of(
    id=STRING,
    userId=STRING,
    contractId=STRING,
    createdTime=LONG,
    num_bets=LONG,
    net_amount=DOUBLE,
    last_bet_time=LONG,
)


def bets_and_comments(bets: DataFrame, comments: DataFrame) -> DataFrame:
    """Union the bet and comment streams. Only comment rows have a non-null ``id``."""
    valid_bets_df = bets.select(*_POSITION_TIME_KEY, "amount").dropna(
        subset=_POSITION_TIME_KEY
    )
    return valid_bets_df.unionByName(
        comments.select("id", *_POSITION_TIME_KEY).filter("id IS NOT NULL"), True
    )


class CommentLinks(LiveTable):
    """One row per comment, aggregating its author's bets on the same market in the preceding ``span_ms``.

    Consumes the stream from :func:`bets_and_comments`. Either side may arrive arbitrarily late, which a
    stream-stream outer join does not support. Instead, bets are appended to a log, and each micro-batch
    computes the links for its new comments and recomputes those of stored comments its bets may affect.
    """

    def __init__(
        self, spark: SparkSession, folder: str, span_ms: int = HOUR_MS
    ) -> None:
        super().__init__(spark, folder)
        self.span_ms = span_ms
        self.trades = BatchLog(spark, f"{folder}/trades", _TRADES_SCHEMA)
        self.links = KeyedTable(spark, f"{folder}/links", _LINKS_SCHEMA, ["id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.trades.append(
            batch_df.filter("id IS NULL").select(
                *_POSITION_TIME_KEY, *named_columns(bets="1L", amount="amount")
            ),
            batch_id,
        )
        stored_comments_df = self.links.read(before=batch_id).select(
            "id", *_POSITION_TIME_KEY
        )
        affected_comments_df = (
            batch_df.filter("id IS NOT NULL")
            .select("id", *_POSITION_TIME_KEY)
            .unionByName(
                self._near(
                    stored_comments_df, self.trades.written_in(batch_id), direction=1
                )
            )
            .distinct()
        )
        with cached(affected_comments_df):
            self.links.merge(self._link(affected_comments_df), version=batch_id)

    def _near(
        self, df: DataFrame, reference_df: DataFrame, direction: int
    ) -> DataFrame:
        """Filter ``df`` to rows in the same period as a ``reference_df`` row, or the next (1) or previous (-1) one.

        The overall time range is filtered first so that older files are skipped. Few bets are near a comment, so
        the bets side is prefiltered before the shuffle: ``reference_df`` for direction 1, and ``df`` for -1.
        """
        min_time, max_time = reference_df.selectExpr(
            "min(createdTime)", "max(createdTime)"
        ).first()
        if min_time is None:
            return df.limit(0)
        period_expr = period_index("createdTime", self.span_ms)
        adjacent_periods_expr = (
            f"explode(array({period_expr}, {period_expr} + {direction}))"
        )
        periods_df = reference_df.select(
            *_POSITION_KEY, *named_columns(period=adjacent_periods_expr)
        )
        in_range_df = df.filter(
            f"createdTime BETWEEN {min_time - self.span_ms} AND {max_time + self.span_ms}"
        )
        candidates_df = in_range_df.select("*", *named_columns(period=period_expr))
        if direction > 0:
            periods_df = prefilter_by_keys(
                periods_df, candidates_df, *_POSITION_KEY, "period"
            )
        else:
            candidates_df = prefilter_by_keys(
                candidates_df, periods_df, *_POSITION_KEY, "period"
            )
        return join_dimension(
            candidates_df,
            periods_df.distinct(),
            *_POSITION_KEY,
            "period",
            how="left_semi",
        ).drop("period")

    def _link(self, comments: DataFrame) -> DataFrame:
        """Aggregate each comment's recent bets using running sums on a shared timeline, avoiding a per-bet join."""
        comment_times_df = comments.select(
            *_POSITION_TIME_KEY, *named_columns(asked="true")
        ).dropna()
        timeline_df = (
            comment_times_df.unionByName(
                self._near(self.trades.read(), comments, direction=-1), True
            )
            .groupBy(*_POSITION_TIME_KEY)
            .agg(
                *named_columns(
                    asked="bool_or(asked)", bets="sum(bets)", amount="sum(amount)"
                )
            )
        )
        bet_stats_df = with_trailing_aggregates(
            timeline_df,
            _POSITION_KEY,
            "createdTime",
            self.span_ms,
            sums={"matches": "bets"},
            amounts={"net": "amount"},
            latest={"last_bet_time": "bets > 0"},
        ).filter("asked AND matches > 0")
        return join_dimension(
            comments, bet_stats_df, *_POSITION_TIME_KEY, how="left"
        ).select(
            "id",
            *_POSITION_TIME_KEY,
            *named_columns(
                num_bets="coalesce(matches, 0)", net_amount="coalesce(net, 0D)"
            ),
            "last_bet_time",
        )

    def read(self) -> DataFrame:
        return self.links.read()
