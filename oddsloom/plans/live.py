"""Jobs that populate each live table by replaying stored rows through its streaming query.

To process files as they arrive instead, pass a streaming DataFrame to the table's ``start`` method.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsloom.sources.scratch import resolve_output_dir
from oddsloom.sources.tables import Tables
from oddsloom.streaming.comments import CommentLinks, bets_and_comments
from oddsloom.streaming.exports import DistinctBets, LoadedBets
from oddsloom.streaming.markets import HourlyVolume, PositionProfits
from oddsloom.streaming.replay import (
    Feed,
    build_shard_feed,
    build_unordered_feed,
    replay,
)
from oddsloom.streaming.users import InactivityAlerts, Streaks, UserActivity
from oddsloom.study import DEFAULT_STUDY, StudyConfig


def stream_ingest_bets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest exported bet files incrementally, processing each line exactly once."""
    table = LoadedBets(spark, f"{resolve_output_dir(spark, out_dir)}/loaded_bets")
    return replay(
        table, [build_shard_feed(Tables(spark, data_dir).export_lines("bets"))]
    )


def stream_dedup_bets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream of exported bets, no matter how late a duplicate arrives."""
    table = DistinctBets(spark, f"{resolve_output_dir(spark, out_dir)}/distinct_bets")
    return replay(
        table, [build_shard_feed(Tables(spark, data_dir).export_lines("bets"))]
    )


def stream_position_profits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the profit table from the bet stream."""
    tables = Tables(spark, data_dir)
    table = PositionProfits(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/position_profits",
        tables.contracts,
    )
    return replay(table, [build_unordered_feed(tables.bets)])


def stream_market_hourly_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate hourly trading volume per market from the bet stream."""
    table = HourlyVolume(spark, f"{resolve_output_dir(spark, out_dir)}/hourly_volume")
    bets = Tables(spark, data_dir).bets.select(
        "contractId", "createdTime", "amount", "isRedemption"
    )
    return replay(table, [build_unordered_feed(bets)])


def _bet_times_feed(spark: SparkSession, data_dir: str) -> Feed:
    return build_unordered_feed(
        Tables(spark, data_dir).bets.select("userId", "createdTime")
    )


def stream_user_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Incrementally update each user's main churn predictors from the bet stream."""
    table = UserActivity(
        spark, f"{resolve_output_dir(spark, out_dir)}/user_activity", study
    )
    return replay(table, [_bet_times_feed(spark, data_dir)])


def stream_streaks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Track betting streaks, merging two streaks when a late-arriving bet fills the gap between them."""
    table = Streaks(spark, f"{resolve_output_dir(spark, out_dir)}/streaks", study)
    return replay(table, [_bet_times_feed(spark, data_dir)])


def stream_inactivity_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Raise an alert when a user becomes inactive, and close it if they bet again."""
    table = InactivityAlerts(
        spark, f"{resolve_output_dir(spark, out_dir)}/inactivity_alerts", study
    )
    return replay(table, [_bet_times_feed(spark, data_dir)])


def stream_comments_after_bets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each streamed comment to its author's bets on the same market in the preceding hour."""
    tables = Tables(spark, data_dir)
    table = CommentLinks(spark, f"{resolve_output_dir(spark, out_dir)}/comment_links")
    bets = tables.bets.select("userId", "contractId", "createdTime", "amount")
    return replay(
        table,
        [build_unordered_feed(bets), build_unordered_feed(tables.comments)],
        bets_and_comments,
    )
