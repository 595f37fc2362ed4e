"""Jobs that apply the daily exports to the tables maintained in an output directory.

The jobs can share a directory, process successive exports, and be rerun after an interruption.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from oddsloom import schemas
from oddsloom.churn.frame import ModelFrame
from oddsloom.functions.expressions import named_columns
from oddsloom.maintenance.exports import ingest_export
from oddsloom.maintenance.maintained import MaintainedTables
from oddsloom.maintenance.upserts import with_previous
from oddsloom.models.formulas import CLASSIFIER_PREDICTORS, IDLE_DAYS, LABEL
from oddsloom.models.logistic import fit_logit
from oddsloom.models.store import load_logit, save_logit
from oddsloom.session import run_concurrently
from oddsloom.sources.scratch import resolve_output_dir
from oddsloom.sources.stages import StageCheckpoints
from oddsloom.sources.tables import RECORD_KINDS, Tables, create_small_df
from oddsloom.study import DEFAULT_STUDY, StudyConfig

_SCORE_COLUMNS = (
    "shard int, userId string, daysSinceLastBet bigint, numBetsLast30Days bigint,"
    " numCommentsLast30Days bigint, num_positions bigint, total_profit double, risk double"
)


def _open_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[Tables, MaintainedTables]:
    return Tables(spark, data_dir), MaintainedTables(
        spark, resolve_output_dir(spark, out_dir)
    )


def _apply_export(tables: Tables, kept: MaintainedTables, kind: str) -> None:
    ingested, _ = run_concurrently(
        tables.spark,
        lambda: ingest_export(tables.export_lines(kind), kind, kept.folder),
        lambda: kept.start_from(tables, kind),
    )
    kept.take_in(ingested, kind)


def contracts_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the exported market states into a stored copy of the market table."""
    tables, maintained = _open_tables(spark, data_dir, out_dir)
    _apply_export(tables, maintained, "contracts")
    return with_previous(maintained.states("contracts").read(), tables.contracts).drop(
        "previous"
    )


def comments_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new comments and like counts into a stored table with one row per comment."""
    tables, maintained = _open_tables(spark, data_dir, out_dir)
    _apply_export(tables, maintained, "comments")
    return with_previous(
        maintained.states("comments").read(), tables.comments.distinct()
    ).select(
        *schemas.COMMENTS.names,
        *named_columns(
            is_new="previous IS NULL",
            likes_change="coalesce(likes, 0) - coalesce(previous.likes, 0)",
        ),
    )


def bets_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the exported bets and append them to a stored copy of the bets, partitioned by month."""
    tables, maintained = _open_tables(spark, data_dir, out_dir)
    _apply_export(tables, maintained, "bets")
    return maintained.bets.monthly_totals()


def profits_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the historical profits, then incrementally update the positions affected by the exports."""
    tables, maintained = _open_tables(spark, data_dir, out_dir)

    def ingest_and_merge(kind: str) -> None:
        maintained.take_in(
            ingest_export(tables.export_lines(kind), kind, maintained.folder), kind
        )

    def prepare_markets_and_profits() -> None:
        maintained.start_from(tables, "contracts")
        run_concurrently(
            spark,
            partial(maintained.start_profits, tables),
            partial(ingest_and_merge, "contracts"),
        )

    run_concurrently(
        spark, partial(ingest_and_merge, "bets"), prepare_markets_and_profits
    )
    maintained.update_profits()
    return maintained.profits.read()


def churn_features_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
    as_of: date | None = None,
) -> DataFrame:
    """Roll the features forward to ``as_of``, which defaults to one week after the study date.

    Cohort membership changes over time even without new data, so the snapshot is fully rebuilt.
    """
    tables, maintained = _open_tables(spark, data_dir, out_dir)
    target_study = replace(study, as_of=as_of or study.as_of + timedelta(weeks=1))
    if target_study.as_of <= study.as_of:
        raise ValueError(
            f"cannot roll the features of {study.as_of} forward to {target_study.as_of}"
        )
    export_jobs = (
        partial(_apply_export, tables, maintained, kind) for kind in RECORD_KINDS
    )
    baseline, *_ = run_concurrently(
        spark, lambda: maintained.features.starting_point(tables, study), *export_jobs
    )
    previous = baseline.select(
        "userId", *named_columns(previousDaysSinceLastBet=IDLE_DAYS)
    )
    return maintained.features.take(maintained.history(), target_study).join(
        previous, "userId", "left"
    )


def exports_to_churn_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Run the daily job for each shard in order: update all tables and score the active users.

    Shard n is dated n days after the study date. The risk model is fitted once, on the stored history.
    """
    tables, maintained = _open_tables(spark, data_dir, out_dir)
    initialize_daily_tables(maintained, tables, study)
    exports = {kind: tables.export_lines(kind) for kind in RECORD_KINDS}
    score_dfs = [create_small_df(spark, [], _SCORE_COLUMNS)]
    for (shard,) in sorted(
        reduce(DataFrame.union, exports.values()).select("shard").distinct().collect()
    ):
        delivery = {
            kind: lines.filter(f"shard = {shard}") for kind, lines in exports.items()
        }
        shard_scores = apply_delivery(
            maintained,
            delivery,
            replace(study, as_of=study.as_of + timedelta(days=shard)),
        )
        score_dfs.append(shard_scores.select(*named_columns(shard=str(shard)), "*"))
    return reduce(DataFrame.unionByName, score_dfs)


def initialize_daily_tables(
    kept: MaintainedTables, tables: Tables, study: StudyConfig = DEFAULT_STUDY
) -> None:
    """Initialize the output directory with the history, profits and risk model, skipping completed steps."""
    spark = kept.spark
    model_path = Tables(kept.spark, kept.folder).path("risk_model")

    def fit_model() -> None:
        training_df = ModelFrame.of_counts(tables.history, study).final
        save_logit(
            spark, fit_logit(training_df, LABEL, CLASSIFIER_PREDICTORS), model_path
        )

    copy_jobs = (partial(kept.start_from, tables, kind) for kind in RECORD_KINDS)
    run_concurrently(
        spark, partial(StageCheckpoints(spark).run, model_path, fit_model), *copy_jobs
    )
    kept.start_profits(tables)


def apply_delivery(
    kept: MaintainedTables, delivery: Mapping[str, DataFrame], study: StudyConfig
) -> DataFrame:
    """Ingest one day's export lines, keyed by record kind, and store the features and scores for the study date.

    A completed delivery is not reapplied, since its market states may be stale by then.
    """
    spark = kept.spark

    def ingest_and_merge(kind: str) -> None:
        kept.take_in(ingest_export(delivery[kind], kind, kept.folder), kind)

    def update_and_score() -> DataFrame:
        run_concurrently(spark, *(partial(ingest_and_merge, kind) for kind in delivery))
        features, _ = run_concurrently(
            spark,
            lambda: kept.features.take(kept.history(), study),
            kept.update_profits,
        )
        model = load_logit(spark, Tables(spark, kept.folder).path("risk_model"))
        totals = (
            kept.profits.read()
            .groupBy("userId")
            .agg(*named_columns(positions="count(*)", total="sum(profit)"))
        )
        return features.join(totals, "userId", "left").select(
            "userId",
            IDLE_DAYS,
            "numBetsLast30Days",
            "numCommentsLast30Days",
            *named_columns(
                num_positions="coalesce(positions, 0)",
                total_profit="coalesce(total, 0D)",
            ),
            *named_columns(
                risk=f"IF({IDLE_DAYS} < {study.inactive_after_days}, {model.probability}, NULL)"
            ),
        )

    lines = reduce(DataFrame.union, delivery.values())
    fingerprint = tuple(
        lines.selectExpr("count(*)", "sum(hash(shard, line_id, line))").first()
    )
    checkpoints = StageCheckpoints(spark).depending_on(study, fingerprint)
    return checkpoints.table(
        f"{kept.folder}/churn_scores/as_of={study.as_of}", update_and_score
    )
