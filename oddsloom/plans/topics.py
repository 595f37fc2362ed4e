"""Jobs that analyse the topic tags of markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsloom.churn.cohort import compute_user_anchors
from oddsloom.sources.scratch import resolve_output_dir
from oddsloom.sources.tables import Tables, write_table
from oddsloom.study import DEFAULT_STUDY, StudyConfig
from oddsloom.topics import interests, tags
from oddsloom.topics.model import fit_topic_model


def _build_tag_profiles(tables: Tables, study: StudyConfig) -> DataFrame:
    anchors = compute_user_anchors(tables.bets, tables.contracts, study)
    return interests.build_tag_profiles(
        tables.bets, tables.contracts, anchors, max(study.windows)
    )


def topic_diversity(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Compute each user's recent topic diversity (tag entropy) and top tag."""
    return _build_tag_profiles(Tables(spark, data_dir), study).drop("anchor")


def preferred_topic_supply(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Count the open and newly created markets with each user's top tag, as of their last bet."""
    tables = Tables(spark, data_dir)
    return interests.compute_tag_supply(
        _build_tag_profiles(tables, study), tables.contracts, max(study.windows)
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts, Jaccard similarity and lift for pairs of market tags."""
    return tags.compute_cooccurrence(Tables(spark, data_dir).contracts)


def tag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tags into broader topics as connected components of frequently co-occurring tags."""
    return tags.cluster_tags(Tables(spark, data_dir).contracts)


def market_topic_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Fit a 20-topic model on market tags, write its tag weights, and return each market's topic mixture."""
    topic_model = fit_topic_model(Tables(spark, data_dir).contracts, seed=study.seed)
    write_table(
        topic_model.tag_weights,
        Tables(spark, resolve_output_dir(spark, out_dir)).path("topic_tags"),
    )
    return topic_model.mixtures
