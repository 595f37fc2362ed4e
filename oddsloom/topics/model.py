"""Latent Dirichlet allocation (LDA) topic model over market tags.

Uses batch variational EM (Blei, Ng and Jordan, 2003). Every tag is a vocabulary term, and every market
contributes to every update, with markets grouped into one row per distinct tag set. The model is a table with
one row per tag. Each update joins it to the tag sets, infers each set's topic mixture (E-step), and sums the
expected counts per tag (M-step). Only the per-topic totals and a convergence metric are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsloom.functions.expressions import double_array_literal, named_columns
from oddsloom.functions.markets import DISTINCT_TAGS
from oddsloom.functions.tasks import register_pickle_by_value
from oddsloom.operators.joins import join_dimension
from oddsloom.sources.scratch import materialize, working_tables

register_pickle_by_value(__name__)

# The model has converged when an update reassigns less than this fraction of tag occurrences to other topics.
TOLERANCE = 0.001
# Treat the model as oscillating and stop after this many consecutive updates without a new smallest delta.
_EARLY_STOPPING_PATIENCE = 10
# A mixture has converged when an iteration changes no topic's expected tag count by more than this.
_MIXTURE_TOLERANCE = 0.001
# Expected counts are fixed-point integers at this scale, so sums do not depend on aggregation order.
_FIXED_POINT_SCALE = 1 << 20
# Dirichlet prior: the pseudo-count for each tag in each topic, in fixed-point units.
_PRIOR_UNITS = _FIXED_POINT_SCALE // 100


@dataclass(frozen=True)
class TopicModel:
    """A fitted model: topic mixtures per tagged market, tag weights per topic, and each update's convergence delta."""

    mixtures: DataFrame
    tag_weights: DataFrame
    moves: tuple[float, ...]


def fit_topic_model(
    contracts: DataFrame,
    num_topics: int = 20,
    seed: int = 42,
    tolerance: float = TOLERANCE,
    updates: int | None = None,
) -> TopicModel:
    """Fit the model on all tagged markets until convergence, or for at most ``updates`` iterations if given.

    The result is deterministic for the same markets and seed.
    """

    def sum_per_topic(column: str, prior: int = 0) -> str:
        return f"array({', '.join(f'sum({column}[{topic}]) + {prior}' for topic in range(num_topics))})"

    tagged_markets = (
        contracts.select("id", *named_columns(tags=f"sort_array({DISTINCT_TAGS})"))
        .filter("size(tags) > 0")
        .select("*", *named_columns(tag_set="unhex(md5(to_json(tags)))"))
    )
    count_aggs = named_columns(
        units=sum_per_topic("units", _PRIOR_UNITS), previous=sum_per_topic("previous")
    )
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64({seed}, tag, topic), 11) + 1) / pow(2, 53)"
    )
    initial_counts_expr = f"transform(sequence(1, {num_topics}), topic -> ceil(uses * pow(ln({uniform_expr}), 2) * {_PRIOR_UNITS}))"

    with working_tables(contracts.sparkSession) as store:
        tag_set_members = store(
            tagged_markets.groupBy("tag_set", "tags")
            .count()
            .select("tag_set", *named_columns(markets="count", tag="explode(tags)"))
        )
        model = store(
            tag_set_members.groupBy("tag")
            .agg(*named_columns(uses="sum(markets)"))
            .select("tag", *named_columns(units=initial_counts_expr))
        )
        tag_probs, deltas = (
            _normalize_topic_weights(
                model.selectExpr("*", "units AS previous"), num_topics
            )[0],
            [],
        )
        while len(deltas) != updates and not _has_converged(deltas, tolerance):
            expected_counts = _run_e_step(tag_set_members, tag_probs).selectExpr(
                "inline(shares)"
            )
            combined_counts = expected_counts.unionByName(
                model.select("tag", *named_columns(previous="units")),
                allowMissingColumns=True,
            )
            model = store(combined_counts.groupBy("tag").agg(*count_aggs))
            tag_probs, delta = _normalize_topic_weights(model, num_topics)
            deltas.append(delta)
        tag_probs = materialize(tag_probs)
        mixtures = materialize(_run_e_step(tag_set_members, tag_probs).drop("shares"))

    dominant_topic_expr = "CAST(array_position(weights, array_max(weights)) - 1 AS INT)"
    return TopicModel(
        join_dimension(tagged_markets, mixtures, "tag_set").select(
            "id",
            *named_columns(num_tags="size(tags)", topic=dominant_topic_expr),
            "weights",
        ),
        tag_probs.selectExpr("tag", "posexplode(chances) AS (topic, weight)").select(
            "topic", "tag", "weight"
        ),
        tuple(deltas),
    )


def _has_converged(deltas: list[float], tolerance: float) -> bool:
    return bool(deltas) and (
        deltas[-1] < tolerance
        or deltas.index(min(deltas)) < len(deltas) - _EARLY_STOPPING_PATIENCE
    )


def _normalize_topic_weights(
    model: DataFrame, num_topics: int
) -> tuple[DataFrame, float]:
    """Return tag probabilities (``chances``) that sum to 1 per topic, and the fraction of occurrences reassigned."""
    abs_change_expr = "aggregate(zip_with(units, previous, (now, before) -> abs(now - before)), 0L, (a, b) -> a + b)"
    total_change, *topic_totals = model.selectExpr(
        f"sum({abs_change_expr})", *(f"sum(units[{k}])" for k in range(num_topics))
    ).first()
    tag_probs = model.select(
        "tag",
        *named_columns(
            chances=f"zip_with(units, {double_array_literal(topic_totals)}, (own, total) -> own / total)"
        ),
    )
    return tag_probs, total_change / sum(topic_totals) / 2 if total_change else 0.0


def _run_e_step(tag_set_members: DataFrame, tag_probs: DataFrame) -> DataFrame:
    """Infer each tag set's topic mixture (``weights``) and its tags' expected counts per topic (``shares``)."""
    return (
        join_dimension(tag_set_members, tag_probs, "tag")
        .groupBy("tag_set", "markets")
        .agg(*named_columns(tags="sort_array(collect_list(struct(tag, chances)))"))
        .mapInArrow(
            _run_e_step_batches,
            "tag_set binary, weights array<double>, shares array<struct<tag: string, units: array<bigint>>>",
        )
    )


def _run_e_step_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        tags = batch["tags"].flatten()
        set_sizes = batch["tags"].value_lengths().to_numpy()
        tag_probs = tags.field("chances").flatten().to_numpy().reshape(len(tags), -1)
        offsets = np.append(0, np.cumsum(set_sizes))
        row_indices = np.repeat(np.arange(len(batch)), set_sizes)
        mixtures, responsibilities = _infer_mixtures(tag_probs, set_sizes)
        expected_counts = np.rint(
            responsibilities
            * batch["markets"].to_numpy()[row_indices, None]
            * _FIXED_POINT_SCALE
        ).astype(np.int64)
        counts_by_tag = pa.StructArray.from_arrays(
            [tags.field("tag"), _matrix_to_list_array(expected_counts)],
            ["tag", "units"],
        )
        yield pa.record_batch(
            {
                "tag_set": batch["tag_set"],
                "weights": _matrix_to_list_array(
                    mixtures / mixtures.sum(axis=1, keepdims=True)
                ),
                "shares": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), counts_by_tag
                ),
            }
        )


def _infer_mixtures(
    tag_probs: np.ndarray, set_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Infer set mixtures and tag responsibilities. Sets converge independently, so batching does not affect results."""
    mixtures = np.ones((len(set_sizes), tag_probs.shape[1]))
    responsibilities = np.empty_like(tag_probs)
    active_sets = np.arange(len(set_sizes))
    active_tags = np.arange(len(tag_probs))
    while len(active_sets):
        scores = tag_probs[active_tags] * np.repeat(
            _exp_digamma(mixtures[active_sets]), set_sizes, axis=0
        )
        responsibilities[active_tags] = scores = scores / scores.sum(
            axis=1, keepdims=True
        )
        updated_mixtures = 1 / tag_probs.shape[1] + np.add.reduceat(
            scores, np.cumsum(set_sizes) - set_sizes
        )
        not_converged = (
            np.abs(updated_mixtures - mixtures[active_sets]).max(axis=1)
            > _MIXTURE_TOLERANCE
        )
        mixtures[active_sets] = updated_mixtures
        active_sets = active_sets[not_converged]
        active_tags = active_tags[np.repeat(not_converged, set_sizes)]
        set_sizes = set_sizes[not_converged]
    return mixtures, responsibilities


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) using the digamma recurrence and its asymptotic form ln(x - 1/2)."""
    return (values + 2.5) * np.exp(-1 / values - 1 / (values + 1) - 1 / (values + 2))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )
