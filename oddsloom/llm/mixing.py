"""Interleave sources so that every window of the training stream matches their target weights.

See Baruah, Cohen, Plaxton and Varvel, "Proportionate progress: a notion of fairness in resource
allocation" (1996). Each source is shuffled and split into blocks. With weight w, its block j (0-based) is
released at slot floor(j / w) and due before slot ceil((j + 1) / w). Every slot goes to the released block
with the earliest deadline. All deadlines are then met, so after any t slots a source's block count differs
from w * t by less than one.

Sources of equal weight are scheduled round-robin in a group (a ``lane``) that has the sum of their weights.
Of n sources, the one at round-robin position (``seat``) k gets the lane's block j * n + k as its block j. That
block is released no earlier and due no later than the source's own, so the bound holds for every source,
regardless of the number of sources.

Weights are integer shares of a period, after which the schedule repeats. One period is computed once, and
a document's slot is derived arithmetically from its offset within its source, which avoids a global sort of
the corpus. Documents, sources and slots are all handled in Spark SQL: no Python runs on the executors.

The period does not grow with the stream length or the ratio of the weights. A lane whose weight is too small
for an integer share gets a larger share and is padded with empty seats, so each source keeps its own weight.
The slots of empty seats stay unused.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsloom.functions.expressions import double, named_columns
from oddsloom.llm.corpus import DOCUMENT_COLUMNS, select_document_columns
from oddsloom.llm.pfair import period_schedule
from oddsloom.operators.joins import join_dimension
from oddsloom.operators.running import (
    PRECEDING_ROWS_FRAME,
    over_clause,
    with_preceding_aggregates,
)
from oddsloom.sources.scratch import materialize
from oddsloom.sources.tables import create_small_df

# Percentages, thirds, eighths and ninths are all exact in a period of this many slots.
PERIOD = 7200
# Maximum relative rounding error of a weight, and the longest period allowed to meet it without padding.
_ROUNDING, _LONGEST_PERIOD = 0.005, 10 * PERIOD
# Weights within 0.14% of each other may share a lane, so the lane count scales with their range, not their number.
_LANES_PER_DOUBLING = 512
_SOURCE_KEY = "to_json(array(source)) AS source_key"
# Key of the documents shuffled and split into blocks together: one source, or all of a mixture's unlisted sources.
_QUEUE = ("lane", "seat")
# A document's size is its length plus one separator, so empty documents also get their own offset.
_SIZE = "coalesce(length(text), 0) + 1L"
_BUCKET_DOCUMENTS = 64


@dataclass(frozen=True)
class Mixture:
    """Target weights by source, in any unit. Unlisted sources share the weight ``others``."""

    weights: Mapping[str | None, float]
    others: float = 0.0

    def lanes(self) -> list[tuple[int, int]]:
        """Return ``(slots per period, seats)`` for each listed source's lane, followed by the lane for ``others``."""
        weights = [*self.weights.values(), self.others]
        if not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("weights must be finite and not negative")
        total = sum(weights)
        lanes = [
            _size_lane(PERIOD * weight / total, 1) if weight else (0, 1)
            for weight in weights
        ]
        divisor = math.gcd(*(share for share, _ in lanes)) or 1
        return [(share // divisor, seats) for share, seats in lanes]

    def shares(self) -> list[int]:
        """Return the slots per period of each lane."""
        return [share for share, _ in self.lanes()]


def _size_lane(target_slots: float, num_sources: int) -> tuple[int, int]:
    """Return the smallest share, and its seat count, giving the sources ``target_slots`` in total within tolerance."""
    for share in count(max(round(target_slots), 1)):
        for seats in (
            num_sources,
            max(round(share * num_sources / target_slots), num_sources),
        ):
            if (
                abs(share * num_sources / seats - target_slots)
                <= _ROUNDING * target_slots
            ):
                return share, seats


def compute_temperature_mixture(
    documents: DataFrame, exponent: float = 0.5, max_epochs: float = 4.0
) -> DataFrame:
    """Weight each source by its size to the power ``exponent``, capping repetition at about ``max_epochs`` epochs.

    The result has one row per ``source``, with its ``weight``.
    """
    sizes = _compute_source_sizes(documents)
    max_source_chars = sizes.agg(F.max("queue_chars")).first()[0] or 0
    epochs = F.least(
        F.pow(max_source_chars / F.col("queue_chars"), 1 - exponent), F.lit(max_epochs)
    )
    return sizes.select("source", (F.col("queue_chars") * epochs).alias("weight"))


def mix_sources(
    documents: DataFrame,
    mixture: Mixture | DataFrame,
    block_chars: int = 8192,
    total_blocks: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per occurrence of a document in the mixed stream, whose order is ``slot``, then ``offset``.

    The output has the document columns plus the effective ``weight``, the 0-based ``epoch``, the source's
    ``block`` with its ``release`` and ``deadline``, the block's ``slot``, and the character ``offset`` at
    which the document starts in that block. Documents are never split, so a long one extends into its
    source's subsequent blocks.

    The stream has ``total_blocks`` slots. By default it is just long enough to include every document once,
    and sources that are exhausted earlier start a new epoch. Sources with weight 0 are excluded.

    ``mixture`` may be a DataFrame of any size with one row per ``source`` and its ``weight``; unlisted sources
    get weight 0. A source that it allocates less than one block of the default stream gets shorter blocks and
    a proportionally higher ``weight`` in slots. This preserves its share of the characters without repeating
    it just to fill a block.

    A null source can be listed like any other. Null and empty texts, null ids and duplicate rows each get
    their own position, and other columns are ignored. Positions depend only on the rows and the ``seed``.
    """
    spark = documents.sparkSession
    assign_lanes = (
        _assign_lanes_by_source
        if isinstance(mixture, Mixture)
        else _assign_lanes_by_weight
    )
    shares, sources = assign_lanes(
        _compute_source_sizes(documents), mixture, block_chars
    )
    sources = materialize(sources.selectExpr("* EXCEPT (source)", _SOURCE_KEY))
    period = max(sum(shares), 1)
    queued_docs = join_dimension(
        select_document_columns(documents).selectExpr("*", _SOURCE_KEY),
        sources,
        "source_key",
    ).selectExpr(
        "* EXCEPT (source_key)",
        f"{_SIZE} AS size",
        f"shiftrightunsigned(xxhash64({seed}, doc_id, text, source, lang, n_chars), 1) AS draw",
    )
    sort_keys = materialize(queued_docs.select(*_QUEUE, "queue_rows", "size", "draw"))

    # A source gets ``share`` blocks per this many slots. Use a decimal because products can overflow 64 bits.
    cycle_slots = f"({period}BD * seats)"
    if total_blocks is None:
        last_deadline = f"(((queue_chars + block_size - 1) div block_size) * {cycle_slots} + share - 1) div share"
        total_blocks = sources.selectExpr(f"max({last_deadline})").first()[0] or 0

    released_chars = f"({total_blocks}BD * share div {cycle_slots} + 1) * block_size"
    return (
        _with_start_offsets(queued_docs, sort_keys)
        .selectExpr(
            "*", f"explode(sequence(0L, {released_chars} div queue_chars)) AS epoch"
        )
        .selectExpr(
            "*", "epoch * queue_chars + start AS place", "place div block_size AS block"
        )
        .selectExpr(
            "*", "block * seats + seat AS lane_block", "lane_block % share AS turn"
        )
        .join(period_schedule(spark, shares, total_blocks), ["lane", "turn"])
        .select(
            *DOCUMENT_COLUMNS,
            *named_columns(
                weight=f"share / double({cycle_slots})", epoch="epoch", block="block"
            ),
            *named_columns(release=f"block * {cycle_slots} div share"),
            *named_columns(
                deadline=f"((block + 1) * {cycle_slots} + share - 1) div share"
            ),
            *named_columns(
                slot=f"lane_block div share * {period} + period_slot",
                offset="place % block_size",
            ),
        )
        .filter(f"slot < {total_blocks}L")
    )


def _compute_source_sizes(documents: DataFrame) -> DataFrame:
    size_aggs = named_columns(queue_chars=f"sum({_SIZE})", queue_rows="count(*)")
    return materialize(
        select_document_columns(documents).groupBy("source").agg(*size_aggs)
    )


def _assign_lanes_by_source(
    sizes: DataFrame, mixture: Mixture, block_chars: int
) -> tuple[list[int], DataFrame]:
    """Return the lane shares and each source's lane and seat, with a lane per listed source and one for the rest."""
    spark = sizes.sparkSession
    shares = mixture.shares()
    lane_lookup = create_small_df(
        spark,
        ((name, lane_id) for lane_id, name in enumerate(mixture.weights)),
        "name string, no int",
    )
    source_lanes = sizes.join(
        F.broadcast(lane_lookup), F.expr("source <=> name"), "left"
    ).select("*", *named_columns(lane=f"coalesce(no, {len(mixture.weights)})"))
    lane_rows = ((lane_id, *lane) for lane_id, lane in enumerate(mixture.lanes()))
    lanes = (
        source_lanes.groupBy("lane")
        .agg(
            *named_columns(queue_chars="sum(queue_chars)", queue_rows="sum(queue_rows)")
        )
        .join(
            create_small_df(
                spark, lane_rows, "lane int, share bigint, seats bigint"
            ).filter("share > 0"),
            "lane",
        )
        .select("*", *named_columns(seat="0L", block_size=f"{block_chars}L"))
    )
    return shares, source_lanes.select("source", "lane").join(
        F.broadcast(lanes), "lane"
    )


def _assign_lanes_by_weight(
    sizes: DataFrame, weights: DataFrame, block_chars: int
) -> tuple[list[int], DataFrame]:
    """Return the lane shares and each source's lane and seat, with a lane per weight bucket.

    Only per-lane aggregates are collected to the driver.
    """
    weighted_sources = sizes.join(
        weights.selectExpr("source AS name", "double(weight) AS weight"),
        F.expr("source <=> name"),
    )
    has_invalid_weights, chars_per_weight = weighted_sources.selectExpr(
        "any(weight IS NULL OR weight < 0 OR weight >= double('inf')) OR count(*) > count(DISTINCT array(source))",
        "max(try_divide(queue_chars, weight))",
    ).first()
    if has_invalid_weights:
        raise ValueError("weights must be finite and not negative, and one per source")
    target_chars = f"weight * {double(chars_per_weight or 0.0)}"
    bucketed_sources = materialize(
        weighted_sources.filter("weight > 0").selectExpr(
            *sizes.columns,
            f"least(ceil({target_chars}), {block_chars}) AS block_size",
            f"greatest({target_chars} / block_size, 1D) AS due_blocks",
            f"bigint(round({_LANES_PER_DOUBLING} * log2(due_blocks))) AS grade",
        )
    )
    lane_aggs = named_columns(
        seats="count(*)", blocks="sum(CAST(due_blocks AS decimal(28, 9)))"
    )
    lanes = sorted(
        bucketed_sources.groupBy("grade").agg(*lane_aggs).collect(), reverse=True
    )
    total_blocks = sum(lane.blocks for lane in lanes)
    fractions = [float(lane.blocks / total_blocks) for lane in lanes]
    period = min(
        PERIOD * math.ceil(0.5 / _ROUNDING / min(fractions, default=1) / PERIOD),
        _LONGEST_PERIOD,
    )
    lane_sizes = [
        _size_lane(period * fraction, lane.seats)
        for lane, fraction in zip(lanes, fractions, strict=True)
    ]
    lane_lookup = create_small_df(
        sizes.sparkSession,
        (
            (lane.grade, lane_id, *lane_sizes[lane_id])
            for lane_id, lane in enumerate(lanes)
        ),
        "grade bigint, lane int, share bigint, seats bigint",
    )
    indexed_sources = with_preceding_aggregates(
        bucketed_sources.drop("due_blocks"), ["grade"], ["source"], sums={"seat": "1"}
    )
    return [share for share, _ in lane_sizes], indexed_sources.join(
        F.broadcast(lane_lookup), "grade"
    ).drop("grade")


def _with_start_offsets(queued_docs: DataFrame, sort_keys: DataFrame) -> DataFrame:
    """Add each document's ``start`` offset: the total size of the documents in its queue with a lower ``draw``.

    ``draw`` is a uniform hash, so equal-width ranges split even the largest queue into small buckets. The texts
    are shuffled once, by bucket, and the prefix sums over earlier buckets come from the narrow ``sort_keys``.
    """
    bucket_keys = [*_QUEUE, "bucket"]
    bucket = named_columns(
        bucket=f"floor(draw / pow(2, 63) * ceil(queue_rows / {_BUCKET_DOCUMENTS}))"
    )
    bucket_sizes = sort_keys.groupBy(*_QUEUE, *bucket).agg(
        *named_columns(bucket_chars="sum(size)")
    )
    bucket_offsets = with_preceding_aggregates(
        bucket_sizes, _QUEUE, ["bucket"], sums={"bucket_start": "bucket_chars"}
    )
    offset_in_bucket = f"coalesce(sum(size) {over_clause(bucket_keys, ['draw'], PRECEDING_ROWS_FRAME)}, 0)"
    return (
        queued_docs.select("*", *bucket)
        .select("*", *named_columns(within=offset_in_bucket))
        .join(bucket_offsets, bucket_keys)
        .selectExpr("*", "bucket_start + within AS start")
    )
