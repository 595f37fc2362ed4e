from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from oddsloom.llm import jobs, mixing
from oddsloom.llm.mixing import Mixture, mix_sources, compute_temperature_mixture
from oddsloom.llm.pfair import period_schedule
from tests.llm import plain
from tests.support import assert_rows


def test_stream_respects_weights_and_includes_every_row(
    spark, odd_rows, many_partitions
):
    rng = Random(3)
    sources = rng.choices(
        ["web", "books", "code", "wiki", "spam"], [6, 2, 1, 1, 1], k=600
    )
    rows = [
        (doc_id, "x" * rng.randint(0, 900), "en", source)
        for doc_id, source in enumerate(sources)
    ] + odd_rows
    mixture = Mixture({"web": 0.5, "books": 0.25, None: 0.05, "spam": 0}, 0.2)
    lane_by_source = {"web": 0, "books": 1, None: 2}
    documents_df = plain.documents(spark, rows)
    stream = mix_sources(documents_df, mixture, block_chars=1000).toArrow()
    records = stream.sort_by(
        [("slot", "ascending"), ("offset", "ascending")]
    ).to_pylist()

    first_epoch_counts = Counter(
        (record["doc_id"], record["text"]) for record in records if record["epoch"] == 0
    )
    assert first_epoch_counts == Counter(row[:2] for row in rows if row[3] != "spam")
    expected_schedule = plain.earliest_deadline_first(
        [10, 5, 1, 0, 4], records[-1]["slot"] + 1
    )
    for record in records:
        assert expected_schedule[record["slot"]] == (
            lane_by_source.get(record["source"], 4),
            record["block"],
        )
        assert record["release"] <= record["slot"] < record["deadline"]
    for lane in (0, 1, 2, 4):
        lane_records = [
            record
            for record in records
            if lane_by_source.get(record["source"], 4) == lane
        ]
        spans = [
            (1000 * record["block"] + record["offset"], len(record["text"] or "") + 1)
            for record in lane_records
        ]
        assert spans[0][0] == 0 and all(
            start + size == next_start
            for (start, size), (next_start, _) in pairwise(spans)
        )
        assert sum(spans[-1]) >= 1000 * sum(
            scheduled_lane == lane for scheduled_lane, _ in expected_schedule
        )

    truncated_df = mix_sources(
        documents_df.repartition(7), mixture, block_chars=1000, total_blocks=90
    )
    assert_rows(
        truncated_df,
        [tuple(record.values()) for record in records if record["slot"] < 90],
    )


def test_temperature_weights_cover_every_source_and_cap_upsampling(spark):
    sizes = {"a": 10_000, None: 2500, "b": 100, "c": 80, "d": 10, "e": 10}
    documents_df = plain.documents(
        spark, [(1, "x" * (size - 1), "en", source) for source, size in sizes.items()]
    )
    expected_weights = {
        "a": 10_000.0,
        None: 5000.0,
        "b": 400.0,
        "c": 320.0,
        "d": 40.0,
        "e": 40.0,
    }
    assert_rows(
        compute_temperature_mixture(documents_df), list(expected_weights.items())
    )


@pytest.mark.parametrize(
    "counts", [[10] * 300, [1 + i % 19 + i // 290 * i for i in range(300)]]
)
def test_many_small_sources_each_stay_within_one_block_of_target_share(spark, counts):
    sizes = {"hot": 1500, None: counts[0]} | {
        f"site{i}": count for i, count in enumerate(counts[1:])
    }
    rows = [
        (doc_id, "x" * 49, "en", source)
        for doc_id, source in enumerate(Counter(sizes).elements())
    ]
    documents_df = plain.documents(spark, rows)
    records = (
        mix_sources(
            documents_df, compute_temperature_mixture(documents_df), block_chars=100
        )
        .toArrow()
        .to_pylist()
    )
    assert sorted(
        record["doc_id"] for record in records if record["epoch"] == 0
    ) == list(range(len(rows)))

    slots_by_source, weights = defaultdict(set), {}
    for record in records:
        weight = weights.setdefault(record["source"], record["weight"])
        assert record["release"] == math.floor(record["block"] / weight + 1e-9)
        assert record["deadline"] == math.ceil((record["block"] + 1) / weight - 1e-9)
        assert record["release"] <= record["slot"] < record["deadline"]
        slots_by_source[record["source"]].add(record["slot"])
    assigned_slots = sorted(
        slot for source_slots in slots_by_source.values() for slot in source_slots
    )
    assert assigned_slots == list(range(len(assigned_slots)))
    targets = {
        source: min(math.sqrt(1500 * size), 4 * size) for source, size in sizes.items()
    }
    for source, target in targets.items():
        weight = weights[source]
        assert weight == pytest.approx(target / sum(targets.values()), rel=0.007)
        assert abs(len(slots_by_source[source]) - weight * len(assigned_slots)) < 1
        for blocks_emitted, slot in enumerate(sorted(slots_by_source[source])):
            assert (
                weight * slot - blocks_emitted < 1
                and blocks_emitted + 1 - weight * (slot + 1) < 1
            )


@pytest.mark.parametrize("as_table", [False, True])
def test_highly_skewed_weights_stay_within_one_block_with_short_period(
    spark, monkeypatch, as_table
):
    periods = []

    def spy_period_schedule(session, shares, num_slots):
        periods.append(sum(shares))
        return period_schedule(session, shares, num_slots)

    monkeypatch.setattr(mixing, "period_schedule", spy_period_schedule)
    weights = {"vast": 1e6, "middling": 37.0, "speck": 1.0}
    num_slots = 3_500_000
    documents_df = plain.documents(
        spark,
        [
            (1, "x" * (9 if source != "vast" else 9999), "en", source)
            for source in weights
        ],
    )
    mixture = (
        spark.createDataFrame(weights.items(), "source string, weight double")
        if as_table
        else Mixture(weights)
    )
    stream_pdf = (
        mix_sources(documents_df, mixture, block_chars=10, total_blocks=num_slots)
        .drop("text")
        .toArrow()
        .to_pandas()
    )
    assert (
        max(periods) < 75_000
        and stream_pdf.slot.is_unique
        and stream_pdf.slot.between(stream_pdf.release, stream_pdf.deadline - 1).all()
    )
    for source, group in stream_pdf.groupby("source"):
        assert group.weight.to_numpy() == pytest.approx(
            weights[source] / sum(weights.values()), rel=0.01
        )
        assert (group.weight * group.slot - group.block < 1).all() and (
            group.block - group.weight * (group.slot + 1) < 0
        ).all()
        assert (
            source == "vast" or abs(len(group) - group.weight.iloc[0] * num_slots) < 1
        )


def test_source_smaller_than_block_is_not_repeated_to_fill_block(spark):
    rows = [(doc_id, "x" * 1023, "en", "web") for doc_id in range(800)] + [
        (800, "tiny", "en", "note")
    ]
    documents_df = plain.documents(spark, rows)
    counts_by_source = dict(
        mix_sources(documents_df, compute_temperature_mixture(documents_df))
        .groupBy("source")
        .count()
        .collect()
    )
    assert counts_by_source["note"] == 4 and 800 <= counts_by_source["web"] <= 816


@pytest.mark.parametrize("weights", [[-1.0], [math.nan], [None], [1.0, 2.0]])
def test_invalid_weights_table_raises(spark, weights):
    weights_df = spark.createDataFrame(
        [("web", weight) for weight in weights], "source string, weight double"
    )
    with pytest.raises(ValueError, match="weights must"):
        mix_sources(plain.documents(spark, [(1, "text")]), weights_df)


def test_negative_weight_and_empty_table(no_documents):
    with pytest.raises(ValueError, match="negative"):
        Mixture({"a": -1}).shares()
    assert mix_sources(
        no_documents, compute_temperature_mixture(no_documents)
    ).isEmpty()


def test_job_uses_no_python_udfs_and_matches_target_weights(spark, sample_dir):
    schedule_df = jobs.mixing_schedule(spark, sample_dir)
    plan = schedule_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
    schedule_pdf = schedule_df.toArrow().to_pandas()
    assert schedule_pdf.doc_id.nunique() == len(
        plain.read_rows(sample_dir, "documents", "doc_id")
    )
    by_source = schedule_pdf.groupby("source").agg(
        chars=("n_chars", "sum"), weight=("weight", "first")
    )
    tolerance = 2 * (schedule_pdf.n_chars.max() + 8192)
    assert (
        (by_source.chars - by_source.weight * by_source.chars.sum()).abs() < tolerance
    ).all()
