from __future__ import annotations

from random import Random

import numpy as np
import pytest

from oddsloom.llm.pfair import SLOTS_PER_RANGE, period_schedule
from tests.llm import plain
from tests.support import assert_rows


def _reference_schedule(shares, num_slots):
    return [
        (slot, *assignment)
        for slot, assignment in enumerate(
            plain.earliest_deadline_first(shares, num_slots)
        )
    ]


@pytest.mark.parametrize("shares", [[1], [20, 0, *[1] * 20], [13, 7, 29, 2, 50]])
def test_single_period_matches_earliest_deadline_first(spark, shares):
    assert_rows(
        period_schedule(spark, shares), _reference_schedule(shares, sum(shares))
    )


@pytest.mark.parametrize("range_slots", [1, 7, 64, SLOTS_PER_RANGE])
def test_parallel_range_scheduling_matches_sequential_reference(
    spark, many_partitions, range_slots
):
    rng = Random(range_slots)
    shares = [int(200 ** rng.random()) for _ in range(40)]
    assert sum(shares) > 2 * range_slots
    assert_rows(
        period_schedule(spark, shares, range_slots=range_slots),
        _reference_schedule(shares, sum(shares)),
    )


@pytest.mark.parametrize("num_slots", [0, 32, 45])
def test_truncated_schedule_is_prefix_of_period(spark, num_slots):
    shares = [13, 7, 29, 2, 50, 1]
    assert_rows(
        period_schedule(spark, shares, num_slots, range_slots=16),
        _reference_schedule(shares, num_slots),
    )


def test_meets_all_deadlines_with_1000_lanes(spark):
    shares = (300 ** np.random.default_rng(1).random(1000)).astype(int)
    schedule = period_schedule(spark, shares.tolist()).toArrow().sort_by("period_slot")
    slots, lanes, block_indices = (column.to_numpy() for column in schedule.columns)
    assert np.array_equal(slots, np.arange(shares.sum())) and np.array_equal(
        np.bincount(lanes), shares
    )
    assert (block_indices * len(slots) // shares[lanes] <= slots).all()
    assert (slots * shares[lanes] < (block_indices + 1) * len(slots)).all()
