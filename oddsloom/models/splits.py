"""Deterministic train/test splits and fold assignments for users."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.operators.running import with_preceding_aggregates


def with_holdout(
    users: DataFrame, seed: int = 42, test_fraction: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Add ``split``, which is ``test`` for exactly ``test_fraction`` of the users, rounded up.

    The test set holds the users with the lowest seeded id hashes, so the split depends only on the
    seed and the set of ids.
    """
    ranked = with_preceding_aggregates(
        users.select("*", *named_columns(draw=f"xxhash64({seed}L, userId)")),
        [],
        ["draw", "userId"],
        sums={"place": "1L"},
        totals={"num_users": "1L"},
    )
    is_test = (
        f"place * {test_fraction.denominator} < num_users * {test_fraction.numerator}"
    )
    return ranked.select(
        *users.columns, *named_columns(split=f"IF({is_test}, 'test', 'train')")
    )


def with_folds(users: DataFrame, num_folds: int = 5) -> DataFrame:
    """Add ``fold``, assigned round-robin in user id order."""
    ranked = with_preceding_aggregates(users, [], ["userId"], sums={"place": "1L"})
    return ranked.select(
        *users.columns, *named_columns(fold=f"CAST(place % {num_folds} AS INT)")
    )
