from __future__ import annotations

from random import Random

import pytest

from tests.llm.plain import documents, generate_prose


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Synthetic edge cases that every operator must handle: nulls, blanks, duplicate rows and ids, very long text."""
    rng = Random(7)
    duplicate_row = (9001, generate_prose(rng, 120), "en", "web")
    return [
        (9002, None, "en", "web"),
        (9003, "", "en", "web"),
        (9004, " \t\n\r\x0b\x0c ", "en", "web"),
        (None, generate_prose(rng, 90), "en", "web"),
        (None, generate_prose(rng, 95), None, None),
        (None, None, None, None),
        duplicate_row,
        duplicate_row,
        (9005, generate_prose(rng, 80), None, "web"),
        (9005, generate_prose(rng, 85), "en", None),
        (9006, "Ünï\u00a0cödé İ \U0001f600 a\x00b \u2028 ǅ x\x1cy", "en", "web"),
        (-(2**63), "one", "en", "web"),
        (2**63 - 1, "x" * 3000, "en", "web"),
        (9007, generate_prose(rng, 50_000), "en", "web"),
    ]


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
