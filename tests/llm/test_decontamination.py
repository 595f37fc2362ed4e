from __future__ import annotations

from random import Random

import numpy as np
import pytest

from oddsloom.llm import jobs, sieve
from oddsloom.llm.decontamination import find_contamination
from oddsloom.sources.tables import create_small_df
from tests.llm import plain
from tests.support import assert_rows


def _make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string").selectExpr(
        "*", "1 AS doc_id", "2 AS width"
    )


def _expected_rows(rows, items, window):
    matches = plain.contamination([row[1] for row in rows], items, window)
    return [
        (
            row[0],
            len(plain.alphanumeric_words(row[1])),
            len(matched_positions),
            [
                {"first_word": start, "end_word": end}
                for start, end in plain.runs(matched_positions)
            ],
            sorted(item_ids),
        )
        for row, (matched_positions, item_ids) in zip(rows, matches, strict=True)
    ]


@pytest.mark.parametrize(
    ("window", "gram", "max_cells"), [(10, 5, sieve.MAX_CELLS), (6, 2, 1)]
)
def test_contamination_matches_brute_force(
    spark, odd_rows, monkeypatch, window, gram, max_cells
):
    monkeypatch.setattr(sieve, "MAX_CELLS", max_cells)
    rng = Random(1)

    def generate_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", "-", ",\n"])
            for _ in range(num_words)
        )

    passage = " ".join(f"w{i}" for i in range(25))
    items = [(item_id, generate_text(rng.randint(10, 30))) for item_id in range(12)]
    items += [
        (20, passage),
        (100, passage),
        (20, passage),
        (None, "only three words"),
        (21, "One!"),
    ]
    items += [
        (22, None),
        (23, " ... "),
        (24, "la " * 12),
        (25, " ".join(odd_rows[-1][1].split()[-11:])),
    ]
    rows = [
        (doc_id, generate_text(rng.randint(0, 300))) for doc_id in range(40)
    ] + odd_rows
    rows += [
        (50 + size, f"x {' '.join(passage.upper().split()[3 : 3 + size])} y")
        for size in range(5, 13)
    ]
    rows += [
        (70, "only three"),
        (71, "words ONLY, three words"),
        (72, "la " * 500),
        (73, f"{passage} {passage}"),
    ]
    result_df = find_contamination(
        plain.documents(spark, rows), _make_benchmark_df(spark, items), window, gram
    )
    expected = _expected_rows(rows, items, window)
    assert 10 < sum(row[2] > 0 for row in expected) < len(rows) - 10
    assert_rows(result_df.drop("row_key"), expected)


def test_handles_empty_inputs(spark, no_documents):
    assert find_contamination(
        no_documents, _make_benchmark_df(spark, [(1, "a b")])
    ).isEmpty()
    result_df = find_contamination(
        plain.documents(spark, [(1, "a b")]), _make_benchmark_df(spark, [])
    )
    assert_rows(result_df.drop("row_key"), [(1, 2, 0, [], [])])


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = plain.read_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            plain.sha256(",".join(item_ids).encode()),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, _, item_ids in _expected_rows(
            rows, plain.read_rows(sample_dir, "benchmark", "item_id", "text"), 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(jobs.benchmark_contamination(spark, sample_dir), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(5000).selectExpr("xxhash64(id) AS key")
    bloom_filter = sieve.sieve_of(keys_df, "key")
    assert sieve.might_contain(bloom_filter, keys_df.toArrow()["key"].to_numpy()).all()
    assert (
        sieve.might_contain(
            bloom_filter, np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
        ).mean()
        < 0.002
    )
