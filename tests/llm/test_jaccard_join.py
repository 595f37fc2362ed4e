from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from random import Random

import numpy as np
import pytest

from oddsloom.llm import jaccard_join, jobs
from oddsloom.llm.blocks import mix64
from oddsloom.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from oddsloom.llm.segment_index import SegmentIndex, SegmentedSets, SimilarityThreshold
from tests.llm import plain
from tests.support import LARGE_TABLE_CONF, assert_rows, settings


def _apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"e{rng.randrange(500)}"
        ] * rng.randint(0, 1)
    return words


def _generate_near_duplicates(
    rng: Random, sizes, cluster_size: int, rate: float
) -> list[list[str]]:
    """Generate clusters of successively edited copies, with similarities both above and below the threshold."""
    texts = []
    for size in sizes:
        cluster = [[f"w{rng.randrange(10**6)}" for _ in range(size)]]
        while len(cluster) < cluster_size:
            cluster.append(
                _apply_random_edits(
                    rng, rng.choice(cluster), rng.randint(0, 2 + int(rate * size))
                )
            )
        texts += cluster
    rng.shuffle(texts)
    return texts


def _expected_rows(rows, width, similarity):
    """Compute components by brute force. Rows are sorted by id, nulls last, so the minimum index has the minimum id."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = list(enumerate(plain.shingles(row[1], width) for row in rows))
    components = plain.find_connected_components(shingle_sets, similarity)
    return [
        (rows[i][0], len(shingles), rows[components[i]][0])
        for i, shingles in shingle_sets
    ]


@pytest.mark.parametrize("similarity", ["0.3", "0.85", "1"])
def test_index_candidates_have_full_recall_and_few_false_positives(similarity):
    texts = _generate_near_duplicates(Random(1), [1, 3, 8, 20, 250, 262, 380], 10, 0.4)
    sets = [{int(word[1:]) for word in words} for words in texts if words]
    tokens = mix64(
        np.array([token + 1 for token_set in sets for token in token_set], np.uint64)
    )
    threshold = Fraction(similarity)
    segments = SegmentedSets(
        tokens,
        np.array([len(token_set) for token_set in sets]),
        SimilarityThreshold(*threshold.as_integer_ratio()),
    )
    index = SegmentIndex(segments)
    candidates = [
        set(index.candidates(entry).tolist())
        for entry in np.flatnonzero(segments.at_home)
    ]
    for a, b in permutations(range(len(sets)), 2):
        if len(sets[b]) <= len(sets[a]) and len(sets[a] & sets[b]) >= threshold * len(
            sets[a] | sets[b]
        ):
            assert b in candidates[a]
    if threshold > 0.5:
        assert sum(
            not sets[a] & sets[b] for a in range(len(sets)) for b in candidates[a]
        ) < len(sets)


@pytest.mark.parametrize(
    ("width", "similarity", "rate"), [(4, "0.85", 0.05), (1, "0.5", 0.9)]
)
def test_groups_match_brute_force_when_large_clusters_span_blocks(
    spark, odd_rows, monkeypatch, width, similarity, rate
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 4000)
    rng = Random(2)
    texts = _generate_near_duplicates(
        rng, [1, 2, 4, 5, 9, 30, 255, 262, 390], 12, rate
    ) + _generate_near_duplicates(rng, [100], 130, rate)
    base = [f"b{i}" for i in range(23)]
    texts += [
        base,
        base[:20],
        base[3:19],
        ["A", "b"],
        ["a", "B"],
        ["b", "a"],
        ["É"],
        ["é"],
        ["a", "b", "a", "b"],
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)] + odd_rows
    rows += [
        (9100, odd_rows[-1][1] + " more"),
        (9101, odd_rows[8][1]),
        (9102, odd_rows[9][1]),
        (9103, odd_rows[3][1]),
    ]
    expected = _expected_rows(rows, width, similarity)
    assert 40 < len({row[2] for row in expected}) < len(rows) - 80
    with settings(spark, LARGE_TABLE_CONF):
        result_df = find_near_duplicate_groups(
            plain.documents(spark, rows), width, float(similarity)
        )
    assert_rows(result_df.drop("row_key", "group"), expected)


def test_templated_pages_avoid_pairwise_block_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_join_tiles = jaccard_join._join_tiles

    def join_tiles_spy(tiles, *args, **kwargs):
        tile_row_counts.append(tiles.count())
        return original_join_tiles(tiles, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 10_000)
    monkeypatch.setattr(jaccard_join, "_join_tiles", join_tiles_spy)
    template = " ".join(f"t{i}" for i in range(180))
    rows = [
        (page, " ".join([template, *(f"p{page}w{word}" for word in range(20))]))
        for page in range(1500)
    ]
    rows += [(2000 + page, f"{rows[page][1]} again") for page in range(5)]
    result_df = find_near_duplicate_groups(
        plain.documents(spark, rows), 4, 0.85
    ).select("doc_id", "component_id")
    assert_rows(result_df, [(doc_id, doc_id % 2000) for doc_id, _ in rows])
    assert max(tile_row_counts) < 1.5 * len(rows)


def test_deduplication_handles_null_ids_duplicate_ids_and_blank_text(spark):
    rows = [(None, "a b"), (7, "a B"), (7, "A b"), (9, "a b"), (None, "c"), (None, "C")]
    rows += [(1, None), (1, None), (2, ""), (3, ""), (None, " ")]
    deduplicated_df = drop_near_duplicates(plain.documents(spark, rows)).selectExpr(
        "doc_id", "lower(text)"
    )
    assert_rows(
        deduplicated_df,
        [(7, "a b"), (None, "c"), (1, None), (2, ""), (3, ""), (None, " ")],
    )


def test_handles_empty_input_and_rejects_invalid_threshold(no_documents):
    assert find_near_duplicate_groups(no_documents).isEmpty()
    with pytest.raises(ValueError, match="similarity"):
        find_near_duplicate_groups(no_documents, similarity=0)


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = plain.read_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows(
        jobs.near_duplicate_components(spark, sample_dir),
        _expected_rows(rows, 4, "0.85"),
    )
