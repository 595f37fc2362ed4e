"""Tests for BM25 lexical search. The texts defined here are synthetic."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest

from oddsloom.llm import jobs, jobs_sql, lexical_search
from oddsloom.llm.lexical_search import Bm25, search
from oddsloom.llm.sieve import EVERYTHING
from oddsloom.sources.tables import create_small_df
from tests.llm.plain import alphanumeric_words, query_corpus, documents, generate_prose
from tests.support import assert_rows


def _make_items_df(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string").selectExpr(
        "*", "'clash' AS terms", "0 AS block"
    )


def _brute_force_bm25(rows, items, top=10, k1=8, b=90) -> list[tuple]:
    doc_term_counts = [(row[0], Counter(alphanumeric_words(row[1]))) for row in rows]
    num_documents = sum(bool(c) for _, c in doc_term_counts)
    num_terms = sum(c.total() for _, c in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    hits = []
    idf = {
        t: math.floor(1000 * math.log((2 * num_documents + 2) / (2 * freq + 1)))
        for t, freq in doc_freqs.items()
    }

    def compute_score(terms: set, counts: Counter) -> int:
        length_norm = 100 - b + b * counts.total() * num_documents // num_terms
        return sum(
            idf[t] * (10**9 * counts[t] // (1000 * counts[t] + k1 * length_norm))
            for t in terms & counts.keys()
        )

    for item_id, text in items:
        terms = set(alphanumeric_words(text))
        scored = [
            (compute_score(terms, counts), doc_id) for doc_id, counts in doc_term_counts
        ]
        ranked = sorted(
            (hit for hit in scored if hit[0]),
            key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0),
        )
        hits += [
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(ranked[:top], 1)
        ]
    return hits


def test_ranking_matches_brute_force_on_edge_cases(spark, many_partitions, odd_rows):
    rng = Random(1)
    rows = [
        *((n, generate_prose(rng, rng.randint(1, 200), 3000)) for n in range(150)),
        *odd_rows,
    ]
    items = [(n, generate_prose(rng, 25, 3000)) for n in range(20)]
    items += [
        items[0],
        (1, "one ONE one"),
        (None, odd_rows[3][1]),
        (30, None),
        (31, ""),
        (32, "?!"),
        (33, "unheard"),
    ]
    items += [(34, "x" * 3000), (35, "Ünï\u00a0cödé_İ a\x00b"), (36, odd_rows[-1][1])]
    assert_rows(
        search(documents(spark, rows), _make_items_df(spark, items)),
        _brute_force_bm25(rows, items),
    )


def test_breaks_ties_by_doc_id_with_nulls_last_across_partitions(
    spark, many_partitions
):
    doc_ids = [None, None, *range(300, 0, -1), -(2**63)]
    rows = [
        *((doc_id, "a hot copy") for doc_id in doc_ids),
        (None, "rare"),
        (None, "rare"),
        (2**63 - 1, "rare"),
    ]
    items = [(0, "copy"), (1, "rare")]
    result_df = search(
        documents(spark, rows).repartition(5), _make_items_df(spark, items), top=2
    )
    assert_rows(result_df, _brute_force_bm25(rows, items, top=2))
    assert_rows(
        result_df.drop("score"),
        [(0, 1, -(2**63)), (0, 2, 1), (1, 1, 2**63 - 1), (1, 2, None)],
    )


def test_results_unchanged_by_sharded_index_and_saturated_filter(spark, monkeypatch):
    rng = Random(2)
    index_sizes = []
    original_index_of = lexical_search._index_of
    rows = [(n, generate_prose(rng, 60, 500)) for n in range(80)]
    items = [(n, generate_prose(rng, 12, 500)) for n in range(30)]

    def index_of_spy(postings):
        index_sizes.append(len((index := original_index_of(postings)).item_nos))
        return index

    monkeypatch.setattr(lexical_search, "_index_of", index_of_spy)
    monkeypatch.setattr(lexical_search, "sieve_of", lambda *_: EVERYTHING)
    monkeypatch.setattr(lexical_search, "_STEP_SIZE", 200)
    result_df = search(
        documents(spark, rows),
        _make_items_df(spark, items),
        3,
        Bm25(12, 75),
        index_bytes=20_000,
    )
    assert_rows(result_df, _brute_force_bm25(rows, items, top=3, k1=12, b=75))
    assert len(index_sizes) >= 3 and sum(index_sizes) == len(items)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, " ")], [(1, "a")])],
)
def test_empty_inputs_return_no_rows(spark, rows, items):
    assert_rows(search(documents(spark, rows), _make_items_df(spark, items)), [])


def test_length_penalties_do_not_overflow_int64():
    assert Bm25().length_penalties([10**8], 10**11, 10**14).tolist() == [
        8 * (10 + 9 * 10**6)
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    assert_rows(
        jobs.benchmark_search(spark, sample_dir),
        query_corpus(sample_dir, jobs_sql.BENCHMARK_SEARCH),
    )
