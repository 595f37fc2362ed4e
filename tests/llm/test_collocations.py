"""Tests for collocation mining. The texts defined here are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from oddsloom.llm import jobs, jobs_sql, prefix_free
from oddsloom.llm.collocations import mine_collocations, score_phrases
from oddsloom.llm.prefix_free import build_chunk_dictionary
from oddsloom.llm.sieve import EVERYTHING
from oddsloom.sources.tables import create_small_df
from tests.llm.plain import query_corpus, documents, generate_prose
from tests.support import assert_rows

_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "total",
    "score",
)


def _brute_force_collocations(
    rows, min_count, max_words=5, top=2000, percent=100
) -> list[tuple]:
    counts_by_lang, results = defaultdict(Counter), []
    for _, text, lang, *_ in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            ngrams = (
                words[i : i + n]
                for n in range(1, max_words + 1)
                for i in range(len(words) - n + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(ngrams)
    for lang, counts in counts_by_lang.items():
        total = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        }
        subphrase_pairs = (
            (w, w[i:j])
            for w in candidates
            for i in range(len(w))
            for j in range(i + 2, len(w) + 1)
        )
        subsumed = {
            sub
            for phrase, sub in subphrase_pairs
            if sub != phrase and 100 * counts[phrase] >= percent * counts[sub]
        }
        scored = []
        for w in candidates - subsumed:
            score, k = min(
                (1000 * counts[w] * total // (counts[w[:k]] * counts[w[k:]]), k)
                for k in range(1, len(w))
            )
            scored.append(
                (b" ".join(w), counts[w], counts[w[:k]], counts[w[k:]], total, score)
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0]))
        results += [
            (lang, rank, row[0].decode(), *row[1:])
            for rank, row in enumerate(scored[:top], 1)
        ]
    return results


def _generate_random_text(rng: Random, num_words: int) -> str:
    words = [
        "a",
        "A",
        "b",
        "é",
        "É",
        "(c)",
        "\U0001f600",
        "\uffee",
        "d\u00a0e",
        "a-very-long-word-indeed",
    ]
    separators = [" "] * 30 + [
        "  ",
        "\t",
        " . ",
        ",",
        ";",
        ":",
        "!?",
        "\n",
        "\x0b",
        "\x0c",
        "\r\n",
    ]
    return "".join(rng.choice(words) + rng.choice(separators) for _ in range(num_words))


@pytest.mark.parametrize(
    ("chunk_words", "max_words", "percent"),
    [(1, 5, 100), (3, 2, 100), (7, 4, 60), (10**6, 5, 100)],
)
def test_phrase_counts_are_independent_of_chunk_boundaries(
    spark, monkeypatch, chunk_words, max_words, percent
):
    monkeypatch.setattr(prefix_free, "BIN_KEYS", 1000)
    rng = Random(chunk_words)
    rows = [
        (
            n,
            _generate_random_text(rng, rng.randrange(80)),
            rng.choice(["en", "", None, "und"]),
        )
        for n in range(200)
    ]
    rows += [
        (200, "z " * 40, "en"),
        *[(201, f"{rows[0][1]} fixed phrase of five words", "en")] * 4,
    ]
    result_df = mine_collocations(
        documents(spark, rows), 3, max_words, 10**6, percent, chunk_words
    )
    assert_rows(
        result_df.select(*_COLUMNS),
        _brute_force_collocations(rows, 3, max_words, 10**6, percent),
    )


def test_top_phrases_match_brute_force_with_edge_cases_and_saturated_filter(
    spark, many_partitions, odd_rows, monkeypatch
):
    monkeypatch.setattr(prefix_free, "sieve_of", lambda *_: EVERYTHING)
    monkeypatch.setattr(prefix_free, "BIN_KEYS", 5000)
    expected = _brute_force_collocations(odd_rows, min_count=2, top=300)
    assert_rows(
        mine_collocations(documents(spark, odd_rows), min_count=2, top=300).select(
            *_COLUMNS
        ),
        expected,
    )
    assert len(expected) >= 300


def test_chunk_dictionary_deduplicates_shared_passages(spark):
    rng = Random(3)
    passage = generate_prose(rng, 2000)
    rows = [
        (n, f"{generate_prose(rng, n % 7 + 1)} {passage} {generate_prose(rng, 5)}")
        for n in range(50)
    ]
    dictionary_df = build_chunk_dictionary(
        documents(spark, rows), overlap=4, modulus=16
    )
    stored_words, total_words = dictionary_df.selectExpr(
        "sum(owned)", "sum(owned * frequency)"
    ).first()
    assert (
        total_words == sum(len(text.split()) for _, text in rows)
        and stored_words < total_words / 15
    )


def test_scores_do_not_overflow_int64(spark):
    total = 9 * 10**15 + 1
    phrase_count = 10**13 + 7
    left_count = 3 * 10**14 + 1
    right_count = 7 * 10**13 + 3
    rows = [
        ("en", "a b", 2, phrase_count),
        ("en", "a", 1, left_count),
        ("en", "b", 1, right_count),
    ]
    counts_df = create_small_df(
        spark, rows, "lang string, phrase string, num_words int, count bigint"
    )
    scored_df = score_phrases(
        counts_df, create_small_df(spark, [("en", total)], "lang string, total bigint")
    )
    assert_rows(
        scored_df.select("score"),
        [(1000 * phrase_count * total // (left_count * right_count),)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " .\n")], [(1, "a")]])
def test_corpus_without_phrases_returns_no_rows(spark, rows):
    assert_rows(mine_collocations(documents(spark, rows), min_count=1), [])


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_corpus(sample_dir, jobs_sql.TOP_COLLOCATIONS)
    assert_rows(jobs.top_collocations(spark, sample_dir), expected)
    assert len(expected)
