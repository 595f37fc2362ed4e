from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from oddsloom.llm import jobs, repeated_spans, sorting
from oddsloom.llm.repeated_spans import audit_repeats, remove_repeated_spans
from oddsloom.llm.sorting import rank_duplicate_keys
from oddsloom.sources.scratch import materialize
from tests.llm import plain
from tests.support import LARGE_TABLE_CONF, assert_rows, settings, tuples


def _assert_matches_reference(spark, rows, window):
    expected = []
    for row, (spans, kept_bytes) in zip(
        rows, plain.find_repeated_spans([row[1] for row in rows], window), strict=True
    ):
        data, boundaries = (row[1] or "").encode(), [
            0,
            *(offset for span in spans for offset in span),
            None,
        ]
        text = "".join(
            data[a:b].decode(errors="ignore")
            for a, b in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        span_structs = [{"start": start, "end": end} for start, end in spans]
        expected.append((row[0], row[1] and text, len(data), span_structs, kept_bytes))
    assert len(rows) / 10 < sum(0 < len(row[4]) < row[2] for row in expected)
    result_df = remove_repeated_spans(plain.documents(spark, rows), window)
    assert_rows(
        result_df.select("doc_id", "text", "n_bytes", "spans", "kept_bytes"), expected
    )


def test_ranks_follow_key_order_and_hot_key_is_split_across_partitions(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(sorting, "MANY_PEERS", 70)
    skewed_df = spark.range(3000).selectExpr(
        "IF(id % 2 = 0, 5, xxhash64(id) % 400) AS a", "id % 2 * id % 3 AS b", "id"
    )
    key_by_id = {row_id: (a, b) for a, b, row_id in tuples(skewed_df)}
    key_counts = Counter(key_by_id.values())
    materialized_dfs = []
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        ranked = tuples(
            rank_duplicate_keys(
                skewed_df,
                ["a", "b"],
                lambda df: materialized_dfs.append(materialize(df))
                or materialized_dfs[0],
            )
        )
    expected = {
        row_id: min(key_counts[key], 70)
        for row_id, key in key_by_id.items()
        if key_counts[key] > 1
    }
    assert (
        len(ranked) == len(expected)
        and {row_id: peer_count for row_id, _, peer_count in ranked} == expected
    )
    keys_in_rank_order = [
        key
        for _, key in sorted({(rank, key_by_id[row_id]) for row_id, rank, _ in ranked})
    ]
    assert keys_in_rank_order == sorted(
        key for key in key_counts if key_counts[key] > 1
    )
    assert len({rank for _, rank, _ in ranked}) == len(keys_in_rank_order)
    assert (
        max(
            Counter(
                tuples(materialized_dfs[0].selectExpr("input_file_name()"))
            ).values()
        )
        < 750
    )


def test_span_removal_is_byte_exact_at_threshold(spark, odd_rows):
    rng = Random(8)

    def random_text(size: int) -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))

    texts = []
    for size in (399, 400, 401, 475, 900):
        shared = random_text(size)
        texts += [
            f"{random_text(30)}<{shared}>{random_text(50)}",
            f"{shared}]{random_text(200)}",
            f"{random_text(500)}({shared}",
        ]
    split_text = random_text(600)
    repeated_text = random_text(450)
    long_bytes = odd_rows[-1][1].encode()
    texts += [
        split_text[:300],
        split_text[300:],
        split_text,
        f"{repeated_text}-{repeated_text}",
        "a" * 400,
        "b" * 401,
        f"x{'ha ' * 134}y",
    ]
    texts += [
        f"x{'ho ' * 135}y",
        f"é{shared}é",
        f"©{shared}è",
        "short copy",
        "short copy",
    ]
    texts.append(
        f"!{long_bytes[repeated_spans.PIECE_BYTES - 250 :][:520].decode(errors='ignore')}!"
    )
    _assert_matches_reference(spark, [*enumerate(texts), *odd_rows], 400)


def test_dense_overlapping_repeats_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "PIECE_BYTES", 128)
    rng = Random(9)
    fragments = [
        "".join(rng.choices("abñ", k=rng.randint(1, 30))) * rng.choice([1, 1, 4])
        for _ in range(60)
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(150)]
    with settings(spark, LARGE_TABLE_CONF):
        _assert_matches_reference(spark, list(enumerate(texts)), 60)


@pytest.mark.parametrize(("min_bytes", "min_words"), [(400, 51), (40, 7)])
def test_merges_word_level_and_byte_level_spans(spark, odd_rows, min_bytes, min_words):
    rng = Random(12)
    fragments = [
        plain.generate_prose(rng, rng.randint(1, 2 * min_words)) for _ in range(120)
    ]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(
            rng.choices(fragments, k=rng.randint(0, 5))
        )
        for _ in range(100)
    ]
    rows = [*enumerate([*texts, "a " * min_words, "b " * (min_words + 1)]), *odd_rows]
    texts = [row[1] for row in rows]
    expected = []
    num_extended = 0
    byte_results = plain.find_repeated_spans(texts, min_bytes)
    word_results = plain.repeated_passages(texts, min_words)
    for row, (byte_spans, _), word_spans in zip(
        rows, byte_results, word_results, strict=True
    ):
        merged_spans = plain.runs(
            offset for span in byte_spans + word_spans for offset in range(*span)
        )
        expected.append(
            (row[0], [{"start": start, "end": end} for start, end in merged_spans])
        )
        num_extended += merged_spans != byte_spans
    assert num_extended > 10
    result_df = remove_repeated_spans(
        plain.documents(spark, rows), min_bytes, min_words
    )
    assert_rows(result_df.select("doc_id", "spans"), expected)


def test_audit_returns_kept_bytes_and_text_for_edge_cases(spark, odd_rows):
    rows = [*odd_rows[:-1], (1, "a " * 52)]
    duplicate_text = rows[6][1]
    expected = [
        (doc_id, b"" if text == duplicate_text else (text or "").encode(), text)
        for doc_id, text, *_ in rows
    ]
    expected = [
        (doc_id, kept_bytes, {duplicate_text: "", "a " * 52: " "}.get(text, text))
        for doc_id, kept_bytes, text in expected
    ]
    expected[-2] = (2**63 - 1, b"", "")
    assert_rows(
        audit_repeats(plain.documents(spark, rows)).select(
            "doc_id", "kept_bytes", "text"
        ),
        expected,
    )


def test_empty_table_and_invalid_threshold(no_documents):
    assert remove_repeated_spans(no_documents).isEmpty()
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_spans(no_documents, 1)


def test_job_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = plain.read_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            plain.sha256(kept_bytes),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            rows, plain.find_repeated_spans([row[1] for row in rows], 400), strict=True
        )
    ]
    actual = jobs.repeated_span_removal(spark, sample_dir).toArrow()
    assert_rows(actual.select(range(5)), expected)

    actual_by_id = {row["doc_id"]: row for row in actual.to_pylist()}
    for (doc_id, text), word_spans in zip(
        rows, plain.repeated_passages([row[1] for row in rows], 51), strict=True
    ):
        byte_spans, merged_spans = (
            [tuple(span.values()) for span in actual_by_id[doc_id][column]]
            for column in ("spans", "all_spans")
        )
        assert merged_spans == plain.runs(
            offset for span in byte_spans + word_spans for offset in range(*span)
        )
        boundaries = [0, *(offset for span in merged_spans for offset in span), None]
        kept_segments = (
            text.encode()[a:b].decode(errors="ignore")
            for a, b in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        assert actual_by_id[doc_id]["text"] == "".join(kept_segments)
    assert any(row["all_spans"] and not row["spans"] for row in actual_by_id.values())
