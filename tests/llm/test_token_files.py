"""Tests for tokenization and token files, using synthetic texts and simulated file corruption."""

from __future__ import annotations

import os
import sys
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from oddsloom.llm import jobs, token_ids
from oddsloom.llm.simple8b import IDS_PER_BLOCK, SLOTS, WIDTHS, PackedIds, pack, unpack
from oddsloom.llm.token_files import (
    CorruptTokenFileError,
    read_frames,
    read_token_files,
    write_token_files,
)
from oddsloom.llm.token_ids import Encoder
from tests.llm.plain import documents, generate_prose, read_rows
from tests.support import assert_rows, tuples

_EDGE_CASE_TEXTS = [
    "It's THEIR'S, isn't it?! 'tis (so). a.b, 3.14, x2, ... ,",
    "<|endoftext|> <|ENDOFTEXT|> end<|startoftext|>. <|endoftext |>",
    "ΟΔΟΣ ΟΔΟΣ. Σ İstanbul, ẞ ǅ ﬁn J\u030c e\u0301. \u0301 \u212b \u1100\u1161 日本語。",
    "a\u00a0b\u2028c\x1cd\x85e\x0bf\x00g \U0001f600! " + "long" * 500,
]


def _get_tokenizer_path(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _encode_with_library(texts, filename: str = "word_bpe_49k.json") -> list[list[int]]:
    encodings = Tokenizer.from_file(_get_tokenizer_path(filename)).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def _encode_with_encoder(texts, filename: str = "word_bpe_49k.json") -> list[list[int]]:
    encoded = Encoder(Path(_get_tokenizer_path(filename)).read_text()).encode(
        [text.encode() for text in texts]
    )
    return [np.frombuffer(ids, "<u4").tolist() for ids in encoded]


def _reference_unpack(packed: PackedIds) -> list[int]:
    ids, escapes = [], iter(packed.escapes.tolist())
    for word in packed.words.tolist():
        width = int(WIDTHS[word >> 60])
        remaining = min(
            packed.count - len(ids), IDS_PER_BLOCK - len(ids) % IDS_PER_BLOCK
        )
        for slot in range(min(SLOTS[word >> 60], remaining)):
            value = (word >> slot * width) % 2**width
            ids.append(next(escapes) if value == 2**width - 1 else value)
    return ids


_RUNS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 32), st.integers(1, 400)), max_size=8
)


@settings(deadline=None, database=None, derandomize=True)
@given(_RUNS_STRATEGY, st.integers(0, 2000), st.integers(0, 2000))
def test_pack_round_trips_arbitrary_ids_and_slices(runs, start, stop):
    rng = np.random.default_rng(0)
    ids = np.array(
        [n for bits, length in runs for n in rng.integers(0, 2**bits, length)],
        np.uint32,
    )
    packed = pack(ids)
    assert unpack(packed).tolist() == _reference_unpack(packed) == ids.tolist()
    assert unpack(packed, start, stop).tolist() == ids[start:stop].tolist()


def test_selectors_match_id_bit_width_and_outliers_are_escaped():
    for selector in range(2, 15):
        assert (
            pack(
                np.full(IDS_PER_BLOCK, 2 ** int(WIDTHS[selector]) - 2, np.uint32)
            ).words[0]
            >> 60
            == selector
        )
    with_outliers = pack(np.array([2**32 - 1, *[5] * 19] * 20, np.uint32))
    assert (len(with_outliers.words), with_outliers.escapes.tolist()) == (
        20,
        [2**32 - 1] * 20,
    )
    worst_case = pack(np.full(8 * IDS_PER_BLOCK, 2**31, np.uint32))
    assert worst_case.words.nbytes + worst_case.escapes.nbytes < 4.1 * worst_case.count


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_library_with_small_cache(name, monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_REMEMBERED", 50)
    texts = [*_EDGE_CASE_TEXTS, "", generate_prose(Random(1), 3000), *_EDGE_CASE_TEXTS]
    assert _encode_with_encoder(texts, name) == _encode_with_library(texts, name)


def test_encoder_matches_library_on_every_unicode_letter():
    words = [
        f"a{letter}b," for letter in map(chr, range(sys.maxunicode)) if letter.isalpha()
    ]
    texts = [
        " ".join(words[start : start + 100]) for start in range(0, len(words), 100)
    ]
    assert _encode_with_encoder(texts) == _encode_with_library(texts)


def test_edge_cases_round_trip_and_files_are_sorted_by_doc_id(
    spark, many_partitions, odd_rows, tmp_path
):
    rng = Random(2)
    rows = [
        *odd_rows,
        *enumerate(_EDGE_CASE_TEXTS),
        *((n, "so " * 300_000) for n in range(10, 13)),
    ]
    rows += [(n, generate_prose(rng, 20)) for n in rng.sample(range(100, 9000), 200)]
    path = tmp_path / "tokens"
    manifest = write_token_files(
        documents(spark, rows),
        str(path),
        _get_tokenizer_path(),
        2**32 - 1,
        frames_per_file=1,
    )
    stored_rows = tuples(read_token_files(spark, str(path)).orderBy("start"))

    expected_ids = [
        [*ids, 2**32 - 1] for ids in _encode_with_library(row[1] or "" for row in rows)
    ]
    assert sorted(repr((doc_id, ids)) for doc_id, _, _, ids in stored_rows) == sorted(
        repr((row[0], ids)) for row, ids in zip(rows, expected_ids, strict=True)
    )
    doc_ids, starts, lengths, token_lists = zip(*stored_rows, strict=True)
    assert list(doc_ids) == [None] * 3 + sorted(doc_ids[3:]) and list(lengths) == list(
        map(len, token_lists)
    )
    assert [*starts, sum(shard["tokens"] for shard in manifest["shards"])] == list(
        accumulate(lengths, initial=0)
    )

    part_files = sorted(path.glob("part-*"))
    frames = [
        frame
        for part_file in part_files
        for frame in read_frames(part_file.read_bytes())
    ]
    assert [
        frame.ids_of(n).tolist()
        for frame in frames
        for n in range(len(frame.documents))
    ] == list(token_lists)
    assert len(part_files) > len(manifest["shards"]) > 1 and sum(
        part_file.stat().st_size for part_file in part_files
    ) < 2 * sum(lengths)


def test_detects_corruption_and_does_not_overwrite_existing_output(spark, tmp_path):
    documents_df = documents(spark, [(1, generate_prose(Random(3), 100))])
    path = tmp_path / "tokens"
    write_token_files(documents_df, str(path), _get_tokenizer_path(), end_id=2)
    content = next(path.glob("part-*")).read_bytes()
    bit_flipped = [
        content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        for offset in range(len(content))
    ]
    for corrupted in (content[:20], content[:-9], *bit_flipped):
        with pytest.raises(CorruptTokenFileError):
            list(read_frames(corrupted))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents_df, str(path), _get_tokenizer_path(), end_id=2)


def test_empty_table_writes_no_shards(spark, no_documents, tmp_path):
    assert (
        write_token_files(
            no_documents, str(tmp_path / "tokens"), _get_tokenizer_path(), end_id=2
        )["shards"]
        == []
    )
    assert_rows(read_token_files(spark, str(tmp_path / "tokens")), [])


def test_job_matches_library(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(read_rows(sample_dir, "documents", "doc_id", "text")), strict=True
    )
    token_arrays = [
        np.array([*ids, 2], "<u4")
        for ids in _encode_with_library(text or "" for text in texts)
    ]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc_id, next(starts), len(ids), zlib.crc32(ids))
        for doc_id, ids in zip(doc_ids, token_arrays, strict=True)
    ]
    assert_rows(jobs.packed_token_ids(spark, sample_dir), expected)
