"""Find every long word sequence that occurs more than once in a corpus, however short its words are.

One row per word would be many times the size of the corpus. Instead, each window of words gets an *anchor* (its
minimizer, the n-gram with the lowest hash), and consecutive windows with the same anchor are grouped into one
*segment* (the ``stretch`` column holds its hash). Identical windows have identical anchors, so no repeat is missed.
If a segment is duplicated, so are all its windows. If it is unique, its windows are matched individually against
one representative of each distinct segment with the same anchor.

Words are compared by 64-bit hash, and windows are compared only with others that share their anchor.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.tasks import register_pickle_by_value
from oddsloom.llm.blocks import (
    CASED_WORD_TABLE,
    TokenizedTexts,
    hash_ngrams,
    map_blocks,
    find_run_starts,
    sliding_minima,
    split_words,
    to_utf8_bytes,
)
from oddsloom.llm.corpus import DIGEST_EXPR
from oddsloom.llm.sorting import rank_duplicate_keys
from oddsloom.operators.joins import join_dimension
from oddsloom.sources.scratch import materialize, working_tables

register_pickle_by_value(__name__)

_POSITION_MASK = np.uint64((1 << 32) - 1)
_SPAN_COLUMNS = ("digest", "start", "end")


def repeated_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return byte ranges that together cover exactly the sequences of ``min_words`` words that also occur elsewhere.

    Each row has the MD5 ``digest`` of a ``text``, a zero-based ``start`` and an exclusive ``end``. Ranges may overlap.
    Words are split on ASCII whitespace, and differences in the type or amount of whitespace are ignored.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = texts.filter(f"octet_length(text) >= {2 * min_words - 1}").selectExpr(
        DIGEST_EXPR, "binary(text) AS bytes"
    )
    with working_tables(texts.sparkSession) as store:
        segments = map_blocks(
            texts,
            "bytes",
            partial(_find_anchor_segments, window=min_words),
            "anchor bigint, stretch bigint, digest binary, start int, end int",
        )
        candidates = rank_duplicate_keys(store(segments), ["anchor"], store)
        distinct_segments = store(
            candidates.groupBy("rank", "stretch")
            .agg(
                *named_columns(
                    example="min(struct(digest, start, end))", lone="count(*) = 1"
                )
            )
            .select("rank", "lone", "example.*")
        )
        singletons = distinct_segments.filter("lone")
        representatives = join_dimension(
            distinct_segments,
            singletons.select("rank").distinct(),
            "rank",
            how="left_semi",
        )
        windows = map_blocks(
            _with_segment_bytes(representatives, texts),
            "bytes",
            partial(_hash_windows, window=min_words),
            "hash bigint, anchor_rank bigint, digest binary, start int, end int, lone boolean",
        )
        repeated_windows = rank_duplicate_keys(
            store(windows), ["anchor_rank", "hash"], store
        ).filter("lone")
        repeated_segments = candidates.join(
            singletons, ["digest", "start"], "left_anti"
        )
        return materialize(
            repeated_segments.select(*_SPAN_COLUMNS)
            .unionByName(repeated_windows.select(*_SPAN_COLUMNS))
            .distinct()
        )


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's ``bytes``, sliced from a single copy of its text."""
    segments_by_digest = segments.groupBy("digest").agg(
        *named_columns(parts="collect_list(struct(rank, lone, start, end))")
    )
    slice_expr = "struct(part.rank, part.lone, part.start, substring(bytes, part.start + 1, part.end - part.start) AS bytes)"
    return (
        join_dimension(texts, segments_by_digest.hint("shuffle_hash"), "digest")
        .select(
            "digest", *named_columns(parts=f"transform(parts, part -> {slice_expr})")
        )
        .dropDuplicates(["digest"])
        .selectExpr("digest", "inline(parts)")
    )


def _extract_windows(
    block: pa.RecordBatch, window: int
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's words and each window's first word index, row index, and start and end bytes in that row."""
    texts = to_utf8_bytes(block["bytes"])
    words = split_words(texts, CASED_WORD_TABLE)
    first_words = words.window_starts(window)
    row_indices = words.owners(first_words)
    row_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])[row_indices]
    return (
        words,
        first_words,
        row_indices,
        words.starts[first_words] - row_offsets,
        words.ends[first_words + window - 1] - row_offsets,
    )


def _find_anchor_segments(block: pa.RecordBatch, window: int) -> dict:
    """Group consecutive windows with the same anchor into segments.

    Ties are broken by the leftmost n-gram, so a segment never contains two identical windows.
    """
    words, first_words, row_indices, starts, ends = _extract_windows(block, window)
    word_hashes = words.hashes()
    ngram_size = (window + 2) // 3
    ngram_hashes = hash_ngrams(word_hashes, ngram_size)
    keys = (ngram_hashes & ~_POSITION_MASK) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    anchor_positions = (
        sliding_minima(keys, window - ngram_size + 1)[first_words] & _POSITION_MASK
    ).astype(np.int64)
    run_starts = find_run_starts(anchor_positions)
    return {
        "anchor": ngram_hashes[anchor_positions[run_starts]].view(np.int64),
        "stretch": np.add.reduceat(
            hash_ngrams(word_hashes, window)[first_words], run_starts
        ).view(np.int64),
        "digest": block["digest"].take(row_indices[run_starts]),
        "start": starts[run_starts],
        "end": np.maximum.reduceat(ends, run_starts),
    }


def _hash_windows(block: pa.RecordBatch, window: int) -> dict:
    words, first_words, row_indices, starts, ends = _extract_windows(block, window)
    segment_offsets = block["start"].to_numpy()[row_indices]
    return {
        "hash": hash_ngrams(words.hashes(), window)[first_words].view(np.int64),
        "anchor_rank": block["rank"].take(row_indices),
        "digest": block["digest"].take(row_indices),
        "start": segment_offsets + starts,
        "end": segment_offsets + ends,
        "lone": block["lone"].take(row_indices),
    }
