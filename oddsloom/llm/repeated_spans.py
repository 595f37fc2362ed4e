"""Remove long duplicate substrings from a corpus using prefix doubling on a sparse suffix array.

See Lee et al., "Deduplicating training data makes language models better" (2022), for the task, and
Dementiev, Kärkkäinen, Mehnert and Sanders, "Better external memory suffix array construction" (2008), for
prefix doubling with discarding.

One row per byte would be many times larger than the corpus, so only suffixes starting at *anchors* are ranked.
Each window of ``min_bytes`` has one anchor near its start, determined only by its content (a minimizer).
Identical windows therefore have identical anchors, and no duplicate is missed.

1. Sort and rank the anchors by their leading bytes.
2. Pair each rank with the rank of the anchor about one prefix length ahead. Sorting the pairs ranks
   prefixes of twice the length. An anchor is discarded as soon as its rank becomes unique.
3. Once another doubling would exceed the threshold, compare the anchors of each rank over their full
   windows. The boundaries of a duplicate are compared window by window, so the result is byte-exact.

Bytes are compared by 64-bit hashes. The last step only compares anchors that already share a rank.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.tasks import register_pickle_by_value
from oddsloom.llm.blocks import (
    sliding_uint64_view,
    map_blocks,
    concat_ranges,
    find_run_starts,
    hash_slices,
    sliding_minima,
    to_utf8_bytes,
)
from oddsloom.llm.corpus import DIGEST_EXPR, select_document_columns
from oddsloom.llm.repeated_passages import repeated_passages
from oddsloom.llm.sorting import rank_duplicate_keys
from oddsloom.operators.joins import join_dimension
from oddsloom.sources.scratch import Materializer, materialize, working_tables

register_pickle_by_value(__name__)

# Longer texts are split into overlapping pieces so that task memory does not depend on text length.
PIECE_BYTES = 1 << 18
_BYTES = "binary(coalesce(text, ''))"
_DOUBLINGS = 2
_PLACE_BITS = np.uint64((1 << 28) - 1)


class _AnchorSampling(NamedTuple):
    """Minimizer parameters.

    A window's anchor is the position, among its first ``choices``, whose next ``gram`` bytes have the lowest hash.
    """

    window: int
    gram: int
    choices: int

    @property
    def prefix(self) -> int:
        """Number of bytes that determine an anchor, which is also the prefix length of the initial ranking."""
        return self.choices + self.gram - 1


def _sparsest_sampling(window: int) -> _AnchorSampling:
    """Return the sampling with the most choices that keeps an anchor's fully doubled prefix inside its window."""
    if not 1 << _DOUBLINGS <= window <= PIECE_BYTES:
        raise ValueError(
            f"min_bytes must lie between {1 << _DOUBLINGS} and {PIECE_BYTES}"
        )
    gram = min(max(window // 10, 1), 8)
    return _AnchorSampling(
        window,
        gram,
        (window + 1 - ((gram - 1) << _DOUBLINGS)) // ((1 << _DOUBLINGS) + 1),
    )


def remove_repeated_spans(
    documents: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` that occurs more than once.

    Occurrences may be in the same document and may overlap, but never cross a document boundary. All of them
    are removed. The result has the document columns, with ``text`` and ``n_chars`` updated after removal, plus
    the original ``n_bytes``, the maximal removed ``spans`` (zero-based ``start``, exclusive ``end``) and the
    exact ``kept_bytes``. A character split by a span boundary is dropped from ``text``.

    If ``min_words`` is set, every repeated sequence of that many words is also removed, from its first word to
    its last, regardless of word length or the whitespace between words.

    Each input row produces one output row, and ids are not used for matching. Duplicate rows count as repeats
    and lose their entire text if it is long enough. A null text stays null and has zero bytes. Texts are never
    truncated, and extra columns are ignored.
    """
    documents = select_document_columns(documents)
    spans = find_repeated_spans(documents.select("text"), min_bytes)
    if min_words is not None:
        spans = _union_spans(
            spans, repeated_passages(documents.select("text"), min_words)
        )
    spans = spans.hint("merge")
    return (
        join_dimension(
            documents.selectExpr("*", DIGEST_EXPR), spans, "digest", how="left"
        )
        .selectExpr(
            "* EXCEPT (spans)",
            "coalesce(spans, array()) AS spans",
            f"{_BYTES} AS bytes",
        )
        .select("*", *named_columns(gaps=_gaps_sql("spans")))
        .selectExpr(
            "* EXCEPT (text)",
            f"IF(size(spans) = 0, text, {_join_valid_utf8_sql('gaps')}) AS text",
        )
        .select(
            "doc_id",
            "text",
            "lang",
            "source",
            *named_columns(
                n_chars="IF(size(spans) = 0, n_chars, length(text))",
                n_bytes="bigint(length(bytes))",
            ),
            *named_columns(spans="spans", kept_bytes="binary(array_join(gaps, ''))"),
        )
    )


def audit_repeats(
    documents: DataFrame, min_bytes: int = 400, min_words: int = 51
) -> DataFrame:
    """Compare the output of :func:`remove_repeated_spans` using only ``min_bytes`` and using both thresholds.

    ``n_bytes``, ``spans`` and ``kept_bytes`` reflect ``min_bytes`` alone. ``text`` and ``all_spans`` are the
    remaining text and the removed spans with both thresholds. Edge cases are handled as in that function.
    """
    documents = select_document_columns(documents).select("doc_id", "text")
    spans = find_repeated_spans(documents.select("text"), min_bytes)
    all_spans = _union_spans(
        spans, repeated_passages(documents.select("text"), min_words)
    )
    spans_by_digest = materialize(
        all_spans.withColumnRenamed("spans", "all_spans").join(spans, "digest", "left")
    )
    span_columns = named_columns(
        {name: f"coalesce({name}, array())" for name in ("spans", "all_spans")}
    )
    return (
        join_dimension(
            documents.selectExpr("*", DIGEST_EXPR),
            spans_by_digest,
            "digest",
            how="left",
        )
        .select("doc_id", "text", *span_columns, *named_columns(bytes=_BYTES))
        .select(
            "doc_id",
            *named_columns(
                n_bytes="bigint(length(bytes))",
                kept_bytes=f"binary(array_join({_gaps_sql('spans')}, ''))",
            ),
            *named_columns(
                text=f"IF(size(all_spans) = 0, text, {_join_valid_utf8_sql(_gaps_sql('all_spans'))})"
            ),
            "spans",
            "all_spans",
        )
    )


def _gaps_sql(spans: str) -> str:
    """Build a SQL expression for the slices of ``bytes`` before, between and after the given spans."""
    start = f"coalesce(get({spans}, i - 1).end, 0)"
    end = f"coalesce(get({spans}, i).start, length(bytes))"
    return f"transform(sequence(0, size({spans})), i -> string(substring(bytes, {start} + 1, {end} - {start})))"


def _join_valid_utf8_sql(gaps: str) -> str:
    return rf"array_join(transform({gaps}, gap -> btrim(make_valid_utf8(gap), '\uFFFD')), '')"


def find_repeated_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``spans`` to remove from each distinct ``text`` that has any, keyed by its MD5 ``digest``."""
    sampling = _sparsest_sampling(min_bytes)
    with working_tables(texts.sparkSession) as store:
        pieces = store(_pieces(texts, min_bytes))
        windows = _find_repeated_windows(
            _find_duplicate_anchors(pieces, sampling, store), pieces, min_bytes, store
        )
        piece_spans = _merge_overlapping_spans(
            windows.selectExpr(
                "piece", "start", f"start + count - 1 + {min_bytes} AS end"
            ),
            "piece",
        )
        full_span_sql = "array(struct(0 AS start, size AS end))"
        text_spans = (
            pieces.drop("bytes")
            .join(piece_spans, "piece", "left")
            .selectExpr(
                "digest", "offset", f"inline(IF(copied, {full_span_sql}, spans))"
            )
            .selectExpr("digest", "offset + start AS start", "offset + end AS end")
        )
        return materialize(_merge_overlapping_spans(text_spans, "digest"))


def _pieces(texts: DataFrame, window: int) -> DataFrame:
    """Deduplicate texts and split them into numbered pieces so that each window starts in exactly one piece."""
    return (
        texts.filter(f"octet_length(text) >= {window}")
        .groupBy("text")
        .count()
        .selectExpr(DIGEST_EXPR, "count > 1 AS copied", "binary(text) AS whole")
        .selectExpr(
            "digest",
            "copied",
            f"""inline(transform(sequence(0, length(whole) - {window}, {PIECE_BYTES}),
                i -> struct(i AS offset, substring(whole, i + 1, {PIECE_BYTES + window - 1}) AS bytes)))""",
        )
        .selectExpr(
            "*", "length(bytes) AS size", "monotonically_increasing_id() AS piece"
        )
    )


def _find_duplicate_anchors(
    pieces: DataFrame, sampling: _AnchorSampling, store: Materializer
) -> DataFrame:
    """Return the anchors that still share a ``rank`` after all doublings, with the windows that selected them."""
    hop_columns = [f"hop_{step}" for step in range(_DOUBLINGS)]
    base_schema = (
        "prefix bigint, piece bigint, place int, stretch bigint, lead int, count int"
    )
    anchors = map_blocks(
        pieces.select("piece", "bytes"),
        "bytes",
        partial(_find_anchors, sampling=sampling),
        ", ".join([base_schema, *(f"{hop} int" for hop in hop_columns)]),
    )
    ranked = rank_duplicate_keys(anchors, ["prefix"], store)
    for hop in hop_columns:
        right_ranks = ranked.select(
            "piece", *named_columns(partner="place", right_rank="rank")
        )
        pairs = (
            ranked.selectExpr(
                f"* EXCEPT (rank, peers, {hop})",
                "rank AS left_rank",
                f"place + {hop} AS partner",
            )
            .join(right_ranks, ["piece", "partner"])
            .drop("partner")
        )
        ranked = rank_duplicate_keys(pairs, ["left_rank", "right_rank"], store)
    return ranked.filter("count > 0").selectExpr(
        "rank", "stretch", "piece", "place - lead AS start", "count"
    )


def _find_repeated_windows(
    anchors: DataFrame, pieces: DataFrame, window: int, store: Materializer
) -> DataFrame:
    """Return runs of ``count`` consecutive repeated windows beginning at ``start``.

    An anchor's *stretch* is the byte range covered by all its windows. If a stretch is duplicated, so are its
    windows. Only the windows of unique stretches need to be matched individually, against one representative
    of each stretch with the same rank.
    """
    run_columns = ("piece", "start", "count")
    stretches = store(
        anchors.groupBy("rank", "stretch").agg(
            *named_columns(
                {name: f"first({name})" for name in run_columns}, lone="count(*) = 1"
            )
        )
    )
    unique_stretches = stretches.filter("lone")
    representatives = (
        join_dimension(
            stretches,
            unique_stretches.select("rank").distinct(),
            "rank",
            how="left_semi",
        )
        .groupBy("piece")
        .agg(*named_columns(runs="collect_list(struct(rank, start, count, lone))"))
    )
    windows = map_blocks(
        pieces.select("piece", "bytes").join(representatives, "piece"),
        "bytes",
        partial(_hash_windows, window=window),
        "hash bigint, anchor_rank bigint, piece bigint, start int, lone boolean",
    )
    window_matches = rank_duplicate_keys(
        store(windows), ["anchor_rank", "hash"], store
    ).filter("lone")
    stretch_matches = anchors.join(unique_stretches, ["piece", "start"], "left_anti")
    return stretch_matches.select(*run_columns).unionByName(
        window_matches.selectExpr("piece", "start", "1 AS count")
    )


def _merge_overlapping_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge overlapping spans into a sorted array per key. No span may end before one that starts earlier."""
    starts = "filter(parts, (part, i) -> i = 0 OR part.start > parts[i - 1].end).start"
    ends = "filter(parts, (part, i) -> i = size(parts) - 1 OR part.end < parts[i + 1].start).end"
    return (
        spans.groupBy(key)
        .agg(*named_columns(parts="sort_array(collect_list(struct(start, end)))"))
        .select(
            key,
            *named_columns(
                spans=f"zip_with({starts}, {ends}, (a, b) -> struct(a AS start, b AS end))"
            ),
        )
    )


def _union_spans(spans: DataFrame, passages: DataFrame) -> DataFrame:
    """Merge ``passages`` into each text's spans.

    Pairing sorted starts with sorted ends removes nesting without changing which bytes are covered.
    """
    endpoints = (
        spans.selectExpr("digest", "inline(spans)")
        .unionByName(passages)
        .groupBy("digest")
        .agg(
            *named_columns(
                start="sort_array(collect_list(start))",
                end="sort_array(collect_list(end))",
            )
        )
    )
    return materialize(
        _merge_overlapping_spans(
            endpoints.selectExpr("digest", "inline(arrays_zip(start, end))"), "digest"
        )
    )


def _concat_pieces(block: pa.RecordBatch) -> tuple[bytes, np.ndarray]:
    """Concatenate a block's pieces and return the buffer with the piece offsets."""
    pieces = to_utf8_bytes(block["bytes"])
    return b"".join([*pieces, bytes(7)]), np.cumsum([0, *map(len, pieces)])


def _find_anchors(block: pa.RecordBatch, sampling: _AnchorSampling) -> dict:
    """Compute each anchor's hashes, its ``count`` windows starting ``lead`` bytes earlier, and its hops.

    A hop is the distance to the partner anchor, the last one within reach of the current prefix. The partner
    is the same in every copy of a duplicate, because all bytes that determine it lie in the repeated window.
    """
    data, offsets = _concat_pieces(block)
    multiplier = np.uint64((0x9E3779B97F4A7C15 << (64 - 8 * sampling.gram)) % (1 << 64))
    keys = (sliding_uint64_view(data) * multiplier) & ~_PLACE_BITS
    keys |= np.arange(len(keys), dtype=np.uint64)
    minimizers = sliding_minima(keys, sampling.choices)

    starts = find_run_starts(minimizers)
    positions, ends = (minimizers[starts] & _PLACE_BITS).astype(np.int64), np.append(
        starts[1:], len(minimizers)
    )
    piece_idx = np.searchsorted(offsets, positions, side="right") - 1
    starts, piece_ends = np.maximum(starts, offsets[piece_idx]), offsets[piece_idx + 1]
    is_valid = starts < np.minimum(ends, piece_ends - sampling.prefix + 1)
    positions, starts, ends, piece_idx, piece_ends = (
        values[is_valid] for values in (positions, starts, ends, piece_idx, piece_ends)
    )
    counts = np.maximum(np.minimum(ends, piece_ends - sampling.window + 1) - starts, 0)
    stretch_ends = np.where(counts > 0, starts + counts - 1 + sampling.window, starts)
    hops = {
        f"hop_{step}": positions[
            np.searchsorted(positions, positions + (sampling.prefix << step), "right")
            - 1
        ]
        - positions
        for step in range(_DOUBLINGS)
    }
    return hops | {
        "prefix": hash_slices(
            data, positions, np.minimum(positions + sampling.prefix, piece_ends)
        ).view(np.int64),
        "piece": block["piece"].take(piece_idx),
        "place": positions - offsets[piece_idx],
        "stretch": hash_slices(data, starts, stretch_ends).view(np.int64),
        "lead": positions - starts,
        "count": counts,
    }


def _hash_windows(block: pa.RecordBatch, window: int) -> dict:
    data, offsets = _concat_pieces(block)
    runs = block["runs"].flatten()
    piece_idx = np.repeat(np.arange(len(block)), block["runs"].value_lengths())
    counts = runs.field("count").to_numpy()
    starts = concat_ranges(runs.field("start").to_numpy(), counts)
    run_idx = np.repeat(np.arange(len(runs)), counts)
    positions = offsets[piece_idx[run_idx]] + starts
    return {
        "hash": hash_slices(data, positions, positions + window).view(np.int64),
        "anchor_rank": runs.field("rank").take(run_idx),
        "piece": block["piece"].take(piece_idx[run_idx]),
        "start": starts,
        "lone": runs.field("lone").take(run_idx),
    }
