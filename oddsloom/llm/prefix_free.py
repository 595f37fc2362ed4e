"""Count the frequent phrases of a corpus using prefix-free parsing.

See Boucher et al., "Prefix-free parsing for building big BWTs" (2019).

A *trigger* is a window of words whose hash is a multiple of the modulus. Each text is split into *chunks* that
run from the start of one trigger to the end of the next, so adjacent chunks overlap by one window. Boundaries are
content-defined, so a passage yields the same chunks wherever it occurs. The *dictionary* stores each distinct
chunk once with its frequency, so duplicates and boilerplate add no cost to later stages.

The window is one word shorter than the longest phrase. A phrase is assigned to the chunk in which it starts before
the closing trigger, and is therefore fully contained in that chunk. Each occurrence is counted exactly once.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.tasks import register_pickle_by_value
from oddsloom.llm.blocks import (
    TokenizedTexts,
    hash_ngrams,
    map_blocks,
    concat_ranges,
    find_run_starts,
    sliding_minima,
    split_words,
    to_utf8_bytes,
)
from oddsloom.llm.sieve import might_contain, sieve_of
from oddsloom.sources.scratch import Materializer

register_pickle_by_value(__name__)

# Segment delimiters, which a phrase cannot span, and whitespace, which only separates words.
PIECE_ENDS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
_WORDS = bytes(
    ord(" ") if byte in PIECE_ENDS + BLANKS else byte for byte in range(256)
).lower()
_IS_PIECE_END = bytes(byte in PIECE_ENDS for byte in range(256))
# Target number of hashes per aggregation bin.
BIN_KEYS = 1 << 21


def build_chunk_dictionary(texts: DataFrame, overlap: int, modulus: int) -> DataFrame:
    """Split ``text`` into chunks of about ``modulus`` words plus overlap, and deduplicate them per ``lang``.

    In a ``chunk``, each lowercased word is followed by a period if it ends a segment and by a space otherwise.
    The first ``owned`` words belong to the chunk, and the rest overlap the next. ``frequency`` counts occurrences.
    """
    parse_fn = partial(_parse_chunks, overlap=overlap, modulus=modulus)
    chunks = map_blocks(
        texts.select("lang", "text"),
        "text",
        parse_fn,
        "lang string, chunk binary, owned bigint",
    )
    return chunks.groupBy("lang", "chunk", "owned").agg(
        *named_columns(frequency="count(*)")
    )


def find_frequent_phrases(
    dictionary: DataFrame, max_words: int, min_count: int, store: Materializer
) -> DataFrame:
    """Return each ``phrase`` of up to ``max_words`` words with a ``count`` of at least ``min_count`` in its ``lang``.

    Most phrases are rare, and shuffling their text would be expensive. Hashes are therefore counted first, one
    length at a time, with Apriori pruning: an n-gram is a candidate only if both of its (n-1)-grams are frequent.
    This yields one Bloom filter per length, and phrases that pass it are counted by their text. Filter size is
    bounded. A saturated filter or a hash collision lets more candidates through but does not change any count.
    """
    num_bins = (dictionary.selectExpr("sum(owned)").first()[0] or 0) // BIN_KEYS + 1
    sieves = []
    for length in range(1, max_words + 1):
        count_fn = partial(
            _count_candidate_hashes,
            length=length,
            shorter=sieves[-1:],
            num_bins=num_bins,
        )
        frequent_hashes = (
            map_blocks(
                dictionary, "chunk", count_fn, "bin bigint, keys binary, counts binary"
            )
            .groupBy("bin")
            .applyInArrow(
                lambda rows: _filter_frequent_hashes(rows, min_count), "key bigint"
            )
        )
        sieves.append(sieve_of(store(frequent_hashes), "key"))
    schema = "lang string, phrase binary, count bigint"
    phrase_counts = (
        map_blocks(dictionary, "chunk", partial(_count_phrases, sieves=sieves), schema)
        .groupBy("lang", *named_columns(phrase="string(phrase)"))
        .agg(*named_columns(count="sum(count)"))
    )
    return store(
        phrase_counts.filter(f"count >= {min_count}").select(
            "*", *named_columns(num_words="regexp_count(phrase, ' ') + 1")
        )
    )


class _SegmentedWords(NamedTuple):
    """Tokenized texts with a mask marking the last word of each segment."""

    words: TokenizedTexts
    is_last: np.ndarray


def _split_segments(texts: list[bytes]) -> _SegmentedWords:
    words = split_words(texts, _WORDS)
    delimiter_offsets = np.flatnonzero(
        np.frombuffer(b".".join([b"", *texts, b""]).translate(_IS_PIECE_END), bool)
    )
    is_last = np.zeros(len(words.starts) + 1, bool)
    is_last[np.searchsorted(words.starts, delimiter_offsets)] = True
    return _SegmentedWords(words, is_last[1:])


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return ``data[start:end]`` for each start and end as an Arrow binary array."""
    offsets = np.append(0, np.cumsum(ends - starts))
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data[concat_ranges(starts, ends - starts)]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def _parse_chunks(block: pa.RecordBatch, overlap: int, modulus: int) -> dict:
    words, is_last = _split_segments(to_utf8_bytes(block["text"]))
    window_starts = words.window_starts(overlap)
    triggers = window_starts[
        hash_ngrams(words.hashes(), overlap)[window_starts] % np.uint64(modulus) == 0
    ]
    chunk_starts = np.union1d(words.bounds[:-1][words.counts() > 0], triggers)
    row_indices = words.owners(chunk_starts)
    owned_counts = np.diff(chunk_starts, append=len(is_last))
    chunk_ends = np.minimum(
        chunk_starts + owned_counts + overlap, words.bounds[row_indices + 1]
    )

    data = np.frombuffer(words.data, np.uint8).copy()
    keep_mask = data != ord(" ")
    keep_mask[words.ends] = True
    data[words.ends[is_last]] = ord(".")
    normalized = data[keep_mask].tobytes()
    offsets = np.append(0, np.cumsum(words.ends - words.starts + 1))
    chunks = [
        normalized[start:end]
        for start, end in zip(
            offsets[chunk_starts].tolist(), offsets[chunk_ends].tolist(), strict=True
        )
    ]
    return {
        "lang": block["lang"].take(row_indices),
        "chunk": chunks,
        "owned": owned_counts,
    }


class _ChunkBlock:
    """A tokenized block of the chunk dictionary, with words indexed consecutively across chunks."""

    def __init__(self, block: pa.RecordBatch) -> None:
        chunks = to_utf8_bytes(block["chunk"])
        langs = block["lang"].dictionary_encode()
        self.words = split_words(chunks, _WORDS)
        self.langs = langs.dictionary
        self.lang_of = np.repeat(
            langs.indices.to_numpy().astype(np.int64), self.words.counts()
        )
        self.weight_of = np.repeat(block["frequency"].to_numpy(), self.words.counts())
        salts = np.array(
            [xxh3_64_intdigest(lang) for lang in to_utf8_bytes(self.langs)], np.uint64
        )
        self._hashes = self.words.hashes() ^ salts[self.lang_of]
        self._owned = concat_ranges(self.words.bounds[:-1], block["owned"].to_numpy())
        self._goes_on = np.frombuffer(b" ".join([b"", *chunks]), np.uint8)[
            self.words.ends
        ] == ord(" ")

    def phrase_starts(self, length: int) -> np.ndarray:
        """Return the start index of each phrase of ``length`` words assigned to these chunks."""
        if length == 1:
            return self._owned
        return self._owned[
            sliding_minima(np.pad(self._goes_on, (0, length)), length - 1)[self._owned]
        ]

    def keys(self, length: int) -> np.ndarray:
        """Return the hash of each n-gram of ``length`` words, salted with its language."""
        return hash_ngrams(self._hashes, length).view(np.int64)


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of the weights for each."""
    encoded = pa.array(keys).dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), weights)
    return encoded.dictionary.to_numpy(), totals


def _count_candidate_hashes(
    block: pa.RecordBatch, length: int, shorter: list[np.ndarray], num_bins: int
) -> dict:
    """Return the hashes and weighted counts of candidate phrases, packed into one row per bin."""
    chunks = _ChunkBlock(block)
    phrase_starts = chunks.phrase_starts(length)
    for bloom_filter in shorter:
        maybe_frequent = might_contain(bloom_filter, chunks.keys(length - 1))
        phrase_starts = phrase_starts[
            maybe_frequent[phrase_starts] & maybe_frequent[phrase_starts + 1]
        ]
    keys, counts = _summed(
        chunks.keys(length)[phrase_starts], chunks.weight_of[phrase_starts]
    )
    order = np.argsort(bins := keys % num_bins)
    bin_starts = find_run_starts(bins[order])
    indices_by_bin = np.split(order, bin_starts)[1:]
    return {
        "bin": bins[order[bin_starts]],
        "keys": [keys[indices].tobytes() for indices in indices_by_bin],
        "counts": [counts[indices].tobytes() for indices in indices_by_bin],
    }


def _filter_frequent_hashes(rows: pa.Table, min_count: int) -> pa.Table:
    keys, counts = _summed(
        *(
            np.frombuffer(b"".join(to_utf8_bytes(rows[name])), np.int64)
            for name in ("keys", "counts")
        )
    )
    return pa.table({"key": keys[counts >= min_count]})


def _count_phrases(block: pa.RecordBatch, sieves: list[np.ndarray]) -> dict:
    """Return weighted counts, by language and text, of phrases that pass the Bloom filter for their length."""
    chunks = _ChunkBlock(block)
    first_words = []
    last_words = []
    for length, bloom_filter in enumerate(sieves, 1):
        starts = chunks.phrase_starts(length)
        first_words.append(
            starts[might_contain(bloom_filter, chunks.keys(length)[starts])]
        )
        last_words.append(first_words[-1] + length - 1)
    words = chunks.words
    first_words = np.concatenate(first_words)
    last_words = np.concatenate(last_words)
    phrases = _slice_bytes(
        np.frombuffer(words.data, np.uint8),
        words.starts[first_words],
        words.ends[last_words],
    ).dictionary_encode()
    packed_keys, counts = _summed(
        chunks.lang_of[first_words] << 32 | phrases.indices.to_numpy(),
        chunks.weight_of[first_words],
    )
    langs = chunks.langs.take(packed_keys >> 32)
    phrase_texts = phrases.dictionary.take(packed_keys & 0xFFFFFFFF)
    return {"lang": langs, "phrase": phrase_texts, "count": counts}
