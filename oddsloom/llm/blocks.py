"""Vectorised work on texts inside a task, about a megabyte of them at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from oddsloom.functions.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_BYTES = 1 << 20
_SPACE = ord(" ")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(_SPACE if byte in separators else byte for byte in range(256))


# Translation tables that define words: separators become spaces, and A-Z may become a-z.
CASED_WORD_TABLE = _build_translation_table(b" \t\n\v\f\r")
LOWERCASE_WORD_TABLE = CASED_WORD_TABLE.lower()
ALPHANUMERIC_WORD_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
).lower()


def map_blocks(
    rows: DataFrame,
    column: str,
    function: Callable[[pa.RecordBatch], Mapping],
    columns: str,
) -> DataFrame:
    """Apply ``function`` to blocks of rows that hold about ``BLOCK_BYTES`` in ``column``.

    It returns the values of each of ``columns`` by name. A longer value is never cut, so a task's
    working memory follows the longest text and not the size of its partition.
    """
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
            starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES)
            for start, length in zip(
                starts, np.diff(starts, append=len(batch)), strict=True
            ):
                yield pa.RecordBatch.from_pydict(
                    function(batch.slice(start, length)), arrow_schema
                )

    return rows.mapInArrow(apply, schema)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The bytes of each text; none for a null."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def decode_texts(texts: pa.Array) -> list[str]:
    """Each text as a string. A null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def group_into_lists(
    owners: np.ndarray, num_rows: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """For each of ``num_rows`` rows, the list of those ``values`` that it owns, in their order."""
    order = np.argsort(owners, kind="stable")
    offsets = np.searchsorted(owners[order], np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.take(order))


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The places at which a run of rows that are equal in all ``keys`` begins."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, in a logarithmic number of passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit values, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """The eight bytes from each position of ``data`` as one number, without copying."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``."""
    bounds = zip(starts.tolist(), ends.tolist(), strict=True)
    return np.array(
        [xxh3_64_intdigest(data[start:end]) for start, end in bounds], np.uint64
    )


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words."""
    count = max(len(word_hashes) - length + 1, 0)
    grams = word_hashes[:count]
    for offset in range(1, length):
        grams = grams * _ODD_MULTIPLIER + word_hashes[offset : offset + count]
    return mix64(grams)


class TokenizedTexts(NamedTuple):
    """The words of several texts, numbered through. Text ``i`` has those from ``bounds[i]`` on."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def owners(self, places: np.ndarray) -> np.ndarray:
        """The text to which each of these words belongs."""
        return np.searchsorted(self.bounds, places, side="right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """The words at which ``length`` consecutive words of one text begin."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts() - length + 1, 0)
        )

    def phrase(self, first: int, last: int) -> bytes:
        """The words from ``first`` to ``last``, with single spaces between them."""
        return b" ".join(self.data[self.starts[first] : self.ends[last]].split())

    def spellings(self) -> pa.Array:
        """The bytes of each word."""
        offsets = np.append(0, np.cumsum(self.ends - self.starts))
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.data.translate(None, b" ")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Words of up to 16 bytes are read as two numbers."""
        view = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        mask = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        head = view[self.starts] & mask
        tail = view[np.maximum(self.ends - 8, self.starts)] & mask
        hashes = mix64(mix64(head + lengths.view(np.uint64) * _ODD_MULTIPLIER) + tail)
        long = np.flatnonzero(lengths > 16)
        hashes[long] = hash_slices(self.data, self.starts[long], self.ends[long])
        return hashes


def split_words(texts: Sequence[bytes], alphabet: bytes) -> TokenizedTexts:
    """Find the words of UTF-8 ``texts``, as one of the translation tables above defines them."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(alphabet)
    inside = np.frombuffer(data, np.uint8) != _SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets))
