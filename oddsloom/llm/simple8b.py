"""Vectorised Simple-8b encoding and decoding of unsigned 32-bit ids.

See Anh and Moffat, "Index compression using 64-bit words" (2010).

The top four bits of a word are its *selector*, which splits the other 60 into equal-width slots, lowest bits first.
An all-ones slot is an *escape*: its id is the next entry in a separate list of 32-bit values. This keeps one rare
token from widening the slots of its neighbours. The two zero-width selectors escape all their ids, which bounds
the encoded size of incompressible input.

Each block of ``IDS_PER_BLOCK`` ids starts a new word, and its offsets into both lists are stored. This allows all
blocks to be packed in parallel and any block to be unpacked independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from oddsloom.functions.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

IDS_PER_BLOCK = 512
# Slots per word and bits per slot, indexed by selector.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)
_SLOT_MASKS = (np.uint64(1) << WIDTHS) - np.uint64(1)
_SELECTOR_SHIFT = np.uint64(60)
# Per-id cost of half a word for each selector, scaled to leave four of 16 bits free for the selector.
_SELECTOR_COSTS = 1680 // SLOTS


class PackedIds(NamedTuple):
    """``count`` encoded ids. Row ``b`` of ``offsets`` holds the start of block ``b`` in ``words`` and ``escapes``."""

    count: int
    offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def pack(ids: np.ndarray) -> PackedIds:
    """Encode an array of unsigned 32-bit ids."""
    best_selectors = _choose_selectors(ids)
    word_starts = _find_word_starts(SLOTS[best_selectors])
    selectors = best_selectors[word_starts]
    ids_per_word = np.diff(word_starts, append=len(ids))
    shifts, masks = _slot_shifts_and_masks(selectors, ids_per_word)
    values = np.minimum(ids, masks)
    escape_positions = np.flatnonzero(values == masks)
    words = (
        np.bitwise_or.reduceat(values << shifts, word_starts)
        | selectors.astype(np.uint64) << _SELECTOR_SHIFT
    )
    block_bounds = np.arange(0, len(ids) + IDS_PER_BLOCK, IDS_PER_BLOCK)
    offsets = np.column_stack(
        [
            np.searchsorted(word_starts, block_bounds),
            np.searchsorted(escape_positions, block_bounds),
        ]
    )
    return PackedIds(len(ids), offsets.astype(np.uint32), words, ids[escape_positions])


def unpack(packed: PackedIds, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids in ``[start, stop)``, reading only the blocks that contain them."""
    stop = packed.count if stop is None else min(stop, packed.count)
    if start >= stop:
        return np.zeros(0, np.uint32)
    first_block = start // IDS_PER_BLOCK
    end_block = -(-stop // IDS_PER_BLOCK)
    word_offsets, escape_offsets = (
        packed.offsets[first_block : end_block + 1].astype(np.int64).T
    )
    words = packed.words[word_offsets[0] : word_offsets[-1]]
    block_bounds = word_offsets - word_offsets[0]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.intp)
    # The last word of a block may have unused slots.
    ids_per_word = SLOTS[selectors]
    block_sizes = np.minimum(
        packed.count - np.arange(first_block, end_block) * IDS_PER_BLOCK, IDS_PER_BLOCK
    )
    ids_per_word[block_bounds[1:] - 1] -= (
        np.add.reduceat(ids_per_word, block_bounds[:-1]) - block_sizes
    )

    shifts, masks = _slot_shifts_and_masks(selectors, ids_per_word)
    values = np.repeat(words, ids_per_word) >> shifts & masks
    ids = values.astype(np.uint32)
    ids[values == masks] = packed.escapes[escape_offsets[0] : escape_offsets[-1]]
    return ids[start - first_block * IDS_PER_BLOCK : stop - first_block * IDS_PER_BLOCK]


def _slot_shifts_and_masks(
    selectors: np.ndarray, ids_per_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit offset and mask of each id's slot."""
    widths = np.repeat(WIDTHS[selectors], ids_per_word)
    slot_indices = np.arange(len(widths)) - np.repeat(
        np.cumsum(ids_per_word) - ids_per_word, ids_per_word
    )
    return slot_indices.view(np.uint64) * widths, (np.uint64(1) << widths) - np.uint64(
        1
    )


def _choose_selectors(ids: np.ndarray) -> np.ndarray:
    """For each position, return the selector that uses the fewest bits per id for a word starting there."""
    best = np.full(len(ids), np.iinfo(np.uint16).max, np.uint16)
    for selector, (slots, mask, cost) in enumerate(
        zip(*(v.tolist() for v in (SLOTS, _SLOT_MASKS, _SELECTOR_COSTS)))
    ):
        # Count slots past the end as escapes to avoid underestimating the cost of words with many slots.
        escapes = np.ones(len(ids) + slots - 1, np.uint8)
        escapes[: len(ids)] = ids >= mask
        half_words = _window_sums(escapes, slots).astype(np.uint16) + 2
        np.minimum(best, half_words * (cost << 4) + selector, out=best)
    return (best & 15).astype(np.intp)


def _window_sums(values: np.ndarray, width: int) -> np.ndarray:
    """Compute sliding-window sums of ``width`` values in a logarithmic number of passes."""
    if width == 1:
        return values
    if width % 2:
        return _window_sums(values[:-1], width - 1) + values[width - 1 :]
    half_sums = _window_sums(values, width // 2)
    return half_sums[: -(width // 2)] + half_sums[width // 2 :]


def _find_word_starts(slot_counts: np.ndarray) -> np.ndarray:
    """Return the start position of each word, scanning all blocks in parallel."""
    is_word_start = np.zeros(len(slot_counts), bool)
    positions = np.arange(0, len(slot_counts), IDS_PER_BLOCK)
    block_ends = np.minimum(positions + IDS_PER_BLOCK, len(slot_counts))
    while len(positions):
        is_word_start[positions] = True
        positions = positions + slot_counts[positions]
        is_active = positions < block_ends
        positions = positions[is_active]
        block_ends = block_ends[is_active]
    return np.flatnonzero(is_word_start)
