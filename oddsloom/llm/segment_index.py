"""Pigeonhole filter for Jaccard similarity joins over the sets within a single task.

See Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins" (2015).
Similar sets differ in at most H tokens, where H is bounded by their sizes. Tokens are hashed into segments, and
all sets in a size band use the same number of segments. A probe set allocates H + 1 units across its segments:
one unit on a segment retrieves the sets with an identical subset there, and a second also retrieves those whose
subset has one token more or fewer. Any set that is not retrieved differs in more than H tokens.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from oddsloom.functions.tasks import register_pickle_by_value
from oddsloom.llm.blocks import concat_ranges, mix64

register_pickle_by_value(__name__)

# Maximum set size of each band. A pair of sets belongs to the band of the larger set.
_BAND_UPPER_BOUNDS = (256 * 1.5 ** np.arange(48)).astype(np.int64)


class SimilarityThreshold(NamedTuple):
    """Minimum Jaccard similarity for two sets to match, as an exact fraction."""

    numerator: int
    denominator: int

    def max_distance(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size of two matching sets with this combined size."""
        return (
            total_size
            * (self.denominator - self.numerator)
            // (self.denominator + self.numerator)
        )

    def is_met(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether sets with this intersection size and combined size meet the threshold."""
        return overlap * self.denominator >= (total_size - overlap) * self.numerator


class SegmentedSets:
    """Sets of token hashes, partitioned into segments once for each band in which they can have a match.

    Each (set, band) pair is an *entry*, and each of its segments is a *slot*. A subset's signature is the
    sum of its tokens and a per-segment constant, so deleting a token takes a single subtraction.
    """

    def __init__(
        self, tokens: np.ndarray, sizes: np.ndarray, threshold: SimilarityThreshold
    ) -> None:
        max_match_size = np.minimum(
            sizes * threshold.denominator // threshold.numerator, _BAND_UPPER_BOUNDS[-1]
        )
        base_band = np.searchsorted(_BAND_UPPER_BOUNDS, sizes)
        num_bands = np.where(
            sizes > 0,
            np.searchsorted(_BAND_UPPER_BOUNDS, max_match_size) - base_band + 1,
            0,
        )
        self.entry_set = np.repeat(np.arange(len(sizes)), num_bands)
        bands = concat_ranges(base_band, num_bands)
        self.at_home = bands == base_band[self.entry_set]
        entry_sizes = sizes[self.entry_set]
        upper_bounds = _BAND_UPPER_BOUNDS[bands]
        self.units = (
            threshold.max_distance(
                entry_sizes + np.minimum(max_match_size[self.entry_set], upper_bounds)
            )
            + 1
        )
        self.band_signature = mix64(~bands.astype(np.uint64))

        # Use slightly more segments than units so that the most expensive segments can be skipped.
        num_segments = threshold.max_distance(2 * upper_bounds) * 11 // 10 + 16
        self.slot_bounds = np.append(0, np.cumsum(num_segments))
        self.slot_entry = np.repeat(np.arange(len(bands)), num_segments)
        token_entry = np.repeat(np.arange(len(bands)), entry_sizes)
        self.tokens = tokens[
            concat_ranges((np.cumsum(sizes) - sizes)[self.entry_set], entry_sizes)
        ]
        self.token_bounds = np.append(0, np.cumsum(entry_sizes))
        segment = ((self.tokens >> 33).view(np.int64) * num_segments[token_entry]) >> 31
        self.token_slot = self.slot_bounds[token_entry] + segment
        self.signatures = mix64(
            concat_ranges(bands << 40, num_segments).astype(np.uint64) + 1
        )
        np.add.at(self.signatures, self.token_slot, self.tokens)


class _InvertedLists:
    """Inverted index from each signature to the ids of the sets that have it."""

    def __init__(self, signatures: np.ndarray, set_ids: np.ndarray) -> None:
        order = np.argsort(signatures)
        self._signatures = signatures[order]
        self._sets = set_ids[order]

    def lengths(self, signatures: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._signatures, signatures, "right") - np.searchsorted(
            self._signatures, signatures
        )

    def members(self, signatures: np.ndarray) -> np.ndarray:
        return self._sets[
            concat_ranges(
                np.searchsorted(self._signatures, signatures), self.lengths(signatures)
            )
        ]


class SegmentIndex:
    """Inverted indexes over segment subsets and their one-deletion neighbourhoods."""

    def __init__(self, segments: SegmentedSets) -> None:
        self._segments = segments
        slot_set = segments.entry_set[segments.slot_entry]
        self._deletions = segments.signatures[segments.token_slot] - segments.tokens
        self._by_subset = _InvertedLists(segments.signatures, slot_set)
        self._by_deletion = _InvertedLists(
            self._deletions, slot_set[segments.token_slot]
        )

    def candidates(self, entry: int) -> np.ndarray:
        """Return all candidate matches in the entry's band by probing the shortest posting lists."""
        segments = self._segments
        first_slot, end_slot = segments.slot_bounds[entry : entry + 2]
        token_slice = slice(*segments.token_bounds[entry : entry + 2])
        subsets = segments.signatures[first_slot:end_slot]
        deletions = self._deletions[token_slice]
        token_segment = segments.token_slot[token_slice] - first_slot
        num_segments = len(subsets)

        exact_cost = self._by_subset.lengths(subsets) - 1
        deletion_cost = self._by_deletion.lengths(subsets) + np.bincount(
            token_segment, self._by_subset.lengths(deletions), num_segments
        )
        costs = np.append(exact_cost, np.maximum(exact_cost, deletion_cost))
        units = np.bincount(
            np.argsort(costs, kind="stable")[: segments.units[entry]] % num_segments,
            minlength=num_segments,
        )
        postings = (
            self._by_subset.members(subsets[units >= 1]),
            self._by_deletion.members(subsets[units == 2]),
            self._by_subset.members(deletions[units[token_segment] == 2]),
        )
        return np.flatnonzero(np.bincount(np.concatenate(postings)))


def merge_linked_groups(
    tokens: np.ndarray,
    sizes: np.ndarray,
    group_ids: np.ndarray,
    threshold: SimilarityThreshold,
) -> np.ndarray:
    """Merge the groups of all matching sets, labelling each merged group with its lowest id.

    ``tokens`` concatenates the distinct token ids of each set. Candidates are verified by counting shared
    tokens. Pairs are skipped if they are already in the same group or have too many tokens found in no other set.
    """
    segments = SegmentedSets(mix64(~tokens.astype(np.uint64)), sizes, threshold)
    index = SegmentIndex(segments)
    group_ids = group_ids.copy()
    starts = np.cumsum(sizes) - sizes
    token_counts = np.bincount(tokens)
    max_overlap = np.bincount(
        np.repeat(np.arange(len(sizes)), sizes)[token_counts[tokens] > 1],
        minlength=len(sizes),
    )
    last_probe_by_token = np.full(len(token_counts), -1)
    for entry in np.flatnonzero(segments.at_home):
        probe = segments.entry_set[entry]
        candidates = index.candidates(entry)
        can_match = threshold.is_met(
            np.minimum(max_overlap[candidates], max_overlap[probe]),
            sizes[candidates] + sizes[probe],
        )
        candidates = candidates[
            can_match
            & (group_ids[candidates] != group_ids[probe])
            & (sizes[candidates] <= sizes[probe])
        ]
        if len(candidates):
            last_probe_by_token[
                tokens[starts[probe] : starts[probe] + sizes[probe]]
            ] = probe
            is_shared = (
                last_probe_by_token[
                    tokens[concat_ranges(starts[candidates], sizes[candidates])]
                ]
                == probe
            )
            overlaps = np.add.reduceat(
                is_shared,
                np.cumsum(sizes[candidates]) - sizes[candidates],
                dtype=np.int64,
            )
            ids_to_merge = np.append(
                group_ids[
                    candidates[
                        threshold.is_met(overlaps, sizes[candidates] + sizes[probe])
                    ]
                ],
                group_ids[probe],
            )
            group_ids[np.isin(group_ids, ids_to_merge)] = ids_to_merge.min()
    return group_ids
