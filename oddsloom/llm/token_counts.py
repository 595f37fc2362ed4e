"""Incremental token counts, updated in time proportional to the edit rather than the document.

A byte-level BPE tokenizer first splits a text into pre-tokens, and no token spans two of them. Whitespace
after a non-whitespace character always starts a pre-token regardless of context, and so does punctuation
after a letter or digit, so even texts without spaces have safe split points. Each text is split into segments
at these boundaries, and a segment tree stores the character and token counts of every subtree. An edit locates
the affected segments using the character sums, re-encodes only those, and updates their ancestors' sums. The
trees are ordinary columns, so they can be persisted between batches of edits.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.tasks import register_pickle_by_value
from oddsloom.llm.blocks import decode_texts, map_blocks
from oddsloom.llm.corpus import select_document_columns
from oddsloom.llm.sieve import bloom_predicate
from oddsloom.operators.joins import join_dimension
from oddsloom.sources.scratch import materialize

register_pickle_by_value(__name__)

# The GPT-2 pre-tokenizer pattern, with a fast path for trailing whitespace.
PRE_TOKENIZER_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+$|\s+(?!\S)|\s+"""
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
SEGMENT_CHARS = 256

# ASCII, general, CJK and full-width punctuation.
_PUNCTUATION = (
    r"!-/:-@\[-`{-~\u2010-\u2027\u3001-\u3003\u3008-\u3011\uFF01-\uFF0F\uFF1A-\uFF20"
)
_SEGMENT_BOUNDARY_PATTERN = re.compile(rf"\S(?=[ \t\n\r])|[^\W_](?=[{_PUNCTUATION}])")
# The regex engine overflows on a very long whitespace run unless it ends the text. The last character of a
# run starts a pre-token, so large segments are split just before it and encoded in parts.
_LARGE_SEGMENT_CHARS = 100_000
_LAST_SPACE_PATTERN = re.compile(r"(?=[^\S\x1c-\x1f][\S\x1c-\x1f])")
_TREE_SCHEMA = "doc_id bigint, text string, n_tokens bigint, char_sums array<int>, token_sums array<int>"


def load_tokenizer(ranks_path: str | None = None) -> tiktoken.Encoding:
    """Load a tokenizer from a ``.tiktoken`` rank file, by default the one in ``$TOKENIZER_DIR``.

    The file is read on the driver and serialized with the tasks, so executors do not need a copy.
    """
    path = Path(ranks_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
    entries = (line.split() for line in path.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        path.stem,
        pat_str=PRE_TOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def build_token_trees(
    documents: DataFrame,
    tokenizer: tiktoken.Encoding,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``text``, ``n_tokens`` and segment tree (``char_sums``, ``token_sums``).

    Every input row produces one output row, including duplicates and rows with a null id. A null text becomes
    an empty string with 0 tokens. Texts are never truncated, special tokens are encoded as ordinary text, and
    other columns are ignored. No shuffle is required.
    """
    build_block = partial(
        _build_block, tokenizer=tokenizer, segment_chars=segment_chars
    )
    return map_blocks(
        select_document_columns(documents).select("doc_id", "text"),
        "text",
        build_block,
        _TREE_SCHEMA,
    )


def apply_edits(
    trees: DataFrame,
    edits: DataFrame,
    tokenizer: tiktoken.Encoding,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Apply ``edits`` to ``trees``, which must have been built with the same tokenizer, and update the counts.

    An edit (``doc_id``, ``edit_no``, ``start``, ``length``, ``replacement``) replaces ``length`` code points
    from ``start``, a zero-based offset into the text after all preceding edits. Edits are applied in the sort
    order of these columns and are not deduplicated. Ranges are clamped to the text, a null length is treated as
    0, and a null replacement as an empty string. An edit with a null start or no matching document is ignored;
    otherwise it applies to every row with its ``doc_id``.

    Returns the updated trees with ``n_tokens_before``, ``n_edits`` and ``n_chars_encoded``, the number of
    characters re-encoded. Only edited documents and Bloom filter false positives are shuffled. The rest are
    passed through in a second scan of ``trees``, which should therefore be a stored table.
    """
    scripts = materialize(_collect_edit_scripts(edits))
    maybe_edited = bloom_predicate(scripts, "doc_id")
    trees = trees.withColumn("doc_id", trees["doc_id"].cast("bigint"))
    default_stats = named_columns(
        n_tokens_before="n_tokens", n_edits="0L", n_chars_encoded="0L"
    )
    unedited_df = trees.filter(~maybe_edited).select(
        "doc_id", "text", "n_tokens", "char_sums", "token_sums", *default_stats
    )
    return _apply_edit_scripts(
        trees.filter(maybe_edited), scripts, tokenizer, segment_chars
    ).unionByName(unedited_df)


def count_tokens_with_edits(
    documents: DataFrame, edits: DataFrame, tokenizer: tiktoken.Encoding
) -> DataFrame:
    """Return each document's token counts before and after ``edits``, and the number of characters re-encoded.

    Edge cases are handled as in :func:`build_token_trees` and :func:`apply_edits`. This runs in a single pass
    but joins every document. If few documents are edited, persist the trees and use those two functions instead.
    """
    return _apply_edit_scripts(
        build_token_trees(documents, tokenizer),
        _collect_edit_scripts(edits),
        tokenizer,
        SEGMENT_CHARS,
    ).select(
        "doc_id",
        *named_columns(
            n_tokens="n_tokens_before", n_edits="n_edits", n_tokens_edited="n_tokens"
        ),
        *named_columns(
            n_chars_edited="bigint(length(text))", n_chars_reencoded="n_chars_encoded"
        ),
    )


def _collect_edit_scripts(edits: DataFrame) -> DataFrame:
    """Group edits by ``doc_id`` into an array sorted in application order."""
    edit_struct = """struct(bigint(edit_no) AS edit_no, bigint(start) AS start, coalesce(bigint(length), 0) AS length,
        coalesce(string(replacement), '') AS replacement)"""
    return (
        edits.filter("start IS NOT NULL")
        .groupBy(*named_columns(doc_id="bigint(doc_id)"))
        .agg(*named_columns(script=f"sort_array(collect_list({edit_struct}))"))
    )


def _apply_edit_scripts(
    trees: DataFrame,
    scripts: DataFrame,
    tokenizer: tiktoken.Encoding,
    segment_chars: int,
) -> DataFrame:
    joined_df = join_dimension(
        trees.select("doc_id", "text", "char_sums", "token_sums"),
        scripts,
        "doc_id",
        how="left",
    )
    edit_block = partial(_edit_block, tokenizer=tokenizer, segment_chars=segment_chars)
    output_schema = f"{_TREE_SCHEMA}, n_tokens_before bigint, n_edits bigint, n_chars_encoded bigint"
    return map_blocks(joined_df, "text", edit_block, output_schema)


class TokenTree:
    """Array-backed segment tree for one text. Node 1 is the root, node i has children 2i and 2i + 1, and leaves come last."""

    def __init__(
        self,
        text: str,
        tokenizer: tiktoken.Encoding,
        segment_chars: int,
        sums: tuple[list[int], list[int]] | None = None,
    ) -> None:
        self.text, self.chars_encoded = text, 0
        self._tokenizer = tokenizer
        self._segment_chars = max(segment_chars, 1)
        self.chars, self.tokens = sums or map(_build_sum_tree, self._encode(text))

    def replace(self, start: int, length: int, replacement: str) -> None:
        """Apply one edit. The adjacent characters are re-encoded too, as the edit may remove a segment boundary."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        first_leaf, region_start = self._leaf_at(max(start - 1, 0))
        last_leaf, last_leaf_start = self._leaf_at(min(end, len(self.text) - 1))
        region_end = (
            last_leaf_start + self.chars[last_leaf] + len(replacement) - (end - start)
        )
        self.text = self.text[:start] + replacement + self.text[end:]
        char_counts, token_counts = self._encode(self.text[region_start:region_end])
        self.chars = _replace_leaves(self.chars, first_leaf, last_leaf, char_counts)
        self.tokens = _replace_leaves(self.tokens, first_leaf, last_leaf, token_counts)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing the character at ``position``, and the leaf's start offset."""
        node, offset = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if position >= offset + self.chars[node] and self.chars[node + 1]:
                node, offset = node + 1, offset + self.chars[node]
        return node, offset

    def _encode(self, text: str) -> tuple[list[int], list[int]]:
        """Return the character and token counts per segment. A short remainder is merged into the previous segment."""
        char_counts, token_counts, start = [], [], 0
        split_limit = len(text) - self._segment_chars // 2
        while start < len(text):
            boundary = _SEGMENT_BOUNDARY_PATTERN.search(
                text, start + self._segment_chars - 1, max(split_limit, 0)
            )
            end = boundary.end() if boundary else len(text)
            segment = text[start:end]
            parts = (
                _LAST_SPACE_PATTERN.split(segment)
                if len(segment) > _LARGE_SEGMENT_CHARS
                else [segment]
            )
            char_counts.append(len(segment))
            token_counts.append(
                sum(len(self._tokenizer.encode_ordinary(part)) for part in parts)
            )
            start = end
        self.chars_encoded += len(text)
        return char_counts, token_counts


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    """Build a sum tree, padding the number of leaves to a power of two."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    return _replace_leaves([0] * 2 * width, width, 2 * width - 1, leaves)


def _replace_leaves(
    sums: list[int], first: int, last: int, leaves: Sequence[int]
) -> list[int]:
    """Replace a range of leaves and update their ancestors' sums. Rebuild the tree if the new leaves do not fit."""
    free_slots = last + 1 - first - len(leaves)
    if free_slots < 0:
        before = sums[len(sums) // 2 : first]
        after = sums[last + 1 :]
        return _build_sum_tree([leaf for leaf in (*before, *leaves, *after) if leaf])
    sums[first : last + 1] = [*leaves, *[0] * free_slots]
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _tree_columns(block: pa.RecordBatch, trees: Sequence[TokenTree]) -> dict:
    return {
        "doc_id": block["doc_id"],
        "text": [tree.text for tree in trees],
        "n_tokens": [tree.tokens[1] for tree in trees],
        "char_sums": [tree.chars for tree in trees],
        "token_sums": [tree.tokens for tree in trees],
    }


def _build_block(
    block: pa.RecordBatch, tokenizer: tiktoken.Encoding, segment_chars: int
) -> dict:
    return _tree_columns(
        block,
        [
            TokenTree(text, tokenizer, segment_chars)
            for text in decode_texts(block["text"])
        ],
    )


def _edit_block(
    block: pa.RecordBatch, tokenizer: tiktoken.Encoding, segment_chars: int
) -> dict:
    rows = zip(
        decode_texts(block["text"]),
        block["char_sums"].to_pylist(),
        block["token_sums"].to_pylist(),
        strict=True,
    )
    trees = [
        TokenTree(text, tokenizer, segment_chars, (char_sums, token_sums))
        for text, char_sums, token_sums in rows
    ]
    n_tokens_before = [tree.tokens[1] for tree in trees]
    scripts = [script or [] for script in block["script"].to_pylist()]
    for tree, script in zip(trees, scripts, strict=True):
        for edit in script:
            tree.replace(edit["start"], edit["length"], edit["replacement"])
    return _tree_columns(block, trees) | {
        "n_tokens_before": n_tokens_before,
        "n_edits": [len(script) for script in scripts],
        "n_chars_encoded": [tree.chars_encoded for tree in trees],
    }
