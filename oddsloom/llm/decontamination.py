"""Find benchmark passages in training documents by winnowing.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (2003).
The fingerprint of a window of words is the minimum hash of its k-grams. Adjacent windows usually
have the same fingerprint, so a text has far fewer fingerprints than words, yet two texts that share
a window always share its fingerprint. Documents and benchmark items are joined on fingerprint, and
each candidate match is expanded to its windows, which are compared exactly. No shared window is
missed, and hash collisions cannot cause false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.tasks import register_pickle_by_value
from oddsloom.llm.blocks import (
    ALPHANUMERIC_WORD_TABLE,
    TokenizedTexts,
    hash_ngrams,
    group_into_lists,
    map_blocks,
    find_run_starts,
    mix64,
    sliding_minima,
    split_words,
    to_utf8_bytes,
)
from oddsloom.llm.corpus import ROW_KEY_EXPR, select_document_columns
from oddsloom.llm.sieve import EVERYTHING, might_contain, sieve_of
from oddsloom.operators.joins import join_dimension
from oddsloom.sources.scratch import materialize

register_pickle_by_value(__name__)

# `stretch` holds the text covered by the consecutive windows, each `width` words long, that share a fingerprint.
_FINGERPRINTS_TYPE = "array<struct<fingerprint: bigint, width: int, first_word: bigint, stretch: binary>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 5,
) -> DataFrame:
    """Flag the words of each document that match a window of a ``benchmark`` item (``item_id``, ``text``).

    Words are delimited by ASCII control characters, spaces and punctuation, and A-Z is lowercased. A window
    is ``window_words`` consecutive words of an item, or the whole item if it is shorter. ``gram_words``
    affects only performance.

    Every input row, including duplicates and rows with a null id, produces one output row: ``doc_id``,
    ``row_key``, ``n_words``, ``n_hit``, the maximal ``spans`` of matched words (``first_word`` 0-based,
    ``end_word`` exclusive) and the distinct ``item_ids`` as sorted strings. A null text in either input has
    no words. An item with a null id still flags words but is not listed. Texts are never truncated, extra
    columns are ignored, and an empty benchmark flags nothing.
    """
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and grams need at least one word")
    items = benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
    winnow_items = partial(
        _winnow_items, window_words=window_words, gram_words=gram_words
    )
    item_fingerprints = materialize(
        map_blocks(
            items,
            "text",
            winnow_items,
            f"item_id string, fingerprints {_FINGERPRINTS_TYPE}",
        ).selectExpr("item_id", "inline(fingerprints)")
    )
    winnow_documents = partial(
        _winnow_documents,
        widths=sorted(
            {
                window_words,
                *(
                    row.width
                    for row in item_fingerprints.select("width").distinct().collect()
                ),
            }
        ),
        gram_words=gram_words,
        sieve=sieve_of(item_fingerprints, "fingerprint"),
    )
    texts = select_document_columns(documents).selectExpr(
        "doc_id", ROW_KEY_EXPR, "text"
    )
    schema_ddl = f"doc_id bigint, row_key string, n_words bigint, fingerprints {_FINGERPRINTS_TYPE}"
    document_fingerprints = materialize(
        map_blocks(texts, "text", winnow_documents, schema_ddl).selectExpr(
            "*", "monotonically_increasing_id() AS row_no"
        )
    )

    candidates = join_dimension(
        document_fingerprints.selectExpr("row_no", "inline(fingerprints)"),
        item_fingerprints.select("fingerprint").distinct(),
        "fingerprint",
        how="left_semi",
    )
    matches = _match_windows(
        _expand_to_windows(candidates), _expand_to_windows(item_fingerprints)
    )
    return document_fingerprints.join(matches, "row_no", "left").select(
        "doc_id",
        "row_key",
        "n_words",
        *named_columns(n_hit="coalesce(n_hit, 0L)", spans="coalesce(spans, array())"),
        *named_columns(item_ids="coalesce(item_ids, array())"),
    )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per ``window`` of words that it covers."""
    windows_expr = "transform(sequence(1, size(words) - width + 1), i -> array_join(slice(words, i, width), ' '))"
    return (
        fingerprints.selectExpr("*", "split(string(stretch), ' ') AS words")
        .selectExpr(
            "* EXCEPT (stretch, words)",
            f"posexplode({windows_expr}) AS (shift, window)",
        )
        .selectExpr("* EXCEPT (first_word, shift)", "first_word + shift AS first_word")
    )


def _match_windows(document_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Aggregate the matched spans and item ids per matching document. Both arrays collect only distinct values."""
    matched_windows = materialize(
        join_dimension(
            document_windows,
            item_windows.select("window").distinct(),
            "window",
            how="left_semi",
        )
    )
    starts_expr = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    ends_expr = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    spans = (
        matched_windows.selectExpr(
            "row_no", "explode(sequence(first_word, first_word + width - 1)) AS word"
        )
        .groupBy("row_no")
        .agg(*named_columns(hit="sort_array(collect_set(word))"))
        .selectExpr(
            "row_no",
            "bigint(size(hit)) AS n_hit",
            f"zip_with({starts_expr}, {ends_expr}, (a, b) -> struct(a AS first_word, b + 1 AS end_word)) AS spans",
        )
    )
    items_by_window = item_windows.select("window", "item_id").distinct()
    matched_items = (
        join_dimension(
            matched_windows.select("row_no", "window").distinct(),
            items_by_window,
            "window",
        )
        .groupBy("row_no")
        .agg(*named_columns(item_ids="sort_array(collect_set(item_id))"))
    )
    return spans.join(matched_items, "row_no")


def _winnow_items(block: pa.RecordBatch, window_words: int, gram_words: int) -> dict:
    words = split_words(to_utf8_bytes(block["text"]), ALPHANUMERIC_WORD_TABLE)
    word_counts = words.counts()
    starts_by_width = {
        width: words.bounds[:-1][word_counts == width]
        for width in range(1, window_words)
    }
    starts_by_width[window_words] = words.window_starts(window_words)
    return {
        "item_id": block["item_id"],
        "fingerprints": _compute_fingerprints(
            words, starts_by_width, gram_words, EVERYTHING
        ),
    }


def _winnow_documents(
    block: pa.RecordBatch, widths: Sequence[int], gram_words: int, sieve: np.ndarray
) -> dict:
    words = split_words(to_utf8_bytes(block["text"]), ALPHANUMERIC_WORD_TABLE)
    starts_by_width = {width: words.window_starts(width) for width in widths}
    return {
        "doc_id": block["doc_id"],
        "row_key": block["row_key"],
        "n_words": words.counts(),
        "fingerprints": _compute_fingerprints(
            words, starts_by_width, gram_words, sieve
        ),
    }


def _compute_fingerprints(
    words: TokenizedTexts,
    starts_by_width: dict[int, np.ndarray],
    gram_words: int,
    sieve: np.ndarray,
) -> pa.ListArray:
    """Fingerprint the given windows of each text, keeping the fingerprints that pass the ``sieve`` prefilter."""
    word_hashes = words.hashes()
    row_indices = []
    records = []
    for width, starts in starts_by_width.items():
        ngram_length = min(gram_words, width)
        min_hashes = sliding_minima(
            hash_ngrams(word_hashes, ngram_length), width - ngram_length + 1
        )[starts]
        text_indices = words.owners(starts)
        run_starts = find_run_starts(min_hashes, text_indices)
        run_ends = np.append(run_starts, len(starts))[1:] - 1
        fingerprints = mix64(min_hashes[run_starts] + np.uint64(width)).view(np.int64)
        for run in np.flatnonzero(might_contain(sieve, fingerprints)):
            first_word = starts[run_starts[run]]
            text_index = text_indices[run_starts[run]]
            passage = words.phrase(first_word, starts[run_ends[run]] + width - 1)
            row_indices.append(text_index)
            records.append(
                (
                    fingerprints[run],
                    width,
                    first_word - words.bounds[text_index],
                    passage,
                )
            )
    fields = {
        "fingerprint": pa.int64(),
        "width": pa.int32(),
        "first_word": pa.int64(),
        "stretch": pa.binary(),
    }
    return group_into_lists(
        np.array(row_indices, int),
        len(words.counts()),
        pa.array(records, pa.struct(fields)),
    )
