"""Rank a corpus against a set of query items with BM25, indexing the queries instead of the corpus.

1. Tokenize the corpus once, recording each document's length and its frequencies of candidate query terms.
2. Aggregate those counts into IDF term weights.
3. Broadcast an inverted index from terms to items. Each task streams its documents' term frequencies through
   the index and keeps a top-k heap of documents per item.
4. Merge the heaps from all tasks.

No per-document data is shuffled. Items are processed in blocks of bounded size, so neither an index nor a
task's heaps grow with the total number of items.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.tasks import register_pickle_by_value
from oddsloom.llm.blocks import (
    ALPHANUMERIC_WORD_TABLE,
    group_into_lists,
    map_blocks,
    concat_ranges,
    find_run_starts,
    split_words,
    to_utf8_bytes,
)
from oddsloom.llm.corpus import select_document_columns
from oddsloom.llm.leaders import top_k_per_group
from oddsloom.llm.sieve import might_contain, sieve_of
from oddsloom.operators.joins import join_dimension
from oddsloom.operators.running import with_preceding_aggregates
from oddsloom.sources.scratch import Materializer, materialize, working_tables

register_pickle_by_value(__name__)

INDEX_BYTES = 64 << 20
# Upper bounds on an item's task memory: overhead per term (excluding the term's own bytes) and per heap entry.
_TERM_BYTES, _HEAP_ENTRY_BYTES = 160, 160
# Approximate number of score updates a task performs per chunk.
_STEP_SIZE = 1 << 18
_HITS = pa.schema([(name, pa.int64()) for name in ("item_no", "doc_id", "score")])


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters for integer arithmetic, which makes scores independent of summation order.

    ``k1_tenths`` controls term frequency saturation, and ``b_percent`` controls document length normalization.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def length_penalties(
        self, lengths: list[int], num_documents: int, num_terms: int
    ) -> np.ndarray:
        """Return each document's length term in the BM25 denominator. Intermediate products may exceed 64 bits."""
        b = self.b_percent
        return np.array(
            [
                self.k1_tenths * (100 - b + b * n * num_documents // num_terms)
                for n in lengths
            ],
            np.int64,
        )


DEFAULT_BM25 = Bm25()


def search(
    documents: DataFrame,
    items: DataFrame,
    top: int = 10,
    bm25: Bm25 = DEFAULT_BM25,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return each item's ``top`` documents scoring above 0: ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each distinct term
    of an item counts once, with the weight ``floor(1000 ln((2N + 2) / (2 df + 1)))``. Ties are broken by
    ascending ``doc_id``, nulls last. An index uses at most ``index_bytes`` plus the size of its last item.

    Documents whose text is null, empty or has no terms are excluded from N, and such items return no results.
    Every row is a separate document or item, even if it is a duplicate or its id is null or not unique. Texts
    are never truncated, other columns are ignored, and an empty input produces no rows.
    """
    if top < 1:
        raise ValueError("top must be positive")
    with working_tables(documents.sparkSession) as store:
        queries = _assign_index_blocks(items, top, index_bytes, store)
        term_filter = sieve_of(
            queries.select(*named_columns(hash="explode(hashes)")), "hash"
        )
        term_counts = store(
            map_blocks(
                select_document_columns(documents).select("doc_id", "text"),
                "text",
                partial(_count_terms, sieve=term_filter),
                "doc_id bigint, length bigint, terms array<binary>, counts array<int>",
            )
        )
        corpus_size = tuple(
            term_counts.selectExpr(
                "count_if(length > 0)", "coalesce(sum(length), 0)"
            ).first()
        )
        postings = store(_build_weighted_postings(queries, term_counts, corpus_size[0]))
        score_partition = partial(
            _top_k_per_partition, top=top, bm25=bm25, corpus_size=corpus_size
        )

        def search_block(block: int) -> DataFrame:
            # Broadcast a plain tuple so executors can deserialize it without this package installed.
            index = documents.sparkSession.sparkContext.broadcast(
                tuple(_index_of(postings.filter(f"block = {block}")))
            )
            candidates = term_counts.mapInArrow(
                partial(score_partition, shared=index),
                "item_no bigint, doc_id bigint, score bigint",
            )
            try:
                return store(
                    top_k_per_group(
                        candidates,
                        ["item_no"],
                        ["score DESC", "doc_id NULLS LAST"],
                        top,
                    )
                )
            finally:
                index.destroy()

        blocks = [block for (block,) in postings.select("block").distinct().collect()]
        top_hits = reduce(DataFrame.unionByName, map(search_block, blocks or [0]))
        ranked = join_dimension(
            top_hits, queries.select("item_no", "item_id"), "item_no"
        )
        return materialize(ranked.select("item_id", "rank", "doc_id", "score"))


def _assign_index_blocks(
    items: DataFrame, top: int, index_bytes: int, store: Materializer
) -> DataFrame:
    """Give each item a unique ``item_no``, its distinct ``terms`` and their ``hashes``, and an index ``block``."""
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, terms array<binary>, hashes array<bigint>"
    size_expr = f"aggregate(terms, {top * _HEAP_ENTRY_BYTES}L, (bytes, term) -> bytes + length(term) + {_TERM_BYTES})"
    tokenized = map_blocks(
        items.select("item_id", "text"), "text", _extract_terms, schema
    )
    numbered = store(
        tokenized.select(
            "*", *named_columns(item_no="monotonically_increasing_id()", size=size_expr)
        )
    )
    with_offsets = with_preceding_aggregates(
        numbered, [], ["item_no"], sums={"before": "size"}
    )
    return store(
        with_offsets.select(
            "item_no",
            "item_id",
            "terms",
            "hashes",
            *named_columns(block=f"before DIV {index_bytes}"),
        )
    )


def _build_weighted_postings(
    queries: DataFrame, counts: DataFrame, num_documents: int
) -> DataFrame:
    """Return one row per item and term that occurs in the corpus, with the term's IDF ``weight``."""
    idf_expr = (
        f"floor(1000 * ln(double({2 * num_documents + 2}L) / (2 * count(*) + 1)))"
    )
    weights = (
        counts.select(*named_columns(term="explode(terms)"))
        .groupBy("term")
        .agg(*named_columns(weight=idf_expr))
    )
    postings = queries.select("block", "item_no", *named_columns(term="explode(terms)"))
    return join_dimension(postings, weights, "term").filter("weight > 0")


def _extract_terms(block: pa.RecordBatch) -> dict:
    deduplicated_texts = [
        b" ".join(dict.fromkeys(text.translate(ALPHANUMERIC_WORD_TABLE).split()))
        for text in to_utf8_bytes(block["text"])
    ]
    words = split_words(deduplicated_texts, ALPHANUMERIC_WORD_TABLE)
    offsets = words.bounds.astype(np.int32)
    return {
        "item_id": block["item_id"],
        "terms": pa.ListArray.from_arrays(offsets, words.spellings().cast(pa.binary())),
        "hashes": pa.ListArray.from_arrays(offsets, words.hashes().view(np.int64)),
    }


def _count_terms(block: pa.RecordBatch, sieve: np.ndarray) -> dict:
    """Count candidate query terms per document. Hashes only prefilter; terms are compared by their exact bytes."""
    words = split_words(to_utf8_bytes(block["text"]), ALPHANUMERIC_WORD_TABLE)
    positions = np.flatnonzero(might_contain(sieve, words.hashes().view(np.int64)))
    encoded_terms = (
        words.spellings().take(positions).cast(pa.binary()).dictionary_encode()
    )
    doc_term_keys, counts = np.unique(
        words.owners(positions) << 32 | encoded_terms.indices.to_numpy(),
        return_counts=True,
    )
    doc_indices = doc_term_keys >> 32
    return {
        "doc_id": block["doc_id"],
        "length": words.counts(),
        "terms": group_into_lists(
            doc_indices,
            len(block),
            encoded_terms.dictionary.take(doc_term_keys & 0xFFFFFFFF),
        ),
        "counts": group_into_lists(doc_indices, len(block), counts.astype(np.int32)),
    }


class _InvertedIndex(NamedTuple):
    """Inverted index in CSR layout: term ``t`` has ``weights[t]``, and its ``postings`` start at ``offsets[t]``."""

    numbers: dict[bytes, int]
    weights: np.ndarray
    offsets: np.ndarray
    postings: np.ndarray
    item_nos: np.ndarray


def _index_of(postings: DataFrame) -> _InvertedIndex:
    """Build the inverted index for one block. The last term id is reserved for unknown terms and has no postings."""
    table = postings.select("term", "weight", "item_no").toArrow()
    encoded_terms = table["term"].combine_chunks().dictionary_encode()
    term_ids = encoded_terms.indices.to_numpy()
    num_terms = len(encoded_terms.dictionary)
    weights = np.zeros(num_terms + 1, np.int64)
    weights[term_ids] = table["weight"].to_numpy()
    item_nos, item_indices = np.unique(table["item_no"].to_numpy(), return_inverse=True)
    offsets = np.append(0, np.cumsum(np.bincount(term_ids, minlength=num_terms + 1)))
    term_to_id = {
        term: term_id
        for term_id, term in enumerate(encoded_terms.dictionary.to_pylist())
    }
    return _InvertedIndex(
        term_to_id,
        weights,
        offsets,
        item_indices[np.argsort(term_ids, kind="stable")],
        item_nos,
    )


class _TopKHeaps:
    """Per-item min-heaps of the ``top`` best documents so far. A full heap's minimum is the admission threshold."""

    def __init__(self, num_items: int, top: int) -> None:
        self.top = top
        self.heaps: list[list[tuple[int, bool, int]]] = [[] for _ in range(num_items)]
        self.bar_scores = np.ones(num_items, np.int64)
        self.bar_ids = np.full(num_items, np.iinfo(np.int64).max)

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        """Update the heaps from a ``scores`` matrix with one row per document and one column per item."""
        ids = doc_ids.fill_null(0).to_numpy()
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        rows, items = np.nonzero(scores >= self.bar_scores)
        candidate_scores = scores[rows, items]
        meets_threshold = (candidate_scores > self.bar_scores[items]) | (
            ids[rows] <= self.bar_ids[items]
        )
        rows, items, candidate_scores = (
            rows[meets_threshold],
            items[meets_threshold],
            candidate_scores[meets_threshold],
        )
        for item, score, id_not_null, doc_id in zip(
            *(v.tolist() for v in (items, candidate_scores, has_id[rows], ids[rows]))
        ):
            heap = self.heaps[item]
            (heapq.heappush if len(heap) < self.top else heapq.heappushpop)(
                heap, (score, id_not_null, -doc_id)
            )
            if len(heap) == self.top:
                self.bar_scores[item] = heap[0][0]
                self.bar_ids[item] = (
                    -heap[0][2] if heap[0][1] else np.iinfo(np.int64).max
                )

    def hits(self, item_nos: np.ndarray) -> pa.RecordBatch:
        """Return the entries of all heaps as a record batch."""
        rows = [
            {
                "item_no": item_no,
                "doc_id": -negated_id if id_not_null else None,
                "score": score,
            }
            for item_no, heap in zip(item_nos.tolist(), self.heaps, strict=True)
            for score, id_not_null, negated_id in heap
        ]
        return pa.RecordBatch.from_pylist(rows, _HITS)


def _top_k_per_partition(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast[tuple],
    top: int,
    bm25: Bm25,
    corpus_size: tuple[int, int],
) -> Iterator[pa.RecordBatch]:
    index = _InvertedIndex(*shared.value)
    heaps = _TopKHeaps(len(index.item_nos), top)
    for batch in batches:
        if len(index.item_nos):
            penalties = bm25.length_penalties(batch["length"].to_pylist(), *corpus_size)
            for start_row, scores in _iter_scores(batch, penalties, index):
                heaps.offer(batch["doc_id"].slice(start_row, len(scores)), scores)
    yield heaps.hits(index.item_nos)


def _iter_scores(
    batch: pa.RecordBatch, penalties: np.ndarray, index: _InvertedIndex
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start row and the document-by-item score matrix for each chunk of documents."""
    encoded_terms = batch["terms"].flatten().dictionary_encode()
    unknown_id = len(index.numbers)
    num_items = len(index.item_nos)
    code_to_term_id = np.array(
        [
            index.numbers.get(term, unknown_id)
            for term in encoded_terms.dictionary.to_pylist()
        ],
        np.int64,
    )
    term_ids = code_to_term_id[encoded_terms.indices.to_numpy()]
    terms_per_doc = batch["terms"].value_lengths().to_numpy()
    doc_indices = np.repeat(np.arange(len(batch)), terms_per_doc)
    counts = batch["counts"].flatten().to_numpy().astype(np.int64)
    term_scores = index.weights[term_ids] * (
        10**9 * counts // (1000 * counts + penalties[doc_indices])
    )

    posting_starts = index.offsets[term_ids]
    posting_counts = index.offsets[term_ids + 1] - index.offsets[term_ids]
    doc_offsets = np.append(0, np.cumsum(terms_per_doc))
    cumulative_cost = (
        np.append(0, np.cumsum(posting_counts))[doc_offsets[:-1]]
        + np.arange(len(batch)) * num_items
    )
    for start_row, end_row in pairwise(
        [*find_run_starts(cumulative_cost // _STEP_SIZE).tolist(), len(batch)]
    ):
        chunk = slice(doc_offsets[start_row], doc_offsets[end_row])
        flat_indices = (
            np.repeat(
                (doc_indices[chunk] - start_row) * num_items, posting_counts[chunk]
            )
            + index.postings[
                concat_ranges(posting_starts[chunk], posting_counts[chunk])
            ]
        )
        scores = np.zeros((end_row - start_row) * num_items, np.int64)
        np.add.at(
            scores, flat_indices, np.repeat(term_scores[chunk], posting_counts[chunk])
        )
        yield start_row, scores.reshape(-1, num_items)
