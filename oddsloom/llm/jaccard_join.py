"""Group near-duplicate documents with an exact Jaccard similarity join over word shingles.

Candidates come from the pigeonhole filter described in ``segment_index``. Spark applies it to the whole corpus
to decide which documents must be co-located in a task. Each task reapplies it with one-deletion neighbourhoods
and verifies the candidates.

1. Deduplicate identical texts, sort the signatures of all segment subsets, and drop those that occur only once.
   Each document allocates its units to its shortest posting lists, which leaves most with no shared list.
2. Cluster the remaining documents around a leader, the most central document on their posting lists, and split
   each cluster into blocks of bounded size. Join each block with itself and its leader. This connects a cluster
   of near duplicates of any size in linear time.
3. Join two blocks only if they share a posting list with a document that is not yet connected. Documents with
   many unique shingles, such as pages built from one template, cannot match each other, so those pairs are pruned.
4. Compute the connected components of the resulting edges to get the groups.

Tasks return spanning forests rather than all matching pairs. The cost is quadratic only in the number of blocks
of a cluster whose members fall just below the threshold and have almost no unique shingles.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.tasks import register_pickle_by_value
from oddsloom.llm.blocks import (
    LOWERCASE_WORD_TABLE,
    TokenizedTexts,
    group_into_lists,
    map_blocks,
    concat_ranges,
    find_run_starts,
    mix64,
    split_words,
    to_utf8_bytes,
)
from oddsloom.llm.corpus import DIGEST_EXPR, ROW_KEY_EXPR, select_document_columns
from oddsloom.llm.segment_index import (
    SegmentedSets,
    SimilarityThreshold,
    merge_linked_groups,
)
from oddsloom.llm.sieve import bloom_prefilter
from oddsloom.llm.sorting import rank_duplicate_keys
from oddsloom.operators.components import connected_components
from oddsloom.operators.joins import join_dimension
from oddsloom.operators.running import over_clause
from oddsloom.sources.scratch import Materializer, materialize, working_tables

register_pickle_by_value(__name__)

# Target shingles per block. A fixed per-document overhead limits how many tiny documents a block can hold.
BLOCK_SHINGLES = 150_000
_EXTRA_WEIGHT = 32
_WEIGHT = f"n_shingles + {_EXTRA_WEIGHT}"
_SEAT = ("tile", "doc", "weight", "node")

_TileJoinFn = Callable[[DataFrame, DataFrame], DataFrame]


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A document's shingle set holds its distinct
    n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Two documents are linked if the
    Jaccard similarity of their sets is at least ``similarity``.

    Each input row produces one output row, with its ``doc_id`` and ``row_key``. Links depend only on the text, so
    ids may be duplicated or null; the numeric ``group`` column still identifies each component. A null or wordless
    text has an empty set, no links and a null group. Texts are never truncated, and other columns are
    ignored.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need a word, and the similarity must be above 0 and at most 1"
        )
    fraction = Fraction(similarity).limit_denominator(1_000_000)
    settings = {
        "shingle_words": shingle_words,
        "threshold": SimilarityThreshold(*fraction.as_integer_ratio()),
    }
    documents = select_document_columns(documents)
    distinct_texts = documents.groupBy("text").agg(
        *named_columns(least_id="min(doc_id)")
    )
    schema = """text string, least_id bigint, n_shingles bigint,
        entries array<struct<spare: int, signatures: array<bigint>>>"""

    with working_tables(documents.sparkSession) as store:
        signed = store(
            map_blocks(
                distinct_texts, "text", partial(_compute_signatures, **settings), schema
            )
            .where("n_shingles > 0")
            .selectExpr("*", DIGEST_EXPR, "monotonically_increasing_id() AS doc")
        )
        postings = _build_allocated_postings(signed, store)
        join_tiles = partial(
            _join_tiles, link=partial(_find_links_in_bin, **settings), store=store
        )
        blocks = _assign_blocks(postings, signed, store)
        members, leader_edges = _join_with_leaders(blocks, join_tiles)
        unresolved = store(_find_unresolved_postings(postings, members, store))
        candidates = _reassign_generic_blocks(
            members, blocks.join(unresolved, "doc", "left_semi"), store, **settings
        )
        edges = leader_edges.unionByName(
            _join_across_blocks(unresolved, candidates, blocks, join_tiles, store)
        )
        grouped = store(
            join_dimension(members, connected_components(edges), "node", how="left")
            .join(blocks.select("doc", "least_id"), "doc")
            .selectExpr("doc", "least_id", "coalesce(component, node) AS group")
        )
        component_ids = join_dimension(
            grouped.drop("least_id"),
            grouped.groupBy("group").agg(*named_columns(name="min(least_id)")),
            "group",
        )
        groups_by_digest = signed.select(
            "digest", "doc", "n_shingles", "least_id"
        ).join(component_ids, "doc", "left")
        return materialize(
            join_dimension(
                documents.selectExpr("doc_id", ROW_KEY_EXPR, DIGEST_EXPR),
                groups_by_digest,
                "digest",
                how="left",
            ).select(
                "doc_id",
                "row_key",
                *named_columns(
                    n_shingles="coalesce(n_shingles, 0)",
                    component_id="coalesce(name, least_id, doc_id)",
                ),
                *named_columns(group="coalesce(group, doc)"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, plus each distinct row that has no words.

    Null ids sort last, and ties are broken by row hash.
    """
    first_key_expr = "min(struct(doc_id IS NULL, doc_id, row_key)).row_key"
    groups = find_near_duplicate_groups(documents, shingle_words, similarity)
    retained_keys = groups.groupBy(
        *named_columns(group="coalesce(string(group), row_key)")
    ).agg(*named_columns(row_key=first_key_expr))
    distinct_rows = (
        select_document_columns(documents)
        .selectExpr("*", ROW_KEY_EXPR)
        .dropDuplicates(["row_key"])
    )
    return distinct_rows.join(retained_keys, "row_key", "left_semi").drop("row_key")


def _build_allocated_postings(signed: DataFrame, store: Materializer) -> DataFrame:
    """Return the members and ``leader`` of each posting list (``rank``) allocated a unit by two or more documents.

    All documents drop their ``spare`` segments in the same global order, longest list first, so matching documents
    still share a list. Near duplicates share many lists, so lists with identical members are deduplicated.
    """
    signatures = signed.selectExpr("doc", "inline(entries)").selectExpr(
        "explode(signatures) AS signature", "doc", "spare"
    )
    entry_keys = ["doc", "spare"]
    probes = store(
        rank_duplicate_keys(signatures, ["signature"], store)
        .select(
            "*",
            *named_columns(
                place=f"row_number() {over_clause(entry_keys, ['peers DESC', 'rank'])}"
            ),
        )
        .where("place > spare")
        .select(
            "rank",
            "doc",
            *named_columns(centrality=f"sum(peers) {over_clause(entry_keys)}"),
        )
    )
    fingerprint_aggs = {"low": "min(doc)", "high": "max(doc)"}
    fingerprint_aggs |= {
        f"checksum_{seed}": f"sum(shiftright(xxhash64({seed}, doc), 32))"
        for seed in range(2)
    }
    distinct_lists = (
        probes.groupBy("rank")
        .agg(*named_columns(fingerprint_aggs, leader="max(struct(centrality, doc))"))
        .where("low < high")
        .groupBy(*fingerprint_aggs)
        .agg(*named_columns(rank="min(rank)", leader="max(leader)"))
    )
    return store(
        probes.drop("centrality").join(distinct_lists.select("rank", "leader"), "rank")
    )


def _assign_blocks(
    postings: DataFrame, signed: DataFrame, store: Materializer
) -> DataFrame:
    """Assign each document in ``postings`` its most central ``leader``, cluster weight (``crowd``) and ``block``."""
    leaders = store(
        postings.groupBy("doc").agg(*named_columns(leader="max(leader).doc"))
    )
    texts = bloom_prefilter(
        signed.select("doc", "text", "least_id", *named_columns(weight=_WEIGHT)),
        leaders,
        "doc",
    )
    cluster_members = leaders.join(store(texts), "doc")
    cluster_weights = cluster_members.groupBy("leader").agg(
        *named_columns(crowd="sum(weight)")
    )
    block_expr = (
        f"xxhash64(leader, pmod(xxhash64(doc), ceil(crowd / {BLOCK_SHINGLES})))"
    )
    return store(
        join_dimension(cluster_members, cluster_weights, "leader").select(
            "*", *named_columns(block=block_expr)
        )
    )


def _join_with_leaders(
    blocks: DataFrame, join_tiles: _TileJoinFn
) -> tuple[DataFrame, DataFrame]:
    """Join each block with its leader, returning each document's representative ``node`` and the edges between nodes.

    The leader is replicated to each of its blocks with zero weight and a priority that makes it the representative.
    """
    assignments_expr = (
        "stack(2, doc, 0L, weight, leader, crowd, 0L) AS (doc, priority, weight)"
    )
    joined = join_tiles(
        blocks.selectExpr("block AS tile", assignments_expr)
        .distinct()
        .selectExpr("*", "doc AS node"),
        blocks,
    )
    members = joined.where("weight > 0").selectExpr(
        "doc", "tile AS block", "weight", "best AS node", "priority"
    )
    leader_replicas = joined.where("weight = 0").select("doc", "best")
    return members, leader_replicas.join(members, "doc").selectExpr(
        "node AS a", "best AS b"
    )


def _find_unresolved_postings(
    postings: DataFrame, members: DataFrame, store: Materializer
) -> DataFrame:
    """Return postings of lists spanning multiple blocks and nodes. ``outsider`` flags those not in the main node."""
    member_postings = store(
        postings.join(members, "doc").select("rank", "doc", "block", "priority", "node")
    )
    main_nodes = member_postings.groupBy("rank").agg(
        *named_columns(
            main="max(struct(priority, node)).node",
            is_open="min(block) < max(block) AND min(node) < max(node)",
        )
    )
    unresolved = join_dimension(member_postings, main_nodes.where("is_open"), "rank")
    return unresolved.select("rank", "doc", *named_columns(outsider="node <> main"))


def _reassign_generic_blocks(
    members: DataFrame,
    texts: DataFrame,
    store: Materializer,
    shingle_words: int,
    threshold: SimilarityThreshold,
) -> DataFrame:
    """Filter ``members`` to those in ``texts`` and move each cluster's ``generic`` documents into separate blocks.

    A shingle unique to one of these documents adds to the union but never to the intersection. A document is generic
    if it could still match another with as many unique shingles. In any matching pair, the one with fewer is generic.
    """
    explode_fn = partial(_explode_shingles, shingle_words=shingle_words)
    unique_shingle_counts = (
        map_blocks(
            texts.select("doc", "text"),
            "text",
            explode_fn,
            "doc bigint, shingle bigint",
        )
        .groupBy("shingle")
        .agg(*named_columns(doc="min(doc)", holders="count(*)"))
        .where("holders = 1")
        .groupBy("doc")
        .agg(*named_columns(own="count(*)"))
    )
    size_expr = f"(weight - {_EXTRA_WEIGHT})"
    is_generic_expr = f"own IS NULL OR ({size_expr} - own) * {threshold.denominator} >= ({size_expr} + own) * {threshold.numerator}"
    flagged = store(
        members.join(texts.select("doc", "leader"), "doc")
        .join(unique_shingle_counts, "doc", "left")
        .select(
            "doc",
            "block",
            "weight",
            "node",
            "priority",
            "leader",
            *named_columns(generic=is_generic_expr),
        )
    )
    generic_weights = flagged.groupBy("leader").agg(
        *named_columns(crowd="sum(IF(generic, weight, 0))")
    )
    block_expr = f"IF(generic, xxhash64(generic, leader, pmod(xxhash64(doc), ceil(crowd / {BLOCK_SHINGLES}))), block)"
    return join_dimension(flagged, generic_weights, "leader").select(
        "doc", "weight", "node", "priority", "generic", *named_columns(block=block_expr)
    )


def _join_across_blocks(
    unresolved: DataFrame,
    members: DataFrame,
    blocks: DataFrame,
    join_tiles: _TileJoinFn,
    store: Materializer,
) -> DataFrame:
    """Return edges between nodes, pairing blocks only if one is generic and one has an ``outsider`` on a shared list."""
    block_postings = store(
        unresolved.join(members, "doc")
        .groupBy("rank", "block", "generic")
        .agg(*named_columns(has_outsider="bool_or(outsider)"))
        .join(
            members.groupBy("block").agg(
                *named_columns(weighed="struct(sum(weight) AS weight, block)")
            ),
            "block",
        )
    )
    join_key_expr = (
        "explode(IF(has_outsider, array(true, false), array(true))) AS has_outsider"
    )
    block_pairs = (
        block_postings.where("generic")
        .selectExpr("rank", "weighed AS other", join_key_expr)
        .join(block_postings, ["rank", "has_outsider"])
        .selectExpr(
            "greatest(weighed, other).block AS host", "least(weighed, other) AS guest"
        )
        .distinct()
    )
    tiles = store(_pack_tiles(store(block_pairs)).join(members, "block"))
    return join_tiles(tiles, blocks).selectExpr("node AS a", "best AS b")


def _pack_tiles(block_pairs: DataFrame) -> DataFrame:
    """Assign blocks to tiles, batching each ``host`` block's smaller ``guest`` blocks to about one block's weight."""
    tile_counts = block_pairs.groupBy("host").agg(
        *named_columns(packs=f"ceil(sum(guest.weight) / {BLOCK_SHINGLES})")
    )
    tile_expr = "xxhash64(host, pmod(xxhash64(guest.block), packs)) AS tile"
    return (
        join_dimension(block_pairs, tile_counts, "host")
        .selectExpr(tile_expr, "explode(array(host, guest.block)) AS block")
        .distinct()
    )


def _join_tiles(
    tiles: DataFrame,
    blocks: DataFrame,
    link: Callable[[pa.Table], pa.Table],
    store: Materializer,
) -> DataFrame:
    """Self-join the documents of each ``tile``. Small tiles share a bin, which can only add true matches.

    Each row is returned with ``best``, its highest-priority connected ``node``, and that node's ``priority``.
    """
    num_bins = (tiles.selectExpr("sum(weight)").first()[0] or 0) // (
        2 * BLOCK_SHINGLES
    ) + 1
    return store(
        tiles.join(blocks.select("doc", "text"), "doc")
        .select(
            *_SEAT,
            "priority",
            "text",
            *named_columns(bin=f"int(pmod(tile, {num_bins}))"),
        )
        .repartitionById(num_bins, "bin")
        .groupBy("bin")
        .applyInArrow(
            lambda rows: link(rows),
            ", ".join(f"{name} bigint" for name in (*_SEAT, "best", "priority")),
        )
    )


def _build_shingle_sets(
    words: TokenizedTexts,
    codes: np.ndarray,
    shingle_words: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, concatenated, and the count per text. Short texts are padded with code 0."""
    word_counts = words.counts()
    sizes = np.where(word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0)
    starts = concat_ranges(words.bounds[:-1], sizes)
    text_indices = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    codes = np.pad(codes, (0, shingle_words))
    shingles = codes[starts]
    for offset in range(1, shingle_words):
        next_codes = codes[offset:][starts]
        next_codes[ends[(word_counts > 0) & (word_counts <= offset)] - 1] = 0
        shingles = combine(shingles, next_codes)
    for end, size in zip(ends.tolist(), sizes.tolist(), strict=True):
        shingles[end - size : end].sort()
    run_starts = find_run_starts(shingles, text_indices)
    return shingles[run_starts], np.bincount(
        text_indices[run_starts], minlength=len(sizes)
    )


def _hash_shingles(
    block: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(to_utf8_bytes(block["text"]), LOWERCASE_WORD_TABLE)
    return _build_shingle_sets(
        words, words.hashes(), shingle_words, lambda a, b: mix64(a * 3 + b)
    )


def _compute_signatures(
    block: pa.RecordBatch, shingle_words: int, threshold: SimilarityThreshold
) -> dict:
    """Compute the signatures of the non-empty subsets and the ``spare`` count for each document and band.

    Sets with fewer non-empty subsets than units might match only on empty subsets, so they also get their
    band's signature. This fallback is very rarely needed.
    """
    tokens, sizes = _hash_shingles(block, shingle_words)
    segments = SegmentedSets(tokens, sizes, threshold)
    non_empty_slots = np.flatnonzero(np.bincount(segments.token_slot))
    spare_counts = (
        np.bincount(segments.slot_entry[non_empty_slots], minlength=len(segments.units))
        - segments.units
    )
    sparse_entries = np.flatnonzero(spare_counts < 0)
    signatures = group_into_lists(
        np.append(segments.slot_entry[non_empty_slots], sparse_entries),
        len(spare_counts),
        np.append(
            segments.signatures[non_empty_slots],
            segments.band_signature[sparse_entries],
        ).view(np.int64),
    )
    entries = pa.StructArray.from_arrays(
        [np.maximum(spare_counts, 0).astype(np.int32), signatures],
        ["spare", "signatures"],
    )
    return {
        "text": block["text"],
        "least_id": block["least_id"],
        "n_shingles": sizes,
        "entries": group_into_lists(segments.entry_set, len(block), entries),
    }


def _explode_shingles(block: pa.RecordBatch, shingle_words: int) -> dict:
    tokens, sizes = _hash_shingles(block, shingle_words)
    return {
        "doc": np.repeat(block["doc"].to_numpy(), sizes),
        "shingle": tokens.view(np.int64),
    }


def _find_links_in_bin(
    rows: pa.Table, shingle_words: int, threshold: SimilarityThreshold
) -> pa.Table:
    """Self-join a bin's distinct documents. Shingles are dictionary-encoded, not hashed, so verification is exact."""
    rows = rows.sort_by([("priority", "descending"), ("node", "ascending")])
    _, first_doc_rows, row_to_doc = np.unique(
        rows["doc"].to_numpy(), return_index=True, return_inverse=True
    )
    _, first_node_rows, row_to_node = np.unique(
        rows["node"].to_numpy(), return_index=True, return_inverse=True
    )
    words = split_words(
        to_utf8_bytes(rows["text"].take(first_doc_rows)), LOWERCASE_WORD_TABLE
    )
    codes = (
        words.spellings().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    )
    tokens, sizes = _build_shingle_sets(
        words,
        codes,
        shingle_words,
        lambda a, b: pd.factorize(a * (len(codes) + 1) + b)[0],
    )
    best_rows = merge_linked_groups(
        tokens, sizes, first_node_rows[row_to_node[first_doc_rows]], threshold
    )
    best_nodes = rows.select(["node", "priority"]).take(best_rows[row_to_doc])
    return (
        rows.select(_SEAT)
        .append_column("best", best_nodes["node"])
        .append_column("priority", best_nodes["priority"])
    )
