"""Score documents by pseudo-log-likelihood, using a bidirectional model trained on the corpus itself.

See Salazar et al., "Masked language model scoring" (2020). Each frequent word has a dedicated leaf in the
output tree of ``window_network``. Rare words share one leaf per *shape*, derived from the character class of the
first byte and from the last two bytes. Exact corpus counts give a word's probability within its leaf, so no word
is out of vocabulary at any vocabulary size. Leaves are sorted by shape, so the upper branches act as word classes.

Training uses every distinct text. In each phase, tasks train on shards in parallel and Spark averages their
weights. Shards are assigned by content hash, so the model does not depend on file layout or cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.tasks import register_pickle_by_value
from oddsloom.llm.blocks import (
    CASED_WORD_TABLE,
    TokenizedTexts,
    group_into_lists,
    map_blocks,
    split_words,
    to_utf8_bytes,
)
from oddsloom.llm.corpus import select_document_columns
from oddsloom.llm.window_network import CONTEXT_RADIUS, Network
from oddsloom.sources.scratch import Materializer, materialize, working_tables

register_pickle_by_value(__name__)

# Maximum number of frequent words whose counts are shipped to tasks. All other counts are looked up with a join.
MAX_SENT_WORDS = 1 << 19
SHARD_WORDS = 1_000_000
_PHASES_PER_EPOCH = 4
_LEARNING_RATE = 0.01
_NUM_SHAPES, _BYTE_GROUPS = 2048, 32
# Weights are quantized to integer multiples of this unit, so their sum does not depend on aggregation order.
_WEIGHT_UNIT = 2.0**-24

# First-byte classes: lowercase letter, uppercase letter, other ASCII, or part of a multi-byte character.
_FIRST_KINDS = np.array(
    [
        3 if b > 127 else 0 if chr(b).islower() else 2 - chr(b).isupper()
        for b in range(256)
    ]
)
# Last-byte classes: sentence terminator, other non-letter ASCII, or one of 14 letter buckets.
_LAST_KINDS = np.array(
    [
        0 if chr(b) in ".!?" else 1 if b < 128 and not chr(b).isalpha() else 2 + b % 14
        for b in range(256)
    ]
)


class NetworkSize(NamedTuple):
    """Output and input vocabulary sizes (the most frequent words) and layer widths.

    The cost per word grows with the cube root of ``output_words`` and linearly with the other three fields.
    """

    output_words: int = 108_000
    input_words: int = 4096
    embedding: int = 8
    hidden: int = 32


DEFAULT_SIZE = NetworkSize()


class _Vocabulary(NamedTuple):
    """Frequent words in descending count order, with the leaf id of each word followed by that of each shape."""

    words: pd.Index
    log_counts: np.ndarray
    leaf_of: np.ndarray
    log_leaf_counts: np.ndarray


def score_pseudo_likelihood(
    documents: DataFrame,
    epochs: int = 1,
    seed: int = 0,
    size: NetworkSize = DEFAULT_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_likelihood`` and ``pseudo_perplexity`` for each document.

    The log-likelihood is the sum of the natural log of each word's probability given its context. The
    perplexity is ``exp(-log_likelihood / n_words)``; lower values are more typical of the corpus. Words are
    split on ASCII whitespace and are case-sensitive.

    Each input row produces one output row, including duplicates and rows with a null id. Duplicates contribute
    to the word counts but are removed for training. A text that is null or has no words gets log-likelihood 0
    and a null perplexity. Texts are never truncated, and other columns are ignored.
    """
    texts = select_document_columns(documents).select("doc_id", "text")
    with working_tables(documents.sparkSession) as store:
        counts = store(
            map_blocks(
                texts.select("text"), "text", _count_words, "word bigint, count bigint"
            )
            .groupBy("word")
            .agg(*named_columns(count="sum(count)"))
        )
        lexicon, network = _lexicon(counts, size)
        schema = (
            "doc_id bigint, leaves binary, log_shares double, rare_words array<bigint>"
        )
        encoded = store(
            map_blocks(
                texts, "text", partial(_encode_block, lexicon=lexicon), schema
            ).selectExpr("*", "monotonically_increasing_id() AS row_no")
        )
        weights = _train(encoded, network, epochs, seed, store)
        scored = map_blocks(
            encoded.drop("rare_words"),
            "leaves",
            partial(_score_block, weights=weights, network=network),
            "row_no bigint, doc_id bigint, n_words bigint, log_likelihood double",
        )
        rare_log_counts = (
            encoded.selectExpr("row_no", "explode(rare_words) AS word")
            .join(counts, "word")
            .groupBy("row_no")
            .agg(*named_columns(log_counts="sum(ln(count))"))
        )
        return materialize(
            scored.join(rare_log_counts, "row_no", "left")
            .selectExpr(
                "doc_id",
                "n_words",
                "log_likelihood + coalesce(log_counts, 0) AS log_likelihood",
            )
            .selectExpr(
                "*", "exp(try_divide(-log_likelihood, n_words)) AS pseudo_perplexity"
            )
        )


def _lexicon(counts: DataFrame, size: NetworkSize) -> tuple[_Vocabulary, Network]:
    """Build the vocabulary and network, using the lowest frequency cutoff that keeps at most ``MAX_SENT_WORDS``."""
    level_expr = "int(8 * log2(count))"
    histogram = sorted(
        counts.groupBy(*named_columns(level=level_expr)).count().collect(), reverse=True
    )
    running_totals = accumulate(num_words for _, num_words in histogram)
    cutoff = next(
        (
            row.level
            for row, total in zip(histogram, running_totals, strict=True)
            if total > MAX_SENT_WORDS
        ),
        -1,
    )
    frequent = (
        counts.where(f"{level_expr} > {cutoff}")
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    words = frequent["word"].to_numpy()
    word_counts = frequent["count"].to_numpy()

    # Leaf candidates are the words with a dedicated leaf, followed by the shapes with their remaining counts.
    shapes = words % _NUM_SHAPES
    num_dedicated = min(len(words), size.output_words)
    shared_counts = np.zeros(_NUM_SHAPES, np.int64)
    for shape, total in (
        counts.groupBy(*named_columns(shape=f"pmod(word, {_NUM_SHAPES})"))
        .sum("count")
        .collect()
    ):
        shared_counts[shape] = total
    np.subtract.at(shared_counts, shapes[:num_dedicated], word_counts[:num_dedicated])
    leaf_counts = np.append(word_counts[:num_dedicated], shared_counts)
    leaf_shapes = np.append(shapes[:num_dedicated], range(_NUM_SHAPES))
    order = np.argsort(leaf_shapes, kind="stable")
    order = order[leaf_counts[order] > 0]
    leaf_ids = np.zeros(len(leaf_counts), np.int32)
    leaf_ids[order] = 1 + np.arange(len(order))
    leaf_ids = np.concatenate(
        [
            leaf_ids[:num_dedicated],
            leaf_ids[num_dedicated + shapes[num_dedicated:]],
            leaf_ids[num_dedicated:],
        ]
    )
    input_ids = 1 + np.where(
        order < min(num_dedicated, size.input_words),
        _NUM_SHAPES + order,
        leaf_shapes[order],
    )
    lexicon = _Vocabulary(
        pd.Index(words), np.log(word_counts), leaf_ids, np.log(leaf_counts[order])
    )
    return lexicon, Network(leaf_counts[order], input_ids, size.embedding, size.hidden)


def _train(
    encoded: DataFrame, network: Network, epochs: int, seed: int, store: Materializer
) -> np.ndarray:
    sequences = store(
        encoded.select("leaves")
        .distinct()
        .selectExpr("*", f"xxhash64({seed}, leaves) AS draw")
    )
    num_words = sequences.selectExpr("sum(length(leaves)) div 4").first()[0] or 0
    num_shards = max(math.ceil(num_words / (_PHASES_PER_EPOCH * SHARD_WORDS)), 1)
    weights = network.initial_weights(seed)
    num_phases = epochs * _PHASES_PER_EPOCH
    for phase in range(num_phases):
        learning_rate = _LEARNING_RATE * (1 - phase / num_phases)
        train_fn = partial(
            _train_shard,
            weights=weights,
            network=network,
            rate=learning_rate,
            seed=seed + phase,
        )
        mean_weights = (
            sequences.where(
                f"pmod(draw, {_PHASES_PER_EPOCH}) = {phase % _PHASES_PER_EPOCH}"
            )
            .select(
                "*",
                *named_columns(shard=f"int(pmod(shiftright(draw, 8), {num_shards}))"),
            )
            .repartitionById(num_shards, "shard")
            .mapInArrow(train_fn, "cell int, units bigint")
            .groupBy("cell")
            .agg(*named_columns(units="sum(units) / count(*)"))
            .toArrow()
        )
        if len(mean_weights):
            weights = (
                mean_weights.sort_by("cell")["units"].to_numpy() * _WEIGHT_UNIT
            ).astype(np.float32)
    return weights


def _hash_words(words: TokenizedTexts) -> np.ndarray:
    """Hash each word, storing its shape in the low bits."""
    data = np.frombuffer(words.data, np.uint8)
    char_classes = (
        _FIRST_KINDS[data[words.starts]] * 16 + _LAST_KINDS[data[words.ends - 1]]
    )
    shapes = char_classes * _BYTE_GROUPS + data[words.ends - 2] % _BYTE_GROUPS
    return (words.hashes().view(np.int64) & -_NUM_SHAPES) | shapes


def _count_words(block: pa.RecordBatch) -> dict:
    words, counts = np.unique(
        _hash_words(split_words(to_utf8_bytes(block["text"]), CASED_WORD_TABLE)),
        return_counts=True,
    )
    return {"word": words, "count": counts}


def _encode_block(block: pa.RecordBatch, lexicon: _Vocabulary) -> dict:
    """Encode each text as a sequence of leaf ids.

    ``log_shares`` sums the words' within-leaf log probabilities, omitting the log counts of ``rare_words``,
    which are joined in later.
    """
    words = split_words(to_utf8_bytes(block["text"]), CASED_WORD_TABLE)
    word_hashes = _hash_words(words)
    row_indices = np.repeat(np.arange(len(block)), words.counts())
    ranks = lexicon.words.get_indexer(word_hashes)
    is_frequent = ranks >= 0
    leaves = lexicon.leaf_of[
        np.where(is_frequent, ranks, len(lexicon.words) + word_hashes % _NUM_SHAPES)
    ]
    log_shares = -lexicon.log_leaf_counts[leaves - 1]
    log_shares[is_frequent] += lexicon.log_counts[ranks[is_frequent]]
    return {
        "doc_id": block["doc_id"],
        "leaves": [
            sequence.tobytes()
            for sequence in np.split(leaves.astype("<u4"), words.bounds[1:-1])
        ],
        "log_shares": np.bincount(row_indices, log_shares, len(block)),
        "rare_words": group_into_lists(
            row_indices[~is_frequent], len(block), word_hashes[~is_frequent]
        ),
    }


def _pad_sequences(sequences: Sequence[bytes]) -> np.ndarray:
    """Concatenate leaf sequences with enough padding that no context window spans two texts."""
    return np.frombuffer(bytes(4 * CONTEXT_RADIUS).join([b"", *sequences, b""]), "<u4")


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    weights: np.ndarray,
    network: Network,
    rate: float,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    leaves = _pad_sequences(
        sorted(
            sequence for batch in batches for sequence in to_utf8_bytes(batch["leaves"])
        )
    )
    if leaves.any():
        quantized = np.rint(
            network.trained(weights, leaves, rate, seed) / _WEIGHT_UNIT
        ).astype(np.int64)
        yield pa.record_batch(
            {"cell": np.arange(len(quantized), dtype=np.int32), "units": quantized}
        )


def _score_block(block: pa.RecordBatch, weights: np.ndarray, network: Network) -> dict:
    sequences = to_utf8_bytes(block["leaves"])
    lengths = [len(sequence) // 4 for sequence in sequences]
    word_log_probs = network.log_probabilities(weights, _pad_sequences(sequences))
    doc_log_probs = np.bincount(
        np.repeat(np.arange(len(block)), lengths), word_log_probs, len(block)
    )
    return {
        "row_no": block["row_no"],
        "doc_id": block["doc_id"],
        "n_words": lengths,
        "log_likelihood": doc_log_probs + block["log_shares"].to_numpy(),
    }
