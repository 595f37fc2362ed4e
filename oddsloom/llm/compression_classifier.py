"""Score text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good texts and one on bad texts. A text's *margin* is the number of bytes the good
dictionary saves over the bad one, per byte of text. Logistic regression converts it to a probability (Platt,
"Probabilistic outputs for support vector machines", 1999), fitted on texts held out from dictionary training.

A dictionary helps only until the compressor has built up history from the text itself, so texts are compressed
in short chunks. Two kinds of text still get an uninformative margin near 0. Each has a correction that can only
lower the score:

- Repetitive text compresses well with any dictionary. The calibration therefore also uses how far the
  compression ratio falls below that of a typical good text.
- Noise matches neither dictionary. If the good dictionary performs clearly worse on a text than on the good
  examples, the score is capped at 0.5.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.tasks import register_pickle_by_value
from oddsloom.llm.blocks import map_blocks, to_utf8_bytes
from oddsloom.llm.corpus import select_document_columns
from oddsloom.operators.joins import join_dimension
from oddsloom.sources.scratch import materialize
from oddsloom.sources.tables import create_small_df

register_pickle_by_value(__name__)

_COMPRESSION_LEVEL = 3
# The compressed size of an empty text.
_FRAME_OVERHEAD_BYTES = 9
PIECE_BYTES = 1024
# Smoothing term added to the margin's denominator, so that chance matches in very short texts have little effect.
PRIOR_BYTES = 128
# Per-byte tolerance above the good examples' 99th percentile loss (extra size compared with using no dictionary).
_LOSS_ALLOWANCE = 0.02
_RIDGE_PENALTY = 1e-4


class CompressionModel(NamedTuple):
    """Both dictionaries, reference statistics for good texts, and the log-odds ``weights`` of the three features."""

    good: bytes
    bad: bytes
    typical_ratio: float = 1.0
    max_ratio: float = np.inf
    max_loss: float = np.inf
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)


class _CompressionSizes(NamedTuple):
    """Byte sizes per text: uncompressed, compressed in chunks with each dictionary and none, and compressed whole."""

    plain: np.ndarray
    good: np.ndarray
    bad: np.ndarray
    unaided: np.ndarray
    whole: np.ndarray

    def per_byte(self, size: np.ndarray) -> np.ndarray:
        return size / (self.plain + _FRAME_OVERHEAD_BYTES)

    def inputs(self, typical_ratio: float) -> np.ndarray:
        """Return one feature row per text: the intercept, the margin and the log shortfall from ``typical_ratio``."""
        shortfall = np.log(np.minimum(self.per_byte(self.whole) / typical_ratio, 1))
        margin = (self.bad - self.good) / (self.plain + PRIOR_BYTES)
        return np.column_stack([np.ones(len(margin)), margin, shortfall])


def fit_compression_model(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = 5000,
    max_bytes: int = 16 << 20,
    dictionary_bytes: int = 16 << 10,
) -> CompressionModel:
    """Fit a model on the documents whose ``labels`` (``doc_id``, ``quality``) are 1 for good or 0 for bad.

    Each class is sampled by text hash, up to ``max_texts`` distinct, untruncated texts and ``max_bytes``.
    Every second text trains the dictionary, and the rest are used for calibration, reweighted to the class
    size. Texts are deduplicated within each class, so repeated rows or labels count once. Other labels, null
    ids and empty texts are ignored. With no training examples, every non-empty text scores 0.5.
    """
    texts = select_document_columns(documents).select(
        "doc_id", "text", *named_columns(draw="xxhash64(text)")
    )
    distinct_labels = labels.select(
        *named_columns(doc_id="bigint(doc_id)", quality="int(quality)")
    ).distinct()
    text_sizes = texts.select(
        "doc_id", "draw", *named_columns(size="octet_length(text)")
    )
    labelled = materialize(
        join_dimension(
            text_sizes.filter(f"size BETWEEN 1 AND {max_bytes}"),
            distinct_labels,
            "doc_id",
        )
        .drop("doc_id")
        .distinct()
    )
    class_dfs = [labelled.filter(f"quality = {quality}") for quality in (0, 1)]
    sample_keys = [
        _select_sample_keys(class_df, max_texts, max_bytes) for class_df in class_dfs
    ]
    text_by_key = _collect_sampled_texts(
        texts, {key for keys in sample_keys for key in keys}
    )
    samples = [[text_by_key[key] for key in keys] for keys in sample_keys]

    # Use the same size limit for both dictionaries, so that the class with less data is not at a disadvantage.
    dictionary_size = min(
        dictionary_bytes,
        *(max(sum(map(len, sample[::2])) // 4, 1024) for sample in samples),
    )
    bad_dictionary, good_dictionary = (
        _train_dictionary(sample[::2], dictionary_size) for sample in samples
    )
    model = CompressionModel(good_dictionary, bad_dictionary)
    calibration_sizes = [
        _measure_compression(sample[1::2] or sample, model) for sample in samples
    ]
    if samples[1]:
        model = _with_reference_stats(model, calibration_sizes[1])
    features = [sizes.inputs(model.typical_ratio) for sizes in calibration_sizes]
    *weights, shortfall_weight = fit_logistic_calibration(
        features, [class_df.count() for class_df in class_dfs]
    )
    return model._replace(weights=(*weights, max(shortfall_weight, 0.0)))


def _with_reference_stats(
    model: CompressionModel, good_sizes: _CompressionSizes
) -> CompressionModel:
    """Add the good examples' statistics. ``max_ratio`` is halfway from their 99th percentile to no compression."""
    return model._replace(
        typical_ratio=float(np.median(good_sizes.per_byte(good_sizes.whole))),
        max_ratio=float(np.quantile(good_sizes.per_byte(good_sizes.good), 0.99) + 1)
        / 2,
        max_loss=float(
            np.quantile(
                good_sizes.per_byte(good_sizes.good - good_sizes.unaided), 0.99
            ).clip(0)
        )
        + _LOSS_ALLOWANCE,
    )


def score_quality(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """Return each document's ``doc_id``, compression ``margin`` and ``score``, the probability that it is good.

    The score depends only on the text, which is never truncated. A null or empty text has margin 0 and score 0.
    Every input row produces one output row, including duplicates and rows with a null id. Extra columns are
    ignored. No shuffle is required.
    """
    texts = select_document_columns(documents).select("doc_id", "text")
    return map_blocks(
        texts,
        "text",
        partial(_score_block, model=model),
        "doc_id bigint, margin double, score double",
    )


def _measure_compression(
    texts: Sequence[bytes], model: CompressionModel
) -> _CompressionSizes:
    chunked_texts = [
        [
            text[start : start + PIECE_BYTES]
            for start in range(0, len(text), PIECE_BYTES)
        ]
        for text in texts
    ]

    def compressed_sizes(
        chunks_per_text: Sequence[Sequence[bytes]], dictionary: bytes = b""
    ) -> np.ndarray:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
        ).compress
        return np.array(
            [
                sum(len(compress(chunk)) for chunk in chunks)
                for chunks in chunks_per_text
            ],
            float,
        )

    chunked_sizes = (
        compressed_sizes(chunked_texts, dictionary)
        for dictionary in (model.good, model.bad, b"")
    )
    return _CompressionSizes(
        np.array([len(text) for text in texts], float),
        *chunked_sizes,
        compressed_sizes([[text] for text in texts]),
    )


def fit_logistic_calibration(
    class_features: Sequence[np.ndarray], class_sizes: Sequence[int]
) -> tuple[float, float, float]:
    """Fit logistic regression weights by Newton's method, given sampled features of the bad and the good class.

    As in Platt scaling, the targets are smoothed away from 0 and 1 to avoid overconfidence on small samples.
    """
    features = np.vstack(class_features)
    counts = np.array([len(matrix) for matrix in class_features])
    targets = np.repeat([1 / (counts[0] + 2), 1 - 1 / (counts[1] + 2)], counts)
    sample_weights = (
        np.repeat(np.array(class_sizes) / np.maximum(counts, 1), counts)
        * len(features)
        / max(sum(class_sizes), 1)
    )

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + _RIDGE_PENALTY * weights @ weights / 2
        )

    weights, step = np.zeros(features.shape[1]), np.ones(1)
    while np.abs(step).max() > 1e-6:
        scores = _sigmoid(features @ weights)
        hessian = (
            features.T * sample_weights * scores * (1 - scores)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (targets - scores))
            - _RIDGE_PENALTY * weights,
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
    return tuple(weights.tolist())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _select_sample_keys(
    class_df: DataFrame, max_texts: int, max_bytes: int
) -> list[int]:
    rows = class_df.orderBy("draw").limit(max_texts).collect()
    cumulative_bytes = accumulate(row.size for row in rows)
    return [
        row.draw
        for row, total in zip(rows, cumulative_bytes, strict=True)
        if total <= max_bytes
    ]


def _collect_sampled_texts(texts: DataFrame, sample_keys: set[int]) -> dict[int, bytes]:
    keys_df = create_small_df(
        texts.sparkSession, ((key,) for key in sample_keys), "draw bigint"
    )
    sampled = (
        texts.join(F.broadcast(keys_df), "draw")
        .select("draw", "text")
        .distinct()
        .toArrow()
    )
    return dict(
        zip(sampled["draw"].to_pylist(), to_utf8_bytes(sampled["text"]), strict=True)
    )


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the concatenated texts if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            size, texts, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(b" " * 8 + text for text in texts)[:size]


def _score_block(block: pa.RecordBatch, model: CompressionModel) -> dict:
    sizes = _measure_compression(to_utf8_bytes(block["text"]), model)
    features = sizes.inputs(model.typical_ratio)
    ratios = sizes.per_byte(sizes.good)
    losses = sizes.per_byte(sizes.good - sizes.unaided)
    score_caps = np.select(
        [sizes.plain == 0, (ratios > model.max_ratio) | (losses > model.max_loss)],
        [0.0, 0.5],
        1.0,
    )
    scores = np.minimum(_sigmoid((features * model.weights).sum(1)), score_caps)
    return {"doc_id": block["doc_id"], "margin": features[:, 1], "score": scores}
