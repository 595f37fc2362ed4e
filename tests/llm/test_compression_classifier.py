from __future__ import annotations

import math
import string
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from oddsloom.llm import jobs
from oddsloom.llm.compression_classifier import (
    fit_logistic_calibration,
    fit_compression_model,
    score_quality,
)
from oddsloom.llm.corpus import read_corpus_table
from oddsloom.sources.tables import create_small_df
from tests.llm import plain
from tests.support import assert_rows, tuples

_LABELS_SCHEMA = "doc_id bigint, quality int"


def _is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_calibration_recovers_coefficients_from_unequally_sampled_classes():
    rng = np.random.default_rng(0)
    features = np.column_stack([np.ones(60_000), rng.normal(size=(60_000, 2))])
    is_good = rng.random(60_000) < 1 / (1 + np.exp(-features @ [1.5, 2, -1]))
    weights = fit_logistic_calibration(
        [features[~is_good], features[is_good][::5]], [(~is_good).sum(), is_good.sum()]
    )
    assert weights == pytest.approx([1.5, 2, -1], abs=0.08)


def test_job_is_accurate_on_holdout_without_label_leakage(spark, sample_dir, tmp_path):
    scores = jobs.quality_scores(spark, sample_dir).toArrow()
    labels_by_id = dict(plain.read_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = tuples(scores)
    assert all(
        held_out == _is_held_out(doc_id) and prediction == (score >= 0.7)
        for doc_id, held_out, score, prediction, _ in rows
    )
    for label, min_recall in ((1, 0.95), (0, 0.85)):
        assert (
            np.mean(
                [
                    row[3] == label
                    for row in rows
                    if row[1] and labels_by_id.get(row[0]) == label
                ]
            )
            >= min_recall
        )

    flipped_labels = [
        label ^ _is_held_out(doc_id) for doc_id, label in labels_by_id.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels_by_id), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_rows(jobs.quality_scores(spark, str(tmp_path)), scores)


def test_scores_match_reference_and_reject_empty_or_random_text(spark, sample_dir):
    model = fit_compression_model(
        *(
            read_corpus_table(spark, sample_dir, name)
            for name in ("documents", "labels")
        )
    )
    sample_texts = [
        text for (text,) in plain.read_rows(sample_dir, "documents", "text")[:60]
    ]
    # Synthetic noise.
    alphabets = (
        string.printable,
        string.ascii_lowercase + "    ",
        string.hexdigits,
        "日本語の文字列",
    )
    noise = [
        None,
        "",
        "a",
        *(
            "".join(Random(5).choices(alphabet, k=size))
            for alphabet in alphabets
            for size in (300, 3000)
        ),
    ]
    scored = sorted(
        tuples(
            score_quality(
                plain.documents(spark, enumerate(sample_texts + noise)), model
            )
        )
    )
    assert [score for *_, score in scored[60:62]] == [0, 0] and all(
        score <= 0.5 for *_, score in scored[62:]
    )

    def compressed_size(
        data: bytes, dictionary: bytes | None, chunk_size: int = 1024
    ) -> int:
        options = {
            "dict_data": dictionary and zstandard.ZstdCompressionDict(dictionary),
            "write_dict_id": False,
        }
        compressor = zstandard.ZstdCompressor(3, write_content_size=False, **options)
        return sum(
            len(compressor.compress(data[start : start + chunk_size]))
            for start in range(0, len(data), chunk_size)
        )

    for data, (_, margin, score) in zip(
        map(str.encode, sample_texts), scored, strict=False
    ):
        good_dict_size = compressed_size(data, model.good)
        framed_size = len(data) + 9
        assert margin == pytest.approx(
            (compressed_size(data, model.bad) - good_dict_size) / (len(data) + 128)
        )
        ratio_shortfall = min(
            math.log(
                compressed_size(data, None, len(data))
                / framed_size
                / model.typical_ratio
            ),
            0,
        )
        probability = 1 / (
            1 + math.exp(-np.dot(model.weights, [1, margin, ratio_shortfall]))
        )
        is_inlier = good_dict_size <= min(
            model.max_ratio * framed_size,
            compressed_size(data, None) + model.max_loss * framed_size,
        )
        assert score == pytest.approx(
            probability if is_inlier else min(probability, 0.5)
        )


def test_handles_edge_case_rows_and_labels(spark, odd_rows):
    rng = Random(4)
    # Synthetic texts: the low-quality ones have corrupted spaces.
    texts = [
        plain.generate_prose(rng, 200).replace(" ", " " if i % 2 else "$$$ ")
        for i in range(82)
    ]
    labels = [(i, i % 2) for i in range(80)] * 2 + [
        (None, 1),
        (9001, None),
        (9002, 0),
        (9003, 1),
        (7, 5),
        (404, 1),
    ]
    rows = [*enumerate(texts), (90, texts[81] + texts[80] * 30), *odd_rows]
    documents_df = plain.documents(spark, rows)
    model = fit_compression_model(
        documents_df,
        create_small_df(spark, labels, _LABELS_SCHEMA).selectExpr("*", "1 AS text"),
        max_texts=30,
    )
    scored = tuples(score_quality(documents_df, model))
    assert len(scored) == len(rows) and all(0 <= score <= 1 for *_, score in scored)
    results_by_id = {doc_id: (margin, score) for doc_id, margin, score in scored}
    assert (
        results_by_id[80][1] < 0.2
        and results_by_id[81][1] > 0.8
        and results_by_id[90] != results_by_id[81]
    )
    assert results_by_id[9002] == results_by_id[9003] and results_by_id[9002][0] == 0


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(1, 1)], 0.6, 0.7)]
)
def test_fits_with_zero_or_one_label(spark, no_documents, labels, low, high):
    documents_df = plain.documents(spark, [(1, "a")])
    model = fit_compression_model(
        documents_df, create_small_df(spark, labels, _LABELS_SCHEMA)
    )
    assert low <= score_quality(documents_df, model).first().score <= high
    assert score_quality(no_documents, model).isEmpty()
