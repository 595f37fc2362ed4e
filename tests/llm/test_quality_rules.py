from __future__ import annotations

from random import Random

import numpy as np
import pytest

from oddsloom.llm import jobs
from oddsloom.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from oddsloom.llm.robust_estimates import RobustEstimator
from oddsloom.sources.tables import create_small_df
from tests.llm import plain, plain_estimates
from tests.support import assert_rows, tuples


def _expected_base_rows(rows):
    counts = [plain.compute_base_counts(row[1]) for row in rows]
    return [
        (row[0], *c, c[0] < 50 or 100 * c[4] > 50 * c[0])
        for row, c in zip(rows, counts, strict=True)
    ]


def test_estimates_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    true_params = {
        "a": ([0, 0, 0], [[1, 0.8, 0], [0.8, 1, 0.3], [0, 0.3, 2]]),
        "b": ([9, -4, 2], np.diag([4, 1, 0.25])),
    }
    points = [
        (group, *point)
        for group, (centre, covariance) in true_params.items()
        for point in [
            *rng.multivariate_normal(centre, covariance, 3000),
            *rng.normal(20, 1, (1500, 3)),
        ]
    ]
    points += [("flat", 1.0, 2.0, 3.0)] * 5
    points_df = create_small_df(
        spark, points, "group string, x double, y double, z double"
    )
    estimator = RobustEstimator(dict.fromkeys("xyz", 0.01))
    estimates_df = estimator.fit(points_df)
    fitted_params = {
        row.group: (row.centre, np.reshape(row.precision, (3, 3)))
        for row in estimates_df.collect()
    }
    for group, (centre, covariance) in true_params.items():
        assert fitted_params[group][0] == pytest.approx(centre, abs=0.1)
        assert np.linalg.inv(fitted_params[group][1]) == pytest.approx(
            np.array(covariance), rel=0.2, abs=0.1
        )
    assert fitted_params["flat"][1] == pytest.approx(1e4 * np.eye(3))

    row = (
        points_df.join(estimates_df, "group")
        .selectExpr("*", f"{estimator.squared_distance} AS squared")
        .first()
    )
    offset = np.array([row.x, row.y, row.z]) - row.centre
    assert row.squared == pytest.approx(offset @ fitted_params[row.group][1] @ offset)


def test_uses_per_group_baselines_and_computes_counts_for_edge_cases(spark, odd_rows):
    rng = Random(2)
    # Synthetic texts: all caps is typical of one source but an outlier in the others, even when heavily duplicated.
    typical_rows = [
        (i, plain.generate_prose(rng, 150), "en", "web") for i in range(100)
    ]
    uppercase_rows = [
        (100 + i, plain.generate_prose(rng, 150).upper(), "en", "telex")
        for i in range(60)
    ]
    small_group_rows = [
        (200, plain.generate_prose(rng, 150), "en", "tiny"),
        (201, plain.generate_prose(rng, 150), "fi", None),
    ]
    outlier_rows = [(300 + i, uppercase_rows[0][1], "en", "web") for i in range(150)]
    outlier_rows += [
        (500, uppercase_rows[1][1], "fi", None),
        (501, typical_rows[0][1].replace(" ", " | "), "en", "tiny"),
    ]
    unique_words = " ".join(f"u{i}" for i in range(50))
    boundary_rows = [
        (600, unique_words),
        (601, unique_words[:-4]),
        (602, "a " * 50 + unique_words),
        (603, "a " * 51 + unique_words),
        (604, "a a a"),
    ]
    boundary_rows += [
        (605, "a a a a"),
        (606, "x\n\n \n \nx\nx\r\n<#>\nx"),
        (607, "a b c d a b c e b c d"),
    ]
    rows = (
        typical_rows
        + uppercase_rows
        + small_group_rows
        + outlier_rows
        + boundary_rows
        + odd_rows
    )
    results = apply_quality_rules(plain.documents(spark, rows)).toArrow()
    assert_rows(
        results.select(["doc_id", *COUNT_COLUMNS[:5], "base_failed"]),
        _expected_base_rows(rows),
    )
    decisions = tuples(results.select(["doc_id", "base_failed", "distance", "kept"]))
    assert all(
        (distance is None) == failed and is_kept in (False, not failed)
        for _, failed, distance, is_kept in decisions
    )
    kept_ids = {doc_id for doc_id, *_, is_kept in decisions if is_kept}
    assert kept_ids >= {
        row[0] for row in typical_rows + uppercase_rows + small_group_rows
    } | {None, 9001, 9005, 9007}
    assert not kept_ids & {row[0] for row in outlier_rows}


def test_extreme_repetition_ratio_alone_causes_rejection(spark):
    rng = Random(4)

    def generate_text_with_duplicate_lines(num_lines: int) -> str:
        """Return six long lines interleaved with ``num_lines`` copies of a one-word line."""
        lines = [" ".join(plain.generate_prose(rng, 60).split()) for _ in range(6)]
        return "\n".join(
            line + "\nmenu" * len(range(i, num_lines, 6))
            for i, line in enumerate(lines)
        )

    # Synthetic texts: typical prose, plus two whose only anomaly is their repeated lines or words.
    clean_texts = [
        *(plain.generate_prose(rng, 360) for _ in range(100)),
        generate_text_with_duplicate_lines(3),
    ]
    repeated_passage = " ".join(plain.generate_prose(rng, 130).split())
    repetitive_texts = [
        generate_text_with_duplicate_lines(15),
        f"{repeated_passage} {plain.generate_prose(rng, 100)} {repeated_passage}",
    ]
    results_df = apply_quality_rules(
        plain.documents(spark, enumerate(clean_texts + repetitive_texts)),
        max_repeat_percent=100,
    )
    expected = [
        (doc_id, False, doc_id < len(clean_texts))
        for doc_id in range(len(clean_texts + repetitive_texts))
    ]
    assert_rows(results_df.select("doc_id", "base_failed", "kept"), expected)


def _generate_punctuated_text(
    rng: Random, capitalised_ratio: float, full_stop_ratio: float
) -> str:
    """Generate 600 synthetic words, with the given fractions capitalised and ending in a full stop."""
    words = (
        plain.generate_prose(rng, 600).lower().replace(",", "").replace(".", "").split()
    )
    words = [
        word.capitalize() if i < capitalised_ratio * len(words) else word
        for i, word in enumerate(words)
    ]
    return " ".join(
        word + "." * (i < full_stop_ratio * len(words)) for i, word in enumerate(words)
    )


def test_rejects_multivariate_outlier_with_each_statistic_in_range(spark):
    rng = Random(5)
    ratios = [rng.gauss(0.5, 0.1) ** 2 for _ in range(300)]
    # Capitals and full stops are correlated in one source, and equally frequent but uncorrelated in the other.
    correlated_texts = [
        _generate_punctuated_text(rng, ratio, ratio) for ratio in ratios
    ]
    uncorrelated_texts = [
        _generate_punctuated_text(rng, *pair)
        for pair in zip(ratios, reversed(ratios), strict=True)
    ]
    outlier_text = _generate_punctuated_text(rng, 0.7**2, 0.3**2)
    baseline_stats = np.array(
        [plain_estimates.compute_text_statistics(text) for text in correlated_texts]
    )
    outlier_stats = plain_estimates.compute_text_statistics(outlier_text)
    assert (baseline_stats.min(axis=0) <= outlier_stats).all() and (
        outlier_stats <= baseline_stats.max(axis=0)
    ).all()

    rows = [(0, text, "en", "linked") for text in correlated_texts] + [
        (0, text, "en", "unlinked") for text in uncorrelated_texts
    ]
    results_df = apply_quality_rules(
        plain.documents(
            spark,
            [
                *rows,
                (1, outlier_text, "en", "linked"),
                (2, outlier_text, "en", "unlinked"),
            ],
        )
    )
    assert_rows(
        results_df.filter("NOT kept").select("doc_id", "judged_by"),
        [(1, '["en","linked"]')],
    )


def test_distances_match_reference_and_small_groups_shrink_toward_parent_groups(spark):
    rng = Random(6)
    sizes = {
        ("en", "web"): 400,
        ("en", "blog"): 40,
        ("en", "memo"): 10,
        ("fi", "web"): 20,
    }
    groups = [group for group, size in sizes.items() for _ in range(size)]
    texts = [
        plain.generate_prose(
            rng, rng.randint(200, 700), 50_000 if lang == "en" else 90_000
        )
        for lang, _ in groups
    ]
    points = np.array([plain_estimates.compute_text_statistics(text) for text in texts])
    rows = [
        (doc_id, text, *group)
        for doc_id, (text, group) in enumerate(zip(texts, groups, strict=True))
    ]
    results = (
        apply_quality_rules(plain.documents(spark, rows)).orderBy("doc_id").collect()
    )

    baseline_groups = dict(
        zip(sizes, ['["en","web"]', '["en","blog"]', '["en"]', "[]"], strict=True)
    )
    assert [result.judged_by for result in results] == [
        baseline_groups[group] for group in groups
    ]
    rollup_points = {
        group_key: [
            points[[group[:n] == group_key[:n] for group in groups]] for n in (2, 1, 0)
        ]
        for group_key in sizes
    }
    for use_shells, tolerance in ((True, 1e-6), (False, 0.1)):
        estimates = {
            group_key: plain_estimates.compute_blended_estimate(
                rollup_points[group_key], use_shells
            )
            for group_key in sizes
        }
        expected = [
            plain_estimates.distance(point, result.n_words, *estimates[group])
            for result, point, group in zip(results, points, groups, strict=True)
        ]
        assert [result.distance for result in results] == pytest.approx(
            expected, abs=tolerance
        )


def test_empty_table(no_documents):
    assert apply_quality_rules(no_documents).isEmpty()


def test_job_matches_reference_counts_and_agrees_with_labels(spark, sample_dir):
    results = jobs.quality_verdicts(spark, sample_dir).toArrow()
    rows = plain.read_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows(
        results.drop_columns(["kept", "distance", "judged_by"]),
        _expected_base_rows(rows),
    )
    label_by_id = dict(plain.read_rows(sample_dir, "labels", "doc_id", "quality"))
    decisions = tuples(results.select(["doc_id", "base_failed", "kept"]))
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        is_correct = [
            is_kept == label
            for doc_id, failed, is_kept in decisions
            if not failed and label_by_id.get(doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall
