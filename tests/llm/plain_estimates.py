"""NumPy reference implementations of the text statistics and their minimum covariance determinant (MCD) estimate."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tests.llm.plain import compute_base_counts

SPREADS = np.array([0.06, 0.04, 0.04, 0.7, 0.2, 0.2])
# For a 6-dimensional normal: the 97.5% chi-squared quantile, and the consistency factors for trimming to 97.5% and 50%.
RADIUS = 14.44937534
REWEIGHTED_FACTOR = 1.04926572
HALF_FACTOR = 1.78445586

Estimate = tuple[np.ndarray, np.ndarray]


def compute_text_statistics(text: str) -> np.ndarray:
    num_words, num_chars, num_symbols, num_duplicate_lines, num_repeated_words = (
        compute_base_counts(text)
    )
    non_whitespace = "".join(text.split())
    num_lines = sum(bool(line.strip()) for line in text.split("\n"))
    num_uppercase = sum(map(str.isupper, non_whitespace))
    num_non_letters = num_chars - sum(map(str.isalpha, non_whitespace))
    odds = [
        num_duplicate_lines / (num_lines - num_duplicate_lines),
        num_repeated_words / (num_words - num_repeated_words),
    ]
    sqrt_ratios = np.sqrt([num_symbols / num_chars, num_uppercase / num_chars])
    return np.array(
        [
            np.log(num_chars / num_words),
            *sqrt_ratios,
            np.log(num_non_letters / num_chars + 0.005),
            *np.sqrt(odds),
        ]
    )


def _squared_mahalanobis_distances(
    points: np.ndarray, centre: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    return ((points - centre) @ np.linalg.inv(covariance) * (points - centre)).sum(
        axis=-1
    )


def _nearest_half_weights(squared_distances: np.ndarray, binned: bool) -> np.ndarray:
    """Return weights selecting the nearest half. Ties at the cutoff (by bin if ``binned``) get fractional weights."""
    keys = (
        np.floor(16 * np.log2(squared_distances + 1e-9))
        if binned
        else squared_distances
    )
    num_closer = (keys < keys[:, None]).sum(axis=1)
    num_tied = (keys == keys[:, None]).sum(axis=1)
    return np.clip(((len(keys) + 7) // 2 - num_closer) / num_tied, 0, 1)


def estimate(points: np.ndarray, binned: bool) -> Estimate:
    quantiles = np.quantile(points, np.arange(21) / 20, axis=0, method="inverted_cdf")
    variances = ((quantiles[15] - quantiles[5]) / 1.349) ** 2
    tie_fraction = (np.diff(quantiles, axis=0) == 0).mean(axis=0)
    regularization = np.diag((SPREADS * np.clip(2 * tie_fraction, 0.01, 1)) ** 2)

    def fit_weighted(weights: np.ndarray, factor: float) -> Estimate:
        covariance = factor * np.cov(points.T, aweights=weights, bias=True)
        return (
            np.average(points, axis=0, weights=weights),
            covariance * (1 + np.eye(6) * 6 / 49) + regularization,
        )

    def run_concentration_steps(fit: Estimate) -> Estimate:
        previous_log_det = np.inf
        while True:
            fit = fit_weighted(
                _nearest_half_weights(
                    _squared_mahalanobis_distances(points, *fit), binned
                ),
                HALF_FACTOR,
            )
            log_det = np.linalg.slogdet(fit[1]).logabsdet
            if log_det >= previous_log_det - 0.02:
                return fit
            previous_log_det = log_det

    initial_fits = [
        fit_weighted(np.ones(len(points)), 1),
        (quantiles[10], np.diag(variances) + regularization),
    ]
    best_fit = min(
        map(run_concentration_steps, initial_fits),
        key=lambda fit: np.linalg.det(fit[1]),
    )
    return fit_weighted(
        _squared_mahalanobis_distances(points, *best_fit) <= RADIUS, REWEIGHTED_FACTOR
    )


def compute_blended_estimate(
    nested_groups: Sequence[np.ndarray], binned: bool, min_group_size: int = 50
) -> Estimate:
    """Estimate the first group's centre and covariance, shrinking small groups towards the broader ones that follow."""
    centre, covariance = estimate(nested_groups[0], binned)
    if len(nested_groups) == 1:
        return centre, covariance
    weight = min(1, len(nested_groups[0]) / min_group_size) ** 2
    parent_centre, parent_covariance = compute_blended_estimate(
        nested_groups[1:], binned, min_group_size
    )
    between_covariance = (
        weight * (1 - weight) * np.outer(centre - parent_centre, centre - parent_centre)
    )
    return (
        weight * centre + (1 - weight) * parent_centre,
        weight * covariance + (1 - weight) * parent_covariance + between_covariance,
    )


def distance(
    point: np.ndarray, num_words: int, centre: np.ndarray, covariance: np.ndarray
) -> float:
    length_scale = np.where([1, 0, 1, 1, 0, 0], min(1, num_words / 500) ** 0.5, 1)
    return float(
        np.sqrt(
            _squared_mahalanobis_distances(
                centre + (point - centre) * length_scale, centre, covariance
            )
        )
    )
