"""Tail probabilities and quantiles for scalar test statistics.

The special functions come from Apache Commons Math, which is bundled with Spark.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import SparkSession

_QUANTILE_ACCURACY = 1e-14


def _commons_math():
    return SparkSession.active().sparkContext._jvm.org.apache.commons.math3


def normal_two_sided_p_value(z: float) -> float:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return math.erfc(abs(z) / math.sqrt(2))


def normal_quantile(probability: float) -> float:
    """Return the quantile of the standard normal distribution."""
    return NormalDist().inv_cdf(probability)


def chi_squared_upper_tail(statistic: float, dof: int) -> float:
    """Return the upper-tail probability of the chi-squared distribution."""
    return _commons_math().special.Gamma.regularizedGammaQ(
        dof / 2, max(float(statistic), 0.0) / 2
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the quantile of the chi-squared distribution."""
    chi_squared = _commons_math().distribution.ChiSquaredDistribution(
        float(dof), _QUANTILE_ACCURACY
    )
    return chi_squared.inverseCumulativeProbability(probability)


def f_upper_tail(statistic: float, dof_model: int, dof_residual: int) -> float:
    """Return the upper-tail probability of the F distribution."""
    beta = _commons_math().special.Beta
    explained = dof_model * max(float(statistic), 0.0)
    total = explained + dof_residual
    if statistic < 1:
        return 1 - beta.regularizedBeta(
            explained / total, dof_model / 2, dof_residual / 2
        )
    return beta.regularizedBeta(dof_residual / total, dof_residual / 2, dof_model / 2)


def student_t_two_sided_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value of ``t`` under Student's t distribution."""
    return f_upper_tail(t * t, 1, dof)


def student_t_quantile(probability: float, dof: int) -> float:
    """Return the quantile of Student's t distribution."""
    t_distribution = _commons_math().distribution.TDistribution(
        float(dof), _QUANTILE_ACCURACY
    )
    return t_distribution.inverseCumulativeProbability(probability)
