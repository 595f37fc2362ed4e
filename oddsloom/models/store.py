"""Save and load fitted logistic models as small Parquet tables, which any engine can read."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import SparkSession

from oddsloom.models.logistic import LogitFit
from oddsloom.sources.tables import create_small_df, write_table

_LOGIT_SCHEMA = (
    "predictors array<string>, n bigint, positives bigint,"
    " coefficients array<double>, std_errors array<double>, log_likelihood double"
)


def save_logit(spark: SparkSession, fit: LogitFit, path: str) -> None:
    """Overwrite ``path`` with the model, even if it has no estimates."""
    write_table(create_small_df(spark, [astuple(fit)], _LOGIT_SCHEMA), path)


def load_logit(spark: SparkSession, path: str) -> LogitFit:
    """Load a model written by :func:`save_logit`."""
    row = spark.read.schema(_LOGIT_SCHEMA).parquet(path).first()
    return LogitFit(
        *(tuple(value) if isinstance(value, list) else value for value in row)
    )
