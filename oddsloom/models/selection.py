"""Model selection: predictor subsets by information criteria, and tree depth by validation error."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsloom.functions.expressions import named_columns
from oddsloom.models.evaluation import regression_errors
from oddsloom.models.linear import fit_least_squares
from oddsloom.models.logistic import LogitModel, fit_logits
from oddsloom.models.splits import with_folds
from oddsloom.models.trees import TreeClassifier, TreeModel
from oddsloom.operators.moments import compute_moments
from oddsloom.operators.running import over_clause
from oddsloom.session import run_concurrently
from oddsloom.sources.scratch import materialize
from oddsloom.sources.tables import create_small_df

# The number of subsets doubles with each candidate predictor.
MAX_CANDIDATES = 12


def compare_subsets(
    users: DataFrame, label: str, target: str, candidates: Sequence[str]
) -> DataFrame:
    """Fit a logistic model of ``label`` and a linear model of ``target`` on every subset of ``candidates``.

    The logistic models share each pass over the users, and the linear models share a single pass. ``bic_gap`` is
    the difference from the lowest BIC in the family. Metrics are null for a model without a unique finite MLE.
    """
    candidates = sorted(set(candidates))
    if len(candidates) > MAX_CANDIDATES:
        raise ValueError(
            f"at most {MAX_CANDIDATES} candidates can be compared, got {len(candidates)}"
        )
    subsets = [
        subset
        for size in range(len(candidates) + 1)
        for subset in combinations(candidates, size)
    ]
    users = users.dropna(subset=[label, target, *candidates])
    moments = compute_moments(users, [*candidates, target])
    fits = {
        "logit": fit_logits(users, label, [LogitModel(subset) for subset in subsets]),
        "ols": [fit_least_squares(moments.of([*subset, target])) for subset in subsets],
    }

    def compute_metrics(fit: object, num_terms: int) -> tuple:
        if fit is None or fit.log_likelihood is None:
            return None, None, None
        deviance = -2 * fit.log_likelihood
        return (
            fit.log_likelihood,
            2 * num_terms + deviance,
            num_terms * math.log(moments.n) + deviance,
        )

    rows = [
        (
            family,
            "+".join(subset),
            len(subset),
            moments.n,
            *compute_metrics(fit, len(subset) + 1),
        )
        for family in fits
        for subset, fit in zip(subsets, fits[family], strict=True)
    ]
    base_schema = "family string, predictors string, num_predictors int, n bigint"
    metrics_df = create_small_df(
        users.sparkSession,
        rows,
        f"{base_schema}, log_likelihood double, aic double, bic double",
    )
    return metrics_df.select(
        "*", *named_columns(bic_gap=f"bic - min(bic) {over_clause(['family'])}")
    )


def compare_depths(
    users: DataFrame,
    trainers: Mapping[str, Callable[..., TreeModel]],
    depths: Sequence[int],
) -> DataFrame:
    """Train each model at each depth, and flag its depth with the lowest validation error as ``chosen``.

    Every fifth training user, ordered by id, is held out for validation, and the rest form the ``fit`` split. The
    result has one row per model, depth and user, with the ``rmse`` of the user's split.
    """
    train_df = with_folds(users.filter("split = 'train'"))
    train_df = train_df.withColumn(
        "split", F.expr("IF(fold = 0, 'validation', split)")
    ).drop("fold")
    users = materialize(train_df.unionByName(users.filter("split <> 'train'")))

    def train_and_predict(name: str, depth: int) -> DataFrame:
        model = trainers[name](users, depth=depth)
        scored = model.predict(users).select(
            *named_columns(model=f"'{name}'", max_depth=str(depth), userId="userId"),
            *named_columns(
                split="IF(split = 'train', 'fit', split)", actual="bigint(actual)"
            ),
            *named_columns(
                prediction=(
                    "probability" if isinstance(model, TreeClassifier) else "prediction"
                )
            ),
        )
        return materialize(scored)

    jobs = (
        partial(train_and_predict, *params)
        for params in product(trainers, sorted(set(depths)))
    )
    scored = reduce(DataFrame.unionByName, run_concurrently(users.sparkSession, *jobs))
    group_cols = ["model", "max_depth", "split"]
    best_expr = f"min(IF(split = 'validation', struct(rmse, max_depth), NULL)) {over_clause(['model'])}"
    errors = regression_errors(scored, *group_cols).select(
        *group_cols,
        "rmse",
        *named_columns(chosen=f"max_depth = ({best_expr}).max_depth"),
    )
    valid_predictions = scored.filter("prediction IS NOT NULL")
    return valid_predictions.join(F.broadcast(errors), group_cols).select(
        *scored.columns, "rmse", "chosen"
    )
