"""Model evaluation: regression metrics, confusion matrices, ROC curves and cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsloom.functions.expressions import named_columns, ratio_or_zero
from oddsloom.models.logistic import (
    LogitModel,
    NumberedModels,
    fit_logits,
    sigmoid,
    neg_log_sigmoid,
)
from oddsloom.models.splits import with_folds
from oddsloom.operators.running import over_clause, with_preceding_aggregates
from oddsloom.sources.scratch import materialize
from oddsloom.sources.tables import create_small_df

_CLASSES = (0, 1)


def regression_errors(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute ``rmse`` and ``r2`` of ``prediction`` against ``actual`` for each group."""
    mse = "avg(pow(CAST(actual AS DOUBLE) - prediction, 2))"
    return predictions.groupBy(*keys).agg(
        *named_columns(
            rmse=f"sqrt({mse})", r2=f"1 - try_divide({mse}, var_pop(actual))"
        )
    )


def with_split_errors(predictions: DataFrame) -> DataFrame:
    """Add each split's ``rmse`` and ``r2`` to its rows. With only two splits, the metrics are broadcast."""
    predictions = materialize(predictions)
    split_metrics = F.broadcast(regression_errors(predictions, "split"))
    return predictions.join(split_metrics, "split").select(
        *predictions.columns, "rmse", "r2"
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count users by ``actual`` and ``predicted`` class. Always returns four rows."""
    cells = ", ".join(
        f"struct({actual}Y AS actual, {predicted}Y AS predicted,"
        f" count_if(actual = {actual} AND prediction = {predicted}) AS num_users)"
        for actual, predicted in product(_CLASSES, _CLASSES)
    )
    return predictions.select(*named_columns(cells=f"array({cells})")).selectExpr(
        "inline(cells)"
    )


def class_report(matrix: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1, plus accuracy and averages, from a :func:`confusion_matrix`."""
    count_cols = ("support", "num_predicted", "num_correct")
    count_aggs = {name: f"sum({name})" for name in count_cols}
    score_exprs = {
        "precision_score": ratio_or_zero("num_correct", "num_predicted"),
        "recall_score": ratio_or_zero("num_correct", "support"),
        "f1_score": ratio_or_zero("2 * num_correct", "support + num_predicted"),
    }
    score_aggs = {name: f"""CASE label
            WHEN 'accuracy' THEN {ratio_or_zero("sum(num_correct)", "sum(support)")}
            WHEN 'weighted avg' THEN {ratio_or_zero(f"sum({score} * support)", "sum(support)")}
            ELSE avg({score}) END""" for name, score in score_exprs.items()}
    unpivot_expr = f"""stack(2,
        actual, num_users, 0L, IF(actual = predicted, num_users, 0L),
        predicted, 0L, num_users, 0L) AS (class, {", ".join(count_cols)})"""
    label_expr = (
        "explode(array(CAST(class AS STRING), 'accuracy', 'macro avg', 'weighted avg'))"
    )
    return (
        matrix.selectExpr(unpivot_expr)
        .groupBy("class")
        .agg(*named_columns(count_aggs))
        .select("*", *named_columns(label=label_expr))
        .groupBy("label")
        .agg(*named_columns(count_aggs | score_aggs))
    )


def roc_curve(predictions: DataFrame) -> DataFrame:
    """Compute confusion counts and rates at each whole-percent ``probability`` threshold.

    Each user is counted once, in the bucket of the highest threshold they reach. The 101 bucket
    counts are then summed cumulatively in descending order.
    """
    bucketed = predictions.select(
        *named_columns(cutoff_pct="CAST(floor(probability * 100) AS INT)"), "actual"
    )
    thresholds = predictions.sparkSession.range(0, 101, numPartitions=1)
    cumulative_window = over_clause([], ["cutoff_pct DESC"])
    return (
        bucketed.unionByName(
            thresholds.selectExpr("CAST(id AS INT) AS cutoff_pct"), True
        )
        .filter("cutoff_pct IS NOT NULL")
        .groupBy("cutoff_pct")
        .agg(
            *named_columns(
                positives="count_if(actual = 1)", negatives="count_if(actual = 0)"
            )
        )
        .select(
            "cutoff_pct",
            *named_columns(
                tp=f"sum(positives) {cumulative_window}",
                fp=f"sum(negatives) {cumulative_window}",
                fn=f"sum(positives) {over_clause([])} - sum(positives) {cumulative_window}",
                tn=f"sum(negatives) {over_clause([])} - sum(negatives) {cumulative_window}",
            ),
        )
        .filter("tp + fp + fn + tn > 0")
        .select(
            "*",
            *named_columns(
                recall_score=ratio_or_zero("tp", "tp + fn"),
                false_positive_rate=ratio_or_zero("fp", "fp + tn"),
                precision_score=ratio_or_zero("tp", "tp + fp"),
                f1_score=ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
            ),
        )
    )


def calibration(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean ``probability`` and observed positive rate for each non-empty, equal-width bin."""
    bin_expr = f"CAST(least(floor(probability * {num_bins}), {num_bins - 1}) AS INT)"
    return (
        predictions.filter("probability IS NOT NULL")
        .groupBy(*named_columns(band=bin_expr))
        .agg(
            *named_columns(
                num_users="count(*)",
                expected_rate="avg(probability)",
                observed_rate="avg(actual)",
                std_err="sqrt(sum(probability * (1 - probability))) / count(*)",
            )
        )
    )


def probability_scores(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute log loss, Brier score and exact AUC of ``log_odds`` against the 0/1 ``actual`` for each group.

    AUC is computed from ranks, which avoids a pairwise comparison of users.
    """
    counts_by_score = (
        predictions.filter("log_odds IS NOT NULL")
        .groupBy(*keys, "log_odds")
        .agg(
            *named_columns(
                hits="sum(CAST(actual AS DOUBLE))", misses="sum(1D - actual)"
            )
        )
    )

    def mean_loss_expr(positive_loss: str, negative_loss: str) -> str:
        return f"sum(hits * {positive_loss} + misses * {negative_loss}) / sum(hits + misses)"

    return (
        with_preceding_aggregates(
            counts_by_score, keys, ["log_odds"], sums={"misses_below": "misses"}
        )
        .groupBy(*keys)
        .agg(
            *named_columns(
                log_loss=mean_loss_expr(
                    neg_log_sigmoid("log_odds"), neg_log_sigmoid("-log_odds")
                ),
                brier=mean_loss_expr(
                    f"pow({sigmoid('-log_odds')}, 2)", f"pow({sigmoid('log_odds')}, 2)"
                ),
                auc="try_divide(sum(hits * (misses_below + misses / 2)), sum(hits) * sum(misses))",
            )
        )
    )


def cross_validate_logits(
    users: DataFrame, label_col: str, models: NumberedModels, num_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation and return the held-out metrics for each model and fold."""
    feature_cols = sorted(
        {name for predictors in models.values() for name in predictors}
    )
    users_with_folds = materialize(
        with_folds(users.select("userId", label_col, *feature_cols), num_folds)
    )
    model_folds = list(product(models, range(num_folds)))
    model_specs = [
        LogitModel(models[model_id], f"fold <> {fold}")
        for model_id, fold in model_folds
    ]
    fits = dict(
        zip(
            model_folds,
            fit_logits(users_with_folds, label_col, model_specs),
            strict=True,
        )
    )

    def held_out_score_expr(model_id: int) -> str:
        cases = (
            f"WHEN {fold} THEN {fits[model_id, fold].log_odds}"
            for fold in range(num_folds)
        )
        return f"{model_id}, CASE fold {' '.join(cases)} END"

    predictions = users_with_folds.selectExpr(
        f"stack({len(models)}, {', '.join(map(held_out_score_expr, models))}) AS (model, log_odds)",
        "fold",
        f"{label_col} AS actual",
    )
    fold_sizes = dict(users_with_folds.groupBy("fold").count().collect())
    report = create_small_df(
        users.sparkSession,
        [(model_id, fold, fold_sizes.get(fold, 0)) for model_id, fold in model_folds],
        "model int, fold int, n_test bigint",
    )
    return report.join(
        probability_scores(predictions, ["model", "fold"]), ["model", "fold"], "left"
    )
