"""Jobs that fit and apply the logistic and linear regression models of churn.

Features are computed on demand unless ``features_dir`` points to a directory of precomputed features.
If ``predictors`` is given, a job fits a model on those predictors instead of its default models.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from oddsloom.activity.examples import EXAMPLE_FEATURES, build_daily_examples
from oddsloom.churn.backtest import run_backtest, month_starts
from oddsloom.churn.frame import load_betting_cohort, load_model_frame
from oddsloom.churn.outcomes import summarize_recent_resolutions, with_realised_profit
from oddsloom.functions.expressions import named_columns
from oddsloom.models import evaluation, linear, logistic
from oddsloom.models.formulas import (
    CLASSIFIER_PREDICTORS,
    IDLE_DAYS,
    LABEL,
    LINEAR_PREDICTORS,
    LOGIT_MODELS,
    REGRESSOR_PREDICTORS,
    USABLE_LOGIT_MODELS,
)
from oddsloom.models.selection import compare_subsets
from oddsloom.models.splits import with_holdout
from oddsloom.models.store import load_logit, save_logit
from oddsloom.session import run_concurrently
from oddsloom.sources.scratch import materialize, resolve_output_dir
from oddsloom.sources.tables import Tables, create_small_df, write_table
from oddsloom.study import DEFAULT_STUDY, StudyConfig
from oddsloom.topics.interests import build_tag_profiles, compute_tag_supply

# Terms of the extended model, which adds profit, topic and market outcome features to betting activity.
EXTENDED_TERMS = {
    "betting_days": "bettingDaysLast30Days",
    "log_bets": "log1p(numBetsLast30Days)",
    "log_profit": "coalesce(sign(realised_profit) * log1p(abs(realised_profit)), 0D)",
    "tag_entropy": "tag_entropy",
    "log_open": "log1p(coalesce(num_open, 0))",
    "log_cancelled": "log1p(num_cancelled)",
    "log_against": "log1p(num_against)",
}
BACKTEST_DATES = month_starts(date(2022, 2, 1), date(2024, 6, 1))


def _resolve_models(
    predictors: Sequence[str], default_models: logistic.NumberedModels
) -> logistic.NumberedModels:
    return {1: tuple(predictors)} if predictors else default_models


def logit_coefficients(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
    predictors: Sequence[str] = (),
) -> DataFrame:
    """Fit the ten logistic models of inactivity, and return their coefficients with uncertainty estimates."""
    users = load_model_frame(
        Tables(spark, data_dir), study, features_dir, predictors
    ).final
    fits = logistic.fit_numbered_logits(
        users, LABEL, _resolve_models(predictors, LOGIT_MODELS)
    )
    return logistic.coefficient_table(spark, fits)


def logit_fit_stats(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
    predictors: Sequence[str] = (),
) -> DataFrame:
    """Compare the ten logistic models by likelihood, pseudo R-squared and significance."""
    users = load_model_frame(
        Tables(spark, data_dir), study, features_dir, predictors
    ).final
    return logistic.fit_summary_table(
        spark,
        logistic.fit_numbered_logits(
            users, LABEL, _resolve_models(predictors, LOGIT_MODELS)
        ),
    )


def logit_cross_validation(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
    predictors: Sequence[str] = (),
) -> DataFrame:
    """Compare the usable logistic models with five-fold cross-validation."""
    users = load_model_frame(
        Tables(spark, data_dir), study, features_dir, predictors
    ).final
    return evaluation.cross_validate_logits(
        users, LABEL, _resolve_models(predictors, USABLE_LOGIT_MODELS)
    )


def logit_roc_curve(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
    predictors: Sequence[str] = CLASSIFIER_PREDICTORS,
) -> DataFrame:
    """Compute the risk model's ROC curve over all classification thresholds."""
    users = load_model_frame(
        Tables(spark, data_dir), study, features_dir, predictors
    ).final
    fit = logistic.fit_logit(users, LABEL, predictors)
    return evaluation.roc_curve(
        users.select(*named_columns(actual=LABEL, probability=fit.probability))
    )


def risk_calibration(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
    predictors: Sequence[str] = CLASSIFIER_PREDICTORS,
) -> DataFrame:
    """Evaluate the calibration of the risk model's predicted probabilities on the test set."""
    users = load_model_frame(
        Tables(spark, data_dir), study, features_dir, predictors
    ).final
    users = materialize(with_holdout(users, study.seed))
    fit = logistic.fit_logit(users.filter("split = 'train'"), LABEL, predictors)
    test_predictions = users.filter("split = 'test'").select(
        *named_columns(actual=LABEL, probability=fit.probability)
    )
    return evaluation.calibration(test_predictions)


def churn_risk_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
    predictors: Sequence[str] = CLASSIFIER_PREDICTORS,
) -> DataFrame:
    """Fit and save the risk model, then reload it and write a risk score for every active user."""
    output_tables = Tables(spark, resolve_output_dir(spark, out_dir))
    model_frame = load_model_frame(
        Tables(spark, data_dir), study, features_dir, predictors
    )
    save_logit(
        spark,
        logistic.fit_logit(model_frame.final, LABEL, predictors),
        output_tables.path("risk_model"),
    )
    model = load_logit(spark, output_tables.path("risk_model"))
    active_users = model_frame.joined.filter(
        f"{IDLE_DAYS} < {study.inactive_after_days}"
    )
    scores = active_users.select(
        "userId", IDLE_DAYS, *named_columns(risk=model.probability)
    )
    return write_table(scores, output_tables.path("risk_scores"))


def churn_backtest(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    dates: Sequence[date] = BACKTEST_DATES,
    predictors: Sequence[str] = CLASSIFIER_PREDICTORS,
) -> DataFrame:
    """Backtest the risk model on historical dates, checking whether the scored users later became inactive."""
    return run_backtest(Tables(spark, data_dir).history, dates, study, predictors)


def extended_logit(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Test whether profit, topics and market outcomes predict inactivity, controlling for betting activity."""
    tables = Tables(spark, data_dir)
    bets = tables.bets
    contracts = tables.contracts
    window_days = max(study.windows)
    cohort = load_betting_cohort(tables, study, features_dir)

    def build_topic_features() -> DataFrame:
        profiles = materialize(build_tag_profiles(bets, contracts, cohort, window_days))
        supply = compute_tag_supply(profiles, contracts, window_days).select(
            "userId", "num_open"
        )
        return profiles.select("userId", "tag_entropy").join(supply, "userId", "left")

    def build_outcome_features() -> DataFrame:
        resolutions = summarize_recent_resolutions(bets, contracts, cohort, window_days)
        return materialize(
            with_realised_profit(cohort, bets, contracts).join(resolutions, "userId")
        )

    topic_features, outcome_features = run_concurrently(
        spark, build_topic_features, build_outcome_features
    )
    users = outcome_features.join(topic_features, "userId")
    fit = logistic.fit_logit(
        users.select(LABEL, *named_columns(EXTENDED_TERMS)), LABEL, list(EXTENDED_TERMS)
    )
    return create_small_df(
        spark, fit.coefficient_rows(), logistic.COEFFICIENT_COLUMNS
    ).drop("ci_low", "ci_high")


def history_inactivity_model(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    train_before: date = date(2024, 3, 1),
    score_from: date = date(2024, 4, 1),
) -> DataFrame:
    """Train an inactivity model on betting days before ``train_before``, and score those from ``score_from`` on.

    The gap between the two dates prevents label leakage: every training label is known before scoring starts.
    """
    log_features = named_columns({name: f"log1p({name})" for name in EXAMPLE_FEATURES})
    examples = build_daily_examples(Tables(spark, data_dir).history, study)
    examples = materialize(examples.select("userId", "bet_date", LABEL, *log_features))
    fit = logistic.fit_logit(
        examples.filter(f"bet_date < DATE '{train_before}'"), LABEL, EXAMPLE_FEATURES
    )
    return examples.filter(f"bet_date >= DATE '{score_from}'").select(
        "userId", "bet_date", LABEL, *named_columns(probability=fit.probability)
    )


def ols_coefficients(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
    predictors: Sequence[str] = LINEAR_PREDICTORS,
) -> DataFrame:
    """Fit the linear model of idle days, and return its coefficients with uncertainty estimates."""
    users = load_model_frame(
        Tables(spark, data_dir), study, features_dir, predictors
    ).final
    return linear.coefficient_table(users, IDLE_DAYS, predictors)


def ols_diagnostics(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
    predictors: Sequence[str] = LINEAR_PREDICTORS,
) -> DataFrame:
    """Report goodness of fit and residual diagnostics for the linear model of idle days."""
    users = load_model_frame(
        Tables(spark, data_dir), study, features_dir, predictors
    ).final
    return linear.diagnostics(users, IDLE_DAYS, predictors, order_by="userId")


def predictor_collinearity(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
    predictors: Sequence[str] = REGRESSOR_PREDICTORS,
) -> DataFrame:
    """Measure multicollinearity with each predictor's variance inflation factor (VIF)."""
    users = load_model_frame(
        Tables(spark, data_dir), study, features_dir, predictors
    ).final
    return linear.variance_inflation(users, predictors)


def predictor_selection(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
    predictors: Sequence[str] = REGRESSOR_PREDICTORS,
) -> DataFrame:
    """Compare logistic and linear model fits across all subsets of the candidate predictors."""
    users = load_model_frame(
        Tables(spark, data_dir), study, features_dir, predictors
    ).final
    return compare_subsets(users, LABEL, IDLE_DAYS, predictors)
