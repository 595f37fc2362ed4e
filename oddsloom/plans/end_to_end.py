"""End-to-end pipelines, from raw dump files or stored features to final results.

When rerun with the same output directory, a dump pipeline reuses its completed stages, provided that
the dump and the parameters are unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from oddsloom.churn.frame import ModelFrame, load_model_frame
from oddsloom.churn.reports import REPORTS, unpivot_report
from oddsloom.functions.expressions import named_columns
from oddsloom.ingest.loading import (
    DEFAULT_OPTIONS,
    LoadOptions,
    load_dump,
    build_dump_stages,
)
from oddsloom.models import linear, logistic
from oddsloom.models.evaluation import (
    class_report,
    confusion_matrix,
    regression_errors,
    with_split_errors,
)
from oddsloom.models.formulas import IDLE_DAYS, LABEL, LINEAR_PREDICTORS, LOGIT_MODELS
from oddsloom.models.splits import with_holdout
from oddsloom.plans.churn import churn_features
from oddsloom.plans.prediction import ENSEMBLES
from oddsloom.plans.profit import profits
from oddsloom.schemas import PROFITS
from oddsloom.session import run_concurrently
from oddsloom.sources.json_array import Dump, load_stored_dump
from oddsloom.sources.scratch import resolve_output_dir
from oddsloom.sources.stages import StageCheckpoints
from oddsloom.sources.tables import Tables, write_table
from oddsloom.study import DEFAULT_STUDY, StudyConfig


def dumps_to_profits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build and write the profit table from the raw dump, resuming from any checkpoints."""
    dump = load_stored_dump(Tables(spark, data_dir))
    return run_profits(dump, resolve_output_dir(spark, out_dir), options)


def dumps_to_churn_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Build the features, model frame and all fourteen models from the raw dump, resuming from any checkpoints."""
    dump = load_stored_dump(Tables(spark, data_dir))
    return run_churn_study(dump, resolve_output_dir(spark, out_dir), options, study)


def features_to_churn_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Generate the churn study's summaries, chart data and model fits from one stored feature table."""
    out_dir = resolve_output_dir(spark, out_dir)
    if features_dir is None:
        churn_features(spark, data_dir, out_dir, study)
    features = spark.read.parquet(
        Tables(spark, features_dir or out_dir).path("churn_features")
    )
    return write_churn_report(features, Tables(spark, data_dir).bets, out_dir, study)


def write_churn_report(
    features: DataFrame,
    bets: DataFrame,
    out_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Write the model frame, reports and ensemble results to ``out_dir``, overwriting any previous output.

    Return the values of all deterministic reports in long format.
    """
    spark = features.sparkSession
    output_tables = Tables(spark, out_dir)
    frame = ModelFrame.of_stored_features(features, bets, study)
    model_df = write_table(frame.final, output_tables.path("model_frame"))
    users = write_table(
        with_holdout(model_df, study.seed), output_tables.path("holdout_split")
    )

    def write_and_unpivot(
        name: str, key_columns: tuple[str, ...], df: DataFrame
    ) -> DataFrame:
        return unpivot_report(
            name, write_table(df, output_tables.path(name)), key_columns
        )

    def write_report(name: str) -> list[DataFrame]:
        return [write_and_unpivot(name, REPORTS[name].key, REPORTS[name].build(frame))]

    def write_logistic_reports() -> list[DataFrame]:
        fits = logistic.fit_numbered_logits(model_df, LABEL, LOGIT_MODELS)
        return [
            write_and_unpivot(
                "logit_coefficients",
                ("model", "term"),
                logistic.coefficient_table(spark, fits),
            ),
            write_and_unpivot(
                "logit_fit_stats", ("model",), logistic.fit_summary_table(spark, fits)
            ),
        ]

    def run_ensemble(name: str) -> list[DataFrame]:
        model = ENSEMBLES[name](users, seed=study.seed)
        predictions = write_table(
            with_split_errors(model.predict(users)), output_tables.path(name)
        )
        if model.target == LABEL:
            matrix = confusion_matrix(predictions.filter("split = 'test'"))
            matrix = write_table(matrix, output_tables.path("churn_confusion_matrix"))
            write_table(class_report(matrix), output_tables.path("churn_class_report"))
        return []

    jobs = [
        *(partial(run_ensemble, name) for name in ENSEMBLES),
        *(partial(write_report, name) for name in REPORTS),
    ]
    return reduce(
        DataFrame.unionByName,
        chain.from_iterable(run_concurrently(spark, *jobs, write_logistic_reports)),
    )


def run_profits(
    dump: Dump, out_dir: str, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Write a dump's bets, markets and profits to ``out_dir``, and return the profits."""
    stages = build_dump_stages(dump, options)
    tables = load_dump(dump, out_dir, ("bets", "contracts"), options, stages)
    stages.run(tables.path("profits"), lambda: profits(tables.spark, out_dir, out_dir))
    return tables.spark.read.schema(PROFITS).parquet(tables.path("profits"))


def run_churn_study(
    dump: Dump,
    out_dir: str,
    options: LoadOptions = DEFAULT_OPTIONS,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Write every stage of a dump's churn study to ``out_dir``, and return its summary metrics.

    ``exact_value`` holds the deterministic metrics, and ``learned_value`` the test-set RMSE
    of the randomised models.
    """
    load_stages = build_dump_stages(dump, options)
    tables = load_dump(dump, out_dir, options=options, stages=load_stages)
    spark = tables.spark
    stages = load_stages.depending_on(study)
    stages.run(
        tables.path("churn_features"),
        lambda: churn_features(spark, out_dir, out_dir, study),
    )
    features = spark.read.parquet(tables.path("churn_features"))
    frame = stages.table(
        tables.path("model_frame"),
        lambda: load_model_frame(tables, study, out_dir).final.drop("anchor"),
    )
    users = stages.table(
        tables.path("holdout_split"), lambda: with_holdout(frame, study.seed)
    )
    return _summary_metrics(features, users, _fit_models(users, tables, stages, study))


def _fit_models(
    users: DataFrame, tables: Tables, stages: StageCheckpoints, study: StudyConfig
) -> dict[str, DataFrame]:
    """Fit the five model families concurrently, and return their checkpointed results keyed by table name."""
    spark = tables.spark

    def checkpoint_tables(**builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        return {
            name: stages.table(tables.path(name), build)
            for name, build in builders.items()
        }

    def fit_logistic_models() -> dict[str, DataFrame]:
        get_fits = cache(
            lambda: logistic.fit_numbered_logits(users, LABEL, LOGIT_MODELS)
        )
        return checkpoint_tables(
            logit_coefficients=lambda: logistic.coefficient_table(spark, get_fits()),
            logit_fit_stats=lambda: logistic.fit_summary_table(spark, get_fits()),
        )

    def fit_linear_model() -> dict[str, DataFrame]:
        return checkpoint_tables(
            ols_coefficients=lambda: linear.coefficient_table(
                users, IDLE_DAYS, LINEAR_PREDICTORS
            ),
            ols_diagnostics=lambda: linear.diagnostics(
                users, IDLE_DAYS, LINEAR_PREDICTORS, "userId"
            ),
        )

    def fit_and_predict(name: str) -> DataFrame:
        model = ENSEMBLES[name](users, seed=study.seed)
        model.save(f"{tables.folder}/models/{name}")
        return model.predict(users)

    ensemble_jobs = [
        partial(checkpoint_tables, **{name: partial(fit_and_predict, name)})
        for name in ENSEMBLES
    ]
    family_results = run_concurrently(
        spark, fit_logistic_models, fit_linear_model, *ensemble_jobs
    )
    return {
        name: table for results in family_results for name, table in results.items()
    }


def _summary_metrics(
    features: DataFrame, users: DataFrame, results: dict[str, DataFrame]
) -> DataFrame:
    def select_metrics(
        df: DataFrame, measure: str, exact: str = "NULL", learned: str = "NULL"
    ) -> DataFrame:
        return df.select(
            *named_columns(
                measure=measure,
                exact_value=f"double({exact})",
                learned_value=f"double({learned})",
            )
        )

    counts = {
        "frame_users": "count(*)",
        "inactive_users": f"count_if({LABEL} = 1)",
        "test_users": "count_if(split = 'test')",
    }
    metric_dfs = [
        select_metrics(features, "'feature_users'", exact="count(*)"),
        select_metrics(
            users.select(*named_columns(counts)).unpivot([], list(counts), "name", "n"),
            "name",
            exact="n",
        ),
        select_metrics(
            results["logit_fit_stats"], "concat('logit_', model)", exact="pseudo_r2"
        ),
        select_metrics(results["ols_diagnostics"], "'ols_r2'", exact="r2"),
    ]
    for name in ENSEMBLES:
        errors = regression_errors(results[name].filter("split = 'test'"))
        metric_dfs.append(select_metrics(errors, f"'{name}'", learned="rmse"))
    return reduce(DataFrame.unionByName, metric_dfs)
