from __future__ import annotations

import json
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import GBTRegressionModel

from oddsloom import cli
from oddsloom.models.formulas import LINEAR_PREDICTORS, USABLE_LOGIT_MODELS
from oddsloom.plans import churn_sql, end_to_end, end_to_end_sql, exploration_sql
from oddsloom.plans.catalog import JOBS
from tests import textbook
from tests.support import (
    DAY,
    NOW,
    assert_rows,
    bet,
    get_file_mtimes,
    market,
    query,
    stop_before_marker,
    tuples,
    write_tables,
)


def test_interrupted_profit_run_reuses_completed_stages(spark, awkward_dir, tmp_path):
    with stop_before_marker("contracts.parquet"):
        end_to_end.dumps_to_profits(spark, awkward_dir, str(tmp_path))
    bet_mtimes, contract_mtimes = (
        get_file_mtimes(tmp_path / f"{name}.parquet") for name in ("bets", "contracts")
    )
    resumed_df = end_to_end.dumps_to_profits(spark, awkward_dir, str(tmp_path))
    assert_rows(resumed_df, query(awkward_dir, end_to_end_sql.DUMPS_TO_PROFITS))
    assert get_file_mtimes(tmp_path / "bets.parquet") == bet_mtimes
    assert get_file_mtimes(tmp_path / "contracts.parquet") != contract_mtimes


def test_interrupted_study_resumes_and_matches_reference_implementation(
    spark, sample_dir, tmp_path
):
    with stop_before_marker("model_frame.parquet"):
        end_to_end.dumps_to_churn_study(spark, sample_dir, str(tmp_path))
    feature_mtimes = get_file_mtimes(tmp_path / "churn_features.parquet")
    rows = end_to_end.dumps_to_churn_study(spark, sample_dir, str(tmp_path)).collect()
    assert get_file_mtimes(tmp_path / "churn_features.parquet") == feature_mtimes

    def query_dump(sql: str):
        return query(
            sample_dir, f"WITH {end_to_end_sql.DUMP_AS_HISTORY_CTES} FROM ({sql})"
        ).to_pandas()

    def pseudo_r2(predictors) -> float | None:
        return textbook.pseudo_r_squared(
            textbook.build_design_matrix(users, predictors), users.inactive
        )

    users = query_dump(churn_sql.MODEL_FRAME)
    residuals = textbook.ols_residuals(
        textbook.build_design_matrix(users, LINEAR_PREDICTORS), users.daysSinceLastBet
    )
    tree_models = ["forest_regressor", "boosted_regressor", "forest_classifier"]
    expected = {
        "feature_users": len(query_dump(churn_sql.CHURN_FEATURES)),
        "frame_users": len(users),
        "inactive_users": int((users.inactive == 1).sum()),
        "test_users": math.ceil(len(users) / 5),
        **{
            f"logit_{n}": pseudo_r2(predictors)
            for n, predictors in USABLE_LOGIT_MODELS.items()
        },
        "ols_r2": textbook.r_squared(users.daysSinceLastBet, residuals),
        **dict.fromkeys(["logit_10", *tree_models]),
    }
    assert len(rows) == 18 and {
        row.measure: row.exact_value for row in rows
    } == pytest.approx(expected)
    rmse_by_model = {
        row.measure: row.learned_value for row in rows if row.learned_value is not None
    }
    assert rmse_by_model.keys() == set(tree_models)
    for name, rmse in rmse_by_model.items():
        test_pdf = (
            spark.read.parquet(f"{tmp_path}/{name}.parquet")
            .where("split = 'test'")
            .toPandas()
        )
        assert rmse == pytest.approx(
            np.sqrt(np.mean((test_pdf.actual - test_pdf.prediction) ** 2))
        )

    assert (
        GBTRegressionModel.load(f"{tmp_path}/models/boosted_regressor").getNumTrees
        == 100
    )

    output_mtimes = get_file_mtimes(tmp_path)
    assert_rows(end_to_end.dumps_to_churn_study(spark, sample_dir, str(tmp_path)), rows)
    assert get_file_mtimes(tmp_path) == output_mtimes


def test_study_on_empty_dump_returns_zero_counts_and_null_metrics(spark, empty_dir):
    rows = end_to_end.dumps_to_churn_study(spark, empty_dir).collect()
    assert len(rows) == 18
    assert all(
        row[1:] == (0 if row.measure.endswith("_users") else None, None) for row in rows
    )


def test_cli_builds_report_from_dump_files(spark, tmp_path, capsys):
    bets_path = tmp_path / "bets.json"
    contracts_path = tmp_path / "contracts.json"
    out_dir = str(tmp_path / "out")
    contracts_path.write_text(json.dumps([market()], indent=2))
    for num_bets in (1, 2):
        bets_path.write_text(json.dumps([bet(time=NOW - DAY)] * num_bets))
        cli.main(
            [
                "dump",
                "profits",
                "--bets",
                str(bets_path),
                "--contracts",
                str(contracts_path),
                "--out",
                out_dir,
            ]
        )
        assert_rows(
            spark.read.parquet(f"{out_dir}/profits.parquet").select("profit"),
            [(float(num_bets),)],
        )
    cli.main(
        [
            "run",
            "user_lifespan",
            "--data",
            out_dir,
            "--out",
            out_dir,
            "--as-of",
            "2024-08-06",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{out_dir}/user_lifespan.parquet").select(
            "daysSinceLastBet"
        ),
        [(32,)],
    )
    assert "inCohort" in capsys.readouterr().out


def test_cli_load_via_ndjson_matches_direct_load(spark, tmp_path):
    bets_path = tmp_path / "bets.json"
    bets_path.write_text(json.dumps([bet(), bet("v"), {"no": "bet"}], indent=1))
    cli.main(
        ["dump", "tables", "--bets", str(bets_path), "--out", f"{tmp_path}/direct"]
    )
    cli.main(["dump", "ndjson", "--bets", str(bets_path), "--out", str(tmp_path)])
    cli.main(
        [
            "load",
            "bets",
            f"{tmp_path}/ndjson/kind=bets",
            "--out",
            f"{tmp_path}/stepwise",
        ]
    )
    direct_df = spark.read.parquet(f"{tmp_path}/direct/bets.parquet")
    stepwise_df = spark.read.parquet(f"{tmp_path}/stepwise/bets.parquet")
    assert direct_df.count() == 2
    assert_rows(stepwise_df, direct_df)


def test_cli_lists_jobs_and_reports_missing_file_arguments(capsys):
    cli.main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    with pytest.raises(SystemExit):
        cli.main(["dump", "profits", "--bets", "bets.json", "--out", "out"])
    assert "--contracts" in capsys.readouterr().err


def test_cli_writes_every_result_and_reuses_stored_features(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", bets=[bet(time=NOW - 40 * DAY)], contracts=[market()]
    )
    out_dir = str(tmp_path / "out")

    def run_job(job: str, *options: str, data_dir: str = data_dir):
        cli.main(
            ["run", job, "--data", data_dir, "--out", out_dir, "--show", "0", *options]
        )
        return spark.read.parquet(f"{out_dir}/{job}.parquet")

    assert (
        "inactive" in run_job("model_frame").columns
        and run_job("profits_integer_money").count() == 1
    )
    assert_rows(
        run_job("class_balance", "--features", out_dir, data_dir="nowhere"),
        [("cohort", 1, 1, 1.0)],
    )
    with pytest.raises(Exception, match="not those of 2024-07-09"):
        run_job("class_balance", "--features", out_dir, "--as-of", "2024-07-09")
    with pytest.raises(SystemExit):
        run_job("profits", "--depth", "3")
    refreshed_df = run_job("churn_features_refresh", "--as-of", "2024-07-10")
    assert_rows(
        refreshed_df.select("daysSinceLastBet", "previousDaysSinceLastBet"), [(44, 40)]
    )


def test_churn_report_uses_provided_feature_table(spark, sample_dir, tmp_path):
    pq.write_table(
        query(sample_dir, churn_sql.CHURN_FEATURES), tmp_path / "churn_features.parquet"
    )
    (tmp_path / "bets.parquet").symlink_to(f"{sample_dir}/bets.parquet")
    report_df = end_to_end.features_to_churn_report(
        spark, str(tmp_path), f"{tmp_path}/out", features_dir=str(tmp_path)
    )
    rows = tuples(report_df)
    metrics = {row[:3]: row[3] for row in rows}
    assert len(metrics) == len(rows) and len({name for name, _, _ in metrics}) == 14
    for stage, inactive, num_users, share in tuples(
        query(sample_dir, exploration_sql.CLASS_BALANCE)
    ):
        assert metrics["class_balance", f"{stage}|{inactive}", "num_users"] == num_users
        assert metrics[
            "class_balance", f"{stage}|{inactive}", "share"
        ] == pytest.approx(share)
    assert metrics["ols_diagnostics", "", "n"] == len(
        query(sample_dir, churn_sql.MODEL_FRAME)
    )
    assert metrics["logit_fit_stats", "1", "converged"] == 1
    assert metrics["logit_coefficients", "10|Intercept", "coef"] is None
    summary_df = spark.read.parquet(f"{tmp_path}/out/feature_summary.parquet")
    assert_rows(summary_df, query(sample_dir, exploration_sql.FEATURE_SUMMARY))
    for name in (
        "boosted_regressor",
        "forest_regressor",
        "churn_confusion_matrix",
        "churn_class_report",
    ):
        assert not spark.read.parquet(f"{tmp_path}/out/{name}.parquet").isEmpty()
