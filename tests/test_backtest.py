"""Check that each backtest date matches a full study run on the records available as of that date."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from oddsloom.churn.backtest import run_backtest
from oddsloom.functions.times import epoch_ms
from oddsloom.models.formulas import CLASSIFIER_PREDICTORS
from oddsloom.plans import churn_sql, regression
from tests import textbook
from tests.support import DAY, NOW, assert_rows, bet, history, market, query


def _run_reference_study(data_dir: str, as_of_date: date):
    """Run the study in DuckDB and NumPy on records before ``as_of_date``, time-shifted to the default as-of date."""
    as_of_ms = epoch_ms(as_of_date)
    snapshot_ctes = ", ".join(
        f"""{table} AS (SELECT * REPLACE (createdTime + {NOW - as_of_ms} AS createdTime)
                        FROM main.{table} WHERE createdTime < {as_of_ms})"""
        for table in ("bets", "contracts", "market_comments")
    )
    features, training_data = (
        query(data_dir, f"WITH {snapshot_ctes} FROM ({sql})").to_pandas()
        for sql in (churn_sql.CHURN_FEATURES, churn_sql.MODEL_FRAME)
    )
    users = features.query("daysSinceLastBet < 30").set_index("userId").sort_index()
    coefficients = textbook.logit(
        textbook.build_design_matrix(training_data, CLASSIFIER_PREDICTORS),
        training_data.inactive,
    )[0]
    users["risk"] = textbook.expit(
        (textbook.build_design_matrix(users, CLASSIFIER_PREDICTORS) * coefficients).sum(
            axis=1
        )
    )
    retained_users_sql = f"SELECT DISTINCT userId FROM bets WHERE createdTime >= {as_of_ms} AND createdTime < {as_of_ms + 31 * DAY}"
    users["went_quiet"] = ~users.index.isin(
        query(data_dir, retained_users_sql)["userId"].to_pylist()
    )
    risk_diffs = np.subtract.outer(
        users.risk[users.went_quiet].to_numpy(),
        users.risk[~users.went_quiet].to_numpy(),
    )
    users["auc"] = (np.sign(risk_diffs).mean() + 1) / 2 if risk_diffs.size else np.nan
    users["brier"] = ((users.risk - users.went_quiet) ** 2).mean()
    return users


def test_backtest_dates_match_reference_studies(spark, data_dir):
    result = regression.churn_backtest(spark, data_dir).toArrow().to_pandas()
    assert (
        set(result.as_of_date) <= set(regression.BACKTEST_DATES)
        and len(regression.BACKTEST_DATES) == 29
    )
    assert result.auc.notna().any()
    for as_of_date in (
        date(2022, 3, 1),
        date(2023, 1, 1),
        date(2024, 3, 1),
        date(2024, 5, 1),
        date(2024, 6, 1),
    ):
        actual = (
            result[result.as_of_date == as_of_date]
            .drop(columns="as_of_date")
            .set_index("userId")
            .sort_index()
        )
        expected = _run_reference_study(data_dir, as_of_date)
        assert list(actual.index) == list(expected.index)
        assert actual.to_numpy(float) == pytest.approx(
            expected[actual.columns].to_numpy(float), abs=1e-6, nan_ok=True
        )


def test_backtest_does_not_leak_future_bets_or_markets(spark):
    first_date = date(2024, 1, 1)
    second_date = date(2024, 1, 11)
    start_ms = epoch_ms(first_date)
    past_bets = [
        bet(user, "old", start_ms - days * DAY)
        for user in ("prompt", "late", "gone")
        for days in (50, 3)
    ]
    past_bets += [bet("early", "new", start_ms - days * DAY) for days in (50, 2)]
    future_bets = [
        bet("prompt", None, start_ms),
        bet("late", "old", start_ms + 31 * DAY - 1),
    ]
    future_bets.append(bet("gone", "old", start_ms + 31 * DAY))
    markets = [market("old"), market("new", createdTime=start_ms)]
    result = run_backtest(
        history(spark, past_bets + future_bets, markets),
        [second_date, first_date, first_date],
    )
    assert_rows(
        result.select("as_of_date", "userId", "daysSinceLastBet", "went_quiet"),
        [
            *(
                (first_date, user, 3, churned)
                for user, churned in (("prompt", 0), ("late", 0), ("gone", 1))
            ),
            *(
                (second_date, user, 13, churned)
                for user, churned in (("prompt", 1), ("late", 0), ("gone", 0))
            ),
            (second_date, "early", 12, 1),
        ],
    )
    assert_rows(result.select("risk", "auc", "brier").distinct(), [(None, None, None)])
