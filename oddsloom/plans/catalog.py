"""Registry of all jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from oddsloom.plans import (
    activity,
    churn,
    end_to_end,
    exploration,
    ingestion,
    live,
    prediction,
    profit,
    regression,
    topics,
    updates,
)

MODULES = (
    ingestion,
    profit,
    churn,
    exploration,
    regression,
    prediction,
    activity,
    topics,
    end_to_end,
    updates,
    live,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}

# Jobs that write the table they return to their output directory. Results of other jobs still need to be written.
SELF_STORING_JOBS = frozenset(
    {
        "ingest_bets",
        "ingest_contracts",
        "ingest_comments",
        "ingest_rejects",
        "profits",
        "churn_features",
        "model_frame",
        "churn_risk_scores",
        "dumps_to_profits",
        "profits_refresh",
        *(name for name, job in JOBS.items() if job.__module__ == live.__name__),
    }
)
