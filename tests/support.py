"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsloom import schemas
from oddsloom.functions.times import DAY_MS, HOUR_MS
from oddsloom.plans.catalog import JOBS
from oddsloom.sources import files
from oddsloom.sources.tables import History
from oddsloom.study import DEFAULT_STUDY

DAY, HOUR = DAY_MS, HOUR_MS
NOW = DEFAULT_STUDY.as_of_ms

# Disable broadcast joins and AQE partition coalescing to get the query plans that large tables would use.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

SCHEMAS = {
    "bets": StructType([*schemas.BETS, *schemas.OPTIONAL_BET_COLUMNS]),
    "contracts": schemas.CONTRACTS,
    "market_comments": schemas.COMMENTS,
    "market_settlements": schemas.SETTLEMENTS,
    "bet_lines": schemas.EXPORT_LINES,
    "contract_lines": schemas.EXPORT_LINES,
    "comment_lines": schemas.EXPORT_LINES,
    "dump_chunks": schemas.DUMP_CHUNKS,
}


def bet(user="u", market="m", time=NOW - DAY, **overrides) -> dict:
    row = {"userId": user, "contractId": market, "createdTime": time}
    return row | {"amount": 1.0, "outcome": "YES", "shares": 2.0} | overrides


def market(id="m", **overrides) -> dict:
    row = {
        "id": id,
        "creatorId": "maker",
        "totalLiquidity": 100.0,
        "volume": 5.0,
        "createdTime": 0,
    }
    return (
        row
        | {
            "outcomeType": "BINARY",
            "groupSlugs": [],
            "isResolved": True,
            "resolution": "YES",
        }
        | overrides
    )


def comment(id="c", user="u", time=NOW - DAY, **overrides) -> dict:
    return {
        "id": id,
        "userId": user,
        "contractId": "m",
        "likes": 0,
        "createdTime": time,
    } | overrides


def _to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table_name, rows), SCHEMAS[table_name])


def history(spark: SparkSession, bets, contracts=None, comments=()) -> History:
    return History(
        frame(spark, "bets", bets),
        frame(spark, "contracts", [market()] if contracts is None else contracts),
        frame(spark, "market_comments", comments),
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, with timestamps as naive UTC datetimes."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    columns = (
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return list(zip(*columns, strict=True))


def run_jobs_concurrently(
    spark: SparkSession, job_names: Iterable[str], data_dir: str
) -> Callable[[str], DataFrame]:
    """Run jobs in a thread pool, which saves minutes. A job's exception is raised when its result is requested."""

    def run_job(name: str) -> DataFrame:
        return spark.createDataFrame(JOBS[name](spark, data_dir).toArrow())

    with ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_job), name)
            for name in job_names
        }
    return lambda name: futures[name].result()


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def assert_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, allowing floats to differ by rounding or an absolute ``tolerance``."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
        return type(a) is type(b) and a == b

    if isinstance(expected, pa.Table | DataFrame):
        assert actual.schema.names == expected.schema.names
        expected = tuples(expected)
    actual_rows = sorted(tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {tuple(expected_row)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows are not {len(expected_rows)}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override Spark session configuration within a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""

    def __str__(self) -> str:
        return "stopped on purpose"


@contextmanager
def stop_before_marker(part_of_path: str):
    """Inject a crash after the data is written but before its commit marker, and assert that the block raises."""
    original_touch = files.touch

    def touch_or_crash(spark: SparkSession, path: str) -> None:
        if part_of_path in path:
            raise SimulatedCrash
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=str(SimulatedCrash())
    ):
        patch.setattr(files, "touch", touch_or_crash)
        yield


def count_scanned_rows(rows: DataFrame) -> int:
    """Return the number of rows output by the plan's Parquet scans after data skipping."""
    with settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        rows = rows.select("*")
        rows.collect()
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def get_file_mtimes(root_dir: Path) -> dict[str, int]:
    """Map the relative path of each part file under ``root_dir`` to its modification time in nanoseconds."""
    return {
        str(path.relative_to(root_dir)): path.stat().st_mtime_ns
        for path in root_dir.rglob("part-*")
    }


@contextmanager
def shuffled_bytes(spark: SparkSession):
    """Yield a function that returns the block's shuffle write bytes. Call it after the block exits; local mode only."""
    spark_context = spark.sparkContext._jsc.sc()
    bytes_written = []

    def get_total_shuffle_write() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    initial_bytes = get_total_shuffle_write()
    yield lambda: bytes_written[0]
    bytes_written.append(get_total_shuffle_write() - initial_bytes)
