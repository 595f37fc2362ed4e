"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from oddsloom.session import default_setting
from oddsloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, ensuring it is set on the SparkContext so MLlib uses it too.

    Only a local session may leave it unconfigured, in which case a temporary directory is used.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not context.getCheckpointDir():
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="oddsloom-"))
    return configured_dir or context.getCheckpointDir()


def _create_temp_dir(spark: SparkSession) -> files.ManagedFolder:
    path = f"{get_checkpoint_dir(spark).rstrip('/')}/oddsloom-{uuid.uuid4().hex}"
    return files.ManagedFolder(spark, path, temporary=True)


def create_scratch_dir(spark: SparkSession) -> str:
    """Return a new directory in shared scratch space that is removed when the application exits."""
    return _create_temp_dir(spark).path


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a temporary scratch directory."""
    return out_dir or create_scratch_dir(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage and gives the planner accurate size statistics for later joins.
    """
    return _materialize(rows, create_scratch_dir(rows.sparkSession))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function for an operator's large intermediate tables, which are deleted on exit.

    Tables are zstd-compressed, and each one's shuffle files are cleaned up as soon as it is written. Any
    result needed after the ``with`` block must be materialized to regular scratch space inside it.
    """
    temp_dir = _create_temp_dir(spark)
    try:
        with default_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
            yield lambda rows: _materialize(
                rows, f"{temp_dir.path}/{uuid.uuid4().hex}", compression="zstd"
            )
    finally:
        temp_dir.remove()


def _materialize(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.mode("append").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
