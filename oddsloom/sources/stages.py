"""Stage checkpoints that let a restarted run reuse completed results."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from oddsloom.sources import files
from oddsloom.sources.tables import write_table


@dataclass(frozen=True)
class StageCheckpoints:
    """Tracks the completed stages of a run, identified by a ``fingerprint`` of its input.

    A stage is complete when its folder contains a marker file with that fingerprint. The marker is
    written last and is removed when the folder is overwritten, so a partially written or stale stage
    is never treated as complete.
    """

    spark: SparkSession
    fingerprint: str = ""

    def depending_on(self, *inputs: object) -> StageCheckpoints:
        """Return checkpoints that are also invalidated when the ``repr`` of any of ``inputs`` changes."""
        payload = repr((self.fingerprint, *inputs)).encode()
        return StageCheckpoints(self.spark, hashlib.sha256(payload).hexdigest()[:24])

    def reading(self, *paths: str) -> StageCheckpoints:
        """Return checkpoints that are also invalidated when a file under ``paths`` is added, removed or modified."""
        files_df = files.list_data_files(self.spark, *paths)
        digest = files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
        return self.depending_on(paths, digest)

    def is_finished(self, folder: str) -> bool:
        """Return whether ``folder`` contains a completed stage with this run's fingerprint."""
        return files.exists(self.spark, f"{folder}/_FINISHED_{self.fingerprint}")

    def mark_finished(self, folder: str) -> None:
        """Write this run's completion marker to ``folder``."""
        files.touch(self.spark, f"{folder}/_FINISHED_{self.fingerprint}")

    def run(self, folder: str, write: Callable[[], object]) -> None:
        """Call ``write`` to overwrite ``folder``, unless the stage is already complete."""
        if not self.is_finished(folder):
            write()
            self.mark_finished(folder)

    def table(self, path: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the Parquet table at ``path``, computing and writing it first unless the stage is already complete."""
        self.run(path, lambda: write_table(compute(), path))
        return self.spark.read.parquet(path)
