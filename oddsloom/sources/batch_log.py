"""An append-only Parquet table partitioned by batch id."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oddsloom.schemas import LONG, schema_of
from oddsloom.sources import files
from oddsloom.sources.clustered import BUCKET_SCHEMA, build_clustered_writer


@dataclass(frozen=True)
class BatchLog:
    """A log of batches with idempotent writes: rewriting a batch overwrites its partition.

    If ``key`` is set, the files are clustered by it, and reads can skip data with a ``buckets`` predicate.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str | None = None

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch."""
        df = df.select(*self.schema.names)
        (build_clustered_writer(df, self.key) if self.key else df.write).mode(
            "overwrite"
        ).parquet(self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read all batches."""
        return self._batches("true")

    def read_before(self, batch_id: int, buckets: str = "true") -> DataFrame:
        """Read the batches before ``batch_id``, excluding any output from an interrupted attempt at that batch."""
        return self._batches(f"batch < {batch_id} AND {buckets}")

    def written_in(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id))

    def _batches(self, condition: str) -> DataFrame:
        files.make_folder(self.spark, self.path)
        reader = self.spark.read.schema(
            StructType([*self.schema, *BUCKET_SCHEMA, *schema_of(batch=LONG)])
        )
        return reader.parquet(self.path).filter(condition).select(*self.schema.names)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"
