"""Base class for tables maintained by a streaming query."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from oddsloom.sources.keyed import KeyedTable


class LiveTable(ABC):
    """A table that is incrementally updated from a stream. Its data and checkpoint are stored under ``folder``.

    Arbitrarily late rows are accepted, so there are no watermarks. Spark may replay a micro-batch after a
    restart, so every write is keyed by its batch ID to make it idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`apply`."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored table with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""

    def start(
        self, stream: DataFrame, every: str | None = None, expire: bool = False
    ) -> StreamingQuery:
        """Start consuming ``stream`` from the checkpoint, with ``every`` as the trigger interval (e.g. "1 minute").

        Without an interval, the query processes all available data and then stops. With ``expire``, it deletes
        the versions it wrote once they are superseded, even though slow readers may still need them.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(batch_df, batch_id)
            for table in vars(self).values():
                if expire and isinstance(table, KeyedTable):
                    table.expire()

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data on ``stream`` and block until the query terminates."""
        self.start(stream).awaitTermination()
