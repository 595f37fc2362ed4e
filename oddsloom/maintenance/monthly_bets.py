"""The bets table, partitioned by month and appended to from daily exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddsloom import schemas
from oddsloom.functions.expressions import named_columns
from oddsloom.functions.times import utc_date
from oddsloom.maintenance.exports import get_earliest_records, filter_new_records
from oddsloom.sources import files
from oddsloom.sources.clustered import (
    BUCKET_SCHEMA,
    build_clustered_writer,
    build_bucket_predicate,
)
from oddsloom.sources.scratch import materialize
from oddsloom.sources.tables import conform_to_schema, create_small_df

HISTORY_DELIVERY = "history"

_PARTITION_SCHEMA = schemas.schema_of(bet_month=schemas.STRING, delivery=schemas.STRING)
_OPTIONAL_SCHEMA = StructType(
    [*schemas.OPTIONAL_BET_COLUMNS, *schemas.schema_of(id=schemas.STRING)]
)
_BET_MONTH = (
    f"coalesce(substring_index(string({utc_date('createdTime')}), '-', 2), 'unknown')"
)
_CONTENT_COLUMNS = f"line_id, id, {', '.join(schemas.BETS.names)}"
# A bet without an id counts as a duplicate only if its shard, line and content all match.
_DEDUP_KEY = f"coalesce(id, concat_ws(':', 'line', shard, line_id, xxhash64({_CONTENT_COLUMNS})))"


@dataclass(frozen=True)
class MonthlyBetsTable:
    """Bets partitioned as ``bet_month=.../delivery=...``. Bets from exports are clustered by bet id.

    A delivery is either the historical load or a shard plus a checksum of its bets, so a shard number can be
    reused for different bets. A delivery overwrites only its own partitions and becomes visible once marked as
    loaded, so reloading it after a failure or by mistake creates no duplicates.
    """

    spark: SparkSession
    path: str

    def read(
        self, deliveries: list[str] | None = None, buckets: str = "true"
    ) -> DataFrame:
        """Read the bets of ``deliveries`` (all loaded ones by default), including the month and delivery columns."""
        files.make_folder(self.spark, self.path)
        bets = self.spark.read.schema(
            StructType(
                [*schemas.BETS, *_OPTIONAL_SCHEMA, *BUCKET_SCHEMA, *_PARTITION_SCHEMA]
            )
        ).parquet(self.path)
        delivery_filter = bets.delivery.isin(
            self.loaded() if deliveries is None else deliveries
        )
        return bets.filter(delivery_filter).filter(buckets).drop(*BUCKET_SCHEMA.names)

    def loaded(self) -> list[str]:
        """List the fully loaded deliveries."""
        return files.list_child_names(self.spark, f"{self.path}/_loaded")

    def appended(self) -> list[str]:
        """List the loaded deliveries that came from exports."""
        return [delivery for delivery in self.loaded() if delivery != HISTORY_DELIVERY]

    def start_from(self, history: DataFrame) -> None:
        """Write the historical bets, unless they are already loaded."""
        if HISTORY_DELIVERY not in self.loaded():
            self._store(
                history.withColumn("delivery", F.lit(HISTORY_DELIVERY)),
                [HISTORY_DELIVERY],
            )

    def append(self, incoming_df: DataFrame) -> None:
        """Deduplicate the bets from shards that are not yet loaded and append them in a single write."""
        delivery_expr = f"concat(shard, '-', hex(sum(shiftright(xxhash64({_CONTENT_COLUMNS}), 24))))"
        shards = sorted(
            incoming_df.groupBy("shard")
            .agg(*named_columns(delivery=delivery_expr))
            .collect()
        )
        loaded = self.loaded()
        if pending := [shard for shard in shards if shard.delivery not in loaded]:
            delivery_lookup = F.broadcast(
                create_small_df(self.spark, pending, "shard int, delivery string")
            )
            bets = incoming_df.join(delivery_lookup, "shard").withColumn(
                "id", F.expr(_DEDUP_KEY)
            )
            new_bets = get_earliest_records(bets)
            if previous_deliveries := self.appended():
                new_bets = materialize(
                    filter_new_records(
                        new_bets,
                        self.read(
                            previous_deliveries, build_bucket_predicate(bets, "id")
                        ),
                    )
                )
            self._store(new_bets, [shard.delivery for shard in pending])

    def _store(self, bets: DataFrame, deliveries: list[str]) -> None:
        output_df = conform_to_schema(
            bets,
            schemas.BETS,
            StructType([*_OPTIONAL_SCHEMA, _PARTITION_SCHEMA["delivery"]]),
        )
        output_df = output_df.select("*", *named_columns(bet_month=_BET_MONTH))
        if deliveries == [HISTORY_DELIVERY]:
            # Each task covers only a few months, so the historical load produces well-sized files without a shuffle.
            writer = output_df.write.partitionBy(*_PARTITION_SCHEMA.names).option(
                "compression", "zstd"
            )
        else:
            writer = build_clustered_writer(
                output_df, "id", folders=tuple(_PARTITION_SCHEMA.names)
            )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )
        for delivery in deliveries:
            files.touch(self.spark, f"{self.path}/_loaded/{delivery}")

    def monthly_totals(self) -> DataFrame:
        """Return the total bets, bets appended from exports, distinct users and turnover for each month."""
        return (
            self.read()
            .groupBy("bet_month")
            .agg(
                *named_columns(
                    num_bets="count(*)",
                    num_added=f"count_if(delivery <> '{HISTORY_DELIVERY}')",
                    num_users="count(DISTINCT userId)",
                    turnover="coalesce(sum(abs(amount)), 0D)",
                )
            )
        )
