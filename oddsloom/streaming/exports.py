"""Live tables over a stream of exported bet lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from oddsloom.functions.times import utc_date
from oddsloom.ingest.loading import split_by_verdict
from oddsloom.ingest.records import select_accepted, validate_lines
from oddsloom.maintenance.exports import (
    BET_ID_EXPR,
    POSITION_COLUMNS,
    get_earliest_records,
    filter_new_records,
)
from oddsloom.schemas import BETS, INT, LONG, STRING, schema_of
from oddsloom.sources.batch_log import BatchLog
from oddsloom.sources.clustered import build_bucket_predicate
from oddsloom.sources.scratch import cached
from oddsloom.streaming.base import LiveTable

_LOADED_SCHEMA = StructType(
    [*schema_of(line_id=LONG, shard=INT), *BETS, *schema_of(bet_date=DateType())]
)
_REJECTED_SCHEMA = schema_of(
    line_id=LONG, shard=INT, reason=STRING, field=STRING, line=STRING
)
_DISTINCT_BETS_SCHEMA = StructType([*schema_of(id=STRING, shard=INT), *BETS])


class LoadedBets(LiveTable):
    """Load each line exactly once: valid lines into ``bets`` as typed rows, the rest into ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.bets = BatchLog(spark, f"{folder}/bets", _LOADED_SCHEMA)
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", _REJECTED_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bet_date_expr = f"{utc_date('createdTime')} AS bet_date"
        with split_by_verdict(batch, "bets", *POSITION_COLUMNS, bet_date_expr) as (
            accepted,
            rejected,
        ):
            self.quarantine.append(rejected, batch_id)
            self.bets.append(accepted, batch_id)

    def read(self) -> DataFrame:
        return self.bets.read()


class DistinctBets(LiveTable):
    """Deduplicate bets by id, keeping the first valid record. Shards must arrive complete and in order.

    A duplicate can arrive arbitrarily late, so ids can never expire. Deduplicating against the stored
    table avoids keeping a second copy of every id in the state store.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.bets = BatchLog(spark, f"{folder}/bets", _DISTINCT_BETS_SCHEMA, key="id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_accepted(
            validate_lines(stream, "bets"), "bets", *POSITION_COLUMNS, BET_ID_EXPR
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            new_bets = filter_new_records(
                batch,
                self.bets.read_before(batch_id, build_bucket_predicate(batch, "id")),
            )
            self.bets.append(get_earliest_records(new_bets), batch_id)

    def read(self) -> DataFrame:
        return self.bets.read()
