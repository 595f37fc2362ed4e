"""Read and write Parquet tables with declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsloom import schemas
from oddsloom.session import run_concurrently

RECORD_KINDS = ("bets", "contracts", "comments")
_TABLE_NAMES = {"bets": "bets", "contracts": "contracts", "comments": "market_comments"}
_EXPORT_NAMES = {
    "bets": "bet_lines",
    "contracts": "contract_lines",
    "comments": "comment_lines",
}
_EMPTY_SCHEMA = StructType()


def conform_to_schema(
    rows: DataFrame, schema: StructType, optional: StructType = _EMPTY_SCHEMA
) -> DataFrame:
    """Select and cast the declared columns. Missing ``optional`` columns are filled with nulls."""
    existing_columns = set(rows.columns)
    missing_columns = [name for name in schema.names if name not in existing_columns]
    if missing_columns:
        raise ValueError(f"the table lacks the columns {missing_columns}")
    return rows.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in [*schema, *optional]
        )
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional: StructType = _EMPTY_SCHEMA,
) -> DataFrame:
    """Read a Parquet table and cast it to ``schema``, so tables that store monetary amounts as integers also work."""
    return conform_to_schema(spark.read.parquet(path), schema, optional)


def write_table(
    rows: DataFrame, path: str, schema: StructType | None = None
) -> DataFrame:
    """Overwrite a Parquet table, casting to ``schema`` if given, and read it back.

    An empty DataFrame still produces a readable table.
    """
    rows = rows if schema is None else conform_to_schema(rows, schema)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients, using Arrow so no Python worker is needed."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class History:
    """The three typed input tables used by the analyses."""

    bets: DataFrame
    contracts: DataFrame
    comments: DataFrame


@dataclass(frozen=True)
class Tables:
    """The tables in a data folder, each stored as a Parquet file or folder named ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the storage path for a table name or record kind."""
        return f"{self.folder}/{_TABLE_NAMES.get(name, name)}.parquet"

    @cached_property
    def bets(self) -> DataFrame:
        """One row per trade."""
        return read_table(
            self.spark, self.path("bets"), schemas.BETS, schemas.OPTIONAL_BET_COLUMNS
        )

    @cached_property
    def contracts(self) -> DataFrame:
        """One row per market."""
        return read_table(self.spark, self.path("contracts"), schemas.CONTRACTS)

    @cached_property
    def comments(self) -> DataFrame:
        """One row per comment, possibly with exact duplicates."""
        return read_table(self.spark, self.path("comments"), schemas.COMMENTS)

    @cached_property
    def history(self) -> History:
        """The bets, contracts and comments tables, loaded concurrently."""
        return History(
            *run_concurrently(
                self.spark, *(partial(getattr, self, kind) for kind in RECORD_KINDS)
            )
        )

    @cached_property
    def settlements(self) -> DataFrame:
        """One row per declared probability for a market outcome."""
        return read_table(
            self.spark, self.path("market_settlements"), schemas.SETTLEMENTS
        )

    @cached_property
    def dump_chunks(self) -> DataFrame:
        """JSON array files, split into numbered text chunks."""
        return read_table(self.spark, self.path("dump_chunks"), schemas.DUMP_CHUNKS)

    def export_lines(self, kind: str) -> DataFrame:
        """Read the NDJSON lines for one record kind, in numbered daily shards."""
        return read_table(
            self.spark, self.path(_EXPORT_NAMES[kind]), schemas.EXPORT_LINES
        )
