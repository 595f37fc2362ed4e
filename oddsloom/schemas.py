"""Declared schemas of the stored tables. Times are epoch milliseconds, UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING_ARRAY = ArrayType(STRING)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BETS = schema_of(
    userId=STRING,
    contractId=STRING,
    amount=DOUBLE,
    outcome=STRING,
    shares=DOUBLE,
    createdTime=LONG,
)
OPTIONAL_BET_COLUMNS = schema_of(isRedemption=BOOLEAN)
CONTRACTS = schema_of(
    id=STRING,
    creatorId=STRING,
    totalLiquidity=DOUBLE,
    volume=DOUBLE,
    outcomeType=STRING,
    groupSlugs=STRING_ARRAY,
    isResolved=BOOLEAN,
    resolution=STRING,
    createdTime=LONG,
    resolutionTime=LONG,
    closeTime=LONG,
)
COMMENTS = schema_of(
    id=STRING, userId=STRING, contractId=STRING, likes=LONG, createdTime=LONG
)
PROFITS = schema_of(
    userId=STRING,
    contractId=STRING,
    profit=DOUBLE,
    groupSlugs=STRING_ARRAY,
    lastBetTime=LONG,
    resolveTime=LONG,
)
SETTLEMENTS = schema_of(
    settlement_id=LONG, contractId=STRING, outcome=STRING, probability=DOUBLE
)
EXPORT_LINES = schema_of(line_id=LONG, shard=INT, line=STRING)
DUMP_CHUNKS = schema_of(file_name=STRING, kind=STRING, chunk_no=LONG, body=STRING)

MONEY_COLUMNS = ("amount", "totalLiquidity", "volume")


def with_integer_money(schema: StructType) -> StructType:
    """Return the schema with its monetary columns typed as 64-bit integers (whole units)."""
    return schema_of(
        **{
            field.name: LONG if field.name in MONEY_COLUMNS else field.dataType
            for field in schema
        }
    )
