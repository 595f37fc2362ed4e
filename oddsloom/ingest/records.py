"""Schema validation for raw bet, market and comment records."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from oddsloom import schemas
from oddsloom.functions.expressions import with_pushdown_barrier, string_literals
from oddsloom.functions.json_values import (
    NUMBER_PATTERN,
    starts_with_object,
    prefix_matches_types,
    type_prefix,
    unwrap_json_columns,
    with_wrapped_json,
    wrapped_member,
)

# Quarantine reasons in order of precedence. Only the first match is reported.
MALFORMED = "malformed"
NOT_TRADABLE = "not_tradable"
MISSING_KEY = "missing_key"
BAD_VALUE = "bad_value"

# Market types that have no liquidity pool, unless the record specifies one.
UNTRADED_TYPES = ("POLL", "BOUNTIED_QUESTION", "QUADRATIC_FUNDING")

_COLUMN_TYPES = {
    t.simpleString(): t
    for t in (
        schemas.STRING,
        schemas.LONG,
        schemas.DOUBLE,
        schemas.BOOLEAN,
        schemas.STRING_ARRAY,
    )
}


@dataclass(frozen=True)
class RecordType:
    """Rules for converting JSON objects to rows of ``schema``.

    A key is required unless it has a SQL expression in ``defaults``. Defaults apply only to missing
    keys: an explicit null stays null. A value's JSON type must match its column, except that
    ``quoted_numbers`` columns also accept numeric strings and reject nulls. Records matching the
    ``skipped`` predicate are excluded intentionally and are not errors.
    """

    schema: StructType
    defaults: Mapping[str, str] = field(default_factory=dict)
    quoted_numbers: tuple[str, ...] = ()
    skipped: str = "false"


@dataclass(frozen=True)
class ExtraColumn:
    """An additional column loaded from the JSON ``path``. It is null if missing, and validated like any other."""

    name: str
    path: str
    type: str

    def __post_init__(self) -> None:
        if (
            not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", self.name)
            or self.type not in _COLUMN_TYPES
        ):
            raise ValueError(
                f"{self} needs a plain name and one of the types {', '.join(_COLUMN_TYPES)}"
            )

    @classmethod
    def parse(cls, spec: str) -> ExtraColumn:
        """Parse ``name=path:type``, or ``key:type`` for a top-level key."""
        name_and_path, _, type_name = spec.rpartition(":")
        name, _, path = name_and_path.partition("=")
        return cls(name, path or name, type_name)


def _is_absent(key: str) -> str:
    return f"_type_{key} IS NULL"


RECORD_TYPES = {
    "bets": RecordType(schemas.BETS, quoted_numbers=("shares",)),
    "contracts": RecordType(
        schemas.CONTRACTS,
        defaults={
            "volume": "-1",
            "groupSlugs": "array()",
            "resolution": "''",
            "resolutionTime": "NULL",
            "closeTime": "NULL",
        },
        skipped=f"{_is_absent('totalLiquidity')} AND outcomeType IN ({string_literals(UNTRADED_TYPES)})",
    ),
    "comments": RecordType(
        schemas.COMMENTS, defaults={"contractId": "''", "likes": "0L"}
    ),
}


def get_record_type(
    kind: str, integer_money: bool = False, extra_columns: Sequence[ExtraColumn] = ()
) -> RecordType:
    """Return the validation rules for a record kind. With ``integer_money``, monetary values must fit in 64 bits."""
    base_type = RECORD_TYPES[kind]
    base_schema = (
        schemas.with_integer_money(base_type.schema)
        if integer_money
        else base_type.schema
    )
    schema = StructType(
        [
            *base_schema,
            *(
                StructField(column.name, _COLUMN_TYPES[column.type])
                for column in extra_columns
            ),
        ]
    )
    return replace(
        base_type,
        schema=schema,
        defaults={
            **base_type.defaults,
            **{column.name: "NULL" for column in extra_columns},
        },
    )


def validate_lines(
    lines: DataFrame,
    kind: str,
    integer_money: bool = False,
    extra_columns: Sequence[ExtraColumn] = (),
) -> DataFrame:
    """Parse each ``line`` once and add the typed columns, the parsed ``record`` and the validation result.

    ``reason`` is null for accepted lines. Otherwise it holds the quarantine reason, and ``field``
    names the offending key (the first in byte order if there are several).
    """
    record_type = get_record_type(kind, integer_money, extra_columns)
    column_names = record_type.schema.names
    extra_paths = {column.name: column.path for column in extra_columns}
    used_names = [
        name.lower()
        for name in (*lines.columns, *column_names, "record", "reason", "field")
    ]
    if conflicting_names := [
        name for name in extra_paths if used_names.count(name.lower()) > 1
    ]:
        raise ValueError(f"the names {conflicting_names} are already in use")
    columns = sorted(record_type.schema, key=lambda column: column.name)
    required_keys = [
        column.name for column in columns if column.name not in record_type.defaults
    ]
    quarantine_rules = [
        (f"_parsed IS NULL OR NOT {starts_with_object('line')}", MALFORMED, "NULL"),
        (record_type.skipped, NOT_TRADABLE, "NULL"),
        *((_is_absent(name), MISSING_KEY, f"'{name}'") for name in required_keys),
        *(
            (_has_invalid_value(column, record_type), BAD_VALUE, f"'{column.name}'")
            for column in columns
        ),
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN struct('{reason}' AS reason, string({key}) AS field)"
        for condition, reason, key in quarantine_rules
    )
    typed_df = (
        with_wrapped_json(lines, "line", "_parsed")
        .selectExpr(
            "*",
            *(
                f"{wrapped_member('_parsed', extra_paths.get(name, name))} AS _raw_{name}"
                for name in column_names
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{type_prefix(f'_raw_{name}')} AS _type_{name}"
                for name in column_names
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{_column_value_sql(column, record_type)} AS {column.name}"
                for column in columns
            ),
        )
    )
    return with_pushdown_barrier(
        typed_df, "_verdict", f"CASE {when_clauses} END"
    ).select(
        *lines.columns,
        *column_names,
        *unwrap_json_columns("_parsed", "record"),
        "_verdict.reason",
        "_verdict.field",
    )


def _column_value_sql(column: StructField, record_type: RecordType) -> str:
    """Return SQL for a column's typed value, which is null if a number overflows the column type."""
    raw_col = f"_raw_{column.name}"
    prefix_col = f"_type_{column.name}"
    value = f"try_variant_get({raw_col}, '$', '{column.dataType.simpleString()}')"
    if column.dataType == schemas.STRING_ARRAY:
        return f"IF({prefix_matches_types(prefix_col, 'array')}, {value}, {record_type.defaults[column.name]})"
    if column.name in record_type.defaults:
        return f"IF({prefix_col} IS NULL, {record_type.defaults[column.name]}, {value})"
    return value


def _has_invalid_value(column: StructField, record_type: RecordType) -> str:
    """Return SQL that is true if the key is present but its value is invalid for the column."""
    name = column.name
    raw_col = f"_raw_{column.name}"
    prefix_col = f"_type_{column.name}"
    is_finite = f"abs({name}) < double('Infinity')"
    if name in record_type.quoted_numbers:
        is_numeric_string = f"{prefix_matches_types(prefix_col, 'string')} AND string({raw_col}) RLIKE r'{NUMBER_PATTERN}'"
        return f"NOT (({prefix_matches_types(prefix_col, 'number')} OR {is_numeric_string}) AND {is_finite})"
    if column.dataType == schemas.STRING_ARRAY:
        is_string_array = (
            f"schema_of_variant({raw_col}) IN ('ARRAY<STRING>', 'ARRAY<VOID>')"
        )
        return f"{prefix_matches_types(prefix_col, 'array')} AND NOT {is_string_array}"
    # The double 2^63 overflows BIGINT by one, but Spark clamps it instead of failing the cast.
    in_range = f"{name} IS NOT NULL AND ({name} < {2**63 - 1}L OR schema_of_variant({raw_col}) <> 'DOUBLE')"
    is_valid = {
        schemas.STRING: prefix_matches_types(prefix_col, "string"),
        schemas.BOOLEAN: prefix_matches_types(prefix_col, "boolean"),
        schemas.DOUBLE: f"{prefix_matches_types(prefix_col, 'number')} AND {is_finite}",
        schemas.LONG: f"{prefix_matches_types(prefix_col, 'number')} AND {in_range}",
    }[column.dataType]
    return f"NOT ({prefix_matches_types(prefix_col, 'null')} OR {is_valid})"


def select_accepted(validated_df: DataFrame, kind: str, *extra_exprs: str) -> DataFrame:
    """Return the accepted lines, selecting the SQL ``extra_exprs`` followed by the table's columns."""
    return validated_df.filter("reason IS NULL").selectExpr(
        *extra_exprs, *RECORD_TYPES[kind].schema.names
    )


def select_quarantined(validated_df: DataFrame, kind: str) -> DataFrame:
    """Return the skipped and rejected lines with their source columns, validation result and raw text."""
    num_input_cols = validated_df.columns.index(RECORD_TYPES[kind].schema.names[0])
    source_cols = [
        name for name in validated_df.columns[:num_input_cols] if name != "line"
    ]
    return validated_df.filter("reason IS NOT NULL").select(
        *source_cols, "reason", "field", "line"
    )
