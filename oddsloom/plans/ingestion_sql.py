"""DuckDB reference queries for the ingestion jobs."""

from oddsloom.ingest.fields import ADDITIONAL_FIELDS

_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _json_type(key: str) -> str:
    return f"json_type(doc, '$.{key}')"


def _type_name(duckdb_type: str) -> str:
    return f"""CASE WHEN {duckdb_type} IN {_NUMERIC_TYPES} THEN 'number' WHEN {duckdb_type} = 'VARCHAR' THEN 'string'
                    ELSE lower({duckdb_type}) END"""


def _extract_string(key: str) -> str:
    return f"json_extract_string(doc, '$.{key}')"


def _extract_double(key: str) -> str:
    return f"TRY_CAST({_extract_string(key)} AS DOUBLE)"


def _extract_bigint(key: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({_extract_string(key)} AS DECIMAL(38, 15))) AS BIGINT)"


def _default_if_absent(key: str, value: str, default: str) -> str:
    return f"CASE WHEN {_json_type(key)} IS NULL THEN {default} ELSE {value} END"


def _type_check_sql(key: str, column_type: str) -> str:
    return {
        "text": f"{_json_type(key)} IN ('NULL', 'VARCHAR')",
        "flag": f"{_json_type(key)} IN ('NULL', 'BOOLEAN')",
        "real": f"{_json_type(key)} = 'NULL' OR {_json_type(key)} IN {_NUMERIC_TYPES}",
        "whole": f"{_json_type(key)} = 'NULL' OR {_json_type(key)} IN {_NUMERIC_TYPES} AND {_extract_bigint(key)} IS NOT NULL",
        "numeric": rf"""{_json_type(key)} IN {_NUMERIC_TYPES} OR {_json_type(key)} = 'VARCHAR'
            AND regexp_full_match({_extract_string(key)}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')""",
        "tags": f"""{_json_type(key)} <> 'ARRAY'
            OR list_has_all(['NULL', 'VARCHAR'], {_json_type(key + "[*]")})""",
    }[column_type]


def _validation_sql(
    source: str, required: dict, optional: dict, skip_condition: str = "false"
) -> str:
    columns = sorted((required | optional).items())
    missing_key_cases = " ".join(
        f"WHEN {_json_type(key)} IS NULL THEN '{key}'" for key in sorted(required)
    )
    bad_value_cases = " ".join(
        f"WHEN NOT ({_type_check_sql(key, column_type)}) THEN '{key}'"
        for key, column_type in columns
    )
    return f"""
    SELECT *, CASE {missing_key_cases} END AS absent, CASE {bad_value_cases} END AS refused,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN {skip_condition} THEN 'not_tradable'
                WHEN absent IS NOT NULL THEN 'missing_key'
                WHEN refused IS NOT NULL THEN 'bad_value' END AS reason,
           CASE reason WHEN 'missing_key' THEN absent WHEN 'bad_value' THEN refused END AS field
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS doc FROM {source})"""


def _typed_ctes(bets_source: str, contracts_source: str, comments_source: str) -> str:
    """Build CTEs that validate raw bet, contract and comment lines and parse the valid ones into typed rows."""
    bet_required = dict.fromkeys(["userId", "contractId", "outcome"], "text")
    bet_required |= {"amount": "real", "shares": "numeric", "createdTime": "whole"}
    contract_required = dict.fromkeys(["id", "creatorId", "outcomeType"], "text")
    contract_required |= {
        "totalLiquidity": "real",
        "isResolved": "flag",
        "createdTime": "whole",
    }
    contract_optional = dict.fromkeys(["resolutionTime", "closeTime"], "whole")
    contract_optional |= {"volume": "real", "groupSlugs": "tags", "resolution": "text"}
    not_tradable_condition = f"""{_json_type("totalLiquidity")} IS NULL
        AND {_extract_string("outcomeType")} IN ('POLL', 'BOUNTIED_QUESTION', 'QUADRATIC_FUNDING')"""
    comment_required = {"id": "text", "userId": "text", "createdTime": "whole"}
    comment_optional = {"contractId": "text", "likes": "whole"}
    return f"""
validated_bets AS ({_validation_sql(bets_source, bet_required, {})}),
validated_contracts AS ({_validation_sql(contracts_source, contract_required, contract_optional, not_tradable_condition)}),
validated_comments AS ({_validation_sql(comments_source, comment_required, comment_optional)}),
typed_bets AS (
    SELECT line_id, shard, CASE WHEN {_json_type("id")} = 'VARCHAR' THEN {_extract_string("id")} END AS id,
           {_extract_string("userId")} AS userId, {_extract_string("contractId")} AS contractId,
           {_extract_double("amount")} AS amount, {_extract_string("outcome")} AS outcome,
           {_extract_double("shares")} AS shares, {_extract_bigint("createdTime")} AS createdTime
    FROM validated_bets WHERE reason IS NULL),
typed_contracts AS (
    SELECT line_id, shard, {_extract_string("id")} AS id, {_extract_string("creatorId")} AS creatorId,
           {_extract_double("totalLiquidity")} AS totalLiquidity,
           {_default_if_absent("volume", _extract_double("volume"), "-1")} AS volume,
           {_extract_string("outcomeType")} AS outcomeType,
           CASE WHEN {_json_type("groupSlugs")} = 'ARRAY' THEN {_extract_string("groupSlugs[*]")} ELSE [] END
               AS groupSlugs,
           TRY_CAST({_extract_string("isResolved")} AS BOOLEAN) AS isResolved,
           {_default_if_absent("resolution", _extract_string("resolution"), "''")} AS resolution,
           {_extract_bigint("createdTime")} AS createdTime, {_extract_bigint("resolutionTime")} AS resolutionTime,
           {_extract_bigint("closeTime")} AS closeTime
    FROM validated_contracts WHERE reason IS NULL),
typed_comments AS (
    SELECT line_id, shard, {_extract_string("id")} AS id, {_extract_string("userId")} AS userId,
           {_default_if_absent("contractId", _extract_string("contractId"), "''")} AS contractId,
           {_default_if_absent("likes", _extract_bigint("likes"), "0")} AS likes,
           {_extract_bigint("createdTime")} AS createdTime
    FROM validated_comments WHERE reason IS NULL)"""


TYPED_EXPORT_CTES = _typed_ctes("bet_lines", "contract_lines", "comment_lines")

_ELEMENTS_CTE = """
elements AS (
    SELECT kind, file_name, generate_subscripts(items, 1) - 1 AS line_id, 0 AS shard,
           unnest(items)::VARCHAR AS line
    FROM (SELECT kind, file_name, json_extract(string_agg(body, '' ORDER BY chunk_no), '$[*]') AS items
          FROM dump_chunks GROUP BY ALL))"""

TYPED_DUMP_CTES = (
    _ELEMENTS_CTE
    + ","
    + _typed_ctes(
        "(FROM elements WHERE kind = 'bets')",
        "(FROM elements WHERE kind = 'contracts')",
        "(FROM elements WHERE kind = 'comments')",
    )
)

INGEST_BETS = (
    f"WITH {TYPED_EXPORT_CTES} SELECT * EXCLUDE (line_id, shard, id) FROM typed_bets"
)

INGEST_CONTRACTS = (
    f"WITH {TYPED_EXPORT_CTES} SELECT * EXCLUDE (line_id, shard) FROM typed_contracts"
)

INGEST_COMMENTS = (
    f"WITH {TYPED_EXPORT_CTES} SELECT * EXCLUDE (line_id, shard) FROM typed_comments"
)

_VALIDATION_RESULTS_CTE = """
verdicts AS (
    SELECT 'bets' AS kind, line_id, shard, reason, field, line, doc FROM validated_bets
    UNION ALL SELECT 'contracts', line_id, shard, reason, field, line, doc FROM validated_contracts
    UNION ALL SELECT 'comments', line_id, shard, reason, field, line, doc FROM validated_comments)"""

INGEST_DUMPS = f"""
WITH {TYPED_DUMP_CTES}, {_VALIDATION_RESULTS_CTE},
written AS (
    SELECT 'bets' AS kind, userId, createdTime FROM typed_bets
    UNION ALL SELECT 'contracts', creatorId, createdTime FROM typed_contracts
    UNION ALL SELECT 'comments', userId, createdTime FROM typed_comments)
SELECT kind,
       (SELECT count(DISTINCT file_name) FROM dump_chunks WHERE kind = k.kind) AS num_files,
       (SELECT count(*) FROM elements WHERE kind = k.kind) AS num_records,
       (SELECT count(*) FROM written WHERE kind = k.kind) AS num_written,
       (SELECT count(*) FROM verdicts WHERE kind = k.kind AND reason = 'not_tradable')
           AS num_skipped,
       (SELECT count(*) FROM verdicts WHERE kind = k.kind AND reason <> 'not_tradable')
           AS num_rejected,
       (SELECT count(DISTINCT userId) FROM written WHERE kind = k.kind) AS num_users,
       (SELECT min(createdTime) FROM written WHERE kind = k.kind) AS min_time,
       (SELECT max(createdTime) FROM written WHERE kind = k.kind) AS max_time
FROM (VALUES ('bets'), ('contracts'), ('comments')) k(kind)"""

INGEST_REJECTS = f"""
WITH {TYPED_EXPORT_CTES}, {_VALIDATION_RESULTS_CTE}
SELECT * EXCLUDE (doc) FROM verdicts WHERE reason IS NOT NULL"""

RAW_FIELD_PROFILE = f"""
WITH {TYPED_EXPORT_CTES}, {_VALIDATION_RESULTS_CTE},
objects AS (
    SELECT kind, doc, count(*) OVER (PARTITION BY kind) AS total
    FROM verdicts WHERE reason IS DISTINCT FROM 'malformed')
SELECT kind, m.key AS field, max(total) - count(*) AS num_absent,
       count(*) FILTER (m.type = 'NULL') AS num_null,
       count(*) FILTER (m.type = 'BOOLEAN') AS num_boolean,
       count(*) FILTER (m.type IN {_NUMERIC_TYPES}) AS num_number,
       count(*) FILTER (m.type = 'VARCHAR') AS num_string,
       count(*) FILTER (m.type = 'ARRAY') AS num_array,
       count(*) FILTER (m.type = 'OBJECT') AS num_object
FROM objects, json_each(doc) m GROUP BY ALL"""

COMMENT_TEXT = f"""
WITH RECURSIVE {TYPED_EXPORT_CTES},
nodes(line_id, place, node) AS (
    SELECT line_id, []::BIGINT[], json_extract(doc, '$.content') FROM validated_comments
    UNION ALL
    SELECT line_id, list_append(place, generate_subscripts(json_extract(node, '$.content[*]'), 1)),
           unnest(json_extract(node, '$.content[*]'))
    FROM nodes),
paragraphs AS (
    SELECT p.line_id, p.place, string_agg(c.node ->> 'text', '' ORDER BY c.place) AS words
    FROM nodes p JOIN nodes c ON c.line_id = p.line_id AND c.place[:-2] = p.place
    WHERE c.place <> p.place AND (p.node ->> 'type') = 'paragraph' AND (c.node ->> 'type') = 'text'
      AND json_type(c.node, '$.text') = 'VARCHAR'
    GROUP BY ALL)
SELECT line_id, {_extract_string("id")} AS id,
       CASE WHEN {_json_type("content")} = 'OBJECT' THEN 'content'
            WHEN {_json_type("text")} = 'VARCHAR' THEN 'text' END AS origin,
       CASE origin WHEN 'text' THEN {_extract_string("text")} WHEN 'content' THEN (
           SELECT coalesce(string_agg(words, chr(10) ORDER BY place), '')
           FROM paragraphs WHERE line_id = j.line_id AND words <> '') END AS content
FROM validated_comments j WHERE reason IS NULL"""

_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'

NDJSON_SCAN = rf"""
WITH {TYPED_EXPORT_CTES}, {_VALIDATION_RESULTS_CTE}
SELECT kind, shard, row_number() OVER (PARTITION BY kind, shard ORDER BY line_id) AS line_no,
       CASE WHEN doc IS NOT NULL THEN NULL
            WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
            WHEN contains(bare, '"') OR length(translate(bare, '[{{', '')) < length(translate(bare, ']}}', ''))
                THEN 'cut_off'
            WHEN regexp_matches(bare, '[\]}}][ \t]*[\[{{]') THEN 'run_together'
            ELSE 'invalid' END AS problem,
       {_type_name("json_type(doc)")} AS json_type,
       CASE WHEN {_json_type("id")} = 'VARCHAR' THEN {_extract_string("id")} END AS record_id,
       CASE WHEN json_type(doc) = 'OBJECT' THEN len(json_keys(doc))::INT END AS num_keys
FROM (SELECT *, regexp_replace(line, '{_JSON_STRING_PATTERN}', 's', 'g') AS bare FROM verdicts)"""

JSON_FIELDS = f"""
WITH {TYPED_EXPORT_CTES}, {_VALIDATION_RESULTS_CTE},
wanted(kind, field) AS (VALUES {", ".join(str((k, f)) for k, fields in ADDITIONAL_FIELDS.items() for f in fields)}),
paths AS (
    SELECT kind, line_id, shard, doc, wanted.field, unnest(CASE WHEN contains(wanted.field, '*')
        THEN [replace(wanted.field, '*', i::VARCHAR)
              FOR i IN range(json_array_length(doc, '$.' || split_part(wanted.field, '[', 1))::BIGINT)]
        ELSE [wanted.field] END) AS path
    FROM verdicts JOIN wanted USING (kind) WHERE reason IS DISTINCT FROM 'malformed'),
found AS (SELECT *, json_extract(doc, '$.' || path) AS value, json_type(doc, '$.' || path) AS type FROM paths)
SELECT kind, line_id, shard, field, path, coalesce({_type_name("type")}, 'absent') AS json_type,
       CASE WHEN type IN {_NUMERIC_TYPES} THEN TRY_CAST(value AS DOUBLE) END AS number,
       CASE WHEN type IN ('VARCHAR', 'BOOLEAN') THEN value ->> '$'
            WHEN type IN ('ARRAY', 'OBJECT') THEN json_normalize(value)::VARCHAR END AS text
FROM found"""

# Covers every column of json_array_to_ndjson except the serialized line, whose whitespace and escaping may vary.
DUMP_ELEMENTS = f"""
WITH {_ELEMENTS_CTE}
SELECT file_name, line_id AS element_no, CASE WHEN {_json_type("id")} = 'VARCHAR' THEN {_extract_string("id")} END AS record_id,
       len(json_keys(doc))::INT AS num_keys
FROM (SELECT *, line AS doc FROM elements)"""
