"""Extract plain text from comments, whose rich text is stored as a tree of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsloom.functions.deep_json import resolve_placeholder
from oddsloom.functions.expressions import named_columns
from oddsloom.functions.json_values import (
    has_type,
    json_member,
    parts_column_name,
    string_member,
)
from oddsloom.ingest.records import validate_lines


def extract_text(lines: DataFrame) -> DataFrame:
    """Return each accepted comment's ``line_id``, ``id``, plain-text ``content`` and source key (``origin``).

    Rich text takes precedence over the legacy ``text`` key. Non-empty paragraphs at any depth are joined with
    newlines in document order.
    """
    root = json_member("record", "content")
    rich_text_sql = (
        f"IF({has_type(root, 'object')}, {_extract_paragraphs_sql(root)}, NULL)"
    )
    return (
        validate_lines(lines, "comments")
        .filter("reason IS NULL")
        .select(
            "line_id",
            "id",
            *named_columns(rich=rich_text_sql, text=string_member("record", "text")),
        )
        .select(
            "line_id",
            "id",
            *named_columns(
                origin="CASE WHEN rich IS NOT NULL THEN 'content' WHEN text IS NOT NULL THEN 'text' END",
                content="coalesce(rich, text)",
            ),
        )
    )


def _extract_paragraphs_sql(root: str) -> str:
    """Return SQL that flattens a tree level by level, replacing each node with its text followed by its children."""

    def has_node_type(node: str, node_type: str) -> str:
        return f"try_variant_get({node}, '$.type', 'string') = '{node_type}'"

    parts_col = parts_column_name("record")
    content_array = f"try_variant_get({resolve_placeholder(json_member('item.node', 'content'), parts_col)}, '$', 'array<variant>')"
    children = f"transform(coalesce({content_array}, array()), entry -> {resolve_placeholder('entry', parts_col)})"
    child_texts = f"transform({children}, child -> IF({has_node_type('child', 'text')}, {string_member('child', 'text')}, NULL))"
    node_text = f"IF({has_node_type('item.node', 'paragraph')}, array_join({child_texts}, ''), item.text)"
    expanded_node = f"""concat(
        filter(array(struct({node_text} AS text, CAST(NULL AS VARIANT) AS node)), own -> own.text <> ''),
        transform({children}, child -> struct(string(NULL) AS text, child AS node)))"""
    next_level = f"""struct(
        flatten(transform(walk.items, item -> {expanded_node})) AS items,
        forall(walk.items, item -> item.node IS NULL) AS is_done)"""
    return rf"""aggregate(
        sequence(0, regexp_count(line, r'\[')),
        struct(array(struct(string(NULL) AS text, {root} AS node)) AS items, false AS is_done),
        (walk, level) -> IF(walk.is_done, walk, {next_level}),
        walk -> array_join(walk.items.text, '\n'))"""
