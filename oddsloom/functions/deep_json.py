"""Support for JSON nested beyond the 1,000-level limit of Spark's parser.

The text is split into *parts* of at most ``MAX_PART_DEPTH`` levels, and each extracted part is replaced with a
placeholder object. The parts are then combined into one shallow document that is valid if and only if the
original is. This way the same parser validates all input with the same rules, and no data leaves the JVM.
"""

from __future__ import annotations

MAX_PART_DEPTH = 100

# Matches a JSON string, excluding its closing quote. Possessive quantifiers avoid recursion in Java's regex engine.
OPEN_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+'
_BRACKET_TOKEN_PATTERN = rf'(?s)[\[\]{{}}](?:[^"\[\]{{}}]++|{OPEN_STRING_PATTERN}"?)*+'
_PLACEHOLDER_PATTERN = r'\{"_part":(-?\d+)\}'


def split_nested_json(text: str, salt: str) -> str:
    """Return SQL that builds the JSON array ``[top levels of text, salt, {parts by ID}]``.

    A part's ID is its position XORed with ``salt``, a hash of the text, so placeholders cannot collide with input.
    A bracket's depth is derived from the number of preceding opening and closing brackets, so no scan is needed.
    """
    tokens = f"""transform(
        regexp_extract_all(concat('[', {text}, ',', {salt}), r'{_BRACKET_TOKEN_PATTERN}', 0),
        (token, place) -> struct(token AS text, place AS place, left(token, 1) IN ('[', '{{') AS opens))"""
    tokens_with_depth = f"""transform(array({tokens}), listed -> concat(
        transform(filter(listed, t -> t.opens), (t, opened) -> struct(t AS token, 2 * opened - t.place AS level)),
        transform(filter(listed, t -> NOT t.opens), (t, shut) -> struct(t AS token, t.place - 2 * shut - 1 AS level))
        ))[0]"""

    def build_fragment(depth_bucket: str, content: str) -> str:
        return (
            f"struct({depth_bucket} AS band, b.token.place AS place, {content} AS text)"
        )

    depth_bucket = f"greatest(b.level, 0) DIV {MAX_PART_DEPTH}"
    part_id = f"{salt} ^ b.token.place"
    parent_text = f"""IF(b.token.opens, concat('{{"_part":', {part_id}, '}}'), substring(b.token.text, 2))"""
    child_text = f"""IF(b.token.opens, concat(',"', {part_id}, '":', b.token.text), left(b.token.text, 1))"""
    fragments = f"""flatten(transform({tokens_with_depth}, b -> IF(
        b.level > 0 AND b.level % {MAX_PART_DEPTH} = 0,
        array({build_fragment(f"{depth_bucket} - 1", parent_text)}, {build_fragment(depth_bucket, child_text)}),
        array({build_fragment(depth_bucket, "b.token.text")}))))"""
    parts_header = """struct(1L AS band, -1 AS place, ',{"":0' AS text)"""
    return f"concat(array_join(sort_array(concat({fragments}, array({parts_header}))).text, ''), '}}]')"


def resolve_placeholder(value: str, parts: str) -> str:
    """Return SQL that resolves a placeholder VARIANT to its part. ``parts`` is null if the text was not split."""
    part = _part(parts, f"try_variant_get({value}, '$._part', 'bigint')")
    return f"IF({parts} IS NULL, {value}, coalesce({part}, {value}))"


def reassemble_json(value: str, parts: str) -> str:
    """Return SQL that serializes the VARIANT ``value`` to JSON, expanding one layer of placeholders per pass."""
    part = _part(
        parts, f"nullif(regexp_extract(piece, r'\\A{_PLACEHOLDER_PATTERN}', 1), '')"
    )
    restored = f"coalesce(concat(to_json({part}), substring(piece, instr(piece, '}}') + 1)), piece)"
    expanded_text = f"array_join(transform(split(so_far.text, r'(?={_PLACEHOLDER_PATTERN})'), piece -> {restored}), '')"
    return f"""IF({parts} IS NULL, to_json({value}), aggregate(
        map_keys(CAST({parts} AS MAP<STRING, VARIANT>)),
        struct(to_json({value}) AS text, false AS is_whole),
        (so_far, _) -> IF(so_far.is_whole, so_far, transform(
            array({expanded_text}), grown -> struct(grown AS text, grown <=> so_far.text AS is_whole))[0]),
        so_far -> so_far.text))"""


def _part(parts: str, part_id: str) -> str:
    return f"""variant_get({parts}, concat('$["', {part_id}, '"]'))"""
