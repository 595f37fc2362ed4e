"""Brute-force Python reference implementations of the operators, and helpers for building small test corpora."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsloom.sources.tables import create_small_df

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_CONFLICTING_COLUMN_NAMES = """row_key row_no words spans rank group count n_words kept score bytes digest block lane size
    slot weight symbols component_id fingerprints matches start n_tokens quality item_id"""


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def generate_prose(rng: Random, num_words: int, vocabulary: int = 50_000) -> str:
    """Generate synthetic sentences of pronounceable words."""
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiouä"]
    words = []
    for position in range(num_words):
        word_id = int(vocabulary ** rng.random())
        word = ""
        while word_id:
            word_id, syllable_index = divmod(word_id, len(syllables))
            word += syllables[syllable_index]
        word = (
            word.capitalize()
            if not position or words[-1].rstrip().endswith(".")
            else word
        )
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0])
    return "".join(words).rstrip()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) rows, adding columns that collide with operator columns."""
    full_rows = (
        (*row, "en", "web")[:4] + (row[1] and len(row[1]) or None,)
        for row in map(tuple, rows)
    )
    df = create_small_df(
        spark,
        full_rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    return df.coalesce(3).withColumns(
        {name: F.lit("clash") for name in _CONFLICTING_COLUMN_NAMES.split()}
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def query_corpus(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the documents and benchmark tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def runs(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Return the maximal runs of consecutive positions as half-open (start, end) ranges."""
    positions = set(positions)
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(pos + 1 for pos in positions if pos + 1 not in positions),
            strict=True,
        )
    )


def contamination(
    texts: Sequence[str | None], items: Sequence[tuple], window: int
) -> list[tuple[set, set]]:
    """Return the contaminated word positions and the matching benchmark item ids for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = alphanumeric_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for words in map(alphanumeric_words, texts):
        matched_positions, matched_ids = set(), set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + width])
                ):
                    matched_positions.update(range(start, start + width))
                    matched_ids.update(
                        str(item_id) for item_id in item_ids if item_id is not None
                    )
        results.append((matched_positions, matched_ids))
    return results


def compute_base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, non-whitespace characters, symbols, duplicate lines, and words in repeated trigrams."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_repeated_spans(
    texts: Sequence[str | None], window: int
) -> list[tuple[list, bytes]]:
    """Return, for each text, the byte ranges covered by repeated windows and the bytes left after removing them."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + window])
        for data in encoded
        for i in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        start_ranges = runs(
            i
            for i in range(len(data) - window + 1)
            if counts[hash(data[i : i + window])] > 1
        )
        removed = {
            offset
            for start, end in start_ranges
            for offset in range(start, end - 1 + window)
        }
        results.append(
            (
                runs(removed),
                bytes(
                    byte for offset, byte in enumerate(data) if offset not in removed
                ),
            )
        )
    return results


def repeated_passages(
    texts: Sequence[str | None], window: int
) -> list[list[tuple[int, int]]]:
    """Return, for each text, the byte range of every word n-gram that occurs more than once in the corpus."""
    ngrams_by_text = []
    for text in texts:
        matches = list(re.finditer(rb"\S+", (text or "").encode()))
        words, starts = [match[0] for match in matches], range(
            len(matches) - window + 1
        )
        ngrams_by_text.append(
            [
                (
                    hash(tuple(words[i : i + window])),
                    matches[i],
                    matches[i + window - 1],
                )
                for i in starts
            ]
        )
    counts = Counter(key for ngrams in ngrams_by_text for key, _, _ in ngrams)
    return [
        [(first.start(), last.end()) for key, first, last in ngrams if counts[key] > 1]
        for ngrams in ngrams_by_text
    ]


def shingles(text: str | None, width: int) -> frozenset:
    words = words_of((text or "").translate(_ASCII_LOWER))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1) if words else 0)
    )


def find_connected_components(
    sets: Sequence[tuple[int, frozenset]], similarity: str
) -> dict[int, int]:
    """Map each id to the minimum id in its connected component, linking sets that meet the Jaccard threshold."""
    threshold, components = Fraction(similarity), {key: key for key, _ in sets}
    numerator, denominator = threshold.as_integer_ratio()
    for (a, set_a), (b, set_b) in combinations(sets, 2):
        if (
            components[a] != components[b]
            and min(len(set_a), len(set_b)) * denominator
            >= max(len(set_a), len(set_b)) * numerator
        ):
            overlap = len(set_a & set_b)
            if (
                overlap
                and overlap * denominator
                >= (len(set_a) + len(set_b) - overlap) * numerator
            ):
                low, high = sorted((components[a], components[b]))
                components = {
                    key: low if value == high else value
                    for key, value in components.items()
                }
    return components


def earliest_deadline_first(
    shares: Sequence[int], num_slots: int
) -> list[tuple[int, int]]:
    """Return the (lane, block) scheduled in each slot, asserting that every lane stays under one block from its target."""
    weights = [Fraction(share, sum(shares)) for share in shares]
    block_counts = [0] * len(shares)
    schedule = []
    for slot in range(num_slots):
        eligible = [
            lane
            for lane, weight in enumerate(weights)
            if weight and math.floor(block_counts[lane] / weight) <= slot
        ]
        lane = min(
            eligible,
            key=lambda lane: math.ceil((block_counts[lane] + 1) / weights[lane]),
        )
        schedule.append((lane, block_counts[lane]))
        block_counts[lane] += 1
        assert all(
            abs(count - weight * (slot + 1)) < 1
            for count, weight in zip(block_counts, weights, strict=True)
        )
    return schedule
