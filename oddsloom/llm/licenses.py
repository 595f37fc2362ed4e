"""Detect license notices by template matching, modeled on the SPDX matching guidelines.

Each template is compiled to a word-level nondeterministic finite automaton (NFA). It accepts a passage only if
all mandatory words appear exactly and in order, regardless of the optional and wildcard regions. The automata
are acyclic, so a single pass over their states advances all partial matches in a block of texts at once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from oddsloom.functions.tasks import register_pickle_by_value
from oddsloom.llm.blocks import (
    ALPHANUMERIC_WORD_TABLE,
    map_blocks,
    split_words,
    to_utf8_bytes,
)
from oddsloom.llm.corpus import select_document_columns
from oddsloom.llm.license_templates import BASE_PHRASES, TEMPLATES

register_pickle_by_value(__name__)

_MARKUP_TOKEN_PATTERN = re.compile(r"<[^<>]*?(\d+)-(\d+)>|[\[\]()|]|[^\[\]()|<>]+|.")
_CLOSING_BRACKETS = {"[": "]", "(": ")"}
# Special edge symbols for wildcard and epsilon transitions. All other symbols are vocabulary ids.
_ANY_WORD, _NO_WORD = -1, -2
# A match with this many mandatory words scores 0.5.
_WORDS_PER_HALVING = 3

_SCAN_SCHEMA = """doc_id bigint, n_words bigint, matches array<struct<
    first_word: bigint, end_word: bigint, label: string, is_base: boolean, mandatory_words: int>>"""


class Automaton(NamedTuple):
    """An NFA where ``edges[state]`` lists ``(symbol, later state)``. State 0 is initial and the last is accepting."""

    edges: list[list[tuple[int, int]]]
    first_words: list[int]
    mandatory_words: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    base_phrases: Sequence[tuple[str, str]] = BASE_PHRASES,
) -> DataFrame:
    """Find all matches of the ``(label, markup)`` templates in each document.

    Words are split on ASCII control characters, spaces and punctuation, with A-Z lowercased. The result has
    ``doc_id``, ``n_words``, ``matches`` sorted by position (0-based word offsets, ``end_word`` exclusive, the
    longest match per template and start), and a ``score`` that is 0 without a match and approaches 1 as the
    strongest match has more mandatory words. A template match is dropped if another match at the same start
    has a more specific label, such as ``cc-by-nc-nd`` over ``cc-by-nc``. Base phrase matches are always kept.

    Every input row produces one output row, including duplicates and rows with a null id. Null text has no
    words, texts are never truncated, and other columns are ignored. No shuffle is needed.
    """
    vocabulary: dict[bytes, int] = {}
    automata = [
        (label, is_base, compile_template(markup, vocabulary))
        for is_base, group in ((True, base_phrases), (False, templates))
        for label, markup in group
    ]
    scan = partial(_scan_block, automata=automata, vocabulary=list(vocabulary))
    max_mandatory_words = "coalesce(array_max(matches.mandatory_words), 0)"
    return map_blocks(
        select_document_columns(documents).select("doc_id", "text"),
        "text",
        scan,
        _SCAN_SCHEMA,
    ).selectExpr(
        "*", f"1 - pow(0.5, {max_mandatory_words} / {_WORDS_PER_HALVING}) AS score"
    )


def compile_template(markup: str, vocabulary: dict[bytes, int]) -> Automaton:
    """Compile a template to an automaton. Word ids come from ``vocabulary``, and new words are added to it in place."""
    edges: list[list[tuple[int, int]]] = [[]]

    def add_state(*incoming: tuple[int, int]) -> int:
        for source, symbol in incoming:
            edges[source].append((symbol, len(edges)))
        edges.append([])
        return len(edges) - 1

    state, open_regions = 0, []
    for token in _MARKUP_TOKEN_PATTERN.finditer(markup):
        if token[1]:
            for num_consumed in range(int(token[2])):
                skip_edges = (
                    [(state, _NO_WORD)] if num_consumed >= int(token[1]) else []
                )
                state = add_state((state, _ANY_WORD), *skip_edges)
        elif token[0] in _CLOSING_BRACKETS:
            open_regions.append(
                (_CLOSING_BRACKETS[token[0]], state, [state] if token[0] == "[" else [])
            )
        elif token[0] == "|" and open_regions:
            _, entry_state, exit_states = open_regions[-1]
            exit_states.append(state)
            state = entry_state
        elif open_regions and token[0] == open_regions[-1][0]:
            state = add_state(
                *((source, _NO_WORD) for source in [*open_regions.pop()[2], state])
            )
        elif token[0] in "])|<>":
            raise ValueError(f"misplaced {token[0]!r} in the template {markup!r}")
        else:
            for word in token[0].encode().translate(ALPHANUMERIC_WORD_TABLE).split():
                state = add_state((state, vocabulary.setdefault(word, len(vocabulary))))

    epsilon_closure = {0}
    min_words = [0] + [len(edges)] * (len(edges) - 1)
    for source, outgoing in enumerate(edges):
        for symbol, target in outgoing:
            min_words[target] = min(
                min_words[target], min_words[source] + (symbol >= 0)
            )
            if symbol == _NO_WORD and source in epsilon_closure:
                epsilon_closure.add(target)
    first_words = {
        symbol for source in epsilon_closure for symbol, _ in edges[source]
    } - {_NO_WORD}
    if open_regions or not min_words[-1] or _ANY_WORD in first_words:
        raise ValueError(
            f"the template {markup!r} must begin with a word, need one, and close its regions"
        )
    return Automaton(edges, sorted(first_words), min_words[-1])


def _scan_block(
    block: pa.RecordBatch,
    automata: Sequence[tuple[str, bool, Automaton]],
    vocabulary: Sequence[bytes],
) -> dict:
    words = split_words(to_utf8_bytes(block["text"]), ALPHANUMERIC_WORD_TABLE)
    unknown_id = len(vocabulary)
    word_ids = pc.index_in(
        words.spellings(), pa.array(vocabulary, pa.large_binary())
    ).fill_null(unknown_id)
    word_ids = np.append(word_ids.to_numpy(), unknown_id)
    is_first_word = np.zeros(unknown_id + 1, bool)
    is_first_word[
        [word for _, _, automaton in automata for word in automaton.first_words]
    ] = True
    candidate_starts = np.flatnonzero(is_first_word[word_ids])

    matches: list[list[tuple]] = [[] for _ in range(len(block))]
    for label, is_base, automaton in automata:
        starts = candidate_starts[
            np.isin(word_ids[candidate_starts], automaton.first_words)
        ]
        doc_indices = words.owners(starts)
        for start_index, end in _run_automaton(
            automaton, word_ids, starts, words.bounds[doc_indices + 1]
        ):
            doc_offset = words.bounds[doc_indices[start_index]]
            match = (
                starts[start_index] - doc_offset,
                end - doc_offset,
                label,
                is_base,
                automaton.mandatory_words,
            )
            matches[doc_indices[start_index]].append(match)
    return {
        "doc_id": block["doc_id"],
        "n_words": words.counts(),
        "matches": list(map(_keep_most_specific, matches)),
    }


def _keep_most_specific(matches: list[tuple]) -> list[tuple]:
    superseded = {
        (start, label.rsplit("-", num_suffixes)[0])
        for start, _, label, _, _ in matches
        for num_suffixes in range(1, label.count("-") + 1)
    }
    return sorted(
        match for match in matches if match[3] or (match[0], match[2]) not in superseded
    )


def _run_automaton(
    automaton: Automaton, word_ids: np.ndarray, starts: np.ndarray, doc_ends: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Run the automaton from all ``starts`` at once, yielding each matching start's index and longest match end.

    Each NFA thread is encoded as one integer: ``start_index * len(word_ids) + position``.
    """
    threads_by_state = defaultdict(list)
    if len(starts):
        threads_by_state[0].append(np.arange(len(starts)) * len(word_ids) + starts)
    while threads_by_state:
        state = min(threads_by_state)
        threads = np.unique(np.concatenate(threads_by_state.pop(state)))
        start_indices, positions = np.divmod(threads, len(word_ids))
        if state == len(automaton.edges) - 1:
            yield from dict(
                zip(start_indices.tolist(), positions.tolist(), strict=True)
            ).items()
        for symbol, target in automaton.edges[state]:
            can_advance = (positions < doc_ends[start_indices]) & (
                (word_ids[positions] == symbol) | (symbol == _ANY_WORD)
            )
            next_threads = threads if symbol == _NO_WORD else threads[can_advance] + 1
            if len(next_threads):
                threads_by_state[target].append(next_threads)
