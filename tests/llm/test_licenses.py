from __future__ import annotations

import re
from random import Random

import pytest

from oddsloom.llm import jobs
from oddsloom.llm.licenses import compile_template, scan_licenses
from oddsloom.sources.tables import write_table
from tests.llm import plain
from tests.support import assert_rows, tuples

_LICENSE_BY_PHRASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
_BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
 * following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
 * of conditions and the following disclaimer in the documentation and/or other materials provided with the
 * distribution. {} THIS SOFTWARE IS PROVIDED BY THE AUTHORS ``AS IS'' AND ANY"""
# The copyright holder is fictional.
_NON_ENDORSEMENT_CLAUSE = """Neither the name of Example Widgets Ltd. nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""


def test_template_automata_match_equivalent_regexes(spark):
    patterns = {
        "a [b] <x 0-2> c": "ab?.{0,2}c",
        "[a a] b (c | a [c] b | b) <y 1-3> a": "(aa)?b(c|ac?b|b).{1,3}a",
        "(a | b c) [c <z 2-2>] [a | b]": "(a|bc)(c..)?[ab]?",
    }
    rng = Random(5)
    texts = ["".join(rng.choices("abcd", k=rng.randint(0, 25))) for _ in range(200)]
    expected = [
        (doc_id, markup, start, max(ends))
        for doc_id, text in enumerate(texts)
        for markup, pattern in patterns.items()
        for start in range(len(text))
        if (
            ends := [
                end
                for end in range(start, len(text) + 1)
                if re.fullmatch(pattern, text[start:end])
            ]
        )
    ]
    documents_df = plain.documents(spark, enumerate(" ".join(text) for text in texts))
    matches_df = scan_licenses(
        documents_df, [(markup, markup) for markup in patterns], []
    ).selectExpr("doc_id", "inline(matches)")
    assert_rows(
        matches_df.select("doc_id", "label", "first_word", "end_word"), expected
    )


@pytest.mark.parametrize(
    "markup", ["", "[a]", "<x 1-2> a", "a [b", "a b)", "a | b", "a <x>"]
)
def test_invalid_markup_raises(markup):
    with pytest.raises(ValueError, match="template"):
        compile_template(markup, {})


def test_license_match_requires_exact_mandatory_wording(spark):
    labels_by_notice = {
        _BSD_LICENSE_TEXT.format(""): {"bsd-2-clause"},
        _BSD_LICENSE_TEXT.format(_NON_ENDORSEMENT_CLAUSE): {"bsd-3-clause"},
        _BSD_LICENSE_TEXT.format("").replace(
            "are permitted", "are not permitted"
        ): set(),
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc-4.0"},
        "Creative Commons Attribution-ShareAlike 3.0": {"cc-by-sa-3.0"},
        "It is licensed under the GNU General Public License, version 3.": {
            "gpl",
            "gpl-3.0",
        },
        "Copyright 2020 Someone Invented. All rights reserved.": {
            "all-rights-reserved"
        },
        "We argued about the Apache License and some rights reserved.": {"apache"},
        "Photo: CC BY-NC-ND": {"cc-by", "cc-by-nc-nd"},
        "CC BY-NC-SA 2.5": {"cc-by", "cc-by-nc-sa-2.5"},
        "See https://creativecommons.org/licenses/by-sa/4.0/": {"cc-by-sa-4.0"},
        "// SPDX-License-Identifier: Apache-2.0 OR MIT": {"apache-2.0", "mit"},
        "# SPDX-License-Identifier: GPL-2.0-or-later": {"gpl-2.0"},
        "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007": {"agpl-3.0"},
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library"
        " General Public License as published by the Free Software Foundation; either version 2 of": {
            "lgpl-2.0"
        },
        "Released under the GNU Lesser General Public License, version 2.1": {
            "lgpl-2.1"
        },
    }
    results = sorted(
        scan_licenses(plain.documents(spark, enumerate(labels_by_notice))).collect()
    )
    assert [{match.label for match in row.matches} for row in results] == list(
        labels_by_notice.values()
    )
    assert (
        0
        == results[2].score
        < results[7].score
        < results[5].score
        < results[0].score
        <= 1
    )


def test_job_reports_every_base_phrase(spark, sample_dir, odd_rows, tmp_path):
    rows = [*plain.read_rows(sample_dir, "documents", "doc_id", "text"), *odd_rows]
    rows += [
        (-1, "MIT\nlicense, cc_by CC-BY mit"),
        (-2, "license émit license"),
        (-3, odd_rows[-1][1] + " cc by"),
    ]
    write_table(plain.documents(spark, rows), str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text, *_ in rows:
        words = plain.alphanumeric_words(text)
        matches = [
            (start, label)
            for phrase, label in (
                (phrase.split(), label) for phrase, label in _LICENSE_BY_PHRASE.items()
            )
            for start, word in enumerate(words)
            if word == phrase[0] and words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    actual = jobs.license_findings(spark, str(tmp_path)).toArrow()
    assert_rows(actual.drop_columns(["labels", "score"]), expected)
    for *_, base_labels, labels, score in tuples(actual):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(",")) and (
            score > 0
        ) == bool(labels)


def test_empty_table(no_documents):
    assert scan_licenses(no_documents).isEmpty()
