from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from oddsloom.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from oddsloom.sources.tables import create_small_df, write_table
from tests.llm import plain
from tests.support import tuples


def _run_pipeline(spark, data_dir, rows, benchmark_text):
    write_table(plain.documents(spark, rows), f"{data_dir}/documents.parquet")
    write_table(
        create_small_df(spark, [(1, benchmark_text)], "item_id bigint, text string"),
        f"{data_dir}/benchmark.parquet",
    )
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")


def test_each_stage_removes_injected_cases_and_keeps_clean_documents(
    spark, odd_rows, tmp_path
):
    rng = Random(10)
    clean_texts = [plain.generate_prose(rng, 300) for _ in range(70)]
    passage = plain.generate_prose(rng, 110)
    benchmark_text = plain.generate_prose(rng, 20)
    # Synthetic cases: low-quality text, an exact and a near duplicate, a shared passage, and a leaked benchmark item.
    injected = {
        100: clean_texts[0].replace(" ", "### "),
        101: clean_texts[1],
        102: clean_texts[2] + " One more line.",
    }
    injected |= {
        103: f"{clean_texts.pop()}\n{passage}",
        104: f"{passage} {clean_texts.pop()}",
        105: f"{clean_texts.pop()} {benchmark_text}",
    }
    rows = [
        (doc_id, text, "en", "web" if doc_id % 4 else "books")
        for doc_id, text in [*enumerate(clean_texts), *injected.items()]
    ]
    stream_df = _run_pipeline(spark, tmp_path, rows + odd_rows, benchmark_text)

    stage_dfs = [
        read_corpus_table(spark, f"{tmp_path}/out", name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(tuple(stage_df.columns) == DOCUMENT_COLUMNS for stage_df in stage_dfs)
    id_counts = [
        Counter(row[0] for row in stage_rows)
        for stage_rows in (rows + odd_rows, *map(tuples, stage_dfs))
    ]
    assert id_counts[0] - id_counts[1] == Counter(
        [100, 9002, 9003, 9004, 9006, None, -(2**63), 2**63 - 1]
    )
    assert (
        id_counts[1] - id_counts[2] == Counter([101, 102, 9001])
        and id_counts[2] == id_counts[3]
        and id_counts[3] - id_counts[4] == Counter([105])
    )
    output_by_id = {
        doc_id: (text, n_chars) for doc_id, text, _, _, n_chars in tuples(stage_dfs[-1])
    }
    assert [
        output_by_id[doc_id][0] for doc_id in range(len(clean_texts))
    ] == clean_texts
    for doc_id in (103, 104):
        expected_text = injected[doc_id].replace(passage, "")
        assert output_by_id[doc_id] == (expected_text, len(expected_text))
    assert Counter(
        tuples(stream_df.filter("epoch = 0").select(*DOCUMENT_COLUMNS))
    ) == Counter(tuples(stage_dfs[-1]))


def test_removes_repeated_passage_of_51_short_words_but_not_50(spark):
    at_threshold, below_threshold = (
        " ".join(f"{letter}{i}" for i in range(size))
        for letter, size in (("a", 51), ("b", 50))
    )
    single_letter_words = " ".join(Random(11).choices("abcdefgh", k=51))
    long_single_word = "-".join(map(str, range(150)))
    assert len(single_letter_words) == 101 and len(at_threshold) < 400 < len(
        long_single_word
    )
    rows, expected = [], {}
    for passage in (
        at_threshold,
        below_threshold,
        single_letter_words,
        long_single_word,
    ):
        for prefix, suffix in ((f"x{len(rows)} ", ""), ("", f"\ny{len(rows)}")):
            expected[len(rows)] = (
                prefix + (passage if passage == below_threshold else "") + suffix
            )
            rows.append((len(rows), prefix + passage + suffix))
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, plain.documents(spark, [*rows, (99, single_letter_words)]), ""
    )
    assert dict(tuples(deduplicated_df.select("doc_id", "text"))) == expected


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_each_downstream_stage_in_isolation_keeps_null_empty_and_blank_texts(
    spark, odd_rows, tmp_path, name
):
    write_table(
        create_small_df(spark, [(1, "one")], "item_id bigint, text string"),
        f"{tmp_path}/benchmark.parquet",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, plain.documents(spark, odd_rows), str(tmp_path)
    )
    actual = Counter(
        row[:4]
        for row in tuples(
            result_df.filter("epoch = 0") if name == "source_mixing" else result_df
        )
    )
    duplicate_row = odd_rows[6]
    contaminated_row = odd_rows[11]
    repeated_char_row = odd_rows[12]
    dropped_by_stage = {
        "near_duplicates": [duplicate_row],
        "repeated_passages": [duplicate_row, duplicate_row, repeated_char_row],
        "decontamination": [contaminated_row],
    }
    assert actual == Counter(odd_rows) - Counter(dropped_by_stage.get(name, []))


def test_output_is_empty_when_first_stage_drops_all_documents(spark, tmp_path):
    assert _run_pipeline(
        spark, tmp_path, [(1, None), (2, "too short")], "an item"
    ).isEmpty()
