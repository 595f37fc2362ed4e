"""Mine collocations: phrases whose parts co-occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.llm.corpus import select_document_columns
from oddsloom.llm.prefix_free import build_chunk_dictionary, find_frequent_phrases
from oddsloom.operators.joins import join_dimension
from oddsloom.operators.running import with_preceding_aggregates
from oddsloom.sources.scratch import materialize, working_tables

UNKNOWN_LANG = "und"
CHUNK_WORDS = 48


def mine_collocations(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2000,
    absorb_percent: int = 100,
    chunk_words: int = CHUNK_WORDS,
) -> DataFrame:
    """Return each language's ``top`` phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    A-Z is lowercased, words are split on spaces and tabs, and phrases never span ``.,;:!?`` or a line break.
    The output has the columns of :func:`score_phrases` plus a 1-based ``rank``, ordered by descending score,
    then descending count, then the phrase's bytes. ``chunk_words`` affects only performance, never the result.

    A null ``lang`` is treated as ``und``. Null and empty texts have no words. Ids are ignored, so duplicate
    rows are each counted. Texts are never truncated, extra columns are ignored, and an empty input returns
    no rows.
    """
    if max_words < 2 or min(min_count, top, chunk_words) < 1:
        raise ValueError(
            "max_words must be 2 or more, and min_count, top and chunk_words must be positive"
        )
    texts = select_document_columns(documents).select(
        *named_columns(lang=f"coalesce(lang, '{UNKNOWN_LANG}')"), "text"
    )
    with working_tables(documents.sparkSession) as store:
        dictionary = store(
            build_chunk_dictionary(texts, overlap=max_words - 1, modulus=chunk_words)
        )
        totals = dictionary.groupBy("lang").agg(
            *named_columns(total="sum(owned * frequency)")
        )
        scored = score_phrases(
            find_frequent_phrases(dictionary, max_words, min_count, store),
            totals,
            absorb_percent,
        )
        sortable = store(scored).select(
            "*", *named_columns(order="struct(-score, -count, phrase)")
        )
        ranked = with_preceding_aggregates(
            sortable, ["lang"], ["order"], sums={"ahead": "1"}
        ).filter(f"ahead < {top}")
        return materialize(
            ranked.select(*scored.columns, *named_columns(rank="ahead + 1"))
        )


def score_phrases(
    counts: DataFrame, totals: DataFrame, absorb_percent: int = 100
) -> DataFrame:
    """Score each multi-word phrase by its lowest-scoring split, given the ``total`` word count per ``lang``.

    ``counts`` has ``lang``, ``phrase``, ``num_words`` and ``count`` for the phrases and all their subphrases.
    A split scores ``floor(1000 * count * total / (left_count * right_count))``, computed exactly. Ties go to
    the first split, and ``cut`` is the number of words before it. A phrase is dropped if a longer phrase
    contains it and has at least ``absorb_percent`` percent of its count. Counts never increase as a phrase
    grows, so checking one-word extensions is sufficient.
    """

    def join_part_count(splits: DataFrame, side: str) -> DataFrame:
        part_counts = counts.select(
            "lang", *named_columns({f"{side}_part": "phrase", f"{side}_count": "count"})
        )
        return join_dimension(splits, part_counts, f"{side}_part", "lang")

    def decimal_product(*factors: str) -> str:
        return " * ".join(f"CAST({factor} AS DECIMAL(19, 0))" for factor in factors)

    phrases = counts.filter("num_words > 1")
    splits = phrases.select(
        "*", *named_columns(cut="explode(sequence(1, num_words - 1))")
    ).select(
        "*",
        *named_columns(left_part="substring_index(phrase, ' ', cut)"),
        *named_columns(right_part="substring_index(phrase, ' ', cut - num_words)"),
    )
    score_expr = f"({decimal_product('1000', 'count', 'total')}) DIV ({decimal_product('left_count', 'right_count')})"
    scored = (
        join_dimension(
            join_part_count(join_part_count(splits, "left"), "right"), totals, "lang"
        )
        .groupBy("lang", "phrase", "num_words", "count", "total")
        .agg(
            *named_columns(
                weakest=f"min(struct({score_expr} AS score, cut, left_count, right_count))"
            )
        )
    )
    subphrase_expr = "explode(array(substring_index(phrase, ' ', num_words - 1), substring_index(phrase, ' ', 1 - num_words)))"
    extension_counts = (
        phrases.filter("num_words > 2")
        .select("lang", "count", *named_columns(phrase=subphrase_expr))
        .groupBy("lang", "phrase")
        .agg(*named_columns(longer_count="max(count)"))
    )
    return (
        scored.join(extension_counts, ["lang", "phrase"], "left")
        .filter(
            f"longer_count IS NULL OR 100 * longer_count < {absorb_percent} * count"
        )
        .select("lang", "phrase", "num_words", "count", "total", "weakest.*")
    )
