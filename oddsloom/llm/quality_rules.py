"""Reject documents whose text statistics are outliers for their language and source.

Implemented entirely in Spark SQL, so no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsloom.functions.distributions import chi_squared_quantile
from oddsloom.functions.expressions import double, named_columns
from oddsloom.llm.corpus import ROW_KEY_EXPR, select_document_columns
from oddsloom.llm.robust_estimates import RobustEstimator
from oddsloom.operators.joins import join_dimension
from oddsloom.operators.running import PRECEDING_ROWS_FRAME, over_clause
from oddsloom.sources.scratch import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_non_letters",
)

# Each statistic's SQL expression, and the spread tolerated when most of a group has the same value.
# Square roots stabilize the variance of small proportions. Digits and punctuation come in bursts, as in dates or
# addresses, so a log transform compresses that long tail. Repetition is measured as odds, which approximate small
# proportions but are unbounded, so a mostly repeated text is an outlier on that statistic alone.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.06),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.04),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.04),
    "non_letters": ("ln(n_non_letters / word_chars + 0.005D)", 0.7),
    "duplicate_lines": ("sqrt(n_dup_lines / (n_lines - n_dup_lines))", 0.2),
    "repeated_words": (
        "sqrt(n_repeat_words / greatest(n_words - n_repeat_words, 1))",
        0.2,
    ),
}
# Statistics averaged over all words of a text, which have higher sampling variance in shorter texts.
AVERAGE_STATISTICS = ("word_length", "capitals", "non_letters")

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_LOW_32_BITS_MASK = (1 << 32) - 1
# Keys of a document's peer groups, from most to least specific.
_PEER_GROUP_KEYS = ("to_json(array(lang, source))", "to_json(array(lang))", "'[]'")


def apply_quality_rules(
    documents: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    confidence: float = 0.9999,
    min_group: int = 50,
    steady_words: int = 500,
) -> DataFrame:
    """Return each document's ``COUNT_COLUMNS``, ``base_failed``, ``distance`` from its peer group, and ``kept``.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of them are in repeated trigrams. All remaining texts are used to estimate the robust location and scatter
    of ``STATISTICS`` per language and source. A document is kept unless its Mahalanobis distance exceeds the
    ``confidence`` quantile for normally distributed data. A text of n words, where n < ``steady_words``, may
    deviate sqrt(steady_words / n) times as far in its ``AVERAGE_STATISTICS``.

    Feature vectors are deduplicated before fitting, so duplicates cannot dominate the baseline. A group with
    n < ``min_group`` distinct vectors has weight (n / min_group)^2 in its own baseline. The remaining weight
    goes to its language by the same rule, and then to the whole corpus. ``judged_by`` identifies the peer group
    with the largest weight as a JSON array: ``[lang, source]``, ``[lang]`` or ``[]``.

    Each input row, including duplicates and rows with a null id, produces one row with its ``doc_id`` and
    ``row_key``. A null language or source forms a regular group. A null or empty text has all counts 0 and
    fails the base rules. Rows that fail them have a null ``distance`` and ``judged_by``. Texts are never
    truncated, and other columns are ignored.
    """
    base_failed = f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    texts = select_document_columns(documents).selectExpr(
        "doc_id", ROW_KEY_EXPR, "lang", "source", "text"
    )
    doc_stats = materialize(compute_text_counts(texts)).select(
        "*",
        *named_columns(
            base_failed=base_failed,
            circles=f"array({', '.join(_PEER_GROUP_KEYS)})",
            own=_PEER_GROUP_KEYS[0],
        ),
        *named_columns(
            {
                name: f"IF({base_failed}, NULL, {sql})"
                for name, (sql, _) in STATISTICS.items()
            }
        ),
    )
    features = materialize(
        doc_stats.filter("NOT base_failed")
        .selectExpr("explode(circles) AS group", *STATISTICS)
        .distinct()
    )
    group_weights = materialize(_peer_group_weights(doc_stats, features, min_group))
    estimator = RobustEstimator(
        {name: spread for name, (_, spread) in STATISTICS.items()}
    )
    estimates = estimator.fit(
        join_dimension(
            features, group_weights.select("group").distinct(), "group", how="left_semi"
        )
    )
    dominant_groups = group_weights.groupBy("own").agg(
        *named_columns(peers="max_by(group, struct(share, -width))")
    )
    baselines = materialize(
        estimator.blend(join_dimension(group_weights, estimates, "group"), "own").join(
            dominant_groups, "own"
        )
    )

    shrinkage_factor = f"sqrt(least(1D, n_words / {max(steady_words, 1)}))"
    adjusted_stats = {
        name: F.expr(f"centre[{i}] + ({name} - centre[{i}]) * {shrinkage_factor}")
        for i, name in enumerate(STATISTICS)
        if name in AVERAGE_STATISTICS
    }
    max_distance = chi_squared_quantile(confidence, len(STATISTICS)) ** 0.5
    distance = named_columns(distance=f"sqrt({estimator.squared_distance})")
    return (
        join_dimension(doc_stats, baselines, "own", how="left")
        .withColumns(adjusted_stats)
        .select("doc_id", "row_key", *COUNT_COLUMNS, "base_failed", "peers", *distance)
        .select(
            "*",
            *named_columns(
                kept=f"NOT base_failed AND distance <= {double(max_distance)}"
            ),
        )
        .selectExpr("* EXCEPT (peers)", "IF(base_failed, NULL, peers) AS judged_by")
    )


def _peer_group_weights(
    doc_stats: DataFrame, features: DataFrame, min_group: int
) -> DataFrame:
    """Return each peer group's weight (``share``) in the baseline of each language and source. Weights sum to 1."""
    peer_groups = (
        doc_stats.select("own", "circles")
        .distinct()
        .selectExpr("own", "posexplode(circles) AS (width, group)")
    )
    credibility = f"IF(width = {len(_PEER_GROUP_KEYS) - 1}, 1D, pow(least(1D, count / {max(min_group, 1)}), 2))"
    return (
        join_dimension(peer_groups, features.groupBy("group").count(), "group")
        .select("*", *named_columns(trust=credibility))
        .select(
            "*",
            *named_columns(
                closer=f"collect_list(trust) {over_clause(['own'], ['width'], PRECEDING_ROWS_FRAME)}"
            ),
        )
        .select(
            "own",
            "group",
            "width",
            *named_columns(
                share="aggregate(closer, trust, (rest, taken) -> rest * (1 - taken))"
            ),
        )
        .filter("share > 0")
    )


def compute_text_counts(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``COUNT_COLUMNS`` and ``n_lines``, without a shuffle. Words are split on ASCII whitespace.

    Repeated trigrams are found by sorting, so even very long texts take O(n log n). The first sort uses integer
    keys, with the trigram's hash in the high 32 bits and its position in the low 32 bits. Only trigrams with
    matching hashes are sorted again as strings, which rules out hash collisions.
    """
    passthrough_columns = [name for name in df.columns if name != "text"]
    sort_key_expr = (
        f"(xxhash64(word, words[i + 1], words[i + 2]) & ~{_LOW_32_BITS_MASK}L) | i"
    )
    position_expr = f"int(key & {_LOW_32_BITS_MASK}L)"
    trigram_expr = f"struct(array_join(slice(words, {position_expr} + 1, 3), ' ') AS window, {position_expr} AS place)"
    intermediate_exprs = {
        "words": f"regexp_extract_all(text, r'{_WORD_CHAR_PATTERN}+', 0)",
        "lines": rf"filter(split(text, '\n'), line -> line RLIKE r'{_WORD_CHAR_PATTERN}')",
        "keys": f"sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (word, i) -> {sort_key_expr}))",
        "suspects": f"sort_array(transform({_adjacent_duplicates_sql('keys', 'shiftright({}, 32)')}, key -> {trigram_expr}))",
        "repeats": f"sort_array({_adjacent_duplicates_sql('suspects', '{}.window')}.place)",
    }
    df = df.select(*passthrough_columns, *named_columns(text="coalesce(text, '')"))
    for name, sql in intermediate_exprs.items():
        df = df.select("*", *named_columns({name: sql}))
    newly_covered_expr = (
        "transform(repeats, (place, i) -> least(3, place - get(repeats, i - 1)))"
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"aggregate({newly_covered_expr}, 0, (total, more) -> total + more)",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_non_letters": r"regexp_count(concat_ws('', words), r'\P{L}(?<!\p{M})')",
    }
    return df.select(
        *passthrough_columns,
        *named_columns({name: f"bigint({sql})" for name, sql in count_exprs.items()}),
    )


def _adjacent_duplicates_sql(array: str, key_template: str) -> str:
    """Build SQL that keeps the elements of a sorted array whose key equals that of an adjacent element.

    ``key_template`` is a format string that gives the key expression for one element.
    """
    current_key, prev_key, next_key = (
        key_template.format(item)
        for item in ("item", f"get({array}, i - 1)", f"get({array}, i + 1)")
    )
    return f"filter({array}, (item, i) -> {current_key} = {prev_key} OR {current_key} = {next_key})"
