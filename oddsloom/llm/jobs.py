"""Jobs that run each corpus operator on the full tables in a data directory and return compact per-row results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from oddsloom.functions.expressions import named_columns
from oddsloom.llm.collocations import mine_collocations
from oddsloom.llm.compression_classifier import fit_compression_model, score_quality
from oddsloom.llm.corpus import read_corpus_table
from oddsloom.llm.decontamination import find_contamination
from oddsloom.llm.html_examples import generate_synthetic_pages
from oddsloom.llm.html_extraction import extract_main_text, fit_block_tree, label_blocks
from oddsloom.llm.jaccard_join import find_near_duplicate_groups
from oddsloom.llm.lexical_search import search
from oddsloom.llm.licenses import scan_licenses
from oddsloom.llm.mixing import mix_sources, compute_temperature_mixture
from oddsloom.llm.pseudo_likelihood import score_pseudo_likelihood
from oddsloom.llm.quality_rules import apply_quality_rules
from oddsloom.llm.repeated_spans import audit_repeats
from oddsloom.llm.token_files import read_token_files, write_token_files
from oddsloom.sources.scratch import resolve_output_dir

_IS_HOLDOUT = "crc32(binary(string(doc_id))) % 4 <=> 2"
_GOOD_QUALITY_THRESHOLD = 0.7


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram shared with a benchmark item, and the items matched."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        *named_columns(
            n_items="bigint(size(item_ids))",
            items_sha256="sha2(array_join(item_ids, ','), 256)",
        ),
        *named_columns(contaminated="n_hit > 0"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base quality rules and for being an outlier within its language and source."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
        "judged_by",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page using a decision tree trained on synthetic pages."""
    tree = fit_block_tree(label_blocks(generate_synthetic_pages(spark)))
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"), tree)


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a stream that weights each source by the square root of its size."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(documents, compute_temperature_mixture(documents)).drop(
        "text", "lang"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a compression-based classifier, holding out a quarter of the ids from training."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_compression_model(documents, labels.filter(f"NOT ({_IS_HOLDOUT})"))
    return score_quality(documents, model).select(
        "doc_id",
        *named_columns(
            held_out=_IS_HOLDOUT,
            score="score",
            predicted=f"int(score >= {_GOOD_QUALITY_THRESHOLD}D)",
        ),
        "margin",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license families mentioned in each document, their word positions, and any license notices."""

    def build_labels_expr(matches_col: str) -> str:
        return f"array_join(array_sort(array_distinct({matches_col}.label)), ',')"

    return (
        scan_licenses(read_corpus_table(spark, data_dir, "documents"))
        .select("*", *named_columns(base="filter(matches, found -> found.is_base)"))
        .select(
            "doc_id",
            "n_words",
            *named_columns(n_base="bigint(size(base))"),
            *named_columns(
                first_word="array_min(base.first_word)",
                last_word="array_max(base.first_word)",
            ),
            *named_columns(
                base_labels=build_labels_expr("base"),
                labels=build_labels_expr("matches"),
            ),
            "score",
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its pseudo-likelihood under a masked word model fitted on the whole corpus."""
    return score_pseudo_likelihood(read_corpus_table(spark, data_dir, "documents"))


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes, and report per-document removals and a hash of the remainder.

    A passage of over 50 words can be shorter than 400 bytes, so those repeats are also removed from the ``text``
    returned for training. The counts describe the byte ranges in ``spans``; ``all_spans`` lists all ranges
    removed from ``text``.
    """
    return audit_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=400, min_words=51
    ).select(
        "doc_id",
        "n_bytes",
        *named_columns(
            n_removed="n_bytes - length(kept_bytes)", n_spans="bigint(size(spans))"
        ),
        *named_columns(kept_sha256="sha2(kept_bytes, 256)"),
        "text",
        "spans",
        "all_spans",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 over four-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, shingle_words=4, similarity=0.85).drop(
        "row_key", "group"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search(documents, benchmark, top=10)


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the two parts of its lowest-scoring split, and
    ``n`` is the total word count of its language.
    """
    phrases = mine_collocations(
        read_corpus_table(spark, data_dir, "documents"),
        min_count=100,
        max_words=5,
        top=2000,
    )
    count_columns = named_columns(a="count", l="left_count", r="right_count", n="total")
    return phrases.select("lang", "rank", "phrase", *count_columns, "score")


def packed_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum.

    Files are written to ``tokens`` under ``out_dir``. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    path = f"{resolve_output_dir(spark, out_dir)}/tokens"
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), path, tokenizer_file, end_id=2
    )
    stored_tokens = read_token_files(spark, path, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", *named_columns(ids_crc32="crc32(ids)")
    )
