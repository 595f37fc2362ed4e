"""From raw documents to a training stream: filter, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the
last return the document columns. Extra columns are ignored, texts are never truncated on read, and empty
input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from oddsloom.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table, drop_rejected
from oddsloom.llm.decontamination import find_contamination
from oddsloom.llm.jaccard_join import drop_near_duplicates
from oddsloom.llm.mixing import mix_sources, compute_temperature_mixture
from oddsloom.llm.quality_rules import apply_quality_rules
from oddsloom.llm.repeated_spans import remove_repeated_spans
from oddsloom.session import build_session
from oddsloom.sources.scratch import resolve_output_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null and empty texts are dropped. A null language or source forms its own group. Each row is evaluated on
    its own text even if its id is null or duplicated, and duplicate rows get the same result.
    """
    return drop_rejected(docs, apply_quality_rules(docs).filter("NOT kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster.

    Null ids sort last, a row hash breaks ties, and exact duplicates are kept once. Rows whose text is null or
    has no words belong to no cluster and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of over 50 words or at least 400 bytes, and drop documents left with no words.

    Ids are ignored, so duplicate rows count as ordinary repeats. Null and empty texts pass through unchanged.
    """
    deduplicated = remove_repeated_spans(docs, min_bytes=400, min_words=51)
    return deduplicated.filter(r"size(spans) = 0 OR text RLIKE r'\S'").select(
        *DOCUMENT_COLUMNS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a 10-word n-gram from a benchmark item, or the whole of a shorter item.

    Null and empty texts are kept. Each row is evaluated on its own text even if its id is null or duplicated.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_rejected(docs, find_contamination(docs, benchmark).filter("n_hit > 0"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Assign each row its positions in a training stream that weights each source by the square root of its size.

    Smaller sources are upsampled, up to about four times. A null source is treated as a separate source. Rows
    with null or empty texts, rows with null ids and duplicate rows all get their own positions.
    """
    return mix_sources(docs, compute_temperature_mixture(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to a new Parquet table under ``out_dir``."""
    output_path = resolve_output_dir(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}.parquet")
        docs = read_corpus_table(spark, output_path, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
