"""Read the tables of a text corpus and filter out rejected documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oddsloom.operators.joins import join_dimension
from oddsloom.sources.tables import conform_to_schema

_REQUIRED_SCHEMA = StructType().add("doc_id", "long").add("text", "string")
_OPTIONAL_SCHEMA = (
    StructType().add("lang", "string").add("source", "string").add("n_chars", "long")
)
DOCUMENT_COLUMNS = (*_REQUIRED_SCHEMA.names, *_OPTIONAL_SCHEMA.names)

# Join key that matches a filter result to its source row, even when doc_id is null or duplicated.
ROW_KEY_EXPR = (
    "concat_ws(':', doc_id, xxhash64(text, lang, lang IS NULL, source)) AS row_key"
)
DIGEST_EXPR = "unhex(md5(text)) AS digest"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_document_columns(df: DataFrame) -> DataFrame:
    """Select only the five document columns. ``lang``, ``source`` and ``n_chars`` are optional in the input."""
    return conform_to_schema(df, _REQUIRED_SCHEMA, _OPTIONAL_SCHEMA)


def drop_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` does not appear in ``rejected``.

    The number of keys grows with the corpus, so both sides are shuffled. A sort-merge join can spill to disk,
    so it handles any number of keys.
    """
    rejected_keys = rejected.select("row_key").distinct().hint("merge")
    keyed_documents = select_document_columns(documents).selectExpr("*", ROW_KEY_EXPR)
    return join_dimension(
        keyed_documents, rejected_keys, "row_key", how="left_anti"
    ).drop("row_key")
