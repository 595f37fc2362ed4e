"""Extract the main text of web pages with a decision tree over shallow features of their text blocks.

See Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features" (2010). The
tree uses the word count and link density of each block and its two neighbours. These cannot distinguish a user
comment from a paragraph, or a two-word paragraph from a notice, so it also uses a few features of the
surrounding markup. When the markup is ambiguous or missing, it falls back on word counts and link densities.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsloom.functions.tasks import register_pickle_by_value
from oddsloom.llm.blocks import decode_texts, map_blocks
from oddsloom.llm.decision_tree import Tree, classify, fit_tree
from oddsloom.llm.html_blocks import (
    FEATURES,
    TextBlock,
    compute_block_features,
    split_blocks,
)

register_pickle_by_value(__name__)


def label_blocks(labelled_pages: DataFrame) -> DataFrame:
    """Return the ``FEATURES`` of each ``html`` block, labelled ``is_main`` if it matches a line of ``main_text``."""
    schema = ", ".join([*(f"{name} double" for name in FEATURES), "is_main boolean"])
    return map_blocks(
        labelled_pages.select("html", "main_text"), "html", _label_batch, schema
    )


def fit_block_tree(
    labelled_blocks: DataFrame,
    max_rows: int = 50_000,
    max_depth: int = 14,
    min_leaf: int = 10,
) -> Tree:
    """Fit the tree on at most ``max_rows`` labelled blocks, sampled by hash. Rows containing nulls are dropped."""
    columns = [*FEATURES, "is_main"]
    sample = (
        labelled_blocks.select(*columns)
        .dropna()
        .orderBy(F.xxhash64(*columns))
        .limit(max_rows)
        .toArrow()
    )
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES]).astype(
        float
    )
    return fit_tree(features, sample["is_main"].to_numpy(), max_depth, min_leaf)


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text``, ``n_chars``, ``n_blocks`` and ``n_kept``.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Blocks
    classified as main text are joined with newlines in page order.

    Each input row produces one output row, including duplicates and rows with a null id or URL. The text is
    empty if ``html`` is null, empty or has no main text. Pages are never truncated, and other columns are
    ignored. No shuffle is required.
    """
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", "string(html) AS html"
    )
    schema = "page_id bigint, url string, text string, n_chars bigint, n_blocks bigint, n_kept bigint"
    return map_blocks(pages, "html", partial(_extract_batch, tree=tree), schema)


def _featurize_pages(rows: pa.RecordBatch) -> tuple[list[list[TextBlock]], np.ndarray]:
    """Return the blocks of each page and a feature matrix with one row per block, in the same order."""
    page_blocks = [split_blocks(html) for html in decode_texts(rows["html"])]
    features = [row for blocks in page_blocks for row in compute_block_features(blocks)]
    return page_blocks, np.array(features, float).reshape(-1, len(FEATURES))


def _label_batch(rows: pa.RecordBatch) -> dict:
    page_blocks, features = _featurize_pages(rows)
    main_lines = [set(text.split("\n")) for text in decode_texts(rows["main_text"])]
    labels = [
        block.text in lines
        for blocks, lines in zip(page_blocks, main_lines, strict=True)
        for block in blocks
    ]
    return dict(zip(FEATURES, features.T, strict=True)) | {"is_main": labels}


def _extract_batch(rows: pa.RecordBatch, tree: Tree) -> dict:
    page_blocks, features = _featurize_pages(rows)
    predictions = iter(classify(tree, features).tolist())
    main_lines = [
        [block.text for block in blocks if next(predictions)] for blocks in page_blocks
    ]
    texts = ["\n".join(lines) for lines in main_lines]
    return {
        "page_id": rows["page_id"],
        "url": rows["url"],
        "text": texts,
        "n_chars": [len(text) for text in texts],
        "n_blocks": [len(blocks) for blocks in page_blocks],
        "n_kept": [len(lines) for lines in main_lines],
    }
