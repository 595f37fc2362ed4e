"""Tag co-occurrence, and clustering of similar tags into broader topics."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.markets import DISTINCT_TAGS
from oddsloom.operators.components import connected_components
from oddsloom.operators.joins import join_dimension
from oddsloom.sources.scratch import materialize

# Tag lists longer than this count as long. Their pairs are generated in square tiles of this size.
TAGS_PER_TILE = 256


def explode_market_tags(contracts: DataFrame) -> DataFrame:
    """Return one row per market ``id`` and ``tag``, with the market's tag count."""
    return contracts.select("id", *named_columns(tags=DISTINCT_TAGS)).select(
        "id", *named_columns(num_tags="size(tags)", tag="explode(tags)")
    )


def count_shared_markets(
    contracts: DataFrame,
    tile_size: int = TAGS_PER_TILE,
    min_ratio: Fraction = Fraction(0),
) -> DataFrame:
    """Return the tag pairs that share at least two markets, with the shared and per-tag market counts.

    Two pruning rules avoid generating most other pairs. Tags on a single market are dropped, since they
    cannot qualify. Each tag also skips its longest tag list (``spared``) if that list is long: a qualifying
    pair must appear in another list too, so it is enough to look up those candidates in the skipped list.

    Pairs whose smaller market count is below ``min_ratio`` of the larger are filtered out before the shuffle.
    """
    market_tags = explode_market_tags(contracts)
    tag_stats = materialize(
        market_tags.groupBy("tag")
        .agg(
            *named_columns(
                num_markets="count(*)",
                spared=f"max(IF(num_tags > {tile_size}, struct(num_tags, id), NULL)).id",
            )
        )
        .filter("num_markets > 1")
    )
    tag_lists = (
        join_dimension(market_tags, tag_stats, "tag")
        .groupBy("id")
        .agg(
            *named_columns(
                tags="sort_array(collect_list(struct(tag, num_markets, id <=> spared AS is_spared)))"
            )
        )
    )
    candidate_pairs = join_dimension(
        _count_pairs(tag_lists, tile_size, min_ratio),
        tag_stats.select(*named_columns(tag_a="tag", num_a="num_markets"), "spared"),
        "tag_a",
    ).filter("formed > 1 OR spared IS NOT NULL")
    long_list_tags = market_tags.filter(f"num_tags > {tile_size}").select(
        *named_columns(spared="id", tag_b="tag", in_spared="1")
    )
    pairs = (
        join_dimension(candidate_pairs, long_list_tags, "tag_b", "spared", how="left")
        .select("*", *named_columns(num_shared="formed + coalesce(in_spared, 0)"))
        .filter("num_shared > 1")
    )
    return join_dimension(
        pairs,
        tag_stats.select(*named_columns(tag_b="tag", num_b="num_markets")),
        "tag_b",
    ).select("tag_a", "tag_b", "num_shared", "num_a", "num_b")


def _count_pairs(
    tag_lists: DataFrame, tile_size: int, min_ratio: Fraction
) -> DataFrame:
    """Count pairs in sorted tag lists. Repartition by tile first, so a long list is spread across tasks."""

    def slice_tile(tile_column: str) -> str:
        return f"slice(tags, {tile_column} * {tile_size} + 1, {tile_size})"

    meets_min_ratio = (
        f"least(a.num_markets, b.num_markets) * {min_ratio.denominator}"
        f" >= greatest(a.num_markets, b.num_markets) * {min_ratio.numerator}"
    )
    last_tile_expr = f"CAST((size(tags) - 1) DIV {tile_size} AS INT)"
    return (
        tag_lists.filter("size(tags) > 1")
        .select("*", *named_columns(tile_a=f"explode(sequence(0, {last_tile_expr}))"))
        .select(
            "*",
            *named_columns(
                firsts=f"filter({slice_tile('tile_a')}, t -> NOT t.is_spared)"
            ),
        )
        .filter("size(firsts) > 0")
        .select(
            "*", *named_columns(tile_b=f"explode(sequence(tile_a, {last_tile_expr}))")
        )
        .select(
            "id",
            "tile_a",
            "tile_b",
            "firsts",
            *named_columns(seconds=slice_tile("tile_b")),
        )
        .repartition("id", "tile_a", "tile_b")
        .select("seconds", *named_columns(a="explode(firsts)"))
        .select("a", *named_columns(b="explode(seconds)"))
        .filter(f"a.tag < b.tag AND {meets_min_ratio}")
        .groupBy(*named_columns(tag_a="a.tag", tag_b="b.tag"))
        .agg(*named_columns(formed="count(*)"))
    )


def compute_cooccurrence(contracts: DataFrame) -> DataFrame:
    """Return the pairs from :func:`count_shared_markets` with their Jaccard similarity and lift."""
    pairs = count_shared_markets(contracts).select(
        "*",
        *named_columns(
            jaccard="num_shared / (num_a + num_b - num_shared)",
            lift="num_shared / num_a / num_b",
        ),
    )
    return pairs.withColumn(
        "lift", pairs.lift * contracts.selectExpr("count(*)").scalar()
    )


def cluster_tags(
    contracts: DataFrame, min_jaccard: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Assign each tag to a cluster: its connected component in the Jaccard similarity graph."""
    edges = count_shared_markets(contracts, min_ratio=min_jaccard).filter(
        f"num_shared * {min_jaccard.denominator}"
        f" >= (num_a + num_b - num_shared) * {min_jaccard.numerator}"
    )
    components = materialize(
        connected_components(edges.select(*named_columns(a="tag_a", b="tag_b")))
    )
    clusters = components.groupBy("component").agg(
        *named_columns(least_tag="min(node)", size="count(*)")
    )
    membership = join_dimension(components, clusters, "component").withColumnRenamed(
        "node", "tag"
    )
    return (
        explode_market_tags(contracts)
        .groupBy("tag")
        .agg(*named_columns(num_markets="count(*)"))
        .join(membership, "tag", "left")
        .select(
            "tag",
            *named_columns(
                cluster_tag="coalesce(least_tag, tag)", cluster_size="coalesce(size, 1)"
            ),
            "num_markets",
        )
    )
