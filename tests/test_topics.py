from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from oddsloom.plans import topics
from oddsloom.topics.model import TOLERANCE, fit_topic_model
from oddsloom.topics.tags import cluster_tags, count_shared_markets
from tests.support import assert_rows, frame, market, query, tuples


def _make_tagged_markets_df(spark, tag_lists):
    return frame(
        spark,
        "contracts",
        [market(f"m{n}", groupSlugs=tags) for n, tags in enumerate(tag_lists)],
    )


@pytest.mark.parametrize("tile_tags", [1, 4, 256])
def test_pair_counts_are_independent_of_tile_size(spark, tile_tags):
    rng = random.Random(5)
    vocabulary = [None, "", *map(str, range(60))]
    tag_lists = [
        rng.choices(vocabulary, k=rng.choice([0, 2, 3, 5, 40])) for _ in range(30)
    ]
    distinct_tag_lists = [sorted(set(tags) - {None}) for tags in tag_lists]
    tag_counts = Counter(tag for tags in distinct_tag_lists for tag in tags)
    pair_counts = Counter(
        pair for tags in distinct_tag_lists for pair in combinations(tags, 2)
    )
    expected = [
        (a, b, n, tag_counts[a], tag_counts[b])
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    assert_rows(
        count_shared_markets(_make_tagged_markets_df(spark, tag_lists), tile_tags),
        expected,
    )


def test_market_with_all_tags_is_not_exploded_into_pairs(spark):
    all_tags = [f"{n:05}" for n in range(40_000)]
    tag_pairs = [all_tags[n : n + 2] for n in range(0, len(all_tags), 2)]
    result = count_shared_markets(
        _make_tagged_markets_df(spark, [all_tags, *tag_pairs])
    )
    assert_rows(result, [(*pair, 2, 2, 2) for pair in tag_pairs])


def test_clustering_requires_jaccard_similarity_of_at_least_five_percent(spark):
    tag_lists = [["a", "b"]] * 2 + [["a"]] * 38 + [["c", "d"]] * 2 + [["c"]] * 39
    result = cluster_tags(_make_tagged_markets_df(spark, tag_lists))
    assert_rows(
        result,
        [("a", "a", 2, 40), ("b", "a", 2, 2), ("c", "c", 1, 41), ("d", "d", 1, 2)],
    )


def test_markets_that_share_a_tag_tend_to_share_a_topic(spark, sample_dir, tmp_path):
    result = topics.market_topic_model(spark, sample_dir, str(tmp_path)).toArrow()
    tag_rows = tuples(
        query(sample_dir, "SELECT id, list_distinct(groupSlugs) FROM contracts")
    )
    tags = {market_id: frozenset(slugs) for market_id, slugs in tag_rows if slugs}
    mixtures = {
        market_id: (num_tags, topic, weights)
        for market_id, num_tags, topic, weights in tuples(result)
    }
    assert mixtures.keys() == tags.keys()
    for market_id, (num_tags, topic, weights) in mixtures.items():
        assert (num_tags, topic, len(weights)) == (
            len(tags[market_id]),
            np.argmax(weights),
            20,
        )
        assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
    assert len(
        {(tags[market_id], *mixtures[market_id][2]) for market_id in tags}
    ) == len(set(tags.values()))

    pair_flags = [
        (bool(tags[a] & tags[b]), mixtures[a][1] == mixtures[b][1])
        for a, b in combinations(tags, 2)
    ]
    shares_tag, same_topic = np.array(pair_flags).T
    assert len({topic for _, topic, _ in mixtures.values()}) >= 5
    assert same_topic[shares_tag].mean() >= 1.5 * same_topic.mean()

    topic_tags_df = spark.read.parquet(str(tmp_path / "topic_tags.parquet"))
    assert topic_tags_df.count() == 20 * len(frozenset().union(*tags.values()))


def test_topic_model_is_deterministic_across_partition_counts(spark, many_partitions):
    rng = random.Random(2)
    markets = _make_tagged_markets_df(
        spark, [[f"tag{rng.randrange(900)}" for _ in range(2)] for _ in range(9000)]
    )
    first, second = (
        fit_topic_model(markets.repartition(n), num_topics=4).mixtures for n in (2, 7)
    )
    assert_rows(first, second)


def test_training_stops_once_topic_assignments_converge(spark, sample_dir):
    markets = spark.read.parquet(f"{sample_dir}/contracts.parquet")
    baseline = fit_topic_model(markets)
    strict = fit_topic_model(markets, tolerance=TOLERANCE / 10)
    assert baseline.moves[-1] < TOLERANCE <= min(baseline.moves[:-1]) and len(
        strict.moves
    ) > len(baseline.moves)
    baseline_rows, strict_rows = (
        set(tuples(model.mixtures.select("id", "topic")))
        for model in (baseline, strict)
    )
    assert len(baseline_rows - strict_rows) < 0.02 * len(baseline_rows)


def test_rare_tags_get_individual_weights_in_large_vocabulary(spark):
    tag_lists = [
        [f"side{n % 2}", *(f"{n % 2}:{n}:{i}" for i in range(3))] for n in range(20_000)
    ]
    model = fit_topic_model(
        _make_tagged_markets_df(spark, [*tag_lists, [None], []]),
        num_topics=2,
        updates=4,
    )
    weights = (
        model.tag_weights.toArrow()
        .to_pandas()
        .pivot(index="tag", columns="topic", values="weight")
    )
    assert len(weights) == 60_002 and weights.sum().tolist() == pytest.approx([1, 1])
    topic_by_id = dict(tuples(model.mixtures.select("id", "topic")))
    top_topic = weights.idxmax(axis=1)
    assert len(topic_by_id) == len(tag_lists) and set(topic_by_id.values()) == {0, 1}
    assert (
        np.mean(
            [
                top_topic[t] == topic_by_id[f"m{n}"]
                for n, tags in enumerate(tag_lists)
                for t in tags[1:]
            ]
        )
        > 0.8
    )


def test_clusters_match_brute_force_despite_pruning_imbalanced_pairs(spark):
    rng = random.Random(8)
    tag_sets = [
        {f"t{int(300 ** rng.random()):03}" for _ in range(rng.randint(1, 4))}
        for _ in range(900)
    ]
    counts = Counter(tag for tags in tag_sets for tag in tags)
    pair_counts = Counter(
        pair for tags in tag_sets for pair in combinations(sorted(tags), 2)
    )
    labels = {tag: tag for tag in counts}
    for (a, b), num_shared in pair_counts.items():
        if num_shared > 1 and 20 * num_shared >= counts[a] + counts[b] - num_shared:
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                tag: min_label if label == max_label else label
                for tag, label in labels.items()
            }
    sizes = Counter(labels.values())
    markets = _make_tagged_markets_df(spark, map(sorted, tag_sets))
    assert_rows(
        cluster_tags(markets),
        [(tag, label, sizes[label], counts[tag]) for tag, label in labels.items()],
    )
    frequent_pairs = [
        pair for pair, num_shared in pair_counts.items() if num_shared > 1
    ]
    balanced_pairs = [
        (a, b)
        for a, b in frequent_pairs
        if 20 * min(counts[a], counts[b]) >= max(counts[a], counts[b])
    ]
    assert len(balanced_pairs) < len(frequent_pairs)
    assert_rows(
        count_shared_markets(markets, min_ratio=Fraction(1, 20)).select(
            "tag_a", "tag_b"
        ),
        balanced_pairs,
    )
