from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from oddsloom.llm import jobs, pseudo_likelihood
from oddsloom.llm.blocks import CASED_WORD_TABLE, split_words
from oddsloom.llm.pseudo_likelihood import NetworkSize, score_pseudo_likelihood
from oddsloom.llm.window_network import LEVELS, CONTEXT_RADIUS, Network
from tests.llm import plain
from tests.support import assert_rows, tuples


def _unigram_scores(texts):
    tokenized_texts = [plain.words_of(text) for text in texts]
    counts = Counter(word for words in tokenized_texts for word in words)
    total = counts.total()
    return [
        math.fsum(math.log(counts[word] / total) for word in words)
        for words in tokenized_texts
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(np.arange(1, 13), np.arange(12) % 5 + 1, embedding=4, hidden=6)
    weights = rng.normal(0, 0.3, len(network.initial_weights(0)))
    word_ids = np.pad(rng.integers(1, 13, 40), CONTEXT_RADIUS)
    perturbation = rng.normal(size=len(weights)) * 1e-7
    loss_plus, loss_minus = (
        -network.log_probabilities(weights + sign * perturbation, word_ids).mean()
        for sign in (1, -1)
    )
    gradient = network.gradient(weights, word_ids, np.flatnonzero(word_ids))
    assert gradient @ perturbation == pytest.approx(
        (loss_plus - loss_minus) / 2, rel=1e-4
    )


def test_untrained_model_matches_unigram_model_including_words_looked_up_by_join(
    spark, odd_rows, monkeypatch
):
    monkeypatch.setattr(pseudo_likelihood, "MAX_SENT_WORDS", 100)
    scores = score_pseudo_likelihood(
        plain.documents(spark, odd_rows), epochs=0
    ).toArrow()
    unigram_scores = _unigram_scores([row[1] for row in odd_rows])
    expected = [
        (row[0], len(plain.words_of(row[1])), score)
        for row, score in zip(odd_rows, unigram_scores, strict=True)
    ]
    assert_rows(scores.drop_columns("pseudo_perplexity"), expected, tolerance=0.05)
    for _, n_words, log_likelihood, perplexity in tuples(scores):
        assert perplexity == (
            pytest.approx(math.exp(-log_likelihood / n_words)) if n_words else None
        )


def test_context_disambiguates_hundreds_of_words_with_same_shape(spark):
    rng = Random(7)
    # Synthetic vocabulary of 600 words with the same suffix, each paired with exactly one other word.
    texts = [
        " ".join(f"a{n}ing b{n}ing" for n in rng.choices(range(300), k=200))
        for _ in range(3000)
    ]
    texts.append(
        " ".join(f"a{n}ing b{(n + 1) % 300}ing" for n in rng.choices(range(300), k=200))
    )
    scores_df = score_pseudo_likelihood(plain.documents(spark, enumerate(texts)))
    *matched_perplexities, mismatched_perplexity = (
        row[-1] for row in sorted(tuples(scores_df))
    )
    assert max(matched_perplexities) < 10 and mismatched_perplexity > 600


def test_trained_scores_match_per_word_reference(spark, monkeypatch):
    captured, rng = {}, Random(8)
    for name in ("_lexicon", "_train"):
        original_fn = getattr(pseudo_likelihood, name)
        monkeypatch.setattr(
            pseudo_likelihood,
            name,
            lambda *args, f=original_fn: captured.setdefault(f.__name__, f(*args)),
        )
    texts = [plain.generate_prose(rng, size, 400) for size in (1, 2, 7, *[300] * 20)]
    scores_df = score_pseudo_likelihood(
        plain.documents(spark, enumerate(texts)), epochs=2, size=NetworkSize(100, 30)
    )
    (lexicon, network), counts = captured["_lexicon"], Counter(" ".join(texts).split())
    embeddings, hidden_weights, bias, output_weights = network.layers(
        captured["_train"]
    )
    word_hashes = pseudo_likelihood._hash_words(
        split_words([word.encode() for word in counts], CASED_WORD_TABLE)
    )
    leaf_by_word = dict(
        zip(
            counts, lexicon.leaf_of[lexicon.words.get_indexer(word_hashes)], strict=True
        )
    )
    leaf_counts = np.bincount(
        [leaf - 1 for leaf in leaf_by_word.values()],
        list(counts.values()),
        network.branches**LEVELS,
    )
    leaf_counts = leaf_counts.reshape([network.branches] * LEVELS)

    def compute_probability(words: list[str], position: int) -> float:
        context_positions = (
            i
            for i in range(position - CONTEXT_RADIUS, position + CONTEXT_RADIUS + 1)
            if i != position
        )
        context_words = [
            words[i] if 0 <= i < len(words) else None for i in context_positions
        ]
        inputs = np.concatenate(
            [
                embeddings[network.symbol_of[leaf_by_word.get(word, 0)]]
                for word in context_words
            ]
        )
        exp_logits = np.exp(
            np.maximum(inputs @ hidden_weights + bias, 0) @ output_weights
        ).reshape(LEVELS, -1)
        node, probability = leaf_counts, 1.0
        for level_exp_logits, branch in zip(
            exp_logits,
            np.unravel_index(leaf_by_word[words[position]] - 1, leaf_counts.shape),
            strict=True,
        ):
            branch_scores = level_exp_logits * node.reshape(len(node), -1).sum(axis=1)
            node = node[branch]
            probability = probability * branch_scores[branch] / branch_scores.sum()
        return probability * counts[words[position]] / node

    expected = [
        sum(math.log(compute_probability(words, i)) for i in range(len(words)))
        for words in map(str.split, texts)
    ]
    assert_rows(
        scores_df.select("doc_id", "log_likelihood"),
        enumerate(expected),
        tolerance=0.01,
    )
    assert sum(expected) > sum(_unigram_scores(texts)) + 50


def test_empty_table(no_documents):
    assert score_pseudo_likelihood(no_documents).isEmpty()


def test_job_outperforms_unigram_baseline(spark, sample_dir):
    texts = [text for (text,) in plain.read_rows(sample_dir, "documents", "text")]
    scores = jobs.language_model_scores(spark, sample_dir).toArrow()
    assert len(scores) == len(texts)
    log_likelihood_gain = sum(scores["log_likelihood"].to_pylist()) - sum(
        _unigram_scores(texts)
    )
    assert log_likelihood_gain > 0.3 * sum(scores["n_words"].to_pylist())
