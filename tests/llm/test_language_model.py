"""Tests for the interpolated n-gram model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from jobtide.llm import ngram_counts
from jobtide.llm.jobs import language_model_scores
from jobtide.llm.language_model import fit_mixture_weights, score_texts
from tests.compare import rows
from tests.llm.made_up import documents, generate_text, words_of


def ngrams_of(text):
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = ["<start> ", "<start> ", *words_of(text), "<end> "]
    return [
        [tuple(tokens[end - n : end]) for n in (1, 2, 3)]
        for end in range(3, len(tokens) + 1)
    ]


def predictions(text, train_texts, vocab_size):
    """Yield each token's bucket and its probability estimates for contexts seen in training."""
    seen = [
        gram
        for train_text in train_texts
        for grams in ngrams_of(train_text)
        for gram in grams
    ]
    counts = Counter(seen)
    contexts = Counter(gram[:-1] for gram in seen)
    for grams in ngrams_of(text):
        usable = [gram for gram in grams if contexts[gram[:-1]]]
        bucket = len(usable), contexts[usable[-1][:-1]].bit_length()
        yield bucket, [
            1 / (vocab_size + 1),
            *(counts[g] / contexts[g[:-1]] for g in usable),
        ]


def brute_force(texts, train_texts):
    unigrams = Counter(grams[0] for text in train_texts for grams in ngrams_of(text))
    held_out = defaultdict(list)
    for i, text in enumerate(train_texts):
        other_texts = train_texts[:i] + train_texts[i + 1 :]
        for bucket, estimates in predictions(text, other_texts, len(unigrams)):
            ratios = np.maximum(np.array(estimates) / max(estimates), 1e-30)
            held_out[bucket].append(2 ** np.rint(np.log2(ratios)))
    weights = {
        key: fit_mixture_weights(np.array(e), np.ones(len(e)))
        for key, e in held_out.items()
    }

    def get_weights(bucket):
        same_order = sorted(other for other in weights if other[0] == bucket[0])
        return weights[min(same_order, key=lambda other: abs(other[1] - bucket[1]))]

    smoothed_total = unigrams.total() + (len(unigrams) + 1) / 2
    for text in texts:
        counts = [unigrams[grams[0]] for grams in ngrams_of(text)]
        base_score = sum(math.log10((count + 0.5) / smoothed_total) for count in counts)
        predicted = predictions(text, train_texts, len(unigrams))
        score = sum(
            math.log10(get_weights(bucket) @ estimates)
            for bucket, estimates in predicted
        )
        yield len(counts), np.count_nonzero(counts), unigrams.total(), base_score, score


def generate_markov_texts(count):
    """Generate texts in which each word often predicts the next."""
    rng, texts = random.Random(0), []
    for _ in range(count):
        words = [0]
        for _ in range(rng.randrange(40)):
            words.append(
                rng.choice([(words[-1] * 7 + 1) % 11, int(rng.paretovariate(0.6))])
            )
        texts.append(" ".join(f"W{word}" for word in words[1:]))
    return texts


@pytest.mark.parametrize("block_bytes", [300, ngram_counts.BLOCK_BYTES])
def test_scores_match_brute_force_for_any_block_size(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ngram_counts, "BLOCK_BYTES", block_bytes)
    texts = [None, "", *generate_markov_texts(58)]
    actual = rows(score_texts(documents(spark, enumerate(texts)), col("doc_id") >= 45))
    assert [row[:2] for row in actual] == [(i, i >= 45) for i in range(60)]
    for row, expected in zip(actual, brute_force(texts, texts[:45]), strict=True):
        assert row[2:] == pytest.approx(expected, rel=1e-5)


def test_text_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    train_texts = [" ".join(["a"] * rng.choice([0, 0, 0, 1, 1, 2])) for _ in range(500)]
    texts = [""]
    for _ in range(10):
        texts += [
            f"{text} {word}"
            for text in texts[len(texts) // 2 :]
            for word in ("a", "other")
        ]
    docs = documents(spark, enumerate(train_texts + texts))
    scored = score_texts(docs, col("doc_id") >= 500).where("held_out")
    assert 0.999 < scored.agg(F.sum(10 ** col("score"))).first()[0] <= 1


def test_expectation_maximization_recovers_mixture_weights():
    components = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    weights = fit_mixture_weights(components, 1e6 * components @ [0.25, 0.75])
    assert weights == pytest.approx([0.25, 0.75], abs=1e-4)


def test_model_beats_unigram_baseline_on_held_out_texts(spark, data_dir):
    held_out = language_model_scores(spark, data_dir).where("held_out")
    base_score, score = held_out.agg(F.sum("base_score"), F.sum("score")).first()
    assert base_score < score < 0


def test_edge_case_rows(spark):
    docs = [(None, "a b"), (1, "a b"), (1, "a b"), (2, generate_text("long", 200_000))]
    actual = rows(score_texts(documents(spark, docs), col("doc_id") == 2))
    assert actual[0][1:] == actual[1][1:] == actual[2][1:]
    assert [row[:5] for row in actual[2:]] == [
        (1, False, 3, 3, 9),
        (2, True, 200_001, 1, 9),
    ]
    assert all(math.isfinite(row[-1]) for row in actual)


def test_empty_training_set(spark):
    assert not rows(score_texts(documents(spark, []), lit(False)))
    actual = score_texts(documents(spark, [(1, "a b")]), lit(True))
    assert rows(actual) == [(1, True, 3, 0, 0, 0.0, 0.0)]
