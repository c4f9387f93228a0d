"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted mean of the uniform distribution and the maximum-likelihood
estimates of each order. The weights are bucketed by the length of the token's longest context seen
in training, and by the log2 of that context's count.

The weights are fitted by leave-one-out estimation: each training text is subtracted from the counts
and predicted from the rest. Expectation-maximization (EM) then runs on a histogram of these
held-out predictions.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, count_if, inline, lit

from jobtide.llm.batches import Columns, map_cogroups, map_groups
from jobtide.llm.corpus import settle, settled
from jobtide.llm.ngram_counts import TokenBlock, count_ngrams, build_token_blocks

ORDER = 3
MAX_ORDER = 4

# Number of log2 bins used to quantize counts and probability ratios.
LOG2_BINS = 64
EM_TOLERANCE = 1e-6
# Additive smoothing pseudocount for the baseline unigram model.
BASE_SMOOTHING = 0.5

SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


@dataclass(frozen=True)
class _CorpusStats:
    """Text count, token count and vocabulary size of the training set."""

    texts: int
    tokens: int | np.ndarray
    vocabulary: int


@settled
def score_texts(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """Score each row of `docs` (`doc_id`, `text`), training on the rows that are not `held_out`.

    A text's tokens are its words, with A-Z lowercased, followed by an end-of-text token. Returns
    `doc_id`, `held_out`, `n_tokens`, `n_known` (in-vocabulary tokens), `train_tokens` and two log10
    probabilities of the text: `score` under the model, and `base_score` under a unigram baseline
    with additive smoothing. All out-of-vocabulary words share one extra vocabulary entry.

    A null or blank text has only the end-of-text token, and long texts are never truncated. Every
    row is counted and scored, including duplicates and rows with null ids. A null `held_out` is
    treated as false. If the training set is empty, both scores are 0. Other columns are ignored.
    Empty input produces no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}, not {order}")
    is_training = ~coalesce(held_out, lit(False))
    rows = docs.select(
        col("doc_id").cast("long"), is_training.alias("training"), "text"
    )
    blocks = build_token_blocks(rows)
    orders = range(1, order + 1)

    texts = blocks.select(inline(arrays_zip("training", "n_tokens")))
    train_length = col("n_tokens") * col("training").cast("int")
    totals = texts.agg(
        F.sum("n_tokens"), count_if("training"), F.sum(train_length)
    ).first()
    all_tokens, train_texts, train_tokens = (total or 0 for total in totals)
    by_order = [count_ngrams(blocks, length, all_tokens) for length in orders]
    ngram_counts = reduce(DataFrame.union, by_order)
    stats = _CorpusStats(
        train_texts, train_tokens, by_order[0].agg(F.sum("distinct")).first()[0] or 0
    )
    weights = _learn_weights(blocks, ngram_counts, stats, order)

    def score_block(row: pa.Table, block_counts: pa.Table) -> Columns:
        block = TokenBlock.from_row(row)
        counts = [block.corpus_counts(length, block_counts) for length in orders]
        buckets, estimates = _estimate_probabilities(counts, block.tokens.starts, stats)
        interpolated = sum(
            weights[buckets, i] * estimate for i, estimate in enumerate(estimates)
        )
        smoothed_total = stats.tokens + BASE_SMOOTHING * (stats.vocabulary + 1)
        baseline = (counts[0] + BASE_SMOOTHING) / smoothed_total
        return {
            "doc_id": block.doc_id,
            "held_out": ~block.training,
            "n_tokens": block.tokens.sizes,
            "n_known": block.tokens.sums(counts[0] > 0),
            "train_tokens": np.full(len(block.tokens), stats.tokens),
            "base_score": block.tokens.sums(np.log10(baseline)),
            "score": block.tokens.sums(np.log10(interpolated)),
        }

    return map_cogroups(blocks, ngram_counts, "block", score_block, SCORE_SCHEMA)


def fit_mixture_weights(estimates: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Fit a mixture weight per column of `estimates` with EM, weighting rows by `token_counts`.

    Each column gets a pseudocount of one, so that no weight falls to zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    while True:
        expected_counts = (
            weights * ((token_counts / (estimates @ weights)) @ estimates) + 1
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            return weights


def _estimate_probabilities(
    counts: list[np.ndarray], starts: np.ndarray, stats: _CorpusStats
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its uniform and per-order probability estimates."""
    buckets = np.zeros(len(counts[0]), np.int64)
    estimates = [np.broadcast_to(1 / (stats.vocabulary + 1), buckets.shape)]
    context_count = np.broadcast_to(stats.tokens, buckets.shape)
    for n, count in enumerate(counts, start=1):
        estimates.append(count / np.maximum(context_count, 1))
        buckets = np.where(
            context_count > 0, n * LOG2_BINS + np.frexp(context_count)[1], buckets
        )
        # Every word is followed by a token, so a context's count equals its count as an n-gram.
        context_count = np.roll(count, 1)
        context_count[starts] = stats.texts
    return buckets, estimates


def _learn_weights(
    blocks: DataFrame, ngram_counts: DataFrame, stats: _CorpusStats, order: int
) -> np.ndarray:
    """Fit the interpolation weights and return one row per bucket.

    Only the ratios of a token's estimates matter. They are rounded to powers of two, so the
    histogram of held-out tokens has a fixed number of bins regardless of corpus size.
    """
    grid_shape = (LOG2_BINS,) * (order + 1)

    def build_leave_one_out_histogram(row: pa.Table, block_counts: pa.Table) -> Columns:
        block = TokenBlock.from_row(row)
        train_mask = block.is_training_token
        sizes = block.tokens.sizes[block.training]
        counts = [
            (block.corpus_counts(length, block_counts) - block.own_counts(length))[
                train_mask
            ]
            for length in range(1, order + 1)
        ]
        loo_stats = _CorpusStats(
            stats.texts - 1, stats.tokens - np.repeat(sizes, sizes), stats.vocabulary
        )
        bins, estimates = _estimate_probabilities(
            counts, np.cumsum(sizes) - sizes, loo_stats
        )
        max_estimate = reduce(np.maximum, estimates)
        for estimate in estimates:
            ratio = np.maximum(estimate / max_estimate, 0.5 ** (LOG2_BINS - 1))
            bins = bins * LOG2_BINS - np.rint(np.log2(ratio)).astype(np.int64)
        bins, token_counts = np.unique(bins, return_counts=True)
        buckets, ratios = np.divmod(bins, np.prod(grid_shape))
        return {"bucket": buckets, "ratios": ratios, "tokens": token_counts}

    def fit_bucket(histogram: pa.Table) -> Columns:
        bucket = histogram["bucket"][0].as_py()
        histogram = histogram.sort_by("ratios")
        exponents = np.stack(
            np.unravel_index(histogram["ratios"].to_numpy(), grid_shape), axis=1
        )
        estimates = 0.5 ** exponents[:, : bucket // LOG2_BINS + 1]
        weights = fit_mixture_weights(estimates, histogram["tokens"].to_numpy())
        return {"bucket": [bucket], "weights": [weights]}

    schema = "bucket int, ratios long, tokens long"
    histograms = map_cogroups(
        blocks, ngram_counts, "block", build_leave_one_out_histogram, schema
    )
    histogram = histograms.groupBy("bucket", "ratios").agg(
        F.sum("tokens").alias("tokens")
    )
    fitted = map_groups(
        histogram, ["bucket"], fit_bucket, "bucket int, weights array<double>"
    )
    return _build_weight_table(dict(settle(fitted, "weights").collect()), order)


def _build_weight_table(fitted: dict[int, list[float]], order: int) -> np.ndarray:
    """Build the lookup table of weights by bucket.

    A bucket with no held-out tokens falls back to the nearest fitted bucket of the same order, or
    to uniform weights if there is none.
    """
    table = np.zeros(((order + 1) * LOG2_BINS, order + 1))
    for bucket, row in enumerate(table):
        n_weights = bucket // LOG2_BINS + 1
        same_order = sorted(
            other for other, weights in fitted.items() if len(weights) == n_weights
        )
        distances = [abs(other - bucket) for other in same_order]
        row[:n_weights] = (
            fitted[same_order[np.argmin(distances)]] if same_order else 1 / n_weights
        )
    return table
