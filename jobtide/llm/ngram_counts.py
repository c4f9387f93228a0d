"""Distributed lookup of the training-set count of every n-gram in a corpus.

One row per token would make the shuffle many times larger than the text, so documents are grouped
into blocks instead. Each block pre-aggregates its counts and sends each distinct n-gram once, in
requests (`QUESTION_SCHEMA`) sharded by n-gram hash. Each shard sums the counts and returns the
totals in request order, so responses (`ANSWER_SCHEMA`) can omit the n-grams. A frequent n-gram
costs one entry per block, and no n-grams are pruned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from jobtide.llm.batches import Columns, map_batches, map_groups, map_texts
from jobtide.llm.corpus import settle
from jobtide.llm.ragged import Ragged, compress_integers, decompress_integers
from jobtide.llm.words import TEXT_END_HASH, mix64, padded_ngrams, hash_words
from jobtide.operators.sizing import get_shuffle_partitions

BLOCK_BYTES = 4 * 2**20
SHARD_TOKENS = 2**20

BLOCK_SCHEMA = (
    "doc_id array<long>, training array<boolean>, n_tokens array<long>,"
    " vocabulary binary, codes binary"
)
QUESTION_SCHEMA = "block long, shard int, ngrams binary, counts binary"
# Each shard reports its number of distinct training n-grams, `distinct`, in only one response.
ANSWER_SCHEMA = "block long, shard int, counts binary, distinct long"


@dataclass(frozen=True)
class TokenBlock:
    """A block of documents stored as token hashes: each one's words, then an end-of-text token."""

    doc_id: pa.Array
    training: np.ndarray
    tokens: Ragged

    @classmethod
    def from_row(cls, blocks: pa.RecordBatch | pa.Table, row: int = 0) -> Self:
        vocabulary, codes = (
            decompress_integers(blocks[name][row].as_py())
            for name in ("vocabulary", "codes")
        )
        return cls(
            blocks["doc_id"][row].values,
            blocks["training"][row].values.to_numpy(zero_copy_only=False),
            Ragged.of_sizes(
                vocabulary[codes], blocks["n_tokens"][row].values.to_numpy()
            ),
        )

    @property
    def is_training_token(self) -> np.ndarray:
        return np.repeat(self.training, self.tokens.sizes)

    def different_ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-grams and the index of the n-gram ending at each token."""
        return np.unique(padded_ngrams(self.tokens, order).values, return_inverse=True)

    def corpus_counts(self, order: int, responses: pa.Table) -> np.ndarray:
        """Return the training-set count of the n-gram ending at each token."""
        compressed = responses.filter(pc.field("order") == order).sort_by("shard")[
            "counts"
        ]
        counts = np.concatenate(
            [decompress_integers(payload) for payload in compressed.to_pylist()]
        )
        return counts.astype(np.int64)[self.different_ngrams(order)[1]]

    def own_counts(self, order: int) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token."""
        doc_ngram_keys = padded_ngrams(self.tokens, order).values + mix64(
            self.tokens.rows.astype(np.uint64)
        )
        _, inverse, counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        return counts[inverse]


def build_token_blocks(docs: DataFrame) -> DataFrame:
    """Encode `docs` (`doc_id`, `training`, `text`) as token blocks with unique `block` ids."""

    def encode_block(batch: pa.RecordBatch) -> Columns:
        words = hash_words(batch["text"])
        tokens = pc.dictionary_encode(
            np.insert(words.values, words.offsets[1:], TEXT_END_HASH)
        )
        return {
            "doc_id": [batch["doc_id"].to_pylist()],
            "training": [batch["training"].to_pylist()],
            "n_tokens": [words.sizes + 1],
            "vocabulary": [compress_integers(tokens.dictionary.to_numpy())],
            "codes": [compress_integers(tokens.indices.to_numpy())],
        }

    blocks = map_texts(docs, encode_block, BLOCK_SCHEMA, BLOCK_BYTES)
    return settle(blocks.withColumn("block", monotonically_increasing_id()), "blocks")


def count_ngrams(blocks: DataFrame, order: int, n_tokens: int) -> DataFrame:
    """Return shard responses for `TokenBlock.corpus_counts`. `n_tokens` is the corpus total."""
    n_shards = max(
        get_shuffle_partitions(blocks.sparkSession), math.ceil(n_tokens / SHARD_TOKENS)
    )

    def build_shard_requests(batch: pa.RecordBatch) -> Iterator[Columns]:
        shard_starts = np.arange(n_shards, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // n_shards
        )
        for row, block_id in enumerate(batch["block"].to_pylist()):
            block = TokenBlock.from_row(batch, row)
            ngrams, inverse = block.different_ngrams(order)
            counts = np.bincount(
                inverse[block.is_training_token], minlength=len(ngrams)
            )
            shard_sizes = np.diff(
                np.searchsorted(ngrams, shard_starts), append=len(ngrams)
            )
            ngrams_by_shard = Ragged.of_sizes(ngrams, shard_sizes[shard_sizes > 0])
            yield {
                "block": np.full(len(ngrams_by_shard), block_id),
                "shard": np.flatnonzero(shard_sizes),
                "ngrams": [
                    compress_integers(np.diff(shard_ngrams, prepend=np.uint64(0)))
                    for shard_ngrams in ngrams_by_shard
                ],
                "counts": [
                    compress_integers(shard_counts)
                    for shard_counts in ngrams_by_shard.holding(counts)
                ],
            }

    requests = map_batches(blocks, build_shard_requests, QUESTION_SCHEMA)
    responses = map_groups(requests, ["shard"], _sum_shard_counts, ANSWER_SCHEMA)
    return settle(responses.withColumn("order", lit(order)), "counts")


def _sum_shard_counts(questions: pa.Table) -> Columns:
    requested_ngrams = [
        np.cumsum(decompress_integers(deltas))
        for deltas in questions["ngrams"].to_pylist()
    ]
    counts = np.concatenate(
        [decompress_integers(payload) for payload in questions["counts"].to_pylist()]
    )
    ngrams, inverse = np.unique(np.concatenate(requested_ngrams), return_inverse=True)
    totals = np.zeros(len(ngrams), np.uint64)
    np.add.at(totals, inverse, counts)
    responses = Ragged.of_sizes(
        totals[inverse],
        np.array([len(block_ngrams) for block_ngrams in requested_ngrams]),
    )
    return {
        "block": questions["block"],
        "shard": questions["shard"],
        "counts": [compress_integers(response) for response in responses],
        "distinct": [np.count_nonzero(totals)] + [0] * (len(responses) - 1),
    }
