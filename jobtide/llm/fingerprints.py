"""MinHash fingerprints: 512-byte signatures for estimating the similarity of two texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    arrow_udf,
    col,
    lpad,
    transform,
    zip_with,
)

from jobtide.llm.batches import configure_workers, slice_by_bytes
from jobtide.llm.linking import SIMILARITY, document_classes
from jobtide.llm.minhash import LshBanding, permuted_signatures
from jobtide.llm.words import SHINGLE_WORDS, shingle_sets, hash_words

PERMUTATIONS = 128
# Probability that two documents exactly at the similarity threshold share no LSH band.
FALSE_NEGATIVE_RATE = 1e-4


def fingerprint(
    text: Column | str,
    permutations: int = PERMUTATIONS,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Compute the MinHash signature of a text's word shingles, one 32-bit value per permutation.

    The signature depends only on the full text, so it is deterministic across runs. Null and blank
    texts share one fingerprint, which is distinct from all others.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = np.empty((len(texts), permutations), np.uint32)
        for chunk in slice_by_bytes(texts):
            sets = shingle_sets(hash_words(texts[chunk]), shingle_words)
            signatures[chunk] = permuted_signatures(sets, permutations)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * permutations
        return pa.ListArray.from_arrays(offsets, signatures.view(np.int32).ravel())

    configure_workers(SparkSession.active())
    return arrow_udf(compute_signatures, "array<int>")(text)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of positions at which two fingerprints match.

    Returns null if either fingerprint is null.
    """
    matches = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return array_size(array_remove(matches, False)) / array_size(left)


def signature_to_hex(signature: Column | str) -> Column:
    """Encode a fingerprint as a hex string, with eight digits per value."""
    hex_values = transform(
        signature, lambda x: F.hex(x.cast("long").bitwiseAND(2**32 - 1))
    )
    padded = transform(hex_values, lambda x: lpad(x, 8, "0"))
    return array_join(padded, "")


def matching_documents(
    docs: DataFrame, threshold: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Cluster the near duplicates in `docs` (`doc_id`, `text`).

    Returns `doc_id` and `class_id` (the smallest id in the cluster) for each row. Documents that
    share an LSH band are compared on their full shingle sets, and match if their Jaccard similarity
    is at least `threshold`. Matches are transitive.

    A null or blank text matches only itself. Duplicate rows and ids each produce a row. `class_id`
    is null if no cluster member has an id. Other columns are ignored. Empty input produces no rows.
    """
    banding = LshBanding.tuned(threshold, FALSE_NEGATIVE_RATE, PERMUTATIONS)
    clusters = document_classes(
        docs, threshold, shingle_words, banding, permuted_signatures
    )
    return clusters.select("doc_id", col("leader_id").alias("class_id"))
