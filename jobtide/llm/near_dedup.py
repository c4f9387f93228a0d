"""Near-duplicate detection with one-permutation MinHash, which hashes each shingle only once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from jobtide.llm.corpus import ROW_KEY, select_keyed_rows, settle, drop_rows_by_key
from jobtide.llm.linking import SIMILARITY, document_classes
from jobtide.llm.minhash import LshBanding, one_permutation_signatures
from jobtide.llm.words import SHINGLE_WORDS

BINS = 384
# Probability that two documents exactly at the similarity threshold share no LSH bucket.
FALSE_NEGATIVE_RATE = 1e-5


def near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Assign each row of `docs` (`doc_id`, `text`) to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` and `kept`. Documents are linked if the exact
    Jaccard similarity of their shingle sets is at least `threshold`. `component_id` is the
    smallest id in the component, and `kept` is true for the rows with that id.

    Null or blank texts have no shingles and no links. A text shorter than a shingle counts as one
    shingle, and long texts are never truncated. Duplicate rows and ids each produce an output row.
    Null ids sort last, so `component_id` is null only if every id in the component is null. Other
    columns are ignored, and empty input returns no rows.
    """
    return _cluster_documents(docs, threshold, shingle_words).select(
        "doc_id",
        "n_shingles",
        col("leader_id").alias("component_id"),
        (col("doc_order") == col("leader.doc_order")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return exactly one row, with all its columns, per `near_duplicates` component.

    The row with the smallest id is kept. If rows tie on that id or are duplicates, one is kept.
    """
    clusters = _cluster_documents(docs, threshold, shingle_words)
    is_representative = col("leader") == struct(*ROW_KEY)
    duplicate_keys = (
        clusters.where(is_representative)
        .groupBy(*ROW_KEY)
        .count()
        .where("count > 1")
        .drop("count")
    )
    duplicate_keys = settle(duplicate_keys, "repeated")
    deduplicated = (
        select_keyed_rows(docs)
        .join(duplicate_keys, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
    )
    unique_docs = drop_rows_by_key(
        docs, clusters.where(~is_representative).select(*ROW_KEY).union(duplicate_keys)
    )
    return unique_docs.union(deduplicated.select("document.*"))


def _cluster_documents(
    docs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    banding = LshBanding.tuned(threshold, FALSE_NEGATIVE_RATE, BINS)
    return document_classes(
        docs, threshold, shingle_words, banding, one_permutation_signatures
    )
