"""Jobs that run each corpus operator with its default settings on the tables in a directory.

The directory contains Parquet tables: `documents` (doc_id, text), `labels` (doc_id, quality),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role,
text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from jobtide.llm import chat, fingerprints, language_model, packing, quality, url_filter
from jobtide.llm.additive_model import AdditiveModel
from jobtide.llm.corpus import in_fold, read_table
from jobtide.llm.decontamination import find_contamination
from jobtide.llm.line_dedup import dedup_lines
from jobtide.llm.near_dedup import near_duplicates
from jobtide.llm.substring_dedup import dedup_passages
from jobtide.llm.url_filter import Rule
from jobtide.workspace import new_staging_path

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate component and flag the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"), threshold)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report their positions."""
    return dedup_passages(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`, falling back to its URL's words."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages, url_filter.build_page_lexicon(pages), URL_RULES
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model fit on 80% of the documents."""
    return language_model.score_texts(
        read_table(spark, data_dir, "documents"), in_fold(1, 5)
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report their line numbers."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "document.*",
        "n_lines",
        size("deleted_lines").alias("n_deleted"),
        "deleted_lines",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = packing.tokenize_and_split(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_training(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit the quality model, save it to `model_dir`, and return the importance of each term."""
    model = quality_model(spark, data_dir)
    quality.save_model(
        spark, model, model_dir or new_staging_path(spark, "quality-model")
    )
    return quality.summarize_model_terms(spark, model)


def quality_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each document's quality score and label, holding out 25% of the labels for testing.

    Pass the `model_dir` from `quality_training` to skip training; no labels are needed then.
    """
    docs = read_table(spark, data_dir, "documents")
    model = (
        quality.load_model(spark, model_dir)
        if model_dir
        else quality_model(spark, data_dir)
    )
    score = quality.quality_score("text", model)
    scored = docs.select(
        "doc_id", _is_label_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.MIN_SCORE).cast("int")
    )


def quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Fit the model used by `quality_scores`."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.fit_quality_model(docs, labels.where(~_is_label_held_out()))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the target spans to train on."""
    return chat.format_conversations(
        chat.text_turns_to_parts(read_table(spark, data_dir, "conversations"))
    )


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its cluster of verified MinHash matches."""
    return fingerprints.matching_documents(read_table(spark, data_dir, "documents"))


def _is_label_held_out() -> Column:
    return in_fold(2, 4)
