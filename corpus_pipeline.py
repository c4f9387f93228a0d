"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
other corpus tables. All stages but the last preserve their input columns, regardless of name.
Every stage accepts an empty DataFrame, and none truncates long texts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size, when

from jobtide.llm import decontamination, line_dedup, near_dedup, packing, quality
from jobtide.llm.corpus import load_or_compute, read_table
from jobtide.llm.jobs import quality_model
from jobtide.workspace import new_staging_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality rows using a classifier trained on `documents` and `labels`.

    Rows are scored on text alone, with null treated as empty. If there is no labelled training
    data, all rows are kept.
    """
    model = quality_model(spark, sf_dir)
    return quality.drop_low_quality(docs, model) if model.training_rows else docs


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen runs of lines and drop documents that become blank as a result.

    `n_chars` is updated to match the new text. Documents with no removed lines, including null and
    empty ones, are unchanged. Null ids sort last, and duplicate rows receive the same edits.
    """
    document = col("document")
    is_unchanged = size("deleted_lines") == 0
    deduped_df = line_dedup.dedup_lines(docs).where(
        is_unchanged | document["text"].rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = F.length(document["text"]).cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_unchanged, document["n_chars"]).otherwise(length)
        deduped_df = deduped_df.withColumn(
            "document", document.withField("n_chars", n_chars)
        )
    return deduped_df.select("document.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact or near duplicates.

    Null ids sort last. Null and blank texts are never treated as duplicates.
    """
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that overlap with `benchmark`, regardless of id. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and position in a packed sequence.

    A null or empty text yields a single piece containing the end-of-text token.
    """
    return packing.pack_pieces(
        packing.tokenize_and_split(docs).withColumn("ids_crc32", crc32("ids"))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Filter, deduplicate, decontaminate and pack `documents`, and return the packed pieces.

    Each stage is checkpointed as Parquet under `<output_dir>/<stage>`, by default in a new staging
    directory. Rerunning with the same `output_dir` resumes after the last completed stage, so use
    a different directory for different input.
    """
    checkpoint_dir = output_dir or new_staging_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{checkpoint_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
