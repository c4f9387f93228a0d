"""A document quality classifier trained on labelled documents, using only text features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64
from pyspark.sql.types import StructType

from jobtide.llm.additive_model import AdditiveModel
from jobtide.llm.batches import (
    Columns,
    passthrough_columns,
    map_texts,
    configure_workers,
    slice_by_bytes,
)
from jobtide.llm.text_features import FEATURES, extract_text_features
from jobtide.models.storage import load_settings, save_settings
from jobtide.sources.inline import create_inline_table

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.7

TERM_SCHEMA = "term string, least_log_odds double, greatest_log_odds double"


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit a model to `labels` (`doc_id`, `quality`) on the full texts of `docs` (`doc_id`, `text`).

    The model is fitted on at most `max_training_rows` labelled rows, sampled by a hash of the id.
    This limit also bounds the data that is broadcast or collected to the driver.

    Labels with a null id, no matching document, or a value other than 0 or 1 are dropped. Duplicate
    rows count once, and a document with both labels counts in both classes. Null text is treated as
    empty. Other columns are ignored. With no valid labels, the model scores every text 0.5.
    """

    def extract_features(batch: pa.RecordBatch) -> Columns:
        return passthrough_columns(batch, ["doc_id", "quality"]) | {
            "features": [*extract_text_features(batch["text"])]
        }

    def sample_rows(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .orderBy(xxhash64("doc_id"), *df.columns)
            .limit(max_training_rows)
        )

    doc_id = col("doc_id").cast("long")
    valid_labels = labels.where(doc_id.isNotNull() & col("quality").isin(0, 1))
    sampled_labels = sample_rows(
        valid_labels.select(doc_id, col("quality").cast("int"))
    )
    labelled_docs = docs.select(doc_id, "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    schema = "doc_id long, quality int, features array<double>"
    doc_features = map_texts(labelled_docs, extract_features, schema)
    training_data = sample_rows(doc_features).toArrow()
    features = (
        training_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(features, training_data["quality"].to_numpy())


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the probability that a text of any length is high quality. Null is scored as empty."""

    def score_texts(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for batch_slice in slice_by_bytes(texts):
            scores[batch_slice] = model.predict(
                extract_text_features(texts[batch_slice])
            )
        return pa.array(scores)

    configure_workers(SparkSession.active())
    return arrow_udf(score_texts, "double")(text)


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose `text` scores at least `min_score`, preserving all columns and duplicates."""
    return docs.where(quality_score("text", model) >= min_score)


def summarize_model_terms(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Return the minimum and maximum log-odds contribution of each feature or feature pair."""
    terms = [
        (" with ".join(FEATURES[index] for index in term), table.min(), table.max())
        for term, table in model.tables.items()
    ]
    return create_inline_table(spark, terms, StructType.fromDDL(TERM_SCHEMA))


def save_model(spark: SparkSession, model: AdditiveModel, folder: str) -> None:
    """Write the model's tables as JSON. Fails if `folder` already contains a model."""
    settings = {
        "features": FEATURES,
        "edges": [edges.tolist() for edges in model.edges],
        "intercept": model.intercept,
        "tables": [(term, table.tolist()) for term, table in model.tables.items()],
        "training_rows": model.training_rows,
    }
    save_settings(spark, folder, settings, "error")


def load_model(spark: SparkSession, folder: str) -> AdditiveModel:
    """What `save_model` wrote. A model of other features than `FEATURES` raises `ValueError`."""
    saved = load_settings(spark, folder)
    if saved["features"] != FEATURES:
        raise ValueError(
            f"the model in {folder} was fitted on other features: {saved['features']}"
        )
    edges = [np.array(edges) for edges in saved["edges"]]
    tables = {tuple(term): np.array(table) for term, table in saved["tables"]}
    return AdditiveModel(edges, saved["intercept"], tables, saved["training_rows"])
