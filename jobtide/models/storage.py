"""Persistence for MLlib models and their JSON settings. `mode` is `error` or `overwrite`."""

import json

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from jobtide.schemas import TEXT, columns
from jobtide.sources import files
from jobtide.sources.inline import create_inline_table


def save_mllib_model(model: MLWritable | None, path: str, mode: str) -> None:
    """Save a fitted MLlib model. Does nothing if `model` is None."""
    if model is not None:
        writer = model.write()
        (writer.overwrite() if mode == "overwrite" else writer).save(path)


def save_settings(
    spark: SparkSession, model_dir: str, settings: dict, mode: str
) -> None:
    """Write `settings` as JSON. Call this last, as it also writes the model's commit marker."""
    settings_df = create_inline_table(
        spark, [(json.dumps(settings),)], columns(value=TEXT)
    )
    settings_df.write.options(**files.COMMIT_MARKER_OPTIONS).mode(mode).text(
        f"{model_dir}/settings"
    )


def load_settings(spark: SparkSession, model_dir: str) -> dict:
    """Load the settings written by `save_settings`."""
    return json.loads(spark.read.text(f"{model_dir}/settings").first().value)


def is_saved(spark: SparkSession, model_dir: str) -> bool:
    """Return whether `model_dir` contains a fully committed model."""
    return files.is_committed(spark, f"{model_dir}/settings")
