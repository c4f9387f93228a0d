"""Tests for the additive model and the quality classifier on held-out data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import avg, col

from jobtide.llm import quality
from jobtide.llm.additive_model import AdditiveModel
from jobtide.llm.corpus import read_table
from jobtide.llm.jobs import quality_model, quality_scores
from jobtide.llm.text_features import FEATURES, extract_text_features
from tests.compare import rows
from tests.llm.made_up import documents, generate_text, table


def generate_low_quality_text(seed):
    """Generate deliberately corrupted synthetic text."""
    return generate_text(seed, 40).upper().replace(" ", "!! ")


def labels_table(spark, labels):
    return table(spark, labels, "doc_id long, quality int")


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)

    def compute_accuracy(model):
        return np.mean((model.predict(features[4000:]) > 0.5) == labels[4000:])

    pairwise_model = AdditiveModel.fit(features[:4000], labels[:4000], pairs=1)
    assert list(pairwise_model.tables)[-1] == (1, 3)
    assert compute_accuracy(pairwise_model) > 0.95
    assert (
        compute_accuracy(AdditiveModel.fit(features[:4000], labels[:4000], pairs=0))
        < 0.6
    )


def test_model_recovers_nonlinear_probabilities():
    rng = np.random.default_rng(0)
    features = rng.uniform(-2, 2, size=(30_000, 2))
    true_probs = 1 / (1 + np.exp(features[:, 0] ** 2 - 1))
    model = AdditiveModel.fit(
        features[:25_000], (rng.random(30_000) < true_probs)[:25_000]
    )
    assert np.abs(model.predict(features[25_000:]) - true_probs[25_000:]).mean() < 0.03


def test_features_match_hand_computed_values():
    text_features, null_features = extract_text_features(
        pa.array(["Go go 42!\nGo go 42!", None])
    )
    actual = dict(zip(FEATURES, text_features, strict=True))
    expected = {
        "digits": 4 / 19,
        "words": 6,
        "stuttered_words": 2 / 6,
        "repeated_trigrams": 1 / 4,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not null_features.any()


def test_recall_on_held_out_sample_documents(spark, data_dir):
    scored_df = quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    fraction_correct = avg((col("predicted") == col("quality")).cast("int"))
    recalls = dict(
        scored_df.where("held_out").groupBy("quality").agg(fraction_correct).collect()
    )
    assert recalls[0] >= 0.9 and recalls[1] >= 0.97
    assert (
        quality_model(spark, data_dir).training_rows
        == scored_df.where("NOT held_out").count()
    )


def test_handles_edge_case_rows_and_caps_training_rows(spark):
    docs = [
        (i, generate_text(i, 40) if i % 2 else generate_low_quality_text(i))
        for i in range(60)
    ]
    labels = [(i, i % 2) for i in range(60)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (99, 1),
    ]
    training_dfs = documents(spark, [*docs, docs[0], (None, None)]), labels_table(
        spark, labels
    )
    model = quality.fit_quality_model(*training_dfs)
    assert model.training_rows == 60
    assert (
        0
        < quality.fit_quality_model(*training_dfs, max_training_rows=20).training_rows
        <= 20
    )

    high_quality = [
        (None, generate_text("new", 40)),
        (1, generate_text("long", 100_000)),
        (2, docs[1][1]),
        (2, docs[1][1]),
    ]
    filtered_df = quality.drop_low_quality(
        documents(spark, [*high_quality, (3, generate_low_quality_text("new"))]), model
    )
    assert rows(filtered_df) == rows(documents(spark, high_quality))
    blank_scores_df = documents(spark, [(1, None), (2, "")]).select(
        quality.quality_score("text", model)
    )
    (null_score,), (empty_score,) = rows(blank_scores_df)
    assert 0 <= null_score == empty_score <= 1


def test_saved_model_round_trips_and_is_not_overwritten(spark, tmp_path, monkeypatch):
    features = np.random.default_rng(0).normal(size=(300, len(FEATURES)))
    model = AdditiveModel.fit(
        features, (features[:, 0] * features[:, 1] > 0).astype(int)
    )
    quality.save_model(spark, model, str(tmp_path))
    loaded = quality.load_model(spark, str(tmp_path))
    assert loaded.training_rows == 300
    assert (loaded.predict(-features) == model.predict(-features)).all()
    with pytest.raises(AnalysisException, match="already exists"):
        quality.save_model(spark, model, str(tmp_path))
    monkeypatch.setattr(quality, "FEATURES", FEATURES[::-1])
    with pytest.raises(ValueError, match="other features"):
        quality.load_model(spark, str(tmp_path))


def test_handles_empty_input(spark):
    model = quality.fit_quality_model(documents(spark, []), labels_table(spark, []))
    scored_df = documents(spark, [(1, "text")]).select(
        quality.quality_score("text", model)
    )
    assert rows(scored_df) == [(0.5,)]
    assert not rows(quality.drop_low_quality(documents(spark, []), model))
