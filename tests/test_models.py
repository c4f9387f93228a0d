"""Test the salary models, evaluating them on held-out jobs."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from jobtide.models.encoding import FeatureEncoder, with_category_indices
from jobtide.models.forest import SalaryForest
from jobtide.models.linear import LinearSalaryModel
from jobtide.models.metrics import regression_metrics
from jobtide.operators.merging import FEATURE_TABLE_COLUMNS, LABEL
from jobtide.plans import prediction, samples
from jobtide.plans.preparation_sql import FEATURE_TABLE_SQL, NORMALIZE_SALARY_SQL
from tests.compare import rows, sql_rows
from tests.made_up import create_df, make_feed_record, posting, write_tables


def rmse(labels, predictions):
    return math.sqrt(np.mean((labels - predictions) ** 2))


def test_metrics_match_mllib_and_are_null_when_undefined(spark):
    scored_df = create_df(
        spark, [(1.0, 2.0), (4.0, 3.5), (9.0, 7.0)], "label double, prediction double"
    )
    expected = [
        RegressionEvaluator(metricName=name).evaluate(scored_df)
        for name in ("rmse", "r2")
    ]
    assert list(regression_metrics(scored_df, "label").first()) == pytest.approx(
        [3, *expected]
    )
    assert rows(regression_metrics(scored_df.limit(1), "label")) == [(1, 1.0, None)]
    assert rows(regression_metrics(scored_df.limit(0), "label")) == [(0, None, None)]


def test_unseen_categories_get_the_next_free_index(spark):
    schema = "place string, staff int"
    train_df = create_df(spark, [("b", 5), ("a", 5), ("c", 5), ("c", 5)], schema)
    encoder = FeatureEncoder.fit(train_df, ["place"], ["staff"])
    test_df = create_df(spark, [("a", 1), ("b", 1), ("c", 1), ("new", 1)], schema)
    indexed_df = with_category_indices(test_df, encoder.categories, encoder.sizes)
    assert [row[-1] for row in rows(indexed_df)] == [1, 2, 0, 3]
    assert rows(encoder.transform(test_df))[-1][2:] == (
        pytest.approx(3 / np.std([2, 1, 0, 0], ddof=1)),
        0,
    )


def test_forest_beats_mean_baseline_and_can_be_reloaded(spark, data_dir, tmp_path):
    result_df = prediction.salary_forest(spark, data_dir, tmp_path)
    features_df = result_df.select(*FEATURE_TABLE_COLUMNS)
    assert rows(features_df) == sql_rows(data_dir, FEATURE_TABLE_SQL)

    scored_pdf = result_df.toPandas()
    train = scored_pdf[scored_pdf.split == "train"]
    test = scored_pdf[scored_pdf.split == "test"]
    assert set(train.job_id).isdisjoint(test.job_id.dropna())
    assert scored_pdf.prediction.between(train[LABEL].min(), train[LABEL].max()).all()
    test_rmse = rmse(test[LABEL], test.prediction)
    assert test_rmse < rmse(test[LABEL], train[LABEL].mean())
    assert scored_pdf.rmse.unique() == pytest.approx([test_rmse])
    assert scored_pdf.r2.unique() == pytest.approx(
        [1 - test_rmse**2 / test[LABEL].var(ddof=0)]
    )

    forest = SalaryForest.load(spark, f"{tmp_path}/model")
    assert forest.trees.getNumTrees == 100
    assert forest.encoder.sizes["location"] == train.location.nunique()
    assert rows(forest.predict(features_df)) == rows(
        result_df.drop("split", "rmse", "r2")
    )


def test_fairness_audit_uses_test_split_of_sampled_forest(spark, data_dir, tmp_path):
    audit_pdf = (
        prediction.fairness_audit(spark, data_dir, tmp_path)
        .toPandas()
        .set_index("location")
    )
    scored_df = spark.read.parquet(f"{tmp_path}/predictions")
    assert rows(scored_df.select(*FEATURE_TABLE_COLUMNS)) == rows(
        samples.sample_fraction(spark, data_dir)
    )
    test_by_location = scored_df.where("split = 'test'").toPandas().groupby("location")
    assert 0.1 < audit_pdf.test_rows.sum() / scored_df.count() < 0.3
    assert dict(audit_pdf.test_rows) == dict(test_by_location.size())
    assert dict(audit_pdf.avg_actual) == pytest.approx(
        dict(test_by_location[LABEL].mean())
    )
    means = test_by_location.prediction.mean()
    assert dict(audit_pdf.avg_prediction) == pytest.approx(dict(means))
    ratio = (
        means[prediction.UNPRIVILEGED_LOCATION] / means[prediction.PRIVILEGED_LOCATION]
    )
    assert audit_pdf.disparate_impact.unique() == pytest.approx([ratio])


def test_sampled_forest_reports_metrics_on_test_split(spark, data_dir):
    test = (
        prediction.salary_forest_sampled(spark, data_dir)
        .where("split = 'test'")
        .toPandas()
    )
    test_rmse = rmse(test[LABEL], test.prediction)
    assert test.rmse.unique() == pytest.approx([test_rmse])
    assert test.r2.unique() == pytest.approx(
        [1 - test_rmse**2 / test[LABEL].var(ddof=0)]
    )


def test_saved_forest_scores_new_jobs(spark, tmp_path, monkeypatch):
    def make_salary_row(job_id, salary):
        return job_id, job_id, None, salary, None, None, None, None

    salary_by_location = {"Town": 10.0, "City": 90.0}
    existing_jobs = list(enumerate([*salary_by_location] * 20))
    feed_records = [
        make_feed_record(1, "postings", posting(100, location="City")),
        make_feed_record(2, "salaries", make_salary_row(100, 7.0)),
        make_feed_record(3, "salaries", make_salary_row(100, 7.0)),
        make_feed_record(4, "postings", posting(101, location="Town")),
        make_feed_record(5, "postings", posting(0)),
        make_feed_record(6, "postings", posting(None)),
    ]
    input_dir = write_tables(
        tmp_path / "export",
        postings=[
            posting(job_id, location=location) for job_id, location in existing_jobs
        ],
        salaries=[
            make_salary_row(job_id, salary_by_location[location])
            for job_id, location in existing_jobs
        ],
        feed_records=feed_records * 2,
    )
    scored = rows(
        prediction.salary_forest_scoring(spark, input_dir, f"{tmp_path}/model")
    )
    assert [row[:3] for row in scored] == [
        (100, 7, "City"),
        (100, 7, "City"),
        (101, 0, "Town"),
    ]
    assert 90 >= scored[0][-1] == scored[1][-1] > 50 > scored[2][-1] >= 10
    monkeypatch.setattr(SalaryForest, "fit", None)
    assert (
        rows(prediction.salary_forest_scoring(spark, input_dir, f"{tmp_path}/model"))
        == scored
    )


def test_fairness_audit_logs_missing_location(spark, odd_dir, caplog):
    audit_df = prediction.fairness_audit(spark, odd_dir, unprivileged="Nowhere")
    assert {row[-1] for row in rows(audit_df)} == {None}
    assert "Nowhere" in caplog.text


def test_linear_model_beats_mean_baseline(spark, data_dir):
    result_df = prediction.salary_linear(spark, data_dir)
    expected = sql_rows(
        data_dir, f"SELECT job_id, annual_salary FROM ({NORMALIZE_SALARY_SQL})"
    )
    assert rows(result_df.select("job_id", "annual_salary")) == expected
    scored_pdf = result_df.toPandas()
    assert ((scored_pdf.split == "unlabelled") == ~(scored_pdf.annual_salary > 0)).all()
    assert np.isfinite(scored_pdf.prediction).all()
    train = scored_pdf[scored_pdf.split == "train"]
    test = scored_pdf[scored_pdf.split == "test"]
    baseline_rmse = rmse(test.annual_salary, train.annual_salary.mean())
    assert rmse(test.annual_salary, test.prediction) <= 0.95 * baseline_rmse


def test_linear_model_recovers_known_effects(spark, tmp_path):
    salaries = {"town": 40_000.0, "city": 80_000.0, None: 60_000.0, "-1": 20_000.0}
    train_df = create_df(
        spark, list(salaries.items()) * 3000, "place string, annual_salary double"
    )
    LinearSalaryModel.fit(train_df, ["place"]).save(spark, str(tmp_path))
    test_df = create_df(
        spark, [(place,) for place in (*salaries, "unseen")], "place string"
    )
    predictions = dict(
        rows(LinearSalaryModel.load(spark, str(tmp_path)).predict(test_df))
    )
    assert predictions == pytest.approx(salaries | {"unseen": 50_000.0}, rel=0.05)


def test_linear_model_fits_extreme_salaries_and_logs_infinite_ones(spark, caplog):
    salaries = [("town", 1e200), ("city", 3e200)] * 3000 + [("town", math.inf)]
    train_df = create_df(spark, salaries, "place string, annual_salary double")
    scored_df = LinearSalaryModel.fit(train_df, ["place"]).predict(
        train_df.select("place").distinct()
    )
    assert dict(rows(scored_df)) == pytest.approx(dict(salaries[:2]), rel=0.05)
    assert (
        "1 jobs have no finite pay" in caplog.text
        and "not converged" not in caplog.text
    )


def test_linear_model_logs_non_convergence(spark, caplog):
    salaries = [(f"place {i % 7}", float(i**2)) for i in range(200)]
    train_df = create_df(spark, salaries, "place string, annual_salary double")
    LinearSalaryModel.fit(train_df, ["place"], max_passes=1)
    assert "not converged" in caplog.text


def test_constant_label_gives_constant_predictions(spark, tmp_path):
    labelled = [
        posting(job_id, med_salary="5", pay_period="YEARLY") for job_id in range(9)
    ]
    scored = rows(
        prediction.salary_linear(
            spark, write_tables(tmp_path, postings=[*labelled, posting(9)])
        )
    )
    assert Counter(row[-1] for row in scored) == {5.0: 10}


def test_predictions_stay_finite_when_salary_overflows(spark, tmp_path):
    amounts = ["1e308", "5", "7"] * 3
    postings = [
        posting(i, med_salary=amount, pay_period="HOURLY")
        for i, amount in enumerate(amounts)
    ]
    scored = rows(
        prediction.salary_linear(spark, write_tables(tmp_path, postings=postings))
    )
    assert len(scored) == 9 and all(math.isfinite(row[-1]) for row in scored)


@pytest.mark.parametrize("job", [prediction.fairness_audit, prediction.salary_linear])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
