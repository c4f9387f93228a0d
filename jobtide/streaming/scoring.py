"""Streaming salary prediction for incoming postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobtide.functions.pay import PAY_COLUMNS, annual_salary
from jobtide.models import storage
from jobtide.models.linear import POSTING_CATEGORIES, LinearSalaryModel
from jobtide.operators import cleaning
from jobtide.schemas import BIGINT, DOUBLE, FEED, columns
from jobtide.sources import feed
from jobtide.sources.export import Export
from jobtide.streaming.repeats import run_deduplicated
from jobtide.streaming.runner import CATCH_UP, Intake, StreamRun
from jobtide.streaming.tables import StreamTable
from jobtide.workspace import checkpoint

SCORES_SCHEMA = columns(
    record_id=BIGINT, job_id=BIGINT, annual_salary=DOUBLE, prediction=DOUBLE
)


def stream_salary_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    intake: Intake = CATCH_UP,
) -> DataFrame:
    """Append each feed posting's actual and predicted annual salary to the `scores` table.

    The first run trains a linear model on the stored jobs and saves it as `model`. Later runs load
    it, so identical postings get the same predictions across runs.
    """
    run = StreamRun(
        spark, "salary-scoring", data_dir, output_dir, checkpoint_dir, intake
    )
    model_dir = run.output.path("model")
    if not storage.is_saved(spark, model_dir):
        _train(Export(spark, data_dir)["postings"]).save(spark, model_dir, "overwrite")
    model = LinearSalaryModel.load(spark, model_dir)

    records = feed.parse_topic_records(run.source(FEED), "postings")
    typed_df = cleaning.cast_postings(
        records.select("record_id", "job_id", *POSTING_CATEGORIES, *PAY_COLUMNS)
    )
    scores_table = StreamTable(spark, run.output.path("scores"), SCORES_SCHEMA)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        scores_table.append(model.predict(batch).select("*", annual_salary()), batch_id)

    run_deduplicated(run, typed_df, "record_id", score_batch)
    return scores_table.read()


def _train(postings: DataFrame) -> LinearSalaryModel:
    jobs = cleaning.jobs_with_pay(postings, POSTING_CATEGORIES).where(
        col("annual_salary") > 0
    )
    train_df = checkpoint(jobs.select("annual_salary", *POSTING_CATEGORIES))
    return LinearSalaryModel.fit(train_df, POSTING_CATEGORIES)
