"""Privacy audits and anonymized releases of salary data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from jobtide.functions.text import null_to_unknown
from jobtide.operators import merging, privacy
from jobtide.operators.merging import LABEL
from jobtide.sources.curated import Curated
from jobtide.sources.export import Export
from jobtide.sources.outputs import Output
from jobtide.workspace import checkpoint, run_concurrently

# Attributes an attacker could use to re-identify a job and infer its salary.
QUASI_IDENTIFIERS = ("location", "job_industry_name")


def privacy_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_rows: int = 5,
    min_salaries: int = 3,
    epsilon: float = 1.0,
) -> DataFrame:
    """Check each (location, industry) group in the feature table for k-anonymity and l-diversity.

    Returns both passing and failing groups. Writes passing groups to the `k_anonymous_groups` and
    `l_diverse_groups` tables, and reports `noisy_mean_salary`.
    """
    output = Output(spark, output_dir, "privacy-audit")
    df = _load_features(spark, data_dir)
    salary_sum = F.sum(LABEL).alias("_pay")
    audit = privacy.audit_groups(
        df, QUASI_IDENTIFIERS, LABEL, min_rows, min_salaries, salary_sum
    )
    audit = checkpoint(audit)
    mean_expr = F.sum("_pay") / F.sum("row_count")
    k_anonymous_df = audit.where("k_anonymous").select(*QUASI_IDENTIFIERS, "row_count")
    l_diverse_df = audit.where("l_diverse").select(*QUASI_IDENTIFIERS, "diversity")
    run_concurrently(
        spark,
        lambda: output.table("k_anonymous_groups", k_anonymous_df),
        lambda: output.table("l_diverse_groups", l_diverse_df),
        lambda: output.report(
            "noisy_mean_salary", _compute_noisy_mean(audit, mean_expr, epsilon)
        ),
    )
    return audit.drop("_pay")


def k_anonymous_groups(
    spark: SparkSession, data_dir: str, min_rows: int = 5
) -> DataFrame:
    """Return (location, industry) groups with at least `min_rows` rows in the feature table."""
    return privacy.anonymous_groups(
        _load_features(spark, data_dir), QUASI_IDENTIFIERS, min_rows
    )


def l_diverse_groups(
    spark: SparkSession, data_dir: str, min_salaries: int = 3
) -> DataFrame:
    """Return (location, industry) groups with at least `min_salaries` distinct salaries."""
    return privacy.diverse_groups(
        _load_features(spark, data_dir), QUASI_IDENTIFIERS, LABEL, min_salaries
    )


def l_diverse_groups_approx(
    spark: SparkSession, data_dir: str, min_salaries: int = 3
) -> DataFrame:
    """Estimate `l_diverse_groups` with approximate distinct counts, as a cheaper initial check."""
    features = _load_features(spark, data_dir)
    return privacy.diverse_groups(
        features, QUASI_IDENTIFIERS, LABEL, min_salaries, exact=False
    )


def anonymized_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_jobs: int = 5,
    min_salaries: int = 3,
) -> DataFrame:
    """Write each job's median salary to the `release` table, with all IDs removed.

    Location and industry are suppressed for groups with too few jobs or distinct salaries. Jobs are
    deduplicated first so that duplicate rows cannot push a group over the threshold.
    """
    jobs = merging.jobs_with_offer_and_industry(Export(spark, data_dir), ["location"])
    salary_df = jobs.dropna(subset=LABEL).withColumn(
        "location", null_to_unknown("location")
    )
    salary_df = checkpoint(salary_df.select(*QUASI_IDENTIFIERS, LABEL))
    release = privacy.suppress_unsafe(
        salary_df, QUASI_IDENTIFIERS, LABEL, min_jobs, min_salaries
    )
    return Output(spark, output_dir, "anonymized-release").table("release", release)


def noisy_mean_salary(
    spark: SparkSession, data_dir: str, epsilon: float = 1.0
) -> DataFrame:
    """Return the feature table's mean salary with Laplace noise added.

    Salaries are not clipped, so there is no formal differential privacy guarantee.
    """
    return _compute_noisy_mean(_load_features(spark, data_dir), avg(LABEL), epsilon)


def private_salary_by_location(
    spark: SparkSession,
    data_dir: str,
    epsilon: float = 1.0,
    max_salary: float = 300_000.0,
) -> DataFrame:
    """Return the mean annual salary per location, with noise to mask any single job's salary."""
    jobs = Curated(spark, data_dir).jobs_with_pay(["location"])
    jobs = jobs.select(null_to_unknown("location"), "annual_salary")
    means = privacy.private_means(
        jobs, ["location"], "annual_salary", (0.0, max_salary), epsilon
    )
    return means.withColumnsRenamed(
        {"count": "job_count", "noisy_mean": "noisy_mean_salary"}
    )


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Curated(spark, data_dir).features()


def _compute_noisy_mean(df: DataFrame, mean_expr: Column, epsilon: float) -> DataFrame:
    mean_df = df.agg(
        lit(float(epsilon)).alias("epsilon"), mean_expr.alias("noisy_mean_salary")
    )
    return privacy.add_laplace_noise(mean_df, "noisy_mean_salary", epsilon)
