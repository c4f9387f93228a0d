"""Company profiles, specialities and size metrics."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regr_count, struct

from jobtide.functions.aggregates import correlation
from jobtide.functions.parsing import to_double
from jobtide.functions.text import null_to_empty_array, null_to_unknown
from jobtide.operators.cleaning import DEFAULTS, clean_table
from jobtide.operators.copies import greatest_per_key, collect_sorted_lists
from jobtide.operators.profiling import aggregate_to_rows

# Select the latest snapshot, breaking ties within the same second by the higher counts.
SNAPSHOT_ORDER = ("time_recorded", "employee_count", "follower_count")
SIZE_MEASURES = ("company_size", "employee_count", "follower_count")


def latest_headcounts(employee_counts: DataFrame) -> DataFrame:
    """Return each company's latest snapshot. Null counts are not filled from older snapshots."""
    return greatest_per_key(employee_counts, ["company_id"], SNAPSHOT_ORDER)


def industry_lists(tables: Mapping[str, DataFrame]) -> DataFrame:
    """`company_id` and `company_industries`, the industries that the company names."""
    df = clean_table(tables, "company_industries")
    return collect_sorted_lists(df, "company_id", "industry", "company_industries")


def speciality_lists(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Collect the specialities of each `company_id` into a sorted `company_specialties` array."""
    df = clean_table(tables, "company_specialities")
    return collect_sorted_lists(df, "company_id", "speciality", "company_specialties")


def company_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one profile per listed company. Each join input has one row per company."""
    filled_cols = [null_to_unknown(name) for name in ("name", "state", "country")]
    return (
        tables["companies"]
        .select("company_id", *filled_cols)
        .distinct()
        .join(industry_lists(tables), "company_id", "left")
        .join(speciality_lists(tables), "company_id", "left")
        .join(latest_headcounts(tables["employee_counts"]), "company_id", "left")
        .withColumns(
            {
                name: null_to_empty_array(name)
                for name in ("company_industries", "company_specialties")
            }
        )
        .fillna(DEFAULTS["employee_counts"])
    )


def companies_with_speciality(
    companies: DataFrame, company_specialities: DataFrame, speciality: str
) -> DataFrame:
    """Return `name` and `speciality` for exact matches on `speciality`, keeping duplicates."""
    matches = company_specialities.where(col("speciality") == speciality)
    return companies.join(matches, "company_id").select("name", "speciality")


def size_correlations(companies: DataFrame, employee_counts: DataFrame) -> DataFrame:
    """Compute the correlation of each pair of size measures over companies that have both."""
    size_classes = companies.select(
        "company_id", to_double(col("company_size")).alias("company_size")
    )
    sizes = size_classes.distinct().join(
        latest_headcounts(employee_counts), "company_id"
    )
    pair_metrics = [
        struct(
            lit(a).alias("measure_a"),
            lit(b).alias("measure_b"),
            regr_count(a, b).alias("company_count"),
            correlation(col(a), col(b)).alias("correlation"),
        )
        for a, b in combinations(SIZE_MEASURES, 2)
    ]
    return aggregate_to_rows(sizes, pair_metrics)
