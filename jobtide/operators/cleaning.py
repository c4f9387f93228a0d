"""Clean and deduplicate the raw tables.

Postings are cleaned in two ways. `clean_postings` keeps one complete, typed row per job without
filling nulls; it feeds job counts in trends, dashboards and the linear models.
`standardize_postings` keeps every distinct version and fills nulls; it feeds the wide table and
the warehouse.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, unix_micros, when

from jobtide.functions.parsing import to_double, to_flag, to_int, to_timestamp
from jobtide.functions.pay import (
    AMOUNT_COLUMNS,
    PAY_COLUMNS,
    annual_salary,
    annualised,
    recode_pay_period,
)
from jobtide.functions.text import scrub, underscores_to_spaces
from jobtide.operators.copies import distinct_rows, greatest_per_key
from jobtide.operators.screening import merge_duplicate_keys, bloom_filtered_join
from jobtide.operators.sizing import fits_broadcast
from jobtide.schemas import TABLES, UNKNOWN
from jobtide.workspace import stage

POSTING_COLUMNS = TABLES["postings"].schema.names

# A posting missing any of these columns cannot be used in any report.
REQUIRED_COLUMNS = ("job_id", "title", "company_id", "description")

POSTING_READERS = {
    "description": scrub,
    "max_salary": to_double,
    "views": to_int,
    "med_salary": to_double,
    "min_salary": to_double,
    "applies": to_int,
    "original_listed_time": to_timestamp,
    "remote_allowed": to_flag,
    "closed_time": to_timestamp,
    "listed_time": to_timestamp,
}

# Sort order for selecting a job's latest version. Columns after `listed_time` are deterministic
# tie-breakers; the long description comes last so that most queries can prune it.
VERSION_ORDER = [
    "listed_time",
    *[
        name
        for name in POSTING_COLUMNS
        if name not in ("job_id", "listed_time", "description")
    ],
    "description",
]

# Fill values for nulls in the wide table and the warehouse.
DEFAULTS = {
    "postings": {"location": UNKNOWN, "currency": "USD"},
    "salaries": {
        "pay_period": UNKNOWN,
        "currency": "USD",
        "compensation_type": "BASE_SALARY",
    },
    "skills": {"skill_name": UNKNOWN},
    "industries": {"industry_name": UNKNOWN},
    "benefits": {"type": UNKNOWN},
    "companies": {
        "name": UNKNOWN,
        "state": UNKNOWN,
        "country": UNKNOWN,
        "zip_code": UNKNOWN,
    },
    "company_specialities": {"speciality": UNKNOWN},
    "employee_counts": {"employee_count": 0, "follower_count": 0},
}

# The columns that `standardize_postings` fills, casts or recodes.
STANDARDIZED_TIMES = ("listed_time", "expiry", "closed_time")
STANDARDIZED_COLUMNS = (
    *DEFAULTS["postings"],
    *AMOUNT_COLUMNS,
    *STANDARDIZED_TIMES,
    "pay_period",
    "work_type",
)


def first_missing_column() -> Column:
    """Return the name of a posting's first null required column, or null if there is none."""
    return coalesce(*[when(isnull(name), name) for name in REQUIRED_COLUMNS])


def drop_incomplete(postings: DataFrame) -> DataFrame:
    """Drop postings with a null in any required column. Empty strings count as present."""
    for name in REQUIRED_COLUMNS:
        postings = postings.where(col(name).isNotNull())
    return postings


def cast_postings(postings: DataFrame) -> DataFrame:
    """Cast and scrub the posting columns that are present, row by row. Supports streaming."""
    present_cols = [name for name in postings.columns if name in POSTING_READERS]
    return postings.withColumns(
        {name: POSTING_READERS[name](col(name)) for name in present_cols}
    )


def clean_postings(
    postings: DataFrame, keep_cols: Sequence[str] = POSTING_COLUMNS
) -> DataFrame:
    """Return the latest complete, typed row for each job, with `job_id` and `keep_cols`.

    Columns after the last of `keep_cols` in `VERSION_ORDER` cannot affect the result, so they are
    neither parsed nor shuffled. For large tables, the remaining tie-breakers are shuffled only for
    jobs whose latest versions differ in `keep_cols`, and descriptions only for jobs with multiple
    versions.
    """
    keep_cols = [name for name in dict.fromkeys(keep_cols) if name != "job_id"]
    order_cols = VERSION_ORDER[
        : 1 + max(map(VERSION_ORDER.index, keep_cols), default=0)
    ]
    versions = cast_postings(drop_incomplete(postings).select("job_id", *order_cols))

    def deduplicate(df: DataFrame) -> DataFrame:
        return greatest_per_key(df, ["job_id"], order_cols)

    if "description" in keep_cols:
        return merge_duplicate_keys(versions, "job_id", deduplicate).select(
            "job_id", *keep_cols
        )
    if set(order_cols) == {"listed_time", *keep_cols} or fits_broadcast(postings):
        return deduplicate(versions).select("job_id", *keep_cols)
    latest_df = stage(_get_latest_values(versions, keep_cols), "latest-values")
    tied_ids = stage(latest_df.where("_tied").select("job_id"), "tied-jobs")
    resolved_df = latest_df.where("NOT _tied").drop("_tied")
    return resolved_df.union(
        deduplicate(bloom_filtered_join(versions, tied_ids, ["job_id"])).select(
            "job_id", *keep_cols
        )
    )


def _get_latest_values(versions: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return each job's latest `keep_cols`, with `_tied` set if equally recent versions differ."""
    listed_micros = coalesce(unix_micros("listed_time"), lit(-1))
    values = struct(*keep_cols).alias("of")
    bounds = versions.groupBy("job_id").agg(
        F.max(struct(listed_micros, values))["of"].alias("high"),
        F.min(struct(-listed_micros, values))["of"].alias("low"),
    )
    return bounds.select("job_id", "high.*", (col("high") != col("low")).alias("_tied"))


def with_annual_pay(df: DataFrame) -> DataFrame:
    """Add `annual_min`, `annual_salary` and `annual_max` to typed postings or salary offers."""
    return df.withColumns(
        {
            "annual_min": annualised(col("min_salary")),
            "annual_salary": annual_salary(),
            "annual_max": annualised(col("max_salary")),
        }
    )


def jobs_with_pay(postings: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return cleaned postings with the pay columns and their annualised equivalents."""
    return with_annual_pay(clean_postings(postings, [*keep_cols, *PAY_COLUMNS]))


def standardize_postings(
    postings: DataFrame,
    keep_cols: Sequence[str] = POSTING_COLUMNS,
    shuffled: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls, cast and recode all postings, then drop exact duplicates.

    Null salaries become 0 before deduplication and unparseable ones only afterwards, so the two
    remain distinct versions. Descriptions are shuffled only for jobs with multiple rows. Finding
    those jobs takes an extra pass, skipped if the postings are already `shuffled` by an ID.
    `carried` lists added columns that are derived from the others and need not be compared.
    """
    typed_df = postings.fillna(
        DEFAULTS["postings"] | dict.fromkeys(AMOUNT_COLUMNS, "0")
    ).withColumns(
        {name: to_int(col(name)) for name in AMOUNT_COLUMNS}
        | {name: to_timestamp(col(name)) for name in STANDARDIZED_TIMES}
        | {"pay_period": recode_pay_period(col("pay_period"))}
    )
    post_dedup_exprs = {name: coalesce(name, lit(0)) for name in AMOUNT_COLUMNS}
    post_dedup_exprs["work_type"] = underscores_to_spaces(col("work_type"))
    if "description" in keep_cols and not shuffled:
        versions = merge_duplicate_keys(typed_df, "job_id", lambda df: df.distinct())
    else:
        versions = distinct_rows(typed_df, keep_cols, carried)
    return versions.select(
        *[
            post_dedup_exprs[name].alias(name) if name in post_dedup_exprs else name
            for name in keep_cols
        ]
    )


def clean_table(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Prepare a table for the warehouse: deduplicate, fill nulls and cast salaries to integers."""
    if name == "postings":
        return standardize_postings(tables[name])
    df = tables[name].distinct()
    if name in DEFAULTS:
        df = df.fillna(DEFAULTS[name])
    if name == "salaries":
        df = df.withColumns(
            {
                amount_col: col(amount_col).try_cast("int")
                for amount_col in AMOUNT_COLUMNS
            }
        )
    return df
