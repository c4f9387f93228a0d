"""Join postings with the related job and company tables.

`wide_postings` and `feature_table` have one row per combination of posting, salary offer, industry
and headcount snapshot, so each job is weighted by its join fan-out. `denormalize_jobs` and
`dashboard_extract` reduce the other tables to one row per join key first, so each job counts once.

All joins on `job_id` run before the joins on `company_id`, so they shuffle postings at most twice.
`wide_postings`, which includes the long text columns, usually shuffles them only once.
"""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    inline_outer,
    lit,
    struct,
    when,
)

from jobtide.functions.dates import utc_month
from jobtide.functions.parsing import to_int
from jobtide.functions.pay import AMOUNT_COLUMNS, PAY_COLUMNS
from jobtide.functions.text import null_to_empty_array, null_to_unknown
from jobtide.operators import companies, skills
from jobtide.operators.cleaning import (
    POSTING_COLUMNS,
    STANDARDIZED_COLUMNS,
    clean_postings,
    clean_table,
    jobs_with_pay,
    standardize_postings,
)
from jobtide.operators.copies import (
    distinct_rows,
    min_row_per_key,
    collect_sorted_lists,
    collect_sorted_sets,
)
from jobtide.operators.joins import (
    JoinChain,
    repartition_if_beneficial,
    look_up,
    null_safe_condition,
    estimate_partition_count,
)
from jobtide.operators.profiling import blank_non_numeric_text
from jobtide.operators.sizing import broadcast_if_small, fits_broadcast, find_hot_keys
from jobtide.schemas import TABLES, TEXT, UNKNOWN

Tables = Mapping[str, DataFrame]

# Aliases for the other tables' columns when they are joined to postings.
OFFER_RENAMES = {name: f"salaries_{name}" for name in PAY_COLUMNS}
INDUSTRY_RENAMES = {"industry_name": "job_industry_name"}
COUNT_RENAMES = {
    name: f"company_{name}" for name in ("employee_count", "follower_count")
}
PROFILE_RENAMES = {"name": "company_profile_name"} | {
    name: f"company_{name}"
    for name in ("description", "state", "country", "city", "zip_code")
}

WIDE_DEFAULTS = {
    **{OFFER_RENAMES[name]: 0 for name in AMOUNT_COLUMNS},
    **dict.fromkeys(COUNT_RENAMES.values(), 0),
    "pay_period": UNKNOWN,
    "job_industry_name": UNKNOWN,
}
LIST_COLUMNS = ("skills", "benefits", "company_industries", "company_specialties")
WIDE_COLUMNS = (
    *POSTING_COLUMNS,
    "salaries_min_salary",
    "salaries_max_salary",
    "salaries_med_salary",
    "salaries_pay_period",
    "industry_id",
    "job_industry_name",
    "skills",
    "benefits",
    "company_profile_name",
    "company_description",
    "company_size",
    "company_state",
    "company_country",
    "company_city",
    "company_zip_code",
    "address",
    "url",
    "company_industries",
    "company_specialties",
    "company_employee_count",
    "company_follower_count",
    "time_recorded",
)

# Text columns of postings that pass through to the wide table unchanged.
VERBATIM_COLUMNS = tuple(
    field.name
    for field in TABLES["postings"].schema
    if field.dataType == TEXT
    and field.name not in (*STANDARDIZED_COLUMNS, *WIDE_DEFAULTS)
)

# The wide table's measures of pay and company size.
MEASURE_COLUMNS = (
    "min_salary",
    "med_salary",
    "max_salary",
    "salaries_min_salary",
    "salaries_max_salary",
    "company_employee_count",
    "company_follower_count",
)

LABEL = "salaries_med_salary"
CATEGORY_FEATURES = ("location", "job_industry_name", "work_type", "remote_allowed")
COUNT_FEATURES = tuple(COUNT_RENAMES.values())
FEATURE_TABLE_COLUMNS = ("job_id", LABEL, *CATEGORY_FEATURES, *COUNT_FEATURES)


def wide_postings(tables: Tables, abridged: bool = False) -> DataFrame:
    """Join the standardized postings with the other ten tables.

    With `abridged`, the same rows are returned, but `blank_non_numeric_text` is applied to
    `VERBATIM_COLUMNS` before any shuffle.
    """
    if abridged:
        tables = ChainMap(
            {"postings": blank_non_numeric_text(tables["postings"], VERBATIM_COLUMNS)},
            tables,
        )
    join_strategy = (
        _join_by_company if _should_join_by_company(tables) else _join_by_job_first
    )
    wide = join_strategy(tables, _JobFacts.of(tables)).fillna(WIDE_DEFAULTS)
    return wide.withColumns(
        {name: null_to_empty_array(name) for name in LIST_COLUMNS}
    ).select(*WIDE_COLUMNS)


def wide_measures(tables: Tables) -> DataFrame:
    """Return `job_id`, `company_id` and `MEASURE_COLUMNS` for exactly the rows of `wide_postings`.

    Skips the text columns and any joins that neither add a measure nor multiply rows.
    """
    joined = _join_one_to_many_tables(
        tables,
        standardize_postings(
            tables["postings"], ["job_id", "company_id", *AMOUNT_COLUMNS]
        ),
        industries=clean_table(tables, "job_industries"),
        offers=_clean_offers(tables),
        snapshots=_clean_snapshots(tables),
    )
    return joined.select("job_id", "company_id", *MEASURE_COLUMNS).fillna(
        0, subset=MEASURE_COLUMNS
    )


def first_wide_measures(tables: Tables, count: int) -> DataFrame:
    """Return the first `count` rows of `wide_measures`, ordered as in `first_rows`.

    Every job has at least one row, so only the `count` lowest job ids need to be joined.
    """
    postings = tables["postings"]
    lowest_ids = (
        postings.select("job_id").dropna().distinct().orderBy("job_id").limit(count)
    )
    job_count, max_job_id = lowest_ids.agg(F.count("*"), F.max("job_id")).first()
    if job_count == count:
        job_filter = col("job_id") <= max_job_id
        job_tables = ("postings", "salaries", "job_industries")
        tables = ChainMap(
            {name: tables[name].where(job_filter) for name in job_tables}, tables
        )
    return first_rows(wide_measures(tables), count)


def first_rows(measures: DataFrame, count: int) -> DataFrame:
    """Return the first `count` rows, ordered by `job_id` (nulls last) and then by the measures."""
    return measures.orderBy(asc_nulls_last("job_id"), *MEASURE_COLUMNS).limit(count)


def feature_table(tables: Tables) -> DataFrame:
    """Return the offered median salary and six features for each row of the joined raw tables.

    Exact duplicates are removed from postings only. Missing numbers are filled with 0 and missing
    categories with `Unknown`.
    """
    posting_columns = [
        "job_id",
        "company_id",
        "location",
        "work_type",
        "remote_allowed",
    ]
    industries = look_up(tables["job_industries"], tables["industries"], "industry_id")
    df = _join_one_to_many_tables(
        tables,
        distinct_rows(tables["postings"], posting_columns),
        industries=industries.withColumnsRenamed(INDUSTRY_RENAMES),
        offers=tables["salaries"].select("job_id", col("med_salary").alias(LABEL)),
        snapshots=tables["employee_counts"].withColumnsRenamed(COUNT_RENAMES),
    )
    df = df.fillna(0, subset=[LABEL, *COUNT_FEATURES]).fillna(
        UNKNOWN, subset=CATEGORY_FEATURES
    )
    return df.select(*FEATURE_TABLE_COLUMNS)


def filter_tables_by_ids(tables: Tables, ids: DataFrame) -> dict[str, DataFrame]:
    """Filter the tables to the rows related to the given `job_id` and `company_id` pairs.

    Matching is null-safe: a null id selects the rows with a null key.
    """
    filtered = dict(tables)
    for name, table in TABLES.items():
        if key := table.distributed_by:
            filter_keys = broadcast_if_small(ids.select(col(key).alias("_wanted")))
            filtered[name] = filtered[name].join(
                filter_keys, null_safe_condition([key], ["_wanted"]), "semi"
            )
    return filtered


def get_first_offers(salaries: DataFrame) -> DataFrame:
    """Return the salary offer with the lowest `salary_id` for each job."""
    offers = salaries.dropna(subset="job_id").select(
        "job_id", "salary_id", *PAY_COLUMNS
    )
    return min_row_per_key(offers, ["job_id"], ["salary_id"])


def get_min_industry_ids(job_industries: DataFrame) -> DataFrame:
    """Return each job's lowest non-null `industry_id`, even if it is missing from `industries`."""
    return min_row_per_key(job_industries.dropna(), ["job_id"], ["industry_id"])


def jobs_with_offer_and_industry(
    tables: Tables, posting_columns: Sequence[str]
) -> DataFrame:
    """Return one row per cleaned job, with its first salary offer and lowest-id industry."""
    min_industry_ids = get_min_industry_ids(tables["job_industries"])
    industry_names = (
        tables["industries"].distinct().withColumnsRenamed(INDUSTRY_RENAMES)
    )
    industries = look_up(
        min_industry_ids, industry_names, "industry_id", like=tables["job_industries"]
    )
    return (
        clean_postings(tables["postings"], posting_columns)
        .join(
            get_first_offers(tables["salaries"]).withColumnsRenamed(OFFER_RENAMES),
            "job_id",
            "left",
        )
        .join(industries, "job_id", "left")
        .fillna({"job_industry_name": UNKNOWN})
    )


def denormalize_jobs(tables: Tables) -> DataFrame:
    """Join each cleaned job with one offer, one industry, its benefits and latest company size."""
    benefits = collect_sorted_sets(tables["benefits"], "job_id", "type", "benefits")
    headcounts = companies.latest_headcounts(
        tables["employee_counts"]
    ).withColumnsRenamed(COUNT_RENAMES)
    jobs = jobs_with_offer_and_industry(tables, ["title", "company_id", "location"])
    joined = jobs.join(benefits, "job_id", "left")
    joined = look_up(joined, headcounts, "company_id", like=tables["postings"])
    joined = joined.fillna({"location": UNKNOWN}).withColumn(
        "benefits", null_to_empty_array("benefits")
    )
    return joined.select(*jobs.columns, "benefits", *COUNT_FEATURES)


def with_industry_names(jobs: DataFrame, tables: Tables) -> DataFrame:
    """Add `industry_names`, the distinct industries of each job, to a table with one row per job.

    Null, unmatched and unnamed industries map to `Unknown`, as do jobs with no industry.
    """
    links = _get_industry_links(tables).select(
        "job_id", null_to_unknown("industry_name")
    )
    industry_names = collect_sorted_sets(
        links, "job_id", "industry_name", "industry_names"
    )
    names_or_unknown = coalesce("industry_names", array(lit(UNKNOWN)))
    return jobs.join(industry_names, "job_id", "left").withColumn(
        "industry_names", names_or_unknown
    )


def explode_by_industry(jobs: DataFrame, tables: Tables) -> DataFrame:
    """Explode the result of `with_industry_names` into one row per job and `industry_name`."""
    enriched = with_industry_names(jobs, tables)
    return enriched.withColumn("industry_name", explode("industry_names")).drop(
        "industry_names"
    )


def dashboard_extract(tables: Tables) -> DataFrame:
    """Return each cleaned job with annual pay, month, industry and skill names, and company size."""
    posting_columns = [
        "title",
        "location",
        "listed_time",
        "work_type",
        "remote_allowed",
        "company_id",
    ]
    industries = collect_sorted_sets(
        _get_industry_links(tables), "job_id", "industry_name", "industries"
    )
    jobs = (
        jobs_with_pay(tables["postings"], posting_columns)
        .join(industries, "job_id", "left")
        .join(
            skills.collect_skill_sets(tables["job_skills"], tables["skills"]),
            "job_id",
            "left",
        )
    )
    profiles = tables["companies"].select(
        "company_id",
        col("name").alias("company_profile_name"),
        to_int(col("company_size")).alias("company_size"),
    )
    with_company = (
        JoinChain(jobs, "company_id", like=tables["postings"])
        .look_up(profiles.distinct())
        .look_up(companies.latest_headcounts(tables["employee_counts"]))
    )
    return with_company.rows().select(
        "job_id",
        "title",
        null_to_unknown("location"),
        utc_month("listed_time").alias("month"),
        "work_type",
        "remote_allowed",
        "annual_salary",
        "annual_max",
        null_to_empty_array("industries").alias("industries"),
        null_to_empty_array("skills").alias("skills"),
        "company_id",
        "company_profile_name",
        "company_size",
        "employee_count",
        "follower_count",
    )


class _JobFacts(NamedTuple):
    """Job-level inputs to the wide table: two aggregated lists and two one-to-many tables."""

    skills: DataFrame
    benefits: DataFrame
    industries: DataFrame
    offers: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> Self:
        """Clean the four tables, each in the same shuffle that groups or joins it by job."""
        job_tables = ("job_skills", "benefits", "job_industries", "salaries")
        num_partitions = estimate_partition_count(tables["postings"])
        partitioned = {
            name: repartition_if_beneficial(tables[name], ["job_id"], num_partitions)
            for name in job_tables
        }
        tables = ChainMap(partitioned, tables)
        job_skills = clean_table(tables, "job_skills")
        skill_names = clean_table(tables, "skills")
        job_skill_names = look_up(job_skills, skill_names, "skill_abr", "inner")
        return cls(
            collect_sorted_lists(job_skill_names, "job_id", "skill_name", "skills"),
            collect_sorted_lists(
                clean_table(tables, "benefits"), "job_id", "type", "benefits"
            ),
            _clean_industries(tables),
            _clean_offers(tables),
        )


def _should_join_by_company(tables: Tables) -> bool:
    """Return whether the company joins require a shuffle and no single job is a hot key."""
    company_tables = [
        name for name, table in TABLES.items() if table.distributed_by == "company_id"
    ]
    if all(fits_broadcast(tables[name]) for name in company_tables):
        return False
    hot_keys_per_table = (
        find_hot_keys(tables[name], ["job_id"])
        for name in ("job_industries", "salaries")
    )
    if any(
        job_id is not None for hot_keys in hot_keys_per_table for (job_id,) in hot_keys
    ):
        return False
    return not find_hot_keys(tables["postings"], ["job_id", "company_id"])


def _join_by_company(tables: Tables, facts: _JobFacts) -> DataFrame:
    """Collect job facts per (`job_id`, `company_id`) and join them in the shuffle by company."""

    def collect_structs(df: DataFrame, name: str) -> DataFrame:
        structs = collect_list(struct(*df.drop("job_id").columns))
        return df.dropna(subset="job_id").groupBy("job_id").agg(structs.alias(name))

    ids = tables["postings"].select("job_id", "company_id").dropna(subset="job_id")
    # The ids need a separate scan only if postings has a hot `job_id`, which may be null.
    skew_reference = (
        ids if find_hot_keys(tables["postings"], ["job_id"]) else tables["postings"]
    )
    facts_per_job = (
        JoinChain(ids, "job_id", skew_reference)
        .prepare(lambda df: df.distinct())
        .look_up(facts.skills)
        .look_up(facts.benefits)
        .look_up(collect_structs(facts.industries, "_industries"))
        .look_up(collect_structs(facts.offers, "_offers"))
        .rows()
    )
    postings = JoinChain(tables["postings"], "company_id")
    joined = _with_company_facts(
        postings.prepare_with(_standardize_all_columns, facts_per_job, "job_id"), tables
    )
    return joined.select("*", inline_outer("_industries")).select(
        "*", inline_outer("_offers")
    )


def _join_by_job_first(tables: Tables, facts: _JobFacts) -> DataFrame:
    """Join on `job_id` and then on `company_id`, which can spread a skewed job over many tasks."""
    postings = (
        JoinChain(tables["postings"], "job_id")
        .prepare(_standardize_all_columns)
        .look_up(facts.skills)
        .look_up(facts.benefits)
        .join(facts.industries, like=tables["job_industries"])
        .join(facts.offers, like=tables["salaries"])
    )
    return _with_company_facts(postings.then_on("company_id"), tables)


def _standardize_all_columns(
    postings: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    return standardize_postings(
        postings, postings.columns, shuffled=True, carried=carried
    )


def _with_company_facts(postings: JoinChain, tables: Tables) -> DataFrame:
    return (
        postings.look_up(
            clean_table(tables, "companies").withColumnsRenamed(PROFILE_RENAMES)
        )
        .look_up(companies.industry_lists(tables))
        .look_up(companies.speciality_lists(tables))
        .join(_clean_snapshots(tables), like=tables["employee_counts"])
        .rows()
    )


def _join_one_to_many_tables(
    tables: Tables,
    postings: DataFrame,
    industries: DataFrame,
    offers: DataFrame,
    snapshots: DataFrame,
) -> DataFrame:
    """Left-join postings with the three one-to-many tables, which may be cleaned or raw."""
    return (
        JoinChain(postings, "job_id", like=tables["postings"])
        .join(industries, like=tables["job_industries"])
        .join(offers, like=tables["salaries"])
        .then_on("company_id")
        .join(snapshots, like=tables["employee_counts"])
        .rows()
    )


def _get_industry_links(tables: Tables) -> DataFrame:
    return look_up(
        tables["job_industries"], tables["industries"].distinct(), "industry_id"
    )


def _clean_offers(tables: Tables) -> DataFrame:
    offers = clean_table(tables, "salaries").select("job_id", *PAY_COLUMNS)
    return offers.withColumnsRenamed(OFFER_RENAMES)


def _clean_industries(tables: Tables) -> DataFrame:
    """Return distinct job-industry links, with a null id and name for unmatched industries."""
    industry_names = clean_table(tables, "industries").withColumnsRenamed(
        INDUSTRY_RENAMES
    )
    links = look_up(
        clean_table(tables, "job_industries"), industry_names, "industry_id"
    )
    matched_id = when(col("job_industry_name").isNotNull(), col("industry_id"))
    return links.withColumn("industry_id", matched_id)


def _clean_snapshots(tables: Tables) -> DataFrame:
    return clean_table(tables, "employee_counts").withColumnsRenamed(COUNT_RENAMES)
