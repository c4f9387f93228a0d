"""Schemas for the eleven tables in a job board export and for their change feed."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()

# Placeholder for a missing name or category when a report needs a grouping key.
UNKNOWN = "Unknown"


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def with_types(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of `schema`, overriding existing column types and appending new columns."""
    return columns(**({field.name: field.dataType for field in schema} | types))


@dataclass(frozen=True)
class TableSpec:
    """Schema, primary key and storage layout of an export table.

    Attributes:
        schema: The source schema. Files and feed records use this column order.
        key: The declared primary key. The source does not enforce it.
        distributed_by: The warehouse bucketing column; None for small dimension tables.
        sorted_by: The sort column within each warehouse file, if any.
    """

    schema: StructType
    key: tuple[str, ...]
    distributed_by: str | None = None
    sorted_by: str | None = None


TABLES = {
    "postings": TableSpec(
        columns(
            job_id=BIGINT,
            company_name=TEXT,
            title=TEXT,
            description=TEXT,
            max_salary=TEXT,
            pay_period=TEXT,
            location=TEXT,
            company_id=BIGINT,
            views=TEXT,
            med_salary=TEXT,
            min_salary=TEXT,
            formatted_work_type=TEXT,
            applies=TEXT,
            original_listed_time=TEXT,
            remote_allowed=TEXT,
            job_posting_url=TEXT,
            application_url=TEXT,
            application_type=TEXT,
            expiry=TEXT,
            closed_time=TEXT,
            formatted_experience_level=TEXT,
            skills_desc=TEXT,
            listed_time=TEXT,
            posting_domain=TEXT,
            sponsored=TEXT,
            work_type=TEXT,
            currency=TEXT,
            compensation_type=TEXT,
            normalized_salary=TEXT,
            zip_code=TEXT,
            fips=TEXT,
        ),
        key=("job_id",),
        distributed_by="job_id",
        sorted_by="job_id",
    ),
    "salaries": TableSpec(
        columns(
            salary_id=BIGINT,
            job_id=BIGINT,
            max_salary=DOUBLE,
            med_salary=DOUBLE,
            min_salary=DOUBLE,
            pay_period=TEXT,
            currency=TEXT,
            compensation_type=TEXT,
        ),
        key=("salary_id",),
        distributed_by="job_id",
        sorted_by="salary_id",
    ),
    "job_skills": TableSpec(
        columns(job_id=BIGINT, skill_abr=TEXT),
        key=("job_id", "skill_abr"),
        distributed_by="job_id",
    ),
    "skills": TableSpec(columns(skill_abr=TEXT, skill_name=TEXT), key=("skill_abr",)),
    "job_industries": TableSpec(
        columns(job_id=BIGINT, industry_id=BIGINT),
        key=("job_id", "industry_id"),
        distributed_by="job_id",
    ),
    "industries": TableSpec(
        columns(industry_id=BIGINT, industry_name=TEXT), key=("industry_id",)
    ),
    "benefits": TableSpec(
        columns(job_id=BIGINT, inferred=INT, type=TEXT),
        key=("job_id", "type"),
        distributed_by="job_id",
    ),
    "companies": TableSpec(
        columns(
            company_id=BIGINT,
            name=TEXT,
            description=TEXT,
            company_size=TEXT,
            state=TEXT,
            country=TEXT,
            city=TEXT,
            zip_code=TEXT,
            address=TEXT,
            url=TEXT,
        ),
        key=("company_id",),
        distributed_by="company_id",
        sorted_by="company_id",
    ),
    "company_industries": TableSpec(
        columns(company_id=BIGINT, industry=TEXT),
        key=("company_id", "industry"),
        distributed_by="company_id",
    ),
    "company_specialities": TableSpec(
        columns(company_id=BIGINT, speciality=TEXT),
        key=("company_id", "speciality"),
        distributed_by="company_id",
    ),
    "employee_counts": TableSpec(
        columns(
            company_id=BIGINT,
            employee_count=INT,
            follower_count=INT,
            time_recorded=BIGINT,
        ),
        key=("company_id", "time_recorded"),
        distributed_by="company_id",
        sorted_by="time_recorded",
    ),
}

# One row per broker message: `topic` is the target table and `body` is a single CSV record.
FEED = "feed_records"
FEED_SCHEMA = columns(record_id=BIGINT, topic=TEXT, received_at=TIMESTAMP, body=TEXT)

SCHEMAS = {name: table.schema for name, table in TABLES.items()} | {FEED: FEED_SCHEMA}
