"""Summary statistics. Each profile takes one pass, with one partial aggregate row per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    length,
    lit,
    stddev_samp,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType, StringType

from jobtide.functions.aggregates import total
from jobtide.functions.hashing import fingerprint
from jobtide.functions.parsing import NUMBER_PATTERN, may_be_number, to_double
from jobtide.functions.pay import AMOUNT_COLUMNS


def aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Compute one row per struct of aggregates in a single pass, even if the input is empty."""
    return df.agg(array(*agg_structs).alias("results")).select(inline("results"))


def blank_non_numeric_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace non-numeric text in `columns` with empty strings, preserving nulls.

    Only the min and max of these columns are lost from a profile. An added fingerprint still
    distinguishes rows that differ only in the blanked text.
    """

    def blank_if_non_numeric(text: Column) -> Column:
        is_numeric = may_be_number(text) & text.rlike(NUMBER_PATTERN)
        return when(text.isNull() | is_numeric, text).otherwise("")

    fingerprinted = df.withColumns(fingerprint("_unabridged", *columns))
    return fingerprinted.withColumns(
        {name: blank_if_non_numeric(col(name)) for name in columns}
    )


def profile(
    df: DataFrame,
    columns: Sequence[str],
    extremes_as: str = "bigint",
    abridged: Sequence[str] = (),
) -> DataFrame:
    """Return one row per column: `value_count`, `mean`, sample `stddev`, `min_value`, `max_value`.

    For text columns, the mean and standard deviation cover only the numeric values.
    The min and max are null for the columns listed in `abridged`.
    """
    unabridged_columns = [name for name in columns if name not in abridged]
    text_columns = [
        name
        for name in unabridged_columns
        if isinstance(df.schema[name].dataType, StringType)
    ]
    if text_columns:
        # One expression for all columns keeps the generated code small enough to be compiled.
        parsed = transform(
            array(*text_columns),
            lambda value: when(may_be_number(value), to_double(value)),
        )
        df = df.withColumn("_numbers", parsed)
    parsed_columns = {
        name: get("_numbers", index) for index, name in enumerate(text_columns)
    }
    if abridged:
        parsed_columns |= {name: f"_number_{name}" for name in abridged}
        df = df.withColumns(
            {
                parsed_columns[name]: when(col(name) != "", to_double(col(name)))
                for name in abridged
            }
        )
    statistics = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            avg(parsed_columns.get(name, name)).alias("mean"),
            stddev_samp(parsed_columns.get(name, name)).alias("stddev"),
            (lit(None) if name in abridged else F.min(name))
            .cast(extremes_as)
            .alias("min_value"),
            (lit(None) if name in abridged else F.max(name))
            .cast(extremes_as)
            .alias("max_value"),
        )
        for name in columns
    ]
    return aggregate_to_rows(df, statistics)


def describe(df: DataFrame, original_text_df: DataFrame | None = None) -> DataFrame:
    """Run `profile` on every string and numeric column, returning the min and max as strings.

    Args:
        original_text_df: The original values of the columns blanked by `blank_non_numeric_text`,
            each at least once. Scanned once to compute the min and max of these columns.
    """
    columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType | NumericType)
    ]
    if original_text_df is None:
        return profile(df, columns, extremes_as="string")
    return _with_min_max(
        profile(df, columns, "string", abridged=original_text_df.columns),
        original_text_df,
    )


def profile_text_columns(df: DataFrame, length_columns: Sequence[str]) -> DataFrame:
    """Return `row_count`, non-empty `filled_count` and `total_chars` for each column.

    Expects an all-string table. Characters are only counted in `length_columns`, since a number can
    be formatted in many ways.
    """
    statistics = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name) != "").alias("filled_count"),
            when(lit(name in length_columns), total(length(name))).alias("total_chars"),
        )
        for name in df.columns
    ]
    return aggregate_to_rows(df, statistics)


def get_salary_statistics(profile_df: DataFrame) -> DataFrame:
    """Pivot a `profile` into one row with the mean, stddev, min and max of the posted salaries."""
    statistics = {
        "mean": "mean",
        "stddev": "stddev",
        "min": "min_value",
        "max": "max_value",
    }
    return profile_df.agg(
        *[
            _get_column_statistic(amount, statistic).alias(f"{prefix}_{amount}")
            for amount in AMOUNT_COLUMNS
            for prefix, statistic in statistics.items()
        ]
    )


def get_headline_statistics(profile_df: DataFrame) -> DataFrame:
    """Pivot a `profile` into one row with the four headline metrics of a market report."""
    return profile_df.agg(
        _get_column_statistic("min_salary", "mean").alias("mean_min_salary"),
        _get_column_statistic("max_salary", "max_value").alias("max_max_salary"),
        _get_column_statistic("company_employee_count", "mean").alias(
            "mean_employee_count"
        ),
        _get_column_statistic("company_follower_count", "max_value").alias(
            "max_follower_count"
        ),
    )


def _with_min_max(profile_df: DataFrame, text_df: DataFrame) -> DataFrame:
    min_max_aggs = [
        struct(
            lit(name).alias("column_name"),
            F.min(name).alias("_min"),
            F.max(name).alias("_max"),
        )
        for name in text_df.columns
    ]
    # Safe to broadcast: there is one row per column, regardless of table size.
    joined = profile_df.join(
        broadcast(aggregate_to_rows(text_df, min_max_aggs)), "column_name", "left"
    )
    return joined.withColumns(
        {
            "min_value": coalesce("min_value", "_min"),
            "max_value": coalesce("max_value", "_max"),
        }
    ).select(*profile_df.columns)


def _get_column_statistic(column_name: str, statistic: str) -> Column:
    return F.max(when(col("column_name") == column_name, col(statistic)))
