"""Normalise pay to annual amounts. No currency conversion is applied.

The expressions read the numeric columns `min_salary`, `med_salary` and `max_salary` and the string
column `pay_period`, which are present in both typed postings and salary offers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from jobtide.functions.parsing import equals_ignore_case

AMOUNT_COLUMNS = ("min_salary", "med_salary", "max_salary")
PAY_COLUMNS = (*AMOUNT_COLUMNS, "pay_period")

# Assumes a 40-hour week and 52 working weeks per year.
PERIODS_PER_YEAR = {
    "HOURLY": 2080,
    "WEEKLY": 52,
    "BIWEEKLY": 26,
    "MONTHLY": 12,
    "YEARLY": 1,
}


def annualised(amount: Column) -> Column:
    """Convert a per-period amount to an annual amount, or null if the pay period is unknown."""
    period = col("pay_period")
    factors = [
        when(equals_ignore_case(period, name), n)
        for name, n in PERIODS_PER_YEAR.items()
    ]
    return amount * coalesce(*factors)


def annual_salary() -> Column:
    """Annualise the median salary, falling back to the range midpoint if both bounds are set."""
    midpoint = (col("min_salary") + col("max_salary")) / 2
    return annualised(coalesce("med_salary", midpoint)).alias("annual_salary")


def recode_pay_period(period: Column) -> Column:
    """Lowercase `HOURLY` and `YEARLY` for the wide table, leaving other values unchanged."""
    return (
        when(period == "HOURLY", "hourly")
        .when(period == "YEARLY", "yearly")
        .otherwise(period)
    )
