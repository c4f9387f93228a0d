"""Cleaning functions for string and string array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    lit,
    regexp_extract_all,
    replace,
)

from jobtide.schemas import UNKNOWN

PLAIN_PHRASE_PATTERN = r"\p{Alnum}+(?: \p{Alnum}+)*+"


def scrub(text: Column) -> Column:
    """Extract runs of ASCII letters and digits and join them with single spaces."""
    # Extracting whole phrases takes far fewer regex matches than replacing every word separator.
    return array_join(regexp_extract_all(text, lit(PLAIN_PHRASE_PATTERN), 0), " ")


def underscores_to_spaces(code: Column) -> Column:
    """Replace underscores with spaces, so `FULL_TIME` becomes `FULL TIME`."""
    return replace(code, lit("_"), lit(" "))


def null_to_unknown(col_name: str) -> Column:
    """Replace nulls in a string column with the `UNKNOWN` placeholder."""
    return coalesce(col_name, lit(UNKNOWN)).alias(col_name)


def null_to_empty_array(col: Column | str) -> Column:
    """Replace a null string array with an empty array."""
    return coalesce(col, array().cast("array<string>"))
