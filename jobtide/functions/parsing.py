"""Parse numbers, timestamps and flags. Malformed strings become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    rpad,
    substring_index,
    timestamp_millis,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
)

# Spark's casts also accept "NaN", "1d", "0x1p3" and "2024", so validate the format first.
NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
INTEGER_PATTERN = r"\A[+-]?+\d++(?:\.0)?+\z"
DATE_PATTERN = (
    r"\A *+(?:19[7-9]\d|[2-9]\d{3})-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\dZ?+)?+ *+\z"
)

MILLIS_BEFORE_YEAR_10000 = 253_402_300_800_000


def may_be_number(text: Column) -> Column:
    """Prefilter on the first character to avoid running number and date regexes on free text."""
    return text < ":"


def to_double(text: Column) -> Column:
    """Parse a finite decimal number such as `85000.0`, ` 42 ` or `1.2E5`."""
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def to_int(text: Column) -> Column:
    """Parse a number and truncate toward zero (`17.5` becomes 17); null on 32-bit overflow."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double").try_cast("int"))


def parse_integer(text: Column, data_type: IntegralType) -> Column:
    """Parse an id or count losslessly. Accepts `4217.0` because exports write ids as floats."""
    return when(
        text.rlike(INTEGER_PATTERN), substring_index(text, ".", 1).try_cast(data_type)
    )


def date_to_timestamp(text: Column) -> Column:
    """Parse a UTC date or datetime from 1970 onward, e.g. `2024-05-31`, `2024-05-31T08:00:00Z`."""
    utc_text = concat(rpad(trim(text), 19, " 00:00:00"), lit("Z"))
    return when(text.rlike(DATE_PATTERN), utc_text.try_cast(TimestampType()))


def to_timestamp(text: Column) -> Column:
    """Parse epoch milliseconds or a date string into a timestamp in the years 1970 to 9999."""
    millis = text.try_cast("double").try_cast("bigint")
    from_millis = when(
        millis.between(0, MILLIS_BEFORE_YEAR_10000 - 1), timestamp_millis(millis)
    )
    return when(text.rlike(NUMBER_PATTERN), from_millis).otherwise(
        date_to_timestamp(text)
    )


def equals_ignore_case(text: Column, expected: str) -> Column:
    """Check whether `text` equals `expected`, ignoring ASCII case. Whitespace is significant."""
    return text.rlike(rf"(?i)\A\Q{expected}\E\z")


def to_flag(text: Column) -> Column:
    """Return true for `true` (case-insensitive) and false for anything else, including null."""
    return coalesce(equals_ignore_case(text, "true"), lit(False))


def to_declared_type(text: Column, data_type: DataType) -> Column:
    """Parse a raw field as the type declared in its schema, returning null if it is invalid."""
    match data_type:
        case StringType():
            return text
        case DoubleType():
            return to_double(text)
        case IntegralType():
            return parse_integer(text, data_type)
        case TimestampType():
            return to_timestamp(text)
    raise TypeError(f"no rule to read text as {data_type.simpleString()}")
