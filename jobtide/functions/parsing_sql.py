"""DuckDB expressions for numbers, timestamps and annual salary, used by the `*_sql` modules."""

NUMBER_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z?)?"


def number(expr: str) -> str:
    """Build SQL that parses a finite number as DOUBLE, or NULL if it is invalid."""
    double_expr = f"TRY_CAST({expr} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *{NUMBER_PATTERN} *') AND isfinite({double_expr}) "
        f"THEN {double_expr} END"
    )


def truncate_to_integer(expr: str) -> str:
    """Build SQL that truncates a DOUBLE toward zero and casts it to INTEGER."""
    return f"TRY_CAST(trunc({expr}) AS INTEGER)"


def parse_timestamp(expr: str) -> str:
    """Build SQL that parses a date or datetime from 1970 onward as TIMESTAMP."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *{DATE} *') AND trim({expr}, ' ') >= '1970' "
        f"THEN TRY_CAST(trim({expr}, ' Z') AS TIMESTAMP) END"
    )


def time(expr: str) -> str:
    """Build SQL that parses epoch milliseconds or a date string as TIMESTAMP."""
    millis = f"trunc({number(expr)})"
    return (
        f"CASE WHEN {millis} BETWEEN 0 AND 253402300799999 "
        f"THEN epoch_ms(CAST({millis} AS BIGINT)) ELSE {parse_timestamp(expr)} END"
    )


ANNUAL_FACTOR = """CASE upper(pay_period) WHEN 'HOURLY' THEN 2080 WHEN 'WEEKLY' THEN 52
    WHEN 'BIWEEKLY' THEN 26 WHEN 'MONTHLY' THEN 12 WHEN 'YEARLY' THEN 1 END"""

ANNUAL_SALARY = f"coalesce(med_salary, (min_salary + max_salary) / 2) * {ANNUAL_FACTOR}"
