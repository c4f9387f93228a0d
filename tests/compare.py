"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

import math
from importlib import import_module, util
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from jobtide.cli import Job
from jobtide.schemas import SCHEMAS

RELATIVE_TOLERANCE = 1e-9


def get_reference_sql(job: Job) -> str | None:
    """Return the `<JOB>_SQL` constant from the job's sibling `<module>_sql` module, if any."""
    module = f"{job.__module__}_sql"
    if util.find_spec(module) is None:
        return None
    return getattr(import_module(module), f"{job.__name__.upper()}_SQL", None)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run `sql` in DuckDB over the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(sql))


def sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    """Return the result of `run_sql` as sorted rows."""
    return _sorted_rows(run_sql(data_dir, sql))


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted rows, with arrays as tuples and timestamps as naive UTC."""
    return _sorted_rows(df.toArrow())


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that `df` matches the result of `sql`, ignoring row order and floating-point error."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _normalize_schema(actual) == _normalize_schema(expected), (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(
        expected
    ), f"{data_dir}: {len(actual)} rows, not {len(expected)}"
    for row, sql_row in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        matches = row == sql_row or all(
            _is_close(a, b) for a, b in zip(row, sql_row, strict=True)
        )
        assert matches, f"{data_dir}: {row} != {sql_row}"


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    if pa.types.is_list(data_type):
        return pa.list_(_normalize_type(data_type.value_type))
    return data_type


def _normalize_schema(table: pa.Table) -> pa.Schema:
    return pa.schema(
        [(field.name, _normalize_type(field.type)) for field in table.schema]
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    values = [
        [
            tuple(value) if isinstance(value, list) else value
            for value in column.to_pylist()
        ]
        for column in table.cast(_normalize_schema(table)).columns
    ]
    return sorted(zip(*values, strict=True), key=_order)


def _order(row: tuple) -> list[tuple]:
    """Return a sort key with nulls first and floats rounded so tiny errors don't reorder rows."""
    return [
        (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(
            a, b, rel_tol=RELATIVE_TOLERANCE, abs_tol=RELATIVE_TOLERANCE
        )
    return a == b
