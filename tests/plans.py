"""Helpers for inspecting Spark query plans and execution metrics."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute `df` and return its total shuffle data size in bytes. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total_bytes = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("dataSize").value()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total_bytes


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    counts = df.groupBy(spark_partition_id()).count().collect()
    return max(row["count"] for row in counts) / sum(row["count"] for row in counts)
