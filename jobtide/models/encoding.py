"""Turning categories and counts into comparable numbers.

Categories are free text, so their number grows with the data. They are therefore numbered in a
table and applied by a join, where MLlib's `StringIndexer` would gather them all in one process.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    from_json,
    lit,
    stddev_samp,
    struct,
    to_json,
)

from jobtide.operators.copies import count_copies
from jobtide.operators.joins import look_up
from jobtide.operators.ranking import with_row_number
from jobtide.operators.sizing import stage_if_large
from jobtide.schemas import columns
from jobtide.workspace import stage


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """An MLlib vector with `values` at the ascending `indices`.

    SQL has no constructor for vectors, but reads them from the JSON form in which they are stored.
    """
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), columns(vector=VectorUDT()))["vector"]


def number_categories(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per `column_name` and `category`: `row_count`, and `category_index` from 0 by frequency."""
    counts = count_copies(
        rows.unpivot([], list(names), "column_name", "category"), "row_count"
    )
    order = [desc("row_count"), asc_nulls_last("category")]
    return with_row_number(counts, order, "category_index", start=0, by=["column_name"])


def with_category_indices(
    rows: DataFrame, numbered: DataFrame, sizes: Mapping[str, int]
) -> DataFrame:
    """Add `<column>_indexed` for each column in `sizes`. Unseen values get the next free index."""
    indexed = rows
    for name, size in sizes.items():
        indices = numbered.where(col("column_name") == name).select(
            col("category").alias(name), col("category_index").alias(f"{name}_indexed")
        )
        indexed = look_up(indexed, stage_if_large(indices, "indices"), name, like=rows)
        indexed = indexed.fillna({f"{name}_indexed": size})
    return indexed.select(*rows.columns, *[f"{name}_indexed" for name in sizes])


@dataclass(frozen=True)
class FeatureEncoder:
    """Category numbers and scales, learnt from one table and applicable to any other.

    Attributes:
        categories: The result of `number_categories`.
        sizes: The number of known values of each categorical column.
        deviations: Each feature's sample standard deviation; 0 where it has none.
    """

    categories: DataFrame
    sizes: dict[str, int]
    deviations: dict[str, float]

    @classmethod
    def fit(
        cls, rows: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
    ) -> "FeatureEncoder":
        """Learn the encoding in two passes over `rows`, without a join.

        The deviation of a category's index follows from how many rows each index has.
        """
        categories = stage(number_categories(rows, categorical), "categories")
        weight = col("row_count").cast("decimal(38, 0)")
        index = col("category_index")
        sums = (
            F.count("*"),
            F.sum(weight),
            F.sum(weight * index),
            F.sum(weight * index * index),
        )
        sizes = dict.fromkeys(categorical, 0)
        deviations = dict.fromkeys(categorical, 0.0)
        for name, size, *moments in (
            categories.groupBy("column_name").agg(*sums).collect()
        ):
            count, total, squares = map(int, moments)
            sizes[name] = size
            deviations[name] = math.sqrt(
                (count * squares - total**2) / max(1, count * (count - 1))
            )
        spreads = rows.agg(*[stddev_samp(name).alias(name) for name in numeric]).fillna(
            0.0
        )
        return cls(categories, sizes, deviations | spreads.first().asDict())

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add `<feature>_scaled`: the index or number over its deviation. Nothing is centred."""
        indexed = with_category_indices(rows, self.categories, self.sizes)
        return indexed.select(
            *rows.columns, *[self._scaled(name) for name in self.deviations]
        )

    @property
    def scaled_columns(self) -> list[str]:
        """The columns that `transform` adds."""
        return [f"{name}_scaled" for name in self.deviations]

    def _scaled(self, name: str) -> Column:
        value = col(f"{name}_indexed" if name in self.sizes else name)
        deviation = self.deviations[name]
        return (value / deviation if deviation else lit(0.0)).alias(f"{name}_scaled")
