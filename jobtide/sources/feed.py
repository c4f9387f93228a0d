"""Validation and parsing of broker messages, for batch or streaming DataFrames.

A message's `body` is one CSV record with the columns of the table named by its `topic`. It is
valid if its field count matches that table's schema and every numeric field casts to its type.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from jobtide.functions.parsing import to_declared_type
from jobtide.schemas import BIGINT, DOUBLE, FEED_SCHEMA, INT, TABLES, TEXT, columns
from jobtide.sources.csv_files import RAW_RECORD

# A quoted field ends at its closing quote, or at the end of a truncated record.
# `from_csv` is unsuitable here: it hides the field count and ends a record at a line break.
CSV_FIELD_PATTERN = r',(?:"((?:[^"]+|"")*+)"?)?([^,]*)'

FIELD_COUNTS = {name: len(table.schema) for name, table in TABLES.items()}
NUMERIC_COLUMNS = {
    name: [
        {"name": field.name, "index": index, "type": field.dataType.simpleString()}
        for index, field in enumerate(table.schema)
        if field.dataType != TEXT
    ]
    for name, table in TABLES.items()
}

ENVELOPE_COLUMNS = ("record_id", "received_at")
REJECT_SCHEMA = columns(
    record_id=BIGINT, topic=TEXT, reason=TEXT, column_name=TEXT, body=TEXT
)


def record_schema(topic: str) -> StructType:
    """Return the schema of a topic's valid records."""
    return StructType(
        [*[FEED_SCHEMA[name] for name in ENVELOPE_COLUMNS], *TABLES[topic].schema]
    )


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka messages to feed records. The producer sets the message key to the record ID.

    Messages without an ID get a hash of their topic, partition and offset. It is always negative,
    to avoid collisions with producer-assigned IDs.
    """
    fallback_id = xxhash64("topic", "partition", "offset").bitwiseOR(-(2**63))
    record_id = coalesce(col("key").cast(TEXT).try_cast(BIGINT), fallback_id)
    body = col("value").cast(TEXT)
    return messages.select(record_id, "topic", "timestamp", body).toDF(
        *FEED_SCHEMA.names
    )


def split_record(body: Column) -> Column:
    """Split a CSV record into an array of unquoted fields, with null for empty fields."""
    quoted, unquoted = (
        regexp_extract_all(concat(lit(","), body), lit(CSV_FIELD_PATTERN), group)
        for group in (1, 2)
    )
    unescaped = zip_with(
        quoted, unquoted, lambda a, b: concat(replace(a, lit('""'), lit('"')), b)
    )
    fields = when(body.contains('"'), unescaped).otherwise(split(body, ","))
    return transform(fields, lambda field: when(field != "", field))


def validate_records(feed_df: DataFrame) -> DataFrame:
    """Add each message's parsed `fields`, any rejection `reason`, and the invalid `column_name`.

    The reason is the first failed check among `unknown_table`, `empty`, `field_count` and
    `bad_number`. Only `bad_number` sets `column_name`, to the first column that fails to cast.
    """
    expected_count = _lookup_by_topic(FIELD_COUNTS, "int")
    count_matches = array_size("fields") == expected_count
    numeric_cols = _lookup_by_topic(
        NUMERIC_COLUMNS, "array<struct<name: string, index: int, type: string>>"
    )
    first_invalid_col = get(F.filter(numeric_cols, _has_type_mismatch), 0)["name"]
    reason = (
        when(expected_count.isNull(), "unknown_table")
        .when(coalesce("body", lit("")) == "", "empty")
        .when(~count_matches, "field_count")
        .when(isnotnull("column_name"), "bad_number")
    )
    split_df = _with_column_evaluated_once(
        feed_df, split_record(col("body")).alias("fields")
    )
    validated_df = _with_column_evaluated_once(
        split_df, when(count_matches, first_invalid_col).alias("column_name")
    )
    return validated_df.withColumn("reason", reason)


def validate_topic(feed_df: DataFrame, topic: str) -> DataFrame:
    """Apply `validate_records` to one topic's messages, without parsing other topics."""
    return validate_records(feed_df.where(col("topic") == topic))


def select_valid_records(
    validated_df: DataFrame, topic: str, envelope_cols: Sequence[str] = ENVELOPE_COLUMNS
) -> DataFrame:
    """Return a topic's valid messages as `envelope_cols` followed by the table's typed columns."""
    valid_df = validated_df.where((col("topic") == topic) & col("reason").isNull())
    return valid_df.select(*envelope_cols, *_typed_columns(topic))


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw body and rejection reason."""
    return validated_df.where(col("reason").isNotNull()).select(*REJECT_SCHEMA.names)


def select_records_permissive(validated_df: DataFrame, topic: str) -> DataFrame:
    """Return all of a topic's records as table rows, with malformed text in `raw_record`.

    Fields that are missing or fail to cast are null. Empty bodies are skipped as blank lines.
    """
    records = validated_df.where((col("topic") == topic) & (col("body") != ""))
    raw_record = when(col("reason").isNotNull(), col("body"))
    return records.select(*_typed_columns(topic), raw_record.alias(RAW_RECORD))


def parse_topic_records(feed_df: DataFrame, topic: str) -> DataFrame:
    """Parse a topic's valid records into typed columns. Redeliveries are not deduplicated."""
    return select_valid_records(validate_topic(feed_df, topic), topic)


def _typed_columns(topic: str) -> list[Column]:
    return [
        to_declared_type(get("fields", index), field.dataType).alias(field.name)
        for index, field in enumerate(TABLES[topic].schema)
    ]


def _lookup_by_topic(values: dict, data_type: str) -> Column:
    """Look up a message's topic in `values`, or return null. Spark constant-folds the map."""
    topic_map = from_json(lit(json.dumps(values)), f"map<string, {data_type}>")
    return try_element_at(topic_map, "topic")


def _has_type_mismatch(column: Column) -> Column:
    text = get("fields", column["index"])
    cast_failures = [
        when(
            column["type"] == data_type.simpleString(),
            isnull(to_declared_type(text, data_type)),
        )
        for data_type in (BIGINT, INT, DOUBLE)
    ]
    return text.isNotNull() & coalesce(*cast_failures)


def _with_column_evaluated_once(df: DataFrame, column: Column) -> DataFrame:
    """Add an expensive column through a generator, so downstream filters don't re-evaluate it."""
    return df.select("*", inline(array(struct(column))))
