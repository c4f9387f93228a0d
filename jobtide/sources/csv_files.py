"""CSV I/O that preserves commas, quotes, backslashes, newlines and surrounding spaces in values.

Multiline CSV files are not splittable, so each is read by a single task. Large tables should be
supplied as a directory of files, which is also how this module writes them.
"""

import math
import re
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    coalesce,
    count_if,
    lit,
    octet_length,
    posexplode,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from jobtide.functions.parsing import date_to_timestamp, may_be_number, to_double
from jobtide.schemas import TEXT, with_types
from jobtide.sources import files

RAW_RECORD = "raw_record"
SOURCE_FILE = "source_file"
MAX_RECORDS_PER_FILE = 1_000_000

# Spark limits files only by record count, so derive that limit from the target size and row size.
BYTES_PER_FILE = 2**26
BYTES_PER_TEXT = 64
BYTES_PER_OTHER_VALUE = 16

# RFC 4180: a quote inside a quoted value is doubled, and a backslash is an ordinary character.
DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

QUICK_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# With an unused null sentinel, an empty field is read as null and `""` as an empty string.
READ_OPTIONS = DIALECT | {"multiLine": "true", "nullValue": "\0null\0"}

# Spark infers the line separator from a file's first line break. In a headerless file that break
# may be inside a value, so set the separator explicitly.
LINE_ENDING = "\n"

# Matches a plain-text header and captures its line ending. Does not match compressed files.
HEADER = re.compile(rb"[^\x00-\x1f]+(\r?\n)")
MAX_HEADER_BYTES = 2**16


def write_csv(
    rows: DataFrame,
    path: str,
    header: bool = False,
    mode: str = "error",
    gzip: bool = False,
    like: DataFrame | None = None,
    usually_short: bool = False,
) -> None:
    """Write `rows` as a directory of CSV files, each small enough for a single task to read.

    Args:
        like: A DataFrame that is cheap to scan and has string lengths similar to `rows`, such as
            its source table. Scanned once to measure row size. If omitted, strings are assumed
            to be short.
        usually_short: In `overwrite` mode, scan `like` only if a long string is observed during
            the write. The files are rewritten if the measured row size exceeds the estimate.
    """

    def write_files(df: DataFrame, row_bytes: float) -> None:
        records_per_file = min(
            MAX_RECORDS_PER_FILE, math.ceil(BYTES_PER_FILE / row_bytes)
        )
        writer = df.write.options(**DIALECT, maxRecordsPerFile=records_per_file)
        if gzip:
            writer = writer.options(**QUICK_GZIP)
        writer.csv(path, mode=mode, header=header, lineSep=LINE_ENDING)

    estimated_bytes = _estimate_row_bytes(rows.schema)
    if like is None:
        write_files(rows, estimated_bytes)
    elif usually_short and mode == "overwrite":
        observation = Observation()
        write_files(
            rows.observe(observation, count_if(_has_long_text(rows)).alias("long")),
            estimated_bytes,
        )
        if (
            observation.get["long"]
            and (measured_bytes := _measured_width(like)) > estimated_bytes
        ):
            write_files(rows, measured_bytes)
    else:
        write_files(rows, max(estimated_bytes, _measured_width(like)))


def _has_long_text(rows: DataFrame) -> Column:
    string_cols = [
        rows[index] for index, field in enumerate(rows.schema) if field.dataType == TEXT
    ]
    return reduce(
        or_, [octet_length(col) >= BYTES_PER_TEXT for col in string_cols], lit(False)
    )


def _estimate_row_bytes(schema: StructType) -> int:
    field_bytes = (
        BYTES_PER_TEXT if field.dataType == TEXT else BYTES_PER_OTHER_VALUE
        for field in schema
    )
    return sum(field_bytes, len(LINE_ENDING))


def _measured_width(rows: DataFrame) -> float:
    """Return the largest per-partition mean row size in bytes, as long strings may be clustered."""
    string_cols = (rows[index].cast(TEXT) for index in range(len(rows.columns)))
    row_bytes = reduce(
        add, [coalesce(octet_length(col), lit(0)) + 1 for col in string_cols]
    )
    partition_means = rows.groupBy(spark_partition_id()).agg(
        avg(row_bytes).alias("width")
    )
    return partition_means.agg(F.max("width")).first()[0] or 0


def detect_csv_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Return reader options for CSV files that share the same header and line ending.

    Without an explicit line separator, Spark would convert CRLF inside quoted values to LF.
    """
    header = HEADER.match(files.read_first_bytes(spark, path, MAX_HEADER_BYTES))
    line_sep_option = {"lineSep": header[1].decode()} if header else {}
    return READ_OPTIONS | line_sep_option | {"header": "true", "enforceSchema": "false"}


def read_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, treating every column as a string."""
    return spark.read.options(**detect_csv_options(spark, path)).csv(path)


def read_by_position(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headerless files from `write_csv`, mapping fields to `schema` by position.

    Adds a `source_file` column, and a `raw_record` column with the raw text of malformed records.
    """
    reader = spark.read.schema(with_types(schema, **{RAW_RECORD: TEXT}))
    reader.options(**READ_OPTIONS, columnNameOfCorruptRecord=RAW_RECORD)
    df = reader.csv(path, mode="PERMISSIVE", lineSep=LINE_ENDING)
    return df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def _to_integer(text: Column) -> Column:
    return when(text.rlike(r"\A[+-]?+\d++\z"), text.try_cast("bigint"))


def _to_boolean(text: Column) -> Column:
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


# Parsers for schema inference, narrowest type first. Each returns null for unparseable input.
READERS = (_to_integer, to_double, date_to_timestamp, _to_boolean)


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, inferring the narrowest type that fits each column's values.

    Inference scans every record in an extra pass. A column stays a string if it has any unparseable
    value or no values at all. Spark's built-in inference would treat `NaN` or `1d` as numeric.
    """
    raw_df = read_as_text(spark, path)
    value = F.col("value")
    cells = raw_df.select(posexplode(array("*")).alias("index", "value")).where(
        value != ""
    )
    is_parse_candidate = may_be_number(value) | (octet_length(value) <= len("false"))
    parser_matches = [
        when(bool_and(is_parse_candidate & parser(value).isNotNull()), parser_index)
        for parser_index, parser in enumerate(READERS)
    ]
    parser_indices = dict(
        cells.groupBy("index")
        .agg(coalesce(*parser_matches).alias("choice"))
        .dropna()
        .collect()
    )
    typed_cols = [
        (
            READERS[parser_indices[index]](raw_df[index])
            if index in parser_indices
            else raw_df[index]
        )
        for index in range(len(raw_df.columns))
    ]
    return raw_df.select(*typed_cols).toDF(*raw_df.columns)
