"""Feed record validation and parsing in DuckDB SQL, shared by the `*_sql` modules."""

from jobtide.functions.parsing_sql import number
from jobtide.schemas import DOUBLE, TABLES, TEXT


def _typed_fields(topic: str) -> dict[str, str]:
    fields = {}
    for position, field in enumerate(TABLES[topic].schema, start=1):
        text = f"fields[{position}]"
        if field.dataType == TEXT:
            fields[field.name] = text
        elif field.dataType == DOUBLE:
            fields[field.name] = number(text)
        else:
            fields[field.name] = (
                f"TRY_CAST(regexp_extract({text}, '^([+-]?[0-9]+)([.]0)?$', 1) "
                f"AS {field.dataType.simpleString()})"
            )
    return fields


_FIELD_COUNT_CASES = " ".join(
    f"WHEN '{name}' THEN {len(table.schema)}" for name, table in TABLES.items()
)

_TYPE_MISMATCH_CASES = " ".join(
    f"WHEN topic = '{topic}' AND fields[{position}] IS NOT NULL AND {expr} IS NULL THEN '{name}'"
    for topic, table in TABLES.items()
    for position, (name, expr) in enumerate(_typed_fields(topic).items(), start=1)
    if table.schema[name].dataType != TEXT
)

CHECKED_RECORDS_SQL = rf"""
WITH split AS (
    SELECT *, CASE topic {_FIELD_COUNT_CASES} END AS width,
        list_transform(
            regexp_extract_all(',' || body, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
            lambda field: nullif(
                CASE WHEN starts_with(field, '"')
                    THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                        || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
                    ELSE field END, '')) AS fields
    FROM feed_records
), blamed AS (
    SELECT *, CASE WHEN len(fields) <> width THEN NULL {_TYPE_MISMATCH_CASES} END AS column_name
    FROM split
)
SELECT *, CASE WHEN width IS NULL THEN 'unknown_table'
               WHEN coalesce(body, '') = '' THEN 'empty'
               WHEN len(fields) <> width THEN 'field_count'
               WHEN column_name IS NOT NULL THEN 'bad_number' END AS reason
FROM blamed
"""


def records(topic: str) -> str:
    """Build the query for a topic's valid, typed records, including redeliveries."""
    select_list = ", ".join(
        f'{expr} AS "{name}"' for name, expr in _typed_fields(topic).items()
    )
    return f"""
        SELECT record_id, make_timestamp(epoch_us(received_at)) AS received_at, {select_list}
        FROM ({CHECKED_RECORDS_SQL}) WHERE topic = '{topic}' AND reason IS NULL
    """
