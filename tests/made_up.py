"""Test data builders. All names, postings and deliberately corrupted records are synthetic."""

import csv
import io
import os
import random
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide.schemas import SCHEMAS
from jobtide.sources.inline import create_inline_table

NOON = datetime(2024, 6, 1, 12, tzinfo=UTC)


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from rows and a DDL schema string."""
    return create_inline_table(spark, rows, StructType.fromDDL(schema))


def posting(job_id: int | None, **overrides: object) -> tuple:
    """Build a full posting row from defaults and the given column overrides."""
    values = {
        "job_id": job_id,
        "title": "Baker",
        "company_id": 1,
        "description": "Bakes",
    } | overrides
    assert set(values) <= set(SCHEMAS["postings"].names)
    return tuple(values.get(name) for name in SCHEMAS["postings"].names)


def to_csv_record(row: tuple) -> str:
    """Serialize a row as the CSV body of a feed record."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row)
    return buffer.getvalue().removesuffix("\r\n")


def make_feed_record(
    record_id: int, topic: str, body: tuple | str | None, minutes: float = 0
) -> tuple:
    """Build a feed record with a broker timestamp `minutes` after `NOON`."""
    text = to_csv_record(body) if isinstance(body, tuple) else body
    return record_id, topic, NOON + timedelta(minutes=minutes), text


def append_file(
    export_dir: str | Path, name: str, rows: list[tuple] | pa.Table
) -> None:
    """Append rows to a table as a new Parquet part file."""
    if not isinstance(rows, pa.Table):
        records = [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows]
        rows = pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name]))
    table_dir = Path(export_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    temp_file = table_dir / ".unfinished"
    pq.write_table(rows, temp_file)
    # A streaming source must see only complete files, and reads them in modification-time order.
    os.utime(temp_file, (time.time(), time.time() + part_number))
    temp_file.rename(table_dir / f"part-{part_number:03}.parquet")


def write_tables(export_dir: Path, **tables: list[tuple]) -> str:
    """Write an export containing every table. Tables not provided are empty."""
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        append_file(export_dir, name, tables.get(name, []))
    return str(export_dir)


NUMBERS = [
    None,
    None,
    "",
    "0",
    "-0.0",
    "17.5",
    " 42 ",
    "85000.0",
    "1.2E5",
    "+.5",
    "3e9",
    "1e999",
]
NUMBERS += ["n/a", "$85,000", "NaN", "Infinity", "1d", "0x10", "7\n", "\t7", "٣"]
TIMES = [
    None,
    "",
    "soon",
    "2024",
    "2024-02-30",
    "1969-12-31",
    "-5",
    "2024-06-01 24:00:00",
]
TIMES += [
    "2024-07-01",
    "2024-07-01 00:00:01",
    "2024-06-24T00:00:00Z",
    "2024-06-23 23:59:59",
] * 2
TIMES += [
    "1717200000000",
    " 1717199999999.9 ",
    "1.7172432E12",
    "2024-04-02",
    "2024-01-31",
] * 2
TEXTS = [
    "",
    " ",
    "plain",
    " outer ",
    'say "hi", twice',
    "a\r\nb\rc\nd",
    "back\\slash\\",
    '\\"',
]
TEXTS += [
    "#hash",
    "café",
    "café",
    "Ａ wide",
    "🌱 sprout",
    "C++/SQL,   ok!",
    '"',
    "null",
]
LOCATIONS = [
    None,
    "",
    "Unknown",
    "Velmorra, ZV",
    "Velmorra, ZV",
    "velmorra, zv",
    "Dunmarrow, QK",
]
PAY_PERIODS = [
    None,
    "HOURLY",
    "hourly",
    "YEARLY",
    "YEARLY",
    "YEARLY ",
    "Monthly",
    "BIWEEKLY",
    "ONCE",
]
SKILL_CODES = [
    None,
    "",
    "PYTHON",
    "PYTHON",
    "python",
    "SQL",
    "SQL",
    "SQL ",
    "DB",
    "GEN",
    "ÉTL",
    "COMM",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all twelve tables from the edge cases above. One job and one company are hot keys."""
    rng = random.Random(seed)
    pick = rng.choice

    def pick_job_id() -> int:
        return 5_000_000_000 + (0 if rng.random() < 0.2 else rng.randrange(40))

    def pick_company_id() -> int:
        return 1 if rng.random() < 0.4 else rng.randrange(10)

    def pick_amount() -> float | None:
        return pick(
            [None, 0.0, -0.0, 17.25, 17.75, 60_000.0, 100_000.0, 100_000.5, 3e9]
        )

    def pick_count() -> int | None:
        return pick([None, 0, 5, 120, 2**31 - 1])

    def generate_posting() -> tuple:
        return posting(
            pick([None] + [pick_job_id()] * 9),
            company_id=pick([None] + [pick_company_id()] * 9),
            company_name=pick(
                [None, "Quorvane Staffing", "quorvane staffing", "Other"]
            ),
            title=pick(
                [None, "", "Baker", "Baker", "baker ", "Nurse", "Nurse", "Cook"]
            ),
            description=pick([None, *TEXTS]),
            skills_desc=pick([None, *TEXTS]),
            location=pick(LOCATIONS),
            pay_period=pick(PAY_PERIODS),
            currency=pick([None, "USD", ""]),
            work_type=pick([None, "FULL_TIME", "FULL TIME", "CONTRACT", "contract"]),
            remote_allowed=pick([None, "true", "TRUE", "true ", "1.0", "false"]),
            **{
                name: pick(NUMBERS)
                for name in ("min_salary", "med_salary", "max_salary", "views")
            },
            **{
                name: pick(TIMES)
                for name in ("listed_time", "expiry", "original_listed_time")
            },
        )

    def generate_salary(salary_id: int) -> tuple:
        job_id = pick([None] + [pick_job_id()] * 9)
        return (
            salary_id,
            job_id,
            pick_amount(),
            pick_amount(),
            pick_amount(),
            pick(PAY_PERIODS),
            None,
            pick(TEXTS),
        )

    def shuffle_with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows, len(rows)) + rows[::5]

    near_duplicates = [
        posting(7, description=text, max_salary=salary, listed_time="2024-06-30")
        for text, salary in [
            ("a!", None),
            ("a?", None),
            ("b", None),
            ("b", "0"),
            ("b", "n/a"),
        ]
    ]
    tables = {
        "postings": [generate_posting() for _ in range(160)] + near_duplicates,
        "salaries": [generate_salary(index) for index in range(50)],
        "job_skills": [(pick_job_id(), pick(SKILL_CODES)) for _ in range(130)],
        "skills": [
            *[("PYTHON", "Python"), ("SQL", "SQL"), ("DB", "SQL"), ("DB", "Databases")],
            *[("GEN", None), (None, "Nameless"), ("FAX", "🌱 Fax"), ("COMM", "Ｃomm")],
        ],
        "job_industries": [
            (pick_job_id(), pick([None, 1, 2, 3, 4, 5, 99])) for _ in range(45)
        ],
        "industries": [
            (1, "Food"),
            (2, "Food"),
            (3, None),
            (4, "Care"),
            (5, "Unknown"),
        ],
        "benefits": [
            (pick_job_id(), pick([None, 0, 1]), pick([None, "Gym", "Unknown"]))
            for _ in range(40)
        ],
        "companies": [
            (
                index,
                pick([None, "Same"]),
                pick(TEXTS),
                pick(["1", " 2 ", "7.9", "big", None]),
            )
            + tuple(pick([None, *TEXTS]) for _ in range(6))
            for index in range(8)
        ],
        "company_industries": [
            (pick_company_id(), pick([None, "Food", "food "])) for _ in range(12)
        ],
        "company_specialities": [
            (
                pick_company_id(),
                pick(
                    [
                        None,
                        "Unknown",
                        "Artificial Intelligence",
                        "artificial intelligence",
                    ]
                ),
            )
            for _ in range(25)
        ],
        "employee_counts": [
            (pick_company_id(), pick_count(), pick_count(), pick([10, 20]))
            for _ in range(14)
        ],
    }

    # Deliberately malformed: blank, truncated, extra fields, a header row, out-of-range numbers.
    malformed_messages = [
        *[("postings", None), ("salaries", ""), ("Postings", "1,a"), ("alerts", "")],
        *[
            ("postings", '1,"cut, short'),
            ("job_skills", "1,SQL,"),
            ("job_skills", "job_id,code"),
        ],
        *[
            ("job_skills", " 1,SQL"),
            ("job_skills", "9223372036854775808,SQL"),
            ("skills", "a"),
        ],
        *[("employee_counts", "1,2147483648,x,1"), ("salaries", "1,2,1e999,,,,,")],
        *[("job_skills", '5000000001.0,"open, ""quote'), ("job_skills", '"",""')],
        *[("skills", 'line\nbreak,un"quoted'), ("salaries", "+1,-2.0, 1.5 ,,,,,")],
    ]
    messages = [
        ("postings", generate_posting()) for _ in range(120)
    ] + malformed_messages
    messages += [
        (
            "job_skills",
            (pick([None, pick_job_id(), pick_job_id() + 100]), pick(SKILL_CODES)),
        )
        for _ in range(90)
    ]
    messages += [("salaries", generate_salary(pick([None, 1, 99]))) for _ in range(10)]
    minute_offsets = [
        -720,
        0,
        0,
        30,
        60,
        60.001,
        720,
        720.001,
        60 * 24 * 23,
        60 * 24 * 30,
    ]
    tables["feed_records"] = [
        make_feed_record(index, topic, body, pick(minute_offsets))
        for index, (topic, body) in enumerate(shuffle_with_duplicates(messages))
    ]
    return {name: shuffle_with_duplicates(rows) for name, rows in tables.items()}
