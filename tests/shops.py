"""Synthetic shop datasets: one full of edge cases, and one with empty tables.

All values are generated for the tests, including the deliberately malformed CSV records.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from custlens.schema import (
    CSV_RECORD_SCHEMA,
    FEED_LINE_SCHEMA,
    LANDED_LINE_SCHEMA,
    LINE_SCHEMA,
)
from custlens.sources.csv_records import HEADER
from tests.support import line

TIMESTAMP_TYPE = pa.timestamp("us")
CELL_TYPE = pa.struct([("num", pa.int64()), ("txt", pa.string())])
TEXT_COLUMNS = ("invoice", "stock_code", "description", "country")
SHEET_FIELDS = [
    *((name, CELL_TYPE) for name in TEXT_COLUMNS),
    ("quantity", pa.int64()),
    ("invoice_date", TIMESTAMP_TYPE),
    ("price", pa.float64()),
    ("customer_id", pa.float64()),
]
SCHEMAS = {
    "transactions_raw": to_arrow_schema(LANDED_LINE_SCHEMA),
    "transactions_feed": to_arrow_schema(FEED_LINE_SCHEMA),
    "transactions_csv": to_arrow_schema(CSV_RECORD_SCHEMA),
    "sheet_year_one": pa.schema(SHEET_FIELDS),
    "sheet_year_two": pa.schema([("till", pa.string()), *reversed(SHEET_FIELDS)]),
    "campaign_members": pa.schema(
        {
            "enrolment_id": pa.int64(),
            "campaign": pa.string(),
            "customer_id": pa.int64(),
            "arm": pa.string(),
            "enrolled_at": TIMESTAMP_TYPE,
            "contact_cost": pa.float64(),
            "incentive_cost": pa.float64(),
            "unsubscribed_at": TIMESTAMP_TYPE,
            "complained_at": TIMESTAMP_TYPE,
        }
    ),
    "retention_assumptions": pa.schema(
        {
            "scenario": pa.string(),
            "months_since_acquisition": pa.int64(),
            "assumed_pct": pa.float64(),
        }
    ),
    "product_costs": pa.schema(
        {
            "stock_code": pa.string(),
            "valid_from": TIMESTAMP_TYPE,
            "unit_cost": pa.float64(),
        }
    ),
}

HOT_CUSTOMER_ID = 7
CUSTOMER_IDS = [-5, 0, *range(100, 190), 2**40, 2**62, 2**62 + 1]
DIRTY_VALUES = {
    "invoice": [None, "", "C77", "c77", " C77"],
    "stock_code": [
        None,
        "",
        "POST",
        "POST ",
        "post",
        "m",
        "gift_5",
        "giftbox",
        "XFEE",
        "12345\n",
    ],
    "description": [None, "", 'A, "B"\\', "TWO\nLINES", " PADDED ", "和風", "😀", "Ｚ"],
    "quantity": [None, 0, -3, 80_995_000],
    "invoice_date": [None, datetime(2024, 3, 10, 2, 30), datetime(2024, 1, 31, 23, 59)],
    "price": [
        None,
        0.0,
        -1.5,
        math.nan,
        math.inf,
        -math.inf,
        0.00004,
        1.00005,
        0.125,
        0.005,
    ],
    "customer_id": [None],
    "country": [None, ""],
}
MALFORMED_RECORDS = [
    None,
    "",
    " ",
    "1,2,3",
    '1,2,"OPEN,1,2024-01-01 10:00:00,1.0,5,X',
    '1,2,IN"SIDE,1,2024-01-01 10:00:00,1.0,5,X',
    "1,2,3,1,2024-01-01 10:00:00,1.0,5,X\n",
    "1,2,3,1.0,2024-02-30 10:00:00,1.0,5,X",
    "1,2,3,1,2024-02-30 10:00:00,x,5,X",
    "1,2,3,1,2024-01-01 24:00:00,1.0,5,X",
    "1,2,3,1,2024-01-01 10:00:00,1e3,5,X",
    "1,2,3,1,2024-01-01 10:00:00,1.0,5.5,X",
    ",,,,,,,",
]


def write_shop_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_shop(seed: int = 1) -> dict[str, list[dict]]:
    """Generate shop tables with ties, dirty values and data skew.

    Few distinct prices are used so that totals tie. About a quarter of the lines contain a
    dirty value, and one customer ID is a hot key.
    """
    rng = random.Random(seed)
    raw_lines = _generate_lines(rng, 900, datetime(2022, 6, 1), days=800) + [
        line(customer_id=900, invoice_date=None),
        line(customer_id=901, invoice="C1"),
        line(customer_id=902, invoice_date="2019-02-01 08:00"),
        line(customer_id=902, invoice_date="2024-05-01 08:00"),
        line(customer_id=903, price=0.00001),
    ]
    posted_lines = _generate_lines(rng, 200, datetime(2024, 8, 1), days=70) + [
        *_generate_lines(rng, 30, datetime(2022, 1, 1), days=300),
        *rng.sample(raw_lines, 10),
        line(customer_id=900, invoice_date="2024-09-01 08:00"),
        line(customer_id=950, invoice_date="2024-09-02 08:00"),
    ]
    feed = [
        values
        | {
            "line_id": line_id,
            "posted_at": _random_timestamp(rng, datetime(2024, 8, 10), days=60),
        }
        for line_id, values in enumerate(posted_lines)
    ]
    csv_texts = [HEADER, *map(_to_csv_record, raw_lines), *MALFORMED_RECORDS, HEADER]
    overlap = [row | {"sheet": "second"} for row in raw_lines[:40] + raw_lines[:9]]
    return {
        "transactions_raw": raw_lines + overlap,
        "transactions_feed": feed + rng.choices(feed, k=40) + [feed[0]] * 100,
        "transactions_csv": [
            {
                "record_id": index,
                "file_name": f"export_{index // 400}.csv",
                "csv_text": text,
            }
            for index, text in enumerate(csv_texts)
        ],
        "sheet_year_one": [
            _to_sheet_row(row, missing=math.nan) for row in raw_lines[:500]
        ],
        "sheet_year_two": [
            _to_sheet_row(row, missing=None) | {"till": "web"}
            for row in raw_lines[480:]
        ],
        "campaign_members": [_generate_enrolment(rng, index) for index in range(160)],
        "retention_assumptions": [
            {
                "scenario": "no estimates",
                "months_since_acquisition": None,
                "assumed_pct": 5.0,
            },
            *(_generate_assumption(rng) for _ in range(60)),
        ],
        "product_costs": [_generate_cost(rng, raw_lines[:12]) for _ in range(60)],
    }


def _random_timestamp(rng: random.Random, start: datetime, days: int) -> datetime:
    return start + timedelta(minutes=rng.randrange(days * 24 * 60))


def _generate_lines(
    rng: random.Random, count: int, start: datetime, days: int
) -> list[dict]:
    lines = []
    for _ in range(count):
        values = line(
            invoice=str(rng.randrange(5000, 5060)),
            quantity=rng.choice([1, 2, 6]),
            invoice_date=_random_timestamp(rng, start, days),
            price=rng.choice([0.1, 0.2, 0.3, 2.675]),
            customer_id=(
                HOT_CUSTOMER_ID if rng.random() < 1 / 3 else rng.choice(CUSTOMER_IDS)
            ),
        )
        while rng.random() < 1 / 4:
            column = rng.choice(list(DIRTY_VALUES))
            values[column] = rng.choice(DIRTY_VALUES[column])
        lines += [values] * rng.choice([1] * 19 + [3])
    return lines


def _to_csv_record(values: dict) -> str:
    def format_field(name: str) -> str:
        text = "" if values[name] is None else str(values[name])
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\n') else text

    return ",".join(map(format_field, LINE_SCHEMA.names))


def _to_sheet_row(values: dict, missing: float | None) -> dict:
    def to_cell(text: str | None) -> dict | None:
        if text is None:
            return None
        return {"num": int(text)} if text.isdecimal() else {"txt": text}

    customer_id = values["customer_id"]
    cells = {name: to_cell(values[name]) for name in TEXT_COLUMNS}
    return (
        values
        | cells
        | {"customer_id": missing if customer_id is None else customer_id - 1e-9}
    )


def _generate_enrolment(rng: random.Random, enrolment_id: int) -> dict:
    launches = [("winter", datetime(2023, 12, 4)), ("june", datetime(2024, 6, 3))]
    campaign, start = rng.choice(launches)
    enrolled_at = start + timedelta(days=rng.randrange(2))
    event_times = [
        None,
        None,
        *(enrolled_at + timedelta(days) for days in (-1, 0, 89, 90)),
    ]
    return {
        "enrolment_id": enrolment_id,
        "campaign": "lonely" if enrolment_id == 0 else campaign,
        "customer_id": rng.choice([*CUSTOMER_IDS, HOT_CUSTOMER_ID, 900, 999]),
        "arm": rng.choice(["treatment"] * 5 + ["holdout"] * 3 + ["Holdout", None]),
        "enrolled_at": enrolled_at,
        "contact_cost": rng.choice([None, math.nan, 0.5, 1.25]),
        "incentive_cost": rng.choice([None, math.inf, 5.0]),
        "unsubscribed_at": rng.choice(event_times),
        "complained_at": rng.choice(event_times),
    }


def _generate_assumption(rng: random.Random) -> dict:
    return {
        "scenario": rng.choice(["plan", "Plan", "worst case"]),
        "months_since_acquisition": rng.choice([None, -1, *range(20), 300]),
        "assumed_pct": rng.choice(
            [None, math.nan, math.inf, -20.0, 0.0, 12.5, 40.0, 33.3, 250.0]
        ),
    }


def _generate_cost(rng: random.Random, lines: list[dict]) -> dict:
    return {
        "stock_code": rng.choice(["12345"] * 4 + ["post", "never sold"]),
        "valid_from": rng.choice(lines)["invoice_date"] or datetime(2023, 1, 1),
        "unit_cost": rng.choice(
            [None, math.nan, math.inf, -1.0, 0.0, 0.05, 0.12345, 3.0]
        ),
    }
