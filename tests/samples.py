"""Small source tables with data quality issues. All names, addresses and errors are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructField, StructType

from tests.support import to_arrow_table
from tillhouse.model.retail import CUSTOMER, DELIVERED_ENTITIES, SALES, SOURCE_ENTITIES
from tillhouse.model.specs import INTEGER, TEXT
from tillhouse.sources.folder import delta_extract_name, table_name

LINES_SCHEMA = (
    StructType().add("file_name", TEXT).add("line_no", INTEGER).add("line_text", TEXT)
)
HIERARCHY_LEVELS = ["country", "region", "store", "category", "subcategory"]
SCHEMAS = {
    **{table_name(entity): entity.schema for entity in SOURCE_ENTITIES},
    **{
        delta_extract_name(entity): entity.delivery_schema
        for entity in DELIVERED_ENTITIES
    },
    **{f"second_{entity.name}": entity.schema for entity in DELIVERED_ENTITIES},
    "landed_lines": StructType([*LINES_SCHEMA]).add("entity", TEXT),
    "second_hierarchy": StructType(
        [
            StructField("level", TEXT),
            *(StructField(f"{level}_id", INTEGER) for level in HIERARCHY_LEVELS),
        ]
    ).add("member_desc", TEXT),
}

WEEKS = [datetime(2024, 1, 8) + timedelta(weeks=week) for week in range(4)]
HUGE_ID = 2**62 + 1

# This local time does not exist in America/New_York because of daylight saving time.
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)

COUNTRIES = [
    (1, "North"),
    (1, "North"),
    (2, ""),
    (2, None),
    (3, "Idle"),
    (None, "Nameless"),
]
REGIONS = [
    (10, 1, "Coast"),
    (20, 2, "Hills"),
    (30, 9, "Lost"),
    (40, None, None),
    (50, 1, "Twin"),
    (50, 1, "twin"),
    (60, 1, "Idle"),
]
STORES = [
    (100, 10, "Harbour"),
    (200, 20, "a,b"),
    (300, 30, ""),
    (400, 50, None),
    (500, 10, "Pier"),
    (500, 10, "Pier"),
    (600, 10, "Idle"),
    (None, 10, "Nameless"),
]
CATEGORIES = [(1, "Tools"), (2, "y" * 1025), (2, "y" * 1025), (3, None)]
SUBCATEGORIES = [
    (5, 1, "Hand"),
    (6, 2, None),
    (7, 9, "Lost"),
    (8, 1, "Twin"),
    (8, 2, "Twin"),
]

# New, renamed, reparented, corrected, newly conflicting or orphaned members; the rest are deleted.
LATER_HIERARCHY = [
    ("country", 1, None, None, None, None, "Far North"),
    ("country", 9, None, None, None, None, ""),
    ("region", 9, 10, None, None, None, "Coast"),
    ("region", 9, 30, None, None, None, "Lost"),
    ("region", 2, 5, None, None, None, "New"),
    ("region", 7, 60, None, None, None, "Idle"),
    ("store", None, 5, 100, None, None, "Harbour"),
    ("store", None, 20, 200, None, None, "a"),
    ("store", None, 20, 200, None, None, "b"),
    ("store", 3, 30, 300, None, None, None),
    ("store", None, 10, None, None, None, "Nameless"),
    ("category", None, None, None, 2, None, "Other"),
    ("subcategory", None, None, None, 2, 5, "Hand"),
    ("subcategory", None, None, None, 1, 8, "Twin"),
    ("product", 2, 20, 500, 1, 6, "No such level"),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "NULL",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn\r\n",
    "#hash",
    "Ünï 🛒 ゾ",
    "x" * 256,
    "🛒" * 257,
]

MALFORMED_SALES_LINES = [
    "",
    "1,100,7",
    "1,100,7,,,,,,",
    ",".join(SALES.columns).upper(),
    "2,,7,,,,,",
    "3,100, ,,,,,",
    "4,100,7,x,,,,",
    "5,100,7,,2023-2-30 1:2:3,,,",
    "6,100,7,,2023-01-01,,,",
    "7,100,7,,2023-1-1 24:0:0,,,",
    "8,100,7,,,1.5,,",
    "9,100,7,,,,1e3,",
    "10,100,7,,,,,1.",
    "1234567890123456789,100,7,,,,,",
    "११,100,7,,,,,",
]

MALFORMED_CUSTOMER_LINES = [
    "",
    "1,a,b,c",
    '2,"open,b,c,d',
    '3,a"b,c,d,e',
    " 4,a,b,c,d",
    "5,a,b,c,d,e",
]


def make_sale(
    id,
    store=100,
    product=7,
    customer=None,
    time=None,
    quantity=1,
    amount="1",
    discount=None,
):
    decimals = [
        None if value is None else Decimal(value) for value in (amount, discount)
    ]
    return (id, store, product, customer, time, quantity, *decimals)


def write_source(
    folder: Path, tables: dict[str, list[tuple]], part_name: str = "all"
) -> str:
    """Write one Parquet file per given table. Create any other missing source tables as empty."""
    for name, schema in SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                to_arrow_table(tables.get(name, []), schema),
                table_dir / f"{part_name}.parquet",
            )
    return str(folder)


def make_file_lines(file_name: str, texts: list[str]) -> list[tuple]:
    return [(file_name, line_no, text) for line_no, text in enumerate(texts, start=1)]


def generate_dirty_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    products = [
        (id, rng.choice([5, 5, 6, 6, 7, 8, 99, None]), _random_text(rng))
        for id in range(8, 40)
    ]
    customers = [_random_customer(rng, id) for id in [-3, *range(1, 60), HUGE_ID]]
    # These rows differ in the source but become duplicates once an extract converts "" to null.
    near_duplicates = [
        (90, "Jo", "", "Reed", "4 Moor"),
        (90, "Jo", None, "Reed", "4 Moor"),
    ]
    sales = _generate_skewed_sales(
        rng, [-5, *range(1, 1500), HUGE_ID], datetime(2022, 6, 1)
    )
    return {
        "retail_country": COUNTRIES,
        "retail_region": REGIONS,
        "retail_store": STORES,
        "retail_category": CATEGORIES,
        "retail_subcategory": SUBCATEGORIES,
        "retail_product": [
            (7, 5, "Hammer"),
            *_add_dirty_rows(rng, products),
            (77, 5, "Unsold"),
        ],
        "retail_customer": _add_dirty_rows(rng, customers) + near_duplicates,
        "retail_sales": _add_dirty_rows(rng, sales),
        "product_delta": _deliveries(
            rng,
            lambda: [
                (id, rng.choice([5, 6, 7, None]), _random_text(rng))
                for id in _random_ids(rng, 46, 14)
            ],
        ),
        "customer_delta": _deliveries(
            rng,
            lambda: [_random_customer(rng, id) for id in _random_ids(rng, 70, 20)]
            + rng.sample(customers, 6),
        ),
        "sales_delta": _deliveries(
            rng,
            lambda: _generate_skewed_sales(
                rng, rng.sample(range(1300, 1700), 120), datetime(2023, 11, 1)
            ),
        ),
        "landed_lines": _generate_delivered_files(rng),
        "second_hierarchy": LATER_HIERARCHY,
        "second_product": _add_dirty_rows(
            rng, [*products[4:], (7, 6, None), (41, 8, "New"), (42, 99, "")]
        ),
        "second_customer": _add_dirty_rows(
            rng, customers[9:] + [_random_customer(rng, id) for id in (2, 65, 99)]
        ),
        "second_sales": _add_dirty_rows(
            rng,
            sales[200:1400]
            + _generate_skewed_sales(rng, range(1450, 1750), datetime(2023, 11, 1)),
        ),
    }


def _random_ids(rng, upper_bound: int, count: int) -> list[int]:
    return rng.sample(range(1, upper_bound), count)


def _random_text(rng):
    return rng.choice([*EDGE_CASE_TEXTS, *["saw", "Saw ", "nail", "rope"] * 3])


def _random_customer(rng, id) -> tuple:
    first_name = rng.choice(["Ada", " ADA", "Adda", "Bo", "Bó", None])
    middle_name = rng.choice([None, None, "", "K", "k ", "Lu"])
    address = rng.choice(
        ["1 Pier  Road", "1 pier\troad", "2 Hill", "3 Vale", _random_text(rng)]
    )
    return (
        id,
        first_name,
        middle_name,
        rng.choice(["Stone", "stone", "Ston", "Reed", ""]),
        address,
    )


def _generate_skewed_sales(rng, ids: list[int], start_time: datetime) -> list[tuple]:
    """Generate baskets of sales heavily skewed towards one store, one product and one customer."""
    rows, time = [], start_time
    span = datetime(2024, 2, 15) - start_time
    for id in ids:
        if not rows or rng.random() < 0.25:
            if not rows or rng.random() < 0.7:
                store = rng.choice([100, 100, 100, 200, 300, 400, 500, 999, None])
                customer = rng.choice([1, None, HUGE_ID, *_random_ids(rng, 72, 5)])
                time = (start_time + span * rng.random()).replace(
                    microsecond=rng.choice([0, 0, 120000])
                )
            time += timedelta(minutes=30, microseconds=rng.choice([0, 1]))
            edge_case_times = [None, DST_GAP_TIMESTAMP, WEEKS[1], datetime(2020, 1, 1)]
            timestamp = rng.choice([time] * 30 + edge_case_times)
        product = (
            rng.choice([7, 7, 8, 9, 10, *_random_ids(rng, 48, 4)])
            if rng.random() < 0.98
            else None
        )
        amount = rng.choice(
            [None, "0", "-4.10", "0.05", "999.99", *["10", "12.35", "20"] * 3]
        )
        quantity = rng.choice([None, 0, -1, 1, 1, 2, 2, 3, 7])
        discount = rng.choice([None, "0", "0.50", "1", "1.01", "-1"])
        rows.append(
            make_sale(
                id, store, product, customer, timestamp, quantity, amount, discount
            )
        )
    return rows


def _add_dirty_rows(rng, rows: list[tuple]) -> list[tuple]:
    """Return the rows plus exact duplicates, null IDs and key conflicts, in random order."""
    count = max(1, len(rows) // 25)
    duplicates = rng.choices(rows, k=count * 2)
    null_id_rows = [(None, *row[1:]) for row in rng.choices(rows, k=count)] * 2
    conflicting_rows = [
        (rng.choice(rows)[0], *row[1:]) for row in rng.choices(rows, k=count)
    ]
    dirty_rows = rows + duplicates + null_id_rows + conflicting_rows
    rng.shuffle(dirty_rows)
    return dirty_rows


def _deliveries(rng, make_rows) -> list[tuple]:
    return [(*row, week) for week in WEEKS for row in _add_dirty_rows(rng, make_rows())]


def _generate_delivered_files(rng) -> list[tuple]:
    def format_sales_line(row) -> str:
        *ids, time, quantity, amount, discount = row
        time_text = (
            time and f"{time.year}-{time.month}-{time.day} {time.hour}:{time.minute}:0"
        )
        amount_text = amount and f"{amount:.2f}{rng.choice(['', '5', '49'])}"
        fields = [*ids, time_text, quantity, amount_text, discount]
        return ",".join(
            rng.choice(["{}", " {} "]).format("" if f is None else f) for f in fields
        )

    def format_customer_line(row) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(row)
        return buffer.getvalue().replace("\n", " ")

    sales = _add_dirty_rows(
        rng, _generate_skewed_sales(rng, range(3000, 3120), datetime(2023, 1, 1))
    )
    sales_lines = [format_sales_line(row) for row in sales]
    customer_lines = [
        format_customer_line(_random_customer(rng, id))
        for id in [None, *range(200, 230)]
    ]
    files = {
        "clean.csv": (SALES, sales_lines[:60]),
        "CLEAN.csv": (SALES, sales_lines[:60]),
        "a b+c%20/=é.csv": (
            SALES,
            sales_lines[60:90] + MALFORMED_SALES_LINES + sales_lines[90:],
        ),
        "_header only": (SALES, []),
        "people.csv": (
            CUSTOMER,
            customer_lines[:9] + MALFORMED_CUSTOMER_LINES + customer_lines[9:],
        ),
    }
    return [
        (*line, entity.name)
        for name, (entity, texts) in files.items()
        for line in make_file_lines(name, [",".join(entity.columns).upper(), *texts])
    ]
