"""Test data builders. All names, places and malformed values are synthetic."""

import csv
import io
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.functions.missing import MISSING_MARKERS
from tillstar.schemas import EXPORT_FIELDS, RAW_LINES, STAR_TABLES
from tillstar.sources.tables import TABLE_SCHEMAS
from tillstar.star import Star

SCHEMAS = TABLE_SCHEMAS | {"raw_order_lines": RAW_LINES}
HEADER = ",".join(name.replace("_", " ").title() for name in EXPORT_FIELDS).replace(
    "b C", "b-C"
)

# Strings that differ only by case, whitespace or Unicode normalization form, or that sort
# differently by code point than in UTF-16.
EDGE_CASE_TEXTS = [
    "Lamp",
    "lamp",
    "Lamp ",
    " Lamp",
    "Crème",
    "Cre\u0300me",
    "ｘ２",
    "\U0001f58a pen",
    'Desk 24", oak',
    '"quoted"',
    "back\\slash\\",
    "tab\tbed",
    "two\nlines",
    "carriage\r\nreturn\r",
    "#1",
    "na",
    " ",
    "All",
]
STATES = [
    "Corvath",
    "corvath",
    " Corvath",
    "Colvessa",
    "Tarvenna",
    "Élvandra",
    "X",
    "All",
]
INVALID_DAY_FIRST_DATES = [
    "31/02/2021",
    "2021-01-05",
    "1/13/2021",
    "5/1/21",
    "5/1/2021\n",
    "01/01/0000",
]
INVALID_ISO_DATES = [
    "2025-02-30",
    "2025-2-3",
    "2025-02-03 ",
    "03/02/2025",
    "2025",
    "0000-01-01",
    None,
]

_DEFAULT_ORDER_LINE = {
    "order_id": "O-1",
    "order_date": "05/01/2021",
    "ship_date": "9/1/2021",
    "ship_mode": "Ground",
    "customer_id": "C-1",
    "customer_name": "Buyer One",
    "segment": "Household",
    "country": "Varrendia",
    "city": "Peveness",
    "state": "Corvath",
    "postal_code": "01403",
    "region": "West",
    "product_id": "P-1",
    "category": "Stationery",
    "sub_category": "Pens",
    "product_name": "Pen",
    "sales": "10.50",
}


def make_raw_line(row_id: int, **changes) -> dict:
    return {"row_id": row_id, **_DEFAULT_ORDER_LINE, **changes}


def make_staged_line(line_id: int, batch_id: int = 1, **changes) -> dict:
    staged_fields = {
        "line_id": line_id,
        "batch_id": batch_id,
        "recorded_at": datetime(2025, 2, 3, 9, 30),
        "order_date": "2025-02-03",
        "ship_date": "2025-02-05",
        "postal_code": 1403,
        "sales": Decimal("10.5"),
    }
    return _DEFAULT_ORDER_LINE | staged_fields | changes


def fact(sales_id: int | None, **changes) -> dict:
    keys = {
        "sales_id": sales_id,
        "product_id": "P-1",
        "customer_id": "C-1",
        "time_id": 1,
    }
    return (
        keys
        | {"order_id": "O-1", "ship_mode": "Ground", "sales": Decimal(10)}
        | changes
    )


def make_time_row(time_id: int, order_date: date, ship_delay_days: int = 2) -> dict:
    date_parts = {
        "year": order_date.year,
        "month": order_date.month,
        "day": order_date.day,
    }
    dates = {
        "order_date": order_date,
        "ship_date": order_date + timedelta(ship_delay_days),
    }
    return {"time_id": time_id, **dates, **date_parts}


def csv_line(line: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(line[name] for name in EXPORT_FIELDS)
    return buffer.getvalue().removesuffix("\r\n")


def make_arrow_table(name: str, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts using the named table's schema. Missing columns are null."""
    return spark.createDataFrame(make_arrow_table(name, records), SCHEMAS[name])


def make_staged_df(spark: SparkSession, *lines: dict) -> DataFrame:
    return table(spark, "staged_order_lines", lines)


def star(spark: SparkSession, facts: Iterable[dict], **dimensions: list[dict]) -> Star:
    """Build a star schema whose dimensions match the default :func:`fact` unless overridden."""
    defaults = {
        "dim_product": [_DEFAULT_ORDER_LINE],
        "dim_customer": [_DEFAULT_ORDER_LINE],
        "dim_time": [make_time_row(1, date(2021, 1, 5))],
        "fact_sales": facts,
    }
    tables = defaults | dimensions
    return Star.of(**{name: table(spark, name, tables[name]) for name in STAR_TABLES})


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table in ``SCHEMAS`` to the folder as Parquet. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a small, shuffled dataset for each table, covering every edge case it allows."""
    generator = _EdgeCaseDataGenerator(seed)
    tables = {name: getattr(generator, name)() for name in SCHEMAS}
    for records in tables.values():
        generator.shuffle(records)
    return tables


class _EdgeCaseDataGenerator(random.Random):
    products = ["P-1 ", "p-1", "", *(f"P-{n}" for n in range(1, 40))]
    customers = ["C-1 ", "c-1", "", "O'Neil", *(f"C-{n}" for n in range(1, 70))]

    def with_nulls(self, record: dict, *non_nullable: str) -> dict:
        return {
            k: v if k in non_nullable or self.random() > 0.04 else None
            for k, v in record.items()
        }

    def hot(self, values: list):
        return values[5] if self.random() < 1 / 3 else self.choice(values)

    def amount(self) -> Decimal:
        return self.choice(
            [Decimal(10), Decimal(-10), 0, Decimal(self.randrange(10**7)) / 10**4]
        )

    def attributes(self) -> dict:
        return {
            "product_name": self.choice(
                [*EDGE_CASE_TEXTS, *(f"Pad {n}" for n in range(12))]
            ),
            "category": self.choice(["Stationery", "Furnishing", "All"]),
            "sub_category": self.choice(["Pens", "pens", "Spares"]),
            "customer_name": self.choice(EDGE_CASE_TEXTS),
            "segment": self.choice(["Household", "Business"]),
            "country": "Varrendia",
            "city": self.choice(EDGE_CASE_TEXTS),
            "state": self.choice(STATES),
            "region": self.choice(["West", "West", "East", "South", "west", "All"]),
            "postal_code": str(self.randrange(3)),
        }

    def dim_product(self) -> list[dict]:
        return [
            self.with_nulls(self.attributes()) | {"product_id": p}
            for p in self.products[:-6]
        ]

    def dim_customer(self) -> list[dict]:
        customer_ids = self.customers[:-8]
        return [
            self.with_nulls(self.attributes()) | {"customer_id": c}
            for c in customer_ids
        ]

    def dim_time(self) -> list[dict]:
        days = [date(2021, 1, 1) + timedelta(self.randrange(1500)) for _ in range(280)]
        days = [day for day in days if (day.year, day.month) != (2023, 2)]
        days += [
            date(2021, 1, 1),
            date(2023, 3, 1),
            date(2023, 12, 31),
            date(2024, 12, 31),
        ]
        pairs = [(day, self.randrange(-1, 9)) for day in days]
        records = [
            make_time_row(2 * n, *pair) for n, pair in enumerate(pairs + pairs[:20])
        ]
        records[7]["month"], records[8]["year"], records[9]["month"] = 13, 0, 6
        return [
            self.with_nulls(row, "time_id") if n > 9 else row
            for n, row in enumerate(records)
        ]

    def some_fact(self, sales_id: int | None) -> dict:
        record = {
            "order_id": self.hot(["", *(f"O-{n}" for n in range(500))]),
            "product_id": self.hot(self.products[:-4]),
            "customer_id": self.hot(self.customers[:-6]),
            "time_id": self.hot([1, *range(0, 600, 2)]),
            "ship_mode": self.choice(["Ground", "ground", "Overnight"]),
            "sales": self.amount(),
        }
        return self.with_nulls(record) | {"sales_id": sales_id}

    def fact_sales(self) -> list[dict]:
        facts = [self.some_fact(3 * n - 30) for n in range(1800)]
        return facts + [
            row | {"sales_id": 2**40 + n} for n, row in enumerate(facts[:60] * 2)
        ]

    def pending_facts(self) -> list[dict]:
        ids = [None, None, *range(5300, 5400), *range(5390, 5400)]
        pending = [self.some_fact(sales_id) for sales_id in ids]
        return pending + pending[::5]

    def staged_order_lines(self) -> list[dict]:
        lines = []
        for n in range(400):
            order_date = date(2025, 2, 1) + timedelta(
                self.choice([0, 1, 2, 3, 30, -32, -900])
            )
            product_id = self.hot(self.products)
            line = self.attributes() | {
                "order_id": f"N-{n // 3}",
                "product_name": (
                    self.choice(EDGE_CASE_TEXTS)
                    if n % 25 == 0
                    else f"Name of {product_id}"
                ),
                "postal_code": self.randrange(3),
                "sales": self.amount(),
            }
            line = self.with_nulls(line) | {
                "recorded_at": datetime(2025, 2, 2, 22)
                + timedelta(minutes=self.randrange(400)),
                "order_date": str(order_date),
                "ship_date": str(order_date + timedelta(self.randrange(-1, 9))),
                "product_id": product_id,
                "customer_id": self.hot(self.customers),
            }
            line_id = self.choice([n - 200, 2**41 + 64 * n])
            lines.append(
                make_staged_line(line_id, self.choice([-1, 2, 3, 5, 8]), **line)
            )
        corruptions = [{"product_id": None}, {"customer_id": None}, {"ship_date": None}]
        corruptions += [{"order_date": text} for text in INVALID_ISO_DATES]
        for line, change in zip(
            (line for line in lines if line["batch_id"] in (-1, 5)), corruptions
        ):
            line.update(change)
        return lines + lines[::7] + [lines[3]] * 200

    def some_raw_line(self, row_id: int) -> dict:
        day = self.randint(1, 28)
        month = self.randint(1, 3)
        line = self.attributes() | {
            "order_id": f"O-{row_id // 6}",
            "order_date": self.choice(
                [f"{day}/{month}/2024", f"{day:02}/{month:02}/2024"]
            ),
            "ship_date": self.choice(["29/02/2024", "1/3/2024", "01/01/1500"]),
            "product_id": self.hot(self.products),
            "customer_id": self.hot(self.customers),
            "postal_code": self.choice(["01403", "1637.00", "0", "9" * 18]),
            "sales": self.choice(
                ["9.9900000000003", "-0.5", "007", "12345678.25", "0.00004"]
            ),
        }
        corruptions = [
            {self.choice(EXPORT_FIELDS): self.choice([None, "", *MISSING_MARKERS])},
            {
                self.choice(["order_date", "ship_date"]): self.choice(
                    INVALID_DAY_FIRST_DATES
                )
            },
            {
                "postal_code": self.choice(
                    ["1637.5", "-1", "12.", "9" * 19, "none", " 12"]
                )
            },
            {
                "sales": self.choice(
                    ["$1,200.50", "12,50", "1e3", ".5", "9" * 14, "5\n", "٥"]
                )
            },
        ]
        for change in corruptions:
            line.update(change if self.random() < 0.12 else {})
        return make_raw_line(row_id, **line)

    def raw_order_lines(self) -> list[dict]:
        return [self.some_raw_line(2 * n - 5) for n in range(400)]

    def export_csv_lines(self) -> list[dict]:
        records = []
        line_counts = {
            "a.csv": 150,
            "B 50%+*.csv": 40,
            "_é/=~.csv": 40,
            "header only.csv": 0,
        }
        for name, line_count in line_counts.items():
            records.append(
                {"file_name": name, "line_no": 1, "line_text": "\ufeff" + HEADER}
            )
            for line_no in self.sample(range(2, 200), line_count):
                quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
                text = csv_line(self.some_raw_line(line_no), quoting).replace("\n", "")
                truncated = text[: self.randrange(len(text))]
                malformed = [
                    "",
                    "   ",
                    "\t",
                    ",,",
                    'O-9,5" nail',
                    f"{text},",
                    f"{text},x",
                    truncated,
                    truncated,
                ]
                text = self.choice(malformed) if self.random() < 0.3 else text
                records.append(
                    {"file_name": name, "line_no": line_no, "line_text": text}
                )
        return [
            *records,
            {
                "file_name": "a.csv",
                "line_no": 2**35,
                "line_text": csv_line(_DEFAULT_ORDER_LINE),
            },
        ]

    def state_points(self) -> list[dict]:
        names = {
            "CO": "Colvessa",
            "CV": "Corvath",
            "TV": "Tarvenna",
            "TR": "Tarvenna",
            "LA": "La",
        }
        return [
            {
                "code": code,
                "state_name": name,
                "latitude": 30.5 + n,
                "longitude": -20.25 - n,
            }
            for n, (code, name) in enumerate(names.items())
        ]

    def saved_selections(self) -> list[dict]:
        def sample_date_bound() -> date | None:
            return self.choice(
                [None, None, date(2023, 3, 1), date(2023, 12, 31), date(2025, 2, 1)]
            )

        return [
            {
                "selection_id": n,
                "region": self.choice(
                    ["All", "All", "All", "West", "west", "all", None]
                ),
                "state": self.choice(["All", "All", "Corvath"]),
                "city": self.choice(["All", "All", "All", "Lamp"]),
                "start_date": sample_date_bound(),
                "end_date": sample_date_bound(),
            }
            for n in range(90)
        ]
