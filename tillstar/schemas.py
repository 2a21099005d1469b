"""Column names and types of the order feed and the star schema."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()

# Amounts are stored and summed as decimals so that sums, and the rankings based on them, do not
# depend on how the rows are partitioned.
MONEY = DecimalType(18, 4)
MONEY_TOTAL = DecimalType(28, 4)


def schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


EXPORT_FIELDS = (
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
)
DATE_PAIR_COLUMNS = ("order_date", "ship_date")
LOCATION_COLUMNS = ("region", "state", "city")
FEED_SORT_KEYS = ("batch_id", "line_id")

_EXPORT_STRING_TYPES = dict.fromkeys(EXPORT_FIELDS, TEXT)

EXPORT_RECORD = schema(**_EXPORT_STRING_TYPES)
RAW_LINES = schema(row_id=LONG, **_EXPORT_STRING_TYPES)
ARCHIVED_LINES = schema(file_name=TEXT, line_no=LONG, line_text=TEXT)
STAGED_LINES = schema(
    line_id=LONG,
    batch_id=LONG,
    recorded_at=TimestampNTZType(),
    **(_EXPORT_STRING_TYPES | {"postal_code": LONG, "sales": MONEY}),
)

DIM_PRODUCT = schema(
    product_id=TEXT, product_name=TEXT, category=TEXT, sub_category=TEXT
)
DIM_CUSTOMER = schema(
    customer_id=TEXT,
    customer_name=TEXT,
    segment=TEXT,
    country=TEXT,
    city=TEXT,
    state=TEXT,
    postal_code=TEXT,
    region=TEXT,
)
DIM_TIME = schema(
    time_id=LONG, order_date=DATE, ship_date=DATE, year=INT, month=INT, day=INT
)
FACT_SALES = schema(
    sales_id=LONG,
    order_id=TEXT,
    product_id=TEXT,
    customer_id=TEXT,
    time_id=LONG,
    ship_mode=TEXT,
    sales=MONEY,
)

# Dimensions come first so that inserting in this order satisfies the foreign key constraints.
STAR_TABLES = {
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "dim_time": DIM_TIME,
    "fact_sales": FACT_SALES,
}
PRIMARY_KEYS = {table: columns.names[0] for table, columns in STAR_TABLES.items()}
FOREIGN_KEYS = {
    "product_id": "dim_product",
    "customer_id": "dim_customer",
    "time_id": "dim_time",
}

STATE_POINTS = schema(code=TEXT, state_name=TEXT, latitude=DOUBLE, longitude=DOUBLE)
SAVED_SELECTIONS = schema(
    selection_id=LONG,
    region=TEXT,
    state=TEXT,
    city=TEXT,
    start_date=DATE,
    end_date=DATE,
)
