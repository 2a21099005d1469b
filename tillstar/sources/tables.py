"""Read Parquet tables stored in a folder as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillstar import schemas

# Raw exports are intentionally omitted because they may contain extra columns.
TABLE_SCHEMAS = schemas.STAR_TABLES | {
    "export_csv_lines": schemas.ARCHIVED_LINES,
    "staged_order_lines": schemas.STAGED_LINES,
    "pending_facts": schemas.FACT_SALES,
    "state_points": schemas.STATE_POINTS,
    "saved_selections": schemas.SAVED_SELECTIONS,
}


def get_table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, falling back to the Parquet file schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(get_table_path(folder, name))
