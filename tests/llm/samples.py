"""Synthetic texts and tables for the tests in this package."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import get_data_folder
from tillstar.frames import create_small_df

_SYLLABLES = "ka lo mi ter san vu pre don ché über ño ix".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\tthree",
    "ÉCOLE école İstanbul ǅ ß",
    "no\xa0break\u2003spaces\x85here \x1c \x00 null",
    "漢字かな交じり文 🙂👩\u200d👩\u200d👧 \U0010ffff \ufffd",
    "▁marked ▁ spaces <s> </s> <unk> <0x41> <|endoftext|>",
    "trailing\n\n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id key row lines blocks version length rank score ids draw label tie a.b".split()
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllable_counts = rng.choices((1, 2, 3, 4), k=num_words)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=count)) for count in syllable_counts
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return create_small_df(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def read_sample_rows(table_name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{get_data_folder(scale)}/{table_name}.parquet").to_pylist()


def write_sample_tables(output_dir, **tables: list[dict]) -> str:
    """Write Parquet tables using the sample tables' schemas and return the output directory."""
    for table_name, rows in tables.items():
        schema = pq.read_schema(f"{get_data_folder('sf0.001')}/{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{table_name}.parquet"
        )
    return str(output_dir)
