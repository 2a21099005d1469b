"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import line_dedup, packing, queries, secret_scan, simhash, toxicity
from tillstar.llm.byte_bpe import ByteBpe
from tillstar.llm.vocabularies import get_vocabulary_path
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``labels``. Keep null and empty texts."""
    return toxicity.drop_toxic(docs, queries.fitted_toxicity_model(spark, sf_dir))


def cut_repeated_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document.

    No rows are dropped; a fully duplicated document is left with empty text.
    """
    deduped_df = line_dedup.remove_repeated_blocks(_pack_other_columns(docs))
    return _restore_columns(deduped_df, docs, "removed_blocks")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHash(shingle_words=4, radius=4)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded credentials without dropping rows or changing other texts."""
    return _restore_columns(
        secret_scan.redact_secrets(_pack_other_columns(docs)), docs, "secrets"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token IDs and position in a 2,048-token sequence."""
    chunks_df = packing.chunk_documents(
        docs, ByteBpe(get_vocabulary_path(queries.BYTE_VOCABULARY))
    )
    return packing.pack_pieces(chunks_df).select(
        *["doc_id", "piece", "start", "length"],
        F.crc32("ids").alias("ids_crc32"),
        *["sequence_id", "offset", "ids"],
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_blocks),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Nest passthrough columns in a struct so an operator's output cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _restore_columns(
    edited_df: DataFrame, docs: DataFrame, edits_col: str
) -> DataFrame:
    """Restore the columns of ``docs``, recomputing ``n_chars`` for rows whose text was edited."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(F.size(edits_col) > 0, length).otherwise(row["n_chars"])
        )
    return edited_df.select(row.alias("row")).select("row.*")
