"""Queries that run the operators on full tables in a folder. Each takes ``(spark, folder)``.

Texts and token ids are reduced to digests to keep results small and easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import (
    embedding_dedup,
    line_dedup,
    max_score,
    packing,
    piece_codec,
    secret_scan,
    simhash,
    suffix_tree,
    token_blocks,
    toxicity,
)
from tillstar.llm.byte_bpe import ByteBpe
from tillstar.llm.toxicity_model import ToxicityModel
from tillstar.llm.vocabularies import get_vocabulary_path
from tillstar.sources.tables import read_table

PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree fitted with a 20% holdout."""
    corpus = token_blocks.tokenize(_read_texts(spark, folder), training=~_is_holdout(5))
    scores = suffix_tree.fit_suffix_tree(corpus).score(corpus)
    return scores.select(
        "doc_id", _is_holdout(5).alias("held_out"), *scores.columns[1:]
    )


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 other vectors by quantized inner product for every 50th vector."""
    weights = max_score.quantize("embedding").alias("weights")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", weights)
    return max_score.top_k_search(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def without_repeated_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Remove text blocks already seen in earlier documents, and report the removed blocks."""
    return line_dedup.remove_repeated_blocks(_read_texts(spark, folder))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    model = piece_codec.load_model(get_vocabulary_path(PIECE_VOCABULARY))
    encoded = piece_codec.encode(
        _read_texts(spark, folder), model, packed=True, keep_text=False
    )
    return piece_codec.decode(encoded, model).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_texts(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    chunks = packing.chunk_documents(
        _read_texts(spark, folder), ByteBpe(get_vocabulary_path(BYTE_VOCABULARY))
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secrets, plus the spans of all secrets.

    A span covers the full match, so an assignment's span starts at the variable name.
    """
    kinds = F.lit([*(rule.kind for rule in secret_scan.RULES), secret_scan.OPAQUE])

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        end = secret["match_end"]
        span = F.concat_ws(":", kind, start, end).alias("span")
        return F.struct(start, F.array_position(kinds, kind), end, span)

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext, lambda x: x["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext = F.filter("secrets", lambda secret: secret["encodings"] == "")
    return secret_scan.find_secrets(_read_texts(spark, folder), keep_text=False).select(
        "doc_id",
        *[count_kind(rule.kind) for rule in secret_scan.RULES],
        F.sha2(format_spans(plaintext), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links and group within its label, plus the index's audited recall."""
    groups = embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings")
    )
    audit = {
        "audited_recall": F.lit(groups.recall),
        "audited_nodes": F.lit(groups.audited_nodes),
    }
    return groups.table.withColumns(audit)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a third of the labels held out."""
    model = fitted_toxicity_model(spark, folder)
    return toxicity.score_toxicity(
        _read_texts(spark, folder), model, keep_text=False
    ).select(
        "doc_id",
        _is_holdout(3).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def fitted_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on the folder's labels, holding out a third for evaluation."""
    labels = read_table(spark, folder, "labels").filter(~_is_holdout(3))
    return toxicity.fit_toxicity(_read_texts(spark, folder), labels)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _is_holdout(num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)
