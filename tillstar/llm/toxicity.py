"""Train a toxicity classifier on labelled documents and score a corpus with it.

Spark draws a bounded sample from all labelled documents, and the network is fitted to it in NumPy.
Scoring evaluates every window of every text in a single pass, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.columns import column
from tillstar.llm import arrays
from tillstar.llm.arrays import TokenizedTexts
from tillstar.llm.batches import add_columns, sanitize_text
from tillstar.llm.toxicity_model import NetworkSettings, ToxicityModel, train
from tillstar.llm.word_features import tokenize_words
from tillstar.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.7

_CHUNK_BYTES = 1 << 19
_NUM_MINHASHES = 4


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on training ``documents`` and ``text_bytes``. Texts are never truncated."""

    documents: int = 3000
    text_bytes: int = 10 << 20


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: NetworkSettings = NetworkSettings(),
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1, using only their text as input.

    Sampling is by text hash, so it does not depend on partitioning. Duplicates and near-duplicates
    count once, and a text with both labels is treated as toxic. Null IDs and labels are ignored.
    If either class has no examples, the model scores 0.5 for every text that contains a word.
    """
    doc_labels = labels.select(column(id_column), column(label).cast("int")).toDF(
        "id", "label"
    )
    texts = docs.select(column(id_column), sanitize_text(text)).toDF("id", "text")
    texts = texts.withColumn("draw", F.xxhash64("text"))
    sample_keys = docs.sparkSession.createDataFrame(
        _draw_sample(texts, doc_labels, limits)
    )
    sample = (
        texts.join(F.broadcast(sample_keys), "draw")
        .select("draw", "label", "text")
        .distinct()
    )
    clean, toxic = _split_by_class(sample.toArrow().sort_by("draw"))
    # Only the tokens are needed from here on, but Arrow's pool would retain the raw text memory.
    pa.default_memory_pool().release_unused()
    return train(clean, toxic, settings)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", keep_text: bool = True
) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that the text is toxic.

    Texts are never truncated. Null texts and texts without words score 0. Rows are scored
    independently, so duplicates and empty DataFrames need no special handling. Other columns pass
    through, except for an existing ``score`` column.
    """
    drop_columns = [] if keep_text else [text]
    return add_columns(
        docs,
        sanitize_text(text),
        "score double",
        lambda x: [model.score(x)],
        drop_columns,
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input columns."""
    rows = docs.select(F.struct("*").alias("row"), column(text).alias("text"))
    scored = score_toxicity(rows, model, keep_text=False)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _draw_sample(
    texts: DataFrame, doc_labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Return each sampled text's hash (``draw``) and ``label``, without shuffling the text."""
    max_label = F.max("label").alias("label")
    sizes = texts.select("id", "draw", F.octet_length("text").alias("size")).distinct()
    labelled = sizes.join(
        doc_labels.filter("label IN (0, 1)").groupBy("id").agg(max_label), "id"
    )
    sampled = []
    with scratch_scope():
        candidates = materialize(labelled.groupBy("draw", "size").agg(max_label))
        for label in (0, 1):
            class_candidates = (
                candidates.filter(F.col("label") == label)
                .orderBy("draw")
                .limit(limits.documents)
            )
            remaining_bytes = limits.text_bytes
            for text_hash, size, _ in class_candidates.collect():
                if size <= remaining_bytes:
                    sampled.append({"draw": text_hash, "label": label})
                    remaining_bytes -= size
    return pa.Table.from_pylist(
        sampled, pa.schema({"draw": pa.int64(), "label": pa.int32()})
    )


def _split_by_class(sample: pa.Table) -> list[list[TokenizedTexts]]:
    return [
        _deduplicate_texts(sample["text"].filter(pc.equal(sample["label"], x)))
        for x in (0, 1)
    ]


def _deduplicate_texts(texts: pa.ChunkedArray) -> list[TokenizedTexts]:
    """Tokenize in chunks, dropping texts sharing a word-trigram MinHash band with an earlier text.

    Otherwise a text with many near-duplicates would inflate the feature weights of all its words.
    """
    seen_bands, keep_mask = set(), []
    for words, tokens, sizes in _tokenize_in_chunks(texts):
        hashes = arrays.hash_words(words)[tokens]
        for doc_hashes in np.split(hashes, np.cumsum(sizes)[:-1]):
            trigrams = arrays.combine_hashes(
                arrays.combine_hashes(doc_hashes[:-2], doc_hashes[1:-1]), doc_hashes[2:]
            )
            seeded_hashes = arrays.combine_hashes(
                trigrams, np.arange(2 * _NUM_MINHASHES, dtype=np.uint64)[:, None]
            )
            bands = (
                {*map(tuple, seeded_hashes.min(axis=1).reshape(-1, 2))}
                if len(trigrams)
                else set()
            )
            keep_mask.append(len(doc_hashes) > 0 and seen_bands.isdisjoint(bands))
            seen_bands |= bands
    return _tokenize_in_chunks(texts.filter(pa.array(keep_mask, pa.bool_())))


def _tokenize_in_chunks(texts: pa.ChunkedArray) -> list[TokenizedTexts]:
    slices = arrays.slice_by_size(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES)
    return [tokenize_words(texts[rows].combine_chunks()) for rows in slices]
