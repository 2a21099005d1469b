"""Score texts with a word-level probabilistic suffix tree.

Based on Ron, Singer and Tishby, "The Power of Amnesia" (1996): a context becomes a model state if
it is frequent and its next-token distribution diverges from that of its suffix. Each token is
predicted from the longest state that precedes it.

There are at most ``2 * max_depth / min_probability`` candidate contexts regardless of corpus size,
so every task holds the tree structure. Next-token counts grow with the corpus and are sharded.
Document blocks send counts to the shards for training, and lookup requests for scoring.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.errors import InputError
from tillstar.llm.arrays import slice_by_size, hash_words
from tillstar.llm.batches import explode_salts, assign_salt
from tillstar.llm.contexts import ROOT, Contexts, count_frequent_contexts
from tillstar.llm.token_blocks import (
    END,
    Corpus,
    Counts,
    merge_counts,
    concat_counts,
    expand,
    decode_block,
    open_counts,
    iter_packed_values,
    squeeze,
)
from tillstar.sources.scratch import materialize

SHARD_PAIRS = 1 << 20

# Each task handles roughly this many blocks' worth of lookup requests.
_BLOCKS_PER_TASK = 8
_RUN_TOKENS = 1 << 19
_LOOKUP_BYTES = 2 << 20


@dataclass(frozen=True)
class TreeSettings:
    """Pruning and smoothing parameters for the suffix tree.

    A context must precede at least ``min_count`` tokens and a ``min_probability`` fraction of all
    tokens. It is retained if its KL divergence from its parent is at least ``min_divergence`` nats,
    or if a descendant is retained. Each count is reduced by ``discount``; that mass plus
    ``strength`` is redistributed according to the parent's distribution. The root uses additive
    smoothing of 0.5 for every word and for a single unknown word.
    """

    max_depth: int = 4
    min_probability: float = 1e-5
    min_count: int = 8
    min_divergence: float = 0.01
    discount: float = 0.85
    strength: float = 50.0


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree. ``counts`` has one row per shard."""

    contexts: Contexts
    counts: DataFrame

    def score(self, corpus: Corpus) -> DataFrame:
        """Score any corpus, returning one row per document, including duplicates.

        ``score`` is the log10 probability of the full text with its end token; ``base_score`` uses
        only the root (unigram) distribution. ``n_known`` counts how many of the ``n_tokens`` appear
        among the ``train_tokens`` training tokens. An empty corpus gives an empty result.
        """
        contexts, id_col = self.contexts, corpus.id_column
        id_type = corpus.blocks.schema["ids"].dataType.elementType.simpleString()

        def score_block(block: pa.Table, pair_counts: pa.Table) -> pa.Table:
            docs = decode_block(block["packed"][0])
            shard_counts = pair_counts.sort_by("shard")["times"].to_pylist()
            metrics = contexts.score(
                docs, np.concatenate([expand(x) for x in shard_counts])
            )
            names = ["id", "n_tokens", "n_known", "base_score", "score"]
            return pa.table([block["ids"][0].values, docs.sizes, *metrics], names)

        pair_counts = self._answers(corpus.blocks)
        blocks = corpus.blocks.select(F.col("block").alias("number"), "ids", "packed")
        scored = (
            blocks.groupBy("number")
            .cogroup(pair_counts.groupBy("block"))
            .applyInArrow(
                score_block,
                f"id {id_type}, n_tokens long, n_known long, base_score double, score double",
            )
        )
        train_tokens = (
            F.lit(int(contexts.tokens[ROOT])).cast("long").alias("train_tokens")
        )
        return scored.select(
            F.col("id").alias(id_col),
            "n_tokens",
            "n_known",
            train_tokens,
            "base_score",
            "score",
        )

    def _answers(self, blocks: DataFrame) -> DataFrame:
        """Look up the trained counts for each block's (context, word) pairs.

        If the corpus is large relative to the model, blocks are salted and each shard is
        replicated once per salt.
        """
        num_salts = blocks.count() // (self.contexts.shards * _BLOCKS_PER_TASK) + 1
        requests = _shard_pair_counts(blocks, self.contexts, training_only=False)
        requests = requests.withColumn("lane", assign_salt("block", num_salts)).groupBy(
            "shard", "lane"
        )
        shards = self.counts.withColumn("lane", explode_salts(num_salts)).groupBy(
            "shard", "lane"
        )
        schema = "block long, shard long, lane int, times binary"
        return requests.cogroup(shards).applyInArrow(_lookup_counts, schema)


def fit_suffix_tree(
    corpus: Corpus,
    settings: TreeSettings = TreeSettings(),
    num_shards: int | None = None,
) -> SuffixTree:
    """Fit a suffix tree on all tokens in the training documents, including duplicate rows.

    The model is independent of partitioning, block layout and ``num_shards``. The default is one
    shard per :data:`SHARD_PAIRS` distinct word pairs, and at least one per shuffle partition.
    With no training documents, the vocabulary is just the unknown word and every score is 0.
    """
    if (
        settings.min_probability <= 0
        or settings.strength <= 0
        or not 0 <= settings.discount < 1
    ):
        raise InputError(f"{settings} does not describe a bounded, smoothed tree")
    num_partitions = int(
        corpus.blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_shards = num_shards or max(
        corpus.word_pairs() // SHARD_PAIRS + 1, num_partitions
    )
    blocks = corpus.blocks.where("training_tokens > 0")
    contexts = _find_candidate_contexts(blocks, settings, num_shards)
    partials = _shard_pair_counts(blocks, contexts, training_only=True).drop("block")
    counts = materialize(
        partials.groupBy("shard").applyInArrow(_merge_shard_counts, partials.schema)
    )

    tokens, followers = _sum_per_node(counts, contexts.sizes, (len(contexts.keys), 2)).T
    contexts = replace(contexts, tokens=tokens, followers=followers)
    gains = _sum_per_node(counts, contexts.gains, (len(tokens), 1))[:, 0]
    is_frequent = tokens >= max(
        settings.min_count, settings.min_probability * tokens[ROOT]
    )
    retained = is_frequent & (gains >= settings.min_divergence * tokens)
    retained[ROOT] = True
    for _ in range(settings.max_depth):
        retained[contexts.parent[retained]] = True
    return SuffixTree(replace(contexts, retained=retained), counts)


def _find_candidate_contexts(
    blocks: DataFrame, settings: TreeSettings, num_shards: int
) -> Contexts:
    """Return a superset of the frequent contexts.

    Tasks prune contexts whose local frequency is at most ``min_probability / 2``, so each global
    count is underestimated by at most that fraction of all tokens.
    """
    num_tokens = blocks.agg(F.sum("training_tokens")).first()[0] or 0
    max_depth = settings.max_depth
    prune_freq = settings.min_probability / 2
    threshold = (
        max(settings.min_count, settings.min_probability * num_tokens)
        - prune_freq * num_tokens
    )

    def count_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, is_end in _iter_token_batches(batches):
            yield from count_frequent_contexts(hashes, is_end, max_depth, prune_freq)

    coalesced = blocks.select("packed").coalesce(num_tokens // (2 * _RUN_TOKENS) + 1)
    partials = coalesced.mapInArrow(
        count_contexts, "key long, parent long, depth long, times long"
    )
    totals = partials.groupBy("key", "parent", "depth").agg(
        F.sum("times").alias("times")
    )
    sort_keys = [("depth", "ascending"), ("times", "descending"), ("key", "ascending")]
    candidates = totals.where(F.col("times") >= threshold).toArrow().sort_by(sort_keys)
    keys, parents, depth = (
        np.append(0, candidates[x].to_numpy()) for x in ("key", "parent", "depth")
    )
    return Contexts(
        keys=keys.view(np.uint64),
        parent=pd.Index(keys).get_indexer(parents),
        depth=depth,
        retained=np.ones(len(keys), bool),
        shards=num_shards,
        discount=settings.discount,
        strength=settings.strength,
    )


def _iter_token_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterable[np.ndarray]]:
    """Yield training token hashes and end-of-document flags, concatenating small blocks."""
    buffer = []
    for packed in iter_packed_values(batches):
        words, tokens, _ = decode_block(packed, training_only=True)
        buffer.append((hash_words(words)[tokens], tokens == END))
        if sum(len(hashes) for hashes, _ in buffer) >= _RUN_TOKENS:
            yield map(np.concatenate, zip(*buffer))
            buffer = []
    if buffer:
        yield map(np.concatenate, zip(*buffer))


def _shard_pair_counts(
    blocks: DataFrame, contexts: Contexts, training_only: bool
) -> DataFrame:
    """Return counts of the distinct (context, word) pairs, with one row per block and shard."""

    def split_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch["block"].to_pylist(), batch["packed"]):
                pairs = contexts.sharded_pairs(decode_block(packed, training_only))
                parts = {shard: counts.packed() for shard, counts in pairs}
                yield pa.record_batch(
                    {
                        "block": [block] * len(parts),
                        "shard": [*parts],
                        "packed": [*parts.values()],
                    }
                )

    schema = "block long, shard long, packed array<binary>"
    return blocks.select("block", "packed").mapInArrow(split_by_shard, schema)


def _merge_shard_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = merge_counts(map(open_counts, iter_packed_values(batches)))
    yield pa.record_batch({"shard": [key[0].as_py()], "packed": [total.packed()]})


def _sum_per_node(
    counts: DataFrame, stat_fn: Callable[[Counts], np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Sum ``stat_fn`` over all shards, returning one row per tree node."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (stat_fn(open_counts(x)) for x in iter_packed_values(batches)),
            np.zeros(shape),
        )
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "value": total.flat[indices]})

    partials = counts.mapInArrow(sum_partition, "cell long, value double")
    indices, values = partials.groupBy("cell").sum("value").toArrow().columns
    sums = np.zeros(shape)
    sums.flat[indices.to_numpy()] = values.to_numpy()
    return sums


def _lookup_counts(questions: pa.Table, shard: pa.Table) -> pa.Table:
    """Return this shard's trained counts for the pairs requested by each block."""
    trained = open_counts(shard["packed"][0]) if len(shard) else None
    results = []
    sizes = [packed.values.nbytes for packed in questions["packed"]]
    for rows in slice_by_size(sizes, _LOOKUP_BYTES):
        requests = [open_counts(packed) for packed in questions["packed"][rows]]
        combined = concat_counts(requests)
        counts = (
            trained.times_of(combined) if trained else np.zeros_like(combined.times)
        )
        ends = np.cumsum([len(request.word) for request in requests])
        results += map(squeeze, np.split(counts, ends[:-1]))
    return questions.drop_columns("packed").append_column(
        "times", pa.array(results, pa.binary())
    )
