"""Exact top-k search by integer inner product, with MaxScore pruning.

Based on Turtle and Flood, "Query Evaluation: Strategies and Optimizations" (1995). Each dimension
is a term whose postings are its weights across the rows of a shard. Query blocks are cogrouped with
row shards, so neither input has to fit in memory on a single node.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.errors import InputError
from tillstar.functions.columns import ColumnOrName, column
from tillstar.llm.arrays import sizes_to_segment_ids, concat_ranges
from tillstar.llm.batches import (
    explode_salts,
    is_finite_vector,
    assign_salt,
    get_column_type,
)
from tillstar.operators.ordering import top_n_per_group
from tillstar.sources.scratch import materialize

_QUERY_BATCH_SIZE = 128
_INITIAL_SEGMENT_ROWS = 256
_NO_SCORE = -(1 << 62)


def quantize(vector: ColumnOrName, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    values = column(vector).cast("array<double>")
    return F.when(
        is_finite_vector(values), F.transform(values, lambda x: F.floor(x * scale))
    )


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    weights: str = "weights",
    shard_rows: int = 8192,
    block_queries: int = 16384,
) -> DataFrame:
    """Return the top ``k`` corpus rows per query as ``query_id``, ``rank``, id and ``score``.

    Both inputs need an id and an array of integer weights; other columns are ignored. Rows with the
    query's own id are excluded. Ties go to the lower id, and a query gets all rows if there are
    fewer than ``k``. Rows with a null id, array or weight are dropped, and short arrays are
    zero-padded. Duplicate corpus rows are ranked separately; queries are deduplicated by id,
    keeping the minimum array. Raises an error if a score could reach 2**61.
    """
    if k < 1:
        raise InputError("A search must ask for at least one row")
    query_df = _filter_valid_rows(queries, id_column, weights).groupBy("id")
    query_df = materialize(query_df.agg(F.min("weights").alias("weights")))
    corpus_df = _filter_valid_rows(corpus, id_column, weights).withColumn(
        "row", F.monotonically_increasing_id()
    )
    corpus_df = materialize(corpus_df)
    num_blocks = query_df.count() // block_queries + 1
    num_shards = corpus_df.count() // shard_rows + 1

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("id"), k)

    left = query_df.withColumn("block", assign_salt("id", num_blocks)).withColumn(
        "shard", explode_salts(num_shards)
    )
    right = corpus_df.withColumn("shard", assign_salt("row", num_shards)).withColumn(
        "block", explode_salts(num_blocks)
    )
    candidates = (
        left.groupBy("block", "shard")
        .cogroup(right.groupBy("block", "shard"))
        .applyInArrow(
            search,
            f"query_id {get_column_type(query_df, 'id')}, id {get_column_type(corpus_df, 'id')}, score long",
        )
    )
    top_k = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "id"], k)
    return top_k.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _filter_valid_rows(df: DataFrame, id_column: str, weights: str) -> DataFrame:
    rows = df.select(column(id_column), column(weights).cast("array<long>")).toDF(
        "id", "weights"
    )
    return rows.filter(
        F.col("id").isNotNull() & F.forall("weights", lambda x: x.isNotNull())
    )


def _to_weight_matrix(table: pa.Table) -> np.ndarray:
    sizes = pc.list_value_length(table["weights"]).to_numpy()
    matrix = np.zeros((len(table), sizes.max(initial=1)), np.int64)
    matrix[sizes_to_segment_ids(sizes), concat_ranges(0, sizes)] = pc.list_flatten(
        table["weights"]
    ).to_numpy()
    return matrix


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` rows of a shard for each query in the block.

    Rows are scanned in id order, in growing segments that each tighten the pruning thresholds.
    """
    queries = _to_weight_matrix(block)
    postings = _to_weight_matrix(shard).T
    num_terms = min(queries.shape[1], len(postings))
    queries = queries[:, :num_terms]
    postings = np.ascontiguousarray(postings[:num_terms])
    score_bounds = np.abs(queries.astype(float)) @ np.abs(postings.astype(float)).max(
        axis=1, initial=0
    )
    if (score_bounds >= 2.0**61).any():
        raise OverflowError("The weights are too large for exact 64-bit scores")

    ids = shard["id"].to_numpy()
    query_ids = block["id"].to_numpy()
    top_scores = np.full((len(block), k), _NO_SCORE)
    top_rows = np.full((len(block), k), -1)
    start = 0
    while start < len(shard):
        segment = postings[:, start : 2 * start + _INITIAL_SEGMENT_ROWS]
        for batch_start in range(0, len(block), _QUERY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
            query, row, score = find_rows_above_threshold(
                queries[batch], segment, top_scores[batch, -1]
            )
            not_self = ids[start + row] != query_ids[batch][query]
            _merge_top_k(
                top_scores[batch],
                top_rows[batch],
                query[not_self],
                start + row[not_self],
                score[not_self],
            )
        start += segment.shape[1]
    query, rank = np.nonzero(top_rows >= 0)
    columns = (
        block["id"].take(query),
        shard["id"].take(top_rows[query, rank]),
        top_scores[query, rank],
    )
    return pa.table(list(columns), ["query_id", "id", "score"])


def find_rows_above_threshold(
    queries: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and score of every match above its query's threshold.

    The terms with the lowest upper bounds, which together cannot exceed the threshold, are
    non-essential: they are scored in descending bound order, only for rows that can still qualify.
    """
    upper_bounds = np.maximum(
        queries * postings.min(axis=1), queries * postings.max(axis=1)
    ).clip(min=0)
    terms = np.argsort(upper_bounds, axis=1)
    weights = np.take_along_axis(queries, terms, axis=1)
    # Maximum combined contribution of the 0, 1, 2, ... terms with the lowest bounds.
    cumulative_bounds = np.pad(
        np.cumsum(np.sort(upper_bounds, axis=1), axis=1), ((0, 0), (1, 0))
    )
    num_nonessential = (cumulative_bounds[:, 1:] <= thresholds[:, None]).sum(axis=1)
    cutoffs = thresholds[:, None] - cumulative_bounds

    partial_scores = np.stack(
        [w[n:] @ postings[t[n:]] for w, t, n in zip(weights, terms, num_nonessential)]
    )
    query, row = np.nonzero(
        partial_scores > np.take_along_axis(cutoffs, num_nonessential[:, None], axis=1)
    )
    score, remaining = partial_scores[query, row], num_nonessential[query]
    results = []
    while True:
        done = remaining == 0
        results.append((query[done], row[done], score[done]))
        if done.all():
            return tuple(map(np.concatenate, zip(*results)))
        remaining -= 1
        score = (
            score + weights[query, remaining] * postings[terms[query, remaining], row]
        )
        competitive = np.flatnonzero(~done & (score > cutoffs[query, remaining]))
        query, row, score, remaining = (
            x[competitive] for x in (query, row, score, remaining)
        )


def _merge_top_k(
    top_scores: np.ndarray,
    top_rows: np.ndarray,
    query: np.ndarray,
    row: np.ndarray,
    score: np.ndarray,
) -> None:
    """Merge new candidates into each query's sorted top-k results in place."""
    num_queries, k = top_scores.shape
    query = np.append(np.repeat(np.arange(num_queries), k), query)
    row = np.append(top_rows, row)
    score = np.append(top_scores, score)
    order = np.lexsort((row, -score, query))
    top_indices = order[
        np.searchsorted(query[order], np.arange(num_queries))[:, None] + np.arange(k)
    ]
    top_scores[:], top_rows[:] = score[top_indices], row[top_indices]
