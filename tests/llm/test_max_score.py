import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.samples import table, with_clashing_columns, write_sample_tables
from tests.support import assert_matches_sql, get_data_folder, get_physical_plan, rows
from tillstar.llm.max_score import find_rows_above_threshold, top_k_search
from tillstar.llm.queries import best_matches
from tillstar.llm.queries_sql import BEST_MATCHES


def make_vectors_df(spark, input_rows):
    return table(spark, input_rows, "vec_id long, weights array<long>")


def brute_force_top_k(queries, corpus, k):
    matches = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(matches)


@pytest.mark.parametrize("spread", [1, 100])
def test_search_is_exact_across_shards_and_blocks(spark, spread):
    weights = np.random.default_rng(spread).integers(-spread, spread + 1, (2500, 6))
    weights[::3] = weights[0]
    corpus = [
        *enumerate(weights.tolist()),
        (7, weights[7].tolist()),
        (-1, []),
        (-2, [spread]),
    ]
    queries = [*corpus[:2500:40], (-1, []), (9000, [1] * 9)]
    input_dfs = (
        with_clashing_columns(make_vectors_df(spark, vectors))
        for vectors in (queries, corpus)
    )
    result_df = top_k_search(*input_dfs, k=4, shard_rows=900, block_queries=30)
    assert rows(result_df) == brute_force_top_k(queries, corpus, 4)
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)


def test_pruning_skips_most_low_impact_postings_without_missing_matches():
    class ReadCountingArray(np.ndarray):
        read = 0

        def __getitem__(self, index):
            values = np.asarray(self)[index]
            ReadCountingArray.read += values.size
            return values

    rng = np.random.default_rng(0)
    postings = rng.integers(0, 100, (20, 3000))
    queries = np.array([[500] + [1] * 19, [-3] * 19 + [400]])
    scores = queries @ postings
    thresholds = np.sort(scores, axis=1)[:, -10]
    query_indices, row_indices, match_scores = find_rows_above_threshold(
        queries, postings.view(ReadCountingArray), thresholds
    )
    assert set(zip(query_indices, row_indices)) == set(
        zip(*np.nonzero(scores > thresholds[:, None]))
    )
    assert (np.asarray(match_scores) == scores[query_indices, row_indices]).all()
    assert ReadCountingArray.read < 0.25 * len(queries) * postings.size


def test_handles_edge_case_rows_and_small_inputs(spark):
    corpus_df = make_vectors_df(
        spark, [(1, [1]), (2, None), (3, [None]), (None, [9]), (4, [-2])]
    )
    assert rows(top_k_search(corpus_df, corpus_df)) == [(1, 1, 4, -2), (4, 1, 1, -2)]
    duplicate_ids_df = make_vectors_df(spark, [(8, [5]), (8, [2])])
    assert rows(top_k_search(duplicate_ids_df, corpus_df, k=1)) == [(8, 1, 1, 2)]
    empty_df = make_vectors_df(spark, [])
    assert (
        rows(top_k_search(empty_df, corpus_df))
        == rows(top_k_search(corpus_df, empty_df))
        == []
    )


def test_score_overflow_raises_error(spark):
    corpus_df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="too large"):
        top_k_search(corpus_df, corpus_df).collect()


def test_query_matches_reference_sql(spark, tmp_path):
    sf_dir = get_data_folder("sf0.001")
    assert_matches_sql(best_matches(spark, sf_dir), BEST_MATCHES, sf_dir)
    edge_case_vectors = [
        [0.5, -0.001],
        None,
        [math.nan, 1],
        [math.inf, 1],
        [None, 1],
        [0, 0],
        [0.5, 0.25],
    ] * 2
    input_rows = [
        {"vec_id": 25 * n, "embedding": vector}
        for n, vector in enumerate(edge_case_vectors)
    ]
    sf_dir = write_sample_tables(tmp_path, embeddings=input_rows)
    assert_matches_sql(best_matches(spark, sf_dir), BEST_MATCHES, sf_dir)
