import math

import numpy as np
import pytest

from tests.llm.samples import table, with_clashing_columns, write_sample_tables
from tests.support import assert_matches_sql, assert_same_rows, get_data_folder, rows
from tillstar.errors import VerificationError
from tillstar.llm import embedding_dedup
from tillstar.llm.embedding_dedup import GraphIndexConfig, find_near_duplicate_vectors
from tillstar.llm.queries import near_duplicate_embeddings
from tillstar.llm.queries_sql import NEAR_DUPLICATE_EMBEDDINGS
from tillstar.llm.vector_graph import Graph, build_pruned_edges, l2_normalize

SCHEMA = "vec_id long, embedding array<double>, label int"


def planted(
    num_clusters: int, cluster_size: int, noise: float, seed: int = 0
) -> np.ndarray:
    """Generate vectors with a within-cluster cosine similarity of about ``1 - noise ** 2``."""
    rng = np.random.default_rng(seed)
    centroids = np.repeat(rng.normal(size=(num_clusters, 32)), cluster_size, axis=0)
    return centroids + noise * rng.normal(size=centroids.shape)


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(len(vectors), dtype=bool)


def compute_component_labels(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while (
        (neighbor_min := np.where(adjacency, labels, len(adjacency)).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, neighbor_min)
    return labels


def run_embedding_dedup(spark, vectors: np.ndarray, index_config: GraphIndexConfig):
    input_df = table(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        SCHEMA,
    )
    return find_near_duplicate_vectors(input_df, index=index_config)


def test_pruning_drops_edges_occluded_by_a_closer_neighbor():
    angles = np.array([0, 0.1, 0.11, 0.12, -0.3])
    points = l2_normalize(np.column_stack([np.cos(angles), np.sin(angles)]))
    sources, targets = build_pruned_edges(points, degree=4, alpha=1.2)
    assert targets[sources == 0].tolist() == [1, 4]


def test_range_search_is_not_limited_by_beam_width():
    vectors = np.vstack([planted(1, 400, 0.1), planted(200, 2, 0.1, seed=1)])
    points = l2_normalize(vectors)
    actual_adjacency = np.zeros((len(points), len(points)), bool)
    for pairs in Graph(points, *build_pruned_edges(points, 16, 1.2)).pairs_within(
        0.02, beam=4
    ):
        actual_adjacency[pairs] = True
    assert actual_adjacency[brute_force_adjacency(vectors)].all()


def test_links_have_no_false_positives_and_high_recall_across_clusters_and_tiles(
    spark, as_on_a_cluster
):
    vectors = np.vstack(
        [planted(400, 3, 0.135), planted(1, 600, 0.09, 1), planted(1, 300, 0, 2)]
    )
    result = run_embedding_dedup(spark, vectors, GraphIndexConfig(shard_rows=200))
    _, n_links, component_ids, is_kept = map(np.array, zip(*rows(result.table)))
    adjacency = brute_force_adjacency(vectors)
    expected_n_links = adjacency.sum(axis=1)
    expected_component_ids = compute_component_labels(adjacency)
    assert (n_links <= expected_n_links).all() and n_links.sum() % 2 == 0
    assert n_links[:1200].sum() >= 0.95 * expected_n_links[:1200].sum() > 0
    assert (n_links[1200:] == expected_n_links[1200:]).all()
    assert (expected_component_ids[component_ids] == expected_component_ids).all()
    assert (
        component_ids == expected_component_ids
    ).mean() >= 0.98 and result.recall >= 0.95
    assert (is_kept == (component_ids == np.arange(len(vectors)))).all()


def test_large_near_duplicate_group_is_counted_without_tiling(spark, monkeypatch):
    searched_row_counts = []

    def counting_search(shards, *args, original_search=embedding_dedup._search):
        searched_row_counts.append(shards.count())
        return original_search(shards, *args)

    monkeypatch.setattr(embedding_dedup, "_search", counting_search)
    vectors = np.vstack([planted(1, 6000, 0.04), planted(300, 1, 0, seed=1)])
    result = run_embedding_dedup(spark, vectors, GraphIndexConfig(shard_rows=200))
    actual = rows(result.table, "n_links", "component_id")
    assert actual == [(0, n) for n in range(6000, 6300)] + [(5999, 0)] * 6000
    assert sum(searched_row_counts) < 2 * len(vectors)


def test_low_recall_index_fails_audit_or_is_rebuilt(spark):
    vectors = planted(600, 2, 0.125)
    low_recall_params = {
        "shard_rows": 100,
        "overlap": 1,
        "degree": 4,
        "beam": 1,
        "min_recall": 0.995,
    }
    with pytest.raises(VerificationError):
        run_embedding_dedup(
            spark, vectors, GraphIndexConfig(**low_recall_params, attempts=1)
        )
    assert (
        run_embedding_dedup(
            spark, vectors, GraphIndexConfig(**low_recall_params, attempts=3)
        ).recall
        >= 0.995
    )


def test_audit_detects_missing_links_in_sparse_graph(spark, monkeypatch):
    def zero_recall_search(
        shards, adjacency, _, beam, original_search=embedding_dedup._search
    ):
        return original_search(shards, adjacency, 1.0, beam)

    monkeypatch.setattr(embedding_dedup, "_search", zero_recall_search)
    vectors = np.vstack([planted(1000, 1, 0), planted(1, 2, 0.05, seed=1)])
    with pytest.raises(VerificationError):
        run_embedding_dedup(spark, vectors, GraphIndexConfig(audit_rows=16, attempts=1))


def test_audit_samples_until_enough_linked_nodes_or_input_is_exhausted(spark):
    vectors = np.vstack([planted(900, 1, 0), planted(50, 2, 0.05, seed=1)])
    assert (
        run_embedding_dedup(
            spark, vectors, GraphIndexConfig(audit_rows=64)
        ).audited_nodes
        == 100
    )
    early_stop_result = run_embedding_dedup(
        spark, vectors, GraphIndexConfig(audit_rows=64, audit_linked=20)
    )
    assert 20 <= early_stop_result.audited_nodes < 100


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    cases = [
        ((vec_id, vector, 1), (0, vec_id, True))
        for vec_id, vector in enumerate(2 * invalid_vectors, 100)
    ]
    cases += [
        ((1, [1.0, 0.0], 1), (3, 1, True)),
        ((1, [1.0, 0.0], 1), (3, 1, True)),
        ((2, [1e300, 1e299], 1), (3, 1, False)),
        ((None, [1e-300, 0.0], 1), (3, 1, False)),
        ((3, [1.0, 0.0], 2), (0, 3, True)),
        ((4, [1.0, 0.0], None), (0, 4, True)),
        ((5, [1.0, 0.0], None), (0, 5, True)),
        ((6, [1.0, 0.0, 0.0], 1), (0, 6, True)),
        ((7, [-1.0, 0.0], 1), (0, 7, True)),
    ]
    input_df = with_clashing_columns(table(spark, [row for row, _ in cases], SCHEMA))
    expected = [(row[0], *result) for row, result in cases]
    assert_same_rows(rows(find_near_duplicate_vectors(input_df).table), expected)
    assert rows(find_near_duplicate_vectors(table(spark, [], SCHEMA)).table) == []


@pytest.mark.parametrize("tables", ["sample", "planted"])
def test_query_matches_reference_sql(spark, tmp_path, tables):
    vectors = planted(60, 8, 0.14).tolist()
    input_rows = [
        {"vec_id": n, "embedding": vector, "label": n % 2}
        for n, vector in enumerate(vectors)
    ]
    sf_dir = get_data_folder("sf0.001")
    if tables == "planted":
        sf_dir = write_sample_tables(tmp_path, embeddings=input_rows)
    result_df = near_duplicate_embeddings(spark, sf_dir).drop(
        "audited_recall", "audited_nodes"
    )
    assert_matches_sql(result_df, NEAR_DUPLICATE_EMBEDDINGS, sf_dir)
