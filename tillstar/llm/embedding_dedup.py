"""Find near-duplicate vectors using a robust-pruned proximity graph.

1. Deduplicate identical vectors into nodes, and split the nodes into overlapping clusters.
2. Build one graph per shard. Each cluster is a shard; clusters that cannot be split are tiled.
3. Merge each node's adjacency lists across its shards.
4. Run a range search from the medoid for each node in each of its shards. The search expands while
   it keeps finding vectors in range, and every candidate is verified in double precision.
5. Audit recall against brute force, and rebuild the index with larger parameters if it is too low.

Each pair is owned by one shard, which counts it and emits only a spanning forest; pairs are never
written or shuffled. When a near-duplicate group exceeds the shard size, the links within its core
follow from the triangle inequality and are counted without a search.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.errors import InputError, VerificationError
from tillstar.frames import join_skewed_to_aggregate
from tillstar.functions.columns import column
from tillstar.llm.arrays import make_list_array, sorted_distinct
from tillstar.llm.batches import is_finite_vector
from tillstar.llm.linking import union_components, assign_tiles
from tillstar.llm.vector_graph import (
    Graph,
    cosine_similarity,
    to_scaled_matrix,
    products,
    build_pruned_edges,
    l2_normalize,
)
from tillstar.llm.vector_shards import find_clique_cores, build_overlapping_clusters
from tillstar.operators.components import find_connected_components
from tillstar.sources.scratch import materialize

_SHARD = ["cluster", "tile"]
_GRAPHS = (
    "cluster long, tile long, node long, distances array<float>, targets array<long>"
)
_AUDITED_AT_ONCE = 1024
_AUDIT_BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class GraphIndexConfig:
    """Parameters for building, searching and auditing the index.

    A shard holds at most about ``shard_rows`` nodes, and each split assigns a node to up to
    ``overlap`` clusters. A node keeps ``degree`` edges per shard, pruned with ``alpha``; ``beam`` is
    the search beam width. The audit counts links by brute force for ``audit_rows`` nodes, then for
    further blocks until it has seen ``audit_linked`` linked nodes or none remain. If recall is below
    ``min_recall``, overlap, degree and beam are doubled, for at most ``attempts`` builds in total.
    """

    shard_rows: int = 2048
    overlap: int = 2
    degree: int = 16
    alpha: float = 1.2
    beam: int = 8
    audit_rows: int = 1024
    min_recall: float = 0.9
    attempts: int = 3
    audit_linked: int = 256


@dataclass(frozen=True)
class VectorGroups:
    """The result ``table`` and the ``recall`` measured on the audited nodes.

    ``audited_nodes`` counts only nodes with true links. It is 0 only if no two nodes are linked.
    """

    table: DataFrame
    recall: float
    audited_nodes: int


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    index: GraphIndexConfig = GraphIndexConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label: str | None = "label",
) -> VectorGroups:
    """Link only rows with the same label and dimension and a cosine of at least ``min_cosine``.

    Each row is returned with its id, ``n_links`` (direct links), ``component_id`` (the lowest id in
    its connected component) and ``kept`` (whether it has that id). Rows are never linked if the
    label is null, or the vector is null, empty, zero or has a null or non-finite element. Duplicate
    rows link to each other. A null id becomes the ``component_id`` only if the component has no
    other id. Extra columns are ignored, and empty input produces an empty result.
    """
    if not -1 <= min_cosine <= 1:
        raise InputError("A cosine lies between -1 and 1")
    if min(index.audit_rows, index.audit_linked) < 1:
        raise InputError("An audit needs at least one node")
    values = column(vector_column)
    group = column(label) if label else F.lit(0)
    is_valid = (
        group.isNotNull()
        & is_finite_vector(values)
        & F.exists(values, lambda x: x != 0)
    )
    rows = embeddings.select(
        column(id_column).alias("id"),
        F.when(is_valid, F.xxhash64(group, F.size(values))).alias("space"),
        F.when(is_valid, values).alias("vector"),
    )
    # Use a 128-bit hash as the join key, so that joins need not carry the vectors.
    key = F.struct(F.xxhash64("space", "vector"), F.xxhash64("vector", "space"))
    rows = rows.withColumn("key", F.when(F.col("space").isNotNull(), key))
    nodes = (
        rows.filter("space IS NOT NULL")
        .groupBy("key", "space")
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("id").alias("id"),
        )
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    for _ in range(index.attempts):
        partial_counts = materialize(_find_links(nodes, min_cosine, index))
        link_counts = (
            partial_counts.groupBy("node")
            .sum("nodes", "rows")
            .toDF("node", "nodes", "rows")
        )
        node_stats = materialize(nodes.drop("vector").join(link_counts, "node"))
        recall, audited = _estimate_recall(nodes, node_stats, min_cosine, index)
        if recall >= index.min_recall:
            return VectorGroups(
                _join_groups_to_rows(rows, node_stats, partial_counts, id_column),
                recall,
                audited,
            )
        index = replace(
            index, **{x: 2 * getattr(index, x) for x in ("overlap", "degree", "beam")}
        )
    raise VerificationError(
        f"The index found {recall:.1%} of the links of {audited} audited nodes"
    )


def _find_links(
    nodes: DataFrame, min_cosine: float, index: GraphIndexConfig
) -> DataFrame:
    """Return partial counts of each node's linked ``nodes`` and ``rows``, with a local ``root``."""
    radius = math.sqrt(2 - 2 * min_cosine)
    members = build_overlapping_clusters(nodes, index.shard_rows, index.overlap, radius)
    cores = find_clique_cores(members, index.shard_rows, min_cosine)
    weights = nodes.select("node", "copies")
    shards = _assign_shards(members.join(cores, "node", "left"), index.shard_rows)
    adjacency = _build_adjacency(shards, index).join(weights, "node")

    core_nodes = cores.join(weights, "node")
    totals = core_nodes.groupBy("core").agg(
        F.count("*"), F.sum("copies"), F.min("node")
    )
    core_links = join_skewed_to_aggregate(
        core_nodes, totals.toDF("core", "nodes", "rows", "root"), ["core"]
    )
    core_links = core_links.selectExpr(
        "node", "nodes - 1 AS nodes", "rows - copies AS rows", "root"
    )
    return _search(shards, adjacency, min_cosine, index.beam).unionByName(core_links)


def _assign_shards(members: DataFrame, shard_rows: int) -> DataFrame:
    """Tile oversized clusters. Nodes in a cluster's main core need not be compared to each other."""
    main_cores = (
        members.dropna(subset="core").groupBy("cluster").agg(F.mode("core", True))
    )
    members = members.join(
        materialize(main_cores.toDF("cluster", "main_core")), "cluster", "left"
    )
    members = members.withColumn("draw", F.xxhash64("vector"))
    in_main_core = F.col("core") == F.col("main_core")
    return assign_tiles(
        members, ["cluster"], F.col("draw"), shard_rows // 2, in_main_core
    )


def _build_adjacency(shards: DataFrame, index: GraphIndexConfig) -> DataFrame:
    """Return one row per node and shard, with the node's ``neighbours`` and all its ``clusters``.

    The neighbours are the union of those in the shard's own graph and the nearest ones across all
    of the node's graphs.
    """
    degree, alpha = index.degree, index.alpha

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        points = l2_normalize(to_scaled_matrix(shard["vector"]))
        sources, targets = build_pruned_edges(points, degree, alpha)
        edge_columns = (
            1 - products(points, sources, targets),
            shard["node"].to_numpy()[targets],
        )
        edge_lists = [
            make_list_array(x, np.bincount(sources, minlength=len(shard)))
            for x in edge_columns
        ]
        keys = shard.select([*_SHARD, "node"])
        return keys.append_column("distances", edge_lists[0]).append_column(
            "targets", edge_lists[1]
        )

    points = shards.select(*_SHARD, "node", "draw", "vector")
    graphs = materialize(
        points.groupBy(*_SHARD).applyInArrow(build_shard_graph, _GRAPHS)
    )
    node_window = Window.partitionBy("node")
    edges = F.flatten(
        F.collect_list(F.arrays_zip("distances", "targets")).over(node_window)
    )
    nearest_targets = F.slice(
        F.array_distinct(F.sort_array(edges)["targets"]), 1, index.overlap * degree
    )
    return graphs.select(
        *[*_SHARD, "node"],
        F.array_union("targets", nearest_targets).alias("neighbours"),
        F.collect_set("cluster").over(node_window).alias("clusters"),
    )


def _search(
    shards: DataFrame, adjacency: DataFrame, min_cosine: float, beam: int
) -> DataFrame:
    def search_shard(shard: pa.Table, shard_adjacency: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        shard_adjacency = shard_adjacency.sort_by("node")
        for name in ("neighbours", "clusters", "copies"):
            shard = shard.append_column(name, shard_adjacency[name])
        size = len(shard)
        node = shard["node"].to_numpy()
        copies = shard["copies"].to_numpy()
        left, right = _find_verified_links(shard, min_cosine, beam)
        roots = np.arange(size)
        union_components(roots, left, right)
        node_counts, row_counts = (
            (
                np.bincount(left, x[right], size) + np.bincount(right, x[left], size)
            ).astype(np.int64)
            for x in (np.ones(size), copies)
        )
        return pa.table(
            {
                "node": node,
                "nodes": node_counts,
                "rows": row_counts,
                "root": node[roots],
            }
        )

    points = shards.select(*_SHARD, "node", "side", "inner", "core", "vector")
    return (
        points.groupBy(*_SHARD)
        .cogroup(adjacency.groupBy(*_SHARD))
        .applyInArrow(search_shard, "node long, nodes long, rows long, root long")
    )


def _find_verified_links(
    shard: pa.Table, min_cosine: float, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs found from either endpoint that this shard owns and that meet ``min_cosine``."""
    vectors = to_scaled_matrix(shard["vector"])
    neighbours = shard["neighbours"].combine_chunks()
    targets = pc.index_in(neighbours.flatten(), shard["node"]).fill_null(-1).to_numpy()
    sources = neighbours.value_parent_indices().to_numpy()
    graph = Graph(
        l2_normalize(vectors),
        sources[targets >= 0],
        targets[targets >= 0].astype(np.int64),
    )
    candidates = np.zeros((len(shard), len(shard)), bool)
    for pairs in graph.pairs_within(1 - min_cosine, beam):
        candidates[pairs] = True
    left, right = np.nonzero(
        np.triu(candidates | candidates.T, 1) & _shard_pair_mask(shard)
    )
    norms = np.linalg.norm(vectors, axis=1)
    is_linked = (
        products(vectors, left, right) / (norms[left] * norms[right]) >= min_cosine
    )
    return left[is_linked], right[is_linked]


def _shard_pair_mask(shard: pa.Table) -> np.ndarray:
    """Return a mask of the pairs owned by this shard.

    A pair is owned by one tile of its lowest shared cluster. Pairs within a core have no owner.
    """
    side = shard["side"].to_numpy()
    clusters = shard["clusters"].combine_chunks()
    is_owned = (side[:, None] != side) | shard["inner"].to_numpy()
    cluster = clusters.flatten().to_numpy()
    member = clusters.value_parent_indices().to_numpy()
    for lower_cluster in sorted_distinct(
        cluster[cluster < shard["cluster"][0].as_py()]
    ):
        shared = member[cluster == lower_cluster]
        is_owned[np.ix_(shared, shared)] = False
    core = (
        shard["core"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    return is_owned & ((core[:, None] != core) | (core < 0))


def _estimate_recall(
    nodes: DataFrame, node_stats: DataFrame, min_cosine: float, index: GraphIndexConfig
) -> tuple[float, int]:
    """Return the estimated recall and the number of linked nodes it is based on.

    Nodes are sampled in hash order, in growing blocks, and compared with all nodes. There are no
    false positives, so comparing counts is enough. The result is the lower of micro- and
    macro-averaged recall, so that one large group cannot mask misses in many small ones.
    """
    counts = []
    remaining = nodes
    block_size = index.audit_rows
    while len(counts) < index.audit_linked:
        block = (
            remaining.orderBy("key")
            .limit(block_size)
            .select("key", "space", "node", "vector")
            .toArrow()
        )
        counts += _count_sample_links(
            block.drop_columns("key"), nodes, node_stats, min_cosine
        )
        if len(block) < block_size:
            break
        last_key = F.struct(
            *(F.lit(x).cast("long") for x in block["key"][-1].as_py().values())
        )
        remaining = nodes.filter(F.col("key") > last_key)
        if 2 * block.nbytes <= _AUDIT_BLOCK_BYTES:
            block_size *= 2
    if not counts:
        return 1.0, 0
    found, expected = np.array(counts).T
    return float(min(found.sum() / expected.sum(), np.mean(found / expected), 1)), len(
        counts
    )


def _count_sample_links(
    sample: pa.Table, nodes: DataFrame, node_stats: DataFrame, min_cosine: float
) -> list[tuple[int, int]]:
    """Return (found, true) link counts for each sampled node with at least one true link."""

    def split_into_tiles(rows: pa.Table | pa.RecordBatch, space: int) -> list:
        space_rows = rows.filter(pc.equal(rows["space"], space))
        return [
            space_rows.slice(i, _AUDITED_AT_ONCE)
            for i in range(0, len(space_rows), _AUDITED_AT_ONCE)
        ]

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spaces = set(sample["space"].to_pylist())
        for batch in batches:
            for space in spaces.intersection(batch["space"].unique().to_pylist()):
                for queries, rows in product(
                    split_into_tiles(sample, space), split_into_tiles(batch, space)
                ):
                    yield from _count_true_links(queries, rows, min_cosine)

    counts = nodes.select("space", "node", "vector").mapInArrow(
        count_links, "node long, links long"
    )
    joined = (
        counts.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(node_stats, "node", "left")
    )
    return joined.select(F.coalesce("nodes", F.lit(0)), "links").collect()


def _count_true_links(
    queries: pa.Table, rows: pa.RecordBatch, min_cosine: float
) -> list[pa.RecordBatch]:
    is_similar = (
        cosine_similarity(
            to_scaled_matrix(queries["vector"]), to_scaled_matrix(rows["vector"])
        )
        >= min_cosine
    )
    link_counts = (
        is_similar & (queries["node"].to_numpy()[:, None] != rows["node"].to_numpy())
    ).sum(axis=1)
    result = queries.select(["node"]).append_column("links", pa.array(link_counts))
    return result.filter(link_counts > 0).to_batches()


def _join_groups_to_rows(
    rows: DataFrame, node_stats: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    node_components = node_stats.join(
        find_connected_components(edges.select("node", "root")), "node", "left"
    )
    node_components = node_components.withColumn("lowest", F.coalesce("lowest", "node"))
    component_ids = node_components.groupBy("lowest").agg(F.min("id").alias("first_id"))
    assignments = join_skewed_to_aggregate(
        node_components, component_ids, ["lowest"]
    ).drop("id")
    component = F.coalesce("first_id", "id")
    return (
        rows.select("id", "key")
        .join(assignments, "key", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce(F.expr("rows + copies - 1"), F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
        )
    )
