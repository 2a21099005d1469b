"""Audit web archive replicas using Merkle trees.

The leaves are records. Each internal node hashes its children in order and covers a fixed offset
range, so nodes align across replicas. Each site builds its tree once. The audit compares the roots,
then descends level by level into mismatched nodes only.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.errors import InputError
from tillstar.frames import union_by_name
from tillstar.sources.scratch import materialize
from tillstar.sources.store import TableStore

# Bytes covered by a node at each level, bottom-up. The root covers the whole archive.
RANGE_BYTES = (1 << 16, 1 << 21, 1 << 26)


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees for a replica's archives, with one table per level: records first, roots last.

    Every level has the columns ``archive``, ``offset``, ``length`` and ``digest``.
    """

    levels: tuple[DataFrame, ...]
    range_bytes: tuple[int, ...]

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1]

    def publish(self, store: TableStore) -> None:
        """Save the trees as the baseline for later audits."""
        draft = store.begin()
        draft.replace_all(
            {f"level_{height}": nodes for height, nodes in enumerate(self.levels)}
        )
        draft.notes["range_bytes"] = list(self.range_bytes)
        draft.publish()

    @classmethod
    def published(cls, store: TableStore) -> "MerkleTrees":
        snapshot = store.snapshot()
        widths = tuple(snapshot.notes["range_bytes"])
        return cls(
            tuple(snapshot.read(f"level_{n}") for n in range(len(widths) + 2)), widths
        )


def build_trees(
    records: DataFrame, range_bytes: tuple[int, ...] = RANGE_BYTES
) -> MerkleTrees:
    """Build Merkle trees from :func:`warc.index_records` rows, bucketing records by start offset."""
    child = F.struct(
        "offset", F.concat_ws(":", "offset", "length", F.hex("digest")).alias("text")
    )
    children = F.array_join(F.sort_array(F.collect_list(child))["text"], ",")
    levels = [materialize(records)]
    for width in (*range_bytes, None):
        nodes = (
            levels[-1]
            .groupBy("archive", _parent_offset(width))
            .agg(
                F.sum("length").alias("length"),
                F.unhex(F.sha2(children, 256)).alias("digest"),
            )
        )
        levels.append(materialize(nodes.withColumnRenamed("parent", "offset")))
    return MerkleTrees(tuple(levels), range_bytes)


def find_mismatches(trusted: MerkleTrees, replica: MerkleTrees) -> list[DataFrame]:
    """Return the mismatched nodes at each level, from the roots down to the records.

    ``expected`` and ``found`` hold the trusted and the replica node, or null where one is absent.
    """
    if trusted.range_bytes != replica.range_bytes:
        raise InputError("Trees over different ranges cannot be compared")
    widths = (*trusted.range_bytes, None, None)
    mismatches: list[DataFrame] = []
    for *sides, width in reversed(list(zip(trusted.levels, replica.levels, widths))):
        if mismatches:
            parents = mismatches[-1].select("archive", F.col("offset").alias("parent"))
            sides = [_select_children(nodes, parents, width) for nodes in sides]
        expected, found = (
            nodes.select("archive", "offset", F.struct(nodes.columns[2:]).alias(name))
            for nodes, name in zip(sides, ("expected", "found"))
        )
        joined = expected.join(found, ["archive", "offset"], "full")
        mismatches.append(materialize(joined.filter(~_content_matches())))
    return mismatches


def audit_replica(trusted: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Return a ``finding`` for each ``intact`` archive and for each mismatched record in the rest.

    A record is ``altered`` if the replica has different bytes for its id, ``missing`` if it is absent
    from the replica, and ``unexpected`` if it exists only there. It is ``moved`` if only its offset
    changed, as happens to every record after an insertion or deletion. ``offset`` and ``length`` come
    from the trusted side. Records with a duplicate or null id are matched by offset. An empty file
    is treated as absent, and two empty replicas produce no rows.
    """
    roots, *_, records = find_mismatches(trusted, replica)
    intact = trusted.roots.join(roots, "archive", "left_anti").select(
        "archive",
        F.lit("intact").alias("finding"),
        *[
            F.col(x).alias(prefix + x)
            for prefix in ("", "replica_")
            for x in ("offset", "length")
        ],
    )
    return union_by_name([_classify_records(records), intact])


def _content_matches() -> Column:
    return F.expr(
        "expected.digest <=> found.digest AND expected.length <=> found.length"
    )


def _parent_offset(width: int | None) -> Column:
    offset = F.col("offset")
    return (offset - offset % width if width else F.lit(0).cast("long")).alias("parent")


def _select_children(
    nodes: DataFrame, parents: DataFrame, width: int | None
) -> DataFrame:
    children = nodes.select("*", _parent_offset(width)).join(
        parents, ["archive", "parent"], "left_semi"
    )
    return children.select(nodes.columns)


def _classify_records(records: DataFrame) -> DataFrame:
    """Classify mismatches, pairing records by id, or by offset if the id is null or duplicated."""
    sides = ("expected", "found")
    unpivoted = union_by_name(
        records.filter(F.col(side).isNotNull()).select(
            "archive", "offset", f"{side}.*", F.lit(side).alias("side")
        )
        for side in sides
    )
    counts = unpivoted.groupBy("archive", "record_id", "side").count()
    duplicate_ids = counts.filter("count > 1").selectExpr(
        "archive", "record_id", "true AS repeated"
    )
    flagged = unpivoted.join(duplicate_ids.distinct(), ["archive", "record_id"], "left")
    fallback_key = F.when(
        F.col("repeated") | F.col("record_id").isNull(), F.col("offset")
    )
    record = F.struct("offset", "length", "digest", "target_uri")
    pairs = flagged.groupBy("archive", "record_id", fallback_key).agg(
        *[F.max(F.when(F.col("side") == side, record)).alias(side) for side in sides]
    )
    expected, found = map(F.col, sides)
    finding = (
        F.when(found.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
        .when(_content_matches(), "moved")
        .otherwise("altered")
    )
    return pairs.select(
        "archive",
        finding.alias("finding"),
        "expected.offset",
        "expected.length",
        found["offset"].alias("replica_offset"),
        found["length"].alias("replica_length"),
        "record_id",
        F.coalesce(expected["target_uri"], found["target_uri"]).alias("target_uri"),
    )
