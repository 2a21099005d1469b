"""Near-duplicate text detection with SimHash.

Fingerprints follow Charikar (2002), and the hash tables follow Manku et al., "Detecting
Near-Duplicates for Web Crawling" (2007). Two fingerprints within the radius agree on at least ``k``
of ``radius + k`` bit blocks, so one table per combination of ``k`` blocks finds every match. Exact
duplicates collapse to one fingerprint, skewed keys are split across tiles, and each tile emits a
spanning forest instead of all matching pairs.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.errors import InputError
from tillstar.frames import join_skewed_to_aggregate
from tillstar.functions.columns import column
from tillstar.llm.arrays import (
    get_binary_buffers,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    split_words,
)
from tillstar.llm.batches import add_columns, sanitize_text
from tillstar.llm.bit_planes import find_hamming_pairs
from tillstar.llm.linking import union_components, assign_tiles
from tillstar.operators.components import find_connected_components
from tillstar.operators.ordering import top_n_per_group
from tillstar.sources.scratch import materialize

_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Texts match if their fingerprints are within Hamming distance ``radius``.

    ``key_blocks`` and ``side_rows`` affect only performance: more blocks mean more tables with
    fewer fingerprints per key, and a task compares about ``2 * side_rows`` fingerprints at a time.
    """

    shingle_words: int = 4
    radius: int = 4
    key_blocks: int = 2
    side_rows: int = 4096

    def key_masks(self) -> list[int]:
        num_blocks = self.radius + self.key_blocks
        if (
            self.radius < 0
            or min(self.key_blocks, self.shingle_words) < 1
            or num_blocks > 64
        ):
            raise InputError(f"{self} does not fit fingerprints of 64 bits")
        boundaries = [64 * block // num_blocks for block in range(num_blocks + 1)]
        block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
        return [sum(subset) for subset in combinations(block_masks, self.key_blocks)]


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the lowest id in its group).

    Texts are ASCII-lowercased and split on ASCII whitespace, without truncation. A text shorter
    than a shingle is one shingle; null and blank texts get fingerprint 0 and are matched normally.
    Every row is returned, including duplicates. ``component_id`` is null only if all ids in the
    group are null. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints = _fingerprint_documents(docs, config, id_col, text_col)
    members = materialize(_assign_components(fingerprints, config))
    labeled = join_skewed_to_aggregate(
        members.drop("key"), _get_min_keys(members), ["root"]
    )
    return fingerprints.join(
        labeled.select("fingerprint", "key.id"), "fingerprint"
    ).select(
        F.col("key.id").alias(id_col), "fingerprint", F.col("id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The row with the lowest id is kept, with nulls last. Ties are broken by content hashes.
    """
    keys_to_keep = _get_min_keys(
        _assign_components(
            _fingerprint_documents(docs, config, id_col, text_col), config
        )
    )
    rows = docs.select(F.struct("*").alias("row"), _document_key(id_col, text_col))
    deduplicated = top_n_per_group(
        rows.withColumn("tie", _row_hash(docs)), ["key"], ["tie"], 1
    )
    return deduplicated.join(keys_to_keep, "key", "left_semi").select("row.*")


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words, sizes = split_words(pc.ascii_lower(texts))
    data, word_starts = get_binary_buffers(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    widths = np.minimum(sizes, shingle_words)
    counts = np.where(sizes > 0, sizes - widths + 1, 0)
    first_word = concat_ranges(sizes_to_offsets(sizes)[:-1], counts)
    starts = word_starts[first_word]
    ends = word_starts[first_word + np.repeat(widths, counts)] - 1
    shingles = map(
        data.tobytes().__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_word)
    )

    bins = sizes_to_segment_ids(counts) * 256
    bit_counts = [
        np.bincount(bins + byte, minlength=256 * len(sizes)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _document_key(id_col: str, text_col: str) -> Column:
    """Build a key that sorts by id and distinguishes documents with null or duplicate ids."""
    doc_id = column(id_col)
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(sanitize_text(text_col)),
    )
    return F.struct(*fields).alias("key")


def _row_hash(docs: DataFrame) -> Column:
    is_hashable = not any(
        "map<" in dtype or "variant" in dtype for _, dtype in docs.dtypes
    )
    return F.xxhash64("row" if is_hashable else F.col("row").cast("string"))


def _fingerprint_documents(
    docs: DataFrame, config: SimHash, id_col: str, text_col: str
) -> DataFrame:
    shingle_words = config.shingle_words
    rows = docs.select(
        _document_key(id_col, text_col), sanitize_text(text_col).alias("text")
    )
    fingerprints = add_columns(
        rows,
        F.col("text"),
        "fingerprint long",
        lambda x: [compute_fingerprints(x, shingle_words)],
        drop=["text"],
    )
    return materialize(fingerprints)


def _assign_components(fingerprints: DataFrame, config: SimHash) -> DataFrame:
    """Return each distinct fingerprint with its minimum ``key`` and its component's ``root``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    roots = find_connected_components(_find_links(distinct, config)).toDF(
        "fingerprint", "root"
    )
    joined = distinct.join(roots, "fingerprint", "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _get_min_keys(members: DataFrame) -> DataFrame:
    return members.groupBy("root").agg(F.min("key").alias("key"))


def _find_links(distinct: DataFrame, config: SimHash) -> DataFrame:
    """Return enough edges to connect all matching fingerprints. Small buckets share a cell."""
    masks = np.array(config.key_masks(), np.uint64).view(np.int64).tolist()
    radius = config.radius
    num_cells = distinct.count() // config.side_rows + 1
    mask = F.explode(F.lit(masks).cast("array<long>")).alias("mask")
    exploded = distinct.select("fingerprint", mask)
    bucket_key = F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask")))
    rows = exploded.withColumn("cell", F.pmod(bucket_key, F.lit(num_cells)))

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        fingerprints = np.sort(tile["fingerprint"].to_numpy())
        roots = np.arange(len(fingerprints))
        for pairs in find_hamming_pairs(
            fingerprints.view(np.uint64), tile["mask"][0].as_py() % 2**64, radius
        ):
            union_components(roots, *pairs)
        is_child = roots != np.arange(len(fingerprints))
        return pa.table(
            {"one": fingerprints[is_child], "other": fingerprints[roots[is_child]]}
        )

    tiles = assign_tiles(rows, ["mask", "cell"], F.col("fingerprint"), config.side_rows)
    grouped = tiles.drop("side", "inner").groupBy("mask", "cell", "tile")
    return materialize(
        grouped.applyInArrow(build_spanning_forest, "one long, other long").distinct()
    )
