"""Pack tokenized documents into as few fixed-length sequences as possible.

As in Ding et al., "Fewer Truncations Improve Language Modeling" (2024), only documents longer than
a sequence are split. A single plan for the whole table is computed from a length histogram with at
most ``capacity`` entries. Each piece is then assigned a slot by its rank among equal-length pieces.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.errors import InputError
from tillstar.frames import create_small_df
from tillstar.functions.columns import column
from tillstar.llm.arrays import (
    make_binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from tillstar.llm.batches import map_chunks, sanitize_text, get_column_type
from tillstar.llm.byte_bpe import ByteBpe
from tillstar.llm.packing_plan import PackingPattern, plan_patterns
from tillstar.sources.scratch import materialize

_LANE_PIECES, _LANES_PER_PARTITION = 64, 16
_LANES_SCHEMA = "length long, lanes long"
_SLOTS_SCHEMA = (
    "length long, first_rank long, end_rank long, each long, sequence long, place long"
)


def chunk_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Each output row has the document id, the zero-based ``piece`` index, its ``start`` offset in the
    document, its ``length``, and its token ``ids`` as little-endian 32-bit integers. Only a
    document's first piece can be shorter than ``capacity``. A null or empty text produces just
    ``end_id``. Document ids may be null or duplicated, and other columns are ignored.
    """

    def tokenize_and_split(chunk: pa.RecordBatch) -> pa.RecordBatch:
        encoded = [tokenizer.encode(content) for content in chunk["text"].to_pylist()]
        sizes = np.array([len(ids) for ids in encoded])
        ids = np.insert(np.concatenate(encoded), np.cumsum(sizes), end_id)
        piece_counts = sizes // capacity + 1
        first_lengths = sizes % capacity + 1
        doc_index = sizes_to_segment_ids(piece_counts)
        piece_index = concat_ranges(0, piece_counts)
        length = np.where(piece_index == 0, first_lengths[doc_index], capacity)
        return pa.record_batch(
            {
                "id": chunk["id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": first_lengths[doc_index] + piece_index * capacity - length,
                "length": length,
                "ids": make_binary_array(ids, 4 * sizes_to_offsets(length)),
            }
        )

    rows = docs.select(column(id_column), sanitize_text(text)).toDF("id", "text")
    schema = f"id {get_column_type(rows, 'id')}, piece int, start long, length long, ids binary"
    return map_chunks(rows, tokenize_and_split, schema).withColumnRenamed(
        "id", id_column
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, length: str = "length"
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, both zero-based and gap-free.

    Duplicate rows each get a slot, and pieces of equal length are interchangeable. Other columns
    pass through unless they share a name with an added column. Empty input produces an empty
    result. Raises ``InputError`` if a length is null or outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        column(length).cast("long").alias("length"),
        F.monotonically_increasing_id().alias("number"),
    )
    rows = materialize(rows)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise InputError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    slots = create_small_df(
        spark,
        _build_slots(plan_patterns(counts, capacity)),
        StructType.fromDDL(_SLOTS_SCHEMA),
    )

    # Salt each length into lanes for ranking to avoid skew: most pieces may have the same length.
    max_lanes = _LANES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    lane_counts = [
        (size, min(count // _LANE_PIECES + 1, max_lanes))
        for size, count in counts.items()
    ]
    rows = rows.join(
        F.broadcast(
            create_small_df(spark, lane_counts, StructType.fromDDL(_LANES_SCHEMA))
        ),
        "length",
    )
    rows = rows.withColumn("lane", F.pmod(F.xxhash64("number"), "lanes"))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    lane_sizes = rows.groupBy("length", "lane").count()
    lane_starts = lane_sizes.withColumn("before", running_total - F.col("count"))
    rank_in_lane = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("number")) - 1
    )
    ranked = rows.withColumn("in_lane", rank_in_lane).join(
        lane_starts, ["length", "lane"]
    )

    rank = F.col("before") + F.col("in_lane")
    per_sequence = F.col("each")
    # The plan is safe to broadcast: it has only a few rows per length, regardless of table size.
    with_slots = ranked.join(F.broadcast(slots), "length")
    rank_in_slot = rank - F.col("first_rank")
    return with_slots.filter((rank_in_slot >= 0) & (rank < F.col("end_rank"))).select(
        "row.*",
        (F.col("sequence") + F.call_function("div", rank_in_slot, per_sequence)).alias(
            "sequence_id"
        ),
        (F.col("place") + rank_in_slot % per_sequence * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of each ``sequence_id`` and list its pieces' start ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_slots(patterns: list[PackingPattern]) -> list[tuple]:
    """Return the rank range and target position for each length in each pattern."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * num_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += num_sequences
    return slots
