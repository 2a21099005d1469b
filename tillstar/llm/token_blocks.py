"""Block storage for a tokenized corpus, and the count tables shuffled between blocks and shards.

One Spark row per token would take several times the space of the text. Instead, each block stores a
few megabytes of documents with a local vocabulary and emits one compressed row per shard.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.columns import column
from tillstar.llm import arrays
from tillstar.llm.arrays import TokenizedTexts
from tillstar.llm.batches import map_chunks, sanitize_text, get_column_type
from tillstar.sources.scratch import materialize

BLOCK_BYTES = 9 << 20

# End-of-document token and its vocabulary entry. Real words are never empty, so it cannot collide.
END, END_WORD = 0, ""

_MERGE_ENTRIES = 1 << 20
_SKETCH_SIZE = 128


@dataclass(frozen=True)
class Corpus:
    """Materialized blocks: ``block``, ``ids``, ``training_tokens``, ``sketch`` and ``packed``."""

    blocks: DataFrame
    id_column: str

    def word_pairs(self) -> int:
        """Estimate the number of distinct training bigrams from a k-minimum-values sketch."""
        hashes = self.blocks.select(F.explode("sketch").alias("hash")).distinct()
        sketch = hashes.orderBy("hash").take(_SKETCH_SIZE)
        return (
            int(_SKETCH_SIZE / sketch[-1].hash)
            if len(sketch) == _SKETCH_SIZE
            else len(sketch)
        )


def tokenize(
    docs: DataFrame,
    training: Column | bool = True,
    id_column: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Corpus:
    """Lowercase A-Z, split on ASCII whitespace and append an end token to each document.

    Only rows where ``training`` is true are used for training. Null and blank texts produce just
    the end token. IDs are passed through unchanged, so they may be null or duplicated. Other
    columns are ignored.
    """
    is_training = F.lit(training).eqNullSafe(True)
    rows = docs.select(column(id_column), is_training, sanitize_text(text)).toDF(
        "id", "training", "text"
    )
    schema = f"""ids array<{get_column_type(rows, "id")}>, training_tokens long,
        sketch array<double>, packed array<binary>"""
    blocks = map_chunks(rows, _to_block, schema, block_bytes)
    blocks_with_id = blocks.withColumn("block", F.monotonically_increasing_id())
    return Corpus(materialize(blocks_with_id), id_column)


def decode_block(packed: pa.Scalar, training_only: bool = False) -> TokenizedTexts:
    words, tokens, sizes, training = _unpack(packed)
    if training_only:
        tokens = tokens[np.repeat(training > 0, sizes)]
        sizes = sizes[training > 0]
    return TokenizedTexts(words, tokens, sizes)


def iter_packed_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Scalar]:
    for batch in batches:
        yield from batch["packed"]


class Counts(NamedTuple):
    """Counts of ``words[word]`` following ``context``, sorted by ``word`` and ``context``."""

    words: pa.Array
    word: np.ndarray
    context: np.ndarray
    times: np.ndarray

    def packed(self) -> list[bytes]:
        starts = arrays.find_run_starts(self.word)
        run_lengths = np.diff(starts, append=len(self.word))
        return _pack(
            self.words.take(self.word[starts]), run_lengths, self.context, self.times
        )

    def part(self, indices: np.ndarray) -> "Counts":
        return Counts(
            self.words, self.word[indices], self.context[indices], self.times[indices]
        )

    def find(self, word: np.ndarray, context: np.ndarray | int) -> np.ndarray:
        """Return the index of each (word, context) pair, or -1 if it is missing."""
        keys = _encode_pairs(self.word, self.context)
        lookup_keys = _encode_pairs(word, context)
        indices = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
        return np.where(keys[indices] == lookup_keys, indices, -1)

    def times_of(self, other: "Counts") -> np.ndarray:
        """Look up this table's count for each entry of ``other``, defaulting to 0."""
        word_ids = pc.index_in(other.words, self.words).fill_null(-1).to_numpy()
        indices = self.find(word_ids[other.word], other.context)
        return np.where(indices >= 0, self.times[indices], 0)


def count_pairs(words: pa.Array, word: np.ndarray, context: np.ndarray) -> Counts:
    keys = _encode_pairs(word, context)
    keys.sort()
    starts = arrays.find_run_starts(keys)
    keys, counts = keys[starts], np.diff(starts, append=len(keys))
    return Counts(words, keys >> 32, keys & 0xFFFFFFFF, counts)


def open_counts(packed: pa.Scalar) -> Counts:
    words, run_lengths, context, counts = _unpack(packed)
    return Counts(words, arrays.sizes_to_segment_ids(run_lengths), context, counts)


def concat_counts(tables: list[Counts]) -> Counts:
    """Concatenate count tables without deduplicating their vocabularies."""
    offsets = arrays.sizes_to_offsets([len(table.words) for table in tables])
    return Counts(
        pa.concat_arrays([table.words for table in tables]),
        np.concatenate([table.word + offset for table, offset in zip(tables, offsets)]),
        np.concatenate([table.context for table in tables]),
        np.concatenate([table.times for table in tables]),
    )


def merge_counts(tables: Iterable[Counts]) -> Counts:
    """Sum any number of count tables, using memory proportional to the size of the result."""
    buffer, pending_entries = [], 0
    for table in tables:
        buffer.append(table)
        pending_entries += len(table.word)
        if pending_entries > max(_MERGE_ENTRIES, len(buffer[0].word)):
            buffer = [_aggregate_counts(concat_counts(buffer))]
            pending_entries = 0
    return _aggregate_counts(concat_counts(buffer))


def squeeze(numbers: np.ndarray) -> bytes:
    """Byte-shuffle non-negative integers (least significant bytes first) and compress with zstd."""
    downcast = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def expand(data: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    interleaved = np.empty(byte_planes.shape[::-1], np.uint8)
    for byte_index, plane in enumerate(byte_planes):
        interleaved[:, byte_index] = plane
    return interleaved.view(f"<u{data[0]}")[:, 0].astype(np.int64)


def _to_block(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words, tokens, sizes = arrays.dictionary_encode_words(
        *arrays.split_words(pc.ascii_lower(chunk["text"]))
    )
    # Assign the smallest token IDs to the most frequent words to improve compression.
    order = np.argsort(-np.bincount(tokens, minlength=len(words)), kind="stable")
    tokens = np.insert(np.argsort(order)[tokens] + 1, np.cumsum(sizes), END)
    words = pa.concat_arrays([pa.array([END_WORD], words.type), words.take(order)])
    training = chunk["training"].to_numpy(zero_copy_only=False)
    hashes = arrays.hash_words(words)[tokens[np.repeat(training, sizes + 1)]]
    bigram_hashes = arrays.sorted_distinct(
        arrays.combine_hashes(arrays.combine_hashes(0, hashes[:-1]), hashes[1:])
    )
    return pa.record_batch(
        {
            "ids": arrays.make_list_array(chunk["id"], [len(chunk)]),
            "training_tokens": [len(hashes)],
            "sketch": pa.array(
                [bigram_hashes[:_SKETCH_SIZE] / 2**64], pa.list_(pa.float64())
            ),
            "packed": [_pack(words, tokens, sizes + 1, training)],
        }
    )


def _encode_pairs(word: np.ndarray, context: np.ndarray | int) -> np.ndarray:
    keys = np.left_shift(word, 32, dtype=np.int64)
    keys |= context
    return keys


def _aggregate_counts(table: Counts) -> Counts:
    encoded_words = table.words.dictionary_encode()
    keys = _encode_pairs(encoded_words.indices.to_numpy()[table.word], table.context)
    order = np.argsort(keys)
    starts = arrays.find_run_starts(keys[order])
    keys = keys[order[starts]]
    counts = np.add.reduceat(table.times[order], starts)
    return Counts(encoded_words.dictionary, keys >> 32, keys & 0xFFFFFFFF, counts)


def _pack(words: pa.Array, *numbers: np.ndarray) -> list[bytes]:
    data, offsets = arrays.get_binary_buffers(words)
    return [
        zstandard.compress(data.tobytes(), 1),
        *map(squeeze, (np.diff(offsets), *numbers)),
    ]


def _unpack(packed: pa.Scalar) -> tuple:
    data, lengths, *numbers = packed.as_py()
    words = arrays.make_binary_array(
        zstandard.decompress(data), arrays.sizes_to_offsets(expand(lengths))
    )
    return words.view(pa.string()), *map(expand, numbers)
