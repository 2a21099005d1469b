"""Helpers for ragged arrays, which tasks use to hold a batch of sequences in one flat array."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. Hash-based ``np.unique`` is several times slower on large arrays."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of ``sizes`` that each sum to at most ``limit`` plus one item."""
    offsets = sizes_to_offsets(sizes)
    num_slices = -(-offsets[-1] // limit)
    boundaries = np.searchsorted(
        offsets, np.linspace(0, offsets[-1], num_slices + 1)[1:-1]
    )
    for start, end in pairwise(sorted({0, *boundaries.tolist(), len(sizes)})):
        yield slice(start, end)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def make_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened Unicode code points and the code point count per text."""
    utf32_bytes = get_binary_buffers(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    nonempty = pc.binary_length(words).to_numpy() > 0
    return words.filter(nonempty), np.diff(
        sizes_to_offsets(nonempty)[word_lists.offsets.to_numpy()]
    )


def hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence's 64-bit hash with one more value."""
    mixed = (hashes + values) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


class TokenizedTexts(NamedTuple):
    """Texts as ``tokens`` indexing the vocabulary ``words``, with per-text counts in ``sizes``."""

    words: pa.Array
    tokens: np.ndarray
    sizes: np.ndarray


def dictionary_encode_words(words: pa.Array, sizes: np.ndarray) -> TokenizedTexts:
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), sizes)
