"""Compute Hamming distances for 64 fingerprints at a time with bit planes and carry-save counters."""

from collections.abc import Iterator

import numpy as np

from tillstar.llm.arrays import slice_by_size, concat_ranges

_LANES = 64
_PROBE_BATCH_SIZE = 1 << 14
_PLANES_BETWEEN_CHECKS = 8
_LANE_MASKS = np.array([(1 << lanes) - 1 for lanes in range(_LANES + 1)], np.uint64)


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of bits, least significant bit first."""
    return np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, key_mask: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of fingerprints that match on ``key_mask`` and are within ``radius`` bits.

    Fingerprints are sorted by key and bit-sliced: word ``b`` of plane ``p`` holds bit ``p`` of the
    64 fingerprints in block ``b``. Each fingerprint is compared with the blocks containing later
    fingerprints with the same key. Pairs are yielded in batches of bounded size.
    """
    keys = fingerprints & np.uint64(key_mask)
    order = np.argsort(keys)
    starts = np.arange(1, len(fingerprints) + 1)
    ends = np.searchsorted(keys[order], keys[order], side="right")
    bits = np.ascontiguousarray(
        unpack_bits(np.pad(fingerprints[order], (0, -len(fingerprints) % _LANES))).T
    )
    bits = bits[[plane for plane in range(64) if not key_mask >> plane & 1]]
    bits = np.pad(bits, ((0, len(bits) % 2), (0, 0)))
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    broadcast_bits = bits * _LANE_MASKS[_LANES]

    block_counts = np.where(
        ends > starts, (ends - 1) // _LANES - starts // _LANES + 1, 0
    )
    for batch in slice_by_size(block_counts, _PROBE_BATCH_SIZE):
        probe = np.repeat(starts[batch] - 1, block_counts[batch])
        block = concat_ranges(starts[batch] // _LANES, block_counts[batch])
        start_lane, end_lane = (
            np.clip(bounds[probe] - block * _LANES, 0, _LANES)
            for bounds in (starts, ends)
        )
        lanes = _LANE_MASKS[end_lane] & ~_LANE_MASKS[start_lane]
        probe, block, lanes = _filter_by_radius(
            planes, broadcast_bits, probe, block, lanes, radius
        )
        row, lane = np.nonzero(unpack_bits(lanes))
        yield order[probe[row]], order[block[row] * _LANES + lane]


def _filter_by_radius(
    planes: np.ndarray,
    broadcast_bits: np.ndarray,
    probe: np.ndarray,
    block: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clear lanes more than ``radius`` bits from their probe, pruning blocks with no active lanes."""
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = (1 << width) - 1 - radius
    counter_bits = [lanes * np.uint64(bias >> bit & 1) for bit in range(width)]
    for plane in range(0, len(planes), 2):
        diff_a = planes[plane][block] ^ broadcast_bits[plane][probe]
        diff_b = planes[plane + 1][block] ^ broadcast_bits[plane + 1][probe]
        half_sum = diff_a ^ diff_b
        counter_bits[0], carry = counter_bits[0] ^ half_sum, (diff_a & diff_b) | (
            counter_bits[0] & half_sum
        )
        for bit in range(1, width):
            counter_bits[bit], carry = (
                counter_bits[bit] ^ carry,
                counter_bits[bit] & carry,
            )
        lanes = lanes & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lanes)
            probe, block, lanes, *counter_bits = (
                x[active] for x in (probe, block, lanes, *counter_bits)
            )
            if not len(active):
                break
    return probe, block, lanes
