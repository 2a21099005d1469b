"""Plan the bin packing of pieces into sequences from a histogram of piece lengths.

Time and memory depend on the capacity, not on the number of pieces: each combination is found once
and then reused as often as the remaining counts allow.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` and the number of ``sequences`` that use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_patterns(counts: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Pack all pieces, filling sequences exactly where possible and using best fit for the rest.

    Filling gaps with several pieces can exhaust the short pieces needed later. A second plan
    therefore fills gaps with single pieces only, and the plan with fewer sequences is returned.
    """
    plans = (_pack_exact_first(counts, capacity, max_fillers) for max_fillers in (3, 1))
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def _pack_exact_first(
    counts: dict[int, int], capacity: int, max_fillers: int
) -> list[PackingPattern]:
    """Start each sequence with the longest piece left and fill it with up to ``max_fillers`` more.

    If three fillers are allowed but the gap is too large for them, more pieces of the starting
    length are added first.
    """
    index = SumIndex(counts, capacity)
    patterns = []
    unmatched = Counter()
    for length in sorted(counts, reverse=True):
        copies = max(-(-capacity // length) - 3, 1) if max_fillers == 3 else 1
        while available := int(index.counts[length]):
            prefix = (length,) * min(copies, available)
            fillers = index.complement(
                capacity - sum(prefix), max_fillers, Counter(prefix)
            )
            if fillers is None:
                unmatched[length] = index.take((length,)).sequences
            else:
                patterns.append(index.take(prefix + fillers))
    return patterns + pack_best_fit(unmatched, capacity)


class SumIndex:
    """Remaining piece counts, and the number of ways to form each sum from up to three lengths."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[[*counts]] = [*counts.values()]
        is_available = (self.counts > 0).astype(np.int64)
        self._ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(3):
            self._ways.append(np.convolve(self._ways[-1], is_available)[: capacity + 1])

    def complement(
        self, gap: int, max_fillers: int, reserved: Counter
    ) -> tuple[int, ...] | None:
        """Return the lengths of the fewest unreserved pieces that sum to ``gap``, or ``None``."""
        candidates = (
            x
            for size in range(max_fillers + 1)
            for x in self._combinations(gap, size, reserved)
        )
        return next(candidates, None)

    def take(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Consume a combination as many times as the counts allow and return its pattern."""
        required = Counter(lengths)
        num_sequences = min(
            int(self.counts[length]) // copies for length, copies in required.items()
        )
        for length, copies in required.items():
            self.counts[length] -= copies * num_sequences
            if not self.counts[length]:
                self._forget(length)
        return PackingPattern(lengths, num_sequences)

    def _combinations(
        self, gap: int, size: int, reserved: Counter
    ) -> Iterator[tuple[int, ...]]:
        """Yield combinations of ``size`` available lengths that sum to ``gap``.

        The most frequent lengths are tried first, which leaves more options for later sequences.
        """
        if not self._ways[size][gap]:
            return
        if not size:
            yield ()
            return
        remainder_weights = self.counts if size == 2 else self._ways[size - 1] > 0
        scores = self.counts[: gap + 1] * remainder_weights[gap::-1].astype(float)
        for length in np.argsort(-scores, kind="stable")[
            : np.count_nonzero(scores)
        ].tolist():
            if self.counts[length] > reserved[length]:
                next_reserved = reserved + Counter([length])
                for rest in self._combinations(gap - length, size - 1, next_reserved):
                    yield length, *rest

    def _forget(self, length: int) -> None:
        """Subtract the combinations that use an exhausted length one, two or three times."""
        for size, coefficients in ((1, (1,)), (2, (2, 1)), (3, (3, 3, 1))):
            for copies, coefficient in enumerate(coefficients, start=1):
                affected = self._ways[size][copies * length :]
                affected -= coefficient * self._ways[size - copies][: len(affected)]


def pack_best_fit(counts: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Pack pieces with best-fit decreasing, processing identical sequences as one group."""
    groups: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(groups, length, key=lambda group: group[0])
            is_new = index == len(groups)
            gap, (lengths, num_sequences) = (
                (capacity, ((), remaining)) if is_new else groups.pop(index)
            )
            per_sequence = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            insort(
                groups,
                (
                    gap - per_sequence * length,
                    PackingPattern(lengths + (length,) * per_sequence, num_filled),
                ),
            )
            if num_filled < num_sequences and not is_new:
                insort(
                    groups, (gap, PackingPattern(lengths, num_sequences - num_filled))
                )
            remaining -= per_sequence * num_filled
    return [pattern for _, pattern in groups]
