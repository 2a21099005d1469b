"""Vectorized byte-pair encoding (BPE) merges for a batch of words in one flat symbol array."""

import heapq
from array import array
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from tillstar.llm.arrays import find_run_starts

# The vectorized path takes one pass per merge, so words longer than this use a heap instead.
LONG_WORD_THRESHOLD = 256

_NO_MERGE_RANK = (1 << 31) - 1
_POSITION_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class MergeTable:
    """Lookup table from each symbol pair in ``pairs`` to its merge ``rank`` and ``merged`` symbol.

    Both arrays end with a sentinel for unknown pairs. ``neighbours`` holds the character pairs
    that are adjacent in at least one piece; no merge can cross any other character pair.
    """

    pairs: pd.Index
    rank: np.ndarray
    merged: np.ndarray
    neighbours: pd.Index

    @classmethod
    def of(cls, ids: dict[str, int], scores: np.ndarray) -> "MergeTable":
        """Build a table of piece pairs that concatenate to another piece, ranked by best score."""
        pairs = {
            ids[piece[:split]] << 32 | ids[piece[split:]]: piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        merged = np.array([*pairs.values()], np.int64)
        rank = np.unique(-scores, return_inverse=True)[1][merged]
        neighbours = {
            ids[a] << 32 | ids[b] for piece in ids for a, b in zip(piece, piece[1:])
        }
        return cls(
            pairs=pd.Index([*pairs]),
            rank=np.append(rank, _NO_MERGE_RANK),
            merged=np.append(merged, -1),
            neighbours=pd.Index([*neighbours]),
        )

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Apply merges within the words beginning at ``starts`` until no mergeable pair remains.

        The result holds each piece at the position of its first symbol, and -1 everywhere else.
        """
        can_merge = (
            self.neighbours.get_indexer(_encode_pairs(symbols[:-1], symbols[1:])) >= 0
        )
        is_start = np.append(True, ~can_merge)
        is_start[starts] = True
        starts = np.flatnonzero(is_start)
        sizes = np.diff(starts, append=len(symbols))
        pieces = np.full(len(symbols), -1)
        for start, size in zip(
            starts[sizes > LONG_WORD_THRESHOLD], sizes[sizes > LONG_WORD_THRESHOLD]
        ):
            pieces[start : start + size] = self._merge_long(
                symbols[start : start + size].tolist()
            )
        short_idx = np.flatnonzero(np.repeat(sizes <= LONG_WORD_THRESHOLD, sizes))
        self._merge_together(
            symbols[short_idx], np.cumsum(is_start)[short_idx], short_idx, pieces
        )
        return pieces

    def _merge_together(
        self,
        symbols: np.ndarray,
        words: np.ndarray,
        offsets: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        """Merge all words into ``pieces``, taking each one's leftmost best-ranked pair per pass."""
        pairs = self._pairs_at(symbols, words, np.arange(len(symbols)))
        while len(symbols):
            starts = find_run_starts(words)
            best = np.minimum.reduceat(
                self.rank[pairs] << 32 | np.arange(len(pairs)), starts
            )
            has_merge = best >> 32 < _NO_MERGE_RANK
            is_active = np.repeat(has_merge, np.diff(starts, append=len(words)))
            done = np.flatnonzero(~is_active)
            pieces[offsets[done]] = symbols[done]

            left = best[has_merge] & _POSITION_MASK
            symbols[left] = self.merged[pairs[left]]
            is_active[left + 1] = False
            idx = np.flatnonzero(is_active)
            symbols = symbols[idx]
            words = words[idx]
            offsets = offsets[idx]
            pairs = pairs[idx]
            left = np.searchsorted(idx, left)
            changed = np.concatenate([left, (left - 1).clip(min=0)])
            pairs[changed] = self._pairs_at(symbols, words, changed)

    def _pairs_at(
        self, symbols: np.ndarray, words: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        right = (left + 1).clip(max=len(symbols) - 1)
        pairs = self.pairs.get_indexer(_encode_pairs(symbols[left], symbols[right]))
        return np.where((right > left) & (words[right] == words[left]), pairs, -1)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply the same merges to a single word in O(n log n) time using a heap."""
        size, rules, heap = len(symbols), self._rules, []
        prev_idx = array("q", range(-1, size))
        next_idx = array("q", range(1, size + 1))

        def get_rule(left: int) -> tuple[int, int] | None:
            in_bounds = left >= 0 and next_idx[left] < size
            return (
                rules.get(symbols[left] << 32 | symbols[next_idx[left]])
                if in_bounds
                else None
            )

        def push_candidate(left: int) -> None:
            if rule := get_rule(left):
                heapq.heappush(heap, rule[0] << 32 | left)

        for left in range(size):
            push_candidate(left)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if (rule := get_rule(left)) and rule[0] == rank:
                right = next_idx[left]
                symbols[left], symbols[right] = rule[1], -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols

    @cached_property
    def _rules(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self.pairs.tolist(), zip(self.rank.tolist(), self.merged.tolist()))
        )


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left << 32 | right
