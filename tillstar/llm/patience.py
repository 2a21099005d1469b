"""Patience diff of two sequences of line hashes."""

from bisect import bisect_left
from collections.abc import Iterator


def find_common_blocks(
    target: list[int], source: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield the start and end of each run in ``target`` that matches a run in ``source``.

    A diff preserves line order, so it cannot align a passage that was moved or is quoted twice.
    Unaligned lines are therefore matched starting from their first occurrence in ``source``.
    """
    alignment = align(target, source)
    first_index = {line: index for index, line in reversed(list(enumerate(source)))}
    start = 0
    while start < len(target):
        source_start = alignment.get(start, first_index.get(target[start]))
        end = start + 1
        if source_start is not None:
            max_end = min(len(target), start + len(source) - source_start)
            while end < max_end and target[end] == source[source_start + end - start]:
                end += 1
            yield start, end
        start = end


def align(a: list[int], b: list[int]) -> dict[int, int]:
    """Map indices in ``a`` to the indices of equal lines in ``b``, preserving order.

    The common prefix and suffix are matched first. The longest common subsequence of lines unique
    on both sides then provides anchors, and the ranges between anchors are aligned the same way.
    """
    alignment, stack = {}, [(0, len(a), 0, len(b))]
    while stack:
        a_start, a_end, b_start, b_end = stack.pop()
        while a_start < a_end and b_start < b_end and a[a_start] == b[b_start]:
            alignment[a_start] = b_start
            a_start, b_start = a_start + 1, b_start + 1
        while a_start < a_end and b_start < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            alignment[a_end] = b_end
        if a_start == a_end or b_start == b_end:
            continue
        a_unique, b_unique = _index_unique_lines(
            a, a_start, a_end
        ), _index_unique_lines(b, b_start, b_end)
        anchors = _longest_increasing_subsequence(
            [(i, b_unique[line]) for line, i in a_unique.items() if line in b_unique]
        )
        if anchors:
            alignment.update(anchors)
            for i, j in [*anchors, (a_end, b_end)]:
                stack.append((a_start, i, b_start, j))
                a_start, b_start = i + 1, j + 1
    return alignment


def _index_unique_lines(lines: list[int], start: int, end: int) -> dict[int, int]:
    """Map each line that occurs exactly once in ``lines[start:end]`` to its index."""
    indices = {}
    for index in range(start, end):
        indices[lines[index]] = None if lines[index] in indices else index
    return {line: index for line, index in indices.items() if index is not None}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, node = [], chains[-1]
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
