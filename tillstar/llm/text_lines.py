"""Split text into lines, optionally at sentence boundaries, and remove spans from it."""

import re
from collections.abc import Iterable
from itertools import pairwise

_LINE_END = re.compile("\n")
# ".", "!" or "?" ends a sentence only after 24 characters without one, which avoids splitting on
# most initials and numbers.
_SENTENCE_END = re.compile(
    r"[\n.!?。！？](?:(?<=\n)|(?:(?<=[。！？])|(?<=[^\n.!?]{24}.) ++)(?!\s))"
)

Line = tuple[int, int, str]


def lines_of(text: str, wrapped: bool) -> list[Line]:
    """Return (start, end, stripped content) per non-blank line. Spans include the line break."""
    ends = map(
        re.Match.end, (_SENTENCE_END if wrapped else _LINE_END).finditer(text + "\n")
    )
    return [
        (start, end, content)
        for start, end in pairwise([0, *ends])
        if (content := text[start:end].strip(" \t\r\n"))
    ]


def remove_spans(text: str, spans: Iterable[tuple[int, int]]) -> tuple[str, int]:
    """Remove :func:`lines_of` spans, returning the remaining text and the number of lines removed.

    Spans may overlap. If only the end of a line is removed, its line break is preserved.
    """
    text += "\n"
    parts, offset = [], 0
    for start, end in sorted([*spans, (len(text) + 1, len(text) + 1)]):
        if start > offset:
            if parts and text[offset - 1] == "\n" and not parts[-1].endswith("\n"):
                parts[-1] = parts[-1].rstrip(" ") + (
                    "\r\n" if text[offset - 2] == "\r" else "\n"
                )
            parts.append(text[offset:start])
        offset = max(offset, end)
    remaining = "".join(parts)
    return remaining[:-1], text.count("\n") - remaining.count("\n")
