"""Recursively decode URL escapes, Unicode escapes, base64 and compressed data embedded in text.

Decoded bytes are stored as Latin-1 text, one character per byte, so that the same patterns apply to
every layer and offsets map back exactly to the source.
"""

import binascii
import bz2
import html
import lzma
import re
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import xxhash
import zstandard

Span = tuple[int, int]

_FULLWIDTH_CHARS = r"\N{FULLWIDTH EXCLAMATION MARK}-\N{FULLWIDTH TILDE}"
_ZERO_WIDTH_CHARS = (
    r"\N{ZERO WIDTH SPACE}-\N{ZERO WIDTH JOINER}\N{WORD JOINER}\N{BYTE ORDER MARK}"
)
_ESCAPE = re.compile(
    r"%(?P<url>[0-9a-fA-F]{2})"
    r"|\\u\{(?P<braced>[0-9a-fA-F]{1,6})\}|[\\%]u(?P<four>[0-9a-fA-F]{4})"
    r"|\\x(?P<two>[0-9a-fA-F]{2})|\\U(?P<eight>[0-9a-fA-F]{8})|\\(?P<quoted>[\"'/\\])"
    r"|(?P<entity>&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[a-zA-Z]{2,8});)"
    # Full-width and zero-width characters (literal or as UTF-8 bytes), and UTF-16 null bytes.
    rf"|(?P<wide>[{_FULLWIDTH_CHARS}])|(?P<wide_bytes>\xef[\xbc\xbd][\x80-\xbf])"
    rf"|[\x00{_ZERO_WIDTH_CHARS}]+|\xe2\x80[\x8b-\x8d]"
)
# Scanning for the first character of an escape is ten times faster than using the full pattern.
_ESCAPE_START = re.compile(rf"[%\\&\x00\xe2\xef{_FULLWIDTH_CHARS}{_ZERO_WIDTH_CHARS}]")
_FULLWIDTH_TO_ASCII = {
    code_point: code_point - 0xFEE0 for code_point in range(0xFF01, 0xFF5F)
}

# 18 characters encode 13 bytes, fewer than the shortest secret. Long lines may be wrapped.
_BASE64 = re.compile(r"[\w+/-]{18,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*", re.ASCII)
_FROM_URL_SAFE = str.maketrans("-_", "+/")

# Magic bytes for each compression format.
_COMPRESSION_SIGNATURES = {
    "gzip": re.compile(r"\x1f\x8b\x08"),
    "zlib": re.compile(r"x[\x01\x5e\x9c\xda]"),
    "bzip2": re.compile(r"BZh[1-9]1AY"),
    "xz": re.compile(r"\xfd7zXZ\x00"),
    "zstd": re.compile(r"\(\xb5/\xfd"),
}
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(31),
    "zlib": lambda: zlib.decompressobj(),
    "bzip2": lambda: bz2.BZ2Decompressor(),
    "xz": lambda: lzma.LZMADecompressor(memlimit=1 << 27),
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
# Small input chunks limit how much the output can grow between budget checks.
_BYTES_PER_STEP = 32


class Layer(NamedTuple):
    """Decoded text, with the ``encodings`` that were removed and a span mapper for each of them.

    An ``opaque`` layer is one whose contents were not fully decoded.
    """

    text: str
    encodings: tuple[str, ...] = ()
    ways_back: tuple[Callable[[int, int], Span], ...] = ()
    opaque: bool = False

    def origin(self, start: int, end: int) -> Span:
        """Map a span of this layer to the corresponding span of the original text."""
        for span_mapper in reversed(self.ways_back):
            start, end = span_mapper(start, end)
        return start, end

    def inner(
        self, text: str, encoding: str, span_mapper: Callable[[int, int], Span]
    ) -> "Layer":
        return Layer(text, (*self.encodings, encoding), (*self.ways_back, span_mapper))


def decode_layers(text: str, budget: int) -> Iterator[Layer]:
    """Yield the text and every layer that can be decoded from it, breadth-first.

    Layers are deduplicated by content and source span, which also stops data that decodes to itself.
    Layers that would exceed ``budget`` decoded characters in total are marked opaque, not expanded.
    """
    queue, seen = deque([Layer(text)]), set()
    while queue:
        layer = queue.popleft()
        yield layer
        for child in _decode_child_layers(layer, budget):
            digest = xxhash.xxh3_128_digest(child.text.encode(errors="surrogatepass"))
            dedup_key = digest, child.origin(0, len(child.text))
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if len(child.text) > budget:
                yield child._replace(opaque=True)
            else:
                budget -= len(child.text)
                queue.append(child)


def _decode_child_layers(layer: Layer, budget: int) -> Iterator[Layer]:
    yield from _unescape_lines(layer)
    yield from _decode_base64_runs(layer)
    for codec, signature in _COMPRESSION_SIGNATURES.items():
        for match in signature.finditer(layer.text):
            yield from _decompress_stream(layer, codec, match.start(), budget)


def _unescape_lines(layer: Layer) -> Iterator[Layer]:
    """Undo one level of escaping, yielding whole lines so that values stay next to their keys."""
    text, end = layer.text, 0
    while match := _ESCAPE_START.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end()) % (len(text) + 1)
        parts, offsets, encodings = [], [start], set()
        for escape in _ESCAPE.finditer(text, match.start(), end):
            parts += text[offsets[-1] : escape.start()], _unescape(escape)
            offsets += escape.span()
            encodings.add("url" if escape.lastgroup == "url" else "unicode")
        if parts and (line := "".join(parts) + text[offsets[-1] : end]):
            span_mapper = partial(
                _map_unescaped_span, [*accumulate(map(len, parts), initial=0)], offsets
            )
            yield layer.inner(line, "+".join(sorted(encodings)), span_mapper)


def _unescape(escape: re.Match) -> str:
    match escape.lastgroup:
        case None:
            return ""
        case "quoted":
            return escape["quoted"]
        case "entity":
            return html.unescape(escape[0])
        case "wide":
            return escape[0].translate(_FULLWIDTH_TO_ASCII)
        case "wide_bytes":
            return escape[0].encode("latin-1").decode().translate(_FULLWIDTH_TO_ASCII)
        case hex_group:
            return chr(min(int(escape[hex_group], 16), 0x10FFFF))


def _map_unescaped_span(
    inner: list[int], outer: list[int], start: int, end: int
) -> Span:
    """Map a span to the parent layer, given the offsets of alternating text and escape segments."""
    first = bisect_right(inner, start) - 1
    last = bisect_right(inner, end - 1) - 1
    return (
        outer[first] if first % 2 else outer[first] + start - inner[first],
        outer[last + 1] if last % 2 else outer[last] + end - inner[last],
    )


def _decode_base64_runs(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 run at all four alignments, since it may be prefixed by a path or name."""
    for run in _BASE64.finditer(layer.text):
        lines = run[0].splitlines()
        inner = [*accumulate(map(len, lines), initial=0)]
        outer = [
            *accumulate(map(len, run[0].splitlines(keepends=True)), initial=run.start())
        ]
        encoded = "".join(lines).translate(_FROM_URL_SAFE)
        for skip in range(4):
            aligned = (
                encoded[skip:-1] if (len(encoded) - skip) % 4 == 1 else encoded[skip:]
            )
            decoded = binascii.a2b_base64(aligned + "==").decode("latin-1")
            yield layer.inner(
                decoded, "base64", partial(_map_base64_span, inner, outer, skip)
            )


def _map_base64_span(
    inner: list[int], outer: list[int], skip: int, start: int, end: int
) -> Span:
    """Map a span to the parent layer, given the run's line offsets without and with line breaks."""

    def to_outer_offset(offset: int) -> int:
        line = bisect_right(inner, offset) - 1
        return outer[line] + offset - inner[line]

    return (
        to_outer_offset(skip + start * 4 // 3),
        to_outer_offset(skip + (end * 4 - 1) // 3) + 1,
    )


def _decompress_stream(
    layer: Layer, codec: str, start: int, budget: int
) -> Iterator[Layer]:
    """Decompress a stream, keeping partial output if corrupt. All spans map to the whole stream."""
    decompressor, content, end = _DECOMPRESSORS[codec](), bytearray(), start
    with suppress(zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
        while end < len(layer.text) and not decompressor.eof and len(content) <= budget:
            chunk = layer.text[end : end + _BYTES_PER_STEP].encode("latin-1", "replace")
            end += len(chunk)
            content += decompressor.decompress(chunk)
        end -= len(decompressor.unused_data)
    if content:
        yield layer.inner(
            content[: budget + 1].decode("latin-1"), codec, lambda *_: (start, end)
        )
