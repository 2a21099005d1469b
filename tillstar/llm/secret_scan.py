"""Detect and redact credentials in plain text and in arbitrarily nested encodings.

Both operations run in a single pass over the table, without a shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.columns import column, quoted
from tillstar.llm.batches import add_columns, sanitize_text
from tillstar.llm.encoded_layers import Span, decode_layers

# Kind reported for a span that exceeds the decoded size limit and may contain undetected secrets.
OPAQUE = "opaque"

_SECRETS_SCHEMA = (
    "secrets array<struct<kind string, start long, end long, encodings string,"
    " match_start long, match_end long>>"
)
_SECRET_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encodings": pa.string(),
        "match_start": pa.int64(),
        "match_end": pa.int64(),
    }
)


class Rule(NamedTuple):
    """A regex rule for detecting one kind of secret.

    For each leftmost non-overlapping match, capture group ``group`` is reported as a secret if it
    is non-empty and has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[Span, Span]]:
        """Yield the value span and the full match span of each secret."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= max(self.min_length, 1):
                yield (start, end), match.span()


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}", min_length=32),
)


class Secret(NamedTuple):
    """The location of a detected secret and its encodings, listed outermost first.

    Offsets are in code points of the original text, end exclusive. ``start`` and ``end`` delimit
    the value to redact. ``match_start`` and ``match_end`` also cover the matched context, such as
    the name the value is assigned to.
    """

    kind: str
    start: int
    end: int
    encodings: str
    match_start: int
    match_end: int


@dataclass(frozen=True)
class Scanner:
    """A secret scanner with configurable detection rules and a decoded size limit.

    Nesting depth is unlimited. To guard against decompression bombs, the total length of a text's
    layers is capped at ``max_growth`` times the input length, plus ``spare_chars``. Spans that
    exceed the limit are reported as opaque.
    """

    rules: tuple[Rule, ...] = RULES
    max_growth: int = 64
    spare_chars: int = 16 << 20

    def scan(self, text: str) -> list[Secret]:
        """Return secrets deduplicated by kind and span, sorted by start offset, then rule order."""
        kinds = [*(rule.kind for rule in self.rules), OPAQUE]
        secrets: dict[tuple[int, int, int], Secret] = {}
        for layer in decode_layers(
            text, self.spare_chars + self.max_growth * len(text)
        ):
            spans = [
                (i, *x)
                for i, rule in enumerate(self.rules)
                for x in rule.spans(layer.text)
            ]
            if layer.opaque:
                full_span = 0, len(layer.text)
                spans.append((len(self.rules), full_span, full_span))
            for rule_index, value_span, match_span in spans:
                start, end = layer.origin(*value_span)
                encodings = ">".join(layer.encodings)
                secret = Secret(
                    kinds[rule_index], start, end, encodings, *layer.origin(*match_span)
                )
                secrets.setdefault((start, rule_index, end), secret)
        return [secrets[key] for key in sorted(secrets)]


def find_secrets(
    docs: DataFrame,
    scanner: Scanner = Scanner(),
    text: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add a ``secrets`` column containing an array of :class:`Secret` structs.

    ``encodings`` is empty for plain-text secrets. Texts are scanned without truncation, and null
    or empty texts produce an empty array. Rows are processed independently, so duplicate rows and
    empty tables need no special handling. Other columns pass through, except that an existing
    ``secrets`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> list:
        return [
            pa.array(map(scanner.scan, texts.to_pylist()), pa.list_(_SECRET_ARROW_TYPE))
        ]

    return add_columns(
        docs,
        sanitize_text(text),
        _SECRETS_SCHEMA,
        scan_batch,
        drop=[] if keep_text else [text],
    )


def redact_secrets(
    docs: DataFrame,
    scanner: Scanner = Scanner(),
    text: str = "text",
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Add ``secrets`` as in :func:`find_secrets` and replace each secret in the text with ``mask``.

    Overlapping secrets are replaced by a single mask. Null texts and texts without secrets are
    left unchanged.
    """

    def redact_batch(texts: pa.Array) -> list:
        contents = texts.to_pylist()
        secrets = [scanner.scan(content) for content in contents]
        masked_texts = [
            _masked(*pair, mask) if pair[1] else None for pair in zip(contents, secrets)
        ]
        return [
            pa.array(secrets, pa.list_(_SECRET_ARROW_TYPE)),
            pa.array(masked_texts, pa.string()),
        ]

    temp_col = max(docs.columns, key=len) + "_masked"
    scanned_df = add_columns(
        docs,
        sanitize_text(text),
        f"{_SECRETS_SCHEMA}, {quoted(temp_col)} string",
        redact_batch,
    )
    return scanned_df.withColumn(text, F.coalesce(column(temp_col), column(text))).drop(
        column(temp_col)
    )


def _masked(text: str, secrets: list[Secret], mask: str) -> str:
    parts, offset = [], 0
    for secret in secrets:
        if secret.start >= offset:
            parts += text[offset : secret.start], mask
        offset = max(offset, secret.end)
    return "".join(parts) + text[offset:]
