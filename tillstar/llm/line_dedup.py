"""Remove passages that a document duplicates from an earlier document.

Candidate pairs are found by matching runs of lines that just reach the minimum block size. Each
pair is aligned with patience diff, and common blocks are removed from the document with the higher
id. A run pairs a document only with the first document containing that run, so the number of pairs
is linear in the number of copies, not quadratic. Every block consists of such runs, so no block is
missed.

In web text a line is often a whole paragraph, and a quoted passage only part of it. Each text is
therefore compared twice: by its original lines, and wrapped to one sentence per line.

Pairing and alignment use 64-bit line hashes; the texts are shuffled only once, for block removal.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, pairwise, repeat
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillstar.frames import join_skewed_to_aggregate
from tillstar.functions.columns import column, quoted
from tillstar.llm.arrays import (
    slice_by_size,
    make_list_array,
    combine_hashes,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from tillstar.llm.batches import map_chunks, sanitize_text, get_column_type
from tillstar.llm.patience import find_common_blocks
from tillstar.llm.text_lines import lines_of, remove_spans
from tillstar.sources.scratch import materialize

# Rows with the same id are distinguished by a hash of their text.
_DOCUMENT_KEYS = ["id", "version"]
_SIGNATURE_KEYS = [*_DOCUMENT_KEYS, "wrapped"]

_LINE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class OverlapThresholds:
    """Minimum sizes for removing a common block, regardless of how many documents contain it.

    ``block_chars`` applies to blocks of whole lines and ``inline_chars`` to blocks of sentences.
    Set ``inline_chars`` to ``None`` to disable partial-line removal. A line break counts as one
    character.
    """

    block_chars: int = 30
    inline_chars: int | None = 100

    def shortest_block(self, wrapped: bool) -> int:
        return self.inline_chars if wrapped else self.block_chars


def remove_repeated_blocks(
    docs: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove duplicate blocks from each text, adding ``removed_blocks`` and a ``removed_lines`` count.

    Each block records its zero-based ``first_line`` and ``last_line``, the ``source_id`` it
    duplicates, and its ``start`` and ``end`` character offsets. Lines are compared without leading
    or trailing whitespace; blank lines are ignored and removed only inside a block. Partially
    duplicated sentences are kept. In modified texts, invalid UTF-8 is replaced with U+FFFD.

    Texts are aligned without truncation, and an exact duplicate becomes empty. Null texts, empty
    texts and repetition within a single document are left unchanged. Rows with the same id are not
    compared, since neither is later; a row with a null id is never modified or used as a source.
    Other columns pass through unless they share a name with an added column. Empty input produces
    an empty result.
    """
    key_columns = column(id_column).alias("id"), F.xxhash64(sanitize_text(text)).alias(
        "version"
    )
    texts = docs.select(*key_columns, sanitize_text(text).alias("text")).where(
        "id IS NOT NULL"
    )
    signatures = materialize(
        _build_line_signatures(texts, overlap).dropDuplicates(_SIGNATURE_KEYS)
    )
    blocks = _align_candidate_pairs(
        _find_overlapping_pairs(signatures, overlap), signatures, overlap
    )
    block = F.struct("wrapped", "first", "last", "source_id")
    removals = blocks.groupBy(*_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_set(block)).alias("blocks")
    )
    rows = docs.select(F.struct("*").alias("row"), *key_columns)
    if replaced_columns := [
        x for x in docs.columns if x.lower() in ("removed_lines", "removed_blocks")
    ]:
        rows = rows.withColumn("row", F.col("row").dropFields(*replaced_columns))
    # Avoid a broadcast join: removals grow with the corpus and are far larger in memory than on disk.
    return _remove_blocks(
        rows.join(materialize(removals).hint("merge"), _DOCUMENT_KEYS, "left"), text
    )


def _build_line_signatures(texts: DataFrame, overlap: OverlapThresholds) -> DataFrame:
    """Compute line ``hashes`` and ``sizes`` for each text, in original and ``wrapped`` form."""
    wrap_modes = [False] if overlap.inline_chars is None else [False, True]

    def hash_lines(chunk: pa.RecordBatch, wrapped: bool) -> pa.RecordBatch:
        lines = [lines_of(text, wrapped) for text in chunk["text"].to_pylist()]
        flat_lines = [content for doc_lines in lines for _, _, content in doc_lines]
        digests = map(
            xxhash.xxh3_64_intdigest, map(str.encode, flat_lines), repeat(int(wrapped))
        )
        hashes = np.fromiter(digests, np.uint64, len(flat_lines)).view(np.int64)
        sizes = np.fromiter(map(len, flat_lines), np.int32, len(flat_lines)) + 1
        list_arrays = [
            make_list_array(values, [*map(len, lines)]) for values in (hashes, sizes)
        ]
        columns = [
            chunk["id"],
            chunk["version"],
            np.full(len(chunk), wrapped),
            *list_arrays,
        ]
        return pa.record_batch(columns, [*_SIGNATURE_KEYS, "hashes", "sizes"])

    fields = "version long, wrapped boolean, hashes array<long>, sizes array<int>"
    schema = f"id {get_column_type(texts, 'id')}, {fields}"
    return map_chunks(
        texts,
        lambda chunk: pa.concat_batches(
            [hash_lines(chunk, mode) for mode in wrap_modes]
        ),
        schema,
    )


def _hash_shortest_runs(
    signatures: pa.RecordBatch, overlap: OverlapThresholds
) -> pa.RecordBatch:
    """Return the ``digests``, ``starts`` and ``ends`` of each signature's minimal runs.

    These are the shortest runs starting and ending at each line that reach the minimum block size.
    Without the runs ending at each line, a block's last lines would not be covered by any run
    contained in the block.
    """
    line_counts = signatures["hashes"].value_lengths().to_numpy()
    hashes = signatures["hashes"].flatten().to_numpy().view(np.uint64)
    char_offsets = sizes_to_offsets(signatures["sizes"].flatten().to_numpy())
    line = np.arange(len(hashes))
    row = sizes_to_segment_ids(line_counts)
    bounds = sizes_to_offsets(line_counts)
    min_chars = np.maximum(
        [*map(overlap.shortest_block, signatures["wrapped"].to_pylist())], 1
    )[row]
    fwd_ends = np.searchsorted(char_offsets, char_offsets[:-1] + min_chars)
    bwd_starts = (
        np.searchsorted(char_offsets, char_offsets[1:] - min_chars, "right") - 1
    )
    fwd_mask = fwd_ends <= bounds[row + 1]
    bwd_mask = (bwd_starts >= bounds[row]) & (fwd_ends[bwd_starts] <= line)
    starts, ends = np.append(line[fwd_mask], bwd_starts[bwd_mask]), np.append(
        fwd_ends[fwd_mask], line[bwd_mask] + 1
    )
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    lengths = ends - starts
    digests = np.zeros(len(starts), np.uint64)
    active = np.arange(len(starts))
    for step in range(lengths.max(initial=0)):
        active = active[lengths[active] > step]
        digests[active] = combine_hashes(digests[active], hashes[starts[active] + step])
    run_counts = np.bincount(row[starts], minlength=len(signatures))
    base = bounds[row[starts]]
    list_arrays = [
        make_list_array(x, run_counts)
        for x in (digests.view(np.int64), starts - base, ends - base)
    ]
    columns = [*signatures.select(_SIGNATURE_KEYS).columns, *list_arrays]
    return pa.record_batch(columns, [*_SIGNATURE_KEYS, "digests", "starts", "ends"])


def _find_overlapping_pairs(
    signatures: DataFrame, overlap: OverlapThresholds
) -> DataFrame:
    """Return the excerpt to align for each signature and ``source_id``, starting at line ``offset``.

    ``runs`` holds alternating start and end positions, relative to the excerpt, of the runs that
    first occur in that source.
    """

    def hash_runs(chunk: pa.RecordBatch) -> pa.RecordBatch:
        return _hash_shortest_runs(chunk, overlap).select([*_DOCUMENT_KEYS, "digests"])

    def build_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = []
            runs = _iter_signature_rows(
                _hash_shortest_runs(batch, overlap), "digests", "starts", "ends"
            )
            for row, (_, digests, starts, ends) in enumerate(runs):
                seen_hashes, source_ids = (
                    x.to_pylist() for x in batch["seen"][row].values.flatten()
                )
                run_sources = map(dict(zip(seen_hashes, source_ids)).get, digests)
                ranges += [
                    (row, *source_range)
                    for source_range in _find_source_ranges(
                        zip(starts, ends, run_sources)
                    )
                ]
            if ranges:
                yield from _extract_excerpts(batch, *zip(*ranges))

    fields = (
        f"id {get_column_type(signatures, 'id')}, version long, digests array<long>"
    )
    hashed = map_chunks(signatures, hash_runs, fields, _LINE_BATCH_SIZE)
    run_hashes = hashed.select(
        *_DOCUMENT_KEYS, F.explode(F.array_distinct("digests")).alias("hash")
    )
    first_seen = run_hashes.groupBy("hash").agg(
        F.min("id").alias("source_id"), F.count("*").alias("holders")
    )
    duplicates = join_skewed_to_aggregate(
        run_hashes, first_seen.where("holders > 1"), ["hash"]
    ).where("source_id < id")
    hash_source = F.struct("hash", "source_id")
    seen_runs = duplicates.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_list(hash_source).alias("seen")
    )
    pair_columns = {
        "offset": F.lit(0),
        "runs": F.lit(None).cast("array<int>"),
        "source_id": F.col("id"),
    }
    return signatures.join(seen_runs, _DOCUMENT_KEYS).mapInArrow(
        build_pairs, signatures.withColumns(pair_columns).schema
    )


def _find_source_ranges(
    runs: Iterable[tuple[int, int, Any]],
) -> list[tuple[int, int, Any, list[int]]]:
    """Return, for each source, the line range spanning all passages that reference it.

    Runs must be sorted, each with the id of the first document containing it, or ``None`` if it is
    new. Adjacent or overlapping runs merge into a passage, whose boundaries no common block can cross.
    """
    passages = []
    starts = {}
    last_passages = {}
    run_bounds = {}
    for start, end, source in runs:
        if source is None:
            continue
        if not passages or start > passages[-1][1]:
            passages.append([start, end])
        passages[-1][1] = max(passages[-1][1], end)
        offset, last_passages[source] = (
            starts.setdefault(source, passages[-1][0]),
            passages[-1],
        )
        run_bounds.setdefault(source, []).extend((start - offset, end - offset))
    return [
        (starts[source], last_passages[source][1], source, bounds)
        for source, bounds in run_bounds.items()
    ]


def _extract_excerpts(
    signatures: pa.RecordBatch,
    rows: tuple,
    starts: tuple,
    ends: tuple,
    source_ids: tuple,
    runs: tuple,
) -> Iterator[pa.RecordBatch]:
    line_counts = np.subtract(ends, starts)
    for batch_slice in slice_by_size(line_counts, _LINE_BATCH_SIZE):
        excerpts = signatures.select(_SIGNATURE_KEYS).take(pa.array(rows[batch_slice]))
        for name in ("hashes", "sizes"):
            value_starts = (
                signatures[name].offsets.to_numpy()[list(rows[batch_slice])]
                + starts[batch_slice]
            )
            values = signatures[name].values.take(
                concat_ranges(value_starts, line_counts[batch_slice])
            )
            excerpts = excerpts.append_column(
                name, make_list_array(values, line_counts[batch_slice])
            )
        excerpts = excerpts.append_column(
            "offset", pa.array(starts[batch_slice], pa.int32())
        )
        excerpts = excerpts.append_column(
            "runs", pa.array(runs[batch_slice], pa.list_(pa.int32()))
        )
        yield excerpts.append_column(
            "source_id", pa.array(source_ids[batch_slice], signatures["id"].type)
        )


def _align_candidate_pairs(
    pairs: DataFrame, signatures: DataFrame, overlap: OverlapThresholds
) -> DataFrame:
    """Align each candidate pair and return its duplicate blocks.

    Source hashes are joined last to avoid shuffling a copy of them for every pair.
    """

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            first_lines = []
            last_lines = []
            offsets = batch["offset"].to_pylist()
            pair_rows = _iter_signature_rows(batch, "hashes", "sizes", "source", "runs")
            for row, (wrapped, *lists) in enumerate(pair_rows):
                for start, end in _find_duplicate_blocks(
                    *lists, overlap.shortest_block(wrapped)
                ):
                    rows.append(row)
                    first_lines.append(offsets[row] + start)
                    last_lines.append(offsets[row] + end - 1)
            matches = batch.select([*_SIGNATURE_KEYS, "source_id"]).take(
                pa.array(rows, pa.int64())
            )
            matches = matches.append_column("first", pa.array(first_lines, pa.int32()))
            yield matches.append_column("last", pa.array(last_lines, pa.int32()))

    sources = signatures.select("id", "wrapped", "hashes").toDF(
        "source_id", "wrapped", "source"
    )
    template = pairs.select(*_SIGNATURE_KEYS, "source_id").withColumns(
        {"first": F.lit(0), "last": F.lit(0)}
    )
    return pairs.join(sources, ["source_id", "wrapped"]).mapInArrow(
        align_batches, template.schema
    )


def _find_duplicate_blocks(
    hashes: list[int],
    sizes: list[int],
    source_hashes: list[int],
    runs: list[int],
    min_chars: int,
) -> list[tuple[int, int]]:
    """Return aligned blocks of at least ``min_chars`` characters, plus shared runs they do not cover.

    If a line occurs twice in the source, the diff can match the wrong occurrence and split a run.
    """
    blocks, covered = [], [False] * len(hashes)
    for start, end in find_common_blocks(hashes, source_hashes):
        if sum(sizes[start:end]) >= min_chars:
            blocks.append((start, end))
            covered[start:end] = [True] * (end - start)
    return blocks + [
        (start, end) for start, end in batched(runs, 2) if not all(covered[start:end])
    ]


def _iter_signature_rows(signatures: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    """Iterate over rows as tuples of ``wrapped`` and the named numeric list columns."""

    def iter_lists(list_array: pa.ListArray) -> Iterator[list[int]]:
        values = list_array.values.to_numpy()
        return (
            values[start:end].tolist()
            for start, end in pairwise(list_array.offsets.to_pylist())
        )

    return zip(
        signatures["wrapped"].to_pylist(),
        *(iter_lists(signatures[name]) for name in names),
    )


def _remove_blocks(rows: DataFrame, text: str) -> DataFrame:
    """Remove each row's blocks from its text, sending only affected texts to the Python UDF."""
    block_fields = f"first_line int, last_line int, source_id {get_column_type(rows, 'id')}, start int, end int"
    result_schema = StructType.fromDDL(
        f"text string, lines int, blocks array<struct<{block_fields}>>"
    )
    arrow_type = to_arrow_type(result_schema)

    @F.arrow_udf(result_schema)
    def remove_blocks_udf(texts: pa.Array, blocks: pa.Array) -> pa.Array:
        inputs = zip(texts.to_pylist(), blocks.to_pylist())
        results = [
            _remove_blocks_from_text(content, matches) if matches else (None, 0, [])
            for content, matches in inputs
        ]
        return pa.array(results, arrow_type)

    original_text = F.col("row")[text]
    result = F.col("cut")
    affected_text = F.when(F.col("blocks").isNotNull(), sanitize_text(original_text))
    return (
        rows.withColumn("cut", remove_blocks_udf(affected_text, "blocks"))
        .select(
            F.col("row")
            .withField(quoted(text), F.coalesce(result["text"], original_text))
            .alias("row"),
            result["lines"].alias("removed_lines"),
            result["blocks"].alias("removed_blocks"),
        )
        .select("row.*", "removed_lines", "removed_blocks")
    )


def _remove_blocks_from_text(
    text: str, aligned_blocks: list[dict]
) -> tuple[str, int, list[tuple]]:
    """Return the remaining text, the removed line count, and the blocks not nested in another."""
    lines_by_mode = {
        wrapped: lines_of(text, wrapped)
        for wrapped in {x["wrapped"] for x in aligned_blocks}
    }
    source_by_span = {}
    for block in aligned_blocks:
        lines = lines_by_mode[block["wrapped"]]
        source_by_span.setdefault(
            (lines[block["first"]][0], lines[block["last"]][1]), block["source_id"]
        )
    line_ends = [*accumulate(len(x) + 1 for x in text.split("\n"))]
    blocks = []
    max_end = 0
    for start, end in sorted(source_by_span, key=lambda span: (span[0], -span[1])):
        if end > max_end:
            first_line = bisect_left(line_ends, start + 1)
            last_line = bisect_left(line_ends, end)
            blocks.append(
                (
                    first_line,
                    last_line,
                    source_by_span[start, end],
                    start,
                    min(end, len(text)),
                )
            )
            max_end = end
    return *remove_spans(text, source_by_span), blocks
