import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_data_folder, rows
from tillstar.errors import InputError
from tillstar.llm.byte_bpe import ByteBpe
from tillstar.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from tillstar.llm.packing_plan import pack_best_fit, plan_patterns
from tillstar.llm.queries import BYTE_VOCABULARY, packed_pieces
from tillstar.llm.vocabularies import get_vocabulary_path

REFERENCE_TOKENIZER = Tokenizer.from_file(get_vocabulary_path(BYTE_VOCABULARY))
TOKENIZER = ByteBpe(get_vocabulary_path(BYTE_VOCABULARY))
LENGTH_COUNTS_STRATEGY = st.dictionaries(st.integers(1, 40), st.integers(1, 30))


def expected_pieces(doc_id, text, capacity) -> list[tuple]:
    ids = [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
    end_offsets = sorted(range(len(ids), 0, -capacity))
    return [
        (
            doc_id,
            chunk_index,
            start,
            end - start,
            np.array(ids[start:end], "<u4").tobytes(),
        )
        for chunk_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets))
    ]


def assert_gapless(placements: list[tuple], capacity: int) -> int:
    """Assert that chunks are contiguous and within capacity, and return the sequence count.

    ``placements`` must be sorted ``(sequence_id, offset, length)`` rows.
    """
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in placements:
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def sequences(patterns) -> int:
    return sum(pattern.sequences for pattern in patterns)


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text(" \n\t\xa0'stdl1é<|>", max_size=60))
def test_token_ids_match_reference_tokenizer(text):
    assert (
        TOKENIZER.encode(text).tolist()
        == REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids
    )


def test_encoding_matches_reference_for_all_tokens_long_texts_and_other_vocabularies():
    texts = [
        *REFERENCE_TOKENIZER.decode_batch([[token_id] for token_id in range(50_256)]),
        " " * 1_100_000 + "x",
    ]
    for text, expected in zip(
        texts, REFERENCE_TOKENIZER.encode_batch(texts, add_special_tokens=False)
    ):
        assert TOKENIZER.encode(text).tolist() == expected.ids
    other_vocab_path = get_vocabulary_path("word_bpe_49k.json")
    expected = Tokenizer.from_file(other_vocab_path).encode(
        "Word  Ends", add_special_tokens=False
    )
    assert ByteBpe(other_vocab_path).encode("Word  Ends").tolist() == expected.ids


@settings(deadline=None, max_examples=300)
@given(LENGTH_COUNTS_STRATEGY)
def test_plan_assigns_each_chunk_exactly_once(length_counts):
    assigned_counts = Counter()
    for lengths, num_sequences in plan_patterns(length_counts, 40):
        assert sum(lengths) <= 40 and num_sequences > 0
        assigned_counts.update(lengths * num_sequences)
    assert assigned_counts == length_counts


@given(LENGTH_COUNTS_STRATEGY)
def test_histogram_best_fit_matches_per_chunk_best_fit(length_counts):
    gaps = []
    for length in sorted(Counter(length_counts).elements(), reverse=True):
        gap = min((x for x in gaps if x >= length), default=40)
        if gap < 40:
            gaps.remove(gap)
        gaps.append(gap - length)
    actual_gaps = [
        40 - sum(lengths)
        for lengths, num_sequences in pack_best_fit(length_counts, 40)
        for _ in range(num_sequences)
    ]
    assert sorted(actual_gaps) == sorted(gaps)


def test_exact_fit_patterns_use_fewer_sequences_than_best_fit_at_scale():
    scale = 10**12
    length_counts = {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    assert sequences(plan_patterns(length_counts, 100)) == 9 * scale
    assert sequences(pack_best_fit(length_counts, 100)) == 11 * scale


def test_sequences_preserve_token_ids_of_edge_case_and_long_documents(
    spark, as_on_a_cluster
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 9000),
        *(" a" * n for n in (62, 63, 64, 127)),
        *["hot"] * 99,
    ]
    docs = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    chunks_df = chunk_documents(
        with_clashing_columns(documents(spark, docs)), TOKENIZER, 64
    )
    packed_df = pack_pieces(with_clashing_columns(chunks_df), 64)
    expected = [chunk for doc in docs for chunk in expected_pieces(*doc, 64)]
    assert_same_rows(rows(packed_df, *chunks_df.columns), expected)
    assert_gapless(rows(packed_df, "sequence_id", "offset", "length"), 64)
    ids_by_sequence = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    for row in packed_df.collect():
        assert (
            ids_by_sequence[row.sequence_id].startswith(row.ids, 4 * row.offset)
            and row.row == "row"
        )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert rows(pack_pieces(chunk_documents(documents(spark, []), TOKENIZER))) == []
    with pytest.raises(InputError, match="3 pieces"):
        pack_pieces(table(spark, [(None,), (0,), (9,), (8,)], "length int"), 8)


def test_query_matches_reference_chunks_and_packs_efficiently(spark):
    docs = read_sample_rows("documents", "sf0.01")
    expected = [
        chunk
        for doc in docs
        for chunk in expected_pieces(doc["doc_id"], doc["text"], 2048)
    ]
    actual = rows(packed_pieces(spark, get_data_folder("sf0.01")))
    assert [row[:5] for row in actual] == sorted(
        (*fields, zlib.crc32(ids)) for *fields, ids in expected
    )
    num_sequences = assert_gapless(
        sorted((row[5], row[6], row[3]) for row in actual), 2048
    )
    assert num_sequences <= sequences(
        pack_best_fit(Counter(row[3] for row in actual), 2048)
    )
    assert num_sequences <= 1.01 * sum(row[3] for row in actual) / 2048
