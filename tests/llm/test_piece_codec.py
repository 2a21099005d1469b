import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import get_data_folder, get_physical_plan, rows
from tillstar.llm.piece_codec import decode, encode, load_model
from tillstar.llm.queries import PIECE_VOCABULARY, piece_round_trip
from tillstar.llm.vocabularies import get_vocabulary_path

REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(
    model_file=get_vocabulary_path(PIECE_VOCABULARY)
)
MODEL = load_model(get_vocabulary_path(PIECE_VOCABULARY))


def encode_texts(texts: list[str]) -> list[list[int]]:
    flat_ids, token_counts = MODEL.encode(pa.array(texts, pa.string()), add_ends=True)
    return [ids.tolist() for ids in np.split(flat_ids, np.cumsum(token_counts)[:-1])]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text(" ▁\n\r\tathe=-é字", max_size=80), min_size=1, max_size=5
    )
)
def test_token_ids_match_reference_tokenizer(texts):
    assert encode_texts(texts) == REFERENCE_TOKENIZER.encode(
        texts, add_bos=True, add_eos=True
    )


def test_encoding_matches_reference_for_all_tokens_and_long_words():
    rng = random.Random(0)
    texts = [
        REFERENCE_TOKENIZER.id_to_piece(token_id)
        for token_id in range(len(REFERENCE_TOKENIZER))
    ]
    texts += [" " * size + "x" for size in range(70)]
    texts += [" " * 20_001 + "the", "a" * 30_001, "=-" * 9000]
    texts.append("".join(rng.choices("acgt", k=9999)))
    assert encode_texts(texts) == REFERENCE_TOKENIZER.encode(
        texts, add_bos=True, add_eos=True
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.integers(0, 31_999)
            | st.sampled_from([0, 1, 2, 35, 132, 153, 229, 264, 28_705])
        ),
        min_size=1,
        max_size=4,
    )
)
def test_decoding_matches_reference_for_arbitrary_ids(id_lists):
    flat_ids = np.array([token_id for ids in id_lists for token_id in ids], np.int32)
    actual = MODEL.decode(flat_ids, np.cumsum([0, *map(len, id_lists)]))
    assert actual.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) if ids else "" for ids in id_lists
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip_without_shuffle(spark, packed):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 400_000), "twice", "twice"]
    docs = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    result_df = decode(encode(docs, MODEL, packed=packed), MODEL)
    assert set(result_df.columns) == {*docs.columns, "n_tokens", "decoded"}
    assert "Exchange" not in get_physical_plan(result_df)
    actual = result_df.collect()
    assert [row.text for row in actual] == texts
    for row in actual:
        ids = REFERENCE_TOKENIZER.encode(row.text or "", add_bos=True, add_eos=True)
        assert (np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids) == ids
        assert (row.n_tokens, row.decoded, row["a.b"]) == (
            len(ids),
            REFERENCE_TOKENIZER.decode(ids),
            "a.b",
        )
    assert rows(decode(encode(documents(spark, []), MODEL, packed=packed), MODEL)) == []


def test_decode_skips_null_ids_and_rejects_out_of_range_ids(spark):
    ids_df = table(spark, [(None,), ([],), ([None, 264],)], "ids array<int>")
    assert rows(decode(ids_df, MODEL), "decoded") == [("",), ("",), ("a",)]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        MODEL.decode(np.array([32_000]), np.array([0, 1]))


def test_query_digests_match_reference_tokenizer(spark):
    def build_expected_row(doc: dict) -> tuple:
        ids = REFERENCE_TOKENIZER.encode(doc["text"], add_bos=True, add_eos=True)
        payloads = (
            np.array(ids, "<u4").tobytes(),
            REFERENCE_TOKENIZER.decode(ids).encode(),
        )
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = sorted(map(build_expected_row, read_sample_rows("documents", "sf0.01")))
    assert rows(piece_round_trip(spark, get_data_folder("sf0.01"))) == expected
