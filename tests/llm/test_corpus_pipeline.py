"""Tests for the corpus pipeline. All toxic words and credentials in this file are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
    write_sample_tables,
)
from tests.support import rows
from tillstar.llm.queries import BYTE_VOCABULARY
from tillstar.llm.vocabularies import get_vocabulary_path
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_table

PASSAGE = generate_text(9000, 60)
LONG = generate_text(9001, 5000)
TOXIC_DOCS = {
    n: f"{generate_text(n, 30)} grobnak {generate_text(-n - 500, 30)} fizzwit"
    for n in range(60)
}
CLEAN_DOCS = {n: generate_text(n, 60) for n in range(100, 300)}
CLEAN_DOCS |= {300: f"{PASSAGE}\n{generate_text(300, 40)}", 301: LONG}
INJECTED_DOCS = {
    400: f"{generate_text(400, 40)}\n{PASSAGE}",
    401: f"{LONG} more",
    402: f"{generate_text(402, 40)} password=made-up-value",
}
EXPECTED_DOCS = CLEAN_DOCS | {
    400: generate_text(400, 40),
    402: f"{generate_text(402, 40)} password=[REDACTED]",
}


def write_corpus(output_dir, docs: list[tuple]) -> str:
    documents = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or 0}
        for doc_id, text in docs
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in TOXIC_DOCS)}
        for doc_id, _ in docs
        if doc_id in range(300)
    ]
    return write_sample_tables(output_dir, documents=documents, labels=labels)


def test_packed_output_decodes_to_cleaned_documents(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, [*(TOXIC_DOCS | CLEAN_DOCS | INJECTED_DOCS).items()]),
    )
    ids_by_doc = {}
    for doc_id, _, chunk in rows(packed_df, "doc_id", "piece", "ids"):
        ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(chunk, "<u4").tolist())
    tokenizer = Tokenizer.from_file(get_vocabulary_path(BYTE_VOCABULARY))
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == EXPECTED_DOCS


def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 500),
        (None, generate_text(600, 50)),
        (100, CLEAN_DOCS[100]),
    ]
    sf_dir = write_corpus(
        tmp_path, [*(TOXIC_DOCS | CLEAN_DOCS | INJECTED_DOCS).items(), *edge_case_rows]
    )
    docs = input_df = with_clashing_columns(read_table(spark, sf_dir, "documents"))
    docs = input_df = docs.withColumns(
        {name: docs.id for name in ("secrets", "removed_blocks")}
    )
    dropped_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        count_before, docs = docs.count(), materialize(stage(spark, docs, sf_dir))
        dropped_counts.append(count_before - docs.count())
        assert docs.dtypes == input_df.dtypes
        assert docs.filter("n_chars <> length(text) OR secrets <> 'id'").isEmpty()
    # SimHash drops three of the four blank texts, the near-duplicate and the duplicate row.
    assert dropped_counts == [len(TOXIC_DOCS), 0, 5, 0]
    packed_df = corpus_pipeline.pack_sequences(spark, docs, sf_dir)
    assert rows(packed_df.filter("piece = 0"), "doc_id") == rows(docs, "doc_id")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, tmp_path, name, stage):
    sf_dir = write_corpus(tmp_path, [])
    assert rows(stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)) == []
