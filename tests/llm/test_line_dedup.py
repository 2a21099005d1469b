import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_data_folder, rows
from tillstar.llm.line_dedup import OverlapThresholds, remove_repeated_blocks
from tillstar.llm.patience import align, find_common_blocks
from tillstar.llm.queries import without_repeated_blocks
from tillstar.llm.text_lines import lines_of, remove_spans
from tillstar.sources.tables import read_table

LINES_STRATEGY = st.lists(st.integers(0, 12), max_size=25)


def text(*parts: int | str) -> str:
    """Join parts with newlines, using each integer as the seed for a long generated line."""
    return "\n".join(
        part if isinstance(part, str) else generate_text(part, 12) for part in parts
    )


def paragraph(*sentences: int) -> str:
    return " ".join(
        f"{generate_text(seed, 12)[:69].strip():x<69}." for seed in sentences
    )


def cut(spark, texts, overlap=OverlapThresholds()) -> list[str]:
    result_df = remove_repeated_blocks(documents(spark, enumerate(texts)), overlap)
    return [deduped_text for _, deduped_text in rows(result_df, "doc_id", "text")]


@given(LINES_STRATEGY, LINES_STRATEGY)
def test_alignment_pairs_equal_lines_in_order(left, right):
    pairs = sorted(align(left, right).items())
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(j < next_j for (_, j), (_, next_j) in pairwise(pairs))


@given(LINES_STRATEGY, LINES_STRATEGY)
def test_common_blocks_are_contiguous_in_earlier_text_and_cover_all_shared_lines(
    later, earlier
):
    blocks = list(find_common_blocks(later, earlier))
    assert all(bytes(later[start:end]) in bytes(earlier) for start, end in blocks)
    covered_indices = [i for start, end in blocks for i in range(start, end)]
    assert covered_indices == [i for i, line in enumerate(later) if line in earlier]


def test_unique_lines_anchor_the_alignment():
    assert align([9, 0, 1, 0, 2, 8], [7, 2, 0, 0, 1, 0, 6]) in (
        {4: 1},
        {1: 3, 2: 4, 3: 5},
    )
    assert align([9, 1, 0, 2, 3, 8], [3, 0, 1, 0, 2, 6]) == {1: 2, 2: 3, 3: 4}


def test_removes_duplicate_blocks_from_later_document(spark):
    source = text(1, 2, "}", "", 3, 4, "ok")
    cases = [
        (source, source),
        (text(10, 2, "}", "", 3, 11), text(10, 11)),
        (text(4, 12, 1, 2, 13, 1, 2), text(12, 13)),
        (text(14, f"  {generate_text(1, 12)}\r", "", 15, "ok"), text(14, "", 15, "ok")),
        (source, ""),
        (text(16, 16, 17), text(16, 16, 17)),
        (text(10, 3, 17, 18), text(18)),
    ]
    texts, expected = zip(*cases)
    assert cut(spark, texts) == list(expected)


def test_removes_high_frequency_boilerplate_and_passages(spark, as_on_a_cluster):
    boilerplate = "Licensed under terms that everybody uses."
    passage = [f"short line number {n}" for n in range(15)]
    texts = [text(n, boilerplate, 1000 + n, *passage, 2000 + n) for n in range(150)]
    texts += [text(3000 + n, boilerplate) for n in range(10)]
    deduped = cut(spark, texts)
    assert deduped[0] == texts[0] and deduped[150:] == [
        text(3000 + n) for n in range(10)
    ]
    assert deduped[1:150] == [text(n, 1000 + n, 2000 + n) for n in range(1, 150)]


@pytest.mark.parametrize("holders", [30, 300])
def test_removes_short_block_regardless_of_document_frequency(spark, holders):
    shared_line, duplicate_doc = "a" * 50, "b" * 50
    texts = [text(n, shared_line, 1000 + n) for n in range(holders)]
    deduped = cut(spark, texts + [duplicate_doc] * holders)
    assert deduped[:holders] == [
        texts[0],
        *(text(n, 1000 + n) for n in range(1, holders)),
    ]
    assert deduped[holders:] == [duplicate_doc] + [""] * (holders - 1)


def test_wrapping_breaks_after_sentences_but_not_after_initials():
    first = "J. R. wrote this rather long sentence."
    second = "Who wrote this other one after it?"
    wrapped = lines_of(f"{first}  {second} \r\n\n一つ目。二つ目", wrapped=True)
    assert [content for *_, content in wrapped] == [first, second, "一つ目。", "二つ目"]


@given(st.text("ab \r\n", max_size=20), st.sets(st.integers(0, 10)))
def test_removing_whole_lines_preserves_other_lines(doc_text, selected_indices):
    spans = [
        line[:2]
        for i, line in enumerate(lines_of(doc_text, wrapped=False))
        if i in selected_indices
    ]
    removed_indices = {doc_text.count("\n", 0, start) for start, _ in spans}
    remaining_lines = [
        line for i, line in enumerate(doc_text.split("\n")) if i not in removed_indices
    ]
    assert remove_spans(doc_text, spans * 2) == (
        "\n".join(remaining_lines),
        len(removed_indices),
    )


def test_removes_inline_passage_but_keeps_single_repeated_sentence(spark):
    source = text(paragraph(1, 2, 3, 4), paragraph(5, 6))
    cases = [
        (source, source),
        (paragraph(10, 2, 3, 11), paragraph(10, 11)),
        (text(paragraph(12, 1, 2), 13), text(paragraph(12), 13)),
        (text(14, paragraph(3, 4, 15)), text(14, paragraph(15))),
        (text(16, paragraph(2, 3), 17), text(16, 17)),
        (paragraph(18, 4, 5, 6), paragraph(18)),
        (paragraph(19, 2, 20), paragraph(19, 2, 20)),
        (paragraph(19, 2, 20), ""),
    ]
    texts, expected = zip(*cases)
    assert cut(spark, texts) == list(expected)


def test_removes_blocks_copied_from_many_source_documents(spark):
    sources = [text(n, 10_000 + n) for n in range(3000)]
    combined_doc = text(*(part for n in range(3000) for part in (n, 20_000 + n)))
    assert cut(spark, [*sources, combined_doc]) == [
        *sources,
        text(*range(20_000, 23_000)),
    ]


def test_block_extends_across_lines_first_seen_in_other_documents(spark):
    items = [f"item {n}" for n in range(300)]
    listing = text(*items[:150], 1, *items[150:])
    assert cut(spark, [*items, listing, listing]) == [*items, listing, ""]


def test_removes_block_whose_parts_were_all_first_seen_in_other_documents(spark):
    items = [f"item {n}" for n in range(300)]
    originals = [
        *items,
        *map(paragraph, range(5)),
        text(*items),
        paragraph(10, *range(5), 11),
    ]
    duplicates = [text(*items), paragraph(12, *range(5), 13)]
    assert cut(spark, originals + duplicates) == [*originals, "", paragraph(12, 13)]


def test_block_deduplication_matches_brute_force(spark, as_on_a_cluster):
    rng = random.Random(0)
    fragments = [
        letter * size + "\n" for letter in "abc" for size in (1, 8, 14, 28, 29)
    ]
    fragments += [letter * size + ". " for letter in "de" for size in (24, 48, 70)] + [
        "一つ目。"
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    seen, expected = set(), []
    for doc_text in texts:
        blocks = []
        for wrapped in (False, True):
            lines = lines_of(doc_text, wrapped)
            for start, end in combinations(range(len(lines) + 1), 2):
                block = [content for *_, content in lines[start:end]]
                if sum(
                    len(line) + 1 for line in block
                ) >= OverlapThresholds().shortest_block(wrapped):
                    blocks.append(
                        ((wrapped, *block), (lines[start][0], lines[end - 1][1]))
                    )
        expected.append(
            remove_spans(doc_text, [span for block, span in blocks if block in seen])[0]
        )
        seen.update(block for block, _ in blocks)
    assert cut(spark, texts) == expected


def test_preserves_edge_case_rows_and_extra_columns(spark):
    long_text = text(*range(5000))
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (50, long_text),
        (None, long_text),
        (60, text(7000)),
    ]
    docs = documents(
        spark,
        [*unchanged, (60, text(6000, 4998, 4999)), (61, long_text), (61, long_text)],
    )
    docs = with_clashing_columns(docs).withColumn("removed_lines", F.lit("replaced"))
    result_df = remove_repeated_blocks(docs)
    assert result_df.columns == [*docs.columns, "removed_blocks"]
    changed = [(60, text(6000), 2), (61, "", 5000), (61, "", 5000)]
    actual = rows(result_df, "doc_id", "text", "removed_lines")
    assert_same_rows(actual, [(*row, 0) for row in unchanged] + changed)
    partial_duplicate_df = result_df.filter("removed_lines = 2")
    span = len(text(6000)) + 1, len(text(6000, 4998, 4999))
    assert rows(partial_duplicate_df, "removed_blocks", "row") == [
        ([(1, 2, 50, *span)], "row")
    ]
    assert cut(spark, []) == []


def test_whole_line_mode_removes_only_previously_seen_lines(spark):
    original_lines = {
        row["doc_id"]: row["text"].split("\n") for row in read_sample_rows("documents")
    }
    seen, removed_count = set(), 0
    docs = read_table(spark, get_data_folder("sf0.001"), "documents")
    result_df = remove_repeated_blocks(docs, OverlapThresholds(inline_chars=None))
    for doc_id, deduped_text in rows(result_df, "doc_id", "text"):
        removed_lines = Counter(original_lines[doc_id]) - Counter(
            deduped_text.split("\n")
        )
        assert seen >= {line.strip() for line in removed_lines if line.strip()}
        assert not any(
            len(line) >= 100 and line in seen for line in deduped_text.split("\n")
        )
        seen.update(line.strip() for line in original_lines.pop(doc_id))
        removed_count += removed_lines.total()
    assert removed_count and not original_lines


def test_query_removes_only_previously_seen_blocks(spark):
    original_texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows("documents", "sf0.01")
    }
    actual = rows(without_repeated_blocks(spark, get_data_folder("sf0.01")))
    assert len(actual) == len(original_texts) and any(blocks for *_, blocks in actual)
    seen_by_mode = {False: set(), True: set()}
    for doc_id, deduped_text, _, blocks in actual:
        chars = list(original_texts[doc_id])
        for *_, source_id, start, end in blocks:
            repeated_text = " ".join(original_texts[doc_id][start:end].split())
            assert source_id < doc_id and repeated_text in " ".join(
                original_texts[source_id].split()
            )
            chars[start:end] = " " * (end - start)
        assert deduped_text.split() == "".join(chars).split() and (
            blocks or deduped_text == original_texts[doc_id]
        )
        for wrapped, seen in seen_by_mode.items():
            assert not any(
                len(line) >= 100 and line in seen
                for *_, line in lines_of(deduped_text, wrapped)
            )
            seen.update(line for *_, line in lines_of(original_texts[doc_id], wrapped))
