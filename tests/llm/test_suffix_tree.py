import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_data_folder, rows
from tillstar.errors import InputError
from tillstar.llm.queries import language_model_scores
from tillstar.llm.suffix_tree import TreeSettings, fit_suffix_tree
from tillstar.llm.token_blocks import tokenize


def reference_tokenize(text: str | None) -> list[bytes]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b""]


class ReferenceSuffixTree:
    """Dictionary-based reference implementation that processes one token at a time."""

    def __init__(self, texts: list, settings: TreeSettings):
        self.settings = settings
        self.after = defaultdict(Counter)
        for text in texts:
            for word, history in self.positions(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][word] += 1
        self.total = {context: counts.total() for context, counts in self.after.items()}
        min_support = max(settings.min_count, settings.min_probability * self.total[()])
        self.states = {()}
        for context, counts in self.after.items():
            if context and self.total[context] >= min_support:
                gain = sum(
                    n
                    * math.log(
                        self.chance(w, context, 1) / self.chance(w, context[1:], 1)
                    )
                    for w, n in counts.items()
                )
                if gain >= settings.min_divergence * self.total[context]:
                    self.states |= {context[start:] for start in range(len(context))}

    def positions(self, text):
        words = [b"", *reference_tokenize(text)]
        depth = self.settings.max_depth
        return [
            (words[i], tuple(words[max(i - depth, 0) : i]))
            for i in range(1, len(words))
        ]

    def chance(self, word, context, leave_out=0):
        counts = self.after[context]
        settings = self.settings
        count = counts[word] - leave_out
        total = self.total[context] - leave_out
        if not context:
            return (count + 0.5) / (total + 0.5 * (len(counts) + 1))
        backoff_weight = settings.strength + settings.discount * (
            len(counts) - (leave_out and not count)
        )
        backoff_mass = backoff_weight * self.chance(word, context[1:], leave_out)
        return (max(count - settings.discount, 0) + backoff_mass) / (
            total + settings.strength
        )

    def row(self, doc_id, text):
        positions = self.positions(text)
        states = [
            max((h[i:] for i in range(9) if h[i:] in self.states), key=len)
            for _, h in positions
        ]
        return (
            doc_id,
            len(positions),
            sum(word in self.after[()] for word, _ in positions),
            self.total[()],
            sum(math.log10(self.chance(word, ())) for word, _ in positions),
            sum(
                math.log10(self.chance(w, state))
                for (w, _), state in zip(positions, states)
            ),
        )


def generate_phrases(seed: int, count: int) -> str:
    """Generate text where the word before "of the" predicts the word after, plus random filler."""
    rng = random.Random(seed)
    phrases = ["top of the hill", "end of the road", "red apple", *"abcdefgh"]
    return " ".join(rng.choices(phrases, k=count))


@pytest.mark.parametrize("block_bytes, shards", [(1 << 20, 1), (400, 3)])
def test_scores_match_reference_tree(spark, block_bytes, shards):
    texts = [generate_phrases(n, 60) for n in range(80)] + [
        generate_text(1, 30_000),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    input_rows = [*enumerate(texts), (3, texts[3]), (3, "same id"), (None, texts[0])]
    settings = TreeSettings(min_probability=5e-4)
    docs = with_clashing_columns(documents(spark, input_rows))
    corpus = tokenize(docs, F.col("doc_id") % 4 != 0, block_bytes=block_bytes)
    tree = fit_suffix_tree(corpus, settings, shards)

    reference = ReferenceSuffixTree(
        [text for doc_id, text in input_rows if doc_id is not None and doc_id % 4],
        settings,
    )
    assert (b"top", b"of", b"the") in reference.states and (
        b"a",
        b"b",
    ) not in reference.states
    assert tree.contexts.retained.sum() == len(reference.states)
    assert_same_rows(
        rows(tree.score(corpus)), [reference.row(*row) for row in input_rows]
    )


def test_estimates_model_size_before_fitting(spark):
    texts = [
        " ".join(map(str, range(start, start + 1000)))
        for start in range(0, 50_000, 500)
    ]
    corpus = tokenize(documents(spark, enumerate(texts)), block_bytes=50_000)
    assert corpus.word_pairs() == pytest.approx(50_500, rel=0.3)


def test_next_word_distributions_sum_to_one():
    reference = ReferenceSuffixTree(
        [generate_phrases(n, 60) for n in range(30)], TreeSettings()
    )
    for state in reference.states:
        total = sum(
            reference.chance(word, state) for word in [*reference.after[()], b"unknown"]
        )
        assert total == pytest.approx(1)


def test_scores_unseen_corpus_using_longest_matching_contexts(spark):
    tree = fit_suffix_tree(
        tokenize(documents(spark, [(n, generate_phrases(n, 80)) for n in range(60)]))
    )
    unseen_docs = documents(
        spark, enumerate(["top of the hill", "top of the road", "never seen words"])
    )
    (_, _, likely_score), (_, _, unlikely_score), (_, n_known, _) = rows(
        tree.score(tokenize(unseen_docs)), "doc_id", "n_known", "score"
    )
    assert likely_score > unlikely_score + 1 and n_known == 1


def test_handles_empty_corpora_and_rejects_invalid_settings(spark):
    corpus = tokenize(documents(spark, [(1, "a b")]), training=False)
    tree = fit_suffix_tree(corpus)
    assert rows(tree.score(corpus)) == [(1, 3, 0, 0, 0.0, 0.0)]
    empty_corpus = tokenize(documents(spark, []))
    assert rows(fit_suffix_tree(empty_corpus).score(empty_corpus)) == []
    with pytest.raises(InputError):
        fit_suffix_tree(corpus, TreeSettings(min_probability=0))


def test_query_matches_reference_tree_and_beats_unigrams_on_held_out_texts(spark):
    docs = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceSuffixTree(
        [text for doc_id, text in docs if doc_id not in held_out_ids], TreeSettings()
    )
    actual = rows(language_model_scores(spark, get_data_folder("sf0.001")))
    assert {row[0] for row in actual if row[1]} == held_out_ids
    assert_same_rows(
        [(doc_id, *rest) for doc_id, _, *rest in actual],
        [reference.row(*doc) for doc in docs],
    )
    assert sum(row[-1] - row[-2] for row in actual if row[1]) > 0
