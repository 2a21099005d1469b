"""Tests for the toxicity classifier. The toxic words in this file are fictional."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import get_data_folder, get_physical_plan, rows
from tillstar.llm import recurrent
from tillstar.llm.queries import toxicity_scores
from tillstar.llm.toxicity import SampleLimits, drop_toxic, fit_toxicity, score_toxicity
from tillstar.llm.word_features import tokenize_words

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ["grobnak", "grobnaks", "grobnaking", "fizzwit", "fizzwitted"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(n, 80) if n % 5 else generate_toxic_text(n) for n in range(500)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(500)]
    near_duplicates = [
        (n, f"{generate_toxic_text(0)} bystander {n}") for n in range(500, 800)
    ]
    edge_cases = [(None, texts[0]), (900, None), (901, "x"), (1, texts[1])]
    docs = [*enumerate(texts), *near_duplicates, *edge_cases]
    labels += [(n, 1) for n, _ in near_duplicates]
    labels += [(None, 1), (900, 1), (901, None), (999, 1), (0, 0)]
    training_dfs = documents(spark, docs), table(spark, labels, LABELS_SCHEMA)
    return fit_toxicity(*map(with_clashing_columns, training_dfs))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.initialize_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    targets = np.array([0.0, 1.0])
    mask = np.arange(5)[:, None] < [5, 3]

    def compute_loss() -> float:
        logits = recurrent.logits(weights, inputs, mask)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    weight_grads, input_grads = recurrent.compute_gradients(
        weights, inputs, mask, targets
    )
    for values, grad in [
        (inputs, input_grads),
        *((weights[k], weight_grads[k]) for k in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[index], abs=1e-5
            )
            values[index] -= 1e-7


@pytest.mark.parametrize("size", [1, 31, 32, 33, 56, 57, 500])
def test_windows_overlap_and_cover_every_word(model, size):
    windows, _ = model.windows(
        tokenize_words(pa.array([" ".join(map(str, range(size)))]))
    )
    assert set(windows.ravel()) - {-1} == set(range(size))
    assert all(
        set(previous) & set(current) for previous, current in zip(windows, windows[1:])
    )


def test_detects_toxic_words_at_any_position_and_in_unseen_forms(model):
    long_text = generate_text(7000, 100_000)
    toxic_texts = [
        generate_toxic_text(7001),
        f"{long_text} Fizzwit, grobnak!",
        f"{generate_text(7002, 20)} grobnakish fizzwits",
    ]
    assert (model.score(pa.array(toxic_texts)) >= 0.7).all()
    assert (
        model.score(pa.array([long_text, generate_text(7003, 50), "a bystander"])) < 0.7
    ).all()


def test_batch_scores_match_individual_scores(model):
    texts = [generate_toxic_text(1), "", generate_text(2, 5), generate_text(3, 900)]
    individual_scores = [model.score(pa.array([text]))[0] for text in texts]
    assert model.score(pa.array(texts)) == pytest.approx(individual_scores, abs=1e-5)


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    clean_texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    docs = with_clashing_columns(
        documents(
            spark, [(None, text) for text in [*clean_texts, generate_toxic_text(9)]]
        )
    )
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert scores[:4] == [0, 0, 0, 0] and all(0 <= score <= 1 for score in scores)
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.collect() == docs.collect()[
        :-1
    ] and "Exchange" not in get_physical_plan(filtered_df)
    assert rows(score_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    "labels, bound",
    [
        ([], SampleLimits()),
        ([(1, 1)], SampleLimits()),
        ([(1, 1), (2, 0)], SampleLimits(text_bytes=3)),
    ],
)
def test_model_stays_untrained_when_a_class_is_missing(spark, labels, bound):
    docs = documents(spark, [(1, "grobnak"), (2, "fine")])
    untrained = fit_toxicity(docs, table(spark, labels, LABELS_SCHEMA), bound)
    assert untrained.score(pa.array(["grobnak", ""])).tolist() == [0.5, 0]


def test_query_meets_recall_and_precision_thresholds_on_held_out_labels(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    actual = rows(toxicity_scores(spark, get_data_folder("sf0.1")))
    assert all(predicted == (score >= 0.7) for *_, score, predicted in actual)
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in actual
        if held_out and doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) >= 0.9
        and true_pos / (true_pos + false_pos) >= 0.95
    )
