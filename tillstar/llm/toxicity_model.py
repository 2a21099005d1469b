"""Toxicity classifier: a recurrent network over sliding windows of words.

Labels apply to whole texts rather than windows (multiple-instance learning), so training alternates
between selecting each text's top-scoring window and fitting to it. Window scores are max-pooled,
with a learned correction if isolated high scores in long texts tend to be false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from tillstar.llm import arrays, recurrent
from tillstar.llm.arrays import TokenizedTexts
from tillstar.llm.word_features import (
    FeatureWeights,
    Features,
    extract_features,
    tokenize_words,
    compute_feature_weights,
)

_WINDOW_BATCH_SIZE = 512
_WORD_BATCH_SIZE = 4096

# Besides its two embeddings, a word's input has three feature-weight statistics and a bias term.
_NUM_POOLING_FEATURES = 4

# Prior pooling weights (pure max pooling) and the strength of L2 regularization towards them.
_WORST_ONLY, _FIRMNESS = (1.0, 0.0, 0.0, 0.0), 4.0


@dataclass(frozen=True)
class NetworkSettings:
    """Model hyperparameters. Windows of ``window`` words start every ``stride`` words.

    Words and character n-grams each have ``buckets`` hashed embeddings of dimension ``width``. Each
    of the ``epochs`` reselects windows and runs ``steps`` gradient steps on ``batch`` windows per
    class. Embedding ``noise`` keeps the network from memorizing texts by their rare words, and a
    fraction of the windows is ``cropped`` so that training also covers short texts.
    """

    window: int = 32
    stride: int = 24
    hidden: int = 12
    width: int = 6
    buckets: int = 1 << 16
    epochs: int = 2
    steps: int = 120
    batch: int = 32
    rate: float = 0.02
    embedding_rate: float = 0.5
    noise: float = 0.2
    cropped: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier weights, totalling a few megabytes regardless of corpus size."""

    settings: NetworkSettings
    evidence: FeatureWeights
    word_vectors: np.ndarray
    run_vectors: np.ndarray
    weights: recurrent.Weights
    pooling: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        tokenized = tokenize_words(texts)
        return np.where(
            tokenized.sizes > 0,
            recurrent.sigmoid(self.summary(tokenized) @ self.pooling),
            0.0,
        )

    def summary(self, texts: TokenizedTexts, label: int | None = None) -> np.ndarray:
        windows, counts = self.windows(texts)
        return _build_pooling_features(
            self.logits(self.word_inputs(texts.words, label), windows), counts
        )

    def windows(self, texts: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return all windows as token rows padded with -1, and the window count for each text."""
        size = self.settings.window
        stride = self.settings.stride
        last_start = (texts.sizes - size).clip(min=0)
        counts = -(-last_start // stride) + 1
        text_ids = arrays.sizes_to_segment_ids(counts)
        offsets = arrays.sizes_to_offsets(texts.sizes)
        starts = offsets[text_ids] + np.minimum(
            arrays.concat_ranges(0, counts) * stride, last_start[text_ids]
        )
        indices = starts[:, None] + np.arange(size)
        indices[indices >= offsets[text_ids + 1, None]] = -1
        return np.append(texts.tokens, np.int32(-1))[indices], counts

    def word_inputs(self, words: pa.Array, label: int | None = None) -> np.ndarray:
        """Return one input row per word, followed by a row of zeros for padding."""
        batches = [
            self.inputs(
                extract_features(words[start : start + _WORD_BATCH_SIZE]), label
            )
            for start in range(0, len(words), _WORD_BATCH_SIZE)
        ]
        return np.vstack(
            [
                *batches,
                np.zeros(_NUM_POOLING_FEATURES + 2 * self.settings.width, np.float32),
            ]
        )

    def inputs(self, features: Features, label: int | None) -> np.ndarray:
        starts = arrays.sizes_to_offsets(features.sizes)[:-1]
        sizes = features.sizes.astype(np.float32)
        ngram_weights = self.evidence.of(features.runs, label)
        buckets = self.bucket(features.runs)
        return np.column_stack(
            [
                self.evidence.of(features.word, label),
                np.maximum.reduceat(ngram_weights, starts),
                np.add.reduceat(ngram_weights, starts) / np.sqrt(sizes),
                np.ones_like(sizes),
                *self.word_vectors[:, self.bucket(features.word)],
                *(
                    np.add.reduceat(row[buckets], starts) / sizes
                    for row in self.run_vectors
                ),
            ]
        )

    def logits(self, word_inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.array_split(windows, len(windows) // _WINDOW_BATCH_SIZE + 1)
        return np.concatenate(
            [
                recurrent.logits(self.weights, word_inputs[x.T].mT, x.T >= 0)
                for x in batches
            ]
        )

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.int64) & 0xFFFFFFFF) * self.settings.buckets >> 32


def train(
    clean: Sequence[TokenizedTexts],
    toxic: Sequence[TokenizedTexts],
    settings: NetworkSettings,
) -> ToxicityModel:
    """Fit a model on tokenized chunks. Return an untrained model if either class is empty."""
    rng = np.random.default_rng(settings.seed)
    model = ToxicityModel(
        settings,
        compute_feature_weights(clean, toxic),
        *np.zeros((2, settings.width, settings.buckets), np.float32),
        recurrent.initialize_weights(
            _NUM_POOLING_FEATURES + 2 * settings.width, settings.hidden, rng
        ),
        np.array(_WORST_ONLY),
    )
    if not clean or not toxic:
        return model
    optimizer = recurrent.Adam(model.weights)
    for epoch in range(settings.epochs):
        examples = [
            pa.concat_arrays(
                [
                    _select_most_toxic_windows(model, x, label, epoch > 0, rng)
                    for x in chunks
                ]
            )
            for label, chunks in enumerate((clean, toxic))
        ]
        for step in range(settings.steps):
            batch = [
                x.take(rng.integers(len(x), size=settings.batch)) for x in examples
            ]
            lr_scale = 1 - (epoch + step / settings.steps) / settings.epochs
            _train_step(model, optimizer, batch, lr_scale, rng)
    pooling_features = [
        np.vstack([model.summary(texts, label) for texts in chunks])
        for label, chunks in enumerate((clean, toxic))
    ]
    return replace(model, pooling=_fit_pooling(*pooling_features))


def _build_pooling_features(logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each text's max logit, max non-adjacent logit, log window count and bias term."""
    starts = arrays.sizes_to_offsets(counts)[:-1]
    text_ids = arrays.sizes_to_segment_ids(counts)
    top_indices = _highest(logits, counts)
    non_adjacent = np.abs(np.arange(len(logits)) - top_indices[text_ids]) > 1
    second_logits = np.maximum.reduceat(np.where(non_adjacent, logits, -np.inf), starts)
    second_logits = np.where(
        np.isinf(second_logits), logits[top_indices], second_logits
    )
    return np.column_stack(
        [logits[top_indices], second_logits, np.log(counts), np.ones(len(counts))]
    )


def _highest(scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.lexsort((scores, arrays.sizes_to_segment_ids(counts)))[
        np.cumsum(counts) - 1
    ]


def _fit_pooling(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit the pooling weights by regularized logistic regression, using Newton's method."""
    features = np.vstack([clean, toxic])
    labels = np.repeat([0, 1], [len(clean), len(toxic)])
    weights = np.array(_WORST_ONLY)
    for _ in range(40):
        probs = recurrent.sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + _FIRMNESS * (weights - _WORST_ONLY)
        hessian = features.T * (probs * (1 - probs)) @ features + _FIRMNESS * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, 5 * np.abs(step).max())
    return weights


def _select_most_toxic_windows(
    model: ToxicityModel,
    texts: TokenizedTexts,
    label: int,
    is_trained: bool,
    rng: np.random.Generator,
) -> pa.Array:
    """Return the words of each text's top window, ranked by feature weight before training."""
    (windows, counts), inputs = model.windows(texts), model.word_inputs(
        texts.words, label
    )
    word_scores = inputs[:, : _NUM_POOLING_FEATURES - 1].sum(axis=1)
    scores = (
        model.logits(inputs, windows)
        if is_trained
        else word_scores[windows].max(axis=1)
    )
    top_windows = windows[_highest(scores, counts)]

    peak_distance = np.abs(
        np.arange(model.settings.window)
        - word_scores[top_windows].argmax(axis=1, keepdims=True)
    )
    uncropped = rng.random((len(top_windows), 1)) >= model.settings.cropped
    keep_mask = (top_windows >= 0) & (
        uncropped | (peak_distance < rng.geometric(0.3, (len(top_windows), 1)))
    )
    return arrays.make_list_array(
        texts.words.take(top_windows[keep_mask]), keep_mask.sum(axis=1)
    )


def _train_step(
    model: ToxicityModel,
    optimizer: recurrent.Adam,
    batch: list[pa.Array],
    lr_scale: float,
    rng: np.random.Generator,
) -> None:
    """Run one gradient step on a mini-batch of clean and toxic windows."""
    settings = model.settings
    features = [extract_features(windows.flatten()) for windows in batch]
    sizes = np.concatenate([windows.value_lengths().to_numpy() for windows in batch])
    timesteps = arrays.concat_ranges(0, sizes)
    window_ids = arrays.sizes_to_segment_ids(sizes)
    word_inputs = np.vstack(
        [model.inputs(x, label) for label, x in enumerate(features)]
    )
    word_inputs[:, _NUM_POOLING_FEATURES:] += rng.normal(
        0, settings.noise, (len(word_inputs), 2 * settings.width)
    )
    inputs = np.zeros((settings.window, word_inputs.shape[1], len(sizes)), np.float32)
    inputs[timesteps, :, window_ids] = word_inputs
    token_mask = np.arange(settings.window)[:, None] < sizes
    targets = np.repeat(np.float32([0, 1]), settings.batch)

    weight_grads, input_grads = recurrent.compute_gradients(
        model.weights, inputs, token_mask, targets
    )
    optimizer.step(weight_grads, lr_scale * settings.rate)
    word_hashes, ngram_hashes, ngram_counts = map(np.concatenate, zip(*features))
    updates = (
        -lr_scale
        * settings.embedding_rate
        * input_grads[timesteps, _NUM_POOLING_FEATURES:, window_ids].T
    )
    word_buckets = model.bucket(word_hashes)
    ngram_buckets = model.bucket(ngram_hashes)
    for row, update in zip(model.word_vectors, updates):
        np.add.at(row, word_buckets, update)
    for row, update in zip(model.run_vectors, updates[settings.width :]):
        np.add.at(row, ngram_buckets, np.repeat(update, ngram_counts))
