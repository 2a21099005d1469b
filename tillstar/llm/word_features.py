"""Word-level features for the toxicity network: hashed words and character n-grams."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm import arrays
from tillstar.llm.arrays import TokenizedTexts

_CHAR_NGRAM_LENGTHS = range(3, 7)
_SEPARATORS = string.punctuation.translate(str.maketrans("", "", "$*@")).encode()
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

# Log-likelihood ratio, in nats, that a feature must exceed to get a nonzero weight.
_CHANCE = 4.0


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase and split on whitespace and punctuation, except ``$*@``, which can mask letters."""
    data, offsets = arrays.get_binary_buffers(pc.utf8_lower(texts))
    normalized = arrays.make_binary_array(data.tobytes().translate(_TO_SPACES), offsets)
    return arrays.dictionary_encode_words(
        *arrays.split_words(normalized.view(pa.string()))
    )


class Features(NamedTuple):
    """Word hashes (``word``), flattened n-gram hashes (``runs``), n-grams per word (``sizes``)."""

    word: np.ndarray
    runs: np.ndarray
    sizes: np.ndarray


def extract_features(words: pa.Array) -> Features:
    """Hash words and their character n-grams. Boundary markers identify prefixes and suffixes."""
    code_points, lengths = arrays.to_code_points(
        pc.binary_join_element_wise("<", words, ">", "")
    )
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(
        len(code_points)
    )
    hashes = np.zeros(len(code_points), np.uint64)
    ngram_hashes = []
    for length in range(1, _CHAR_NGRAM_LENGTHS[-1] + 1):
        hashes = arrays.combine_hashes(hashes, np.roll(code_points, 1 - length))
        if length in _CHAR_NGRAM_LENGTHS:
            ngram_hashes.append(hashes)
    ngram_counts = sum(
        (lengths - length + 1).clip(min=0) for length in _CHAR_NGRAM_LENGTHS
    )
    in_bounds = remaining_chars[:, None] >= np.array(_CHAR_NGRAM_LENGTHS)
    return Features(
        arrays.hash_words(words),
        np.stack(ngram_hashes, axis=1)[in_bounds],
        ngram_counts,
    )


class FeatureWeights(NamedTuple):
    """Toxicity weights per feature. Features that do not indicate toxicity are omitted.

    ``strength`` has three rows: for clean training texts, toxic training texts and unseen texts.
    The training rows use leave-one-out counts to avoid target leakage, so the network learns how
    reliable the weights are on new texts. The last column is the zero weight of omitted features.
    """

    features: pd.Index
    strength: np.ndarray

    def of(self, hashes: np.ndarray, label: int | None) -> np.ndarray:
        return self.strength[2 if label is None else label][
            self.features.get_indexer(hashes)
        ]


def compute_feature_weights(
    clean: Sequence[TokenizedTexts], toxic: Sequence[TokenizedTexts]
) -> FeatureWeights:
    """Compute toxicity weights from each feature's document frequency in each class."""
    toxic_freqs = pd.Series(index=pd.Index([], np.uint64), dtype=np.int32)
    for counts in map(_document_frequencies, toxic):
        toxic_freqs = toxic_freqs.add(counts.sort_index(), fill_value=0).astype(
            np.int32
        )
    class_totals = [1, 1 + toxic_freqs.sum()]
    toxic_freqs = toxic_freqs[toxic_freqs > 1]
    n_toxic = toxic_freqs.to_numpy()
    n_clean = np.zeros(len(toxic_freqs))
    for counts in map(_document_frequencies, clean):
        indices = toxic_freqs.index.get_indexer(counts.index)
        n_clean[indices[indices >= 0]] += counts.to_numpy()[indices >= 0]
        class_totals[0] += counts.sum()
    cases = (
        (n_toxic, (n_clean - 1).clip(min=0)),
        (n_toxic - 1, n_clean),
        (n_toxic, n_clean),
    )
    weights = np.array(
        [_toxicity_weight(*case, class_totals[1] / sum(class_totals)) for case in cases]
    )
    is_informative = weights.max(axis=0) > 0.01
    padded = np.pad(weights[:, is_informative], ((0, 0), (0, 1)))
    return FeatureWeights(toxic_freqs.index[is_informative], padded.astype(np.float32))


def _document_frequencies(texts: TokenizedTexts) -> pd.Series:
    word_hashes, ngram_hashes, sizes = extract_features(texts.words)
    codes, hashes = pd.factorize(np.append(word_hashes, ngram_hashes))
    doc_tokens = arrays.sorted_distinct(
        arrays.sizes_to_segment_ids(texts.sizes) << 32 | texts.tokens
    )
    doc_bits = doc_tokens >> 32 << 32
    tokens = doc_tokens & 0xFFFFFFFF
    ngram_idx = len(word_hashes) + arrays.concat_ranges(
        arrays.sizes_to_offsets(sizes)[tokens], sizes[tokens]
    )
    doc_features = np.append(
        doc_bits | codes[tokens], np.repeat(doc_bits, sizes[tokens]) | codes[ngram_idx]
    )
    return pd.Series(
        np.bincount(arrays.sorted_distinct(doc_features) & 0xFFFFFFFF), hashes
    )


def _toxicity_weight(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Weight features by their toxic rate above the base rate and their log-likelihood ratio."""
    rate = (n_toxic / (n_toxic + n_clean)).clip(base_rate, 1 - 1e-9)
    llr = n_toxic * np.log(rate / base_rate) + n_clean * np.log(
        (1 - rate) / (1 - base_rate)
    )
    return ((rate - base_rate) / (1 - base_rate)) ** 2 * np.log1p(
        (llr - _CHANCE).clip(min=0)
    )
