"""The shape of a probabilistic suffix tree, and the arithmetic that tasks do with it.

A context is the run of tokens just before a position; its parent lacks the oldest of them, and
node 0 is the empty context. The end of the document before serves as the start of a document, and
no context reaches further back. Contexts are known by 64-bit hashes, words by their text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from tillstar.llm.arrays import (
    TokenizedTexts,
    hash_words,
    combine_hashes,
    sizes_to_offsets,
    find_run_starts,
)
from tillstar.llm.token_blocks import Counts, count_pairs

ROOT = 0


def count_frequent_contexts(
    hashes: np.ndarray, is_end: np.ndarray, max_depth: int, share: float
) -> Iterator[pa.RecordBatch]:
    """Count the contexts that precede more than ``share`` of a run of hashed tokens."""
    at = np.arange(len(hashes))
    key = np.zeros(len(hashes), np.uint64)
    for depth in range(1, max_depth + 1):
        shorter = key
        key = combine_hashes(key, hashes[at - depth])
        which, keys = pd.factorize(key)
        times = np.bincount(which)
        parents = np.empty_like(keys)
        parents[which] = shorter
        often = times > share * len(hashes)
        found = (
            keys.view(np.int64),
            parents.view(np.int64),
            np.full(len(keys), depth),
            times,
        )
        yield pa.record_batch(
            [x[often] for x in found], ["key", "parent", "depth", "times"]
        )
        goes_on = often[which] & ~is_end[at - depth]
        at, key = at[goes_on], key[goes_on]


@dataclass(frozen=True)
class Contexts:
    """One entry per node, parents first: how many tokens and how many distinct words follow it."""

    keys: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    retained: np.ndarray
    shards: int
    discount: float
    strength: float
    tokens: np.ndarray | None = None
    followers: np.ndarray | None = None

    def sharded_pairs(self, block: TokenizedTexts) -> Iterator[tuple[int, Counts]]:
        """Count each token of a block under every retained context that precedes it."""
        hashes = hash_words(block.words)
        pairs = self._pairs(block, self._paths(block, hashes))
        return (
            (shard, pairs.part(entries))
            for shard, entries in self._by_shard(pairs, hashes)
        )

    def _by_shard(
        self, counts: Counts, hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """The shards in ascending order, each with the positions of its entries.

        A word's entries share a shard, so that it is spelled out only once. Those of a frequent
        word are spread by the word before, which still keeps contexts beside their parents.
        """
        spread = self._word_nodes(hashes)[counts.word] >= 0
        home = (hashes % np.uint64(self.shards)).astype(np.int64)[counts.word]
        shard = (home + spread * self._branch[counts.context]) % self.shards
        order = np.argsort(shard.astype(np.min_scalar_type(self.shards)), kind="stable")
        starts = find_run_starts(shard[order])
        return zip(shard[order[starts]].tolist(), np.split(order, starts[1:]))

    def sizes(self, shard: Counts) -> np.ndarray:
        """A shard's part of ``tokens`` and ``followers``."""
        nodes = len(self.keys)
        return np.stack(
            [np.bincount(shard.context, x, nodes) for x in (shard.times, None)], axis=1
        )

    def gains(self, shard: Counts) -> np.ndarray:
        """A shard's part of the log-likelihood that each context gains over its parent.

        Each occurrence is predicted with itself left out. Otherwise any rare context would seem to
        diverge, merely because few of all words have had the chance to follow it.
        """
        # A word occurs as often as it precedes something, so a spread word's count is at hand.
        node = self._word_nodes(hash_words(shard.words))[shard.word]
        overall = np.where(
            node >= 0, self.tokens[node], shard.times[shard.find(shard.word, ROOT)]
        )
        chance = self._unigram(overall - 1, self.tokens[ROOT] - 1)
        gain = np.zeros(len(self.keys))
        for depth in range(1, self.depth[-1] + 1):
            at = np.flatnonzero(self.depth[shard.context] == depth)
            context = shard.context[at]
            times = shard.times[at]
            before = chance[
                at if depth == 1 else shard.find(shard.word[at], self.parent[context])
            ]
            followers = self.followers[context] - (times == 1)
            chance[at] = self._smoothed(
                times - 1, self.tokens[context] - 1, followers, before
            )
            gain += np.bincount(context, times * np.log(chance[at] / before), len(gain))
        return gain[:, None]

    def score(self, block: TokenizedTexts, answers: np.ndarray) -> list[np.ndarray]:
        """Per document: known tokens, log10 probability under the root, and under the tree.

        ``answers`` are the trained counts of the block's :meth:`sharded_pairs`, in their order.
        """
        hashes = hash_words(block.words)
        paths = self._paths(block, hashes)
        asked = self._pairs(block, paths)
        trained = np.empty_like(answers)
        trained[
            np.concatenate([entries for _, entries in self._by_shard(asked, hashes)])
        ] = answers
        overall = trained[asked.context == ROOT][block.tokens]
        base = self._unigram(overall, self.tokens[ROOT])
        chance = base.copy()
        for at, node in paths[1:]:
            times = trained[asked.find(block.tokens[at], node)]
            chance[at] = self._smoothed(
                times, self.tokens[node], self.followers[node], chance[at]
            )
        per_token = (overall > 0).astype(np.int64), np.log10(base), np.log10(chance)
        return [
            np.add.reduceat(x, sizes_to_offsets(block.sizes)[:-1]) for x in per_token
        ]

    def _paths(
        self, block: TokenizedTexts, hashes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Descend from the root to each token's longest context: positions and nodes by depth."""
        retained = np.append(self.retained, False)
        has_children = np.zeros(len(self.keys), bool)
        has_children[self.parent[self.retained]] = True
        at = np.arange(len(block.tokens))
        levels = [(at, np.full(len(at), ROOT))]
        node = np.roll(self._word_nodes(hashes)[block.tokens], 1)
        while len(found := np.flatnonzero(retained[node])):
            at, node = at[found], node[found]
            levels.append((at, node))
            goes_on = np.flatnonzero(has_children[node])
            at, node = at[goes_on], node[goes_on]
            older = hashes[block.tokens[at - len(levels)]]
            node = self._index.get_indexer(combine_hashes(self.keys[node], older))
        return levels

    @staticmethod
    def _pairs(
        block: TokenizedTexts, paths: list[tuple[np.ndarray, np.ndarray]]
    ) -> Counts:
        at, node = map(np.concatenate, zip(*paths))
        return count_pairs(block.words, block.tokens[at], node)

    def _unigram(self, times: np.ndarray, tokens: float) -> np.ndarray:
        return (times + 0.5) / (tokens + 0.5 * (self.followers[ROOT] + 1))

    def _smoothed(
        self,
        times: np.ndarray,
        tokens: np.ndarray,
        followers: np.ndarray,
        in_parent: np.ndarray,
    ) -> np.ndarray:
        inherited = (self.strength + self.discount * followers) * in_parent
        return (np.maximum(times - self.discount, 0) + inherited) / (
            tokens + self.strength
        )

    def _word_nodes(self, hashes: np.ndarray) -> np.ndarray:
        """The context that consists of each word alone, or -1."""
        return self._index.get_indexer(combine_hashes(self.keys[ROOT], hashes))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    @cached_property
    def _branch(self) -> np.ndarray:
        """The child of the root under which each node lies."""
        branch = np.arange(len(self.keys))
        while (deep := self.depth[branch] > 1).any():
            branch[deep] = self.parent[branch[deep]]
        return branch
