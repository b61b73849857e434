"""Skip-gram word vectors with negative sampling, learned from word numbers with array operations.

Texts are worked on some hundred words at a time.  All pairs of neighbouring words in them are
scored at once, and each word's step is scaled by what it has moved so far (AdaGrad), so frequent words stay stable.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Neighbouring words that are compared as one block, and words worked on at one time.
BLOCK = 16
STEP = 1024
# Random words set against each pair, and how many are drawn for all pairs of a step.
NEGATIVES = 5
DRAWN = 32
RATE = 0.3
# Texts averaged at one time.
TEXTS = 256


def known_words(texts: pa.Array, numbers: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """For each word that has a number, in order: which text it is from, and its number."""
    coded = pc.list_flatten(texts).dictionary_encode()
    found = np.array([numbers.get(w, -1) for w in coded.dictionary.to_pylist()] + [-1], np.int32)
    words = found[pc.fill_null(coded.indices, -1).to_numpy(zero_copy_only=False)]
    return pc.list_parent_indices(texts).to_numpy(zero_copy_only=False)[words >= 0], words[words >= 0]


def mean_vectors(texts: pa.Array, numbers: dict[str, int], vectors: np.ndarray) -> pa.Array:
    """Each text's mean over the vectors of its known words; zeros if it has none."""
    rows, words = known_words(texts, numbers)
    means = np.zeros((len(texts), vectors.shape[1]))
    for low in range(0, len(texts), TEXTS):
        a, b = np.searchsorted(rows, [low, low + TEXTS])
        starts = np.flatnonzero(np.diff(rows[a:b], prepend=-1))
        if len(starts):
            sizes = np.diff(np.append(starts, b - a))
            means[rows[a + starts]] = np.add.reduceat(vectors[words[a:b]], starts, dtype=np.float64) / sizes[:, None]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * vectors.shape[1], pa.int32()), means.ravel())


def _pulled(scores: np.ndarray) -> np.ndarray:
    """1 - sigmoid."""
    return 1 / (1 + np.exp(np.minimum(scores, 30)))


class SkipGram:
    """Two vectors per word, one as a word and one as a neighbour; a last row stands for no word."""

    def __init__(self, tables: np.ndarray, counts: np.ndarray, window: int, seed: tuple[int, ...]) -> None:
        self.tables = [np.vstack([t, np.zeros((1, t.shape[1]), np.float32)]) for t in tables]
        self.moved = [np.full(len(t), 1e-8, np.float32) for t in self.tables]
        self.uses = np.zeros(len(counts), np.int64)
        self.chances = np.cumsum(counts**0.75) / np.sum(counts**0.75)
        self.window, self.random = window, np.random.default_rng(seed)

    def _move(self, table: int, words: np.ndarray, steps: np.ndarray) -> None:
        order = np.argsort(words, kind="stable")
        ordered = words[order]
        first = np.flatnonzero(np.diff(ordered, prepend=-1))
        total, rows = np.add.reduceat(steps[order], first), ordered[first]
        self.moved[table][rows] += np.einsum("ij,ij->i", total, total) / total.shape[1]
        self.tables[table][rows] += total * (RATE / np.sqrt(self.moved[table][rows]))[:, None]

    def learn(self, texts: np.ndarray, words: np.ndarray) -> None:
        """One pass over words given by number, with the text that each is from."""
        self.uses += np.bincount(words, minlength=len(self.uses))
        for low in range(0, len(words), STEP):
            self._step(texts[low:low + STEP], words[low:low + STEP])

    def _step(self, texts: np.ndarray, words: np.ndarray) -> None:
        w, none = self.window, len(self.uses)
        blocks = -(-len(words) // BLOCK)
        edges = (w, blocks * BLOCK - len(words) + w)
        words, texts = np.pad(words, edges, constant_values=none), np.pad(texts, edges, constant_values=-1)
        near = np.arange(blocks)[:, None] * BLOCK + np.arange(BLOCK + 2 * w)
        own = near[:, w:w + BLOCK]
        # As in word2vec, each word looks at a random part of its window.
        reach = self.random.integers(1, w + 1, own.shape)[:, :, None]
        apart = np.abs(np.arange(BLOCK + 2 * w) - w - np.arange(BLOCK)[:, None])
        pairs = (apart > 0) & (apart <= reach) & (texts[own][:, :, None] == texts[near][:, None]) & (words[own] < none)[:, :, None]
        others = np.searchsorted(self.chances, self.random.random(DRAWN)).clip(max=none - 1)
        x, y, z = self.tables[0][words[own]], self.tables[1][words[near]], self.tables[1][others]
        flat = x.reshape(-1, x.shape[2])
        pull = pairs * _pulled(x @ y.transpose(0, 2, 1))
        push = _pulled(-(flat @ z.T)) * (pairs.sum(2).reshape(-1, 1) * np.float32(-NEGATIVES / DRAWN)).astype(np.float32)
        self._move(0, words[own].ravel(), (pull @ y).reshape(flat.shape) + push @ z)
        self._move(1, np.append(words[near], others), np.concatenate([(pull.transpose(0, 2, 1) @ x).reshape(-1, x.shape[2]), push.T @ flat]))
