"""A text classifier over parts of words, in the manner of fastText.

A word's vector is the mean of the vectors of its character n-grams, a text's
vector the mean of its words', and a linear softmax gives the two classes.
Vectors and softmax are trained together.  A misspelt or inflected word that
no training text has still shares most n-grams with words that were there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiercast.llm.batches import raw, slices, spread

BUCKETS = 1 << 18
SIZES = (3, 4, 5, 6)
_EDGES = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))


def words_in(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words in lower case without punctuation at their ends, and the number
    of the first word of each text."""
    lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = lists.flatten().dictionary_encode()
    return pa.DictionaryArray.from_arrays(words.indices, pc.utf8_trim(words.dictionary, _EDGES)), lists.offsets.to_numpy().astype(np.int64)


def ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word and the bucket of every n-gram of ``words``, by UTF-8 bytes,
    with a mark at each end of a word; sorted by word."""
    data, ends = raw(pc.binary_join_element_wise("<", words, ">", ""))
    owner = np.repeat(np.arange(len(words)), np.diff(ends))
    left = ends[1:][owner] - np.arange(len(data))
    values, found = data.astype(np.uint64) + np.uint64(1), []
    h = np.zeros(len(data), np.uint64)
    for n in range(1, max(SIZES) + 1):
        h[: len(data) - n + 1] = h[: len(data) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + values[n - 1 :]
        if n in SIZES:
            at = np.flatnonzero(left >= n)
            found.append((owner[at], (h[at] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(46)))
    words_of, buckets = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(words_of, kind="stable")
    return words_of[order], buckets[order].astype(np.int64)


@dataclass
class SubwordClassifier:
    """What each n-gram bucket adds to the log odds of class 1, and what all
    texts start with."""

    weights: np.ndarray
    bias: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """The probability of class 1 for each text, a few texts at a time:
        the n-grams of their words take up to 200 times their bytes."""
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 1 << 19)
        return np.concatenate([np.zeros(0), *(self._score(part.column("text")) for part in parts)])

    def _score(self, texts: pa.Array) -> np.ndarray:
        words, first = words_in(texts)
        owner, bucket = ngrams(words.dictionary)
        known = len(words.dictionary)
        word = np.bincount(owner, self.weights[bucket], known) / np.maximum(np.bincount(owner, minlength=known), 1)
        total = np.concatenate([[0.0], np.cumsum(word[words.indices.to_numpy()])])[first]
        odds = np.diff(total) / np.maximum(np.diff(first), 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def _blocks(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """The n-grams of a few texts at a time: which texts, and for each n-gram
    of each of their words the text, the bucket and the part of the text's
    mean that it has."""
    start = 0
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 1 << 18):
        words, first = words_in(part.column("text"))
        owner, bucket = ngrams(words.dictionary)
        begins = np.searchsorted(owner, np.arange(len(words.dictionary) + 1))
        size = len(words.dictionary) or 1
        pairs, times = np.unique(np.repeat(np.arange(len(part)), np.diff(first)) * size + words.indices.to_numpy(), return_counts=True)
        text, word = pairs // size, pairs % size
        lengths = np.diff(begins)[word]
        share = times / np.diff(first)[text] / np.maximum(lengths, 1)
        yield slice(start, start + len(part)), np.repeat(text, lengths), spread(bucket, begins[word], lengths), np.repeat(share, lengths)
        start += len(part)


def telling(texts: pa.Array, labels: np.ndarray, least: float, most: int) -> np.ndarray:
    """The buckets that go with a class: among the texts that hold such an
    n-gram, class 1 is ``least`` standard deviations or more from its share in
    all texts.  The ``most`` telling ones at most."""
    held, ones = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for rows, text, bucket, _ in _blocks(texts):
        pairs = np.unique(text * BUCKETS + bucket)
        held += np.bincount(pairs % BUCKETS, minlength=BUCKETS)
        ones += np.bincount(pairs % BUCKETS, labels[rows][pairs // BUCKETS], BUCKETS)
    share = labels.mean()
    apart = np.abs(ones - held * share) / np.sqrt(np.maximum(held, 1) * share * (1 - share))
    best = np.argsort(-apart, kind="stable")[:most]
    return np.sort(best[apart[best] >= least])


def train(
    texts: pa.Array, labels: np.ndarray, size: int = 8, steps: int = 200, rate: float = 0.05, gain: float = 100.0, decay: float = 1e-6, least: float = 4.0, most: int = 2048
) -> SubwordClassifier:
    """Fit n-gram vectors of ``size`` numbers and the softmax to ``labels``.

    ``gain`` scales the mean, in which a few telling words are far between.
    Only n-grams that go with a class (``telling``) get a vector; the vectors
    of the others would learn the training texts by heart, and stay zero.
    Without texts of both classes every text gets the share of class 1 (one
    half without any texts).
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    if not 0 < labels.sum() < len(labels):
        return SubwordClassifier(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    used = telling(texts, labels, least, most)
    column = np.full(BUCKETS, -1)
    column[used] = np.arange(len(used))
    # What each bucket's vector counts for in each text's mean.
    parts_of = np.zeros((len(texts), len(used)), np.float32)
    for rows, text, bucket, part in _blocks(texts):
        known = column[bucket] >= 0
        at = text[known] * len(used) + column[bucket[known]]
        parts_of[rows] = gain * np.bincount(at, part[known], (rows.stop - rows.start) * len(used)).reshape(-1, len(used))

    pick = np.random.default_rng(0)
    start = np.log([1 - share, share]).astype(np.float32)
    fitted = [pick.normal(0, 0.01, (len(used), size)).astype(np.float32), pick.normal(0, 0.1, (size, 2)).astype(np.float32), start]
    means, squares = ([np.zeros_like(p) for p in fitted] for _ in range(2))
    truth = np.eye(2, dtype=np.float32)[labels]
    for step in range(1, steps + 1):
        vectors, softmax, start = fitted
        text = parts_of @ vectors
        scores = text @ softmax + start
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (scores / scores.sum(axis=1, keepdims=True) - truth) / len(labels)
        slopes = [parts_of.T @ (error @ softmax.T) + decay * vectors, text.T @ error + decay * softmax, error.sum(axis=0)]
        for p, slope, mean, square in zip(fitted, slopes, means, squares):  # Adam
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    vectors, softmax, start = fitted
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = vectors @ (softmax[:, 1] - softmax[:, 0]) * gain
    return SubwordClassifier(weights, float(start[1] - start[0]))
