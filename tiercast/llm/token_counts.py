"""Count the tokens of whole texts without encoding most of them.

A vocabulary string that the merges rebuild from its bytes is one token
wherever the split rule cuts it out.  ``lone_tokens`` proves this for every
string of the vocabulary, once and before any text is read.  Texts are then
split by the vocabulary's own rule; parts that are such strings count as one
token, and only the others go through the merges.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tiercast.llm.batches import raw, sums, with_text_columns
from tiercast.llm.encoding import load_tokenizer, words_of

FIELDS = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())]


def lone_tokens(tokenizer: str) -> frozenset[str]:
    """The vocabulary strings that encode alone as one token, in the
    vocabulary's byte alphabet."""
    model = load_tokenizer(tokenizer).model
    return frozenset(t for t in load_tokenizer(tokenizer).get_vocab(with_added_tokens=False) if len(model.tokenize(t)) == 1)


_KNOWN: dict[str, dict[bytes, int]] = {}


class Counter:
    """The number of tokens of each text; counts of up to ``most`` words are kept."""

    def __init__(self, path: str, lone: frozenset[str], most: int = 1_000_000):
        self.tokenizer, self.lone, self.most = load_tokenizer(path), lone, most
        self.split, self.merge = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model.tokenize
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Shared by the tasks of a worker.
        self.known = _KNOWN.setdefault(path, {})

    def word(self, word: str) -> int:
        if any(s in word for s in self.special):
            return len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return sum(1 if part in self.lone else len(self.merge(part)) for part, _ in self.split(word))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words, first = words_of(texts)
        distinct = words.dictionary.to_pylist()
        if len(self.known) + len(distinct) > self.most:
            self.known.clear()
        known = self.known
        for w in distinct:
            if w not in known:
                known[w] = self.word(w.decode())
        counts = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))
        return sums(counts[words.indices.to_numpy()], first)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", limit: int = 512, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) to ``docs``.

    Counts are those of the tokenizers library for the byte-level vocabulary
    file ``tokenizer``, without added begin or end tokens; the strings of its
    special tokens inside a text count as it counts them.  Null texts count as
    empty ones, with no tokens.  Columns of these three names are replaced.
    """
    lone = lone_tokens(tokenizer)

    def start():
        count = Counter(tokenizer, lone)

        def columns(texts):
            n = count(texts)
            return np.diff(raw(texts)[1]), n, n > limit

        return columns

    return with_text_columns(docs, text, FIELDS, start, keep)
