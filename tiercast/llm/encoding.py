"""Encode texts with a public vocabulary, each distinct word once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tiercast.llm.batches import cut, joined, raw, safe_cuts, spread


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a ``.json`` file, without truncation or padding."""
    # Spark gives a task one core; the library would start a thread for each.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The texts cut into words that are encoded alone, with the white space
    before them, and the number of the first word of each text."""
    data, ends = raw(texts)
    bounds = joined(safe_cuts(data), ends)
    return cut(data, bounds).dictionary_encode(), np.searchsorted(bounds, ends)


class WordIds:
    """Token ids by word, encoded when first asked for.

    Up to ``most`` words are kept; then the memory starts anew, which changes
    the speed and not the result.  ``ids[ends[i] : ends[i + 1]]`` are the ids
    of word number i.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 1_000_000):
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each of ``words``, which are distinct."""
        if len(self.known) + len(words) > self.most:
            self._forget()
        if new := [w for w in words if w not in self.known]:
            found, lengths = self.encode([w.decode() for w in new])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids = np.concatenate([self.ids, found])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each word has."""
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(lengths.sum())), lengths


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable
    Latin-1 ones stand for themselves, those from 256 on for the other bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class LetterWords:
    """Token ids of words of letters, for vocabularies that drop white space,
    lower the case and mark the end of a word.

    tiktoken merges several times faster than the tokenizers library, but has
    no word ends.  Here a space after each word stands for its end; it joins
    the word's last byte before any other merge.
    """

    # Letters that the vocabulary's rules lower and otherwise leave alone.  The
    # time for one word grows with the square of its length, so long ones are out.
    PLAIN = re.compile("[ \\t-\\r]*[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]{1,64}")

    def __init__(self, model: dict):
        end, byte = model["end_of_word_suffix"], byte_alphabet()
        tokens = [c + end for c in byte] + ["".join(pair) for pair in model["merges"]] + list(byte)
        ranks = {bytes(byte[c] for c in t.removesuffix(end)) + b" " * t.endswith(end): i for i, t in enumerate(tokens)}
        self.ids = np.array([model["vocab"][t] for t in tokens], np.uint32)
        self.is_end = np.array([t.endswith(end) for t in tokens])
        self.merge = tiktoken.Encoding("letters", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words``, all of which are ``PLAIN``, as ``flat`` gives them."""
        found = np.array(self.merge("".join([w.strip().lower() + " " for w in words])), np.int64)
        return self.ids[found], np.diff(np.flatnonzero(self.is_end[found]), prepend=-1)


def word_encoder(path: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """From words to their ids, as the tokenizers library gives them."""
    tokenizer = load_tokenizer(path)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flat([e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])

    rules = json.loads(tokenizer.to_str())
    if not rules["model"].get("end_of_word_suffix") or "Lowercase" not in json.dumps(rules["normalizer"]):
        return encode
    letters = LetterWords(rules["model"])

    def encode_mixed(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.array([letters.PLAIN.fullmatch(w) is not None for w in words], bool)
        parts = [letters([w for w, p in zip(words, plain) if p]), encode([w for w, p in zip(words, plain) if not p])]
        ids, lengths = (np.concatenate(x) for x in zip(*parts))
        # Back to the order of the words.
        at = np.argsort(np.argsort(~plain, kind="stable"), kind="stable")
        return spread(ids, (np.cumsum(lengths) - lengths)[at], lengths[at]), lengths[at]

    return encode_mixed


@cache
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker, which so share its words."""
    return Encoder(path)


class Encoder:
    """Token ids of whole texts, as the tokenizers library gives them."""

    def __init__(self, path: str):
        self.words = WordIds(word_encoder(path))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start and end."""
        words, first = words_of(texts)
        at = self.words.numbers(words.dictionary.to_pylist())[words.indices.to_numpy()]
        starts, lengths = self.words.ends[at], self.words.ends[at + 1] - self.words.ends[at]
        return spread(self.words.ids, starts, lengths), np.concatenate([[0], np.cumsum(lengths)])[first]
