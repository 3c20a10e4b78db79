"""Benchmark texts found in documents by Wu-Manber search.

Each benchmark text is split into test strings of a few consecutive words, and
all of them are sought at once.  A table gives, for the block of bytes that a
search position ends on, how far the next possible end of a match lies; most
positions are skipped that way.  Where a match may end, the block's bucket
selects the test strings, and comparing the bytes decides.

Positions of a whole slice of texts are searched side by side with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiercast.llm.batches import raw, slices, spread, strings, sums

# Test texts of about this many bytes are sought in one pass over the documents.
PASS_BYTES = 8 << 20
# Bytes of text between two search positions at the start.
LANE = 1024
# Blocks are hashed to so many values per test string, within these powers of two.
SPREAD, SMALLEST, LARGEST = 64, 12, 22

# ASCII letters in lower case, digits and all bytes beyond ASCII; others divide words.
_WORD = np.full(256, 32, np.uint8)
for _first, _last in ("09", "az"):
    _WORD[ord(_first) : ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)
_WORD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_WORD[128:] = np.arange(128, 256)

_MASK = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all ``texts`` with one space before and after each, the
    places of these spaces, and the number of words before each text."""
    data, bounds = raw(pc.binary_join_element_wise(texts, "", " "))
    data = _WORD[data]
    word = data != 32
    starts = np.flatnonzero(word & np.concatenate([[True], ~word[:-1]])) if len(data) else np.zeros(0, np.int64)
    keep = word.copy()
    keep[starts[1:] - 1] = True
    squeezed = np.concatenate([[32], data[keep], [32]]).astype(np.uint8)
    return squeezed, np.flatnonzero(squeezed == 32), np.searchsorted(starts, bounds)


def _eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place of ``data`` on as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


class Patterns:
    """Distinct test strings of similar length, ready to be sought.

    ``starts`` and ``lengths`` place them in ``data``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.eight, self.starts, self.lengths = _eight(data), starts, lengths
        self.shortest = int(lengths.min())
        self.block = max(2, min(8, self.shortest // 2))
        self.bits = int(np.clip(np.ceil(np.log2(len(starts) * SPREAD)), SMALLEST, LARGEST))
        farthest = self.shortest - self.block + 1
        self.shift = np.full(1 << self.bits, farthest, np.uint16)
        for left in range(farthest - 1, -1, -1):
            self.shift[self.key(self.eight, starts + self.shortest - left)] = left
        ends = self.key(self.eight, starts + self.shortest)
        self.members = np.argsort(ends, kind="stable")
        self.bucket = np.searchsorted(ends[self.members], np.arange((1 << self.bits) + 1))

    def key(self, eight: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of the block before each place ``end``."""
        block = eight[end - self.block] & _MASK[self.block]
        return (block * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def candidates(self, eight: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where a match may start, and the test strings that may start there."""
        size = len(eight) - 1
        at = np.arange(self.shortest, size + 1, LANE)
        last = np.minimum(at + LANE, size + 1)
        while len(at):
            key = self.key(eight, at)
            step = self.shift[key].astype(np.int64)
            hit = np.flatnonzero(step == 0)
            if len(hit):
                first, count = self.bucket[key[hit]], np.diff(self.bucket)[key[hit]]
                yield np.repeat(at[hit] - self.shortest, count), spread(self.members, first, count)
            at = at + np.maximum(step, 1)
            going = at < last
            at, last = at[going], last[going]

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The start of every occurrence in ``data``, and the test string there."""
        eight, found = _eight(data), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for at, which in self.candidates(eight):
            fits = at + self.lengths[which] <= len(data)
            at, which, done = at[fits], which[fits], 0
            over = []
            while len(at):
                left = self.lengths[which] - done
                same = (eight[at + done] ^ self.eight[self.starts[which] + done]) & _MASK[np.minimum(left, 8)] == 0
                whole = same & (left <= 8)
                over.append((at[whole], which[whole]))
                same &= ~whole
                at, which, done = at[same], which[same], done + 8
            found += over
        return tuple(np.concatenate(part) for part in zip(*found))


class TestStrings:
    """The test strings of ``texts``: every ``window`` consecutive words, or all
    words of a shorter text.  ``owners`` numbers the texts' items; a test string
    that several items share is sought once."""

    __test__ = False

    def __init__(self, texts: pa.Array, owners: np.ndarray, window: int):
        data, spaces, bounds = plain_words(texts)
        count = np.diff(bounds)
        strings_of = np.where(count < window, np.minimum(count, 1), count - window + 1)
        owner = np.repeat(np.arange(len(count)), strings_of)
        word = spread(np.arange(bounds[-1] if len(bounds) else 0), bounds[:-1], strings_of)
        words = np.minimum(count[owner], window)
        starts, lengths = spaces[word], spaces[word + words] + 1 - spaces[word]
        text = data.tobytes()
        seen: dict[bytes, int] = {}
        which = np.array([seen.setdefault(text[s : s + n], len(seen)) for s, n in zip(starts.tolist(), lengths.tolist())], np.int64)
        _, first = np.unique(which, return_index=True)
        self.words = words[first]
        self.n_items = int(owners.max(initial=-1)) + 1
        pairs = np.unique(which * self.n_items + owners[owner])
        self.items, self.item_bounds = pairs % max(self.n_items, 1), np.searchsorted(pairs, np.arange(len(first) + 1) * self.n_items)
        # Short strings are sought by themselves: skips are as long as the shortest allows.
        size = np.minimum(np.log2(np.maximum(lengths[first], 1)).astype(int), 5)
        self.groups = [(g, Patterns(data, starts[first][g], lengths[first][g])) for g in (np.flatnonzero(size == s) for s in np.unique(size))]

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For ``texts``: the number of words before each, whether each word lies
        in an occurrence, and each pair of text and item that occurs in it."""
        data, spaces, bounds = plain_words(texts)
        edges, pairs = np.zeros(len(spaces) + 1, np.int64), [np.zeros(0, np.int64)]
        for group, patterns in self.groups:
            at, which = patterns.find(data)
            first, which = np.searchsorted(spaces, at), group[which]
            last = first + self.words[which]
            text = np.searchsorted(bounds, first, "right") - 1
            inside = last <= bounds[text + 1]
            first, last, text, which = first[inside], last[inside], text[inside], which[inside]
            np.add.at(edges, first, 1)
            np.add.at(edges, last, -1)
            count = np.diff(self.item_bounds)[which]
            pairs.append(np.unique(np.repeat(text, count) * self.n_items + spread(self.items, self.item_bounds[which], count)))
        found = np.unique(np.concatenate(pairs))
        return bounds, np.cumsum(edges)[: bounds[-1]] > 0, found // max(self.n_items, 1), found % max(self.n_items, 1)


# What the passes find: words of the text, which of them are hit (packed bits), and the items.
_FOUND = {"__n_words": T.LongType(), "__n_hit": T.LongType(), "__marks": T.BinaryType(), "__items": T.ArrayType(T.StringType())}


def _merged(old: bytes | None, hit: np.ndarray) -> np.ndarray:
    """The packed marks of ``hit`` and of the passes before."""
    marks = np.packbits(hit) if hit.any() else np.zeros(0, np.uint8)
    if not old:
        return marks
    earlier = np.frombuffer(old, np.uint8)
    return earlier | marks if len(marks) else earlier


def _search_pass(docs: DataFrame, test: list[tuple[str, str]], window: int) -> DataFrame:
    """``docs`` (``__text`` and what earlier passes found) after one more pass,
    for the items and texts in ``test``."""
    names = sorted({item for item, _ in test})
    number = {item: n for n, item in enumerate(names)}
    texts, owners = [text for _, text in test], np.array([number[item] for item, _ in test], np.int64)
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, items = TestStrings(pa.array(texts, pa.string()), owners, window), np.array(names, object)
        for batch in batches:
            for part in slices(batch, "__text"):
                bounds, hit, text, item = wanted.search(strings(part.column("__text")))
                before = zip(part.column("__marks").to_pylist(), bounds[:-1], bounds[1:])
                marks = [_merged(old, hit[a:b]) for old, a, b in before]
                own = np.split(items[item], np.searchsorted(text, np.arange(1, len(part))))
                found = {
                    "__n_words": np.diff(bounds),
                    "__n_hit": [int(np.bitwise_count(m).sum()) for m in marks],
                    "__marks": pa.array([m.tobytes() for m in marks], pa.binary()),
                    "__items": pa.array([(old or []) + new.tolist() for old, new in zip(part.column("__items").to_pylist(), own)], pa.list_(pa.string())),
                }
                yield pa.RecordBatch.from_arrays([pa.array(found[c]) if c in found else part.column(c) for c in columns], names=columns)

    return docs.mapInArrow(run, docs.schema)


def find_test_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``docs`` with how much of each text stands in ``benchmark``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, ASCII
    letters in lower case.  New columns: ``n_words``; ``n_hit``, the words that
    lie in ``window`` consecutive ones that some item also has, or in all words
    of a shorter item; and ``items``, the ids of these items as text, in order.
    ``keep`` names the columns to carry over (all by default); those with the
    name of a new column are replaced.

    A null text has no words; repeated documents are each judged.  Items
    without words or without an id are never found; rows that share an id are
    one item.  A benchmark beyond ``PASS_BYTES`` is sought in several passes.
    """
    names = ("n_words", "n_hit", "items")
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    items = benchmark.select(benchmark[item_id].cast("string").alias("item"), benchmark[item_text].alias("text")).dropna()
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES) or 1
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in _FOUND.items()]
    found = docs.select(*[docs[c].alias(f"__{i}") for i, c in enumerate(kept)], docs[text].alias("__text"), *empty)
    for number in range(passes):
        share = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number)
        found = _search_pass(found, [(r.item, r.text) for r in share.collect()], window)
    carried = [F.col(f"__{i}").alias(c) for i, c in enumerate(kept)]
    return found.select(*carried, F.col("__n_words").alias("n_words"), F.col("__n_hit").alias("n_hit"), F.array_sort("__items").alias("items"))
