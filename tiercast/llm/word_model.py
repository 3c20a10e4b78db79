"""The probability of texts by the pairs of words that trusted texts hold.

The model is an interpolated modified Kneser-Ney model of word pairs.  Its
vocabulary is the most frequent words of the trusted texts, a bounded number, so
each word's own figures are sent to where texts are read; words beyond it are
judged by their spelling.  The table of pairs grows with the trusted texts.  It is
split into shards by first word and never collected: each slice of texts asks
every shard for its pairs, and gets back one sum for each text.  Pairs travel as
sorted numbers in compressed blocks, a few bytes each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.llm.batches import SLICE_BYTES, raw, slices, strings
from tiercast.llm.tables import stored

# Words that the model knows, at most.
WORD_BITS = 20
VOCABULARY = 1 << WORD_BITS
# Trusted words whose pairs one task holds in memory.
SHARD_WORDS = 1 << 23

# Kinds of characters: between words, in words, and words by themselves (signs,
# and characters of scripts that put no spaces between words).
_KIND = np.ones(0x110000, np.uint8)
_KIND[:0x80] = [1 if chr(i).isalnum() else 2 for i in range(0x80)]
_KIND[[9, 11, 12, 13, 32, 0xA0, 0x3000]] = 0
for _first, _end in ((0xE00, 0xEE0), (0x1000, 0x10A0), (0x1780, 0x1800), (0x2010, 0x2070), (0x3001, 0xA4D0), (0xF900, 0xFB00), (0xFF00, 0xFFF0), (0x1F000, 0x33480), (0x10FFFF, 0x110000)):
    _KIND[_first:_end] = 2
# Stands after each text, and so before the next one's first word.
_EDGE = 0x10FFFF


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each word, with an edge after each text; its text; and where it
    starts in the characters and edges."""
    data, ends = raw(texts)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[ends]
    codes = np.insert(np.frombuffer(bytes(data).decode("utf-8", "replace").encode("utf-32-le"), np.uint32), chars[1:], _EDGE)
    kind = _KIND[codes]
    first = kind == 2
    first[0] |= kind[0] == 1
    first[1:] |= (kind[1:] == 1) & (kind[:-1] != 1)
    starts = np.flatnonzero(first)
    lengths = np.diff(np.append(starts, len(codes)))
    place = np.arange(starts[0], len(codes)) - np.repeat(starts, lengths)
    letters = _mix(codes[starts[0] :].astype(np.uint64) + (place.astype(np.uint64) + np.uint64(1) << np.uint64(21)))
    letters[kind[starts[0] :] == 0] = 0
    word = _mix(np.add.reduceat(letters, starts - starts[0]))
    edge = codes[starts] == _EDGE
    return word.view(np.int64), np.cumsum(edge) - edge, starts


def packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed by byte places: small ones take little room."""
    return pa.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    found = np.frombuffer(pa.decompress(data, size * 8, "zstd", asbytes=True), np.uint8)
    return found.reshape(8, -1).T.copy().view(np.int64).ravel()


def most_frequent(trusted: DataFrame, text: str = "text") -> tuple[np.ndarray, int]:
    """The hashes of the vocabulary's words, sorted, and how many words the texts
    have.  Words that are equally frequent, to a tenth, are all in it or all out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found, n = np.unique(words(strings(part.column(text)))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["word", "n"])

    counts = stored(trusted.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    level = F.floor(F.log2("n") * 8)
    least, room, total = 1 << 10, VOCABULARY, 0
    for at, kinds, n in counts.groupBy(level.alias("at")).agg(F.count("*"), F.sum("n")).orderBy(F.desc("at")).collect():
        room, total = room - kinds, total + n
        least = at if room >= 0 else least
    return np.sort(counts.where(level >= least).select("word").toArrow()["word"].to_numpy()), total


def _look_up(vocabulary: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word, and whether the vocabulary has it."""
    if not len(vocabulary):
        return np.zeros(len(word), np.int64), np.zeros(len(word), bool)
    at = np.minimum(np.searchsorted(vocabulary, word), len(vocabulary) - 1)
    return at, vocabulary[at] == word


def _pairs(at: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are known like the one before, and the numbers of these pairs."""
    both = known & np.roll(known, 1)
    return both, (np.roll(at, 1)[both] << WORD_BITS) | at[both]


def _discounts(times: list[int]) -> np.ndarray:
    """What is taken off counts of one, two and more, given how many counts are 1, 2, 3 and 4."""
    n = np.array(times) + 0.5
    return np.clip([i - (i + 1) * n[0] / (n[0] + 2 * n[1]) * n[i] / n[i - 1] for i in (1, 2, 3)], 0.05, [0.95, 1.95, 2.95])


@dataclass
class WordModel:
    """Figures of the vocabulary's words, by number; logarithms are to base 2."""

    vocabulary: np.ndarray
    total: np.ndarray  # how often a known word follows
    rest: np.ndarray  # log of the share left to words that never followed
    own: np.ndarray  # log probability by how many words it follows
    spelt: float  # log probability that an unknown word comes
    off: np.ndarray  # discounts of pairs
    shards: int

    def bounds(self, pairs: np.ndarray) -> np.ndarray:
        """Where each shard's pairs begin and end in sorted ``pairs``."""
        return np.searchsorted(pairs, (np.arange(self.shards + 1) * len(self.vocabulary) // self.shards) << WORD_BITS)

    def gain(self, pair: np.ndarray, n: np.ndarray) -> np.ndarray:
        """By how much a pair seen ``n`` times is likelier than one never seen."""
        before, word = pair >> WORD_BITS, pair & (VOCABULARY - 1)
        unseen = self.rest[before] + self.own[word]
        return np.log2((n - self.off[np.minimum(n, 3) - 1]) / self.total[before] + 2.0**unseen) - unseen


def learn_words(trusted: DataFrame, text: str = "text") -> tuple[DataFrame, WordModel]:
    """The stored table of pairs, one block for each shard, and the words' figures."""
    vocabulary, n_words = most_frequent(trusted, text)
    size = len(vocabulary)
    none = np.zeros(0)
    model = WordModel(vocabulary, none, none, none, 0.0, none, 8 + n_words // SHARD_WORDS)
    sent = trusted.sparkSession.sparkContext.broadcast(model)
    block = "shard int, size int, pairs binary, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                word = words(strings(part.column(text)))[0]
                found, n = np.unique(_pairs(*_look_up(sent.value.vocabulary, word))[1], return_counts=True)
                ends = sent.value.bounds(found)
                rows = [(i, b - a, packed(np.diff(found[a:b], prepend=0)), packed(n[a:b])) for i, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["shard", "size", "pairs", "counts"])

    def merge(blocks: pa.Table) -> pa.Table:
        rows = blocks.to_pylist()
        pair = np.concatenate([np.cumsum(unpacked(r["pairs"], r["size"])) for r in rows])
        n = np.concatenate([unpacked(r["counts"], r["size"]) for r in rows])
        order = np.argsort(pair, kind="stable")
        pair, n = pair[order], n[order]
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        pair, n = pair[first], np.add.reduceat(n, first)
        times = np.bincount(np.minimum(n, 5), minlength=6)[1:5].tolist()
        row = {"shard": rows[0]["shard"], "size": len(pair), "pairs": packed(np.diff(pair, prepend=0)), "counts": packed(n), "times": times}
        return pa.Table.from_pylist([row], pa.schema([("shard", pa.int32()), ("size", pa.int32()), ("pairs", pa.binary()), ("counts", pa.binary()), ("times", pa.list_(pa.int64()))]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pair, n = np.cumsum(unpacked(row["pairs"], row["size"])), unpacked(row["counts"], row["size"])
                before = pair >> WORD_BITS
                figures = [np.bincount(before, n, size), *(np.bincount(before[at], minlength=size) for at in (n == 1, n == 2, n > 2)), np.bincount(pair & (VOCABULARY - 1), minlength=size)]
                some = np.flatnonzero(figures[0] + figures[4])
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (some, *(f[some] for f in figures))], names=["word", "total", "once", "twice", "more", "kinds"])

    found = trusted.select(text).mapInArrow(count, block)
    pairs = stored(found.groupBy("shard").applyInArrow(merge, f"{block}, times array<long>"))
    model.off = _discounts([n or 0 for n in pairs.agg(*[F.sum(F.col("times")[i]) for i in range(4)]).first()])
    names = ["total", "once", "twice", "more", "kinds"]
    # One row for each word of the vocabulary at most.
    rows = pairs.drop("times").mapInArrow(describe, "word long, " + ", ".join(f"{c} long" for c in names)).groupBy("word").agg(*[F.sum(c).alias(c) for c in names]).toArrow()
    total, *followed, kinds = (np.bincount(rows["word"].to_numpy(), rows[c].to_numpy(), size) for c in names)
    model.total = np.maximum(total, 1)
    model.rest = np.log2(np.where(total > 0, model.off @ np.array(followed), 1) / model.total)
    # A word that only stands beside unknown ones counts as if it followed one word.
    kinds = np.maximum(kinds, 1).astype(np.int64)
    off = _discounts([np.count_nonzero(kinds == i) for i in (1, 2, 3, 4)])[np.minimum(kinds, 3) - 1]
    if size:
        model.own, model.spelt = np.log2((kinds - off) / kinds.sum()), float(np.log2(off.sum() / kinds.sum()))
    model.total, model.rest, model.own = (c.astype(np.float32) for c in (model.total, model.rest, model.own))
    return pairs.drop("times"), model


def word_bits(docs: DataFrame, trusted: DataFrame, spelling: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], text: str = "text") -> DataFrame:
    """``bits`` (log2 of the probability) and ``n_read`` (characters) of each
    distinct text, by its 64-bit hash ``text_key``.

    ``spelling`` gives the bits of each character and where each text's begin.
    """
    pairs, model = learn_words(trusted, text)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    # Pairs of the model (kind 0), pairs of a slice of texts with the text of each
    # (1), and what is known of these texts already (2).
    message = "shard int, kind int, slice long, texts int, size int, first binary, second binary"
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    names = [c.split()[0] for c in message.split(", ")]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES // 2):
                texts, keys = strings(part.column("text")), part.column("text_key").to_numpy()
                bits, chars = spelling(texts)
                word, doc, starts = words(texts)
                at, known = _look_up(model.vocabulary, word)
                shown = np.concatenate([[0.0], np.cumsum(np.insert(bits.astype(np.float64), chars[1:], 0.0))])
                value = model.spelt + shown[np.append(starts[1:], len(shown) - 1)] - shown[starts]
                value[known] = model.own[at[known]]
                after = np.roll(known, 1)
                value[after] += model.rest[np.roll(at, 1)[after]]
                base = np.bincount(doc, value, len(keys))
                # The same texts in the same order are the same slice.
                place = np.arange(1, len(keys) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                name = int(_mix(keys.view(np.uint64) ^ place).sum(dtype=np.uint64).view(np.int64))
                rows = [(name % model.shards, 2, name, len(keys), len(keys), keys.tobytes() + base.tobytes(), packed(np.diff(chars)))]
                both, pair = _pairs(at, known)
                order = np.argsort(pair, kind="stable")
                pair, doc = pair[order], doc[both][order]
                ends = model.bounds(pair)
                rows += [(i, 1, name, len(keys), b - a, packed(np.diff(pair[a:b], prepend=0)), packed(doc[a:b])) for i, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, shard = sent.value, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, seen, gain = row["shard"], np.zeros(0, np.int64), np.zeros(0)
                if row["kind"] == 2:
                    rows.append((row["slice"], row["texts"], row["first"], row["second"]))
                    continue
                pair = np.cumsum(unpacked(row["first"], row["size"]))
                other = unpacked(row["second"], row["size"])
                if row["kind"] == 0:
                    seen, gain = pair, model.gain(pair, other)
                elif len(seen):
                    at = np.minimum(np.searchsorted(seen, pair), len(seen) - 1)
                    hit = seen[at] == pair
                    rows.append((row["slice"], row["texts"], np.bincount(other[hit], gain[at[hit]], row["texts"]).astype(np.float32).tobytes(), None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))], names=["slice", "texts", "first", "second"])

    def add_up(answers: pa.Table) -> pa.Table:
        bits, copies = 0.0, 0
        for row in answers.to_pylist():
            if row["second"] is None:
                bits = bits + np.frombuffer(row["first"], np.float32).astype(np.float64)
            else:
                keys, base = np.frombuffer(row["first"], np.int64).reshape(2, -1)
                bits, copies, n_read = bits + base.view(np.float64), copies + 1, unpacked(row["second"], row["texts"])
        # Slices of equal texts have added up to a multiple.
        return pa.table({"text_key": keys, "bits": bits / copies, "n_read": n_read})

    source = docs.select(F.xxhash64(docs[text]).alias("text_key"), docs[text].alias("text"))
    model_rows = pairs.select("shard", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("slice"), F.lit(0).alias("texts"), "size", F.col("pairs").alias("first"), F.col("counts").alias("second"))
    asked = model_rows.union(source.mapInArrow(ask, message)).repartition(model.shards, "shard").sortWithinPartitions("shard", "kind")
    answers = asked.mapInArrow(answer, "slice long, texts int, first binary, second binary")
    found = answers.groupBy("slice").applyInArrow(add_up, "text_key long, bits double, n_read long")
    return found.groupBy("text_key").agg(F.max("bits").alias("bits"), F.max("n_read").alias("n_read"))
