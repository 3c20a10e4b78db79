"""Text quality as perplexity under a language model of trusted text.

Known words and pairs of words are judged by the model of ``word_model``, which
grows with the trusted texts.  Unknown words are judged by their spelling, with
an interpolated modified Kneser-Ney model of four characters.  Its characters
fall into 64 classes, so it has a fixed size; how usual each character is in its
class counts too.

Each task counts the n-grams of its trusted texts; Spark adds the counts up in
shards by n-gram, derives the counts of the shorter n-grams, and joins every
count with that of its context.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.llm.batches import raw, slices, strings
from tiercast.llm.tables import stored
from tiercast.llm.word_model import word_bits

ORDER = 4
BITS = 6

# Classes: each small ASCII letter, four for capitals, one for digits, each of
# these signs, eight for other letters of Latin scripts, one for the rest.
_SIGNS = " \n.,;:!?'\"-()|#*$%&/<>"
_CLASS = np.full(0x110000, 63, np.uint8)
_CLASS[97:123] = np.arange(26)
_CLASS[65:91] = 26 + np.arange(26) % 4
_CLASS[48:58] = 30
_CLASS[[ord(c) for c in _SIGNS]] = 31 + np.arange(len(_SIGNS))
_CLASS[0xC0:0x250] = 54 + np.arange(0x250 - 0xC0) % 8


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character, and where each text's begin.
    Before a text stand spaces."""
    data, ends = raw(texts)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[ends]
    classes = _CLASS[np.frombuffer(bytes(data).decode("utf-8", "replace").encode("utf-32-le"), np.uint32)].astype(np.int32)
    found = classes.copy()
    starts = chars[:-1][np.diff(chars) > 0]
    for back in range(1, ORDER):
        before = np.full(len(classes), _CLASS[32], np.int32)
        before[back:] = classes[:-back] if back < len(classes) else before[back:]
        for i in range(back):  # what lies before the text's own first character
            at = starts + i
            before[at[at < len(before)]] = _CLASS[32]
        found += before << (BITS * back)
    return found, chars


def count_grams(texts: DataFrame, text: str = "text") -> DataFrame:
    """How often each n-gram (``gram``) stands in the texts (``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found, n = np.unique(grams(strings(part.column(text)))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(n, pa.int64())], names=["gram", "n"])

    return texts.select(text).mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def learn_language(trusted: DataFrame, text: str = "text") -> np.ndarray:
    """How unlikely all n-grams are, given their first characters, in eighths of
    a bit.

    Every text of ``trusted`` counts in full, null ones as empty.  Without any
    text all characters are equally likely.
    """
    counts = count_grams(trusted, text).select(F.lit(ORDER).alias("size"), "gram", "n").checkpoint()
    levels = [counts]
    for size in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts as often as it has different characters before it.
        shorter = F.col("gram").bitwiseAND(F.lit((1 << BITS * size) - 1))
        levels.append(levels[-1].groupBy(shorter.alias("gram")).agg(F.count("*").alias("n")).select(F.lit(size).alias("size"), "gram", "n"))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.union(level)
    counts = counts.withColumn("context", F.shiftright("gram", BITS)).checkpoint()

    # What is taken off n-grams counted once, twice and more often, by size.
    rare = counts.groupBy("size").agg(*[F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4)]).collect()
    off = F.lit(0.0)
    for size, *times in rare:
        n = np.array(times) + 0.5
        once, twice, more = np.maximum(0.05, [i - (i + 1) * n[0] / (n[0] + 2 * n[1]) * n[i] / n[i - 1] for i in (1, 2, 3)]).tolist()
        own = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        off = F.when(F.col("size") == size, own).otherwise(off)
    counts = counts.withColumn("off", F.least(off, F.col("n").cast("double")))
    contexts = counts.groupBy("size", "context").agg(F.sum("n").alias("all"), F.sum("off").alias("all_off"))
    # At most 64 + 64 ** 2 + ... rows, whatever the corpus holds.
    parts = counts.join(contexts, ["size", "context"]).select(
        "size", "gram", ((F.col("n") - F.col("off")) / F.col("all")).cast("float").alias("own"), (F.col("all_off") / F.col("all")).cast("float").alias("rest")
    ).toArrow()
    return _surprise(*(parts[c].to_numpy() for c in ("size", "gram", "own", "rest")))


def _likely(gram: np.ndarray, own: np.ndarray, rest: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Each n-gram's own share, and the rest spread as the shorter n-grams are."""
    share, left = np.zeros(len(shorter), np.float32), np.ones(len(shorter) >> BITS, np.float32)
    share[gram] = own
    left[gram >> BITS] = rest
    share += np.repeat(left, 1 << BITS) * shorter
    return share


def _surprise(size: np.ndarray, gram: np.ndarray, own: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Eighths of a bit for each of the longest n-grams, a byte each.  They are
    worked out by first character: all their probabilities at once, with what
    it takes to get them, would fill some hundred megabytes."""
    likely = np.full(1, 1 / (1 << BITS), np.float32)
    for n in range(1, ORDER):
        at = size == n
        likely = _likely(gram[at], own[at], rest[at], np.tile(likely, 1 << BITS))
    found = np.zeros((1 << BITS, len(likely)), np.uint8)
    for first in range(1 << BITS):
        at = np.flatnonzero((size == ORDER) & (gram >> BITS * (ORDER - 1) == first))
        share = _likely(gram[at] & (len(likely) - 1), own[at], rest[at], likely)
        found[first] = np.round(-8 * np.log2(share)).clip(0, 255)
    return found.ravel()


def _codes(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(bytes(raw(texts)[0]).decode("utf-8", "replace").encode("utf-32-le"), np.uint32)


def learn_characters(trusted: DataFrame, text: str = "text") -> np.ndarray:
    """Log2 probability of each Unicode character among those of its class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found, n = np.unique(_codes(strings(part.column(text))), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(n)], names=["code", "n"])

    found = trusted.select(text).mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    n = np.ones(len(_CLASS))
    n[found["code"].to_numpy()] += found["n"].to_numpy()
    n /= np.bincount(_CLASS, n)[_CLASS]
    return np.log2(n).astype(np.float32)


def text_perplexity(docs: DataFrame, trusted: DataFrame, text: str = "text") -> DataFrame:
    """``perplexity`` (for each character) and ``n_read``, the number of
    characters, of each distinct text, by its 64-bit hash ``text_key``; a text
    without any has the perplexity 1."""
    tables = learn_language(trusted, text), learn_characters(trusted, text)
    # Compressed: every executor keeps a copy on its disk.
    model = docs.sparkSession.sparkContext.broadcast([(pa.compress(t, "zstd", asbytes=True), t.nbytes, t.dtype) for t in tables])

    def spelling(texts):
        found, ends = grams(texts)
        classes, characters = (np.frombuffer(pa.decompress(t, size, "zstd"), kind) for t, size, kind in model.value)
        return characters[_codes(texts)] - classes[found] / np.float32(8), ends

    bits = word_bits(docs, trusted, spelling, text)
    perplexity = F.when(F.col("n_read") > 0, F.pow(F.lit(2.0), -F.col("bits") / F.col("n_read"))).otherwise(1.0)
    return bits.select("text_key", perplexity.alias("perplexity"), "n_read")


# Short texts vary more: a text is judged as if this many characters of its
# language's usual perplexity stood beside its own.
STEADY = 60


def _steady(usual: str, perplexity: str = "perplexity", n_read: str = "n_read") -> F.Column:
    own = F.col(n_read) * F.log2(perplexity)
    return (own + STEADY * F.log2(F.col(usual))) / (F.col(n_read) + STEADY)


def _bounds(scores: DataFrame, quantile: float) -> DataFrame:
    """The usual perplexity of each language (``__of``) and the most that
    passes, from texts of which those marked ``__fresh`` set the threshold."""
    # In fewer texts than this the quantile is just their maximum.
    enough = F.count_if(F.col("__fresh")) * (1 - quantile) > 1 - 1e-9
    trusted = F.percentile_approx(F.when(F.col("__fresh"), F.col("perplexity")), 0.5)
    usual = scores.groupBy("__of").agg(F.when(enough, trusted).otherwise(F.percentile_approx("perplexity", 0.5)).alias("__usual"), enough.alias("__enough"))
    fresh = scores.where("__fresh").withColumnRenamed("__of", "__in").join(usual, F.col("__in").eqNullSafe(F.col("__of")))
    fresh = fresh.select("__in", (_steady("__usual") - F.log2("__usual")).alias("__above"))
    most = F.percentile_approx("__above", quantile, 10000)
    own = fresh.groupBy("__in").agg(most.alias("__own"))
    found = usual.join(own, F.col("__of").eqNullSafe(F.col("__in")), "left").crossJoin(fresh.agg(most.alias("__all")))
    above = F.when(F.col("__enough"), F.col("__own")).otherwise(F.col("__all"))
    return found.select("__of", "__usual", (F.log2("__usual") + above).alias("__most"))


# Bytes of trusted ids that are sent to the documents; if there are more, the texts
# are shuffled to meet them.
SENT_IDS = 128 << 20


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    label: str = "quality",
    quantile: float = 0.995,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``perplexity`` and ``good_quality`` to ``docs``.

    Trusted texts are those that ``labels`` (``doc_id``, ``label``) marks with
    1.  Two thirds of them, by a checksum of the id, train the model; of the
    others, which it has not seen, ``quantile`` in each language must pass, and
    that sets the language's threshold.  In a language with too few of them for
    that quantile, or none, a text may exceed the median of the language's own
    documents by as much as trusted texts of all languages exceed theirs.  A
    null language is one of its own.  Without any trusted text everything
    passes.  Null and empty texts pass.  Columns of
    these names are replaced.
    """
    keep = list(docs.columns if keep is None else keep)
    trusted = labels.where(labels[label] == 1).select(labels[doc_id].alias("__id")).distinct()
    seen = F.crc32(F.col("__id").cast("string")) % 3 != 1
    ids = stored(trusted.where(seen))
    size = ids.agg(F.sum(F.length(F.col("__id").cast("string")) + 8)).first()[0] or 0
    texts = docs.join(F.broadcast(ids) if size <= SENT_IDS else ids, docs[doc_id] == F.col("__id")).select(docs[text].alias("text"))
    found = stored(text_perplexity(docs.select(docs[text].alias("text")), stored(texts)))

    scores = docs.select(docs[doc_id].alias("__doc"), docs[lang].alias("__of"), F.xxhash64(docs[text]).alias("text_key")).join(found, "text_key")
    # The model finds the texts that it has learnt from too usual.
    scores = scores.join(trusted, F.col("__doc") == F.col("__id"), "left").where((F.col("n_read") > 0) & (F.col("__id").isNull() | ~seen))
    scores = scores.select("__of", "perplexity", "n_read", F.col("__id").isNotNull().alias("__fresh")).checkpoint()
    bounds = stored(_bounds(scores, quantile))

    kept = [docs[c] for c in keep if c.lower() not in ("perplexity", "good_quality")]
    scored = docs.select(*kept, docs[lang].alias("__lang"), F.xxhash64(docs[text]).alias("__key"))
    scored = scored.join(found.toDF("__found", "perplexity", "__read"), F.col("__key") == F.col("__found"))
    judged = scored.join(bounds, F.col("__lang").eqNullSafe(F.col("__of")), "left")
    good = (F.col("__read") == 0) | F.col("__most").isNull() | (_steady("__usual", n_read="__read") <= F.col("__most"))
    return judged.withColumn("good_quality", good).drop("__lang", "__key", "__found", "__of", "__usual", "__most", "__read")
