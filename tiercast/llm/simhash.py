"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most ``distance`` of 64 bits agree in full
on all but ``distance`` of the blocks that the bits are split into.  Each
distinct fingerprint is therefore listed once under every choice of blocks
that may agree; only fingerprints in one list are compared, by the number of
bits in which they differ.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from tiercast.llm.batches import with_text_columns
from tiercast.llm.components import connected_components

# Lists longer than this are split, and each two parts compared in a task.
LIST_PART = 2048
# The bits of this many shingles are laid out at once, a byte each.
VOTES = 1 << 14


def fingerprint_texts(texts: pa.Array, shingle: int = 3, seed: int = 42) -> np.ndarray:
    """The 64-bit SimHash of each text.

    Words are what white space in ASCII separates, with A to Z in lower case.
    Every run of ``shingle`` words votes with the bits of its XXH64; a text
    with fewer words has one run of all of them, one without words gives zero.
    """
    prints = np.zeros(len(texts), ">u8")
    for i, text in enumerate(texts.cast(pa.binary())):
        words = text.as_py().lower().split()
        runs = zip(*(islice(words, k, None) for k in range(shingle))) if len(words) >= shingle else [words] if words else []
        hashes = np.fromiter((xxh64_intdigest(b" ".join(run), seed) for run in runs), ">u8")
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), VOTES):
            bits = np.unpackbits(hashes[start : start + VOTES].view(np.uint8)).reshape(-1, 64)
            votes += bits.sum(axis=0, dtype=np.int64)
        prints[i] = np.packbits(2 * votes > len(hashes)).view(">u8")[0]
    return prints.astype(np.uint64)


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``fingerprint``, the 64 bits as a long, to ``docs``."""

    def start():
        return lambda texts: [fingerprint_texts(texts, shingle).view(np.int64)]

    return with_text_columns(docs, text, [T.StructField("fingerprint", T.LongType())], start, keep)


def block_masks(distance: int, blocks: int) -> list[int]:
    """The bits that agree, for every choice of ``distance`` blocks that may not."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(agree) for agree in combinations(parts, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links_in_lists(lists: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is close in each list, one for each print at most.

    ``lists`` is sorted; prints of one list that reach each other by steps of
    ``distance`` bits or less are all linked to one of them.
    """
    first, second = [], []
    near, step = np.arange(len(lists)), 0
    while len(near):
        step += 1
        near = near[near + step < len(lists)]
        near = near[lists[near] == lists[near + step]]
        apart = np.bitwise_count(prints[near] ^ prints[near + step])
        hit = near[(apart <= distance) & (apart > 0)]
        first.append(hit)
        second.append(hit + step)
    root = np.arange(len(lists))
    a, b = (np.concatenate(x or [near]) for x in (first, second))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        for side in (a, b):
            np.minimum.at(root, side, low)
            np.minimum.at(root, root[side], low)
        root = root[root]
    moved = np.flatnonzero(root != np.arange(len(root)))
    return prints[moved], prints[root[moved]]


def close_links(prints: DataFrame, distance: int = 3, blocks: int = 6) -> DataFrame:
    """Links between distinct fingerprints that differ in ``distance`` bits or
    less, enough of them to join all that reach each other."""
    masks = F.array(*[F.lit(m).cast("long") for m in block_masks(distance, blocks)])
    listed = prints.select("fingerprint", F.posexplode(masks).alias("choice", "mask"))
    listed = listed.select("fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("agree"))
    keys = ["choice", "agree"]
    long = listed.groupBy(*keys).count().where(F.col("count") > LIST_PART).select(*keys, F.ceil(F.col("count") / LIST_PART).cast("int").alias("parts")).checkpoint()
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    split = listed.join(long, keys, "left").fillna(1, "parts").withColumn("own", own)
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    group = [*keys, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    split = split.select("fingerprint", F.xxhash64(*group).alias("list"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 2
        for batch in batches:
            lists, found = (np.concatenate([r, batch[c].to_numpy()]) for r, c in zip(rest, ("list", "fingerprint")))
            # The last list may go on in the next batch.
            end = int(np.searchsorted(lists, lists[-1])) if len(lists) else 0
            rest = [lists[end:], found[end:]]
            yield links(lists[:end], found[:end])
        yield links(*rest)

    def links(lists: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in links_in_lists(lists, found.view(np.uint64), distance)], names=["a", "b"])

    return split.repartition("list").sortWithinPartitions("list").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3, blocks: int = 6) -> DataFrame:
    """The near-duplicate group of each document.

    One row (``doc_id``, ``fingerprint`` as 16 hexadecimal digits,
    ``component_id``) for each row of ``docs``.  Documents whose fingerprints
    differ in ``distance`` bits or less are linked; ``component_id`` is the
    smallest id that a document reaches over links, itself included, and null
    if no document there has an id.  Copies are compared once.  Null and empty
    texts have the fingerprint zero and are linked like any other.  ``blocks``
    is how many parts the bits are split into: more of them make shorter lists
    and more rows, which pays from some billion distinct texts on.
    """
    prints = with_fingerprints(docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")), "text", shingle, ["doc_id"]).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(close_links(firsts, distance, blocks)).toDF("fingerprint", "root")
    groups = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    found = groups.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3, blocks: int = 6) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with
    the smallest id.  Rows that are equal in id and text are one document, and
    rows without an id are told apart by their texts."""
    row = F.xxhash64(docs[doc_id], docs[text])
    groups = near_duplicates(docs.select(F.struct(docs[doc_id].alias("id"), row.alias("row")).alias("key"), docs[text].alias("text")), "key", "text", shingle, distance, blocks)
    stay = groups.select(F.col("component_id.row").alias("__row")).distinct()
    return docs.withColumn("__row", row).join(stay, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
