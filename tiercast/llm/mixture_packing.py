"""Pack token streams into training windows with a fixed mixture of sources.

Documents are dealt over packers of about equal size.  In a packer each
source has a queue of tokens.  For every window a source earns credit in
proportion to its target share, spends it on tokens from its queue, and keeps
what it could not spend for the next windows.  What a source is behind or
ahead by after the packers before this one is its first credit here.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiercast.llm.batches import slices, strings
from tiercast.llm.encoding import encoder

# Text bytes for each packer: its texts and tokens are in memory together.
PACKER_BYTES = 12 << 20
# Deficits add up along runs of this many packers, and from run to run by the
# runs' totals, so that no task has to order all packers.
CARRY_RUN = 1024
# Only turns the bytes by which a source is behind into tokens.
BYTES_PER_TOKEN = 4


def window_sizes(tokens: int, window: int) -> list[int]:
    """Full windows, then powers of two, which need no padding, for the rest."""
    rest = tokens % window
    return [window] * (tokens // window) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def _adjust(take: np.ndarray, room: np.ndarray, order: np.ndarray, by: int) -> np.ndarray:
    """Split ``by`` over ``room``, first come first served in ``order``."""
    before = np.concatenate([[0], np.cumsum(room[order])[:-1]])
    share = np.zeros_like(take)
    share[order] = np.clip(by - before, 0, room[order])
    return share


def deal(left: np.ndarray, shares: np.ndarray, credit: np.ndarray, sizes: list[int]):
    """For each window, the sources that it takes tokens from and how many."""
    left, credit = left.copy(), credit.astype(float)
    for size in sizes:
        weight = np.where(left > 0, shares, 0.0)
        if not weight.sum():
            weight = (left > 0).astype(float)
        earned = size * weight / weight.sum()
        credit += earned
        # A source that is behind or ahead still gets half to twice its share.
        take = np.minimum(left, np.clip(credit, earned / 2, 2 * earned + 1).astype(np.int64))
        order = np.argsort(take - credit, kind="stable")
        missing = size - int(take.sum())
        if missing > 0:
            take += _adjust(take, left - take, order, missing)
        elif missing < 0:
            take -= _adjust(take, take.copy(), order[::-1], -missing)
        credit -= take
        left -= take
        used = np.flatnonzero(take)
        yield used, take[used]


def pack_queues(lengths: np.ndarray, source: np.ndarray, shares: np.ndarray, credit: np.ndarray, window: int):
    """Pieces of documents that lie one after the other, sorted by source.

    Gives for each piece its document, its start in all tokens, its length,
    its window and its offset there.
    """
    ends = np.concatenate([[0], np.cumsum(lengths)])
    left = np.bincount(source, lengths, len(shares)).astype(np.int64)
    dealt = list(deal(left, shares, credit, window_sizes(int(ends[-1]), window)))
    used = np.concatenate([u for u, _ in dealt] or [np.zeros(0, np.int64)])
    taken = np.concatenate([t for _, t in dealt] or [np.zeros(0, np.int64)])
    sequence = np.repeat(np.arange(len(dealt)), [len(u) for u, _ in dealt])
    # Where each share begins in its window.
    before = np.cumsum(taken) - taken
    firsts = np.searchsorted(sequence, np.arange(len(dealt)))
    offset = before - before[firsts][sequence] if len(dealt) else before
    # A source's shares follow each other in its queue, and the queues each other.
    order = np.argsort(used, kind="stable")
    cuts = np.concatenate([[0], np.cumsum(taken[order])])
    bounds = np.union1d(ends, cuts)
    starts = bounds[:-1]
    doc = np.searchsorted(ends, starts, "right") - 1
    share = np.searchsorted(cuts, starts, "right") - 1
    at = order[share]
    return doc, starts, np.diff(bounds), sequence[at], offset[at] + starts - cuts[share]


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_token: int,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    shares: Mapping[str, float] | None = None,
    window: int = 4096,
    with_ids: bool = True,
) -> DataFrame:
    """Pack every token of ``docs`` into sequences of ``window`` or fewer.

    A document is its token ids by the vocabulary file ``tokenizer``, without
    added special tokens, then ``end_token``; a null text is an empty one.
    ``shares`` are target token proportions by source (default: each source's
    part of all text bytes); sources without one, and a null source, which
    counts as ``''``, come last.  When a queue runs dry the others share its
    part.  No token is padding: what is left after a packer's full windows
    goes into sequences whose lengths are powers of two.

    One row for each piece of a document: ``doc_id``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in
    that sequence, and with ``with_ids`` the ``token_ids``.  Rows with equal or
    null ids are packed each for itself.  No rows give no rows.
    """
    base = docs.select(
        docs[doc_id].alias("doc_id"),
        F.coalesce(docs[source].cast("string"), F.lit("")).alias("source"),
        F.coalesce(docs[text], F.lit("")).alias("text"),
    )
    size = F.octet_length("text").cast("long") + 1
    total = base.agg(F.sum(size)).first()[0] or 1
    base = base.withColumn("packer", F.pmod(F.xxhash64("doc_id", "text"), F.lit(-(-total // PACKER_BYTES))))

    sizes = base.groupBy("packer", "source").agg(F.sum(size).alias("size"))
    if shares is None:
        share = F.col("all") / total
        sizes = sizes.join(sizes.groupBy("source").agg(F.sum("size").alias("all")), "source")
    else:
        given = F.create_map(*[F.lit(x) for x in chain.from_iterable((str(k), float(v)) for k, v in shares.items())])
        share = F.coalesce(F.try_element_at(given, "source"), F.lit(0.0))
    run = F.floor(F.col("packer") / CARRY_RUN)
    packers = sizes.groupBy("packer").agg(F.sum("size").alias("whole"))
    earlier = packers.select("packer", F.sum("whole").over(Window.partitionBy(run).orderBy("packer").rowsBetween(Window.unboundedPreceding, -1)).alias("dealt"))
    had = F.sum("size").over(Window.partitionBy(run, "source").orderBy("packer").rowsBetween(Window.unboundedPreceding, -1))
    # What earlier runs dealt, from one row for each run and source.
    runs = sizes.groupBy(run.alias("run"), "source").agg(F.sum("size").alias("size"))
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    all_runs = runs.groupBy("run").agg(F.sum("size").alias("size")).select("run", F.sum("size").over(before).alias("run_dealt"))
    runs = runs.select("run", "source", F.sum("size").over(before.partitionBy("source")).alias("run_had")).join(all_runs, "run")
    queues = sizes.withColumn("had", had).withColumn("run", run).join(earlier, "packer").join(runs, ["run", "source"])
    dealt, had = (F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)) for a, b in (("dealt", "run_dealt"), ("had", "run_had")))
    queues = queues.select("packer", "source", share.alias("share"), ((share * dealt - had) / BYTES_PER_TOKEN).alias("credit"))

    fields = [base.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))]
    fields += [T.StructField("token_ids", T.ArrayType(T.IntegerType()))] * with_ids
    schema = T.StructType(fields)

    def fill(rows: pa.Table, queue: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({f.name: [] for f in fields})
        # In a fixed order, so that a task that runs again gives the same rows.
        rows = rows.sort_by([("source", "ascending"), ("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        queue = queue.sort_by("source")
        encode = encoder(tokenizer)
        ids, lengths = [], []
        for batch in rows.to_batches():
            for part in slices(batch, "text"):
                some, ends = encode(strings(part.column("text")))
                ids.append(np.insert(some, ends[1:], end_token))
                lengths.append(np.diff(ends) + 1)
        ids, lengths = np.concatenate(ids).astype("<u4"), np.concatenate(lengths)
        number = pc.index_in(rows["source"], queue["source"]).to_numpy()
        doc, starts, size, sequence, offset = pack_queues(lengths, number, queue["share"].to_numpy(), queue["credit"].to_numpy(), window)
        view = memoryview(ids).cast("B")
        bounds = zip((starts * 4).tolist(), ((starts + size) * 4).tolist())
        own = starts - (np.cumsum(lengths) - lengths)[doc]
        columns = [rows["doc_id"].take(pa.array(doc)), own, size, [crc32(view[a:b]) for a, b in bounds], lengths[doc], (rows["packer"][0].as_py() << 32) + sequence, offset]
        if with_ids:
            columns.append(pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
        return pa.table(columns, names=schema.names)

    # New names set the queues apart from the rows that they were computed from.
    queues = queues.toDF("queue_packer", "source", "share", "credit")
    return base.groupBy("packer").cogroup(queues.groupBy("queue_packer")).applyInArrow(fill, schema)
