"""The tree of all conversation prefixes, built with double-array tries.

Conversations that start with the same turns share nodes.  A node's key is a
128-bit hash of the turns that lead to it, so nodes can be counted and merged
wherever their conversations lie.

Nodes with few turns below them are dealt over shards, each with whole subtrees.
A shard numbers its distinct turns and packs its nodes into the two arrays of a
double-array trie: the child of node s by turn c is the place BASE[s] + c if
CHECK holds s there.  Walking the arrays gives the aggregates of its nodes.  The
upper nodes, which many shards share, take theirs from the shards' roots by keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiercast.llm.tables import stored

# Turns in one shard, and the most below a node that is not an upper one.
SHARD_TURNS = 50_000
KEY = ["k1", "k2"]
# Free places tried for a node's children before they go to the end of the arrays.
TRIES = 16
_COLUMNS = [*KEY, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


@dataclass
class PrefixTree:
    """``nodes``: one row per distinct prefix.  ``ends``: the node (``k1``,
    ``k2``) at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


class DoubleArray:
    """A trie over turn numbers, in the arrays ``base`` and ``check``; 0 is the root."""

    def __init__(self, size: int):
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.check[0] = 0
        # The first free place, and the first after all that are taken.
        self.free = self.end = 1

    def _place(self, offsets: np.ndarray) -> int:
        """A place from which all ``offsets`` are free."""
        span = int(offsets[-1]) + 1
        while self.end + span + 1 > len(self.check):
            self.base = np.concatenate([self.base, np.zeros(len(self.base), np.int64)])
            self.check = np.concatenate([self.check, np.full(len(self.check), -1, np.int64)])
        while self.check[self.free] != -1:
            self.free += 1
        for start in range(self.free, min(self.free + TRIES, self.end)):
            if (self.check[start + offsets] == -1).all():
                return start
        return self.end

    def add_children(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Place the distinct pairs of ``parents`` and ``turns``, in ascending
        order, as new children of nodes that have none yet."""
        first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        count = np.diff(np.append(first, len(parents)))
        for at, n in zip(first[count > 1].tolist(), count[count > 1].tolist()):
            offsets = turns[at : at + n] - turns[at]
            start = self._place(offsets)
            self.base[parents[at]] = start - turns[at]
            self.check[start + offsets] = parents[at]
            self.end = max(self.end, start + int(offsets[-1]) + 1)
        # Any free place will do for an only child.
        only = first[count == 1]
        if len(only):
            self._place(np.array([len(only)]))
            places = self.free + np.flatnonzero(self.check[self.free :] == -1)[: len(only)]
            self.base[parents[only]] = places - turns[only]
            self.check[places] = parents[only]
            self.end = max(self.end, int(places[-1]) + 1)

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``turns``, -1 where there is none."""
        to = self.base[nodes] + turns
        known = (to > 0) & (to < len(self.check))
        return np.where(known & (self.check[np.where(known, to, 0)] == nodes), to, -1)


def shard_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one shard.  ``rows`` are turns: ``conv_id``, ``depth``, the
    key of the node there, ``turn`` (a hash), ``length``, and ``above``, the
    least conversation of the node before the conversation's first turn here."""
    rows = rows.sort_by([("conv_id", "ascending"), ("depth", "ascending")])
    conv, depth, turn, length, above, k1, k2 = (rows[c].to_numpy() for c in ("conv_id", "depth", "turn", "length", "above", *KEY))
    starts = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
    sizes = np.diff(np.append(starts, len(conv)))
    # A subtree's root is named by its key: equal turns may lead on from different nodes.
    turn = turn.copy()
    turn[starts] = k1[starts]
    turn = np.unique(turn, return_inverse=True)[1]
    # Turns are numbered as they come up, so that siblings mostly get neighbouring numbers.
    number, numbered = np.full(len(turn) + 1, -1, np.int64), 1

    trie = DoubleArray(2 * len(conv) + 2)
    at, node = np.zeros(len(starts), np.int64), np.empty(len(conv), np.int64)
    for level in range(int(sizes.max())):
        going = sizes > level
        place = starts[going] + level
        pairs = np.unique(at[going] * len(turn) + turn[place])
        new, first = np.unique(pairs % len(turn), return_index=True)
        first, new = first[number[new] < 0], new[number[new] < 0]
        number[new[np.argsort(first)]] = np.arange(numbered, numbered + len(new))
        numbered += len(new)
        parents, turns = pairs // len(turn), number[pairs % len(turn)]
        order = np.lexsort((turns, parents))
        trie.add_children(parents[order], turns[order])
        at[going] = node[place] = trie.step(at[going], number[turn[place]])

    # Each node once, with its first row: conversations come in ascending order.
    found, row, member = np.unique(node, return_index=True, return_inverse=True)
    count = np.bincount(member)
    parent = np.searchsorted(found, trie.check[found])
    inner = trie.check[found] > 0
    children = np.bincount(parent[inner], minlength=len(found))
    leaves, saved = (children == 0).astype(np.int64), (count - 1) * length[row]
    deepest_first = np.argsort(-depth[row], kind="stable")
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[row][deepest_first])) + 1):
        level = level[inner[level]]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    before = np.where(inner, conv[row][np.where(inner, parent, 0)], above[row])
    columns = [k1[row], k2[row], conv[row], depth[row], before, count, children, leaves, saved, ~inner]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=[*_COLUMNS, "top"])


def _turn_rows(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every turn with its depth and the key of the node there, and a row of
    depth 0 for every conversation; ``below`` counts a conversation's turns from
    this one on."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", F.xxhash64(*text).alias("t"), F.length(text[1]).cast("long").alias("length"))
    ids = rows.select("conv_id") if conversations is None else rows.select("conv_id").union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "t", "length")
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    rows = rows.withColumn("depth", F.row_number().over(in_order).cast("long"))
    rows = rows.withColumn("below", F.count(F.lit(1)).over(Window.partitionBy("conv_id")) - F.col("depth") + 1)
    for key, seed in zip(KEY, (1, 2)):
        rows = rows.withColumn(key, F.bit_xor(F.xxhash64(F.lit(seed), "t", "depth")).over(so_far))
    zero = F.lit(0).cast("long")
    roots = ids.distinct().select("conv_id", zero.alias("depth"), *[zero.alias(k) for k in KEY], zero.alias("t"), zero.alias("length"), F.lit(None).cast("long").alias("below"))
    return rows.select(*roots.columns).union(roots)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """All distinct prefixes of the conversations in ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first; a null role or text is empty, and
    repeated rows are repeated turns.  ``conversations`` may list further
    ``conv_id``s, which have no turns; rows without one are left out.

    A node, the root included, has the least ``conv_id`` of the conversations
    that start with its turns, its ``depth``, its parent's ``parent_conv_id``
    (null at the root), ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens``: over its subtree, the characters of each node's last turn
    times the conversations beyond the first.  No conversations, no nodes.
    """
    rows = stored(_turn_rows(turns, conversations))
    sizes = rows.groupBy(*KEY, "depth").agg(
        F.min("conv_id").alias("least"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("length"), F.sum("below").alias("below")
    )
    upper = stored(sizes.where((F.col("depth") == 0) | (F.col("below") > SHARD_TURNS)))
    marked = rows.drop("below").join(upper.select(*KEY, "least", "n_convs"), KEY, "left")
    by_conv = Window.partitionBy("conv_id").orderBy("depth")
    # The parent of an upper node, or the last upper node before a turn of a shard,
    # and the root of that turn's subtree.
    above = F.last("least", True).over(by_conv.rowsBetween(Window.unboundedPreceding, -1))
    top = [F.first(F.when(F.col("least").isNull(), F.col(k)), True).over(by_conv) for k in KEY]
    marked = stored(marked.select("*", above.alias("above"), F.xxhash64(*top).alias("top")))

    lower = marked.where("least is null")
    shards = -(-lower.count() // SHARD_TURNS) or 1
    dealt = lower.select(F.pmod("top", F.lit(shards)).alias("shard"), "conv_id", "depth", *KEY, F.col("t").alias("turn"), "length", "above")
    schema = ", ".join(f"{c} long" for c in [*_COLUMNS, "top"])
    below = stored(dealt.groupBy("shard").applyInArrow(shard_nodes, schema))
    nodes = below.select(*_COLUMNS).union(_upper_nodes(marked.where("least is not null"), below.where("top = 1")))
    ends = rows.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("end")).select("end.*", "conv_id")
    return PrefixTree(nodes, ends)


def _upper_nodes(path: DataFrame, roots: DataFrame) -> DataFrame:
    """The upper nodes, with the aggregates of all that hangs below them.

    ``path`` has a row for each conversation and upper node on its way.  Every
    upper node, and every root of a shard's subtree, counts for its least
    conversation at its depth.  Summed from the last turn back, a conversation's
    counts give what it adds to each node on its path; a node's aggregate is the
    sum over its conversations, for all below it have their least one there.
    """
    nodes = path.where("conv_id = least")
    place = ["conv_id", "depth"]
    links = nodes.where("depth > 0").select(F.col("above").alias("conv_id"), F.col("depth") - 1).union(roots.select("parent_conv_id", F.col("depth") - 1))
    nodes = nodes.join(links.toDF(*place).groupBy(*place).agg(F.count(F.lit(1)).alias("n_children")), place, "left").fillna(0, ["n_children"])
    nodes = stored(nodes)

    own = nodes.select(*place, (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("length"))
    counts = own.union(roots.select("conv_id", F.col("depth") - 1, "n_leaves", "saved_tokens")).toDF(*place, "leaves", "saved")
    counts = counts.groupBy(*place).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    from_the_end = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    sums = path.join(counts, place, "left").select(*KEY, *[F.sum(c).over(from_the_end).alias(c) for c in ("leaves", "saved")])
    sums = sums.groupBy(*KEY).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    return nodes.join(sums, KEY).withColumn("parent_conv_id", F.col("above")).select(*_COLUMNS)


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node of ``ends``, the SHA-256 of its conversations' ids in
    ascending order, joined by commas.  However many end at one node, a task
    holds no more than a batch of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, None, []
        for batch in batches:
            k1, k2, ids = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero((k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1])) + 1
            for a, b in zip([0, *starts.tolist()], [*starts.tolist(), len(ids)]):
                key, text = (int(k1[a]), int(k2[a])), ",".join(map(str, ids[a:b].tolist()))
                if key == current:
                    digest.update(f",{text}".encode())
                    continue
                if current is not None:
                    done.append((*current, digest.hexdigest()))
                current, digest = key, sha256(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*KEY, "ends_sha256"])
                done = []
        if current is not None:
            yield pa.RecordBatch.from_pydict({"k1": [current[0]], "k2": [current[1]], "ends_sha256": [digest.hexdigest()]})

    by_node = ends.select(*KEY, "conv_id").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
    return by_node.mapInArrow(run, "k1 long, k2 long, ends_sha256 string")
