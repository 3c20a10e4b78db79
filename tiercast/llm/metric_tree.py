"""Exact search for the highest inner products with M-trees.

An inner product is no metric, so each vector x gets one more component,
``sqrt(m - |x|^2)`` for the greatest squared length m in its tree, and each
query a zero.  Distances then fall exactly as inner products rise.

``build_index`` deals the vectors over trees of bounded size and returns the
trees' pages.  A page holds entries; each has a centre, the radius around it
that covers all below, and its distance to the centre of the page.  The search
opens pages in order of the nearest that they could hold, and leaves out every
entry whose stored distances already prove it too far, without computing its
distance to the query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors in one tree, queries searched with it in one task, entries of a page.
TREE_ROWS = 8192
QUERY_BLOCK = 4096
PAGE = 128
FAN = 16

_PAGES = (
    "width int, tree int, page int, leaf boolean, lift double, vectors array<double>, "
    "radius array<double>, to_centre array<double>, below array<int>, ids array<array<long>>"
)
_FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, vec_id: str, embedding: str, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as ``floor(scale * x)``.
    Rows go whose id or vector is null, or that hold a component that is null,
    NaN or, times ``scale``, 2^21 or more in size: up to there the products of
    vectors with a thousand components are exact."""
    x = vectors[embedding].cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) * scale < 2.0**21))
    return vectors.where(vectors[vec_id].isNotNull() & x.isNotNull() & usable).select(
        vectors[vec_id].cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector")
    )


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _away(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


def tree_pages(points: np.ndarray) -> Iterator[tuple[bool, np.ndarray, np.ndarray, np.ndarray, list[int]]]:
    """The pages of a tree over distinct ``points``, the root first: whether
    it is a leaf, its entries' points, radii, distances to the page's centre,
    and the numbers of the pages below."""
    pick = np.random.default_rng(0)
    waiting, count = [(np.arange(len(points)), points[0])], 1
    for members, centre in waiting:
        if len(members) <= PAGE:
            yield True, members, np.zeros(len(members)), _away(points[members], centre), []
            continue
        centres = pick.choice(len(members), FAN, replace=False)
        away = np.stack([_away(points[members], points[members[c]]) for c in centres], axis=1)
        nearest = away.argmin(axis=1)
        nearest[centres] = np.arange(FAN)
        groups = [np.flatnonzero(nearest == i) for i in range(FAN)]
        for c, group in zip(centres, groups):
            waiting.append((members[group], points[members[c]]))
        yield False, members[centres], np.array([away[g, i].max() for i, g in enumerate(groups)]), _away(points[members[centres]], centre), list(range(count, count + FAN))
        count += FAN


def build_index(vectors: DataFrame) -> DataFrame:
    """The pages of M-trees over ``vectors`` (``vec_id``, ``vector``).

    Vectors of different widths go into different trees.  Equal vectors are
    one entry with all their ids.
    """
    trees = -(-vectors.count() // TREE_ROWS) or 1

    def build(rows: pa.Table) -> pa.Table:
        found = _matrix(rows["vector"], len(rows))
        distinct, at = np.unique(found, axis=0, return_inverse=True)
        at, ids = at.reshape(-1), rows["vec_id"].to_numpy()
        order = np.lexsort((ids, at))
        owners = np.split(ids[order], np.cumsum(np.bincount(at))[:-1])
        lengths = (distinct**2).sum(axis=1)
        lift = float(lengths.max())
        points = np.column_stack([distinct, np.sqrt(lift - lengths)])
        pages = [
            (found.shape[1], rows["tree"][0].as_py(), number, leaf, lift, distinct[of].reshape(-1), radius, near, below, [owners[i] for i in of] if leaf else [])
            for number, (leaf, of, radius, near, below) in enumerate(tree_pages(points))
        ]
        return pa.table(list(map(list, zip(*pages))), schema=_arrow(_PAGES))

    dealt = vectors.select("vec_id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("int").alias("tree"))
    return dealt.groupBy("width", "tree").applyInArrow(build, _PAGES)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}

    def kind(name: str) -> pa.DataType:
        return pa.list_(kind(name[6:-1])) if name.startswith("array<") else kinds[name]

    return pa.schema([(name, kind(of)) for name, of in (field.split() for field in schema.split(", "))])


class Tree:
    """A tree's pages in memory, and the search over them."""

    def __init__(self, pages: pa.Table):
        pages = pages.sort_by("page")
        self.lift = pages["lift"][0].as_py()
        width = pages["width"][0].as_py()
        self.pages = []
        for row in pages.select(["leaf", "vectors", "radius", "to_centre", "below", "ids"]).to_batches(max_chunksize=1):
            leaf, flat, radius, near, below, ids = (c[0] for c in row.columns)
            near = near.values.to_numpy()
            vectors = flat.values.to_numpy().reshape(len(near), width)
            self.pages.append((leaf.as_py(), vectors, radius.values.to_numpy(), near, below.as_py(), ids))

    def best(self, ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """The ``k`` best (query id, vec_id, score) of each of ``queries``, without
        its own id.

        Pages are opened in order of the nearest that they could hold for any
        query, each with the queries for which it could hold a hit, so a page's
        distances are one matrix product."""
        most = (queries**2).sum(axis=1) + self.lift
        # Distances are rounded; this much further away may still be a tie.
        slack = 1e-6 * (1 + np.sqrt(most))
        found: list[list[tuple[int, int]]] = [[] for _ in ids]
        reach = np.full(len(ids), np.inf)
        waiting = [(0.0, 0, np.arange(len(ids)), np.zeros(len(ids)), None)]
        while waiting:
            _, number, asked, bounds, centre = heapq.heappop(waiting)
            still = bounds <= reach[asked]
            asked = asked[still]
            if not len(asked):
                continue
            leaf, vectors, radius, near, below, owners = self.pages[number]
            possible = np.ones((len(asked), len(near)), bool)
            if centre is not None:
                # Stored distances to the page's centre rule out entries unseen.
                possible = np.abs(centre[still][:, None] - near) - radius <= reach[asked][:, None]
            at = np.flatnonzero(possible.any(axis=0))
            scores = queries[asked] @ vectors[at].T
            away = np.sqrt(np.maximum(most[asked][:, None] - 2 * scores, 0))
            if not leaf:
                bounds = np.maximum(away - radius[at], 0)
                going = possible[:, at] & (bounds <= reach[asked][:, None])
                for i in np.flatnonzero(going.any(axis=0)).tolist():
                    to = going[:, i]
                    heapq.heappush(waiting, (float(bounds[to, i].min()), below[at[i]], asked[to], bounds[to, i], away[to, i]))
                continue
            close = away <= reach[asked][:, None]
            for row in np.flatnonzero(close.any(axis=1)).tolist():
                query, hits = asked[row], np.flatnonzero(close[row])
                if len(hits) > k + 1:
                    # One entry may hold the query's own id only; ties with the last place stay.
                    last = np.partition(away[row, hits], k)[k]
                    hits = hits[away[row, hits] <= last + slack[query]]
                best = found[query]
                for i in hits.tolist():
                    # Equal vectors tie, so of their ids only the smallest count.
                    own = owners[int(at[i])].values.to_numpy()
                    best += [(-int(scores[row, i]), v) for v in own[own != ids[query]][:k].tolist()]
                best.sort()
                del best[k:]
                if len(best) == k:
                    reach[query] = max(most[query] + 2 * best[-1][0], 0) ** 0.5 + slack[query]
        return [(int(q), v, -score) for q, best in zip(ids, found) for score, v in best]


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors of ``index`` with the highest inner product with each
    of ``queries`` (``vec_id``, ``vector``), leaving out the query's own id.

    Queries are dealt over blocks, and each block is searched with each tree in
    a task of its own.  One row (``query_id``, ``rank`` from 1, ``vec_id``,
    ``score``) for each hit; of equal scores the smaller ``vec_id`` comes
    first.  With fewer than ``k`` other vectors all are returned; a query meets
    only vectors of its own width.  Repeated query ids are searched once.
    """
    index, queries = index.checkpoint(), queries.dropDuplicates(["vec_id"])
    blocks = F.lit(-(-queries.count() // QUERY_BLOCK) or 1)
    asked = queries.select(F.col("vec_id").alias("query_id"), "vector", F.size("vector").alias("query_width"), F.pmod(F.xxhash64("vec_id"), blocks).cast("int").alias("query_block"))
    trees = index.where("page = 0").select(F.col("width").alias("query_width"), F.col("tree").alias("query_tree"))
    asked = asked.join(trees, "query_width")
    pages = index.withColumn("block", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))

    def answer(pages: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(pages) and len(asked):
            tree = Tree(pages)
            found = tree.best(asked["query_id"].to_numpy(), _matrix(asked["vector"], len(asked)), k)
        return pa.table([list(c) for c in zip(*found)] or [[], [], []], schema=_arrow(_FOUND))

    hits = pages.groupBy("width", "tree", "block").cogroup(asked.groupBy("query_width", "query_tree", "query_block")).applyInArrow(answer, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
