"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

With X the centred rows, each step multiplies a unit vector v by X and the
result u by Xᵀ, makes both orthogonal to all earlier ones, and so builds the
bidiagonal matrix B with X V = U B.  The singular values of B, divided by the
square root of the row count, are the deviations along the components, and its
right singular vectors, turned back by V, are the components.

A left vector u has an entry per row.  It is never stored: u = X w for a short
vector w, so one pass over the rows gives a step's two products and u's overlap
with all earlier left vectors, and only sums of the vectors' width leave Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.llm.tables import stored

# Rows of one stored block of vectors.
BLOCK_ROWS = 8192
# A direction with less than this part of the total variance counts as none.
NOTHING = 1e-20


def whole_numbers(vectors: DataFrame, vector: str, scale: int, offset: int) -> DataFrame:
    """``vectors`` with ``vector`` as whole numbers, ``floor(scale * x) + offset``
    for each entry x.  Rows whose vector is null, holds an entry that is null,
    NaN or 2^40 or more in size, or has another length than most, are left out."""
    x = vectors[vector].cast("array<double>")
    usable = vectors.where(F.coalesce(F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < 2.0**40)), F.lit(False)))
    widths = usable.groupBy(F.size(x).alias("width")).count().orderBy(F.desc("count"), "width").head(1)
    whole = F.transform(x, lambda v: F.floor(v * scale) + F.lit(offset).cast("long"))
    return usable.where(F.size(x) == (widths[0].width if widths else 0)).withColumn(vector, whole)


@dataclass
class Whitening:
    """``rows`` and the exact ``sums`` of the fitted vectors, their
    ``components`` (one per row, by falling variance), the ``variances`` along
    them, and the ``total`` variance."""

    rows: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.rows for s in self.sums])

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total

    def apply(self, points: np.ndarray) -> np.ndarray:
        return (points - self.mean) @ self.components.T / np.sqrt(self.variances)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(vectors: DataFrame, vector: str) -> DataFrame:
    """The vectors as binary blocks of whole numbers, with each block's sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                points = _matrix(batch.column(0).slice(start, BLOCK_ROWS))
                yield pa.RecordBatch.from_pydict({"n": [len(points)], "sums": [points.sum(axis=0)], "points": [points.tobytes()]})

    return vectors.select(vector).mapInArrow(run, "n long, sums array<long>, points binary")


def _summed(blocks: DataFrame, width: int, of_block) -> np.ndarray:
    """The sum of ``of_block(points)``, an array of fixed length, over all blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column(0):
                total = total + of_block(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"part": [total]})

    parts = blocks.select("points").mapInArrow(run, "part array<double>").select(F.posexplode("part").alias("at", "value"))
    return _totals(parts)


def _totals(parts: DataFrame) -> np.ndarray:
    """The sum of ``value`` at each place ``at``."""
    return np.array([r.total for r in sorted(parts.groupBy("at").agg(F.sum("value").alias("total")).collect())])


def _orthogonal(v: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2 if basis else 0):
        v = v - np.array(basis).T @ (np.array(basis) @ v)
    return v


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = 8) -> Whitening | None:
    """Principal components of ``vector``, an array of whole numbers whose
    length is the same in all rows.

    The steps end when the wanted components have settled and what variance the
    steps have not seen is too little to hold another one like them, at the
    latest after one step per dimension; so equal variances are found too.
    Directions without variance give no component.  An empty table gives None.
    """
    blocks = stored(_blocks(vectors, vector))
    sums = blocks.select("n", F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("n").alias("n"), F.sum("value").alias("s"))
    sums = sorted(sums.collect())
    if not sums:
        return None
    rows, width = sums[0].n, len(sums)
    mean = np.array([r.s / rows for r in sums])

    total = float(_summed(blocks, width, lambda x: ((x - mean) ** 2).sum(keepdims=True)[0])[0])
    random = np.random.default_rng(7)
    right, left, images, diagonal, above = [], [], [], [], []
    values, turned = np.zeros(0), np.zeros((0, width))
    beta = 0.0
    v = random.standard_normal(width)
    while len(right) < width and total > 0:
        v = _orthogonal(v, right)
        v /= np.linalg.norm(v)
        # X p for p = v - beta w, its overlaps with earlier left vectors, and Xᵀ X p.
        p = v - beta * left[-1] if right else v
        known = np.array([p, *left]).T

        def products(x, known=known):
            images = (x - mean) @ known
            return np.concatenate([images[:, 0] @ images, (x - mean).T @ images[:, 0]])

        out = _summed(blocks, width, products)
        overlaps, image = out[1 : known.shape[1]], out[known.shape[1] :]
        if left:
            p = p - np.array(left).T @ overlaps
            image = image - np.array(images).T @ overlaps
        alpha = np.sqrt(max(out[0] - overlaps @ overlaps, 0.0))
        if alpha**2 <= NOTHING * total:
            alpha, p, image = 0.0, np.zeros(width), np.zeros(width)
        else:
            p, image = p / alpha, image / alpha
        right.append(v)
        left.append(p)
        images.append(image)
        diagonal.append(alpha)
        v = _orthogonal(image - alpha * v, right)
        beta = float(np.linalg.norm(v))
        ends, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        if beta**2 <= NOTHING * total:
            beta, v = 0.0, random.standard_normal(width)
        above.append(beta)
        wanted = values[:components]
        if len(wanted) == components:
            unseen = total - (values**2).sum()
            gap = np.min(-np.diff(values[: components + 1])) if len(values) > components else 0.0
            settled = beta * np.abs(ends[-1, :components]).max() <= 1e-13 * gap
            if settled and unseen < wanted[-1] ** 2 / 2:
                break
    if not right:
        return Whitening(rows, [r.s for r in sums], np.zeros((0, width)), np.zeros(0), 0.0)
    found = values[:components] ** 2 > NOTHING * 1e4 * total
    axes = turned[:components][found] @ np.array(right)
    axes /= np.linalg.norm(axes, axis=1, keepdims=True)
    return Whitening(rows, [r.s for r in sums], axes, values[:components][found] ** 2 / rows, total / rows)


def with_whitened(vectors: DataFrame, model: Whitening, vector: str = "vector") -> DataFrame:
    """``vectors`` with ``whitened``: each row's deviation from the mean along
    the model's components, with variance one along each over the fitted rows.
    A column of that name is replaced."""
    kept = [vectors[c] for c in vectors.columns if c.lower() not in ("whitened", "__point")]
    source = vectors.select(*kept, vectors[vector].alias("__point"))
    names = [f.name for f in source.schema.fields[:-1]] + ["whitened"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                white = model.apply(_matrix(batch.column(len(names) - 1)))
                ends = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
                column = pa.ListArray.from_arrays(ends, pa.array(white.ravel(), pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], names=names)

    schema = source.drop("__point").withColumn("whitened", F.lit(None).cast("array<double>")).schema
    return source.mapInArrow(run, schema)


def identity_error(whitened: DataFrame) -> float:
    """The largest entry, in absolute value, of the covariance of ``whitened``
    (divisor: row count) minus the identity; 0 for an empty table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                white = _matrix(batch.column(0))
                white = np.column_stack([np.ones(len(white)), white])
                yield pa.RecordBatch.from_pydict({"part": [(white.T @ white).ravel()]})

    parts = whitened.select("whitened").mapInArrow(run, "part array<double>").select(F.posexplode("part").alias("at", "value"))
    sums = _totals(parts)
    if len(sums) < 2:
        return 0.0
    moments = sums.reshape(int(len(sums) ** 0.5), -1) / sums[0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())
