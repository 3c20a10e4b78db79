"""Text columns as Arrow buffers: what the operators that run Python share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Texts are worked on in slices of about this many bytes, so memory does not
# depend on how many rows, or how long ones, Spark puts into a batch.
SLICE_BYTES = 4 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,;:!?")] = True


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` in a row, and where each text starts and ends."""
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def strings(column: pa.Array) -> pa.Array:
    """A text column as plain strings, null as the empty text."""
    return column.cast(pa.string()).fill_null("")


def cut(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``data`` cut at ``bounds`` (first and last included), without copying it."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)])


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts have ``limit`` bytes or less, or of one row."""
    _, ends = raw(strings(batch.column(text)))
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Where a run of white space follows a character that surely is none, and
    where a stop or comma follows an ASCII letter.

    The split rules of the word-level and byte-level vocabularies start a new
    token at each of these places whatever stands around it, so the parts
    between them can be encoded one by one.  White space beyond ASCII starts
    with the bytes C2 or E1 to E3; after such characters nothing is cut.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    space = SPACE[data]
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    before = [data[np.maximum(at - k, 0)] for k in (1, 2, 3, 4)]
    sure = (before[0] > 0x20) & (before[0] < 0x7F)
    sure |= (before[0] >= 0x80) & ((before[1] >= 0xC3) | (before[2] >= 0xE4) | (before[3] >= 0xF0))
    return np.concatenate([at[sure], np.flatnonzero(_STOP[data[1:]] & _LETTER[data[:-1]]) + 1])


def joined(cuts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The places in ``cuts`` or ``ends``, whose last is the greatest, in order.
    Marking them is several times faster than sorting."""
    marks = np.zeros(int(ends[-1]) + 1, bool)
    marks[cuts], marks[ends] = True, True
    return np.flatnonzero(marks)


def spread(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]`` one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two neighbours in ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def with_text_columns(
    docs: DataFrame,
    text: str,
    fields: Sequence[T.StructField],
    start: Callable[[], Callable[[pa.Array], Sequence]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``docs`` with columns that are computed from its text column.

    ``start`` runs once in each task and gives the function from texts to new
    columns.  ``keep`` names the columns that the result carries over (all by
    default); one that has the name of a new column is replaced.
    """
    names = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    source = docs.select(*[docs[c] for c in kept], docs[text].alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, "__text"):
                new = [pa.array(c) for c in compute(strings(part.column("__text")))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], names=schema.names)

    return source.mapInArrow(run, schema)
