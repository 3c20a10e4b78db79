"""Encode and decode whole texts, sharing the work on passages that repeat.

Texts are cut where a rolling hash of the last 32 bytes has its low bits all
zero, so a passage has the same cuts in every document that holds it.  A cut
can fall inside a token, and then neither side's encoding is that of the
text.  Each join is therefore encoded again as one part that reaches, on both
sides, to the nearest place where every encoding starts a new token; from
there on the chunk's own encoding and the text's agree exactly.  Where a side
has no such place, the part reaches on into the next chunk.  Each distinct
part is encoded once for all documents of a slice of the task's rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tiercast.llm.batches import cut, joined, raw, safe_cuts, spread, with_text_columns
from tiercast.llm.encoding import byte_alphabet, encoder, load_tokenizer

_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)


def chunk_cuts(data: np.ndarray, bits: int) -> np.ndarray:
    """Where the rolling hash cuts: after one byte in ``2 ** bits`` on average."""
    h = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        shifted = h[:-step] << np.uint32(step)
        h = h.copy()
        h[step:] += shifted
    # The high bits depend on all 32 bytes.
    return np.flatnonzero(h >> np.uint32(32 - bits) == 0) + 1


def parts_of(texts: pa.Array, bits: int) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Chunks and joins in text order, and the number of each text's first one."""
    data, ends = raw(texts)
    safe = joined(safe_cuts(data), ends)
    after = np.searchsorted(safe, chunk_cuts(data, bits))
    bounds = joined(np.concatenate([safe[after], safe[np.maximum(after - 1, 0)]]), ends)
    return cut(data, bounds).dictionary_encode(), np.searchsorted(bounds, ends)


class ChunkEncoder:
    """Token ids of whole texts, each distinct chunk and join encoded once."""

    def __init__(self, path: str, bits: int = 9):
        self.encode, self.bits = encoder(path), bits

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts, first = parts_of(texts, self.bits)
        ids, ends = self.encode(parts.dictionary.cast(pa.string()))
        at = parts.indices.to_numpy()
        lengths = np.diff(ends)[at]
        return spread(ids, ends[at], lengths), np.concatenate([[0], np.cumsum(lengths)])[first]


def token_bytes(path: str) -> pa.Array:
    """The bytes that each id of a byte-level vocabulary stands for."""
    tokenizer = load_tokenizer(path)
    byte = byte_alphabet()
    added = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
    size = tokenizer.get_vocab_size()
    return pa.array([added[i].encode() if i in added else bytes(byte[c] for c in tokenizer.id_to_token(i)) for i in range(size)], pa.binary())


def _digests(values: pa.Array, bounds: np.ndarray, drop_last: int) -> list[str]:
    """SHA-256 of ``values`` joined, between each two neighbours in ``bounds``."""
    data, ends = raw(values)
    view, ends = memoryview(np.ascontiguousarray(data)), ends[bounds].tolist()
    return [sha256(view[a : max(a, b - drop_last)]).hexdigest() for a, b in zip(ends, ends[1:])]


def encode_and_decode(docs: DataFrame, tokenizer: str, text: str = "text", with_ids: bool = True, keep: Sequence[str] | None = None) -> DataFrame:
    """Add the encoding of each text and a proof of it to ``docs``.

    ``token_ids`` (left out unless ``with_ids``) and ``n_tokens`` are what the
    tokenizers library gives for the byte-level vocabulary file ``tokenizer``
    without begin and end tokens.  ``ids_sha256`` is the SHA-256 of the ids in
    decimal, joined by commas; ``decoded_sha256`` that of the text decoded
    from them.  A null text is encoded as an empty one: no ids, the digest of
    nothing.  Columns of these names are replaced.
    """
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]
    fields += [T.StructField("token_ids", T.ArrayType(T.IntegerType()))] * with_ids

    def start():
        encode = ChunkEncoder(tokenizer)
        meaning = token_bytes(tokenizer)
        digits = pa.array([f"{i}," for i in range(len(meaning))]).cast(pa.binary())

        def columns(texts):
            ids, ends = encode(texts)
            taken = pa.array(ids)
            shown, decoded = (_digests(pc.take(table, taken), ends, comma) for table, comma in ((digits, 1), (meaning, 0)))
            new = [np.diff(ends), shown, decoded]
            if with_ids:
                new.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), taken.cast(pa.int32())))
            return new

        return columns

    return with_text_columns(docs, text, fields, start, keep)
