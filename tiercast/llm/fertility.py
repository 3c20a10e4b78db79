"""Quality rules on how well a public vocabulary fits a text.

A vocabulary learnt from running text needs few tokens for such text and many
for symbols, shouting and broken encodings.  Each document is measured by its
characters per token, the share of its tokens that are single bytes the
vocabulary has no piece for, and the entropy of its tokens.  What is usual
differs between languages, so each language has its own bands, taken from all
its documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from tiercast.llm.batches import SPACE, raw, spread, sums, with_text_columns
from tiercast.llm.encoding import WordIds, flat

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# The measures, and how far from the middle half of a language's documents a
# document may always be: where that half is nearly equal, its width alone
# would turn away what differs by a hair.
MEASURES = {"chars_per_token": 0.02, "byte_share": 0.02, "token_entropy": 0.1}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeats(owner: np.ndarray, item: np.ndarray) -> np.ndarray:
    """How often each item stands in its own text."""
    pairs = pa.array(owner * (int(item.max(initial=0)) + 1) + item).dictionary_encode().indices.to_numpy()
    return np.bincount(pairs)[pairs] if len(pairs) else pairs


def text_counts(texts: pa.Array, owner: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """The ``COUNTS`` of each text; ``words`` are the numbers of its words."""
    data, ends = raw(texts)
    letters = ~SPACE[data] & ((data & 0xC0) != 0x80)
    n = len(texts)

    # Windows of three words, numbered by way of their first two.
    inside = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.zeros(0, np.int64)
    size = int(words.max(initial=0)) + 1
    pairs = pa.array(words[inside] * size + words[inside + 1]).dictionary_encode().indices.to_numpy().astype(np.int64)
    windows = pa.array(pairs * size + words[inside + 2]).dictionary_encode().indices.to_numpy().astype(np.int64)
    again = inside[_repeats(owner[inside], windows) > 1]
    repeated = np.zeros(len(words), bool)
    for step in range(3):
        repeated[again + step] = True

    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten().dictionary_encode()
    filled = pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    line = lines.indices.to_numpy().astype(np.int64)
    line_owner = np.repeat(np.arange(n), pc.list_value_length(lists).to_numpy())[filled[line]]
    line = line[filled[line]]
    distinct = np.unique(line_owner * (len(filled) + 1) + line) // (len(filled) + 1)
    return [
        np.bincount(owner, minlength=n),
        sums(letters, ends),
        sums(_SYMBOL[data], ends),
        np.bincount(line_owner, minlength=n) - np.bincount(distinct, minlength=n),
        np.bincount(owner, repeated, n).astype(np.int64),
    ]


def token_measures(owner: np.ndarray, tokens: np.ndarray, is_byte: np.ndarray, chars: np.ndarray) -> list[np.ndarray]:
    """The ``MEASURES`` of each text from its tokens, NaN without tokens.

    Entropy is given as a part of the most that so many tokens can have.
    """
    n = len(chars)
    total = np.bincount(owner, minlength=n)
    pairs, count = np.unique(owner * len(is_byte) + tokens, return_counts=True)
    of = pairs // len(is_byte)
    with np.errstate(divide="ignore", invalid="ignore"):
        entropy = -np.bincount(of, count / total[of] * np.log2(count / total[of]), n) / np.log2(total)
        entropy[total == 1] = 1
        return [chars / total, np.bincount(owner, is_byte[tokens], n) / total, np.where(total, entropy, np.nan)]


def measure(docs: DataFrame, vocabulary: str, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``COUNTS`` and ``MEASURES`` to ``docs``; see ``apply_rules``."""

    def start():
        pieces = SentencePieceProcessor(model_file=vocabulary)
        is_byte = np.array([pieces.is_byte(i) or pieces.is_unknown(i) for i in range(pieces.get_piece_size())])
        known = WordIds(lambda words: flat(pieces.encode(words, num_threads=1)))

        def columns(texts):
            lists = pc.ascii_split_whitespace(texts)
            words = lists.flatten().dictionary_encode()
            filled = pc.binary_length(words.dictionary).to_numpy() > 0
            word = words.indices.to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())[filled[word]]
            word = word[filled[word]]
            counts = text_counts(texts, owner, word)
            at = known.numbers(words.dictionary.cast(pa.binary()).to_pylist())[word]
            lengths = known.ends[at + 1] - known.ends[at]
            tokens = spread(known.ids, known.ends[at], lengths).astype(np.int64)
            return [*counts, *token_measures(np.repeat(owner, lengths), tokens, is_byte, counts[1])]

        return columns

    fields = [T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField(c, T.DoubleType()) for c in MEASURES]
    return with_text_columns(docs, text, fields, start, keep)


def apply_rules(docs: DataFrame, vocabulary: str, text: str = "text", lang: str = "lang", keep: Sequence[str] | None = None, width: float = 2.5) -> DataFrame:
    """Add counts, measures and the verdict ``kept`` to ``docs``.

    Words are what white space in ASCII separates; each is encoded alone with
    the sentencepiece model ``vocabulary``.  ``base_failed`` marks texts of
    fewer than 50 words, or of which over half the words stand in three-word
    windows that the text repeats.  Others are kept if every measure lies
    within ``width`` times the width of the middle half of their language's
    documents from that half.  A null language is one of its own.  Null and
    empty texts have no words and fail.  Columns with these names are replaced.
    """
    keep = list(docs.columns if keep is None else keep)
    # Measured once, for the bands and for the verdicts.
    found = measure(docs.withColumn("__lang", docs[lang]), vocabulary, text, [*keep, "__lang"])
    found = found.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).checkpoint()
    quartiles = [F.percentile_approx(c, [0.25, 0.75], 1000).alias(f"__{c}") for c in MEASURES]
    bands = found.where(~F.col("base_failed")).groupBy(F.col("__lang").alias("__of")).agg(*quartiles)
    joined = found.join(bands, found["__lang"].eqNullSafe(bands["__of"]), "left")
    fits = ~F.col("base_failed")
    for name, least in MEASURES.items():
        low, high = F.col(f"__{name}")[0], F.col(f"__{name}")[1]
        margin = F.greatest(width * (high - low), F.lit(least))
        fits = fits & F.col(name).between(low - margin, high + margin)
    return joined.withColumn("kept", F.coalesce(fits, F.lit(False))).drop("__lang", "__of", *[f"__{c}" for c in MEASURES])
