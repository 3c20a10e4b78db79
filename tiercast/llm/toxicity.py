"""Score documents for toxicity with a classifier trained on labelled ones."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiercast.llm.batches import strings, with_text_columns
from tiercast.llm.subword_classifier import SubwordClassifier, train


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = 4000) -> SubwordClassifier:
    """Train on the documents that ``labels`` (``doc_id``, ``label`` 0 or 1)
    marks, on ``sample`` of them at most, taken by a hash of the id.

    The sample bounds what is sent to the tasks and to the driver; its texts
    are used whole, copies once, toxic if one of them is marked so.  Labels of null, or without a document, are
    left out.
    """
    known = labels.select(labels[doc_id].alias("__id"), labels[label].cast("int").alias("__label")).dropna()
    chosen = known.orderBy(F.xxhash64("__id"), "__id").limit(sample)
    rows = docs.join(F.broadcast(chosen), docs[doc_id] == chosen["__id"]).select(docs[text].alias("text"), "__label").dropna()
    rows = rows.groupBy("text").agg(F.max("__label").alias("__label")).toArrow()
    # In a fixed order, so that equal inputs give equal models.
    rows = rows.sort_by("text").combine_chunks()
    model = train(strings(rows["text"].combine_chunks()), rows["__label"].to_numpy().astype(np.int64))
    # Arrow would keep the memory of the texts for the rest of the session.
    del rows
    pa.default_memory_pool().release_unused()
    return model


def with_toxicity(docs: DataFrame, model: SubwordClassifier, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``toxicity``, the probability that a text is toxic, to ``docs``.

    Null and empty texts get the probability of a text without words.  A
    column of this name is replaced.
    """
    return with_text_columns(docs, text, [T.StructField("toxicity", T.DoubleType())], lambda: lambda texts: [model(texts)], keep)
