"""Prepare a corpus of documents for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables, and returns documents with the columns that it got;
the last one returns pieces of packed sequences.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tiercast.llm.mixture_packing import pack
from tiercast.llm.perplexity import judge_quality
from tiercast.llm.queries import TOXIC, vocabulary
from tiercast.llm.simhash import drop_near_duplicates
from tiercast.llm.site_lines import drop_site_lines
from tiercast.llm.toxicity import learn_toxicity, with_toxicity


# The columns that stages work with.
KNOWN = ("doc_id", "text", "lang", "source")


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all other columns under names that no stage uses."""
    return docs.toDF(*[c if c in KNOWN else f"__column_{i}" for i, c in enumerate(docs.columns)])


def _back(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``result``, which a stage made of them apart."""
    return result.select(*_apart(docs).columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones finds clean."""
    model = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _back(with_toxicity(_apart(docs), model).where(f"toxicity < {TOXIC}"), docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for trusted text in their language."""
    judged = judge_quality(_apart(docs), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _back(judged.where("good_quality"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their sources repeat."""
    return _back(drop_site_lines(_apart(docs)), docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens."""
    return pack(docs, vocabulary("word_bpe_49k.json"), 2)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``.

    Every stage's result is written below the session's checkpoint folder and
    read again by the next, so a lost executor never costs a finished stage.
    """
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
