"""The operators applied to the tables of a folder.

Each function takes the session and the folder that holds ``documents``,
``labels`` and ``embeddings`` as Parquet, and works on every row and on whole
texts.  Vocabulary files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.chunk_encoding import encode_and_decode
from tiercast.llm.decontamination import find_test_text
from tiercast.llm.fertility import COUNTS, MEASURES, apply_rules
from tiercast.llm.metric_tree import build_index, search, whole_vectors
from tiercast.llm.mixture_packing import pack
from tiercast.llm.perplexity import judge_quality
from tiercast.llm.prefix_trie import KEY, end_digests, prefix_tree
from tiercast.llm.simhash import near_duplicates
from tiercast.llm.site_lines import drop_site_lines
from tiercast.llm.token_counts import count_tokens
from tiercast.llm.toxicity import learn_toxicity, with_toxicity
from tiercast.llm.whitening import fit_whitening, identity_error, whole_numbers, with_whitened

# From this probability on a document counts as toxic.
TOXIC = 0.7


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out(doc_id: str) -> Column:
    """The third of all documents whose labels no toxicity model learns from.
    A document without an id is none of them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fertility_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word and line counts of each document, and whether it may stay."""
    judged = apply_rules(_table(spark, source_dir, "documents"), vocabulary("piece_bpe_32k.model"), keep=["doc_id"])
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", *MEASURES)


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    return count_tokens(_table(spark, source_dir, "documents"), vocabulary("byte_bpe_50k.json"), keep=["doc_id"])


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    return pack(_table(spark, source_dir, "documents"), vocabulary("word_bpe_49k.json"), 2, with_ids=False)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of each document's encoding and decoding."""
    return encode_and_decode(_table(spark, source_dir, "documents"), vocabulary("byte_bpe_50k.json"), with_ids=False, keep=["doc_id"])


def documents_without_site_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, without the lines that their sources repeat."""
    return drop_site_lines(_table(spark, source_dir, "documents"))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of each document."""
    return near_duplicates(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The perplexity of each document under a model of trusted ones, and
    whether it is usual for its language."""
    return judge_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"), keep=["doc_id", "lang"])


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of each document, by a model that has seen no label of the
    held-out third."""
    docs = _table(spark, source_dir, "documents")
    model = learn_toxicity(docs, _table(spark, source_dir, "labels").where(~held_out("doc_id")))
    scored = with_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = whole_vectors(_table(spark, source_dir, "embeddings"), "vec_id", "embedding", 256)
    return search(build_index(vectors), vectors.where("vec_id % 50 = 0"), 5)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding along the eight directions of greatest variance, scaled to
    variance one, and its distance from the mean: ``deviation``, multiplied by
    the squared number of embeddings to stay whole, is null beyond a long."""
    vectors = whole_numbers(_table(spark, source_dir, "embeddings"), "embedding", 1024, 100_000).select("vec_id", "embedding")
    model = fit_whitening(vectors, "embedding")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    white = with_whitened(vectors, model, "embedding")
    n, sums = F.lit(model.rows).cast("long"), F.array(*[F.lit(s).cast("long") for s in model.sums])
    away = F.zip_with("embedding", sums, lambda x, s: n * x - s)
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    rows = white.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(identity_error(white)).alias("identity_error"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which."""
    found = find_test_text(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct prefix of the conversations, what sharing it saves, and a
    digest of the conversations that end there."""
    tree = prefix_tree(turns, conversations)
    nodes = tree.nodes.join(end_digests(tree.ends), KEY, "left").drop(*KEY)
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
