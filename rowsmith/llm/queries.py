"""Ready-made jobs over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm import bpe, embeddings, jaccard, langid, ngrams, packing, quality, sharding, toxicity, warc
from rowsmith.session import new_table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def fold(buckets: int) -> Column:
    """A document's place among ``buckets`` equal parts, by its id; rows without an id are in none."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return jaccard.near_duplicates(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    vocabulary = _vocabulary("byte_bpe_50k.json")
    return bpe.digests(bpe.encode(_table(spark, folder, "documents"), vocabulary), vocabulary)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    return sharding.shard_report(sharding.assign_shards(_table(spark, folder, "documents"), shards=40))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return packing.piece_digests(packing.pack(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.judge(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from four fifths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    model = langid.fit(docs.where(~held_out))
    return langid.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents under a model of six sevenths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    scored = ngrams.score(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of two thirds of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    machine = toxicity.fit(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.predict(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    root = root or new_table_path(spark, "archives")
    warc.write(_table(spark, folder, "pages"), root)
    return warc.read(spark, root, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
