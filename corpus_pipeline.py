"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and all but the
last return documents with the same columns.  The stages are run one after the
other, each written as Parquet and read again, so a lost executor costs no more
than a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm import bpe, jaccard, langid, packing, quality
from rowsmith.session import new_table_path


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among the kept ones; rows without an id go."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a text or letter, and those that no learned language explains best."""
    found = langid.predict(docs, langid.fit(docs))
    return _keep(docs, found.where((F.col("lang_pred") != langid.UNKNOWN) & (F.col("score") >= 0.5)))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that break the quality rules in the light of their host's record."""
    return _keep(docs, quality.judge(docs).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps of each group of near-duplicates the document with the smallest id, once."""
    groups = jaccard.near_duplicates(docs)
    return _keep(docs, groups.where("doc_id = component_id")).dropDuplicates(["doc_id"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, as pieces of documents with their ids."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack(docs, vocabulary)


STAGES = [
    ("language identification", identify_language),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of one folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_table_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
