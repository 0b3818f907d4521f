"""Every stage of the corpus pipeline works on what the one before it kept."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from rowsmith.session import save_table
from tests.conftest import data_root


def test_stages_drop_what_they_should(spark):
    folder = os.path.join(data_root(), "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = docs.where("length(text) > 1500 AND text NOT LIKE '%#%'").limit(1).withColumn("source", F.lit("made-up.example"))
    # Made up for the test: copies of a good document, one without text, one without a letter and one that says one thing only.
    added = good.withColumn("doc_id", F.explode(F.sequence(F.lit(-5), F.lit(-1)).cast("array<long>"))) \
        .withColumn("text", F.when(F.col("doc_id") == -3, None).when(F.col("doc_id") == -2, "12 34 ...")
                    .when(F.col("doc_id") == -1, F.repeat(F.lit("the same again "), 200)).otherwise(F.col("text")))
    kept, left = save_table(docs.unionByName(added), "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, save_table(stage(spark, kept, folder), "kept")
        assert kept.columns == docs.columns and kept.exceptAll(before).count() == 0
        left.append({r.doc_id for r in kept.where("doc_id < 0").select("doc_id").collect()})
    assert left == [{-5, -4, -1}, {-5, -4}, {-5}]
    assert kept.count() > 0.5 * docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    assert pieces.select("doc_id").distinct().count() == kept.count()
    assert corpus_pipeline.identify_language(spark, docs.limit(0), folder).count() == 0
