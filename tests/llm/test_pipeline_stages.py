"""Settings that hold for every stage of the corpus pipeline."""

import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(0, 24, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 200_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [int(batch["text"].str.len().sum())]})

    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    try:
        stage = corpus_pipeline.in_small_batches(lambda spark, docs, tables_dir: docs.mapInPandas(sizes, "n long"))
        found = [row.n for row in stage(spark, docs, "").collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", before)
    assert sum(found) == 24_000_000
    assert max(found) <= corpus_pipeline.BATCH_BYTES + 1_000_000  # a batch ends with the text that fills it
