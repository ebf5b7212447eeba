from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from closepass.llm.saved import saved


def test_stages_hand_on_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name)
        assert docs.columns == columns, name
        assert docs.filter("n_chars != length(text)").count() == 0
        counts.append(docs.count())
    quality, lines, distinct = counts[1:4]
    assert counts[0] > quality == lines >= distinct > 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    words = docs.select(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
    assert last.agg(F.sum("length")).first()[0] == words


def test_run_takes_odd_rows(spark, data_dir):
    assert "batch" in corpus_pipeline.run(spark, f"{data_dir}/odd").columns
