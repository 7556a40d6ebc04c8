from __future__ import annotations

import corpus_pipeline
from starweave.llm.common import read_table


def test_stages_pass_documents_on(spark, odd, scratch):
    docs = read_table(spark, odd, "documents")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    assert {"sequence_id", "length", "ids", "pieces"} == {*docs.columns}


def test_run_over_documents(spark, small):
    assert corpus_pipeline.run(spark, small).count() > 0
