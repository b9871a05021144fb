"""The stages take effect one after another and keep the documents' columns."""

import corpus_pipeline
from orderflow.sources.tables import read_table


def test_stages(spark, tables_dir):
    docs = read_table(spark, tables_dir, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.stored(stage(spark, docs, tables_dir), "test")
        if name != "BPE encoding":
            assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        assert kept.select("doc_id").subtract(docs.select("doc_id")).count() == 0
        docs = kept
        counts.append(kept.count())
    assert counts[0] > counts[1] == counts[2] >= counts[3] > counts[4] == counts[5] > 0
