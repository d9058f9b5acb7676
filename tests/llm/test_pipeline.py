import os

import corpus_pipeline
from corpus import SCHEMA


def test_every_stage_takes_an_empty_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0, name


def test_pipeline_runs(spark, data_root):
    pieces = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(pieces.columns)
    assert 0 < pieces.select("doc_id").distinct().count() < 200
