"""Whole texts reach Python workers in small batches in every stage that reads them."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("stage, step", [
    ("keep_good", "good_documents"), ("keep_distinct", "distinct_documents"), ("replace_secrets", "without_secrets"),
    ("pack_sequences", "pack_documents")])
def test_batches_of_long_texts_are_small(spark, small_dir, monkeypatch, stage, step):
    """The texts are made up."""
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": pa.array([batch.nbytes], pa.int64())})

    monkeypatch.setattr(corpus_pipeline, step, lambda docs, *_, **__: docs.mapInArrow(sizes, "size bigint"))
    monkeypatch.setattr(corpus_pipeline, "tokenizer_file", str)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 100, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat('made up ', 25000)").alias("text"))
    found = [r["size"] for r in getattr(corpus_pipeline, stage)(spark, docs, small_dir).collect()]
    assert sum(found) > 19_000_000 and max(found) < 6_000_000
