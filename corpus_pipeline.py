"""From raw documents to packed training sequences in five stages.

Bad texts are dropped, one document of each near-duplicate group stays,
secrets are replaced, sources are mixed to target weights, and what remains
is packed.  Each stage is written as Parquet and read by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm.encoder import tokenizer_file
from tickwise.llm.mixing import mixed_rows
from tickwise.llm.near_duplicates import distinct_documents
from tickwise.llm.packing import pack_documents
from tickwise.llm.quality import good_documents
from tickwise.llm.secret_scan import without_secrets
from tickwise.llm.storage import limit_batches, written
from tickwise.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model predicts to be good."""
    limit_batches(spark)
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of texts linked by five-word shingles, whatever their doc_ids."""
    limit_batches(spark)
    return distinct_documents(docs, words=5)


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the secrets in their texts."""
    limit_batches(spark)
    return without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the target shares; those of scarce sources may come twice."""
    return mixed_rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 1,024."""
    limit_batches(spark)
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("secrets", replace_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
