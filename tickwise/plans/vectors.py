"""Jobs over labelled embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.clusters import centers, clean_vectors, silhouette
from tickwise.sources.tables import read_table


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean vector of each label."""
    return centers(clean_vectors(read_table(spark, data_dir, "embeddings")))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the labelled vectors under squared Euclidean distance."""
    return silhouette(clean_vectors(read_table(spark, data_dir, "embeddings")))
