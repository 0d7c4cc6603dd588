"""Cutting lineage with tables written to the cluster's shared folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickwise.session import checkpoint_root

#: Bytes of rows that a Python worker is handed at a time.
BATCH_BYTES = 4 << 20


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path, not yet made, under the folder named by ``spark.checkpoint.dir``."""
    return os.path.join(checkpoint_root(spark), "llm", f"{purpose}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps then read files that every executor sees, so a lost executor
    costs no recomputation of what came before.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession) -> None:
    """From now on Python workers take whole texts a few MB at a time.

    By default a batch has 10,000 rows of any length, and an executor holds it
    several times: as Arrow buffers on both sides and as strings.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
