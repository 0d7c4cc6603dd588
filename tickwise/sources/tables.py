"""Reading the landed tables.

Every landed table is a Parquet dataset named ``<name>.parquet`` inside one
data folder.  Readers take that folder as an argument; nothing here knows
where a particular deployment keeps its data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "trade_ticks", "bar_rows", "landing_files", "eod_payloads", "macro_obs",
    "listing_lines", "campaign_polls", "broker_accounts", "order_log",
    "news_pages", "portfolios",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(path: str) -> str:
    """A path a file stream source accepts for ``path``.

    File stream sources list a directory or a glob pattern.  A dataset stored
    as one file becomes a glob that matches exactly that file.
    """
    if os.path.isdir(path) or not path:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed table, with the schema of its batch form."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))
