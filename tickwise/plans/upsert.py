"""Merging newly fetched daily-price responses into the daily prices table.

Each merge keeps, per (ticker, date), the row of the latest fetch (then the
higher request id), whatever the order or grouping of the batches, and
merging a batch twice changes nothing.  The table lies in folders by year; a
merge writes new folders for the years that its responses touch and leaves
the others as they are, so a reader of an older version is never disturbed.

A merge counts once its state record is written.  The record names the years
written and the last merged ``fetched_at``; the merged requests are listed
beside it, so a response that arrives late, or that shares its fetch time
with merged ones, is still picked up by the next run.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.session import checkpoint_root
from tickwise.sources.daily import EOD_FIELDS, VOLUME_COLUMNS, parse_eod_payloads
from tickwise.sources.tables import read_table, table_path
from tickwise.streaming.runner import read_or_empty

VALUE_COLUMNS = [c for _, c in EOD_FIELDS] + ["request_id"]
OUTPUT_COLUMNS = ["ticker", "date", *VALUE_COLUMNS]
STATE_SCHEMA = "version bigint, merge string, years array<int>, last_fetched_at timestamp"
REQUEST_SCHEMA = "request_id bigint, ticker string, fetched_at timestamp, merge string"
REQUEST_KEY = ["request_id", "ticker", "fetched_at"]


def _resolve(rows: DataFrame) -> DataFrame:
    best = (rows.groupBy("ticker", "date")
            .agg(F.max_by(F.struct(*VALUE_COLUMNS, "fetched_at"), F.struct("fetched_at", "request_id")).alias("b")))
    return best.select("ticker", "date", *[F.col(f"b.{c}").alias(c) for c in (*VALUE_COLUMNS, "fetched_at")])


def _parsed(payloads: DataFrame) -> DataFrame:
    return parse_eod_payloads(payloads).select("ticker", "date", *VALUE_COLUMNS, "fetched_at")


def _with_year(rows: DataFrame) -> DataFrame:
    return rows.withColumn("year", F.coalesce(F.year("date"), F.lit(0)))


def merge_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per finished merge."""
    return read_or_empty(spark, os.path.join(table_dir, "state"), STATE_SCHEMA)


def merged_table(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The table after the last finished merge: each year as its newest merge wrote it."""
    live = (merge_history(spark, table_dir).select("version", "merge", F.explode("years").alias("year"))
            .groupBy("year").agg(F.max_by("merge", "version").alias("merge")).collect())  # one row per year
    if not live:
        return spark.createDataFrame([], schema)
    rows = os.path.join(table_dir, "rows")
    folders = [os.path.join(rows, f"merge={r['merge']}", f"year={r['year']}") for r in live]
    return spark.read.schema(schema).parquet(*folders)


def _merge(spark: SparkSession, pending: DataFrame, table_dir: str, schema) -> None:
    incoming = _with_year(_parsed(pending)).checkpoint()
    years = sorted(r[0] for r in incoming.select("year").distinct().collect())
    merge = f"m{uuid.uuid4().hex[:16]}"
    touched = _with_year(merged_table(spark, table_dir, schema)).where(F.col("year").isin(years))
    (_with_year(_resolve(incoming.unionByName(touched).drop("year"))).repartition("year", "ticker")
     .write.partitionBy("year").parquet(os.path.join(table_dir, "rows", f"merge={merge}")))
    (pending.select(*REQUEST_KEY, F.lit(merge).alias("merge"))
     .write.mode("append").parquet(os.path.join(table_dir, "requests")))
    version = (merge_history(spark, table_dir).agg(F.max("version")).first()[0] or 0) + 1
    (pending.agg(F.lit(version).cast("bigint").alias("version"), F.lit(merge).alias("merge"),
                 F.lit(years).cast("array<int>").alias("years"), F.max("fetched_at").alias("last_fetched_at"))
     .write.mode("append").parquet(os.path.join(table_dir, "state")))


def upsert_batches(spark: SparkSession, payloads: DataFrame, table_dir: str, batch_key=None) -> DataFrame:
    """Merge the responses in ``payloads`` that no earlier merge holds and return the resulting table.

    All of them are one merge, or one merge for each value of ``batch_key``.
    """
    checkpoint_root(spark)
    schema = _parsed(payloads).schema
    finished = merge_history(spark, table_dir).select("merge")
    merged = read_or_empty(spark, os.path.join(table_dir, "requests"), REQUEST_SCHEMA).join(finished, "merge")
    pending = payloads.join(merged.select(*REQUEST_KEY).distinct(), REQUEST_KEY, "left_anti")
    if batch_key is not None:
        for value in [r[0] for r in pending.select(batch_key.alias("k")).distinct().orderBy("k").collect()]:
            _merge(spark, pending.where(batch_key.eqNullSafe(F.lit(value))), table_dir, schema)
    elif not pending.isEmpty():
        _merge(spark, pending, table_dir, schema)
    return merged_table(spark, table_dir, schema).select(
        *[(F.col(c).cast("bigint") if c in VOLUME_COLUMNS else F.col(c)).alias(c) for c in OUTPUT_COLUMNS])


def upsert_daily_prices(spark: SparkSession, data_dir: str, resume: bool = False) -> DataFrame:
    """Merge all landed responses into the upserted daily prices table.

    The table lives under the shared checkpoint root.  With ``resume`` its
    folder is derived from the source path, so a re-run merges only the
    responses that arrived since; otherwise each run builds a new table.
    """
    source = table_path(data_dir, "eod_payloads")
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    if not resume:
        tag = f"{tag}-{uuid.uuid4().hex[:12]}"
    table_dir = os.path.join(checkpoint_root(spark), "warehouse", "market.db", f"daily_prices_merged_{tag}")
    return upsert_batches(spark, read_table(spark, data_dir, "eod_payloads"), table_dir)
