"""Readers of the vendor files themselves, for deployments that land raw files.

The landed tables mirror these files row by row; these readers produce the
same shapes from a landing directory in one scan each, taking the file name
from the scan's ``_metadata`` column rather than listing files on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.functions.columns import clean_symbol, ticker_from_file_name
from tickwise.sources.daily import EOD_FIELDS, VOLUME_COLUMNS

# Columns of a headerless vendor bar line: bar start, open, high, low, close, volume.
BAR_LINE_SCHEMA = "bar_text string, open double, high double, low double, close double, volume bigint"
BAR_TS_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm")


def read_bar_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every bar file under ``path`` (recursively), tagged with folder and file.

    Unparsable timestamps become null, as in the landed table; the ticker
    follows from the file name with ``ticker_from_file_name``.
    """
    raw = (spark.read.schema(BAR_LINE_SCHEMA).option("recursiveFileLookup", "true")
           .option("mode", "PERMISSIVE").csv(path))
    file_path = F.col("_metadata.file_path")
    parts = F.split(file_path, "/")
    ts = F.coalesce(*[F.try_to_timestamp(F.col("bar_text"), F.lit(fmt)) for fmt in BAR_TS_FORMATS])
    return raw.select(
        F.element_at(parts, -2).alias("folder"),
        F.col("_metadata.file_name").alias("file_name"),
        ts.cast("timestamp_ntz").alias("bar_ts"),
        "open", "high", "low", "close", "volume")


def bar_files_as_bars(spark: SparkSession, path: str) -> DataFrame:
    """The bar files with their ticker: (ticker, folder, file_name, bar_ts, prices, volume)."""
    lines = read_bar_files(spark, path)
    return lines.select(ticker_from_file_name("file_name").alias("ticker"), *lines.columns)


def read_listing_file(spark: SparkSession, path: str) -> DataFrame:
    """The listing text file as (line_id, line), numbered in file order.

    A text file is read in order within each split, and splits follow the
    file's byte order, so ``monotonically_increasing_id`` is increasing in
    file order; it is turned into consecutive numbers per file.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"),
                                         F.monotonically_increasing_id().alias("_pos"))
    from pyspark.sql import Window
    return lines.select(F.row_number().over(Window.orderBy("_pos")).cast("bigint").alias("line_id"), "line")


def read_daily_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily price CSV files under ``path``, one per ticker and named ``<TICKER>.csv``.

    Each file's header line tells where its fields are, so files may order
    them differently, leave some out or have more.  An empty or missing field
    is null, and rows without a valid date are left out.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(path).where(F.trim("value") != "")
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("name"),
                     F.transform(F.split("value", ",", -1), lambda v: F.trim(F.replace(v, F.lit('"'), F.lit("")))).alias("values")))
    names = F.transform("values", lambda v: F.lower(v))
    is_header = F.array_contains(names, "date")
    headers = lines.where(is_header).groupBy("file").agg(F.first(names).alias("names"))  # one row per ticker
    rows = lines.where(~is_header).join(headers, "file")

    def field(name: str):
        return F.get("values", F.array_position("names", F.lit(name.lower())).cast("int") - 1)

    def typed(name: str, column: str):
        # Whole numbers may be written with a decimal point.
        number = field(name).try_cast("double")
        return F.coalesce(field(name).try_cast("bigint"), number.cast("bigint")) if column in VOLUME_COLUMNS else number

    return rows.select(
        clean_symbol(F.regexp_replace("name", r"\.[^.]*$", "")).alias("ticker"),
        F.try_to_date(F.substring(field("date"), 1, 10), "yyyy-MM-dd").alias("date"),
        *(typed(name, column).alias(column) for name, column in EOD_FIELDS)).where("date is not null")
