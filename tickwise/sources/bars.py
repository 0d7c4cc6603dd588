"""Vendor intraday bars, landed as one row per CSV line.

Each landed line carries its file name and folder.  The ticker lives in the
file name, a re-delivery (``_r2``) revises some bars, and a file loaded twice
repeats its lines exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickwise.functions.columns import null_if_nan, ticker_from_file_name

PRICE_COLUMNS = ("open", "high", "low", "close")


def load_bars(bar_rows: DataFrame) -> DataFrame:
    """One row per distinct landed line, flagged valid or not.

    A line is identified by (folder, file name, line number); a file loaded
    twice contributes its lines once.  Invalid lines are kept and flagged:
    a missing timestamp or price, a non-positive price, or a high/low that
    does not bracket open and close.
    """
    lines = bar_rows.dropDuplicates(["folder", "file_name", "line_no"])
    o, h, lo, c = (null_if_nan(x) for x in PRICE_COLUMNS)
    prices_present = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    positive = (o > 0) & (h > 0) & (lo > 0) & (c > 0)
    bracketed = (h >= lo) & (h >= o) & (h >= c) & (lo <= o) & (lo <= c)
    valid = F.col("bar_ts").isNotNull() & prices_present & positive & bracketed
    return lines.select(
        ticker_from_file_name("file_name").alias("ticker"),
        F.regexp_extract("folder", r"(\d+)min", 1).cast("int").alias("interval_min"),
        F.col("file_name").alias("source_file"),
        F.col("line_no").cast("int").alias("line_no"),
        F.col("bar_ts").alias("ts"),
        o.alias("open"), h.alias("high"), lo.alias("low"), c.alias("close"),
        F.col("volume").cast("bigint").alias("volume"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def invalid_lines_by_file(bars: DataFrame) -> DataFrame:
    """Count of invalid lines per source file, from the output of ``load_bars``."""
    return (bars.groupBy("source_file")
            .agg(F.count_if(~F.col("valid")).alias("invalid_lines"),
                 F.count(F.lit(1)).alias("lines")))


def resolved_bars(bar_rows: DataFrame, folder: str = "bars_30min") -> DataFrame:
    """One bar per (ticker, bar_ts) for one interval folder.

    Lines without a timestamp are dropped and NaN becomes null.  When several
    files hold the same bar, the file whose name sorts last wins, so a
    re-delivery overrides the original; exact repeats collapse.  The choice is
    a ``max_by`` aggregate, which Spark combines map-side before the shuffle.
    """
    lines = (bar_rows
             .where((F.col("folder") == folder) & F.col("bar_ts").isNotNull())
             .select(ticker_from_file_name("file_name").alias("ticker"), "bar_ts",
                     "file_name", "line_no",
                     *[null_if_nan(c).alias(c) for c in PRICE_COLUMNS],
                     F.col("volume").cast("bigint").alias("volume")))
    best = (lines.groupBy("ticker", "bar_ts")
            .agg(F.max_by(F.struct(*PRICE_COLUMNS, "volume"),
                          F.struct("file_name", "line_no")).alias("b")))
    return best.select("ticker", "bar_ts", *[F.col(f"b.{c}").alias(c) for c in (*PRICE_COLUMNS, "volume")])


def bars_at_time(bars: DataFrame, hhmm: str) -> DataFrame:
    """Bars starting exactly at a wall-clock time such as ``"16:00"``.

    The filter is on hour and minute of the bar start, so it is evaluated in
    the scan stage right after the Parquet read.
    """
    hour, minute = (int(x) for x in hhmm.split(":"))
    ts = F.col("bar_ts")
    return bars.where((F.hour(ts) == hour) & (F.minute(ts) == minute) & (F.second(ts) == 0))


def valid_bars(lines: DataFrame, interval_min: int) -> DataFrame:
    """One bar per (ticker, bar_ts) of one interval from the valid lines of ``load_bars``.

    A re-delivered line replaces the original only where it is valid itself.
    """
    best = (lines.where(F.col("valid") & (F.col("interval_min") == interval_min))
            .groupBy("ticker", F.col("ts").alias("bar_ts"))
            .agg(F.max_by(F.struct(*PRICE_COLUMNS, "volume"), F.struct("source_file", "line_no")).alias("bar")))
    return best.select("ticker", "bar_ts", "bar.*")
