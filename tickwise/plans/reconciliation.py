"""Checking the two price sources against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.functions.columns import safe_ratio
from tickwise.operators.intraday import session_filter
from tickwise.plans.bars import LOAD_INTRADAY_BARS_SQL
from tickwise.plans.sql_common import DAILY_CTE
from tickwise.sources.bars import load_bars, valid_bars
from tickwise.sources.daily import daily_prices
from tickwise.sources.tables import read_table


def reconciled_closes(bars: DataFrame, daily: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per ticker and day, the last regular-session bar's close beside the daily adjusted close.

    ``bars`` has one valid 30-minute bar per ticker and time.  Days before the
    first or after the last bar of any ticker are left out, and a day that
    only one source has is reported as missing in the other.
    """
    closes = (session_filter(bars, "09:30", "15:30").groupBy("ticker", F.to_date("bar_ts").alias("date"))
              .agg(F.max_by("close", "bar_ts").alias("bar_close")))
    span = closes.agg(F.min("date").alias("first"), F.max("date").alias("last"))  # one row
    known = (daily.join(F.broadcast(span), F.col("date").between(F.col("first"), F.col("last")))
             .select("ticker", "date", F.col("adj_close").alias("api_close")))
    difference = safe_ratio("bar_close", "api_close") - 1
    status = (F.when(F.col("bar_close").isNull(), "bars_missing").when(F.col("api_close").isNull(), "api_missing")
              .when(F.abs("difference") <= tolerance, "agrees").otherwise("differs"))
    return (closes.join(known, ["ticker", "date"], "full")
            .select("ticker", "date", "bar_close", "api_close", difference.alias("difference")).withColumn("status", status))


def reconcile_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor bars' daily close beside the price API's, with gaps and disagreements."""
    return reconciled_closes(valid_bars(load_bars(read_table(spark, data_dir, "bar_rows")), 30),
                             daily_prices(read_table(spark, data_dir, "eod_payloads")))


RECONCILED_PRICES_SQL = f"""
WITH {DAILY_CTE}, loaded AS ({LOAD_INTRADAY_BARS_SQL}),
closes AS (
    SELECT ticker, CAST(ts AS DATE) AS date, close AS bar_close FROM loaded
    WHERE valid AND interval_min = 30 AND CAST(ts AS TIME) BETWEEN TIME '09:30:00' AND TIME '15:30:00'
    QUALIFY row_number() OVER (PARTITION BY ticker, CAST(ts AS DATE) ORDER BY ts DESC, source_file DESC, line_no DESC) = 1
),
api AS (
    SELECT ticker, date, adj_close AS api_close FROM daily
    WHERE date BETWEEN (SELECT min(date) FROM closes) AND (SELECT max(date) FROM closes)
),
both_sources AS (
    SELECT ticker, date, bar_close, api_close, bar_close / nullif(api_close, 0) - 1 AS difference
    FROM closes FULL JOIN api USING (ticker, date)
)
SELECT *, CASE WHEN bar_close IS NULL THEN 'bars_missing' WHEN api_close IS NULL THEN 'api_missing'
               WHEN abs(difference) <= 0.01 THEN 'agrees' ELSE 'differs' END AS status
FROM both_sources"""
