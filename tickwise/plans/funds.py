"""Loading the daily-price CSV files of the benchmark and the sector funds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.operators.panel import prefix_columns
from tickwise.operators.rotation import BENCHMARK, SECTOR_FUNDS
from tickwise.plans.tables import save_table
from tickwise.sources.files import read_daily_csv


def load_fund_files(spark: SparkSession, path: str) -> DataFrame:
    """Replace the daily table of all funds and one table per fund with what the files under ``path`` hold.

    The table ``fund_prices`` has one row per ticker and date.  The table of a
    fund such as XQB is ``fund_xqb``; its columns but ``date`` start with
    ``xqb_``, so that several of them can be joined on the date.  Files of
    other tickers are ignored.
    """
    funds = [BENCHMARK, *SECTOR_FUNDS]
    daily = save_table(read_daily_csv(spark, path).where(F.col("ticker").isin(funds)), "fund_prices", partition_by=["ticker"])
    for ticker in sorted(r["ticker"] for r in daily.select("ticker").distinct().collect()):
        name = ticker.lower()
        one = daily.where(F.col("ticker") == ticker).drop("ticker")
        save_table(prefix_columns(one, f"{name}_"), f"fund_{name}", sort_by=["date"])
    return daily
