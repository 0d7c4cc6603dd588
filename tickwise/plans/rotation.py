"""Sector rotation jobs over the landed daily-price responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.plans.sql_common import DAILY_CTE
from tickwise.operators.rotation import outperformance_counts, rotation_backtest, rotation_leader
from tickwise.operators.risk import drawdown_measures
from tickwise.session import checkpoint_root
from tickwise.sources.daily import daily_prices
from tickwise.sources.tables import read_table


def sector_outperformance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days in the past year each sector fund's daily return beat the benchmark's."""
    daily = daily_prices(read_table(spark, data_dir, "eod_payloads"))
    return outperformance_counts(daily).select("ticker", "days")


def sector_rotation_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sector fund that beat the benchmark on the most days in the past year."""
    daily = daily_prices(read_table(spark, data_dir, "eod_payloads"))
    return rotation_leader(outperformance_counts(daily))


_FUNDS_VALUES = "('XQB', 0), ('XQC', 1), ('XQE', 2), ('XQF', 3), ('XQH', 4), ('XQI', 5), ('XQK', 6), ('XQM', 7), ('XQP', 8), ('XQR', 9), ('XQU', 10)"

_YEAR_RETURNS = f"""
WITH {DAILY_CTE},
as_of AS (SELECT max(date) AS d FROM daily WHERE ticker = 'QMKT'),
funds(ticker, position) AS (VALUES {_FUNDS_VALUES}),
yr AS (
    SELECT x.ticker, x.date,
           x.adj_close / nullif(lag(x.adj_close) OVER (PARTITION BY x.ticker ORDER BY x.date), 0) - 1 AS ret
    FROM daily x, as_of
    WHERE x.date > as_of.d - INTERVAL 1 YEAR AND x.date <= as_of.d
      AND (x.ticker = 'QMKT' OR x.ticker IN (SELECT ticker FROM funds))
),
counts AS (
    SELECT f.ticker, f.position, CAST(count(*) FILTER (WHERE y.ret > b.ret) AS BIGINT) AS days
    FROM funds f
    LEFT JOIN yr y ON y.ticker = f.ticker
    LEFT JOIN yr b ON b.ticker = 'QMKT' AND b.date = y.date
    GROUP BY f.ticker, f.position
)"""

SECTOR_OUTPERFORMANCE_COUNTS_SQL = _YEAR_RETURNS + """
SELECT ticker, days FROM counts"""

SECTOR_ROTATION_LEADER_SQL = _YEAR_RETURNS + """
SELECT ticker, days FROM counts ORDER BY days DESC, position DESC LIMIT 1"""


def sector_rotation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns and compounded growth of holding the day's rotation leader, against the benchmark."""
    daily = daily_prices(read_table(spark, data_dir, "eod_payloads"))
    return rotation_backtest(daily)


def rotation_drawdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawdown risk of the rotation strategy's daily returns beside the benchmark's, over their shared dates."""
    held = sector_rotation_backtest(spark, data_dir).where("leader_ret is not null and bench_ret is not null")
    series = held.select("date", F.inline(F.array(
        F.struct(F.lit("rotation").alias("series"), F.col("leader_ret").alias("ret")),
        F.struct(F.lit("benchmark").alias("series"), F.col("bench_ret").alias("ret")))))
    checkpoint_root(spark)
    series = series.checkpoint()
    days = series.groupBy("series").agg(F.count("*").alias("days"))
    return days.join(drawdown_measures(series, key="series"), "series")
