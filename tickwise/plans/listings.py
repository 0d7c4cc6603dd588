"""Jobs over the ticker listing file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.functions.columns import safe_ratio
from tickwise.operators.rotation import BENCHMARK, SECTOR_FUNDS
from tickwise.plans.daily import daily_returns_of
from tickwise.plans.sql_common import DAILY_CTE
from tickwise.plans.tables import export_csv, save_table
from tickwise.sources.daily import daily_prices
from tickwise.sources.listings import load_listings as parse_listings
from tickwise.sources.tables import read_table


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listings table and export it as CSV sorted by first date, last date, ticker."""
    listings = save_table(parse_listings(read_table(spark, data_dir, "listing_lines")), "listings")
    export_csv(listings, "listings", ["first_date", "last_date", "ticker"])
    return listings


def listed_universe(dates: DataFrame, listings: DataFrame) -> DataFrame:
    """Tickers listed on each date, delisted ones included, to avoid survivorship bias.

    A listing meets only the dates of its own years, so the join has an equal
    key.  The date list is bounded by the trading calendar and broadcast.
    """
    years = F.sequence(F.year("first_date"), F.year("last_date"))
    spans = listings.where("first_date <= last_date").withColumn("year", F.explode(years))
    return (spans.join(F.broadcast(dates.withColumn("year", F.year("date"))), "year")
            .where(F.col("date").between(F.col("first_date"), F.col("last_date"))).select("date", "ticker", "delisted"))


def listed_universe_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date, ticker, delisted) for every benchmark trading date."""
    daily = daily_prices(read_table(spark, data_dir, "eod_payloads"))
    dates = daily.where(F.col("ticker") == BENCHMARK).select("date").distinct()
    return listed_universe(dates, parse_listings(read_table(spark, data_dir, "listing_lines")))


def survivorship_bias(returns: DataFrame, listings: DataFrame) -> DataFrame:
    """Per year, the growth of an equal-weighted stock index with and without the stocks delisted later.

    ``returns`` holds (ticker, date, ret).  A return counts while its stock
    is listed, and a date counts if a surviving stock has a return on it.
    """
    stocks = listings.where(~F.col("ticker").isin(BENCHMARK, *SECTOR_FUNDS))
    rets = (returns.where(F.col("ret").isNotNull()).join(stocks, "ticker")
            .where((F.col("first_date").isNull() | (F.col("date") >= F.col("first_date")))
                   & (F.col("last_date").isNull() | (F.col("date") <= F.col("last_date")))))
    daily = (rets.groupBy("date").agg(F.avg("ret").alias("all_ret"),
                                      F.avg(F.when(~F.col("delisted"), F.col("ret"))).alias("survivor_ret"))
             .where(F.col("survivor_ret").isNotNull()))
    growth = daily.groupBy(F.year("date").alias("year")).agg(
        F.product(1 + F.col("all_ret")).alias("all_growth"), F.product(1 + F.col("survivor_ret")).alias("survivor_growth"))
    counts = (rets.join(daily.select("date"), "date", "left_semi").select(F.year("date").alias("year"), "ticker", "delisted")
              .distinct().groupBy("year").agg(F.count("*").alias("stocks"), F.count_if("delisted").alias("delisted")))
    return counts.join(growth, "year").select("year", "stocks", "delisted", "all_growth", "survivor_growth",
                                              safe_ratio("survivor_growth", "all_growth").alias("bias"))


def survivorship_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each year's average stock return is flattered when later delistings are left out."""
    return survivorship_bias(daily_returns_of(spark, data_dir),
                             parse_listings(read_table(spark, data_dir, "listing_lines")))


_LISTINGS = """
parsed AS (
    SELECT line_id,
           upper(regexp_replace(replace(split_part(line, ' ', 1), '-DELISTED', ''), '-+$', '')) AS ticker,
           nullif(trim(regexp_replace(regexp_replace(trim(split_part(substr(line, strpos(line, ' ')), 'First Date:', 1)), '^\\(', ''), '\\)$', '')), '') AS company,
           contains(split_part(line, ' ', 1), '-DELISTED') AS delisted,
           try_strptime(regexp_extract(line, 'First Date:\\s*(\\d{1,2}-[A-Za-z]{3}-\\d{4})', 1), '%d-%b-%Y')::DATE AS first_date,
           try_strptime(regexp_extract(line, 'Last Date:\\s*(\\d{1,2}-[A-Za-z]{3}-\\d{4})', 1), '%d-%b-%Y')::DATE AS last_date
    FROM listing_lines
    WHERE trim(line) <> '' AND NOT regexp_matches(line, '^\\s*Ticker\\s+Timeframe\\s*$')
),
listings AS (
    SELECT ticker, company, delisted, first_date, last_date FROM parsed WHERE ticker <> ''
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY line_id) = 1
)"""

LOAD_LISTINGS_SQL = f"""
WITH {_LISTINGS}
SELECT * FROM listings"""

LISTED_UNIVERSE_BY_DATE_SQL = f"""
WITH {DAILY_CTE}, {_LISTINGS},
dates AS (SELECT DISTINCT date FROM daily WHERE ticker = 'QMKT')
SELECT d.date, l.ticker, l.delisted FROM dates d JOIN listings l ON d.date BETWEEN l.first_date AND l.last_date"""

SURVIVORSHIP_BIAS_REPORT_SQL = f"""
WITH {_LISTINGS}, {DAILY_CTE},
rets AS (
    SELECT ticker, date, adj_close / nullif(lag(adj_close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret FROM daily
),
counted AS (
    SELECT r.ticker, r.date, r.ret, l.delisted FROM rets r JOIN listings l USING (ticker)
    WHERE r.ret IS NOT NULL AND NOT (ticker = 'QMKT' OR ticker IN ('XQB','XQC','XQE','XQF','XQH','XQI','XQK','XQM','XQP','XQR','XQU'))
      AND (l.first_date IS NULL OR r.date >= l.first_date) AND (l.last_date IS NULL OR r.date <= l.last_date)
),
days AS (
    SELECT date, avg(ret) AS all_ret, avg(ret) FILTER (WHERE NOT delisted) AS survivor_ret FROM counted
    GROUP BY date HAVING survivor_ret IS NOT NULL
),
growth AS (
    SELECT year(date) AS year, product(1 + all_ret) AS all_growth, product(1 + survivor_ret) AS survivor_growth
    FROM days GROUP BY 1
),
counts AS (
    SELECT year(date) AS year, count(DISTINCT ticker) AS stocks, count(DISTINCT CASE WHEN delisted THEN ticker END) AS delisted
    FROM counted WHERE date IN (SELECT date FROM days) GROUP BY 1
)
SELECT year, stocks, delisted, all_growth, survivor_growth, survivor_growth / nullif(all_growth, 0) AS bias
FROM counts JOIN growth USING (year)"""
