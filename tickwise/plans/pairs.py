"""Pair trading jobs over the 16:30 bar closes of co-held tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.functions.columns import clean_symbol
from tickwise.operators import pairs as P
from tickwise.plans.bars import _bars30, classify_sectors_kmeans
from tickwise.plans.sql_common import bars_cte
from tickwise.sources.bars import bars_at_time
from tickwise.sources.tables import read_table

PAIR_STAMP = "16:30"


def pair_closes(spark, data_dir, stamp: str = PAIR_STAMP) -> DataFrame:
    """(ticker, date, close) of each ticker's bar starting at ``stamp``."""
    return bars_at_time(_bars30(spark, data_dir), stamp).select("ticker", F.to_date("bar_ts").alias("date"), "close")


def portfolio_members(spark, data_dir) -> DataFrame:
    return (read_table(spark, data_dir, "portfolios")
            .select("portfolio", clean_symbol("ticker").alias("ticker")).distinct())


def pairs_and_closes(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    return P.co_held_pairs(portfolio_members(spark, data_dir)), pair_closes(spark, data_dir)


def aligned_pairs(spark, data_dir) -> DataFrame:
    return P.align_pairs(*pairs_and_closes(spark, data_dir))


def pair_price_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both 16:30 closes at shared dates for every co-held pair a < b."""
    return aligned_pairs(spark, data_dir)


def engle_granger_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engle-Granger statistic and p-value of a on b for every aligned pair."""
    return P.cointegration(*pairs_and_closes(spark, data_dir))


def screen_pairs(pairs: DataFrame, closes: DataFrame, alpha: float = 0.05) -> DataFrame:
    coint = P.cointegration(pairs, closes)
    return coint.select("a", "b", "n", "score", "pvalue",
                        F.coalesce(F.col("pvalue") < alpha, F.lit(False)).alias("cointegrated"))


def screen_cointegrated_pairs(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Cointegration scores of all co-held pairs, flagged below the p-value threshold."""
    return screen_pairs(*pairs_and_closes(spark, data_dir), alpha)


def cointegration_matrices(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """The pair screen of each portfolio as matrix rows: one row per member, one entry per member.

    Only the upper triangle holds results; elsewhere the score is 0 and the p-value 1.
    """
    rows = (portfolio_members(spark, data_dir).groupBy("portfolio")
            .agg(F.array_sort(F.collect_set("ticker")).alias("tickers"))
            .select("portfolio", F.explode("tickers").alias("ticker"), "tickers"))
    later = F.filter("tickers", lambda t: t > F.col("ticker"))
    screened = (screen_cointegrated_pairs(spark, data_dir, alpha).where("score is not null and pvalue is not null")
                .select(F.col("a").alias("ticker"), "b", "score", "pvalue"))
    found = (rows.select("portfolio", "ticker", F.explode(later).alias("b")).join(screened, ["ticker", "b"])
             .groupBy("portfolio", "ticker")
             .agg(F.map_from_entries(F.collect_list(F.struct("b", F.struct("score", "pvalue")))).alias("found")))

    def entries(name: str, missing: float):
        return F.transform("tickers", lambda t: F.coalesce(F.try_element_at("found", t)[name], F.lit(missing)))

    linked = F.filter("tickers", lambda t: F.coalesce(F.try_element_at("found", t)["pvalue"] < alpha, F.lit(False)))
    return rows.join(found, ["portfolio", "ticker"], "left").select(
        "portfolio", "ticker", "tickers", entries("score", 0.0).alias("scores"),
        entries("pvalue", 1.0).alias("pvalues"), linked.alias("cointegrated_with"))


def trade_pairs_out_of_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs chosen on the first 70% of their history, with the profit of trading them on the rest."""
    return P.trade_out_of_sample(aligned_pairs(spark, data_dir))


def pair_ratio_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio of each pair and its whole-series z-score."""
    return P.ratio_zscore(aligned_pairs(spark, data_dir)).select("a", "b", "date", "ratio", "z")


def pair_rolling_zscore(spark: SparkSession, data_dir: str, short: int = 5, long: int = 60) -> DataFrame:
    """Rolling z-score of each pair's ratio (short 5, long 60 rows)."""
    return P.rolling_zscore(aligned_pairs(spark, data_dir), short, long).select("a", "b", "date", "ratio", "z")


def pair_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry, exit or hold per pair and date, with the bought and sold legs' prices."""
    z = P.rolling_zscore(aligned_pairs(spark, data_dir))
    return P.signals(z).select("a", "b", "date", "z", "signal", "buy_price", "sell_price")


def _positions(spark, data_dir, short=5, long=60):
    return P.positions(P.rolling_zscore(aligned_pairs(spark, data_dir), short, long))


def pair_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings and realised cash of the pair strategy per pair and date."""
    return _positions(spark, data_dir).select("a", "b", "date", "units_a", "units_b", "cash")


def pair_trading_profit(spark: SparkSession, data_dir: str, short: int = 5, long: int = 60) -> DataFrame:
    """Realised profit, entries and exits of the strategy per co-held pair."""
    return P.profit(_positions(spark, data_dir, short, long))


def sweep_pair_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best long window (0..254) per pair on a 70/30 train/test split."""
    return P.sweep_pair_windows(aligned_pairs(spark, data_dir))


def sector_pair_screen(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Cointegration screen of the ticker pairs inside each data-driven sector."""
    labels = classify_sectors_kmeans(spark, data_dir).select(F.col("label").alias("sector"), "ticker")
    pairs = P.co_held_pairs(labels, "sector")
    sector_of = labels.withColumnRenamed("ticker", "a")
    screened = screen_pairs(pairs, pair_closes(spark, data_dir), alpha)
    return screened.join(sector_of, "a").select("sector", "a", "b", "n", "score", "pvalue", "cointegrated")


# Reference SQL of the pair jobs, for DuckDB over the landed tables.

_ALIGNED = f"""
{bars_cte()},
closes AS (
    SELECT ticker, CAST(bar_ts AS DATE) AS date, close FROM bars
    WHERE hour(bar_ts) = 16 AND minute(bar_ts) = 30 AND second(bar_ts) = 0 AND close IS NOT NULL
),
members AS (SELECT DISTINCT portfolio, upper(trim(ticker)) AS ticker FROM portfolios),
pairs AS (
    SELECT DISTINCT x.ticker AS a, y.ticker AS b FROM members x JOIN members y
      ON x.portfolio = y.portfolio AND x.ticker < y.ticker
),
aligned AS (
    SELECT p.a, p.b, ca.date, ca.close AS price_a, cb.close AS price_b
    FROM pairs p JOIN closes ca ON ca.ticker = p.a JOIN closes cb ON cb.ticker = p.b AND cb.date = ca.date
),
rz AS (
    SELECT a, b, date, price_a, price_b, price_a / nullif(price_b, 0) AS ratio FROM aligned
),
roll AS (
    SELECT *,
           CASE WHEN count(*) OVER s = 5 THEN avg(ratio) OVER s END AS m_short,
           CASE WHEN count(*) OVER l = 60 THEN avg(ratio) OVER l END AS m_long,
           CASE WHEN count(*) OVER l = 60 THEN stddev_samp(ratio) OVER l END AS s_long
    FROM rz
    WINDOW s AS (PARTITION BY a, b ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
           l AS (PARTITION BY a, b ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
),
zs AS (SELECT *, (m_short - m_long) / nullif(s_long, 0) AS z FROM roll),
pos0 AS (
    SELECT *, CASE WHEN z > 1 THEN -1.0 WHEN z < -1 THEN 1.0 ELSE 0.0 END AS side,
           coalesce(abs(z) < 0.5, false) AS is_exit
    FROM zs
),
pos1 AS (
    SELECT *, coalesce(sum(CAST(is_exit AS INTEGER)) OVER (PARTITION BY a, b ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS segment
    FROM pos0
),
pos AS (
    SELECT *, sum(side) OVER g AS units_a, sum(-side * ratio) OVER g AS units_b
    FROM pos1
    WINDOW g AS (PARTITION BY a, b, segment ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
cashed AS (
    SELECT *, coalesce(CASE WHEN is_exit THEN units_a * price_a + units_b * price_b END, 0.0) AS cash FROM pos
)"""

PAIR_PRICE_ALIGNMENT_SQL = f"""
WITH {_ALIGNED}
SELECT a, b, date, price_a, price_b FROM aligned"""

PAIR_RATIO_ZSCORE_SQL = f"""
WITH {_ALIGNED}
SELECT a, b, date, ratio,
       (ratio - avg(ratio) OVER (PARTITION BY a, b)) / nullif(stddev_pop(ratio) OVER (PARTITION BY a, b), 0) AS z
FROM rz"""

PAIR_ROLLING_ZSCORE_SQL = f"""
WITH {_ALIGNED}
SELECT a, b, date, ratio, z FROM zs"""

PAIR_SIGNALS_SQL = f"""
WITH {_ALIGNED}
SELECT a, b, date, z,
       CASE WHEN z > 1 THEN 'sell_a_buy_b' WHEN z < -1 THEN 'buy_a_sell_b' WHEN abs(z) < 0.5 THEN 'exit'
            ELSE 'hold' END AS signal,
       CASE WHEN z > 1 THEN price_b WHEN z < -1 THEN price_a END AS buy_price,
       CASE WHEN z > 1 THEN price_a WHEN z < -1 THEN price_b END AS sell_price
FROM zs"""

PAIR_POSITIONS_SQL = f"""
WITH {_ALIGNED}
SELECT a, b, date, units_a, units_b, cash FROM cashed"""

PAIR_TRADING_PROFIT_SQL = f"""
WITH {_ALIGNED}
SELECT a, b, coalesce(sum(cash), 0.0) AS profit, count(*) FILTER (WHERE side <> 0) AS entries,
       count(*) FILTER (WHERE is_exit AND (units_a <> 0 OR coalesce(units_b, 0) <> 0)) AS exits
FROM cashed GROUP BY a, b"""
