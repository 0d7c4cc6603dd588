"""Jobs over daily prices: loading, returns, rolling statistics, panels and risk.

Daily rows come from the end-of-day API responses: one row per element of a
JSON-array body, the latest fetch winning per ticker and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwise.operators import risk
from tickwise.operators.projection import project_values
from tickwise.operators.returns import drawdowns, filled_pct_change, pct_change, rolling_stats
from tickwise.operators.rotation import BENCHMARK, SECTOR_FUNDS
from tickwise.plans.sql_common import DAILY_CTE
from tickwise.plans.tables import save_table
from tickwise.sources.daily import DAILY_COLUMNS, daily_prices, rejected_requests
from tickwise.sources.macro import load_macro_series as standardize_macro
from tickwise.sources.tables import read_table

LOADED_COLUMNS = DAILY_COLUMNS + ("request_id",)


def _daily(spark, data_dir) -> DataFrame:
    return daily_prices(read_table(spark, data_dir, "eod_payloads"))


def daily_returns_of(spark, data_dir) -> DataFrame:
    """Simple adjusted-close returns per ticker over the resolved daily rows."""
    return pct_change(_daily(spark, data_dir).select("ticker", "date", "adj_close"))


def load_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all responses into the daily prices table and set failed responses aside."""
    payloads = read_table(spark, data_dir, "eod_payloads")
    save_table(rejected_requests(payloads), "rejected_price_requests")
    return save_table(daily_prices(payloads).select(*LOADED_COLUMNS), "daily_prices", cluster_by=["ticker", "date"])


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily adjusted-close returns; gaps are not filled."""
    return daily_returns_of(spark, data_dir).select("ticker", "date", "adj_close", "ret")


def filled_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns after carrying the last adjusted close forward."""
    df = filled_pct_change(_daily(spark, data_dir).select("ticker", "date", "adj_close"))
    return df.select("ticker", "date", "filled", "ret")


def return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each ticker's daily returns."""
    return (daily_returns_of(spark, data_dir).groupBy("ticker")
            .agg(F.count("ret").alias("n"), F.avg("ret").alias("mean"), F.stddev_samp("ret").alias("std")))


def rolling_price_stats(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    """Trailing n-row mean and sample deviation of adjusted closes."""
    df = rolling_stats(_daily(spark, data_dir).select("ticker", "date", "adj_close"), n)
    return df.select("ticker", "date", "mean", "std")


def ticker_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative value, peak and drawdown per ticker and date, plain and compounded."""
    rets = daily_returns_of(spark, data_dir).where(F.col("ret").isNotNull())
    return drawdowns(rets).select("ticker", "date", "value", "peak", "drawdown",
                                  "value_c", "peak_c", "drawdown_c")


def first_last_rows_per_ticker(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first and last n daily rows of every ticker."""
    daily = _daily(spark, data_dir).select("ticker", "date", "close", "adj_close")
    w = Window.partitionBy("ticker")
    ranked = (daily.withColumn("_head", F.row_number().over(w.orderBy("date")))
                   .withColumn("_tail", F.row_number().over(w.orderBy(F.col("date").desc()))))
    sides = F.filter(F.array(
        F.when(F.col("_head") <= n, F.struct(F.lit("head").alias("side"), F.col("_head").alias("rank"))),
        F.when(F.col("_tail") <= n, F.struct(F.lit("tail").alias("side"), F.col("_tail").alias("rank")))),
        lambda s: s.isNotNull())
    return (ranked.where((F.col("_head") <= n) | (F.col("_tail") <= n))
            .select("ticker", F.explode(sides).alias("s"), "date", "close", "adj_close")
            .select("ticker", "s.side", F.col("s.rank").cast("int").alias("rank"), "date", "close", "adj_close"))


def wide_close_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per date with a column of adjusted closes per sector fund.

    A pivot with the fund list given, so no extra job discovers the values.
    """
    daily = _daily(spark, data_dir).where(F.col("ticker").isin(*SECTOR_FUNDS))
    wide = daily.groupBy("date").pivot("ticker", list(SECTOR_FUNDS)).agg(F.max("adj_close"))
    return wide.select("date", *[F.col(f).alias(f.lower()) for f in SECTOR_FUNDS])


def market_panel(daily: DataFrame, macro: DataFrame) -> DataFrame:
    """Benchmark, sector funds and two macro series aligned on every date any of them has.

    All series are stacked into long (date, series, value) rows and pivoted
    once, which gives the full outer alignment with one shuffle instead of a
    chain of outer joins.
    """
    funds = (BENCHMARK, *SECTOR_FUNDS)
    fund_rows = (daily.where(F.col("ticker").isin(*funds))
                 .select("date", F.concat(F.lower("ticker"), F.lit("_adj_close")).alias("series"),
                         F.col("adj_close").alias("value")))
    macro_rows = (macro.where(((F.col("series") == "VOLX") & (F.col("field") == "close"))
                              | ((F.col("series") == "ADS") & (F.col("field") == "ads_close")))
                  .select("date", F.when(F.col("series") == "VOLX", F.lit("volx_close"))
                          .otherwise(F.lit("ads_close")).alias("series"), "value"))
    names = [f"{f.lower()}_adj_close" for f in funds] + ["volx_close", "ads_close"]
    return (fund_rows.unionByName(macro_rows)
            .groupBy("date").pivot("series", names).agg(F.max("value"))
            .select("date", *names))


def build_market_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the aligned market panel table, sorted by date."""
    macro = standardize_macro(read_table(spark, data_dir, "macro_obs"))
    panel = market_panel(_daily(spark, data_dir), macro)
    return save_table(panel, "market_panel", sort_by=["date"])


def load_macro_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standardised macro table: series, date, field, value."""
    return save_table(standardize_macro(read_table(spark, data_dir, "macro_obs")), "macro_series")


def _returns_for_risk(spark, data_dir) -> DataFrame:
    return daily_returns_of(spark, data_dir).where(F.col("ret").isNotNull()).select("ticker", "date", "ret")


def dispersion_risk_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviation, variance, mean absolute deviation, Gini mean difference and range."""
    return risk.dispersion_measures(_returns_for_risk(spark, data_dir))


def downside_risk_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semi-deviation, lower partial moments and worst realisation."""
    return risk.downside_measures(_returns_for_risk(spark, data_dir))


def tail_risk_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value at risk, conditional value at risk, tail Gini and range forms at 5%."""
    return risk.tail_measures(_returns_for_risk(spark, data_dir))


def drawdown_risk_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawdown-based risk, plain and compounded."""
    return risk.drawdown_measures(_returns_for_risk(spark, data_dir))


def entropic_risk_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropic value at risk and entropic drawdowns at risk at 5%."""
    return risk.entropic_measures(_returns_for_risk(spark, data_dir))


def project_portfolio_values(spark: SparkSession, data_dir: str, paths: int = 10_000,
                             steps: int = 252, initial: float = 100_000.0) -> DataFrame:
    """Monte Carlo final value of an investment in each ticker, with its closed-form expectation."""
    moments = (daily_returns_of(spark, data_dir).groupBy("ticker")
               .agg(F.count("ret").alias("n"), F.avg("ret").alias("mu"), F.stddev_samp("ret").alias("sigma"))
               .where(F.col("n") >= 2))
    return project_values(moments, paths=paths, steps=steps, initial=initial).drop("deviation")


# Reference SQL of the daily jobs, for DuckDB over the landed tables.

_RETURNS = f"""
WITH {DAILY_CTE},
rets AS (
    SELECT ticker, date, adj_close,
           adj_close / nullif(lag(adj_close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret
    FROM daily
)"""

LOADED_DAILY_PRICES_SQL = f"""
WITH {DAILY_CTE}
SELECT ticker, date, close, high, low, open, volume, adj_close, adj_high, adj_low, adj_open,
       adj_volume, div_cash, split_factor, request_id
FROM daily"""

DAILY_RETURNS_SQL = _RETURNS + """
SELECT ticker, date, adj_close, ret FROM rets"""

FILLED_DAILY_RETURNS_SQL = f"""
WITH {DAILY_CTE},
filled AS (
    SELECT ticker, date,
           last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
    FROM daily
)
SELECT ticker, date, filled,
       filled / nullif(lag(filled) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret
FROM filled"""

RETURN_MOMENTS_SQL = _RETURNS + """
SELECT ticker, count(ret) AS n, avg(ret) AS mean, stddev_samp(ret) AS std FROM rets GROUP BY ticker"""

ROLLING_PRICE_STATS_SQL = f"""
WITH {DAILY_CTE},
w AS (
    SELECT ticker, date,
           count(adj_close) OVER f AS c, avg(adj_close) OVER f AS m, stddev_samp(adj_close) OVER f AS s
    FROM daily
    WINDOW f AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
)
SELECT ticker, date, CASE WHEN c = 60 THEN m END AS mean, CASE WHEN c = 60 THEN s END AS std FROM w"""

_PEAKS = _RETURNS + """,
cum AS (
    SELECT ticker, date,
           1 + sum(ret) OVER f AS value,
           exp(sum(ln(1 + ret)) OVER f) AS value_c
    FROM rets WHERE ret IS NOT NULL
    WINDOW f AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
peaks AS (
    SELECT *, greatest(1, max(value) OVER f) AS peak, greatest(1, max(value_c) OVER f) AS peak_c
    FROM cum
    WINDOW f AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

TICKER_DRAWDOWNS_SQL = _PEAKS + """
SELECT ticker, date, value, peak, peak - value AS drawdown, value_c, peak_c, 1 - value_c / peak_c AS drawdown_c
FROM peaks"""

FIRST_LAST_ROWS_PER_TICKER_SQL = f"""
WITH {DAILY_CTE},
r AS (
    SELECT ticker, date, close, adj_close,
           row_number() OVER (PARTITION BY ticker ORDER BY date) AS h,
           row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS t
    FROM daily
)
SELECT ticker, 'head' AS side, CAST(h AS INTEGER) AS rank, date, close, adj_close FROM r WHERE h <= 5
UNION ALL
SELECT ticker, 'tail' AS side, CAST(t AS INTEGER) AS rank, date, close, adj_close FROM r WHERE t <= 5"""

WIDE_CLOSE_PANEL_SQL = f"""
WITH {DAILY_CTE}
SELECT date,
       max(adj_close) FILTER (WHERE ticker = 'XQB') AS xqb, max(adj_close) FILTER (WHERE ticker = 'XQC') AS xqc,
       max(adj_close) FILTER (WHERE ticker = 'XQE') AS xqe, max(adj_close) FILTER (WHERE ticker = 'XQF') AS xqf,
       max(adj_close) FILTER (WHERE ticker = 'XQH') AS xqh, max(adj_close) FILTER (WHERE ticker = 'XQI') AS xqi,
       max(adj_close) FILTER (WHERE ticker = 'XQK') AS xqk, max(adj_close) FILTER (WHERE ticker = 'XQM') AS xqm,
       max(adj_close) FILTER (WHERE ticker = 'XQP') AS xqp, max(adj_close) FILTER (WHERE ticker = 'XQR') AS xqr,
       max(adj_close) FILTER (WHERE ticker = 'XQU') AS xqu
FROM daily WHERE ticker IN ('XQB', 'XQC', 'XQE', 'XQF', 'XQH', 'XQI', 'XQK', 'XQM', 'XQP', 'XQR', 'XQU')
GROUP BY date"""

_MACRO = """
macro_cells AS (
    SELECT series,
           CASE series WHEN 'VOLX' THEN try_strptime(date_text, '%m/%d/%Y')
                       WHEN 'POLICY' THEN try_strptime(date_text, '%Y-%m-%d')
                       WHEN 'ADS' THEN try_strptime(date_text, '%Y:%m:%d') END::DATE AS date,
           CASE WHEN field = 'ADS_Index' THEN 'ads_close' ELSE lower(field) END AS field,
           value_text,
           CASE WHEN lower(CAST(try_cast(trim(value_text) AS DOUBLE) AS VARCHAR)) LIKE '%nan%' THEN NULL
                ELSE try_cast(trim(value_text) AS DOUBLE) END AS value
    FROM macro_obs
),
macro AS (
    SELECT series, date, field, value FROM macro_cells WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series, date, field ORDER BY value_text ASC NULLS LAST) = 1
)"""

LOAD_MACRO_SERIES_SQL = f"""
WITH {_MACRO}
SELECT series, date, field, value FROM macro"""

MARKET_PANEL_SQL = f"""
WITH {DAILY_CTE}, {_MACRO},
longs AS (
    SELECT date, lower(ticker) || '_adj_close' AS series, adj_close AS value FROM daily
    WHERE ticker IN ('QMKT', 'XQB', 'XQC', 'XQE', 'XQF', 'XQH', 'XQI', 'XQK', 'XQM', 'XQP', 'XQR', 'XQU')
    UNION ALL
    SELECT date, 'volx_close', value FROM macro WHERE series = 'VOLX' AND field = 'close'
    UNION ALL
    SELECT date, 'ads_close', value FROM macro WHERE series = 'ADS' AND field = 'ads_close'
)
SELECT date,
       max(value) FILTER (WHERE series = 'qmkt_adj_close') AS qmkt_adj_close,
       max(value) FILTER (WHERE series = 'xqb_adj_close') AS xqb_adj_close,
       max(value) FILTER (WHERE series = 'xqc_adj_close') AS xqc_adj_close,
       max(value) FILTER (WHERE series = 'xqe_adj_close') AS xqe_adj_close,
       max(value) FILTER (WHERE series = 'xqf_adj_close') AS xqf_adj_close,
       max(value) FILTER (WHERE series = 'xqh_adj_close') AS xqh_adj_close,
       max(value) FILTER (WHERE series = 'xqi_adj_close') AS xqi_adj_close,
       max(value) FILTER (WHERE series = 'xqk_adj_close') AS xqk_adj_close,
       max(value) FILTER (WHERE series = 'xqm_adj_close') AS xqm_adj_close,
       max(value) FILTER (WHERE series = 'xqp_adj_close') AS xqp_adj_close,
       max(value) FILTER (WHERE series = 'xqr_adj_close') AS xqr_adj_close,
       max(value) FILTER (WHERE series = 'xqu_adj_close') AS xqu_adj_close,
       max(value) FILTER (WHERE series = 'volx_close') AS volx_close,
       max(value) FILTER (WHERE series = 'ads_close') AS ads_close
FROM longs GROUP BY date"""

_RISK_RETURNS = _RETURNS + """,
r AS (
    SELECT ticker, ret,
           row_number() OVER (PARTITION BY ticker ORDER BY ret) AS i,
           count(*) OVER (PARTITION BY ticker) AS t,
           avg(ret) OVER (PARTITION BY ticker) AS mu
    FROM rets WHERE ret IS NOT NULL
)"""

DISPERSION_RISK_MEASURES_SQL = _RISK_RETURNS + """
SELECT ticker, count(*) AS t, stddev_samp(ret) AS vol, var_samp(ret) AS mv, avg(abs(ret - mu)) AS mad,
       CASE WHEN count(*) >= 2 THEN 2 * sum((2 * i - t - 1) * ret) / (count(*) * (count(*) - 1)) END AS gmd,
       max(ret) - min(ret) AS rg
FROM r GROUP BY ticker"""

DOWNSIDE_RISK_MEASURES_SQL = _RISK_RETURNS + """
SELECT ticker, count(*) AS t,
       CASE WHEN count(*) >= 2 THEN sqrt(sum(least(ret - mu, 0) ^ 2) / (count(*) - 1)) END AS msv,
       avg(greatest(-ret, 0)) AS flpm,
       CASE WHEN count(*) >= 2 THEN sqrt(sum(greatest(-ret, 0) ^ 2) / (count(*) - 1)) END AS slpm,
       -min(ret) AS wr
FROM r GROUP BY ticker"""

TAIL_RISK_MEASURES_SQL = _RISK_RETURNS + """,
k AS (SELECT ticker, t, CAST(ceil(0.05 * t) AS BIGINT) AS k FROM r GROUP BY ticker, t),
v AS (
    SELECT r.*, k.k,
           -max(CASE WHEN r.i = k.k THEN r.ret END) OVER (PARTITION BY r.ticker) AS var_pos,
           max(CASE WHEN r.i = r.t + 1 - k.k THEN r.ret END) OVER (PARTITION BY r.ticker) AS var_neg,
           (greatest(0.05 - (r.i - 1) / r.t, 0) ^ 2 - greatest(0.05 - r.i / r.t, 0) ^ 2) / 0.0025 AS w_pos,
           (greatest(0.05 - (r.t - r.i) / r.t, 0) ^ 2 - greatest(0.05 - (r.t + 1 - r.i) / r.t, 0) ^ 2) / 0.0025 AS w_neg
    FROM r JOIN k USING (ticker)
),
m AS (
    SELECT ticker, count(*) AS t, any_value(var_pos) AS var,
           any_value(var_pos) + sum(greatest(-ret - var_pos, 0)) / (0.05 * count(*)) AS cvar,
           any_value(var_neg) + sum(greatest(ret - var_neg, 0)) / (0.05 * count(*)) AS cvar_neg,
           -sum(w_pos * ret) AS tg, sum(w_neg * ret) AS tg_neg
    FROM v GROUP BY ticker
)
SELECT ticker, t, var, cvar, tg, cvar + cvar_neg AS cvrg, tg + tg_neg AS tgrg FROM m"""

DRAWDOWN_RISK_MEASURES_SQL = _PEAKS + """,
d AS (
    SELECT ticker, peak - value AS dp, 1 - value_c / peak_c AS dr,
           count(*) OVER (PARTITION BY ticker) AS t,
           row_number() OVER (PARTITION BY ticker ORDER BY peak - value DESC) AS jp,
           row_number() OVER (PARTITION BY ticker ORDER BY 1 - value_c / peak_c DESC) AS jr
    FROM peaks
),
q AS (
    SELECT *, max(CASE WHEN jp = ceil(0.05 * t) THEN dp END) OVER (PARTITION BY ticker) AS darp,
              max(CASE WHEN jr = ceil(0.05 * t) THEN dr END) OVER (PARTITION BY ticker) AS darr
    FROM d
)
SELECT ticker, max(dp) AS mdd, avg(dp) AS add, any_value(darp) AS dar,
       any_value(darp) + sum(greatest(dp - darp, 0)) / (0.05 * count(*)) AS cdar, sqrt(avg(dp * dp)) AS uci,
       max(dr) AS mdd_rel, avg(dr) AS add_rel, any_value(darr) AS dar_rel,
       any_value(darr) + sum(greatest(dr - darr, 0)) / (0.05 * count(*)) AS cdar_rel, sqrt(avg(dr * dr)) AS uci_rel
FROM q GROUP BY ticker"""
