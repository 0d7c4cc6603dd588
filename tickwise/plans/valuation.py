"""What the live strategies have earned: logged orders valued at every day's close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwise.functions.clock import local_wall_time
from tickwise.functions.columns import clean_symbol
from tickwise.plans.sql_common import DAILY_CTE
from tickwise.plans.tables import save_table
from tickwise.session import checkpoint_root
from tickwise.sources.daily import daily_prices
from tickwise.sources.tables import read_table


def first_prices_after(orders: DataFrame, trades: DataFrame) -> DataFrame:
    """(symbol, day, placed_at, trade_price): the day's first trade price above 0 from ``placed_at`` on.

    The order times of a symbol's day cut it into spans.  Trades are reduced to
    the first of each span before the shuffle, so busy symbols cost no more
    there, and an order takes the first trade of its own or a later span.
    """
    key = ["symbol", "day"]
    times = orders.groupBy(*key).agg(F.collect_set("placed_at").alias("times"))
    traded = trades.where((F.col("price") > 0) & ~F.isnan("price")).select(
        clean_symbol("symbol").alias("symbol"), F.to_date(local_wall_time("trade_ts")).alias("day"), "trade_ts", "msg_id", "price")
    begun = F.array_max(F.filter("times", lambda t: t <= F.col("trade_ts")))
    spans = (traded.join(times, key).select(*key, begun.alias("placed_at"), "trade_ts", "msg_id", "price")
             .where("placed_at is not null").groupBy(*key, "placed_at")
             .agg(F.min_by("price", F.struct("trade_ts", "msg_id")).alias("price")))
    later = Window.partitionBy(*key).orderBy("placed_at").rowsBetween(0, Window.unboundedFollowing)
    return (times.select(*key, F.explode("times").alias("placed_at")).join(spans, [*key, "placed_at"], "left")
            .select(*key, "placed_at", F.first("price", ignorenulls=True).over(later).alias("trade_price")))


def executed_orders(order_log: DataFrame, trades: DataFrame, daily: DataFrame) -> DataFrame:
    """Buy and sell orders, filled or submitted, with their price and the day's ``close`` and ``adj_close``.

    A market-on-close order gets the close; any other the first trade after it,
    or the close if none follows that day.
    """
    orders = (order_log.where(F.col("action").isin("BUY", "SELL") & F.col("status").isin("Filled", "Submitted"))
              .withColumns({"symbol": clean_symbol("symbol"), "day": F.to_date(local_wall_time("placed_at"))}))
    closes = daily.select(F.col("ticker").alias("symbol"), F.col("date").alias("day"), "close", "adj_close")
    at_market = F.when(F.col("order_type") != "MOC", F.col("trade_price"))
    return (orders.join(first_prices_after(orders.where("order_type != 'MOC'"), trades), ["symbol", "day", "placed_at"], "left")
            .join(closes, ["symbol", "day"], "left")
            .select(*order_log.columns, "day", "close", "adj_close", F.coalesce(at_market, "close").alias("price")))


def strategy_values(orders: DataFrame, daily: DataFrame) -> DataFrame:
    """Orders so far, exposure and profit of every account's strategies on each date from their first order on.

    Quantities are kept in adjusted shares, whose worth is the latest adjusted
    close, so splits and dividends change nothing.
    """
    holder = ["account", "strategy", "symbol"]
    sign = F.when(F.col("action") == "BUY", F.col("quantity")).otherwise(-F.col("quantity"))
    changes = orders.groupBy(*holder, F.col("day").alias("date")).agg(
        F.count("*").alias("orders"), F.sum(sign * F.col("close") / F.col("adj_close")).alias("shares"),
        F.sum(sign * F.col("price")).alias("cost"))
    calendar = daily.select(F.collect_set("date")).scalar()
    quiet = (changes.groupBy(*holder).agg(F.min("date").alias("first")).select(*holder, "first", F.explode(calendar).alias("date"))
             .where("date > first").select(*holder, "date", F.lit(0).alias("orders"), F.lit(0.0).alias("shares"), F.lit(0.0).alias("cost")))
    sums = ("orders", "shares", "cost")
    days = changes.union(quiet).groupBy(*holder, "date").agg(*(F.sum(c).alias(c) for c in sums))
    upto = Window.partitionBy(*holder).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    closes = daily.select(F.col("ticker").alias("symbol"), "date", "adj_close")
    held = days.join(closes, ["symbol", "date"], "left").select(
        *holder, "date", *(F.sum(c).over(upto).alias(c) for c in sums), F.last("adj_close", ignorenulls=True).over(upto).alias("worth"))
    exposure = F.sum(F.col("shares") * F.col("worth"))
    return held.groupBy("account", "strategy", "date").agg(
        F.sum("orders").alias("orders"), exposure.alias("exposure"), (exposure - F.sum("cost")).alias("profit"))


def value_live_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each strategy has earned so far, per account and date.

    Orders whose symbol has no close on their day cannot be valued; they are
    kept in the table ``unvalued_orders``.
    """
    checkpoint_root(spark)
    daily = daily_prices(read_table(spark, data_dir, "eod_payloads")).select("ticker", "date", "close", "adj_close").checkpoint()
    orders = executed_orders(read_table(spark, data_dir, "order_log"), read_table(spark, data_dir, "trade_ticks"), daily).checkpoint()
    valued = F.coalesce((F.col("close") > 0) & (F.col("adj_close") > 0), F.lit(False))
    save_table(orders.where(~valued), "unvalued_orders")
    return strategy_values(orders.where(valued), daily)


STRATEGY_VALUES_SQL = f"""
WITH {DAILY_CTE},
placed AS (
    SELECT *, upper(trim(symbol)) AS ticker, CAST(timezone('America/New_York', placed_at) AS DATE) AS day
    FROM order_log WHERE action IN ('BUY', 'SELL') AND status IN ('Filled', 'Submitted')
),
valued AS (
    SELECT p.account, p.strategy, p.ticker, p.day, CASE p.action WHEN 'BUY' THEN p.quantity ELSE -p.quantity END AS quantity,
           d.close, d.adj_close, coalesce(CASE WHEN p.order_type <> 'MOC' THEN (
               SELECT arg_min(t.price, (t.trade_ts, t.msg_id)) FROM trade_ticks t
               WHERE upper(trim(t.symbol)) = p.ticker AND t.trade_ts >= p.placed_at AND t.price > 0
                 AND CAST(timezone('America/New_York', t.trade_ts) AS DATE) = p.day) END, d.close) AS price
    FROM placed p JOIN daily d ON d.ticker = p.ticker AND d.date = p.day AND d.close > 0 AND d.adj_close > 0
),
dates AS (SELECT DISTINCT date FROM daily),
known AS (
    SELECT ticker, date, last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date) AS adj
    FROM (SELECT DISTINCT ticker FROM valued) CROSS JOIN dates LEFT JOIN daily USING (ticker, date)
)
SELECT v.account, v.strategy, k.date, count(*) AS orders, sum(v.quantity * v.close * k.adj / v.adj_close) AS exposure,
       sum(v.quantity * (v.close * k.adj / v.adj_close - v.price)) AS profit
FROM valued v JOIN known k ON k.ticker = v.ticker AND k.date >= v.day
GROUP BY ALL"""
