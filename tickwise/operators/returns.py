"""Returns, forward fills, rolling statistics and drawdowns of price series.

Every ordered computation is a window partitioned by the series key and
ordered by time, so each series is processed by one task and no global
ordering is needed.  A daily series is bounded by the number of trading
days, whatever the size of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickwise.functions.columns import safe_ratio, simple_return


def _ordered(key, order):
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(order)


def pct_change(df: DataFrame, key="ticker", order="date", value="adj_close", out="ret") -> DataFrame:
    """value / previous row's value - 1 per series.

    Null on the first row, when either value is null, or when the previous is
    0.  Missing dates are not filled, so both rows touching a gap are null.
    """
    prev = F.lag(value).over(_ordered(key, order))
    return df.withColumn(out, simple_return(F.col(value), prev))


def forward_fill(df: DataFrame, key="ticker", order="date", value="adj_close", out="filled") -> DataFrame:
    """Carry the last non-null value forward within each series."""
    w = _ordered(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.last(value, ignorenulls=True).over(w))


def filled_pct_change(df: DataFrame, key="ticker", order="date", value="adj_close") -> DataFrame:
    """Returns after a forward fill: gaps give 0 and only leading nulls remain."""
    filled = forward_fill(df, key, order, value, "filled")
    return pct_change(filled, key, order, "filled", "ret")


def rolling_stats(df: DataFrame, n: int, key="ticker", order="date", value="adj_close") -> DataFrame:
    """Trailing n-row mean and sample deviation, null unless the frame holds n non-null values."""
    w = _ordered(key, order).rowsBetween(1 - n, 0)
    full = F.count(value).over(w) == n
    return (df.withColumn("mean", F.when(full, F.avg(value).over(w)))
              .withColumn("std", F.when(full, F.stddev_samp(value).over(w))))


def drawdowns(returns: DataFrame, key="ticker", order="date", ret="ret") -> DataFrame:
    """Cumulative value, running peak and drawdown, plain and compounded.

    Plain: value = 1 + running sum of returns, drawdown = peak - value.
    Compounded: value = running product of (1 + r), drawdown = 1 - value / peak.
    Peaks start at 1.  The running product is ``exp(sum(log1p(r)))``; a
    return of -100% or below makes the compounded value 0 from there on.
    """
    w = _ordered(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = F.col(ret)
    wiped = F.max(F.when(r <= -1, 1).otherwise(0)).over(w) == 1
    log_growth = F.sum(F.when(r > -1, F.log1p(r)).otherwise(0.0)).over(w)
    df = (returns
          .withColumn("value", 1 + F.sum(r).over(w))
          .withColumn("value_c", F.when(wiped, F.lit(0.0)).otherwise(F.exp(log_growth))))
    df = (df.withColumn("peak", F.greatest(F.lit(1.0), F.max("value").over(w)))
            .withColumn("peak_c", F.greatest(F.lit(1.0), F.max("value_c").over(w))))
    return (df.withColumn("drawdown", F.col("peak") - F.col("value"))
              .withColumn("drawdown_c", 1 - safe_ratio("value_c", "peak_c")))
