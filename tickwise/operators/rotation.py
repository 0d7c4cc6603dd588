"""Sector rotation: which sector fund beat the broad market most often.

The benchmark's return series has one row per trading day, so it is
broadcast to the fund rows; its size is bounded by the calendar, not by the
number of funds or the history loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickwise.functions.columns import simple_return

BENCHMARK = "QMKT"
# The eleven sector funds, in the order the strategy lists them; a tie for the
# lead goes to the fund later in this list.
SECTOR_FUNDS = ("XQB", "XQC", "XQE", "XQF", "XQH", "XQI", "XQK", "XQM", "XQP", "XQR", "XQU")


def latest_benchmark_date(daily: DataFrame, benchmark: str = BENCHMARK):
    """Scalar subquery: the latest date with a benchmark row."""
    return daily.where(F.col("ticker") == benchmark).select(F.max("date")).scalar()


def year_window_returns(daily: DataFrame, tickers, as_of) -> DataFrame:
    """Daily returns of ``tickers`` inside the year ending at ``as_of``.

    The year runs from as_of minus one year (exclusive) through as_of; each
    series restarts inside the year, so its first in-year row has no return.
    """
    in_year = daily.where(F.col("ticker").isin(*tickers)
                          & (F.col("date") > F.add_months(as_of, -12)) & (F.col("date") <= as_of))
    prev = F.lag("adj_close").over(Window.partitionBy("ticker").orderBy("date"))
    return in_year.select("ticker", "date", simple_return(F.col("adj_close"), prev).alias("ret"))


def outperformance_counts(daily: DataFrame, funds=SECTOR_FUNDS, benchmark: str = BENCHMARK,
                          as_of=None) -> DataFrame:
    """Per fund, the days of the past year its return was strictly above the benchmark's.

    A null on either side counts as not beating.  Every fund gets a row, with
    0 when it has no data.
    """
    as_of = latest_benchmark_date(daily, benchmark) if as_of is None else as_of
    rets = year_window_returns(daily, (benchmark, *funds), as_of)
    bench = rets.where(F.col("ticker") == benchmark).select("date", F.col("ret").alias("bench_ret"))
    fund_rets = rets.where(F.col("ticker") != benchmark)
    beat = (fund_rets.join(F.broadcast(bench), "date", "left")
            .groupBy("ticker")
            .agg(F.count_if(F.col("ret") > F.col("bench_ret")).alias("days")))
    fund_list = daily.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("ticker"), F.lit(i).alias("position")) for i, f in enumerate(funds)])))
    return (F.broadcast(fund_list).join(beat, "ticker", "left")
            .select("ticker", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"), "position"))


def rotation_leader(counts: DataFrame) -> DataFrame:
    """The fund with the most days; a tie goes to the later fund in the list."""
    return counts.agg(F.max_by(F.struct("ticker", "days"), F.struct("days", "position")).alias("l")) \
        .select("l.ticker", "l.days")


def rotation_backtest(daily: DataFrame, funds=SECTOR_FUNDS, benchmark: str = BENCHMARK) -> DataFrame:
    """Daily result of holding the rotation leader, re-chosen every day, against the benchmark.

    For each benchmark date d with an earlier benchmark date p, the leader is
    the fund with most days beating the benchmark in the year ending at p
    (ties to the later fund in the list).  The day's returns are each
    series' adjusted-close change from its previous row; a missing return
    counts as 0 in the compounded growth, and a total loss ends it at 0.  The leader table is one row per
    trading date, and the compounding runs over that single daily series,
    which the calendar bounds.
    """
    from tickwise.operators.strategies import leaders_by_asof

    bench_dates = daily.where(F.col("ticker") == benchmark).select("date")
    prev = F.lag("date").over(Window.orderBy("date"))
    schedule = bench_dates.distinct().select("date", prev.alias("as_of")).where(F.col("as_of").isNotNull())
    leaders = leaders_by_asof(daily, schedule.select("as_of").distinct(), funds, benchmark)
    by_ticker = Window.partitionBy("ticker").orderBy("date")
    rets = (daily.where(F.col("ticker").isin(benchmark, *funds))
            .select("ticker", "date", simple_return(F.col("adj_close"), F.lag("adj_close").over(by_ticker)).alias("ret")))
    held = (schedule.join(leaders.select("as_of", F.col("ticker").alias("leader")), "as_of")
            .join(rets.withColumnRenamed("ticker", "leader").withColumnRenamed("ret", "leader_ret"),
                  ["leader", "date"], "left")
            .join(rets.where(F.col("ticker") == benchmark).select("date", F.col("ret").alias("bench_ret")),
                  "date", "left"))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def compounded(ret: str):
        lost = F.max(F.coalesce(F.col(ret) <= -1, F.lit(False))).over(running)
        return F.when(lost, 0.0).otherwise(F.exp(F.sum(F.log1p(F.coalesce(ret, F.lit(0.0)))).over(running)))

    growth, bench_growth = compounded("leader_ret"), compounded("bench_ret")
    return held.select("date", "leader", "leader_ret", "bench_ret", growth.alias("growth"),
                       bench_growth.alias("bench_growth"))
