import pytest

from tickwise.plans import rotation
from tests.compare import assert_same_rows


def test_outperformance_counts_match_sql(spark, small_dir):
    df = rotation.sector_outperformance_counts(spark, small_dir)
    assert_same_rows(df, rotation.SECTOR_OUTPERFORMANCE_COUNTS_SQL, small_dir)


def test_rotation_leader_match_sql(spark, small_dir):
    df = rotation.sector_rotation_leader(spark, small_dir)
    assert_same_rows(df, rotation.SECTOR_ROTATION_LEADER_SQL, small_dir)


def test_leader_tie_goes_to_later_fund(spark):
    from tickwise.operators.rotation import rotation_leader
    counts = spark.createDataFrame([("XQB", 5, 0), ("XQC", 5, 1), ("XQE", 3, 2)],
                                   "ticker string, days bigint, position int")
    assert rotation_leader(counts).collect()[0]["ticker"] == "XQC"


def test_rotation_backtest_equals_loop(spark, small_dir):
    import datetime as dt
    import math
    from tickwise.operators.rotation import BENCHMARK, SECTOR_FUNDS
    from tickwise.sources.daily import daily_prices
    from tickwise.sources.tables import read_table

    got = rotation.sector_rotation_backtest(spark, small_dir).orderBy("date").collect()
    rows = daily_prices(read_table(spark, small_dir, "eod_payloads")).select("ticker", "date", "adj_close").collect()
    series = {}
    for r in rows:
        series.setdefault(r["ticker"], {})[r["date"]] = r["adj_close"]

    def ret(ticker, day, start=None):
        dates = sorted(d for d in series.get(ticker, {}) if start is None or d > start)
        if day not in dates or dates.index(day) == 0:
            return None
        prev = series[ticker][dates[dates.index(day) - 1]]
        cur = series[ticker][day]
        return None if prev in (None, 0) or cur is None else cur / prev - 1

    bench_dates = sorted(series[BENCHMARK])
    checked = 0
    for row in got[-15:]:
        p = bench_dates[bench_dates.index(row["date"]) - 1]
        start = dt.date(p.year - 1, p.month, min(p.day, 28)) if (p.month, p.day) == (2, 29) else p.replace(year=p.year - 1)
        best = None
        for pos, fund in enumerate(SECTOR_FUNDS):
            days = 0
            for d in series[BENCHMARK]:
                if start < d <= p:
                    f, b = ret(fund, d, start), ret(BENCHMARK, d, start)
                    if f is not None and b is not None and f > b:
                        days += 1
            if best is None or (days, pos) > best[0]:
                best = ((days, pos), fund)
        assert row["leader"] == best[1]
        want = ret(best[1], row["date"])
        assert (row["leader_ret"] is None and want is None) or math.isclose(row["leader_ret"], want, rel_tol=1e-12)
        checked += 1
    assert checked == 15
    g = 1.0
    for row in got:
        g *= 1 + (row["leader_ret"] or 0.0)
    assert math.isclose(got[-1]["growth"], g, rel_tol=1e-9)


def _leaders_by_rescan(daily, as_of_dates, funds, benchmark):
    """Reference: recompute each as-of date's year from scratch."""
    from pyspark.sql import Window, functions as F
    from tickwise.functions.columns import simple_return
    rows = daily.where(F.col("ticker").isin(benchmark, *funds)).select("ticker", "date", "adj_close")
    dates = F.broadcast(as_of_dates)
    in_year = rows.join(dates, (rows.date <= dates.as_of) & (rows.date > F.add_months(dates.as_of, -12)))
    w = Window.partitionBy("as_of", "ticker").orderBy("date")
    rets = in_year.withColumn("ret", simple_return(F.col("adj_close"), F.lag("adj_close").over(w)))
    bench = rets.where(F.col("ticker") == benchmark).select("as_of", "date", F.col("ret").alias("bench_ret"))
    counts = (rets.where(F.col("ticker") != benchmark).join(bench, ["as_of", "date"], "left")
              .groupBy("as_of", "ticker").agg(F.count_if(F.col("ret") > F.col("bench_ret")).alias("days")))
    return {(r["as_of"], r["ticker"]): r["days"] for r in counts.collect()}


def test_total_loss_ends_the_growth(spark):
    import datetime as dt
    from tickwise.operators.rotation import rotation_backtest
    days = [dt.date(2022, 1, 3) + dt.timedelta(i) for i in range(5)]
    rows = [("B", d, 100.0) for d in days] + list(zip("XXXXX", days, (100.0, 103.0, 106.0, 0.0, 5.0)))
    daily = spark.createDataFrame(rows, "ticker string, date date, adj_close double")
    growth = [r["growth"] for r in rotation_backtest(daily, ("X",), "B").orderBy("date").collect()]
    assert growth[1] > 1 and growth[2:] == [0.0, 0.0]
