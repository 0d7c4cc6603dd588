"""Strategy reports, running lists and projections built on the basic jobs."""

import datetime as dt

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tickwise.plans import listings, pairs, rotation


@pytest.mark.parametrize("job, sql", [
    (listings.survivorship_bias_report, listings.SURVIVORSHIP_BIAS_REPORT_SQL),
])
def test_reports_equal_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), sql, small_dir)


def test_rotation_drawdowns_equal_a_plain_loop(spark, small_dir):
    days = [r for r in rotation.sector_rotation_backtest(spark, small_dir).orderBy("date").collect()
            if r["leader_ret"] is not None and r["bench_ret"] is not None]
    got = {r["series"]: r for r in rotation.rotation_drawdown_report(spark, small_dir).collect()}
    for series, column in (("rotation", "leader_ret"), ("benchmark", "bench_ret")):
        value = 1 + np.cumsum([r[column] for r in days])
        down = np.maximum(1, np.maximum.accumulate(value)) - value
        assert got[series]["days"] == len(days)
        assert got[series]["mdd"] == pytest.approx(down.max())
        assert got[series]["uci"] == pytest.approx(np.sqrt((down**2).mean()))


def test_cointegration_matrices_hold_the_pair_screen(spark, small_dir):
    rows = {(r["portfolio"], r["ticker"]): r for r in pairs.cointegration_matrices(spark, small_dir).collect()}
    members = pairs.portfolio_members(spark, small_dir).collect()
    screen = {(r["a"], r["b"]): r for r in pairs.screen_cointegrated_pairs(spark, small_dir).collect()}
    assert set(rows) == {(m["portfolio"], m["ticker"]) for m in members}
    for (_, a), row in rows.items():
        assert row["tickers"] == sorted(row["tickers"]) and a in row["tickers"]
        for b, score, pvalue in zip(row["tickers"], row["scores"], row["pvalues"]):
            found = screen.get((a, b))
            want = (found["score"], found["pvalue"]) if found and found["pvalue"] is not None else (0.0, 1.0)
            assert (score, pvalue) == pytest.approx(want)
            assert (b in row["cointegrated_with"]) == (pvalue < 0.05)


def test_upsert_takes_late_and_equal_fetch_times(spark, tmp_path):
    from tickwise.plans.upsert import upsert_batches
    # Invented API responses: each gives one day's price of one ticker.
    at = lambda hour: dt.datetime(2022, 5, 2, hour)
    body = lambda close: f'[{{"date": "2022-05-02T00:00:00.000Z", "close": {close}}}]'
    rows = [(1, "AAA", at(9), body(1.0)), (2, "BBB", at(9), body(2.0)),
            (3, "CCC", at(7), body(3.0)), (4, "AAA", at(9), body(4.0)), (5, "BBB", at(8), body(5.0))]
    schema = "request_id long, ticker string, fetched_at timestamp, body string"
    folder = str(tmp_path / "prices")
    for upto in (0, 1, 2, 5, 5):
        table = upsert_batches(spark, spark.createDataFrame(rows[:upto], schema), folder)
    assert {r["ticker"]: r["close"] for r in table.collect()} == {"AAA": 4.0, "BBB": 2.0, "CCC": 3.0}
    assert spark.read.parquet(folder + "/state").count() == 3
