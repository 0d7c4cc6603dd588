import numpy as np
import pytest

from tickwise.plans import daily
from tests.compare import assert_same_rows

SQL_CASES = [
    ("load_daily_prices", "LOADED_DAILY_PRICES_SQL"),
    ("daily_returns", "DAILY_RETURNS_SQL"),
    ("filled_daily_returns", "FILLED_DAILY_RETURNS_SQL"),
    ("return_moments", "RETURN_MOMENTS_SQL"),
    ("rolling_price_stats", "ROLLING_PRICE_STATS_SQL"),
    ("ticker_drawdowns", "TICKER_DRAWDOWNS_SQL"),
    ("first_last_rows_per_ticker", "FIRST_LAST_ROWS_PER_TICKER_SQL"),
    ("wide_close_panel", "WIDE_CLOSE_PANEL_SQL"),
    ("build_market_panel", "MARKET_PANEL_SQL"),
    ("load_macro_series", "LOAD_MACRO_SERIES_SQL"),
    ("dispersion_risk_measures", "DISPERSION_RISK_MEASURES_SQL"),
    ("downside_risk_measures", "DOWNSIDE_RISK_MEASURES_SQL"),
    ("tail_risk_measures", "TAIL_RISK_MEASURES_SQL"),
    ("drawdown_risk_measures", "DRAWDOWN_RISK_MEASURES_SQL"),
]


@pytest.mark.parametrize("job,sql", SQL_CASES)
def test_daily_job_matches_sql(spark, small_dir, job, sql):
    assert_same_rows(getattr(daily, job)(spark, small_dir), getattr(daily, sql), small_dir)


def test_filled_returns_small_case(spark):
    from tickwise.operators.returns import filled_pct_change, pct_change
    df = spark.createDataFrame([("A", 1, 10.0), ("A", 2, None), ("A", 3, 12.0), ("A", 4, None)],
                               "ticker string, date int, adj_close double")
    filled = [r["ret"] for r in filled_pct_change(df).orderBy("date").collect()]
    assert filled[0] is None and filled[1] == 0 and abs(filled[2] - 0.2) < 1e-12 and filled[3] == 0
    plain = [r["ret"] for r in pct_change(df).orderBy("date").collect()]
    assert plain == [None, None, None, None]


def test_drawdowns_small_case(spark):
    from tickwise.operators.returns import drawdowns
    df = spark.createDataFrame([("A", 1, 0.1), ("A", 2, -0.2), ("A", 3, 0.05)], "ticker string, date int, ret double")
    rows = drawdowns(df).orderBy("date").collect()
    assert np.allclose([r["drawdown"] for r in rows], [0, 0.2, 0.15])
    assert np.allclose([r["drawdown_c"] for r in rows], [0, 0.2, 0.16])


def test_rolling_stats_small_case(spark):
    from tickwise.operators.returns import rolling_stats
    df = spark.createDataFrame([("A", 1, 1.0), ("A", 2, 2.0), ("A", 3, 3.0)], "ticker string, date int, adj_close double")
    rows = rolling_stats(df, 3).orderBy("date").collect()
    assert rows[0]["mean"] is None and rows[1]["std"] is None
    assert rows[2]["mean"] == 2.0 and rows[2]["std"] == 1.0


def test_evar_laws_and_brute_force():
    from tickwise.operators.risk import entropic_value_at_risk
    rng = np.random.default_rng(7)
    r = rng.normal(0.001, 0.02, 300)
    evar = entropic_value_at_risk(r, 0.05)
    zs = np.exp(np.linspace(-12, 6, 20001))
    with np.errstate(over="ignore"):
        brute = min(z * np.log(np.mean(np.exp(-r / z)) / 0.05) for z in zs)
    assert abs(evar - brute) < 1e-6
    s = np.sort(r)
    k = int(np.ceil(0.05 * r.size))
    var = -s[k - 1]
    cvar = var + np.maximum(-r - var, 0).sum() / (0.05 * r.size)
    assert cvar <= evar + 1e-9 <= -r.min() + 1e-9


def test_entropic_measures_job(spark, small_dir):
    ent = {r["ticker"]: r for r in daily.entropic_risk_measures(spark, small_dir).collect()}
    tail = {r["ticker"]: r for r in daily.tail_risk_measures(spark, small_dir).collect()}
    down = {r["ticker"]: r for r in daily.downside_risk_measures(spark, small_dir).collect()}
    assert ent.keys() == tail.keys()
    for t, row in ent.items():
        assert tail[t]["cvar"] <= row["evar"] + 1e-9 <= down[t]["wr"] + 2e-9


def test_projection_within_four_standard_errors(spark, small_dir):
    rows = daily.project_portfolio_values(spark, small_dir).collect()
    assert rows
    for r in rows:
        mu, sigma = r["mu"], r["sigma"]
        se = 100_000 * np.sqrt(((1 + mu) ** 2 + sigma ** 2) ** 252 - (1 + mu) ** 504) / 100
        assert abs(r["simulated"] - r["expected"]) <= 4 * se
        assert abs(r["expected"] - 100_000 * (1 + mu) ** 252) < 1e-6 * r["expected"]
