import datetime
import math

import numpy as np
import pytest
from tickwise.plans import pairs
from tests.compare import assert_same_rows

SQL_CASES = [
    ("pair_price_alignment", "PAIR_PRICE_ALIGNMENT_SQL"),
    ("pair_ratio_zscore", "PAIR_RATIO_ZSCORE_SQL"),
    ("pair_rolling_zscore", "PAIR_ROLLING_ZSCORE_SQL"),
    ("pair_signals", "PAIR_SIGNALS_SQL"),
    ("pair_positions", "PAIR_POSITIONS_SQL"),
    ("pair_trading_profit", "PAIR_TRADING_PROFIT_SQL"),
]


@pytest.mark.parametrize("job,sql", SQL_CASES)
def test_pair_job_matches_sql(spark, small_dir, job, sql):
    assert_same_rows(getattr(pairs, job)(spark, small_dir), getattr(pairs, sql), small_dir, rel=1e-6, abs_=1e-6)


def _loop_profit(pa, pb, short, long):
    """Plain sequential version of the strategy, for comparison."""
    ratio = pa / pb
    units_a = units_b = cash = 0.0
    for i in range(len(pa)):
        if short <= 0 or long <= 0 or i < max(short, long) - 1 or long < 2:
            continue
        ms = ratio[i + 1 - short:i + 1].mean()
        win = ratio[i + 1 - long:i + 1]
        sd = win.std(ddof=1)
        if not sd > 0:
            continue
        z = (ms - win.mean()) / sd
        if z > 1:
            units_a -= 1
            units_b += ratio[i]
        elif z < -1:
            units_a += 1
            units_b -= ratio[i]
        elif abs(z) < 0.5:
            cash += units_a * pa[i] + units_b * pb[i]
            units_a = units_b = 0.0
    return cash


def test_sweep_job_consistent(spark, small_dir):
    res = {(r["a"], r["b"]): r for r in pairs.sweep_pair_windows(spark, small_dir).collect()}
    assert res
    for r in res.values():
        assert r["best_train_score"] >= 0 and r["best_test_score"] >= r["test_score_of_train_best"] - 1e-9


def test_screen_flags(spark, small_dir):
    rows = pairs.screen_cointegrated_pairs(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert r["cointegrated"] == (r["pvalue"] is not None and r["pvalue"] < 0.05)
