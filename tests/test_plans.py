"""Physical-plan checks: filters reach the Parquet scan and no fact table is funnelled into one task."""

import pytest

from tickwise.plans import bars, daily, pairs


def _plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_snapshot_filters_reach_the_scan(spark, small_dir):
    plan = _plan(bars.daily_snapshot_bars(spark, small_dir))
    assert "PushedFilters: [IsNotNull(folder), EqualTo(folder,bars_30min), IsNotNull(bar_ts), " \
           "GreaterThanOrEqual(bar_ts,2022-01-01T00:00), LessThan(bar_ts,2023-01-01T00:00)]" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(bars.exchange_clock_phases(spark, small_dir))
    assert "ReadSchema: struct<msg_id:bigint,trade_ts:timestamp>" in plan


@pytest.mark.parametrize("job", [
    daily.daily_returns, daily.rolling_price_stats, daily.ticker_drawdowns, daily.tail_risk_measures,
    daily.drawdown_risk_measures, bars.session_bars, bars.resample_ticks_to_bars, bars.load_intraday_bars,
    bars.latest_price_asof, pairs.pair_rolling_zscore, pairs.pair_positions,
])
def test_no_single_partition_exchange(spark, small_dir, job):
    assert "SinglePartition" not in _plan(job(spark, small_dir))
