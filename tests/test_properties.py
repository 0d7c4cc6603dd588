"""Properties: deterministic jobs ignore input order and partitioning; risk measures keep their order."""

import pytest
from pyspark.sql import functions as F

from tests.compare import _norm
from tickwise.sources.bars import resolved_bars
from tickwise.sources.daily import daily_prices
from tickwise.sources.tables import read_table


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("table,job", [
    ("eod_payloads", daily_prices),
    ("bar_rows", resolved_bars),
])
def test_results_ignore_order_and_partitioning(spark, data_root, table, job):
    src = read_table(spark, f"{data_root}/odd", table)
    shuffled = src.orderBy(F.rand(3)).repartition(7)
    assert _rows(job(src)) == _rows(job(shuffled))


def test_risk_measure_order(spark, small_dir):
    from tickwise.plans import daily
    tail = {r["ticker"]: r for r in daily.tail_risk_measures(spark, small_dir).collect()}
    down = {r["ticker"]: r for r in daily.downside_risk_measures(spark, small_dir).collect()}
    ent = {r["ticker"]: r for r in daily.entropic_risk_measures(spark, small_dir).collect()}
    assert tail
    for t, r in tail.items():
        assert r["var"] <= r["cvar"] + 1e-12 <= ent[t]["evar"] + 2e-9 <= down[t]["wr"] + 4e-9
