import datetime
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickwise.operators import risk
from tests.compare import assert_same_rows


def _reachable_orders(steps, n):
    orders = {i: [(i,)] for i in range(n)}
    for s, (l, r, _, _) in enumerate(steps, start=1):
        a, b = orders.pop(l), orders.pop(r)
        orders[n + s - 1] = [x + y for x in a for y in b] + [y + x for x in a for y in b]
    (root,) = orders.values()
    return root


def _drawdown(r):
    value = 1 + np.cumsum(r)
    return (np.maximum(1, np.maximum.accumulate(value)) - value).max()


RISKS = {
    "mv": lambda r: r.var(ddof=1),
    "mad": lambda r: np.abs(r - r.mean()).mean(),
    "wr": lambda r: -r.min(),
    "mdd": _drawdown,
}


def test_all_risks_of_a_series_equal_the_aggregates(spark):
    """Made-up returns: random ones, a constant series, one that loses everything and a single day."""
    rng = np.random.default_rng(6)
    returns = {"a": rng.normal(0, 0.02, 70), "b": np.full(30, 0.25), "c": np.r_[rng.normal(0, 0.1, 40), -1.0, 0.5], "d": [0.01]}
    rows = [(k, datetime.date(2022, 1, 1) + datetime.timedelta(days=i), float(r)) for k, x in returns.items() for i, r in enumerate(x)]
    panel = spark.createDataFrame(rows, "ticker string, date date, ret double")
    got = {(r["ticker"], r["measure"]): r["risk"] for r in risk.risk_by_measure(panel, ["ticker"]).collect()}
    wide = panel.select("ticker", "date", *[F.col("ret").alias(m) for m in risk.MEASURES])
    assert got == {(r["ticker"], r["measure"]): r["risk"] for r in risk.risk_by_measure(wide, ["ticker"]).collect()}
    assert len(got) == 4 * 27
    seen = 0
    for family in (risk.dispersion_measures, risk.downside_measures, risk.tail_measures, risk.drawdown_measures,
                   risk.entropic_measures):
        for row in family(panel).drop("t").collect():
            for measure, want in row.asDict().items():
                if measure != "ticker":
                    seen += 1
                    found = got[row["ticker"], measure]
                    assert found is None if want is None else found == pytest.approx(want, rel=1e-9, abs=1e-12), (row["ticker"], measure)
    assert seen == len(got)
