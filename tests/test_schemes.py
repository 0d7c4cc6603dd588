import numpy as np
import pandas as pd
import pytest

from tickwise.operators.rotation import SECTOR_FUNDS
from tickwise.plans import schemes
from tickwise.plans.daily import daily_returns


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fits_equal_a_plain_computation(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    wide = daily_returns(spark, folder).toPandas().pivot(index="date", columns="ticker", values="ret").astype(float).sort_index()
    found = schemes.compare_sector_schemes(spark, folder).toPandas().set_index("ticker")
    cut = -(-7 * len(wide) // 10)
    train, test = wide.iloc[:cut], wide.iloc[cut:]
    stocks = [t for t in wide if t not in ("QMKT", *SECTOR_FUNDS) and train[t].nunique() > 1 and test[t].nunique() > 1]
    assert sorted(found.index) == stocks and found["label"].between(0, 10).all()
    funds = [f for f in SECTOR_FUNDS if f in wide]
    for ticker, row in found.iterrows():
        assert row["fund"] == train[funds].corrwith(train[ticker]).idxmax()
        for group in ("fund", "label"):
            others = [t for t in stocks if t != ticker and found.at[t, group] == row[group]]
            want = test[ticker].corr(test[others].mean(axis=1)) if others else np.nan
            assert row[f"{group}_fit"] == pytest.approx(want, nan_ok=True, abs=1e-9)
    if len(stocks) >= 20:
        rho = train[stocks].corr().to_numpy()[np.triu_indices(len(stocks), 1)]
        labels = found.loc[stocks, "label"].to_numpy()
        same = (labels[:, None] == labels)[np.triu_indices(len(stocks), 1)]
        assert np.nanmean(rho[same]) > np.nanmean(rho[~same])


def test_no_returns_give_no_rows(spark):
    assert schemes.compared_schemes(spark.createDataFrame(pd.DataFrame({"ticker": [], "date": [], "ret": []}),
                                                          "ticker string, date date, ret double")).count() == 0
