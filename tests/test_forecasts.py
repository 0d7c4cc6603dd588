import datetime as dt

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from tickwise.operators.explain import model_leaves, predict
from tickwise.plans.forecasts import FEATURES, forecast_daily_returns, latest_indicators


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_add_up_and_beat_their_mean(spark, data_root, folder):
    rows = forecast_daily_returns(spark, f"{data_root}/{folder}").toPandas()
    assert not rows.duplicated(["ticker", "date"]).any() and rows[list(FEATURES)].notna().all().all()
    parts = rows[[f"{f}_part" for f in FEATURES]].sum(axis=1)
    assert np.allclose(rows["base"] + parts, rows["forecast"], atol=1e-12)
    train = rows[rows["train"]]
    assert np.allclose(train["forecast"].mean(), rows["base"].iloc[0], atol=1e-9)
    assert ((train["actual"] - train["forecast"]) ** 2).mean() < ((train["actual"] - train["base"]) ** 2).mean()
    assert train["date"].max() < dt.date(2021, 12, 31) and not rows["train"].all()


def test_nothing_to_learn_from_gives_no_forecasts(spark, tiny_dir):
    assert forecast_daily_returns(spark, tiny_dir, until=dt.date(2000, 1, 1)).count() == 0


def test_leaves_of_ensembles_predict_like_spark(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    rows = spark.createDataFrame([(*map(float, r), float(r[0] * r[1] + r[2])) for r in x], "a double, b double, c double, y double")
    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows)
    for learner in (RandomForestRegressor(numTrees=5, labelCol="y"), GBTRegressor(maxIter=4, labelCol="y")):
        model = learner.fit(data)
        got = model.transform(data).toPandas()
        assert np.allclose(predict(model_leaves(model), got[["a", "b", "c"]].to_numpy()), got["prediction"])


def test_indicators_are_the_latest_known(spark):
    day = lambda d: dt.date(2022, 1, d)
    macro = spark.createDataFrame([("VOLX", day(1), "close", 1.0), ("VOLX", day(3), "close", None), ("VOLX", day(4), "close", 4.0),
                                   ("VOLX", day(4), "open", 9.0), ("ADS", day(5), "ads_close", 5.0)],
                                  "series string, date date, field string, value double")
    dates = spark.createDataFrame([(day(d),) for d in (3, 4, 6)], "date date")
    got = {r["date"].day: (r["volx"], r["ads"], r["policy"]) for r in latest_indicators(macro, dates).collect()}
    assert got == {3: (1.0, None, None), 4: (4.0, None, None), 6: (4.0, 5.0, None)}
