"""Forecasts of daily returns by an explained tree ensemble."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwise.operators.explain import model_leaves, with_parts
from tickwise.operators.rotation import BENCHMARK
from tickwise.plans.daily import filled_daily_returns
from tickwise.session import checkpoint_root
from tickwise.sources.macro import load_macro_series
from tickwise.sources.tables import read_table

#: Macro features and the series and field that each is taken from.
INDICATORS = {"volx": ("VOLX", "close"), "ads": ("ADS", "ads_close"), "policy": ("POLICY", "value")}
FEATURES = ("own_ret", "market_ret", *INDICATORS)


def latest_indicators(macro: DataFrame, dates: DataFrame) -> DataFrame:
    """Per date of ``dates``, each indicator's latest value up to that date."""
    name = F.coalesce(*(F.when((F.col("series") == s) & (F.col("field") == f), F.lit(n)) for n, (s, f) in INDICATORS.items()))
    seen = macro.where("value is not null").select("date", name.alias("name"), "value").where("name is not null")
    asked = dates.select("date", F.explode(F.array(*map(F.lit, INDICATORS))).alias("name"), F.lit(None).cast("double").alias("value"))
    upto = Window.partitionBy("name").orderBy("date")  # bounded by the calendar; includes all rows of the date
    known = seen.union(asked).select("date", "name", F.last("value", ignorenulls=True).over(upto).alias("value"))
    return known.join(dates, "date", "left_semi").groupBy("date").pivot("name", list(INDICATORS)).agg(F.max("value"))


def forecast_features(returns: DataFrame, macro: DataFrame, until: dt.date) -> DataFrame:
    """One row per ticker and date with all features, the next return, and whether a model may learn from it.

    A model learns only from rows whose next return was known before ``until``.
    """
    following = Window.partitionBy("ticker").orderBy("date")
    rows = returns.select("ticker", "date", F.col("ret").alias("own_ret"), F.lead("ret").over(following).alias("actual"),
                          F.lead("date").over(following).alias("next_date"))
    market = returns.where(F.col("ticker") == BENCHMARK).select("date", F.col("ret").alias("market_ret"))
    train = F.col("actual").isNotNull() & (F.col("next_date") < F.lit(until))
    return (rows.join(market, "date").join(latest_indicators(macro, returns.select("date").distinct()), "date")
            .dropna(subset=list(FEATURES))
            .select("ticker", "date", F.coalesce(train, F.lit(False)).alias("train"), *FEATURES, "actual"))


def forecast_daily_returns(spark: SparkSession, data_dir: str, until: dt.date = dt.date(2022, 1, 1), trees: int = 20) -> DataFrame:
    """Forecast each ticker's next daily return, with the part that each feature has in it.

    A forest learns from the rows before ``until``.  Its trees differ by the
    features they may split on and all see every row, so the shares of rows in
    their branches are those of the training rows, and ``base`` is the mean
    forecast over these.  Without training rows there are no forecasts.
    """
    checkpoint_root(spark)
    macro = load_macro_series(read_table(spark, data_dir, "macro_obs"))
    rows = forecast_features(filled_daily_returns(spark, data_dir), macro, until).checkpoint()
    learned = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.where("train"))
    if learned.isEmpty():
        return with_parts(rows.limit(0), FEATURES, [])
    forest = RandomForestRegressor(numTrees=trees, maxDepth=4, bootstrap=False, seed=11, labelCol="actual", featuresCol="features")
    return with_parts(rows, FEATURES, model_leaves(forest.fit(learned)))
