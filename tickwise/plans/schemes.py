"""Whether sectors learned from returns group stocks better than the sector funds do."""

from __future__ import annotations

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickwise.operators.rotation import BENCHMARK, SECTOR_FUNDS
from tickwise.plans.daily import daily_returns
from tickwise.session import checkpoint_root

GROUPS = 11
#: Values no further apart than this differ by rounding only.
ROUNDING = 1e-12


def _varies(c: str) -> Column:
    return F.max(c) - F.min(c) > ROUNDING


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation of two columns without nulls; null where either is constant."""
    return F.when(_varies(x) & _varies(y), F.corr(x, y))


def closest_funds(stocks: DataFrame, funds: DataFrame) -> DataFrame:
    """(ticker, fund): the fund whose returns correlate most with the stock's; ties go to the first name."""
    fits = (stocks.join(funds.select(F.col("ticker").alias("fund"), "date", F.col("ret").alias("fund_ret")), "date")
            .groupBy("ticker", "fund").agg(F.round(_correlation("ret", "fund_ret"), 12).alias("rho")).where("rho is not null"))
    return fits.groupBy("ticker").agg(F.min_by("fund", F.struct(-F.col("rho"), "fund")).alias("fund"))


def learned_groups(stocks: DataFrame, k: int = GROUPS, seed: int = 7) -> DataFrame:
    """(ticker, label) from bisecting k-means on centred returns of unit length, whose distances follow the correlations.

    A vector has one element per trading date; a missing return counts as the stock's mean.
    """
    calendar = stocks.select(F.collect_set("date")).scalar()
    scale = stocks.groupBy("ticker").agg(F.avg("ret").alias("mean"), (F.stddev_pop("ret") * F.sqrt(F.count("ret"))).alias("length"))
    grid = scale.select("*", F.explode(calendar).alias("date")).join(stocks, ["ticker", "date"], "left")
    unit = F.coalesce((F.col("ret") - F.col("mean")) / F.col("length"), F.lit(0.0))
    in_order = F.sort_array(F.collect_list(F.struct("date", unit.alias("unit"))))["unit"]
    vectors = grid.groupBy("ticker").agg(in_order.alias("v")).select("ticker", array_to_vector("v").alias("features")).checkpoint()
    if vectors.isEmpty():
        return vectors.select("ticker", F.lit(0).alias("label"))
    model = BisectingKMeans(k=k, seed=seed, predictionCol="label").fit(vectors)
    return model.transform(vectors).select("ticker", "label")


def fit_with_others(stocks: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """(ticker, <group>_fit): correlation of each stock with the mean of its group's other stocks."""
    rows = stocks.join(groups.select("ticker", group), "ticker")
    totals = rows.groupBy(group, "date").agg(F.sum("ret").alias("total"), F.count("ret").alias("n")).where("n > 1")
    others = rows.join(totals, [group, "date"]).withColumn("others", (F.col("total") - F.col("ret")) / (F.col("n") - 1))
    return others.groupBy("ticker").agg(_correlation("ret", "others").alias(f"{group}_fit"))


def compared_schemes(returns: DataFrame) -> DataFrame:
    """Per stock, its closest fund, its learned group, and how it later moves with the other stocks of either.

    Both schemes see only the first 70% of the dates, the fits only the rest.
    Stocks without two different returns in both parts are left out.  ``returns``
    (ticker, date, ret) are read several times.
    """
    dates = F.sort_array(F.collect_set("date"))
    last = returns.select(F.get(dates, F.ceil(F.size(dates) * 7 / F.lit(10)).cast("int") - 1)).scalar()
    known = returns.where("ret is not null").withColumn("train", F.col("date") <= last)
    is_fund = F.col("ticker").isin(*SECTOR_FUNDS)
    stocks = known.where(~is_fund & (F.col("ticker") != BENCHMARK))
    usable = stocks.groupBy("ticker", "train").agg(_varies("ret").alias("varies")).where("varies").groupBy("ticker").count().where("count = 2")
    stocks = stocks.join(usable, "ticker", "left_semi").checkpoint()
    train, test = (stocks.where(part).select("ticker", "date", "ret") for part in ("train", "not train"))
    groups = (learned_groups(train).join(closest_funds(train, known.where(is_fund & F.col("train"))), "ticker", "left")
              .select("ticker", "fund", "label").checkpoint())
    return (groups.join(fit_with_others(test, groups, "fund"), "ticker", "left")
            .join(fit_with_others(test, groups, "label"), "ticker", "left"))


def compare_sector_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each stock moves with its group under learned sectors and under the sector funds."""
    checkpoint_root(spark)
    return compared_schemes(daily_returns(spark, data_dir).select("ticker", "date", "ret").checkpoint())
