"""Portfolios whose risk-parity weights are renewed every month from the past year's returns.

Each month of a portfolio gives one matrix of sums and products of its
members' returns.  These add up to the covariance of any span of months, so
every return is read once, however many months it helps to train.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tickwise.operators.portfolio import related, variance_weights

TRAINING_MONTHS = 12

_OF_MEMBER = ("known", "sum", "square", "low", "high")
_MONTH_SCHEMA = ("portfolio string, month int, a string, b string, dates bigint, product double, "
                 + ", ".join(f"{name}_{side} double" for side in "ab" for name in _OF_MEMBER))


def _month_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sums over one month for every pair of members a <= b; a missing return adds nothing."""
    wide = pdf.pivot(index="date", columns="ticker", values="ret")
    x, names = wide.to_numpy(dtype=float), wide.columns.to_numpy()
    known = ~np.isnan(x)
    filled, (a, b) = np.where(known, x, 0.0), np.triu_indices(len(names))
    of_member = dict(zip(_OF_MEMBER, (known.sum(axis=0), filled.sum(axis=0), (filled**2).sum(axis=0),
                                      np.where(known, x, np.inf).min(axis=0), np.where(known, x, -np.inf).max(axis=0))))
    return pd.DataFrame({
        "portfolio": pdf["portfolio"].iloc[0], "month": pdf["month"].iloc[0], "a": names[a], "b": names[b],
        "dates": len(x), "product": (filled.T @ filled)[a, b],
        **{f"{name}_a": value[a] for name, value in of_member.items()},
        **{f"{name}_b": value[b] for name, value in of_member.items()}})


def monthly_weights(returns: DataFrame) -> DataFrame:
    """(portfolio, month, ticker, weight) from the returns of the twelve months before each month.

    Months are counted from year 0.  Only members with a return on each of the
    portfolio's dates in those months, and not always the same one, get a weight.
    """
    sums = returns.groupBy("portfolio", "month").applyInPandas(_month_sums, _MONTH_SCHEMA)
    year = Window.partitionBy("portfolio", "a", "b").orderBy("month").rangeBetween(-TRAINING_MONTHS, -1)
    how = {"low": F.min, "high": F.max}
    trained = sums.select("portfolio", "month", "a", "b", *(
        how.get(c.split("_")[0], F.sum)(c).over(year).alias(c) for c in sums.columns[4:]))
    for side in "ab":
        trained = trained.where((F.col(f"known_{side}") == F.col("dates")) & (F.col(f"low_{side}") < F.col(f"high_{side}")))
    centred = {"ab": F.col("product") - F.col("sum_a") * F.col("sum_b") / F.col("dates"),
               **{2 * s: F.col(f"square_{s}") - F.col(f"sum_{s}") ** 2 / F.col("dates") for s in "ab"}}
    moments = trained.withColumns(centred).select("portfolio", "month", "a", "b", *related())
    return variance_weights(moments, ["portfolio", "month"])


def rebalanced_returns(returns: DataFrame) -> DataFrame:
    """Per portfolio and date, the return under the month's risk-parity weights and under equal ones.

    ``returns`` has portfolio, ticker, date and ret on all of a portfolio's
    dates and is read twice.  Months without a weighted member give no rows.
    ``growth`` and ``equal_growth`` compound from the portfolio's first row,
    so later prices never change earlier rows.
    """
    monthly = returns.withColumn("month", (F.year("date") * 12 + F.month("date")).cast("int"))
    daily = (monthly.join(monthly_weights(monthly), ["portfolio", "month", "ticker"]).groupBy("portfolio", "date")
             .agg(F.count("*").alias("members"), F.sum(F.col("weight") * F.col("ret")).alias("ret"), F.avg("ret").alias("equal_ret")))
    upto = Window.partitionBy("portfolio").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("*", *(F.product(1 + F.col(c)).over(upto).alias(name)
                               for c, name in (("ret", "growth"), ("equal_ret", "equal_growth"))))
