"""Risk measures of return series, per series key.

Order statistics come from ranks computed by a window partitioned by the
series key; the following aggregate groups by the same key, so Spark reuses
the window's partitioning and the whole measure costs one shuffle.  A daily
series is bounded by the trading calendar, so no group grows with the number
of series.

Definitions, for T returns r with r(i) the i-th smallest and k = ceil(alpha T):

* vol, mv: sample deviation and variance; mad: mean |r - mean|;
  gmd: 2 sum((2i - T - 1) r(i)) / (T (T - 1)); rg: max - min.
* msv: sqrt(sum(min(r - mean, 0)^2) / (T - 1)); flpm: mean(max(rf - r, 0));
  slpm: sqrt(sum(max(rf - r, 0)^2) / (T - 1)); wr: -min(r).
* var: -r(k); cvar: var + sum(max(-r - var, 0)) / (alpha T);
  tg: -sum(w_i r(i)) with w_i = (max(alpha - (i-1)/T, 0)^2 - max(alpha - i/T, 0)^2) / alpha^2;
  cvrg and tgrg add the same measure of -r.
* Drawdowns d (see ``operators.returns.drawdowns``): mdd = max d, add = mean d,
  uci = sqrt(mean d^2), dar = k-th largest d, cdar = dar + sum(max(d - dar, 0)) / (alpha T).
* evar: inf over z > 0 of z ln(mean(exp(-r / z)) / alpha), found per series by a
  one-dimensional convex search in a grouped pandas function.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tickwise.operators.returns import drawdowns

ALPHA = 0.05


def _ranked(df: DataFrame, key: str, value: str) -> DataFrame:
    by_value = Window.partitionBy(key).orderBy(value)
    whole = Window.partitionBy(key)
    return (df.withColumn("_i", F.row_number().over(by_value))
              .withColumn("_t", F.count(F.lit(1)).over(whole))
              .withColumn("_mean", F.avg(value).over(whole)))


def dispersion_measures(returns: DataFrame, key="ticker", value="ret") -> DataFrame:
    """vol, mv, mad, gmd and rg per series; vol, mv and gmd need T >= 2."""
    r = F.col(value)
    ranked = _ranked(returns.where(r.isNotNull()), key, value)
    t = F.count(F.lit(1))
    gmd_sum = F.sum((2 * F.col("_i") - F.col("_t") - 1) * r)
    return ranked.groupBy(key).agg(
        t.alias("t"),
        F.stddev_samp(r).alias("vol"),
        F.var_samp(r).alias("mv"),
        F.avg(F.abs(r - F.col("_mean"))).alias("mad"),
        F.when(t >= 2, 2 * gmd_sum / (t * (t - 1))).alias("gmd"),
        (F.max(r) - F.min(r)).alias("rg"),
    )


def downside_measures(returns: DataFrame, key="ticker", value="ret", rf: float = 0.0) -> DataFrame:
    """msv, flpm, slpm and wr per series; msv and slpm need T >= 2."""
    r = F.col(value)
    ranked = (returns.where(r.isNotNull())
              .withColumn("_mean", F.avg(value).over(Window.partitionBy(key))))
    t = F.count(F.lit(1))
    below_mean = F.least(r - F.col("_mean"), F.lit(0.0))
    shortfall = F.greatest(F.lit(rf) - r, F.lit(0.0))
    return ranked.groupBy(key).agg(
        t.alias("t"),
        F.when(t >= 2, F.sqrt(F.sum(below_mean * below_mean) / (t - 1))).alias("msv"),
        F.avg(shortfall).alias("flpm"),
        F.when(t >= 2, F.sqrt(F.sum(shortfall * shortfall) / (t - 1))).alias("slpm"),
        (-F.min(r)).alias("wr"),
    )


def _tail_weight(i, t, alpha):
    a = F.greatest(F.lit(alpha) - (i - 1) / t, F.lit(0.0))
    b = F.greatest(F.lit(alpha) - i / t, F.lit(0.0))
    return (a * a - b * b) / (alpha * alpha)


def tail_measures(returns: DataFrame, key="ticker", value="ret", alpha: float = ALPHA) -> DataFrame:
    """var, cvar, tg and their range forms cvrg, tgrg per series.

    The measures of -r use the same ranks read from the top: the i-th
    smallest of -r is minus the i-th largest of r.
    """
    r = F.col(value)
    ranked = _ranked(returns.where(r.isNotNull()), key, value)
    i, t = F.col("_i"), F.col("_t")
    k = F.ceil(F.lit(alpha) * t)
    whole = Window.partitionBy(key)
    ranked = (ranked
              .withColumn("_var", -F.max(F.when(i == k, r)).over(whole))
              .withColumn("_var_neg", F.max(F.when(i == t + 1 - k, r)).over(whole)))
    n = F.count(F.lit(1))
    cvar = F.first("_var") + F.sum(F.greatest(-r - F.col("_var"), F.lit(0.0))) / (alpha * n)
    cvar_neg = F.first("_var_neg") + F.sum(F.greatest(r - F.col("_var_neg"), F.lit(0.0))) / (alpha * n)
    tg = -F.sum(_tail_weight(i, t, alpha) * r)
    tg_neg = F.sum(_tail_weight(t + 1 - i, t, alpha) * r)
    return ranked.groupBy(key).agg(
        n.alias("t"),
        F.first("_var").alias("var"),
        cvar.alias("cvar"),
        tg.alias("tg"),
        (cvar + cvar_neg).alias("cvrg"),
        (tg + tg_neg).alias("tgrg"),
    )


def _drawdown_aggs(df: DataFrame, key: str, d: str, suffix: str, alpha: float):
    """Per-series drawdown statistics of column ``d`` (already ranked into ``_j``)."""
    dd = F.col(d)
    n = F.count(dd)
    dar = F.first(f"_dar{suffix}")
    return [
        F.max(dd).alias(f"mdd{suffix}"),
        F.avg(dd).alias(f"add{suffix}"),
        dar.alias(f"dar{suffix}"),
        (dar + F.sum(F.greatest(dd - F.col(f"_dar{suffix}"), F.lit(0.0))) / (alpha * n)).alias(f"cdar{suffix}"),
        F.sqrt(F.avg(dd * dd)).alias(f"uci{suffix}"),
    ]


def drawdown_measures(returns: DataFrame, key="ticker", order="date", value="ret",
                      alpha: float = ALPHA) -> DataFrame:
    """Maximum, average, at-risk, conditional and ulcer drawdowns, plain and compounded."""
    dd = drawdowns(returns.where(F.col(value).isNotNull()), key, order, value)
    whole = Window.partitionBy(key)
    t = F.count(F.lit(1)).over(whole)
    k = F.ceil(F.lit(alpha) * t)
    for col, suffix in (("drawdown", ""), ("drawdown_c", "_rel")):
        j = F.row_number().over(Window.partitionBy(key).orderBy(F.col(col).desc()))
        dd = dd.withColumn(f"_j{suffix}", j)
        dd = dd.withColumn(f"_dar{suffix}", F.max(F.when(F.col(f"_j{suffix}") == k, F.col(col))).over(whole))
    return dd.groupBy(key).agg(*_drawdown_aggs(dd, key, "drawdown", "", alpha),
                               *_drawdown_aggs(dd, key, "drawdown_c", "_rel", alpha))


def entropic_value_at_risk(x: np.ndarray, alpha: float = ALPHA) -> float:
    """EVaR of a sample: inf over z > 0 of z ln(mean(exp(-x / z)) / alpha).

    The objective is convex in z.  As z falls to 0 it tends to max(-x), so
    that limit bounds the answer.  A log-spaced scan, first in wide steps, brackets
    the minimum and a golden-section search refines it; sums use log-sum-exp.
    """
    x = np.asarray(x, dtype=float)
    x = x[~np.isnan(x)]
    if x.size == 0:
        return float("nan")
    neg = -x
    top = float(neg.max())
    log_alpha = np.log(alpha)
    n = x.size

    def objective(log_z):
        z = np.exp(log_z)
        s = neg / z
        m = s.max()
        return z * (m + np.log(np.exp(s - m).sum() / n) - log_alpha)

    scale = max(float(np.abs(x).max()), 1e-12)
    grid = np.linspace(np.log(scale) - 12, np.log(scale) + 12, 241)
    near = 12 * int(np.argmin([objective(g) for g in grid[::12]]))
    grid = grid[max(near - 12, 0):near + 13]
    values = np.array([objective(g) for g in grid])
    b = int(np.argmin(values))
    lo, hi = grid[max(b - 1, 0)], grid[min(b + 1, grid.size - 1)]
    ratio = (np.sqrt(5) - 1) / 2
    c, d = hi - ratio * (hi - lo), lo + ratio * (hi - lo)
    fc, fd = objective(c), objective(d)
    for _ in range(45):
        if fc < fd:
            hi, d, fd = d, c, fc
            c = hi - ratio * (hi - lo)
            fc = objective(c)
        else:
            lo, c, fc = c, d, fd
            d = lo + ratio * (hi - lo)
            fd = objective(d)
    best = min(values[b], fc, fd)
    return float(min(best, top))


def _drawdown_series(r: np.ndarray):
    value = 1 + np.cumsum(r)
    peak = np.maximum(1.0, np.maximum.accumulate(value))
    plain = peak - value
    growth = np.cumprod(1 + r)
    peak_c = np.maximum(1.0, np.maximum.accumulate(growth))
    rel = 1 - growth / peak_c
    return plain, rel


def entropic_measures(returns: DataFrame, key="ticker", order="date", value="ret",
                      alpha: float = ALPHA) -> DataFrame:
    """evar of the returns and edar of plain and compounded drawdowns, per series.

    Each series is one group of a grouped pandas function; the group holds
    one row per trading day of one ticker.
    """
    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        r = pdf[value].to_numpy(dtype=float)
        plain, rel = _drawdown_series(r)
        return pd.DataFrame({
            key: [pdf[key].iloc[0]],
            "evar": [entropic_value_at_risk(r, alpha)],
            "edar": [entropic_value_at_risk(-plain, alpha)],
            "edar_rel": [entropic_value_at_risk(-rel, alpha)],
        })

    schema = f"{key} string, evar double, edar double, edar_rel double"
    return (returns.where(F.col(value).isNotNull()).select(key, order, value)
            .groupBy(key).applyInPandas(per_series, schema))


def _tail_mean(losses: np.ndarray, alpha: float = ALPHA) -> tuple[float, float]:
    """The k-th largest loss, and that plus the mean excess over it."""
    at_risk = np.sort(losses)[-int(np.ceil(alpha * losses.size))]
    return at_risk, at_risk + np.maximum(losses - at_risk, 0).sum() / (alpha * losses.size)


def _tail_gini(r: np.ndarray, alpha: float = ALPHA) -> float:
    left = np.maximum(alpha - np.arange(r.size + 1) / r.size, 0) ** 2
    return -(left[:-1] - left[1:]) @ np.sort(r) / alpha**2


def _from_mean(r: np.ndarray) -> np.ndarray:
    """Exactly 0 for a constant series, whose mean may differ from it in the last digits."""
    r = r - r[0]
    return r - r.mean()


def _lost(r: np.ndarray) -> np.ndarray:
    """Compounded drawdowns; a return of -100% or below loses everything."""
    return _drawdown_series(np.maximum(r, -1))[1]


def _sample_mean(x: np.ndarray) -> float:
    return x.sum() / (x.size - 1) if x.size > 1 else np.nan


def _mean_difference(r: np.ndarray) -> float:
    t = r.size
    return 2 * (2 * np.arange(1, t + 1) - t - 1) @ np.sort(r) / (t * (t - 1)) if t > 1 else np.nan


#: The risk of one date-ordered series of returns under each measure, as defined above.
MEASURES = {
    "vol": lambda r: np.sqrt(_sample_mean(_from_mean(r) ** 2)),
    "mv": lambda r: _sample_mean(_from_mean(r) ** 2),
    "mad": lambda r: np.abs(_from_mean(r)).mean(),
    "gmd": _mean_difference,
    "rg": np.ptp,
    "msv": lambda r: np.sqrt(_sample_mean(np.minimum(_from_mean(r), 0) ** 2)),
    "flpm": lambda r: np.maximum(-r, 0).mean(),
    "slpm": lambda r: np.sqrt(_sample_mean(np.maximum(-r, 0) ** 2)),
    "wr": lambda r: -r.min(),
    "var": lambda r: _tail_mean(-r)[0],
    "cvar": lambda r: _tail_mean(-r)[1],
    "tg": _tail_gini,
    "cvrg": lambda r: _tail_mean(-r)[1] + _tail_mean(r)[1],
    "tgrg": lambda r: _tail_gini(r) + _tail_gini(-r),
    "evar": entropic_value_at_risk,
    "edar": lambda r: entropic_value_at_risk(-_drawdown_series(r)[0]),
    "edar_rel": lambda r: entropic_value_at_risk(-_drawdown_series(r)[1]),
}
for _suffix, _drawdowns in (("", lambda r: _drawdown_series(r)[0]), ("_rel", _lost)):
    MEASURES |= {
        f"mdd{_suffix}": lambda r, d=_drawdowns: d(r).max(),
        f"add{_suffix}": lambda r, d=_drawdowns: d(r).mean(),
        f"dar{_suffix}": lambda r, d=_drawdowns: _tail_mean(d(r))[0],
        f"cdar{_suffix}": lambda r, d=_drawdowns: _tail_mean(d(r))[1],
        f"uci{_suffix}": lambda r, d=_drawdowns: np.sqrt((d(r) ** 2).mean()),
    }


def _series_risks(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    risks = []
    for measure, risk in MEASURES.items():
        r = pdf["ret" if "ret" in pdf else measure].to_numpy(dtype=float)
        r = r[~np.isnan(r)]
        risks.append(float(risk(r)) if r.size else np.nan)
    return pd.DataFrame({**{k: pdf[k].iloc[0] for k in keys}, "measure": list(MEASURES), "risk": risks})


def risk_by_measure(returns: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., measure, risk) of every series of (keys..., date, ret) rows, for all 27 measures.

    Instead of ``ret`` there may be a column of returns for each measure,
    named after it.  A series is one group, with a row per trading day.
    """
    types = dict(returns.dtypes)
    schema = ", ".join(f"{k} {types[k]}" for k in keys) + ", measure string, risk double"
    return returns.groupBy(*keys).applyInPandas(lambda pdf: _series_risks(pdf, keys), schema)
