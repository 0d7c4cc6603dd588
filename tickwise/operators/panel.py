"""Reshaping helpers for long (key, time, value) tables and the wide panels built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def prefix_columns(df: DataFrame, prefix: str, keys=("date",)) -> DataFrame:
    """Prefix every non-key column, so that several series can sit side by side after a join."""
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in df.columns if c not in keys})


def pivot_panel(df: DataFrame, index: str, column: str, value: str, values) -> DataFrame:
    """Long to wide: one row per ``index``, one column per listed value of ``column``.

    The values are passed in, so Spark needs no extra job to discover them.
    """
    return df.groupBy(index).pivot(column, list(values)).agg(F.first(value, ignorenulls=True))


def unpivot_panel(df: DataFrame, ids, columns, name: str = "column", value: str = "value") -> DataFrame:
    """Wide to long (id..., name, value) rows."""
    return df.unpivot(list(ids), list(columns), name, value)


def split_train_test(df: DataFrame, keys, order: str = "date", fraction: float = 0.7) -> DataFrame:
    """Label each series' first ceil(fraction * T) rows in time as ``train`` and the rest ``test``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    total = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return df.withColumn("split", F.when(pos <= F.ceil(F.lit(fraction) * total), F.lit("train"))
                         .otherwise(F.lit("test")))


def scan_series(df: DataFrame, tickers=None, fields=None, start=None, end=None, time_col: str = "bar_ts") -> DataFrame:
    """Chosen tickers and fields of a (ticker, time, ...) table within [start, end + 1 day).

    Comparisons are on the raw time column, so the filters reach the scan.
    """
    out = df
    if tickers:
        out = out.where(F.col("ticker").isin(*tickers))
    if start is not None:
        out = out.where(F.col(time_col) >= F.lit(start).cast(df.schema[time_col].dataType))
    if end is not None:
        upper = F.date_add(F.lit(end).cast("date"), 1).cast(df.schema[time_col].dataType)
        out = out.where(F.col(time_col) < upper)
    return out.select("ticker", time_col, *(fields or [c for c in df.columns if c not in ("ticker", time_col)]))
