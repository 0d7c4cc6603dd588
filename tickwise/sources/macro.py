"""Macro indicator files, landed one row per (series, date, field) cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Date format of each indicator file, as written by its publisher.
SERIES_DATE_FORMATS = {
    "VOLX": "MM/dd/yyyy",
    "POLICY": "yyyy-MM-dd",
    "ADS": "yyyy:MM:dd",
}


def _parse_date(series, text):
    expr = None
    for name, fmt in SERIES_DATE_FORMATS.items():
        parsed = F.try_to_date(text, fmt)
        expr = F.when(series == name, parsed) if expr is None else expr.when(series == name, parsed)
    return expr


def load_macro_series(macro_obs: DataFrame) -> DataFrame:
    """Long rows (series, date, field, value) with standard names and numeric values.

    Missing values ('', '.') and other text become null but keep their row;
    rows whose date does not parse are dropped.  Repeated cells collapse;
    if different texts meet on one key, the text that sorts first wins.
    """
    series, field, text = F.col("series"), F.col("field"), F.col("value_text")
    number = F.expr("try_cast(trim(value_text) AS double)")
    cells = macro_obs.select(
        series.alias("series"),
        _parse_date(series, F.col("date_text")).alias("date"),
        F.when(field == "ADS_Index", F.lit("ads_close")).otherwise(F.lower(field)).alias("field"),
        text.alias("value_text"),
        F.when(F.isnan(number), F.lit(None).cast("double")).otherwise(number).alias("value"),
    ).where(F.col("date").isNotNull())
    return (cells.groupBy("series", "date", "field")
            .agg(F.min_by("value", "value_text").alias("value")))
