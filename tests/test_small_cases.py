"""Small exact cases for boundaries and decisions, on rows the tests build."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F


def test_ticker_from_file_names(spark):
    from tickwise.functions.columns import ticker_from_file_name
    df = spark.createDataFrame([("AAA_30min.txt",), ("BBB-DELISTED_30min.txt",), ("CCC_30min_r2.txt",)], "f string")
    assert [r[0] for r in df.select(ticker_from_file_name("f")).collect()] == ["AAA", "BBB", "CCC"]


def test_projection_without_volatility_is_exact(spark):
    from tickwise.operators.projection import project_values
    m = spark.createDataFrame([("A", 0.01, 0.0)], "ticker string, mu double, sigma double")
    r = project_values(m, paths=10, steps=2, initial=100.0).collect()[0]
    assert abs(r["simulated"] - 102.01) < 1e-9 and abs(r["expected"] - 102.01) < 1e-9


def test_macro_values_and_dates(spark):
    from tickwise.sources.macro import load_macro_series
    # Invented indicator cells, with missing markers and a repeat.
    df = spark.createDataFrame([("VOLX", "01/03/2018", "CLOSE", "9.5"), ("VOLX", "01/03/2018", "CLOSE", "9.5"),
                                ("ADS", "2018:01:03", "ADS_Index", "."), ("POLICY", "2018-01-03", "value", ""),
                                ("VOLX", "13/45/2018", "CLOSE", "1")],
                               "series string, date_text string, field string, value_text string")
    rows = {(r["series"], r["field"]): r["value"] for r in load_macro_series(df).collect()}
    assert rows == {("VOLX", "close"): 9.5, ("ADS", "ads_close"): None, ("POLICY", "value"): None}


def test_daily_parse_rejects(spark):
    from tickwise.sources.daily import daily_prices, rejected_requests
    # Invented API bodies: a good array, an error object, an empty array and broken text.
    t = dt.datetime(2022, 12, 30)
    df = spark.createDataFrame([
        (1, " abc ", t, '[{"date":"2022-01-03T00:00:00.000Z","close":10,"adjClose":null,"volume":5}]'),
        (2, "abc", t + dt.timedelta(hours=1), '[{"date":"2022-01-03T00:00:00.000Z","close":11,"adjClose":9.5}]'),
        (3, "x", t, '{"detail": "not found"}'), (4, "y", t, "[]"), (5, "z", t, "[{oops")],
        "request_id long, ticker string, fetched_at timestamp, body string")
    rows = daily_prices(df).collect()
    assert len(rows) == 1 and rows[0]["ticker"] == "ABC" and rows[0]["close"] == 11 and rows[0]["request_id"] == 2
    assert rows[0]["volume"] is None
    assert {(r["request_id"], r["reason"]) for r in rejected_requests(df).collect()} == {
        (3, "error"), (4, "empty"), (5, "unparsable")}
