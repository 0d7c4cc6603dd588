import math
import os

from pyspark.sql import functions as F

from tickwise.sources.files import bar_files_as_bars, read_bar_files, read_daily_csv, read_listing_file
from tickwise.sources.tables import read_table
from tests.compare import _norm


def _bag(rows):
    def key(r):
        return tuple("" if v is None else (repr(round(v, 9)) if isinstance(v, float) else repr(v)) for v in r)
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=key)


def test_bar_files_round_trip(spark, data_root, tmp_path):
    rows = read_table(spark, f"{data_root}/odd", "bar_rows")
    # Land the table as vendor files: one headerless CSV per file name, in its folder.
    files = {}
    for r in rows.collect():
        files.setdefault((r["folder"], r["file_name"]), []).append(r)

    def cell(v):
        if v is None:
            return ""
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        return str(v)

    for (folder, name), part in files.items():
        os.makedirs(tmp_path / folder, exist_ok=True)
        with open(tmp_path / folder / name, "w") as fh:
            for r in sorted(part, key=lambda x: x["line_no"]):
                ts = "" if r["bar_ts"] is None else r["bar_ts"].strftime("%Y-%m-%d %H:%M:%S")
                fh.write(",".join([ts] + [cell(r[c]) for c in ("open", "high", "low", "close", "volume")]) + "\n")
    got = read_bar_files(spark, str(tmp_path)).select("folder", "file_name", "bar_ts", "open", "high", "low",
                                                       "close", "volume")
    want = rows.select("folder", "file_name", "bar_ts", "open", "high", "low", "close", "volume")
    assert _bag(got.collect()) == _bag(want.collect())
    tickers = {r["ticker"] for r in bar_files_as_bars(spark, str(tmp_path)).select("ticker").distinct().collect()}
    assert all("-" not in t and "_" not in t for t in tickers)


def test_listing_file_round_trip(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "listing_lines").orderBy("line_id").collect()
    path = tmp_path / "tickers.txt"
    path.write_text("\n".join(r["line"] for r in lines) + "\n")
    got = [(r["line_id"], r["line"]) for r in read_listing_file(spark, str(path)).orderBy("line_id").collect()]
    assert [l for _, l in got] == [r["line"] for r in lines]
    assert [i for i, _ in got] == list(range(1, len(lines) + 1))


def test_daily_csv_round_trip(spark, small_dir, tmp_path):
    from tickwise.sources.daily import daily_prices
    daily = daily_prices(read_table(spark, small_dir, "eod_payloads")).where(F.col("ticker").isin("QMKT", "XQB"))
    pdf = daily.toPandas()
    names = {"adj_close": "adjClose", "adj_high": "adjHigh", "adj_low": "adjLow", "adj_open": "adjOpen",
             "adj_volume": "adjVolume", "div_cash": "divCash", "split_factor": "splitFactor"}
    for ticker, part in pdf.groupby("ticker"):
        part.drop(columns=["ticker", "request_id"]).rename(columns=names).to_csv(tmp_path / f"{ticker}.csv", index=False)
    got = read_daily_csv(spark, str(tmp_path))
    want = daily.drop("request_id")
    assert _bag(got.select(*want.columns).collect()) == _bag(want.collect())


def test_panel_helpers(spark):
    import datetime as dt
    from tickwise.operators.panel import pivot_panel, prefix_columns, scan_series, split_train_test, unpivot_panel
    df = spark.createDataFrame([("A", 1, 1.0), ("A", 2, 2.0), ("B", 1, 3.0), ("A", 3, None)],
                               "ticker string, date int, v double")
    wide = pivot_panel(df, "date", "ticker", "v", ["A", "B"])
    assert {r["date"]: (r["A"], r["B"]) for r in wide.collect()} == {1: (1.0, 3.0), 2: (2.0, None), 3: (None, None)}
    back = unpivot_panel(wide, ["date"], ["A", "B"], "ticker", "v").where("v IS NOT NULL")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "A", 1.0), (1, "B", 3.0), (2, "A", 2.0)]
    assert prefix_columns(df, "x_", ["date"]).columns == ["x_ticker", "date", "x_v"]
    split = {(r["ticker"], r["date"]): r["split"] for r in split_train_test(df, "ticker", fraction=0.5).collect()}
    assert split[("A", 1)] == "train" and split[("A", 2)] == "train" and split[("A", 3)] == "test"
    bars = spark.createDataFrame([("A", dt.datetime(2022, 12, 31, 23, 59), 1.0), ("A", dt.datetime(2023, 1, 1), 2.0)],
                                 "ticker string, bar_ts timestamp_ntz, close double")
    kept = scan_series(bars, ["A"], ["close"], "2022-01-01", "2022-12-31").collect()
    assert [r["close"] for r in kept] == [1.0]
