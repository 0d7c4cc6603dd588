import datetime as dt

from tickwise.plans.funds import load_fund_files


def test_fund_files_are_read_by_their_own_headers_and_replace_tables(spark, tmp_path):
    (tmp_path / "XQB.csv").write_text("date,close,volume,adjClose\n2022-01-03,1.5,10,\n2022-01-04,,20.0,1.25\nbad,1,1,1\n")
    (tmp_path / "qmkt.csv").write_text('extra,adjClose,"date",close,splitFactor\n\nx,2.5,2022-01-03,3,1.0\n')
    (tmp_path / "ABCD.csv").write_text("date,close\n2022-01-03,9\n")
    day = dt.date(2022, 1, 3)
    load_fund_files(spark, str(tmp_path))
    rows = {(r["ticker"], r["date"]): r for r in load_fund_files(spark, str(tmp_path)).collect()}
    assert len(rows) == 3 and rows["QMKT", day]["close"] == 3.0 and rows["QMKT", day]["adj_close"] == 2.5
    assert (rows["XQB", day]["volume"], rows["XQB", day]["adj_close"], rows["XQB", day]["div_cash"]) == (10, None, None)
    fund = spark.table("market.fund_xqb")
    assert fund.columns[:3] == ["date", "xqb_close", "xqb_high"]
    assert [(r["date"].day, r["xqb_close"], r["xqb_volume"]) for r in fund.collect()] == [(3, 1.5, 10), (4, None, 20)]
