import numpy as np
import pytest
from tickwise.plans import bars
from tests.compare import assert_same_rows

SQL_CASES = [
    ("load_intraday_bars", "LOAD_INTRADAY_BARS_SQL"),
    ("repair_intraday_bars", "REPAIR_INTRADAY_BARS_SQL"),
    ("audit_landing_files", "AUDIT_LANDING_FILES_SQL"),
    ("session_bars", "SESSION_BARS_SQL"),
    ("daily_snapshot_bars", "DAILY_SNAPSHOT_BARS_SQL"),
    ("rollup_minute_bars", "ROLLUP_MINUTE_BARS_SQL"),
    ("resample_ticks_to_bars", "RESAMPLE_TICKS_TO_BARS_SQL"),
    ("latest_price_asof", "LATEST_PRICE_ASOF_SQL"),
    ("exchange_clock_phases", "EXCHANGE_CLOCK_PHASES_SQL"),
    ("position_sizes", "POSITION_SIZES_SQL"),
    ("anchor_aligned_closes", "ANCHOR_ALIGNED_CLOSES_SQL"),
    ("impute_missing_returns", "IMPUTE_MISSING_RETURNS_SQL"),
    ("ticker_return_vectors", "TICKER_RETURN_VECTORS_SQL"),
    ("vwap_by_day", "VWAP_BY_DAY_SQL"),
    ("bar_gap_report", "BAR_GAP_REPORT_SQL"),
]


@pytest.mark.parametrize("job,sql", SQL_CASES)
def test_bar_job_matches_sql(spark, small_dir, job, sql):
    assert_same_rows(getattr(bars, job)(spark, small_dir), getattr(bars, sql), small_dir)


@pytest.mark.parametrize("job,sql", [("latest_price_asof", "LATEST_PRICE_ASOF_SQL"),
                                     ("position_sizes", "POSITION_SIZES_SQL"),
                                     ("audit_landing_files", "AUDIT_LANDING_FILES_SQL")])
def test_bar_job_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(getattr(bars, job)(spark, odd), getattr(bars, sql), odd)


def test_describe_tables_covers_every_column(spark, small_dir):
    rows = bars.describe_tables(spark, small_dir).collect()
    ticks = {r["column_name"]: r["data_type"] for r in rows if r["table_name"] == "trade_ticks"}
    assert ticks["conditions"] == "array<string>" and ticks["trade_ts"] == "timestamp"
    assert {r["table_name"] for r in rows} == set(bars.LANDING_TABLES)


def test_pca_matches_numpy(spark, small_dir):
    vecs = {r["ticker"]: np.array(r["vec"]) for r in bars.ticker_return_vectors(spark, small_dir).collect()}
    got = {r["ticker"]: (r["pc1"], r["pc2"]) for r in bars.pca_return_projection(spark, small_dir).collect()}
    names = sorted(vecs)
    x = np.array([vecs[n] for n in names])
    xc = x - x.mean(axis=0)
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    comps = v[:, np.argsort(w)[::-1][:2]]
    for j in range(2):
        if comps[np.abs(comps[:, j]).argmax(), j] < 0:
            comps[:, j] *= -1
    proj = xc @ comps
    for i, n in enumerate(names):
        assert np.allclose(got[n], proj[i], atol=1e-6)


def test_clustering_labels_every_ticker(spark, small_dir):
    labels = bars.classify_sectors_kmeans(spark, small_dir).collect()
    vecs = bars.ticker_return_vectors(spark, small_dir).count()
    assert len(labels) == vecs and all(0 <= r["label"] < 10 for r in labels)
    bis = bars.classify_sectors_bisecting(spark, small_dir).collect()
    assert len(bis) == vecs and all(0 <= r["label"] < 11 for r in bis)
