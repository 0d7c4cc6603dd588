import numpy as np
import pytest

from tickwise.plans import pages, vectors
from tickwise.functions.html import parse_page


def _brute_silhouette(x, labels):
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        n_own = own.sum()
        if n_own == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (n_own - 1)
        b = min(d[i, labels == l].mean() for l in set(labels) if l != labels[i])
        m = max(a, b)
        s.append(0.0 if m == 0 else (b - a) / m)
    return float(np.mean(s))


def test_silhouette_and_centers_match_numpy(spark, small_dir):
    import duckdb
    rows = duckdb.sql(f"SELECT embedding, label FROM '{small_dir}/embeddings.parquet'").fetchall()
    keep = [(np.array(e, dtype=np.float32).astype(float), l) for e, l in rows
            if l is not None and e is not None and len(e) > 0 and all(v is not None for v in e)]
    lengths = [len(e) for e, _ in keep]
    mode = max(set(lengths), key=lambda L: (lengths.count(L), -L))
    keep = [(e, l) for e, l in keep if len(e) == mode]
    x = np.array([e for e, _ in keep])
    labels = np.array([l for _, l in keep])
    got = vectors.cluster_silhouette(spark, small_dir).collect()[0]
    assert got["points"] == len(x) and got["clusters"] == len(set(labels))
    assert abs(got["silhouette"] - _brute_silhouette(x, labels)) < 1e-9
    cents = {r["label"]: r for r in vectors.cluster_centers(spark, small_dir).collect()}
    for l in set(labels):
        assert cents[l]["size"] == (labels == l).sum()
        assert np.allclose(cents[l]["center"], x[labels == l].mean(axis=0))


def test_silhouette_small_odd_rows(spark):
    from tickwise.operators.clusters import clean_vectors, silhouette
    df = spark.createDataFrame([
        (1, [0.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [5.0, 5.0], 1), (4, [9.0, 9.0], 2),
        (5, None, 1), (6, [1.0, None], 1), (7, [1.0, 2.0, 3.0], 1), (8, [2.0, 2.0], None), (9, [], 1),
    ], "vec_id long, embedding array<double>, label int")
    got = silhouette(clean_vectors(df)).collect()[0]
    x = np.array([[0, 0], [1, 0], [5, 5], [9, 9]], dtype=float)
    assert got["points"] == 4 and got["clusters"] == 3
    assert abs(got["silhouette"] - _brute_silhouette(x, np.array([0, 0, 1, 2]))) < 1e-12
    one = silhouette(clean_vectors(df.where("label = 0"))).collect()[0]
    assert one["silhouette"] is None and one["clusters"] == 1


def test_page_parser_cases():
    # Invented page markup with nested tags, entities and several h2 classes.
    html = ('<html><body><h1>Zed &amp; <b>Co</b> Notes</h1><h1>Second</h1>'
            '<h2 class="post-title"><a href="#">One &lt;1&gt;</a></h2>'
            '<h2 class="widget">Skip</h2><h2 class="big post-title">Two <i>b</i></h2>'
            '<a class="next page-numbers" href="/page/2">Next</a></body></html>')
    headline, titles, has_next = parse_page(html)
    assert headline == "Zed & Co Notes" and titles == ["One <1>", "Two b"] and has_next
    assert parse_page("<html><p>nothing</p></html>") == (None, [], False)


def test_page_jobs(spark, small_dir):
    heads = pages.extract_headlines(spark, small_dir).collect()
    assert len({r["page_id"] for r in heads}) == len(heads)
    titles = pages.extract_post_titles(spark, small_dir).collect()
    summary = {r["site"]: r for r in pages.summarize_pagination(spark, small_dir).collect()}
    assert summary and all(r["pages"] >= 1 and r["titles"] >= 0 for r in summary.values())
    assert sum(1 for _ in titles) >= sum(r["titles"] for r in summary.values())


def test_pagination_summary_rules(spark):
    from tickwise.plans.pages import pagination_summary
    import datetime as dt
    t0 = dt.datetime(2022, 12, 1)
    rows = [  # (page_id, site, page_no, fetched_at, has_next, n_titles), invented
        (1, "s", 1, t0, True, 2), (2, "s", 2, t0, True, 3), (3, "s", 2, t0 + dt.timedelta(1), False, 1),
        (4, "s", 3, t0, False, 5), (5, "t", 1, t0, True, 1), (6, "t", 2, t0, True, 1)]
    df = spark.createDataFrame([(i, s, p, f, (h, ["x"] * n)) for i, s, p, f, h, n in rows],
                               "page_id long, site string, page_no int, fetched_at timestamp, "
                               "p struct<has_next: boolean, titles: array<string>>")
    got = {r["site"]: (r["last_page"], r["pages"], r["titles"]) for r in pagination_summary(df).collect()}
    assert got == {"s": (2, 2, 3), "t": (2, 2, 2)}


def test_upsert_equals_full_load_in_any_batching(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F
    from tests.compare import _norm
    from tickwise.plans import daily
    from tickwise.plans.upsert import upsert_batches
    from tickwise.sources.tables import read_table
    full = sorted(tuple(_norm(v) for v in r) for r in daily.load_daily_prices(spark, small_dir).collect())
    payloads = read_table(spark, small_dir, "eod_payloads")
    by_request = upsert_batches(spark, payloads, str(tmp_path / "a"), F.col("request_id") % 3)
    assert sorted(tuple(_norm(v) for v in r) for r in by_request.collect()) == full
    first = upsert_batches(spark, payloads, str(tmp_path / "b"))
    again = upsert_batches(spark, payloads, str(tmp_path / "b"))
    assert sorted(tuple(_norm(v) for v in r) for r in again.collect()) == full
    assert sorted(tuple(_norm(v) for v in r) for r in first.collect()) == full
