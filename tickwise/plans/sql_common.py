"""Shared pieces of the reference SQL used to test the jobs.

The statements run in DuckDB over the landed tables registered as views
under their own names.  They restate each job's result declaratively, so a
test can compare the Spark job with an independent engine.
"""

from __future__ import annotations

# Daily price rows: one per element of every JSON-array response body, the
# latest fetch (then the higher request id) winning per ticker and date.
DAILY_CTE = """
eod_elements AS (
    SELECT request_id, fetched_at, upper(trim(ticker)) AS ticker,
           unnest(from_json(body, '[{"date":"VARCHAR","close":"DOUBLE","high":"DOUBLE","low":"DOUBLE","open":"DOUBLE","volume":"DOUBLE","adjClose":"DOUBLE","adjHigh":"DOUBLE","adjLow":"DOUBLE","adjOpen":"DOUBLE","adjVolume":"DOUBLE","divCash":"DOUBLE","splitFactor":"DOUBLE"}]')) AS e
    FROM eod_payloads
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
),
eod_rows AS (
    SELECT request_id, fetched_at, ticker, try_cast(left(e.date, 10) AS DATE) AS date,
           e.close AS close, e.high AS high, e.low AS low, e.open AS open,
           CAST(e.volume AS BIGINT) AS volume, e.adjClose AS adj_close, e.adjHigh AS adj_high,
           e.adjLow AS adj_low, e.adjOpen AS adj_open, CAST(e.adjVolume AS BIGINT) AS adj_volume,
           e.divCash AS div_cash, e.splitFactor AS split_factor
    FROM eod_elements
),
daily AS (
    SELECT * EXCLUDE (fetched_at) FROM eod_rows
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, request_id DESC) = 1
)"""

# Resolved vendor bars of one folder: the last-sorting file wins per ticker and bar start.
BARS_CTE = """
{name} AS (
    SELECT ticker, bar_ts, open, high, low, close, volume FROM (
        SELECT split_part(split_part(file_name, '_', 1), '-', 1) AS ticker, bar_ts,
               CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE open END AS open,
               CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE high END AS high,
               CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE low END AS low,
               CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE close END AS close,
               volume, file_name, line_no
        FROM bar_rows WHERE folder = '{folder}' AND bar_ts IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_ts ORDER BY file_name DESC, line_no DESC) = 1
)"""


def bars_cte(name: str = "bars", folder: str = "bars_30min") -> str:
    return BARS_CTE.format(name=name, folder=folder)
