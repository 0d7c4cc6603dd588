"""Jobs over vendor intraday bars and the live trade feed.

Bars come from the landed CSV lines; trades from the last-trade feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.functions.clock import local_wall_time, near_close, trading_phase
from tickwise.functions.columns import clean_symbol, ticker_from_file_name
from tickwise.operators import sectors
from tickwise.operators.intraday import asof_within, resample_trades, rollup_bars, session_filter
from tickwise.plans.sql_common import bars_cte
from tickwise.plans.tables import ensure_database, save_table
from tickwise.session import checkpoint_root
from tickwise.sources.accounts import net_liquidation
from tickwise.sources.bars import invalid_lines_by_file, load_bars, resolved_bars, valid_bars
from tickwise.sources.tables import LANDING_TABLES, read_table
from tickwise.sources.ticks import valid_trades

BAR_COLUMNS = ("ticker", "bar_ts", "open", "high", "low", "close", "volume")

# Share sizing of each strategy: (currency rate of the base currency, fraction of value).
STRATEGY_SIZING = {
    "short_campaign": (7.75, 0.125),
    "sector_rotation": (1.0, 1.0),
}


def _bars30(spark, data_dir) -> DataFrame:
    return resolved_bars(read_table(spark, data_dir, "bar_rows"), "bars_30min")


def load_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed bar line into the bars table, flagging invalid lines.

    One pass over all files of both intervals; the per-file count of invalid
    lines is written beside it.
    """
    ensure_database(spark)
    bars = save_table(load_bars(read_table(spark, data_dir, "bar_rows")), "intraday_bars",
                      partition_by=["interval_min"], cluster_by=["ticker", "ts"])
    save_table(invalid_lines_by_file(bars), "intraday_bar_rejects")
    return bars


def audit_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing directory: files, empty files, files never loaded, rows loaded, duplicates.

    The manifest is left-joined to per-file line statistics and rolled up,
    which adds the grand-total row (directory null).  Nothing is deleted.
    """
    manifest = read_table(spark, data_dir, "landing_files")
    lines = read_table(spark, data_dir, "bar_rows")
    per_file = (lines.groupBy(F.concat(F.lit("landing/"), "folder", F.lit("/"), "file_name").alias("path"))
                .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("line_no").alias("distinct_lines")))
    joined = manifest.join(per_file, "path", "left")
    return (joined.rollup("directory")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
                 F.count_if((F.col("size_bytes") > 0) & F.col("rows").isNull()).alias("unloaded_files"),
                 F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_loaded"),
                 F.coalesce(F.sum(F.col("rows") - F.col("distinct_lines")), F.lit(0)).cast("bigint")
                 .alias("duplicate_rows")))


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and Spark types of the landing tables, from their Parquet footers."""
    rows = []
    for name in LANDING_TABLES:
        for i, field in enumerate(read_table(spark, data_dir, name).schema.fields, start=1):
            rows.append((name, i, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-minute bars starting from 09:30 through 16:30."""
    return session_filter(_bars30(spark, data_dir)).select(*BAR_COLUMNS)


def snapshot_bars(bars: DataFrame, tickers=None, start: str = "2022-01-01", end: str = "2022-12-31",
                  stamp: str = "16:00") -> DataFrame:
    """Daily series of the one bar starting at ``stamp``, for a date range including its last day.

    The range is a comparison on the raw bar start (before ``end`` + 1 day),
    so Parquet row groups outside it are skipped.
    """
    hour, minute = (int(x) for x in stamp.split(":"))
    ts = F.col("bar_ts")
    cond = ((ts >= F.lit(start).cast("timestamp_ntz"))
            & (ts < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz"))
            & (F.hour(ts) == hour) & (F.minute(ts) == minute) & (F.second(ts) == 0))
    if tickers:
        cond = cond & F.col("ticker").isin(*tickers)
    return bars.where(cond).select("ticker", F.to_date("bar_ts").alias("date"),
                                   "open", "high", "low", "close", "volume")


def daily_snapshot_bars(spark: SparkSession, data_dir: str, tickers=None, start: str = "2022-01-01",
                        end: str = "2022-12-31", stamp: str = "16:00") -> DataFrame:
    """The 16:00 bar of each day of 2022 per ticker, as a daily series."""
    return snapshot_bars(_bars30(spark, data_dir), tickers, start, end, stamp)


def rollup_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor 1-minute bars aggregated to 30-minute bars per ticker."""
    minute_bars = resolved_bars(read_table(spark, data_dir, "bar_rows"), "bars_1min")
    return rollup_bars(minute_bars, 30)


def repair_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete 30-minute bars: valid vendor bars, and missing ones rebuilt from one-minute bars.

    ``source`` is ``vendor`` or ``minute``.  A rebuilt bar never replaces a
    valid vendor bar.
    """
    lines = load_bars(read_table(spark, data_dir, "bar_rows"))
    vendor = valid_bars(lines, 30).withColumn("source", F.lit("vendor"))
    rebuilt = rollup_bars(valid_bars(lines, 1), 30).drop("minutes").withColumn("source", F.lit("minute"))
    bar = F.struct("open", "high", "low", "close", "volume", "source")
    repaired = (vendor.unionByName(rebuilt).groupBy("ticker", "bar_ts")
                .agg(F.max_by(bar, F.col("source") == "vendor").alias("bar")))
    return save_table(repaired.select("ticker", "bar_ts", "bar.*"), "repaired_bars", cluster_by=["ticker", "bar_ts"])


def resample_ticks_to_bars(spark: SparkSession, data_dir: str, interval: int = 30) -> DataFrame:
    """OHLCV bars of all valid trades, stamped in New York time like the vendor bars."""
    trades = valid_trades(read_table(spark, data_dir, "trade_ticks"))
    return resample_trades(trades, interval).select(
        "symbol", "bar_ts", "open", "high", "low", "close", "volume", "trades")


def latest_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each logged order, the latest 30-minute bar at or before it within one day, and its open."""
    orders = read_table(spark, data_dir, "order_log").select(
        F.col("order_id").alias("probe_id"), "order_id", clean_symbol("symbol").alias("symbol"),
        local_wall_time("placed_at").alias("t"))
    bars = _bars30(spark, data_dir).where(F.col("open").isNotNull())
    found = asof_within(orders, "symbol", "t", bars, "ticker", "bar_ts", F.col("bar_ts"), ["open"])
    return found.select("order_id", "bar_ts", "open")


def exchange_clock_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """New York exchange date, phase and near-close flag of every distinct trade message."""
    msgs = read_table(spark, data_dir, "trade_ticks").groupBy("msg_id").agg(F.min("trade_ts").alias("trade_ts"))
    local = local_wall_time("trade_ts")
    return msgs.select("msg_id", F.to_date(local).alias("exchange_date"),
                       trading_phase(local).alias("phase"), near_close(local).alias("near_close"))


def position_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share quantity each logged order should have had, and the difference.

    Value: the account's latest base-currency net liquidation value at or
    before the order.  Price: the symbol's last positive trade within one
    day before the order.  Both are bounded as-of lookups.
    """
    orders = read_table(spark, data_dir, "order_log").select(
        F.col("order_id").alias("probe_id"), "order_id", "account", "strategy", "quantity", "placed_at",
        clean_symbol("symbol").alias("symbol"))
    ticks = read_table(spark, data_dir, "trade_ticks")
    trades = ticks.where(F.col("price") > 0).select(clean_symbol("symbol").alias("symbol"), "trade_ts", "msg_id", "price")
    priced = asof_within(orders, "symbol", "placed_at", trades, "symbol", "trade_ts",
                         F.struct("trade_ts", "msg_id"), ["price"])
    nlv = net_liquidation(read_table(spark, data_dir, "broker_accounts"))
    valued = (priced.join(nlv, (priced.account == nlv.account) & (nlv.snapshot_ts <= priced.placed_at), "left")
              .groupBy("order_id", "strategy", "quantity", "price")
              .agg(F.max_by("nlv", "snapshot_ts").alias("nlv")))
    fx = F.lit(None).cast("double")
    frac = F.lit(None).cast("double")
    for strategy, (rate, fraction) in STRATEGY_SIZING.items():
        fx = F.when(F.col("strategy") == strategy, F.lit(rate)).otherwise(fx)
        frac = F.when(F.col("strategy") == strategy, F.lit(fraction)).otherwise(frac)
    sized = F.floor(F.col("nlv") / fx * frac / F.col("price")).cast("bigint")
    return valued.select("order_id", "nlv", "price", sized.alias("sized_quantity"),
                         (F.col("quantity") - sized).alias("difference"))


# Sector clustering -------------------------------------------------------

def _aligned(spark, data_dir) -> DataFrame:
    """Anchor-aligned 16:00 closes.

    Only 16:00 lines are resolved (the time filter runs below the
    resolution aggregate), and the resulting snapshots, one per ticker and
    day, are checkpointed because the anchor choice, the anchor's dates and
    the final join all read them.  The ticker list comes straight from the
    bar lines with a partial aggregate.
    """
    checkpoint_root(spark)
    snaps = sectors.snapshot_closes(_bars30(spark, data_dir), "16:00").checkpoint()
    lines = read_table(spark, data_dir, "bar_rows")
    tickers = (lines.where((F.col("folder") == "bars_30min") & F.col("bar_ts").isNotNull())
               .select(ticker_from_file_name("file_name").alias("ticker")).distinct())
    return sectors.anchor_aligned(snaps, tickers)


def _vectors(spark, data_dir) -> DataFrame:
    return sectors.return_vectors(sectors.impute_returns(_aligned(spark, data_dir)))


def anchor_aligned_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker's 16:00 close on the anchor ticker's dates, null where missing."""
    return _aligned(spark, data_dir)


def impute_missing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns of the aligned closes, missing ones replaced by the ticker's mean."""
    return sectors.impute_returns(_aligned(spark, data_dir))


def ticker_return_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unit-length return vector per ticker over the anchor dates."""
    return _vectors(spark, data_dir)


def transpose_return_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed returns with tickers as rows and dates as string columns."""
    imputed = sectors.impute_returns(_aligned(spark, data_dir)).withColumn("date", F.col("date").cast("string"))
    dates = [r[0] for r in imputed.select("date").distinct().orderBy("date").collect()]
    return sectors.transpose_panel(imputed, "ticker", "ret", "date", dates)


def pca_return_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred projection of each ticker's return vector on the first two principal components."""
    vectors = _vectors(spark, data_dir).cache()
    shape = vectors.agg(F.count(F.lit(1)).alias("n"), F.max("dims").alias("d")).first()
    if shape["n"] < 2 or (shape["d"] or 0) < 2:
        return spark.createDataFrame([], "ticker string, pc1 double, pc2 double")
    return sectors.principal_projection(vectors, 2)


def classify_sectors_kmeans(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """k-means sectors (k = 10) on the two principal components of the return vectors."""
    points = pca_return_projection(spark, data_dir)
    return sectors.cluster_points(points, k, "kmeans")


def classify_sectors_bisecting(spark: SparkSession, data_dir: str, k: int = 11) -> DataFrame:
    """The whole sector job with bisecting k-means (k = 11), saved sorted by label."""
    points = pca_return_projection(spark, data_dir)
    labels = sectors.cluster_points(points, k, "bisecting")
    return save_table(labels, "sector_labels", sort_by=["label", "ticker"])


# Reference SQL of the bar jobs, for DuckDB over the landed tables.

LOAD_INTRADAY_BARS_SQL = """
WITH lines AS (
    SELECT DISTINCT ON (folder, file_name, line_no) * FROM bar_rows
),
c AS (
    SELECT split_part(split_part(file_name, '_', 1), '-', 1) AS ticker,
           CAST(regexp_extract(folder, '(\\d+)min', 1) AS INTEGER) AS interval_min,
           file_name AS source_file, line_no, bar_ts AS ts,
           CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE open END AS open,
           CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE high END AS high,
           CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE low END AS low,
           CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE close END AS close,
           volume
    FROM lines
)
SELECT *, coalesce(ts IS NOT NULL AND open > 0 AND high > 0 AND low > 0 AND close > 0
                   AND high >= low AND high >= open AND high >= close AND low <= open AND low <= close, false) AS valid
FROM c"""

REPAIR_INTRADAY_BARS_SQL = f"""
WITH loaded AS ({LOAD_INTRADAY_BARS_SQL}),
best AS (
    SELECT * FROM loaded WHERE valid
    QUALIFY row_number() OVER (PARTITION BY ticker, interval_min, ts ORDER BY source_file DESC, line_no DESC) = 1
),
vendor AS (
    SELECT ticker, ts AS bar_ts, open, high, low, close, volume, 'vendor' AS source FROM best WHERE interval_min = 30
),
rebuilt AS (
    SELECT ticker, time_bucket(INTERVAL 30 MINUTE, ts) AS bar_ts, arg_min(open, ts) AS open, max(high) AS high,
           min(low) AS low, arg_max(close, ts) AS close, CAST(sum(volume) AS BIGINT) AS volume, 'minute' AS source
    FROM best WHERE interval_min = 1 GROUP BY 1, 2
)
SELECT * FROM vendor UNION ALL SELECT * FROM rebuilt ANTI JOIN vendor USING (ticker, bar_ts)"""

AUDIT_LANDING_FILES_SQL = """
WITH per_file AS (
    SELECT 'landing/' || folder || '/' || file_name AS path, count(*) AS n, count(DISTINCT line_no) AS d
    FROM bar_rows GROUP BY 1
),
j AS (SELECT m.directory, m.size_bytes, p.n, p.d FROM landing_files m LEFT JOIN per_file p USING (path))
SELECT directory, count(*) AS files, count(*) FILTER (WHERE size_bytes = 0) AS empty_files,
       count(*) FILTER (WHERE size_bytes > 0 AND n IS NULL) AS unloaded_files,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_loaded, CAST(coalesce(sum(n - d), 0) AS BIGINT) AS duplicate_rows
FROM j GROUP BY ROLLUP (directory)"""

SESSION_BARS_SQL = f"""
WITH {bars_cte()}
SELECT ticker, bar_ts, open, high, low, close, volume FROM bars
WHERE hour(bar_ts) * 3600 + minute(bar_ts) * 60 + second(bar_ts) BETWEEN 34200 AND 59400"""

DAILY_SNAPSHOT_BARS_SQL = f"""
WITH {bars_cte()}
SELECT ticker, CAST(bar_ts AS DATE) AS date, open, high, low, close, volume FROM bars
WHERE bar_ts >= TIMESTAMP '2022-01-01' AND bar_ts < TIMESTAMP '2023-01-01'
  AND hour(bar_ts) = 16 AND minute(bar_ts) = 0 AND second(bar_ts) = 0"""

ROLLUP_MINUTE_BARS_SQL = f"""
WITH {bars_cte('m', 'bars_1min')}
SELECT ticker, time_bucket(INTERVAL 30 MINUTE, bar_ts) AS bar_ts,
       arg_min(open, bar_ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, bar_ts) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS minutes
FROM m WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
GROUP BY 1, 2"""

_TRADES = """
msgs AS (
    SELECT msg_id, upper(trim(symbol)) AS symbol, trade_ts, price, size FROM trade_ticks
    QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY recv_ts) = 1
),
trades AS (SELECT * FROM msgs WHERE price > 0 AND size > 0)"""

RESAMPLE_TICKS_TO_BARS_SQL = f"""
WITH {_TRADES}
SELECT symbol, time_bucket(INTERVAL 30 MINUTE, timezone('America/New_York', trade_ts)) AS bar_ts,
       arg_min(price, (trade_ts, msg_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (trade_ts, msg_id)) AS close, CAST(sum(size) AS BIGINT) AS volume, count(*) AS trades
FROM trades GROUP BY 1, 2"""

LATEST_PRICE_ASOF_SQL = f"""
WITH {bars_cte()},
o AS (SELECT order_id, upper(trim(symbol)) AS symbol, timezone('America/New_York', placed_at) AS t FROM order_log),
m AS (
    SELECT o.order_id, b.bar_ts, b.open FROM o JOIN bars b
      ON b.ticker = o.symbol AND b.bar_ts <= o.t AND b.bar_ts >= o.t - INTERVAL 1 DAY AND b.open IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY b.bar_ts DESC) = 1
)
SELECT o.order_id, m.bar_ts, m.open FROM o LEFT JOIN m USING (order_id)"""

EXCHANGE_CLOCK_PHASES_SQL = """
WITH m AS (SELECT msg_id, min(trade_ts) AS trade_ts FROM trade_ticks GROUP BY msg_id),
l AS (SELECT msg_id, timezone('America/New_York', trade_ts) AS t FROM m)
SELECT msg_id, CAST(t AS DATE) AS exchange_date,
       CASE WHEN CAST(t AS TIME) < TIME '09:15:00' THEN 'pre_open'
            WHEN CAST(t AS TIME) < TIME '15:45:00' THEN 'intraday' ELSE 'late' END AS phase,
       CAST(t AS TIME) >= TIME '15:59:00' AS near_close
FROM l"""

POSITION_SIZES_SQL = """
WITH o AS (SELECT *, upper(trim(symbol)) AS sym FROM order_log),
nlv AS (
    SELECT account, snapshot_ts, try_cast(trim(value) AS DOUBLE) AS nlv FROM broker_accounts
    WHERE tag = 'NetLiquidationByCurrency' AND currency = 'BASE' AND try_cast(trim(value) AS DOUBLE) IS NOT NULL
),
v AS (
    SELECT o.order_id, n.nlv FROM o JOIN nlv n ON n.account = o.account AND n.snapshot_ts <= o.placed_at
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY n.snapshot_ts DESC) = 1
),
p AS (
    SELECT o.order_id, t.price FROM o JOIN trade_ticks t
      ON upper(trim(t.symbol)) = o.sym AND t.price > 0 AND t.trade_ts <= o.placed_at
     AND t.trade_ts >= o.placed_at - INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY t.trade_ts DESC, t.msg_id DESC) = 1
),
j AS (
    SELECT o.order_id, o.quantity, v.nlv, p.price,
           CASE o.strategy WHEN 'short_campaign' THEN 7.75 WHEN 'sector_rotation' THEN 1.0 END AS fx,
           CASE o.strategy WHEN 'short_campaign' THEN 0.125 WHEN 'sector_rotation' THEN 1.0 END AS frac
    FROM o LEFT JOIN v USING (order_id) LEFT JOIN p USING (order_id)
)
SELECT order_id, nlv, price, CAST(floor(nlv / fx * frac / price) AS BIGINT) AS sized_quantity,
       quantity - CAST(floor(nlv / fx * frac / price) AS BIGINT) AS difference
FROM j"""

_ALIGNED = f"""
{bars_cte()},
snaps AS (
    SELECT ticker, CAST(bar_ts AS DATE) AS date, close FROM bars
    WHERE hour(bar_ts) = 16 AND minute(bar_ts) = 0 AND second(bar_ts) = 0
),
anchor AS (
    SELECT ticker FROM snaps GROUP BY ticker ORDER BY count(DISTINCT date) DESC, ticker LIMIT 1
),
grid AS (
    SELECT t.ticker, d.date FROM (SELECT DISTINCT ticker FROM bars) t,
         (SELECT DISTINCT date FROM snaps WHERE ticker = (SELECT ticker FROM anchor)) d
),
aligned AS (SELECT g.date, g.ticker, s.close FROM grid g LEFT JOIN snaps s USING (ticker, date)),
raw_returns AS (
    SELECT ticker, date,
           close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS raw
    FROM aligned
),
imputed AS (
    SELECT ticker, date, coalesce(raw, avg(raw) OVER (PARTITION BY ticker)) AS ret,
           avg(raw) OVER (PARTITION BY ticker) AS m
    FROM raw_returns
)"""

ANCHOR_ALIGNED_CLOSES_SQL = f"""
WITH {_ALIGNED}
SELECT date, ticker, close FROM aligned"""

IMPUTE_MISSING_RETURNS_SQL = f"""
WITH {_ALIGNED}
SELECT ticker, date, ret FROM imputed WHERE m IS NOT NULL"""

TICKER_RETURN_VECTORS_SQL = f"""
WITH {_ALIGNED},
v AS (SELECT ticker, list(ret ORDER BY date) AS raw FROM imputed WHERE m IS NOT NULL GROUP BY ticker),
n AS (SELECT ticker, raw, sqrt(list_sum(list_transform(raw, lambda x: x * x))) AS norm FROM v)
SELECT ticker, CAST(len(raw) AS INTEGER) AS dims,
       CASE WHEN norm > 0 THEN list_transform(raw, lambda x: x / norm) ELSE raw END AS vec
FROM n"""


# Model explanations -------------------------------------------------------

BAR_FEATURES = ("prev_ret", "range_pct", "log_volume", "minute_of_day")


def bar_features(bars: DataFrame) -> DataFrame:
    """Per 30-minute bar: return since the previous bar of the same day, high-low range over
    close, log volume and minute of day; the label is the next bar's return.

    Windows run per (ticker, day), so a heavily traded ticker is spread over
    as many tasks as it has days.
    """
    from pyspark.sql import Window
    from tickwise.functions.columns import safe_ratio, simple_return
    w = Window.partitionBy("ticker", "day").orderBy("bar_ts")
    b = bars.withColumn("day", F.to_date("bar_ts"))
    return b.select(
        "ticker", "bar_ts",
        simple_return(F.col("close"), F.lag("close").over(w)).alias("prev_ret"),
        safe_ratio(F.col("high") - F.col("low"), "close").alias("range_pct"),
        F.log1p(F.col("volume").cast("double")).alias("log_volume"),
        (F.hour("bar_ts") * 60 + F.minute("bar_ts")).cast("double").alias("minute_of_day"),
        simple_return(F.lead("close").over(w), F.col("close")).alias("next_ret"))


def explain_tree_model(spark: SparkSession, data_dir: str, max_depth: int = 4) -> DataFrame:
    """Shapley contributions of each bar feature to a regression tree's forecast of the next bar's return.

    The tree is fitted with Spark ML on the bars with complete features and a
    next bar; the explanation runs over every bar.
    """
    from tickwise.operators.explain import explain, fit_tree, tree_leaves
    feats = bar_features(_bars30(spark, data_dir)).cache()
    model = fit_tree(feats, BAR_FEATURES, "next_ret", max_depth=max_depth)
    return explain(feats, ["ticker", "bar_ts"], BAR_FEATURES, tree_leaves(model))


# Trade and bar quality ------------------------------------------------------

REGULAR_SLOTS = 13  # 30-minute bars starting 09:30 through 15:30


def vwap_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average price, volume and trade count per symbol and New York trading date.

    One row per valid distinct trade message feeds a single grouped
    aggregate, combined map-side before the shuffle.
    """
    trades = valid_trades(read_table(spark, data_dir, "trade_ticks"))
    day = F.to_date(local_wall_time("trade_ts"))
    return (trades.groupBy("symbol", day.alias("date"))
            .agg((F.sum(F.col("price") * F.col("size")) / F.sum("size")).alias("vwap"),
                 F.sum("size").cast("bigint").alias("volume"), F.count(F.lit(1)).alias("trades")))


def bar_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and trading day with any 30-minute bar: regular-session slots present and missing."""
    bars = _bars30(spark, data_dir)
    regular = session_filter(bars, "09:30", "15:30")
    present = (regular.groupBy("ticker", F.to_date("bar_ts").alias("date"))
               .agg(F.count_distinct("bar_ts").alias("present")))
    days = bars.select("ticker", F.to_date("bar_ts").alias("date")).distinct()
    return (days.join(present, ["ticker", "date"], "left")
            .select("ticker", "date", F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
                    (F.lit(REGULAR_SLOTS) - F.coalesce("present", F.lit(0))).cast("bigint").alias("missing")))


VWAP_BY_DAY_SQL = f"""
WITH {_TRADES}
SELECT symbol, CAST(timezone('America/New_York', trade_ts) AS DATE) AS date,
       sum(price * size) / sum(size) AS vwap, CAST(sum(size) AS BIGINT) AS volume, count(*) AS trades
FROM trades GROUP BY 1, 2"""

BAR_GAP_REPORT_SQL = f"""
WITH {bars_cte()},
days AS (SELECT DISTINCT ticker, CAST(bar_ts AS DATE) AS date FROM bars),
present AS (
    SELECT ticker, CAST(bar_ts AS DATE) AS date, count(DISTINCT bar_ts) AS n FROM bars
    WHERE hour(bar_ts) * 3600 + minute(bar_ts) * 60 + second(bar_ts) BETWEEN 34200 AND 55800
    GROUP BY 1, 2
)
SELECT d.ticker, d.date, CAST(coalesce(p.n, 0) AS BIGINT) AS present, CAST(13 - coalesce(p.n, 0) AS BIGINT) AS missing
FROM days d LEFT JOIN present p USING (ticker, date)"""
