"""Daily prices from the end-of-day price API.

Each response body is a JSON array with one object per trading day.  Error
responses are JSON objects, some bodies are empty arrays, and a ticker-year
may be fetched again later with revised adjusted values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickwise.functions.columns import clean_symbol

# Field names of one element of a response body, and the column each becomes.
EOD_FIELDS = (
    ("close", "close"), ("high", "high"), ("low", "low"), ("open", "open"),
    ("volume", "volume"), ("adjClose", "adj_close"), ("adjHigh", "adj_high"),
    ("adjLow", "adj_low"), ("adjOpen", "adj_open"), ("adjVolume", "adj_volume"),
    ("divCash", "div_cash"), ("splitFactor", "split_factor"),
)
VOLUME_COLUMNS = ("volume", "adj_volume")
DAILY_COLUMNS = ("ticker", "date") + tuple(c for _, c in EOD_FIELDS)

_ELEMENT_SCHEMA = "array<struct<date:string," + ",".join(
    f"{k}:double" for k, _ in EOD_FIELDS) + ">>"

def _is_array():
    return F.col("body").rlike(r"^\s*\[")


def _typed(c: str):
    return F.col(c).cast("bigint") if c in VOLUME_COLUMNS else F.col(c)


def parse_eod_payloads(payloads: DataFrame) -> DataFrame:
    """One row per element of every JSON-array body, before choosing among fetches.

    A JSON object body would be read by ``from_json`` as a one-element array,
    so bodies are first required to start with ``[``.
    """
    parsed = (payloads.where(_is_array())
              .select("request_id", "fetched_at", clean_symbol("ticker").alias("ticker"),
                      F.from_json("body", _ELEMENT_SCHEMA).alias("rows")))
    # inline_outer keeps Catalyst from adding size/not-null filters that
    # would evaluate from_json a second and third time.
    rows = parsed.select("request_id", "fetched_at", "ticker", F.inline_outer("rows"))
    return rows.select(
        "request_id", "fetched_at", "ticker",
        F.try_to_date(F.substring("date", 1, 10), "yyyy-MM-dd").alias("date"),
        *[F.col(k).alias(c) for k, c in EOD_FIELDS],
    ).where(F.col("date").isNotNull())


def daily_prices(payloads: DataFrame) -> DataFrame:
    """One row per (ticker, date): the element of the latest fetch wins.

    Ties on ``fetched_at`` go to the higher request id.  ``max_by`` is a
    partial aggregate, so only one candidate per key and map task crosses the
    shuffle.
    """
    rows = parse_eod_payloads(payloads)
    value_cols = [c for _, c in EOD_FIELDS] + ["request_id"]
    best = (rows.groupBy("ticker", "date")
            .agg(F.max_by(F.struct(*value_cols), F.struct("fetched_at", "request_id")).alias("b")))
    return best.select("ticker", "date",
                       *[(F.col(f"b.{c}").cast("bigint") if c in VOLUME_COLUMNS else F.col(f"b.{c}")).alias(c)
                         for c in value_cols])


def rejected_requests(payloads: DataFrame) -> DataFrame:
    """Responses that give no daily rows: error objects, empty arrays, unparsable text."""
    parsed = payloads.select(
        "request_id", clean_symbol("ticker").alias("ticker"), "fetched_at", "body",
        F.when(_is_array(), F.from_json("body", _ELEMENT_SCHEMA)).alias("rows"))
    reason = (F.when(~_is_array() & F.col("body").rlike(r"^\s*\{"), F.lit("error"))
              .when(F.col("rows").isNull(), F.lit("unparsable"))
              .when(F.size("rows") == 0, F.lit("empty")))
    return (parsed.select("request_id", "ticker", "fetched_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def adjusted_closes(daily: DataFrame) -> DataFrame:
    return daily.select("ticker", "date", "adj_close")
