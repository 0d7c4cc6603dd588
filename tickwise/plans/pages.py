"""Jobs over fetched blog index pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.functions.clock import local_wall_time
from tickwise.functions.html import page_fields
from tickwise.operators.mentions import company_mentions, company_names
from tickwise.sources.listings import load_listings
from tickwise.sources.tables import read_table


def _parsed(spark, data_dir) -> DataFrame:
    pages = read_table(spark, data_dir, "news_pages")
    return pages.select("page_id", "site", "page_no", "fetched_at", page_fields("html").alias("p"))


def extract_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of the first h1 of each page, tags dropped and entities decoded."""
    return _parsed(spark, data_dir).select("page_id", "site", "page_no", F.col("p.headline").alias("headline"))


def extract_post_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every h2 post title of every page, with its 1-based place on the page."""
    return (_parsed(spark, data_dir)
            .select("page_id", F.posexplode("p.titles").alias("pos", "title"))
            .select("page_id", (F.col("pos") + 1).cast("int").alias("position"), "title"))


def pagination_summary(parsed: DataFrame) -> DataFrame:
    """Per site: the first page without a next link, and pages and titles up to it.

    The latest fetch of each (site, page_no) counts.  The stopping page is a
    per-site minimum, so no site needs a sequential walk.
    """
    latest = (parsed.groupBy("site", "page_no")
              .agg(F.max_by(F.struct("p.has_next", F.size("p.titles").alias("n")),
                            F.struct("fetched_at", "page_id")).alias("l")))
    pages = latest.select("site", "page_no", F.col("l.has_next").alias("has_next"), F.col("l.n").alias("n"))
    last = (pages.groupBy("site")
            .agg(F.coalesce(F.min(F.when(~F.col("has_next"), F.col("page_no"))), F.max("page_no")).alias("last_page")))
    return (pages.join(last, "site").where(F.col("page_no") <= F.col("last_page"))
            .groupBy("site", "last_page")
            .agg(F.count(F.lit(1)).alias("pages"), F.sum("n").cast("bigint").alias("titles"))
            .select("site", F.col("last_page").cast("int").alias("last_page"), "pages", "titles"))


def summarize_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the pages and post titles up to the first page without a next link."""
    return pagination_summary(_parsed(spark, data_dir))


def reported_companies(titles: DataFrame, listings: DataFrame) -> DataFrame:
    """The listed companies that each post names, with the day on which the post was first seen.

    ``titles`` has site, title, page_id and fetched_at, once per fetch.
    ``tradable`` tells whether the company was listed on that New York day:
    from its first date on, if known, and up to its last one if it was delisted.
    """
    posts = titles.where(F.trim("title") != "").groupBy("site", "title").agg(
        F.min(F.struct("fetched_at", "page_id")).alias("first"))
    found = company_mentions(posts, company_names(listings), ["site", "first"], "title")
    day = F.to_date(local_wall_time("first.fetched_at"))
    gone = F.col("delisted") & (day > F.col("last_date"))
    tradable = F.coalesce(day >= F.col("first_date"), F.lit(True)) & ~F.coalesce(gone, F.lit(False))
    return found.join(listings, "ticker").select(
        "site", "title", F.col("first.page_id").alias("page_id"), F.col("first.fetched_at").alias("first_seen"),
        "ticker", "company", tradable.alias("tradable"))


def match_reports_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed companies named by newly published research posts, as candidates for the short strategy."""
    titles = _parsed(spark, data_dir).select("site", "page_id", "fetched_at", F.explode("p.titles").alias("title"))
    return reported_companies(titles, load_listings(read_table(spark, data_dir, "listing_lines")))
