"""Companies named in post titles; all names are made up for the test."""

import datetime as dt
import re
from tickwise.plans.pages import extract_post_titles, match_reports_to_listings, reported_companies

LISTED = [("ONYF", "Onyx Foods Holdings Inc", None, None), ("ONYX", "Onyx Inc", None, None), ("CORP", "Corp", None, None),
          ("ATTX", "A.T.&T'x Networks plc", None, dt.date(2022, 5, 1)), ("FOOD", "Foods Group (Holdings)", None, None),
          ("NONE", None, None, None), ("OFTW", "Onyx Foods Trading Ltd", dt.date(2023, 1, 1), None)]


def _found(spark, titles):
    seen = dt.datetime(2022, 6, 1, 12)
    posts = [("s", t, i, seen + dt.timedelta(hours=i)) for i, t in enumerate(titles)]
    listings = spark.createDataFrame([(t, c, t == "ATTX", a, b) for t, c, a, b in LISTED],
                                     "ticker string, company string, delisted boolean, first_date date, last_date date")
    rows = reported_companies(spark.createDataFrame(posts, "site string, title string, page_id int, fetched_at timestamp"), listings)
    return {(r["title"], r["ticker"], r["page_id"], r["tradable"]) for r in rows.collect()}


def test_whole_names_are_found_and_legal_words_are_not(spark):
    titles = ["ONYX FOODS: a fraud?", "onyx and foods", "The Corp, the Inc and the Group", "Why A.T.&T'x networks fell", "",
              None, "Onyx Foods Trading: worse", "ONYX FOODS: a fraud?", "Onyx Inc. restated"]
    assert _found(spark, titles) == {
        (titles[0], "ONYF", 0, True), (titles[3], "ATTX", 3, False), (titles[6], "OFTW", 6, False), (titles[8], "ONYX", 8, True)}
    assert _found(spark, []) == set()
