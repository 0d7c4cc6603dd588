"""Finding company names in short texts through an index of their rarest words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Words that say what kind of firm it is, not which one.
LEGAL_WORDS = ("corp", "corporation", "inc", "incorporated", "co", "company", "ltd", "limited", "plc", "llc", "lp", "sa",
               "ag", "nv", "se", "group", "holdings", "holding", "partners", "trust", "the")


def name_words(text) -> Column:
    """Lower-case words of letters and digits; marks such as ' and & inside a word are dropped, others separate."""
    plain = F.regexp_replace(F.lower(text), r"(?<=[\p{L}\p{N}])['’&.](?=[\p{L}\p{N}])", "")
    return F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def company_names(listings: DataFrame) -> DataFrame:
    """(ticker, name, anchor) for each company whose name holds more than legal words.

    The name is cut after its last other word, but keeps two words where it
    has them: "Onyx Foods Holdings Inc" becomes "onyx foods", and "Onyx Inc"
    stays, since "onyx" alone may begin other names.  Its anchor is the word
    that the fewest companies use.
    """
    words = listings.select("ticker", name_words("company").alias("words"))
    telling = F.transform("words", lambda w, i: F.when(~w.isin(*LEGAL_WORDS), i + 1))
    named = (words.withColumn("last", F.array_max(telling)).where("last is not null")
             .select("ticker", F.slice("words", 1, F.greatest("last", F.least(F.size("words"), F.lit(2)))).alias("words")))
    each = named.select("ticker", F.array_join("words", " ").alias("name"), F.explode(F.array_distinct("words")).alias("word"))
    uses = each.groupBy("word").agg(F.count("*").alias("uses"))
    return (each.where(~F.col("word").isin(*LEGAL_WORDS)).join(uses, "word").groupBy("ticker", "name")
            .agg(F.min_by("word", F.struct("uses", "word")).alias("anchor")))


def company_mentions(texts: DataFrame, names: DataFrame, key: list[str], text: str) -> DataFrame:
    """(key, text, ticker, name) for each company of ``names`` whose whole name stands in a text.

    A text meets only the companies whose anchor it contains.  Of names that
    lie inside another name found in the same text only the longest counts.
    """
    def padded(c) -> Column:
        return F.concat(F.lit(" "), c, F.lit(" "))

    words = texts.select(*key, text, name_words(text).alias("words"))
    met = (words.select("*", F.explode(F.array_distinct("words")).alias("anchor")).join(names, "anchor")
           .where(F.contains(padded(F.array_join("words", " ")), padded(F.col("name")))))
    together = F.collect_set("name").over(Window.partitionBy(*key, text))
    longer = F.exists("names", lambda n: (n != F.col("name")) & F.contains(padded(n), padded(F.col("name"))))
    return met.withColumn("names", together).where(~longer).select(*key, text, "ticker", "name")
