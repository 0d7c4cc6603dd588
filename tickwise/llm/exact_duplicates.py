"""Exact duplicates in texts that arrive in deliveries, screened by binary fuse filters.

Each delivery becomes an immutable snapshot: its distinct texts, stored in
buckets by digest, the rows that each text stands for, and one static filter
per share of its digests.  A later delivery is first grouped by itself.  Its
distinct digests then pass the filters of every earlier snapshot; only those
that a filter lets through meet the stored texts, byte by byte.

Texts count as equal when they are identical after each run of white space
(space and the control characters tab to carriage return) is replaced by one
space.  Null counts as the empty text.
"""

from __future__ import annotations

import os
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.llm.fuse_filter import FuseFilter, build_filter, may_hold
from tickwise.llm.joins import join_groups
from tickwise.llm.storage import new_folder, written
from tickwise.sources.tables import read_table

#: Digests in one filter, which then takes about 300 kB.
KEYS_PER_FILTER = 1 << 18


def _with_digest(documents: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return (documents.select(F.col("doc_id").cast("bigint"), text.alias("text"))
            .withColumn("digest", F.unhex(F.sha2("text", 256))))


def _in_buckets(texts: DataFrame) -> DataFrame:
    """``texts`` stored by digest, so that two stores of one session join without moving a text."""
    spark = texts.sparkSession
    path = new_folder(spark, "texts")
    name = os.path.basename(path).replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts.write.bucketBy(buckets, "digest").option("path", path).saveAsTable(name)
    return spark.table(name)


def _filter_of(part: pd.DataFrame) -> pd.DataFrame:
    made = build_filter(part["key"].to_numpy().view(np.uint64))
    return pd.DataFrame({"share": part["share"].iloc[:1], "seed": made.seed, "segment": made.segment, "table": [made.table]})


def _passing(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if filters.empty or keys.empty:
        return keys[["digest"]].iloc[:0]
    one = filters.iloc[0]
    held = may_hold(FuseFilter(int(one["seed"]), int(one["segment"]), one["table"]), keys["key"].to_numpy().view(np.uint64))
    return keys.loc[held, ["digest"]]


class Snapshot:
    """The texts of one delivery; ``number`` tells deliveries apart.

    ``rows`` (number, row, doc_id, digest) has one row per document, and
    ``groups`` (digest, first, copies) one per distinct text, ``first`` being
    its row with the smallest doc_id.
    """

    def __init__(self, documents: DataFrame, number: int):
        marked = _with_digest(documents)
        row = F.monotonically_increasing_id().alias("row")  # the same in later steps once it is written
        self.rows = written(marked.select(F.lit(number).alias("number"), row, "doc_id", "digest"), "rows")
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number", "row"))
        self.groups = written(self.rows.groupBy("digest").agg(first.alias("first"), F.count("*").alias("copies")), "groups")
        self.texts = _in_buckets(marked.groupBy("digest").agg(F.any_value("text").alias("text")))

    @cached_property
    def shares(self) -> int:
        return max(1, -(-self.groups.count() // KEYS_PER_FILTER))

    def keys(self, shares: int) -> DataFrame:
        key = F.xxhash64("digest")
        return self.groups.select("digest", key.alias("key"), F.pmod(key, F.lit(shares)).alias("share"))

    @cached_property
    def filters(self) -> DataFrame:
        return written(self.keys(self.shares).select("key", "share").groupBy("share")
                       .applyInPandas(_filter_of, "share bigint, seed bigint, segment bigint, table binary"), "filters")

    def repeated_in(self, later: Snapshot) -> DataFrame:
        """Digests of the texts that ``later`` has in common with this snapshot."""
        # A later delivery may be much larger than this one; its digests then meet copies of a filter.
        turns = -(-later.shares // self.shares)
        turn = F.pmod(F.xxhash64("digest", F.lit(1)), F.lit(turns)).cast("int")
        filters = self.filters.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
        passing = (later.keys(self.shares).withColumn("turn", turn).groupBy("share", "turn")
                   .cogroup(filters.groupBy("share", "turn")).applyInPandas(_passing, "digest binary"))
        suspects = later.texts.join(passing.hint("merge"), "digest", "left_semi")
        stored = self.texts.withColumnRenamed("text", "stored")
        return suspects.join(stored.hint("merge"), "digest").where("text = stored").select("digest")


def exact_duplicates(deliveries: list[DataFrame]) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row of ``deliveries``.

    Of equal texts one row is kept, that with the smallest doc_id, whose
    doc_id is ``keep_id``; rows without a doc_id come last, and among rows
    with equal ones the first delivered stays.  ``group_size`` counts the rows
    with that text.  Repeated rows count as often as they occur.  Other
    columns are ignored, and empty deliveries give no rows.
    """
    snapshots: list[Snapshot] = []
    for number, documents in enumerate(deliveries):
        new = Snapshot(documents, number)
        fresh = new.groups
        for old in snapshots:
            repeated = written(old.repeated_in(new).join(new.groups.hint("merge"), "digest").select(
                "digest", F.col("first").alias("again"), F.col("copies").alias("more")), "repeated")
            fresh = written(fresh.join(repeated.select("digest").hint("merge"), "digest", "left_anti"), "groups")
            old.groups = written(old.groups.join(repeated.hint("merge"), "digest", "left").select(
                "digest", F.least("first", "again").alias("first"),
                (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies")), "groups")
        snapshots.append(new)
        new.groups = fresh
    rows, groups = snapshots[0].rows, snapshots[0].groups
    for other in snapshots[1:]:
        rows, groups = rows.union(other.rows), groups.union(other.groups)
    found = join_groups(rows, written(groups, "groups"), ["digest"], "copies")
    kept = (F.col("first.number") == F.col("number")) & (F.col("first.row") == F.col("row"))
    return found.select("doc_id", F.col("first.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
                        kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of all documents, the later half by doc_id screened against the earlier one."""
    documents = read_table(spark, data_dir, "documents")
    middle = documents.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    earlier = F.coalesce(F.col("doc_id") <= F.lit(middle).cast("bigint"), F.lit(False))
    return exact_duplicates([documents.where(earlier), documents.where(~earlier)])
