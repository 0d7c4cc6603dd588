"""Near-duplicate documents by banded MinHash, odd sketches and exact set checks.

1. Each text becomes a set of hashed word shingles, a MinHash sample, band
   keys and an odd sketch.  Texts with equal sets form one class.
2. Classes that share a band key are compared by their sketches; sketches
   that can belong to linked sets join the classes into families.
3. Inside a family the full sets are compared, and links that hold there
   connect documents into components.

Groups of any size are dealt into blocks of bounded weight.  All blocks of a
group share some anchor members, which tie the blocks together; then every
member outside the group's main component meets every block, so that no link
between components is missed and no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.llm.graph import components
from tickwise.llm.shingles import band_keys, minhash, odd_sketch, set_digest, shingle_set
from tickwise.llm.storage import written
from tickwise.sources.tables import read_table

#: Differing sketch bits that sets at the similarity limit 0.8 stay below, with
#: a chance of about one in 100,000 to be above it.
SKETCH_LIMIT = 60
#: Sketches in one block of a band bucket; shingles in one block of a family.
BUCKET_WEIGHT, FAMILY_WEIGHT = 4096, 24_000
#: Members of a divided group that every one of its blocks holds, on average.
ANCHORS = 8


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            sizes, digests, bands, sketches = [], [], [], []
            for text in part.column("text").to_pylist():
                s = shingle_set(text, words)
                sizes.append(len(s))
                digests.append(set_digest(s) if len(s) else None)
                sample = minhash(s) if len(s) else None
                bands.append(band_keys(sample) if len(s) else None)
                sketches.append(odd_sketch(sample).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "digest", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            sets = [shingle_set(t, words) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("grp"), part.column("doc"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["grp", "doc", "weight", "payload"])


def _near_sketches(data: np.ndarray, sizes: np.ndarray, limit: int):
    rows = data.reshape(len(sizes), -1)
    return lambda i: np.bitwise_count(rows ^ rows[i]).sum(axis=1) <= limit


def _near_sets(data: np.ndarray, sizes: np.ndarray, percent: int):
    names, ids = np.unique(data, return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    held = np.zeros(len(names), dtype=np.int64)

    def near(i):
        own = ids[starts[i] : starts[i] + sizes[i]]
        held[own] = 1
        shared = np.add.reduceat(held[ids], starts)
        held[own] = 0
        return 100 * shared >= percent * (sizes + sizes[i] - shared)
    return near


def _stars(docs: np.ndarray, near) -> Iterator[tuple[int, int]]:
    """(document, smallest document of its component) inside one block.

    Each member is compared only with those that no component holds yet.
    """
    free = np.ones(len(docs), dtype=bool)
    for seed in np.argsort(docs, kind="stable"):
        if not free[seed]:
            continue
        free[seed] = False
        queue = [seed]
        while queue and free.any():
            found = np.flatnonzero(near(queue.pop()) & free)
            free[found] = False
            queue.extend(found)
            yield from ((int(docs[i]), int(docs[seed])) for i in found)


def _block_links(batches: Iterator[pa.RecordBatch], test, limit: int) -> Iterator[pa.RecordBatch]:
    """Stars of every (grp, block) of rows that arrive ordered by these columns."""
    def solve(table: pa.Table, last: bool):
        table = table.combine_chunks()
        key = [table.column(c).to_numpy() for c in ("grp", "block")]
        cut = np.flatnonzero((key[0][1:] != key[0][:-1]) | (key[1][1:] != key[1][:-1])) + 1
        edge = np.concatenate(([0], cut, [len(key[0])])) if last else np.concatenate(([0], cut))
        docs, payload = table.column("doc").to_numpy(), table.column("payload")
        links = []
        for i in np.flatnonzero(np.diff(edge) > 1):
            lo, hi = edge[i], edge[i + 1]
            values = payload.slice(lo, hi - lo).to_pylist()
            sizes = np.array([len(v) // 8 for v in values])
            links.extend(_stars(docs[lo:hi], test(np.frombuffer(b"".join(values), dtype=np.uint64), sizes, limit)))
        return links, table.slice(edge[-1])

    def out(links):
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= 8192:
            links, rest = solve(pa.Table.from_batches(held), False)
            held, rows = rest.to_batches(), 0
            yield out(links)
    if held:
        yield out(solve(pa.Table.from_batches(held), True)[0])


def _solved(dealt: DataFrame, test, limit: int) -> DataFrame:
    return (dealt.select("grp", "block", "doc", "payload").repartition("grp", "block")
            .sortWithinPartitions("grp", "block")
            .mapInArrow(partial(_block_links, test=test, limit=limit), "a bigint, b bigint"))


def group_links(members: DataFrame, test, limit: int, capacity: int) -> DataFrame:
    """Edges (a, b) that connect the members of each group as their links do.

    ``members`` has grp, doc, weight and payload and is read several times.
    """
    large = written(members.groupBy("grp").agg(F.sum("weight").alias("total"), F.count("*").alias("n"))
                    .where(F.col("total") > capacity)
                    .select("grp", "n", F.ceil(F.col("total") / capacity).cast("int").alias("blocks")), "groups")
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    anchor = F.pmod(F.xxhash64("doc", F.lit(1)), F.col("n")) < ANCHORS
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = members.join(large, "grp", "left").withColumn(
        "block", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).when(anchor, every)
                           .otherwise(F.array(own))))
    links = written(_solved(dealt, test, limit), "links")
    if large.isEmpty():
        return links

    divided = (members.join(large, "grp").join(components(links).withColumnRenamed("node", "doc"), "doc", "left")
               .withColumn("component", F.coalesce("component", "doc")))
    main = (divided.groupBy("grp", "component").count()
            .groupBy("grp").agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    main = written(main, "groups")
    divided = divided.join(main, "grp")
    outside = F.col("component") != F.col("main")
    aside = written(divided.where(outside).groupBy("grp").agg(
        F.ceil(F.sum("weight") / capacity).cast("int").alias("parts")), "groups")
    part = F.pmod(F.xxhash64("doc", F.lit(2)), F.col("parts")).cast("int")
    # Block number = own block * parts + part of the members outside the main component.
    home = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: own * F.col("parts") + p)
    visits = F.transform(every, lambda b: b * F.col("parts") + part)
    meet = divided.join(aside, "grp").withColumn(
        "block", F.explode(F.when(outside, F.array_distinct(F.concat(home, visits))).otherwise(home)))
    return links.union(written(_solved(meet, test, limit), "links"))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``documents``.

    Two documents are linked when their sets of ``words``-word shingles share
    at least ``percent`` (80 or more) of their union.  ``component_id`` is the
    smallest doc_id that links lead to and ``kept`` marks that document.  A
    null, empty or wordless text has no shingles and stands alone.  Rows that
    share a doc_id count as one document; exact repeats are returned as often
    as they occur.  Rows without a doc_id take no part: their component is
    null and they are kept.
    """
    if percent < 80:
        raise ValueError("the bands and the sketch limit hold for similarities of 80 percent or more")
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    marks = written(texts.mapInArrow(partial(_signatures, words=words), "doc_id bigint, n_shingles bigint, "
                                     "digest binary, bands array<bigint>, sketch binary"), "signatures")
    known = marks.where("doc_id is not null and digest is not null")
    classes = written(known.groupBy("digest").agg(F.min("doc_id").alias("doc")), "classes")

    heads = known.join(classes.hint("merge"), (known.digest == classes.digest) & (known.doc_id == classes.doc), "left_semi")
    buckets = heads.select(F.explode("bands").alias("grp"), F.col("doc_id").alias("doc"),
                           F.lit(1).alias("weight"), F.col("sketch").alias("payload"))
    families = components(group_links(buckets, _near_sketches, SKETCH_LIMIT, BUCKET_WEIGHT))
    families = written(families.select(F.col("component").alias("grp"), F.col("node").alias("doc")), "families")
    sets = written(texts.join(families.hint("merge"), texts.doc_id == families.doc).select("grp", "doc", "text")
                   .mapInArrow(partial(_sets, words=words), "grp bigint, doc bigint, weight bigint, payload binary"),
                   "sets")
    joined = components(group_links(sets, _near_sets, percent, FAMILY_WEIGHT))

    component = F.coalesce("component", "doc")
    names = written(classes.join(joined, classes.doc == joined.node, "left")
                    .select("digest", component.alias("class_component")), "classes")
    found = F.coalesce("class_component", "doc_id")
    return marks.join(names.hint("merge"), "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), found).alias("component_id"),
        F.coalesce(F.col("doc_id") == found, F.lit(True)).alias("kept"))


def distinct_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near-duplicate texts, that of the smallest doc_id.

    Groups are formed by text alone, so a doc_id may be null or stand for
    several texts.  Texts without words are only dropped where both text and
    doc_id repeat.
    """
    # Numbers of rows are only the same in every later step once they are written.
    number = "_row"
    while number in map(str.lower, documents.columns):
        number += "_"
    rows = written(documents.withColumn(number, F.monotonically_increasing_id()), "rows")
    found = near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"), words, percent).select(
        F.col("doc_id").alias(number), F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component"))
    wordless = F.when(~F.col("text").rlike("[^\\x20\\x09-\\x0d]"), F.col("text"))
    ids = rows.select(number, "doc_id", wordless.alias("wordless"))
    kept = (found.join(ids.hint("merge"), number)
            .groupBy("component", "wordless", F.when(F.col("component").isNull(), F.col("doc_id")).alias("id"))
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", number)).alias("first"))
            .select(F.col("first")[number].alias(number)))
    return rows.join(kept.hint("merge"), number, "left_semi").drop(number)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents whose two-word shingle sets agree by 80 percent."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2)
