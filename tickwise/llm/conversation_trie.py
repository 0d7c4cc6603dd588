"""The prefix tree of conversations, built from whole sequences.

Identical conversations collapse into one weighted sequence with the list of
those that end there.  Sequences that are proper prefixes of others drop out
by an anti-join, which leaves the leaves.  The prefixes of the weighted
sequences, summed up, are the nodes.

A prefix is named by two sums of hashes of its turns and their places, so
running sums name all prefixes of a conversation, however long it is.  Sums
over a subtree are linear too: each sequence adds its own turns below a node,
and a node that several sequences share is counted for the one with the
smallest conversation, which owns it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickwise.llm.joins import join_groups, running_sums
from tickwise.llm.storage import written

NAME = ["a", "b"]
_NONE = hashlib.sha256(b"").hexdigest()


def _wide(value):
    return value.cast("decimal(38,0)")


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, place from 1, digest and size in bytes of every turn.

    Turns are ordered by ``turn``, null first, and those with equal ones by a
    hash of role and text.  Null roles and texts are empty; rows without a
    conv_id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.octet_length(text).cast("bigint").alias("size"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"))
    return running_sums(rows, "conv_id", F.col("turn"), {"place": F.lit(1)}, tie="digest").drop("turn")


def rebuilt(turns: DataFrame, forks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whole conversations from ``forks`` (conv_id, origin, shared).

    A conversation starts with the first ``shared`` turns of its origin, or
    all if there are fewer, and goes on with its own turns after its first
    ``shared`` ones.  Returns (conv_id, length) of every conversation in
    ``forks``, also without turns, and their turns (conv_id, place, digest, size).
    """
    lengths = written(turns.groupBy("conv_id").agg(F.count("*").alias("n")), "lengths")
    origins = written(forks.groupBy("origin").agg(F.count("*").alias("uses"))
                      .join(lengths.withColumnRenamed("conv_id", "origin").hint("merge"), "origin", "left")
                      .withColumnRenamed("n", "available"), "origins")
    plans = written(join_groups(forks, origins, ["origin"], "uses").join(lengths.hint("merge"), "conv_id", "left").select(
        "conv_id", "origin", "shared", F.least("shared", F.coalesce("available", F.lit(0))).cast("bigint").alias("taken"),
        F.coalesce("n", F.lit(0)).alias("n")), "plans")
    own = (join_groups(turns, plans, ["conv_id"], "n").where("place > shared")
           .select("conv_id", (F.col("place") - F.col("shared") + F.col("taken")).alias("place"), "digest", "size"))
    wanted = written(plans.where("taken > 0").select(
        "conv_id", "origin", F.explode(F.sequence(F.lit(1).cast("bigint"), "taken")).alias("place")), "wanted")
    heads = (turns.withColumnRenamed("conv_id", "origin")
             .join(wanted.groupBy("origin", "place").agg(F.count("*").alias("uses")).hint("merge"), ["origin", "place"]))
    taken = join_groups(wanted, written(heads, "heads"), ["origin", "place"], "uses")
    length = F.col("taken") + F.greatest(F.col("n") - F.col("shared"), F.lit(0))
    return (plans.select("conv_id", length.alias("length")),
            written(own.union(taken.select("conv_id", "place", "digest", "size")), "turns"))


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum per name of its runs of conv_ids, which arrive in order."""
    name, state = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) != name:
                if state:
                    done.append((*name, state.hexdigest()))
                name, state = (a, b), hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield _checksums(done)
    if state:
        yield _checksums([(*name, state.hexdigest())])


def _checksums(rows: list[tuple]) -> pa.RecordBatch:
    wide = pa.decimal128(38, 0)
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((wide, wide, pa.string()))],
                                      ["a", "b", "ends_sha256"])


def _end_lists(named: DataFrame) -> DataFrame:
    """Checksum of the ascending conv_ids of each sequence, joined in runs of 65,536 ids before they are moved."""
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    runs = (named.groupBy(*NAME, F.shiftright("conv_id", 16).alias("run")).agg(F.array_join(ids, ",").alias("ids")))
    return runs.repartition(*NAME).sortWithinPartitions(*NAME, "run").select(*NAME, "ids").mapInArrow(
        _hash_runs, "a decimal(38,0), b decimal(38,0), ends_sha256 string")


def prefix_nodes(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the root included.

    ``conversations`` has conv_id and length, ``turns`` conv_id, place from 1
    without gaps, digest and size.  A node's members are the conversations
    that start with its sequence.  The result has conv_id (smallest member),
    depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves
    (childless nodes of the subtree), saved_tokens (bytes of the turns that
    members repeat, over the subtree) and ends_sha256 (checksum of the
    members' ids that end at the node).  Without conversations there is no node.
    """
    marks = [_wide(F.xxhash64(F.lit(i), "place", "digest")).alias(c) for i, c in enumerate(NAME)]
    hashed = written(turns.select("conv_id", "place", "size", *marks), "hashed")
    whole = hashed.groupBy("conv_id").agg(*(_wide(F.sum(c)).alias(c) for c in NAME))
    named = written(conversations.join(whole.hint("merge"), "conv_id", "left").select(
        "conv_id", "length", *(F.coalesce(c, _wide(F.lit(0))).alias(c) for c in NAME)), "named")
    sequences = written(named.groupBy(*NAME).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"),
                                                 F.max("length").alias("length")), "sequences")

    told = sequences.select("conv_id", "weight", "length")
    below = join_groups(hashed, told, ["conv_id"], "length")
    sums = running_sums(below.withColumns({"own_a": F.col("a"), "own_b": F.col("b")}), "conv_id", F.col("place"),
                        {c: F.col(c) for c in NAME})
    columns = ["conv_id", "place", "size", "weight", "length", *(_wide(F.col(c)).alias(c) for c in NAME),
               *((_wide(F.col(c) - F.col(f"own_{c}"))).alias(f"up_{c}") for c in NAME)]
    none = _wide(F.lit(0))
    top = told.select("conv_id", F.lit(0).cast("bigint").alias("place"), F.lit(0).cast("bigint").alias("size"), "weight",
                      "length", none, none, none, none)
    prefixes = written(sums.select(*columns).union(top), "prefixes")

    leaves = sequences.join(prefixes.where("place < length").select(*NAME).distinct().hint("merge"), NAME, "left_anti")
    nodes = written(prefixes.groupBy(*NAME).agg(
        F.min("conv_id").alias("owner"), F.max("place").alias("depth"), F.sum("weight").alias("n_convs"),
        F.count("*").alias("paths"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"))
        .join(leaves.select(*NAME, F.lit(1).alias("leaf")).hint("merge"), NAME, "left"), "nodes")

    met = join_groups(prefixes.select(*NAME, "conv_id", "place", "size", "weight"),
                      nodes.select(*NAME, "owner", "leaf", "paths"), NAME, "paths")
    repeats = F.col("weight") - (F.col("owner") == F.col("conv_id")).cast("int")
    subtree = (running_sums(met, "conv_id", -F.col("place"), {"saved": F.col("size") * repeats,
                                                              "leaves": F.coalesce("leaf", F.lit(0))})
               .groupBy(*NAME).agg(F.sum("saved").cast("bigint").alias("saved_tokens"),
                                   F.sum("leaves").cast("bigint").alias("n_leaves")))

    upper = ["up_a", "up_b"]
    children = nodes.where("depth > 0").groupBy(*upper).agg(F.count("*").alias("n_children"))
    parents = written(nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("owner").alias("parent_conv_id"))
                      .join(children.hint("merge"), upper), "parents")
    known = join_groups(nodes.where("depth > 0"), parents.withColumnRenamed("n_children", "siblings"), upper, "siblings")
    known = known.select(*NAME, "parent_conv_id")
    children = parents.select(F.col("up_a").alias("a"), F.col("up_b").alias("b"), "n_children")
    found = nodes
    for part in (known, children, subtree, _end_lists(named)):
        found = found.join(part.hint("merge"), NAME, "left")
    return found.select(
        F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NONE)).alias("ends_sha256"))
