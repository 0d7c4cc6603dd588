"""Mixing documents to target weights of a tree of domains, languages and sources.

A token budget flows down the tree: siblings share their parent's budget by
weight, a node that cannot fill its share takes what it has, and the rest
goes to its siblings.  A shortage leaves a subtree only when all of the
subtree is used up.  Each leaf then gives its documents for whole epochs and,
for the remainder, the first documents of one more epoch in a seeded order.
Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tickwise.llm.storage import written
from tickwise.sources.tables import read_table

#: Words from which a text counts as long-form.
LONG_FORM = 400
#: Target weights among siblings; values not named weigh 1.
DOMAIN_WEIGHTS = {"long": 3.0, "short": 2.0}
LANGUAGE_WEIGHTS = {"en": 6.0, "de": 2.0, "fr": 2.0}
#: Stands for a missing level value in keys.
MISSING = "(none)"
_MASK = (1 << 63) - 1


def _weight(value: Column, weights: dict[str, float]) -> Column:
    found = F.lit(1.0)
    for name, weight in weights.items():
        found = F.when(value == name, float(weight)).otherwise(found)
    return found


def budgets(leaves: DataFrame, weights: list[dict[str, float]], total: float) -> DataFrame:
    """Tokens that each leaf contributes, at most its capacity.

    ``leaves`` has the key columns k0, k1, ... and ``capacity``, one row each.
    """
    keys = [f"k{i}" for i in range(len(weights))]
    able = F.col("capacity")
    for key, named in zip(keys, weights):
        able = F.when(_weight(F.col(key), named) > 0, able).otherwise(0)
    leaves = leaves.withColumn("capacity", able)
    given = None
    for i, named in enumerate(weights):
        up = keys[:i]
        nodes = leaves.groupBy(*keys[: i + 1]).agg(F.sum("capacity").cast("double").alias("cap"))
        nodes = nodes.withColumn("w", F.greatest(_weight(F.col(keys[i]), named), F.lit(1e-12)))
        nodes = nodes.join(given, up) if up else nodes.withColumn("given", F.lit(float(total)))
        siblings = Window.partitionBy(*(up or [F.lit(0)]))
        by_need = siblings.orderBy(F.col("cap") / F.col("w"), keys[i])
        before = F.coalesce(F.sum("cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        share = (F.col("given") - before) / F.sum("w").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("share", share).withColumn("short", F.col("cap") <= F.col("share") * F.col("w"))
        rest = F.max(F.when(~F.col("short"), F.col("share"))).over(siblings)
        given = nodes.select(*keys[: i + 1],
                             F.when(F.col("short"), F.col("cap")).otherwise(rest * F.col("w")).alias("given"))
    return given


def _cut_points(sized: DataFrame, plan: DataFrame, keys: list[str]) -> DataFrame:
    """For each leaf the last place of its partial epoch's order that is still taken.

    Two passes over 256 ranges of places each find the range in which the
    remainder ends, so that only a leaf's last range is put in order.
    """
    rows = sized.join(plan.where("rest > 0"), keys).withColumn("place", _place("mark", "epochs"))
    for shift in (55, 47):
        part = F.shiftright("place", shift)
        sums = rows.groupBy(*keys, "rest", part.alias("part")).agg(F.sum("tokens").alias("tokens"))
        order = Window.partitionBy(*keys).orderBy("part")
        ends = written(sums.withColumn("upto", F.sum("tokens").over(order))
                       .where(F.col("upto") - F.col("tokens") < F.col("rest"))
                       .groupBy(*keys).agg(F.max("part").alias("last"),
                                           F.max(F.col("upto")).alias("upto"),
                                           F.max_by("tokens", "part").alias("inside")), "ranges")
        rows = rows.join(ends, keys).where(part == F.col("last")).withColumn(
            "rest", F.col("rest") - (F.col("upto") - F.col("inside"))).drop("last", "upto", "inside")
    order = Window.partitionBy(*keys).orderBy("place", "tokens")
    middle = F.sum("tokens").over(order) - F.col("tokens") / 2
    taken = rows.withColumn("place", F.when(middle <= F.col("rest"), F.col("place")).otherwise(
        F.shiftleft(F.shiftright("place", 47), 47) - 1))
    return taken.groupBy(*keys).agg(F.max("place").alias("cut"))


def _place(mark: str, epoch: str, seed: int = 1) -> Column:
    """Where a document stands in the order of an epoch."""
    return F.xxhash64(F.col(mark), F.col(epoch), F.lit(seed)).bitwiseAND(F.lit(_MASK))


def mix(documents: DataFrame, levels: list[Column], weights: list[dict[str, float]], share: float = 1.0,
        max_epochs: int = 2) -> DataFrame:
    """Rows of ``documents`` as a struct ``row`` with leaf keys k0, k1, ..., ``tokens`` and ``epoch``.

    The budget is ``share`` of the corpus in white-space separated tokens; no
    leaf repeats more than ``max_epochs`` times.  A document taken in several
    epochs gives a row for each, numbered from 1.  Null level values form a
    leaf of their own.  Texts without tokens weigh nothing and are taken with
    every whole epoch of their leaf.  Repeated rows are taken together.
    """
    keys = [f"k{i}" for i in range(len(levels))]
    text = F.col("text").cast("string")
    rows = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"),
        *(F.coalesce(level.cast("string"), F.lit(MISSING)).alias(k) for k, level in zip(keys, levels)),
        F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint").alias("tokens"),
        F.xxhash64("doc_id", text).alias("mark"))
    sized = written(rows.drop("row"), "sizes")
    leaves = written(sized.groupBy(*keys).agg(F.sum("tokens").alias("tokens")), "leaves")
    total = share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    given = budgets(leaves.select(*keys, (F.col("tokens") * max_epochs).alias("capacity")), weights, total)
    full = F.floor(F.col("given") / F.col("tokens") + 1e-9)
    plan = leaves.join(given, keys).select(
        *keys, F.coalesce(full, F.lit(1)).cast("int").alias("epochs"),
        F.greatest(F.col("given") - F.coalesce(full, F.lit(1)) * F.col("tokens"), F.lit(0.0)).alias("rest"))
    plan = written(plan, "plan")
    cuts = written(plan.join(_cut_points(sized, plan, keys), keys, "left").select(
        *keys, "epochs", F.coalesce("cut", F.lit(-1)).alias("cut")), "cuts")
    times = F.col("epochs") + (_place("mark", "epochs") <= F.col("cut")).cast("int")
    return (rows.join(cuts, keys).withColumn("times", times).where("times > 0")
            .select("row", *keys, "tokens", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("epoch")))


def _document_levels() -> tuple[list[Column], list[dict[str, float]]]:
    """Long-form and short-form texts, then languages, then sources."""
    long = F.size(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), " ")) >= LONG_FORM
    return ([F.when(long, "long").otherwise("short"), F.col("lang"), F.col("source")],
            [DOMAIN_WEIGHTS, LANGUAGE_WEIGHTS, {}])


def mixed_rows(documents: DataFrame) -> DataFrame:
    """The mixed corpus in the columns of ``documents``; repeated epochs repeat rows."""
    return mix(documents, *_document_levels()).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the target mix takes, with their leaf, tokens and epoch."""
    mixed = mix(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source"),
                *_document_levels())
    return mixed.select("row.doc_id", F.col("k0").alias("domain"), F.col("k1").alias("lang"),
                        F.col("k2").alias("source"), F.col("tokens").alias("n_tokens"), "epoch")
