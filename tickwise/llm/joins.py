"""Joining and summing rows when one key may hold any share of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Places of one key that one task sums.
BLOCK = 4096


def join_groups(rows: DataFrame, groups: DataFrame, key: list[str], size: str, most: int = 1000) -> DataFrame:
    """``rows`` with the columns of the row of ``groups`` that has their key; others are left out.

    ``groups`` has one row per key, whose ``size`` is the number of rows with
    that key.  No more than ``most`` keys can hold over 1/``most`` of all rows
    each.  Those are broadcast, so that their rows stay where they are, and
    only rows with rarer keys are shuffled.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    frequent = F.col(size) * most > total
    hot = F.broadcast(groups.where(frequent))
    rare = rows.join(F.broadcast(groups.where(frequent).select(key)), key, "left_anti")
    return rows.join(hot, key).union(rare.join(groups.where(~frequent).hint("merge"), key))


def running_sums(rows: DataFrame, key: str, place: Column, sums: dict[str, Column], tie: str | None = None) -> DataFrame:
    """``rows`` with sums over the rows of their key up to and including themselves.

    Rows are ordered by ``place``, an integer with nulls first, then by
    ``tie``.  A key's rows are summed in blocks of places, and each block
    starts from the total of those before it.
    """
    names = list(sums)
    placed = (rows.withColumns({"_order": place, "_block": F.coalesce(F.floor(place / BLOCK), F.lit(-(1 << 62)))})
              .withColumns({f"_{n}": value for n, value in sums.items()}))
    totals = placed.groupBy(key, "_block").agg(*(F.sum(f"_{n}").alias(f"_{n}") for n in names))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(key, "_block", *(F.sum(f"_{n}").over(earlier).alias(f"_before_{n}") for n in names))
    order = [F.col("_order").asc_nulls_first(), *([tie] if tie else [])]
    upto = Window.partitionBy(key, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    kept = [c for c in rows.columns if c not in names]
    return (placed.withColumns({f"_{n}": F.sum(f"_{n}").over(upto) for n in names})
            .join(before.where(f"_before_{names[0]} is not null").hint("merge"), [key, "_block"], "left")
            .select(*kept, *((F.col(f"_{n}") + F.coalesce(f"_before_{n}", F.lit(0))).alias(n) for n in names)))
