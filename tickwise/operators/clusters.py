"""Evaluating labelled vectors: cluster centres and the silhouette.

The silhouette under squared Euclidean distance needs no pairwise pass.
For a point x and a cluster L with n_L points, vector sum S_L and sum of
squared norms Q_L, the total squared distance from x to L's points is
n_L |x|^2 - 2 x.S_L + Q_L.  Per-cluster statistics are one aggregate of
(number of labels) x (dimension) numbers, which reaches the points as a
scalar subquery.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, functions as F


def clean_vectors(df: DataFrame, vec: str = "embedding", label: str = "label") -> DataFrame:
    """Rows with a label and a complete vector of the most common length, as doubles."""
    v = F.col(vec)
    usable = df.where(F.col(label).isNotNull() & v.isNotNull() & (F.size(v) > 0)
                      & ~F.exists(v, lambda x: x.isNull()))
    sizes = usable.groupBy(F.size(v).alias("dims")).agg(F.count(F.lit(1)).alias("n"))
    mode = sizes.select(F.max_by("dims", F.struct("n", -F.col("dims")))).scalar()
    return (usable.where(F.size(v) == mode)
            .select(F.col(label).cast("int").alias("label"), v.cast("array<double>").alias("vec")))


def centers(vectors: DataFrame) -> DataFrame:
    """Size and element-wise mean vector of each label, using Spark ML's vector summarizer."""
    feats = vectors.select("label", array_to_vector("vec").alias("v"))
    return (feats.groupBy("label")
            .agg(F.count(F.lit(1)).alias("size"), Summarizer.mean(F.col("v")).alias("m"))
            .select("label", "size", vector_to_array("m").alias("center")))


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def silhouette(vectors: DataFrame) -> DataFrame:
    """Mean silhouette, number of points and number of labels (null silhouette under two labels)."""
    labels = vectors.select("label").distinct().count()
    sq = _dot(F.col("vec"), F.col("vec"))
    stats = (vectors.select("label", array_to_vector("vec").alias("v"), sq.alias("sq"))
             .groupBy("label")
             .agg(vector_to_array(Summarizer.sum(F.col("v"))).alias("sum"),
                  F.count(F.lit(1)).alias("n"), F.sum("sq").alias("q")))
    table = stats.agg(F.collect_list(F.struct("label", "n", "q", "sum"))).scalar()
    per_cluster = F.transform("clusters", lambda c: F.struct(
        c["label"].alias("label"), c["n"].alias("n"),
        (c["n"] * F.col("sq") - 2 * _dot(F.col("vec"), c["sum"]) + c["q"]).alias("total")))
    pts = vectors.select("label", sq.alias("sq"), "vec", table.alias("clusters")).withColumn("pc", per_cluster)
    own = F.filter("pc", lambda c: c["label"] == F.col("label"))[0]
    others = F.filter("pc", lambda c: c["label"] != F.col("label"))
    a = F.try_divide(own["total"], (own["n"] - 1).cast("double"))
    b = F.array_min(F.transform(others, lambda c: c["total"] / c["n"]))
    m = F.greatest(a, b)
    s = F.when((own["n"] <= 1) | (m == 0), F.lit(0.0)).otherwise((b - a) / m)
    scored = pts.select(s.alias("s"))
    return scored.agg(F.when(F.lit(labels) >= 2, F.avg("s")).alias("silhouette"),
                      F.count(F.lit(1)).alias("points"),
                      F.lit(labels).cast("bigint").alias("clusters"))
