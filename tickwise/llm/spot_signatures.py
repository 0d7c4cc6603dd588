"""Document fingerprints from the content words that follow very common words.

Common words occur all over running text and hardly at all in menus and
tables, so what follows them marks a document's own prose.  A signature is
the chain of up to three content words after a common word; a fingerprint is
the set of them.  Sets are assigned to partitions by length, and only those
whose lengths allow some likeness are intersected.  Everything is a Spark
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tickwise.llm.storage import written
from tickwise.sources.tables import read_table

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = ("a an and are as at be by for from in is it of on or that the this to was with "
                "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
                "au avec ce dans de du elle en est et il la le les pas pour que qui sur un une "
                "con del el las los no para por se su una y").split()
CHAIN = 3
_IDS_PER_CHUNK_BITS, _CHUNKS_PER_BLOCK_BITS = 6, 12


def signatures(text: Column) -> Column:
    """Sorted distinct 32-bit hashes of a text's signatures, never empty.

    A text without a common word that content words follow has one signature
    made of all its words.
    """
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    after = F.split(words, f" (?:{'|'.join(COMMON_WORDS)})(?= )")
    chains = F.transform(F.slice(after, 2, F.greatest(F.size(after), F.lit(1))), lambda s: F.hash(
        F.substring_index(F.trim(s), " ", CHAIN)))
    found = F.array_sort(F.array_distinct(F.array_remove(chains, F.hash(F.lit("")))))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.hash(words)))


def fingerprint(found: Column) -> Column:
    """The signature set as text, eight hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda s: F.lpad(
        F.hex(s.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def _heads_of_next_chunk(rows: DataFrame) -> DataFrame:
    """For each chunk the largest doc_id of the chunk below it; the lowest chunk gets the largest of all."""
    heads = rows.where("doc_id is not null").groupBy("chunk").agg(F.max("doc_id").alias("head"))
    heads = heads.withColumn("block", F.shiftright("chunk", _CHUNKS_PER_BLOCK_BITS))
    blocks = heads.groupBy("block").agg(F.max("head").alias("first"))
    order = Window.orderBy(F.desc("block"))  # one row per 262,144 ids
    blocks = blocks.select("block", F.coalesce(F.lead("first").over(order), F.max("first").over(
        Window.partitionBy(F.lit(0)))).alias("below"))
    within = Window.partitionBy("block").orderBy(F.desc("chunk"))
    return (heads.withColumn("next", F.lead("head").over(within)).join(blocks, "block")
            .select(F.col("chunk").alias("to_chunk"), F.coalesce("next", "below").alias("head")))


def with_next_document(documents: DataFrame) -> DataFrame:
    """doc_id, text (null: empty) and its signatures ``own``, and those of the next document in descending order.

    The largest follows the smallest.  Rows are ordered in chunks of 64 ids,
    each extended by the row that its last one needs.  Rows with equal ids
    are ordered by a hash of their texts; a row without an id is its own next.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit(""))
                            .alias("text"))
    chunk = F.coalesce(F.shiftright("doc_id", _IDS_PER_CHUNK_BITS), F.xxhash64("text"))
    rows = rows.withColumn("chunk", chunk)
    heads = written(_heads_of_next_chunk(rows), "heads")
    extra = rows.join(heads, rows.doc_id == heads["head"]).select(
        "doc_id", "text", F.col("to_chunk").alias("chunk"), F.lit(1).alias("extra"))
    order = Window.partitionBy("chunk").orderBy(F.col("doc_id").isNull(), "extra", F.desc("doc_id"),
                                                F.xxhash64("text"))
    near = F.lead(F.struct("text", "own")).over(order)
    near = F.when(F.col("doc_id").isNull() | near.isNull(), F.struct("text", "own")).otherwise(near)
    both = rows.withColumn("extra", F.lit(0)).union(extra).withColumn("own", signatures(F.col("text")))
    return (both.withColumn("near", near).where("extra = 0")
            .select("doc_id", "text", "own", F.col("near.text").alias("next_text"), F.col("near.own").alias("next")))


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edits that replace their last third by the next text's start.

    ``near_edited`` and ``near_next`` tell how like a document's fingerprint
    is to that of its edited text and of the next document.
    """
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third),
                      F.substring("next_text", F.lit(1), third))
    found = with_next_document(documents).withColumn("edited", edited).select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "own", signatures(F.col("edited")).alias("changed"), "next")
    return found.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
                        fingerprint(F.col("changed")).alias("edited_fingerprint"),
                        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                        likeness(F.col("own"), F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return edited_fingerprints(read_table(spark, data_dir, "documents"))
