"""Language of whole texts by rank-order profiles of letter n-grams.

A profile lists the most frequent n-grams of 1 to 3 letters, word edges
counting as a letter, from most to least frequent.  A text belongs to the
language whose profile has the text's own frequent n-grams in the most
similar places: the distance adds up how far each is out of place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwise.llm.held_out import held_out
from tickwise.sources.tables import read_table

#: N-grams in a profile, and slots that n-grams are hashed to.
PROFILE, SLOTS = 400, 1 << 16
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code of every letter's code point, 0 for all others."""
    chars = map(chr, range(0x30000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in chars], dtype=np.uint32)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Occurrences of each n-gram slot in the whole text, or None if it has no letter."""
    code = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    table = _letters()
    code = np.concatenate(([0], table[np.minimum(code, len(table) - 1)], [0])).astype(np.uint32)
    code = code[np.concatenate(([True], (code[1:] != 0) | (code[:-1] != 0)))]
    if len(code) < 3:
        return None
    counts = np.zeros(SLOTS, dtype=np.int64)
    gram = code
    for n in range(1, 4):
        if n > 1:
            gram = gram[:-1] * np.uint32(0x01000193) + code[n - 1 :]
        slot = (gram * np.uint32(0x9E3779B1)) >> np.uint32(16)
        counts += np.bincount(slot if n > 1 else slot[code != 0], minlength=SLOTS)
    return counts


def profile(counts: np.ndarray) -> np.ndarray:
    """The slots of the most frequent n-grams in order; the smaller slot wins a tie."""
    seen = np.flatnonzero(counts)
    rank = counts[seen] * SLOTS + (SLOTS - 1 - seen)
    if len(seen) > PROFILE:
        top = np.argpartition(-rank, PROFILE)[:PROFILE]
        seen, rank = seen[top], rank[top]
    return seen[np.argsort(-rank)]


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(SLOTS, dtype=np.int64))

    def flush():
        for lang, counts in total.items():
            slot = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slot), pa.string()), pa.array(slot, pa.int64()),
                                              pa.array(counts[slot])], ["lang", "slot", "n"])
        total.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            counts = ngram_counts(text.as_py())
            if counts is not None:
                total[lang] += counts
        if len(total) > 100:
            yield from flush()
    yield from flush()


def language_profiles(labelled: DataFrame) -> dict[str, list[int]]:
    """The profile of each ``lang``, counted over all rows with a text.

    The result has at most ``PROFILE`` numbers for each language.
    """
    counts = (labelled.where("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(_partial_counts, "lang string, slot bigint, n bigint").groupBy("lang", "slot").sum("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("sum(n)"), "slot")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE)
    found: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["rank"])):
        found.setdefault(row["lang"], []).append(row["slot"])
    return found


def _predict(batches: Iterator[pa.RecordBatch], profiles: dict[str, list[int]]) -> Iterator[pa.RecordBatch]:
    langs = sorted(profiles)
    place = np.full((len(langs), SLOTS), PROFILE, dtype=np.int64)
    for i, lang in enumerate(langs):
        place[i, profiles[lang]] = np.arange(len(profiles[lang]))
    for batch in batches:
        best, score = [], []
        for text in batch.column("text"):
            counts = ngram_counts(text.as_py()) if langs else None
            if counts is None:
                best.append(UNKNOWN)
                score.append(0.0)
                continue
            own = profile(counts)
            where = place[:, own]
            away = np.where(where < PROFILE, np.abs(where - np.arange(len(own))), PROFILE).sum(axis=1)
            i = int(away.argmin())
            best.append(langs[i])
            score.append(1.0 - float(away[i]) / (PROFILE * len(own)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("held_out"), pa.array(best, pa.string()), pa.array(score)],
            ["doc_id", "held_out", "lang_pred", "score"])


def predict_language(documents: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every row, learned from the rows not held out.

    ``score`` is 1 for n-grams all in their places and 0 for none known.
    A null text, one without letters, or a table without languages to learn
    gives ``und`` with score 0.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), held_out().alias("held_out"),
                             F.col("text").cast("string"), F.col("lang").cast("string"))
    return texts.select("doc_id", "held_out", "text").mapInArrow(
        partial(_predict, profiles=language_profiles(texts.where("not held_out"))),
        "doc_id bigint, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return predict_language(read_table(spark, data_dir, "documents"))
