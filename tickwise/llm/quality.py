"""Text quality by support vectors over naive-Bayes-scaled n-gram indicators.

Indicators of hashed n-grams (1 to 3 characters, letters and digits reduced
to their kind in one half; and runs of equal words) are scaled by the log
ratio of their rates in good and bad texts.  A linear model with hinge loss
is fitted to the scaled unit vectors by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.llm.held_out import held_out
from tickwise.sources.tables import read_table

#: Labelled documents that the model is fitted to, chosen by a hash of the id.
TRAINING_ROWS = 4_000
SLOTS = 1 << 17
_HALF = SLOTS // 2


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Code points with lower-case letters, upper-case letters, digits and white space as one each."""
    def kind(c):
        return "0" if c.isdigit() else " " if c.isspace() else "A" if c.isupper() else "a" if c.isalpha() else c
    return np.array([ord(kind(chr(i))) for i in range(0x30000)], dtype=np.uint32)


def features(text: str | None, seen: np.ndarray) -> np.ndarray:
    """Distinct feature slots of the whole text; ``seen`` is a reusable array of ``SLOTS`` zeros.

    Slot 0 is set for every text, so that an empty one has a feature too.
    """
    text = text or ""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = _kinds()
    marks = [np.zeros(1, dtype=np.int64)]
    for half, chars in enumerate((code, kinds[np.minimum(code, len(kinds) - 1)])):
        gram = chars
        for n in range(1, 4):
            if n > 1:
                gram = gram[:-1] * np.uint32(0x01000193) + chars[n - 1 :]
            marks.append((((gram + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(16)) + half * _HALF)
    words = text.split()
    same = bytes(map(str.__eq__, words, words[1:]))
    marks += [np.array([n]) for n in (1, 2, 4, 8, 16) if b"\1" * n in same]
    for m in marks:
        seen[m] = 1
    found = np.flatnonzero(seen)
    seen[found] = 0
    return found


def fit_hinge(rows: list[np.ndarray], label: np.ndarray, cost: float = 1.0, passes: int = 12) -> np.ndarray:
    """Weight of each slot for texts given as distinct slots and labels of 1 or 0.

    Scaling by the log-count ratio and the linear weights are one product here.
    """
    rate = []
    for value in (1, 0):
        count = np.ones(SLOTS)
        for row, y in zip(rows, label):
            if y == value:
                count[row] += 1
        rate.append(count / count.sum())
    ratio = np.log(rate[0] / rate[1])
    ratio[0] = 1.0
    sign = np.where(label == 1, 1.0, -1.0)
    scaled = [(ratio[row] / np.linalg.norm(ratio[row])).astype(np.float32) for row in rows]
    weight, alpha = np.zeros(SLOTS), np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            row, x, y = rows[i], scaled[i], sign[i]
            step = min(max(alpha[i] + 1.0 - y * float(weight[row] @ x), 0.0), cost) - alpha[i]
            if step:
                alpha[i] += step
                weight[row] += step * y * x
    return np.stack([weight * ratio, ratio**2]).astype(np.float32)


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(SLOTS, dtype=np.uint8)
    for batch in batches:
        slots = [features(t.as_py(), seen).astype("<i4").tobytes() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(slots, pa.binary())], ["quality", "slots"])


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray | None:
    """The model fitted to at most ``rows`` labelled documents that are not held out.

    Labels that are null or contradict each other are left out.  Without
    both good and bad examples there is no model (None).
    """
    clear = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality"), F.max("quality").alias("most"))
        .where(F.col("quality") == F.col("most")).where(~held_out()))
    chosen = clear.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = (documents.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
              .select("quality", "text").mapInArrow(_slots, "quality int, slots binary")).limit(2 * rows).toArrow()
    label = sample.column("quality").to_numpy()
    if len(set(label.tolist())) < 2:
        return None
    slots = [np.frombuffer(s.as_py(), dtype="<i4") for s in sample.column("slots")]
    order = sorted(range(len(slots)), key=lambda i: (label[i], slots[i].tobytes()))
    return fit_hinge([slots[i] for i in order], label[order])


def _score(batches: Iterator[pa.RecordBatch], model: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(SLOTS, dtype=np.uint8)
    for batch in batches:
        score = []
        for text in batch.column("text"):
            margin = 0.0
            if model is not None:
                found = features(text.as_py(), seen)
                margin = float(model[0][found].sum(dtype=np.float64) / np.sqrt(model[1][found].sum(dtype=np.float64)))
            score.append(1.0 / (1.0 + np.exp(-3.0 * margin)))
        yield pa.RecordBatch.from_arrays([*batch.drop_columns(["text"]).columns, pa.array(score, pa.float64())],
                                         [*(n for n in batch.schema.names if n != "text"), "score"])


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``documents``.

    ``score`` rises with the margin; 0.5 and more predicts a good text.  Null
    and empty texts are scored as texts without n-grams.  Without labelled
    examples of both kinds every score is 0.5.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit_quality(documents, labels))
    texts = documents.select(F.col("doc_id").cast("bigint"), held_out().alias("held_out"), F.col("text").cast("string"))
    return (texts.mapInArrow(lambda b: _score(b, model.value), "doc_id bigint, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text is predicted to be good, in their own columns."""
    model = documents.sparkSession.sparkContext.broadcast(fit_quality(documents, labels))

    def keep(batches):
        for batch in batches:
            score = next(_score(iter([batch.select(["text"])]), model.value)).column("score")
            yield batch.filter(pc.greater_equal(score, 0.5))
    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
