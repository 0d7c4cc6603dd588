"""Packing documents into as few fixed-length sequences as lower bounds allow.

Partitions pack their pieces by best-fit decreasing.  Dual-feasible functions
give a lower bound on the sequences that a partition needs.  Where it needs
more, and where rounding up per partition may cost one, the pieces of the
sequences that are not full are exchanged between partitions and packed
again, as long as this saves sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.llm.encoder import encoder, tokenizer_file
from tickwise.llm.storage import written
from tickwise.sources.tables import read_table

#: Pieces that one task packs.
PIECES_PER_TASK = 16_384


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences of ``capacity`` tokens that hold pieces of these lengths.

    The largest bound of two families of dual-feasible functions: one rounds
    pieces near the capacity up and small ones down to nothing, the other
    rounds to multiples of a fraction of the capacity.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(count @ size) // capacity)
    for small in range(1, capacity // 2 + 1):
        value = np.where(size > capacity - small, capacity, np.where(size < small, 0, size))
        best = max(best, -(-int(count @ value) // capacity))
    for k in range(1, 21):
        value = np.where((k + 1) * size % capacity == 0, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int(count @ value) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence of each piece, its offset there, tokens in each sequence)."""
    where, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by the tokens they still take
    open_rooms, n = 0, 0
    used: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            bin_ = room[left].pop()
            if not room[left]:
                open_rooms &= ~(1 << left)
        else:
            left, bin_, n = capacity, n, n + 1
            used.append(0)
        where[i], offset[i] = bin_, capacity - left
        used[bin_] += size
        if left > size:
            room[left - size].append(bin_)
            open_rooms |= 1 << (left - size)
    return where, offset, np.array(used, dtype=np.int64)


def _pack_part(part: pd.DataFrame, capacity: int, turn: int) -> pd.DataFrame:
    lengths = part["length"].to_numpy()
    where, offset, used = best_fit_decreasing(lengths, capacity)
    gap = len(used) > sequences_needed(lengths, capacity)
    loose = used < capacity if gap else np.arange(len(used)) == used.argmin()
    loose &= used < capacity
    base = (turn << 56) | (int(part["part"].iloc[0]) << 24)
    return part.drop(columns="part").assign(sequence_id=base + where, offset=offset, loose=loose[where])


def _packed(pieces: DataFrame, capacity: int, turn: int, per_task: int) -> DataFrame:
    """Deal ``pieces`` to tasks at random and pack each share."""
    parts = max(1, -(-pieces.count() // per_task))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn)), F.lit(parts)))
    kept = ", ".join(f"{c} {t}" for c, t in pieces.dtypes)
    return written(dealt.groupBy("part").applyInPandas(
        partial(_pack_part, capacity=capacity, turn=turn),
        f"{kept}, sequence_id bigint, offset bigint, loose boolean"), "packed")


def pack(pieces: DataFrame, capacity: int = 1024, per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` with a sequence_id and the offset of each piece in its sequence.

    ``pieces`` has doc_id, piece, ids_crc32 and length, from 1 to
    ``capacity``, and is read several times.  Repeated rows are packed as
    often as they occur.  No piece is cut, and offsets leave no gaps.
    """
    done = _packed(pieces, capacity, 0, per_task)
    settled, turn = [], 1
    while True:
        loose = done.where("loose")
        before, shares = loose.agg(F.count_distinct("sequence_id"),
                                   F.count_distinct(F.shiftright("sequence_id", 24))).first()
        if shares < 2:
            break
        again = _packed(loose.select(pieces.columns), capacity, turn, per_task)
        if again.agg(F.count_distinct("sequence_id")).first()[0] >= before:
            break
        settled.append(done.where("not loose"))
        done, turn = again, turn + 1
    for part in settled:
        done = done.union(part)
    return done.drop("loose")


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int):
    encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = encode(text.as_py()) + end
            n = len(ids) // 4
            cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
            rows.extend((doc_id, i, lo, hi - lo, zlib.crc32(ids[4 * lo : 4 * hi]))
                        for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(zip(*rows))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])


def document_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Every whole text as pieces of at most ``capacity`` ids, the document's last id being ``end_id``.

    Only longer documents are cut, and then only the first piece is short.
    Null and empty texts give one piece that holds ``end_id``.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(partial(_pieces, tokenizer=tokenizer, end_id=end_id, capacity=capacity),
                            "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``capacity`` ids."""
    return pack(written(document_pieces(documents, tokenizer, end_id, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as byte-level BPE ids packed into sequences of 1,024."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
