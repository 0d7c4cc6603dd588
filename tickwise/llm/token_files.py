"""Token ids in Arrow stream files of equal-length sequences and masks.

A shard is a pair of files.  ``*.tokens.arrows`` is an Arrow stream whose rows
hold one sequence: ``tokens``, a fixed-size list of unsigned ids (16 bits wide
if the vocabulary allows, else 32), and ``mask``, a fixed-size list of
booleans, true for a token and false for padding.  All batches
but the last have the same number of rows, so sequence ``i`` is row
``i % ROWS`` of batch ``i // ROWS``, and a memory-mapped file gives it without
a copy.  ``*.docs.arrows`` lists the shard's documents in order with their
place in the token stream, of which only the shard's last sequence is padded.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwise.llm.encoder import encoder, tokenizer_file
from tickwise.llm.storage import new_folder, written
from tickwise.sources.tables import read_table

#: Sequences in one record batch.
ROWS = 256
_DOCS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def _sequence_schema(length: int, wide: bool) -> pa.Schema:
    ids = pa.uint32() if wide else pa.uint16()
    return pa.schema([("tokens", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])


def _sequences(ids: np.ndarray, length: int, wide: bool) -> pa.RecordBatch:
    """Rows of ``length`` ids; the last one is padded with masked zeros."""
    size = -(-len(ids) // length) * length
    tokens, mask = np.zeros(size, dtype=np.uint32 if wide else np.uint16), np.zeros(size, dtype=bool)
    tokens[: len(ids)], mask[: len(ids)] = ids, True
    return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (tokens, mask)],
                                      schema=_sequence_schema(length, wide))


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int, length: int):
    """Encode one ordered partition into a shard; its name is new for every attempt of the task."""
    shard = TaskContext.get().partitionId()
    encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
    wide = max(encoder(tokenizer).tokenizer.get_vocab_size() - 1, end_id) >= 1 << 16
    name = f"{folder}/{shard:06d}-{uuid.uuid4().hex[:8]}"
    store, base = _located(name)
    store.create_dir(_located(folder)[1], recursive=True)
    start = n_docs = 0
    held = bytearray()
    full = 4 * ROWS * length
    with (store.open_output_stream(f"{base}.tokens.arrows") as t, store.open_output_stream(f"{base}.docs.arrows") as d,
          pa.ipc.new_stream(t, _sequence_schema(length, wide)) as tokens, pa.ipc.new_stream(d, _DOCS) as docs):
        for batch in batches:
            sizes = []
            for text in batch.column("text"):
                ids = encode(text.as_py()) + end
                sizes.append(len(ids) // 4)
                held += ids
                while len(held) >= full:
                    tokens.write_batch(_sequences(np.frombuffer(bytes(held[:full]), dtype="<u4"), length, wide))
                    del held[:full]
            starts = start + np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
            docs.write_batch(pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(starts[:-1]), pa.array(sizes, pa.int64())], schema=_DOCS))
            start, n_docs = int(starts[-1]), n_docs + len(sizes)
        if held:
            tokens.write_batch(_sequences(np.frombuffer(bytes(held), dtype="<u4"), length, wide))
    if n_docs:
        yield pa.RecordBatch.from_pylist([{"shard": shard, "path": name, "n_docs": n_docs, "n_tokens": start}])


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 1024) -> DataFrame:
    """Write every document's ids, in ascending doc_id order, and return the shards written.

    Each text is encoded whole and followed by ``end_id``; a null or empty
    text gives only that.  Rows without a doc_id come first, rows with equal
    ones are ordered by a hash of their texts, and repeats stay.  The result
    (shard, path, n_docs, n_tokens, start) names the files of finished tasks;
    files that a lost task left behind are not in it.  An empty table gives
    no shards.
    """
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = (documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    shards = written(ordered.mapInArrow(
        partial(_write_shard, folder=folder, tokenizer=tokenizer, end_id=end_id, length=length),
        "shard bigint, path string, n_docs bigint, n_tokens bigint"), "shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_shard(path: str) -> Iterator[tuple[int | None, int, int, list[np.ndarray]]]:
    """(doc_id, start in the shard, n_tokens, its ids as views of the file) per document."""
    store, base = _located(path)

    def stream(end):
        if isinstance(store, fs.LocalFileSystem):
            return pa.ipc.open_stream(pa.memory_map(base + end))
        return pa.ipc.open_stream(store.open_input_stream(base + end))

    batches = iter(stream(".tokens.arrows"))
    values, at = np.empty(0, dtype=np.uint16), 0  # the current batch and the place of its first id
    for docs in stream(".docs.arrows"):
        for doc_id, start, n in zip(*(c.to_pylist() for c in docs.columns)):
            parts, place = [], start
            while place < start + n:
                if place >= at + len(values):
                    at += len(values)
                    values = next(batches).column("tokens").flatten().to_numpy()
                part = values[place - at : start + n - at]
                parts.append(part)
                place += len(part)
            yield doc_id, start, n, parts


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, offset in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            rows = []
            for doc_id, start, n, parts in read_shard(path):
                crc = 0
                for part in parts:
                    crc = zlib.crc32(np.ascontiguousarray(part, dtype="<u4"), crc)
                rows.append((doc_id, offset + start, n, crc))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(shards: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, read from the files."""
    return (shards.select("shard", "path", "start").repartitionByRange(max(1, shards.count()), "shard")
            .mapInArrow(_read_documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' word-piece ids as token files and describe each document from them."""
    shards = write_token_files(read_table(spark, data_dir, "documents"), new_folder(spark, "tokens"),
                               tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(shards)
