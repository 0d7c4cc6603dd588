"""Alignment of the tokens that two vocabularies make of the same text.

Texts are cut before runs of spaces and line breaks, where tokens of both
vocabularies end.  The distinct pieces of some megabytes of text are then
encoded and aligned together.  The character offsets of one tokenizer and the
byte spans of the other are coarse cuts: they are exact except where several
tokens share a character, whose cuts come from the tokens' decoded bytes.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickwise.llm.encoder import tokenizer_file
from tickwise.llm.joins import join_groups
from tickwise.llm.storage import written
from tickwise.sources.tables import read_table

#: Characters of text aligned together; a longer text is aligned alone.
TOGETHER = 3_000_000
#: Id pairs whose counts are broadcast, a few MB; rows with rarer pairs are shuffled.
BROADCAST_PAIRS = 1 << 17

_PIECE = re.compile(r"[ \n]*[^ \n]+|[ \n]+$")
#: Other white space before a space or line break may share a token with it.
_JOINED = re.compile(r"[^\S \n][ \n]")
_SPACE = "▁"
#: Pieces encoded as one text, after ``START``, since the second vocabulary adds a space to every text.
BLOCK = 400
START = " a"


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of the byte-level alphabet stands for, for all bytes that occur in UTF-8."""
    level = ByteLevel(add_prefix_space=False, use_regex=False)
    samples = [*range(0x800), *range(0x800, 0xD800, 0x40), *range(0xE000, 0x10000, 0x40), *range(0x10000, 0x110000, 0x1000)]
    return {letter: byte for c in map(chr, samples)
            for letter, byte in zip(level.pre_tokenize_str(c)[0][0], c.encode())}


def _starts(sizes: list[int], tokens: list[int]) -> np.ndarray:
    """For every token, where its text starts after all texts before it."""
    return np.repeat(np.cumsum(sizes) - sizes, tokens)


def numbered(i):
    """The number of the piece at place ``i`` among those given to ``TokenAligner.align``."""
    return i + i // BLOCK + 1


def _refined(ids: np.ndarray, coarse: np.ndarray, shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Byte offsets at which tokens end; those that share a character end where their decoded bytes do."""
    return np.where(shared, np.cumsum(sizes[ids]), coarse) if shared.any() else coarse


class Alignment:
    """Groups and links of distinct pieces, by number.

    ``groups[p]`` is the text of a piece's groups, each after a semicolon.
    ``counts[p]`` has its numbers of tokens of both sides, groups and links,
    and ``pairs[first[p]:]`` starts with the id pairs of its links, as
    first id * 2**32 + second id.
    """

    def __init__(self, pieces: list[str], ids_a, ends_a, ids_b, ends_b, names: list[str], second: int):
        both = np.zeros((2, ends_a[-1] + 1), dtype=bool)
        both[0, ends_a] = both[1, ends_b] = True
        cuts = np.flatnonzero(both.all(axis=0))
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        # Each stretch between neighbouring ends lies in one token of either side: one link.
        stretches = np.flatnonzero(both.any(axis=0))
        self.pairs = (ids_a[np.searchsorted(ends_a, stretches)] << 32) | ids_b[np.searchsorted(ends_b, stretches)]
        order = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
        order[np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)] = 2 * ids_a + (np.diff(group_a, prepend=-1) == 0)
        order[np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")] = (
            second + 2 * ids_b + (np.diff(group_b, prepend=-1) == 0))
        words = list(map(names.__getitem__, order.tolist()))
        edges = np.concatenate(([0], np.cumsum([len(p.encode()) for p in pieces])))
        at = [np.searchsorted(x, edges, "right") for x in (ends_a, ends_b, cuts, stretches)]
        self.counts = np.diff(at).T
        self.first = at[3][:-1]
        places = (at[0] + at[1]).tolist()
        self.groups = ["".join(words[lo:hi]) for lo, hi in zip(places, places[1:])]


class TokenAligner:
    """Aligns a byte-level vocabulary of one library with a piece vocabulary of another."""

    def __init__(self, path_a: str, path_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each task has one core
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        letters, n_a, n_b = _byte_of_letter(), self.a.get_vocab_size(), self.b.get_piece_size()
        self.bytes_a = [bytes(letters.get(c, 0) for c in self.a.id_to_token(i)) for i in range(n_a)]
        pieces = [self.b.id_to_piece(i) for i in range(n_b)]
        self.fallback = np.array([self.b.is_byte(i) for i in range(n_b)])
        self.bytes_b = [bytes([int(p[3:5], 16)]) if byte else p.replace(_SPACE, " ").encode()
                        for p, byte in zip(pieces, self.fallback)]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        # Pieces of text are only independent if no token holds white space behind other characters.
        self.independent = not any(re.search(f"[^{_SPACE}]{_SPACE}|\n.|.\n", p) for p in pieces)
        #: Text of a token: the first of its group, then any other; the second vocabulary follows the first.
        self.names = ([f"{sign}{i}" for i in range(n_a) for sign in ";,"] + [f"{sign}{i}" for i in range(n_b) for sign in "|,"])

    def cut(self, text: str) -> list[str]:
        """``text``, after one space, cut where tokens of both vocabularies end."""
        text = " " + text
        return _PIECE.findall(text) if self.independent and not _JOINED.search(text) else [text]

    def align(self, pieces: list[str]) -> Alignment | None:
        """The alignment of pieces that only the last may end with white space; none if bytes are lost.

        They are encoded in short texts, whose first piece is ``START``: piece
        ``i`` gets the number that ``numbered`` gives.
        """
        blocks = [[START, *pieces[i : i + BLOCK]] for i in range(0, len(pieces), BLOCK)]
        texts = list(map("".join, blocks))
        data = "".join(texts).encode()
        found_a = self.a.encode_batch(texts, add_special_tokens=False)
        found_b = [[x for t in text.pieces for x in (t.id, t.end)]
                   for text in self.b.encode([t[1:] for t in texts], return_type="proto", num_threads=1)]
        ids_a = np.array([i for x in found_a for i in x.ids], dtype=np.int64)
        ids_b, ends_b = np.array([i for x in found_b for i in x], dtype=np.int64).reshape(-1, 2).T
        if b"".join(map(self.bytes_a.__getitem__, ids_a.tolist())) != data or \
                b"".join(map(self.bytes_b.__getitem__, ids_b.tolist())) != data:
            return None
        lengths, sizes = list(map(len, texts)), [len(t.encode()) for t in texts]
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(x.offsets for x in found_a)), np.int64).reshape(-1, 2)
        spans += _starts(lengths, [len(x) for x in found_a])[:, None]
        lead = np.flatnonzero((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80)  # where characters start
        meet = spans[1:, 0] < spans[:-1, 1]
        ends_a = _refined(ids_a, np.append(lead, len(data))[spans[:, 1]],
                          np.append(meet, False) | np.insert(meet, 0, False), self.sizes_a)
        ends_b = _refined(ids_b, ends_b + 1 + _starts(sizes, [len(x) // 2 for x in found_b]), self.fallback[ids_b],
                          self.sizes_b)
        return Alignment([p for block in blocks for p in block], ids_a, ends_a, ids_b, ends_b, self.names,
                         2 * len(self.bytes_a))


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> TokenAligner:
    """The worker's aligner for two vocabulary files."""
    return TokenAligner(path_a, path_b)


_ALIGNED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                      ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
                      ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])
_NOTHING = (0, 0, 0, 0, "", [], [])


def _digest(found: Alignment, numbers: np.ndarray) -> tuple:
    """The values of a text made of these pieces."""
    counts = found.counts[numbers]
    n = counts[:, 3]
    at = np.repeat(found.first[numbers] - np.cumsum(n) + n, n) + np.arange(n.sum())
    pairs, times = np.unique(found.pairs[at], return_counts=True)
    groups = "".join(map(found.groups.__getitem__, numbers.tolist()))[1:]
    return *counts.sum(axis=0).tolist(), hashlib.sha256(groups.encode()).hexdigest(), pairs, times.astype(np.int32)


def align_texts(texts: list[str | None], known: TokenAligner) -> list[tuple]:
    """n_a, n_b, n_groups, n_links, checksum of the groups, distinct id pairs and their links, for each text."""
    numbers: dict[str, int] = {}
    made: list[tuple | np.ndarray] = []
    for text in texts:
        pieces = known.cut(text) if text else []
        if pieces and pieces[-1][-1].isspace():  # white space at the end joins what follows: a text of its own
            alone = known.align(pieces)
            made.append(_digest(alone, np.array(list(map(numbered, range(len(pieces)))))) if alone else _NOTHING)
        else:
            made.append(np.array([numbers.setdefault(p, len(numbers)) for p in pieces], dtype=np.int64))
    found = known.align(list(numbers)) if numbers else None
    if found or not numbers:
        return [x if isinstance(x, tuple) else _digest(found, numbered(x)) if len(x) else _NOTHING for x in made]
    if len(texts) == 1:
        return [_NOTHING]
    half = len(texts) // 2  # some text loses bytes: find it
    return align_texts(texts[:half], known) + align_texts(texts[half:], known)


def _aligned(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    known = aligner(path_a, path_b)
    for batch in batches:
        texts = batch.column("text").to_pylist()
        share = np.cumsum([len(t or "") for t in texts]) // TOGETHER
        edges = [0, *(np.flatnonzero(np.diff(share)) + 1), len(texts)]
        for lo, hi in zip(edges, edges[1:]):
            values = zip(*align_texts(texts[lo:hi], known))
            part = batch.slice(lo, hi - lo)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"),
                 *(pa.array(v, f.type) for v, f in zip(values, list(_ALIGNED)[2:]))], schema=_ALIGNED)


def align_tokens(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary correspond in every text.

    Per row of ``documents``: doc_id, the numbers of tokens (n_a, n_b), of
    groups between common token ends, and of links between overlapping
    tokens; n_best, the links whose id pair is linked in as many documents as
    any pair of its first id; count_sum, the documents of each link's pair,
    summed; and a checksum of the groups.  A null or empty text, or one that
    a vocabulary can't give back byte by byte, has no tokens: zeros and an
    empty checksum.  Repeated rows count as documents of their own, and an
    empty table gives no rows.
    """
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"),
                             F.col("text").cast("string"))
    schema = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
              "pairs array<bigint>, times array<int>")
    found = written(texts.mapInArrow(partial(_aligned, path_a=path_a, path_b=path_b), schema), "aligned")
    links = found.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    counts = written(links.groupBy("pair").agg(F.count("*").alias("n")), "pairs")
    first = F.shiftright("pair", 32).alias("first")
    best = counts.groupBy(first).agg(F.max("n").alias("best"))
    rated = written(counts.withColumn("first", first).join(best.hint("merge"), "first")
                    .select("pair", "n", (F.col("n") == F.col("best")).alias("top")), "pairs")
    sums = (join_groups(links, rated, ["pair"], "n", most=BROADCAST_PAIRS).groupBy("row")
            .agg(F.sum(F.when(F.col("top"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    return found.drop("pairs", "times").join(sums.hint("merge"), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correspondence of byte-level and piece tokens in all documents."""
    return align_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                        tokenizer_file("piece_bpe_32k.model"))
