"""Secrets in whole texts: fixed patterns, and random strings told from identifiers by Markov models.

Three patterns find assigned credentials, access key ids and long hexadecimal
strings.  All other long tokens, and what a pattern leaves of one, are judged by
two character models, one of random strings and one of ordinary identifiers,
dates and ruled lines: text whose characters follow each other more like random
ones is reported as well.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(rb"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]+")
_WORDS = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")

#: Shortest token that the models judge, and the mean log-likelihood ratio that makes it a secret.
SHORTEST, RATIO = 20, 1.2
_ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_TOKEN = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")
#: Words that the counts of all words are scaled to, so that unseen pairs, dates and ruled lines weigh the same in any table.
WORDS_COUNTED = 100_000

_IS_HEX = bytes(1 if chr(i) in "0123456789abcdef" else 0 for i in range(256))
_IS_TOKEN = bytes(1 if chr(i) in _ALPHABET else 0 for i in range(256))
_CODE = np.full(256, len(_ALPHABET), dtype=np.int64)
_CODE[list(_ALPHABET.encode())] = np.arange(len(_ALPHABET))


def random_examples(n: int = 4_000, seed: int = 5) -> list[str]:
    """Made-up random strings in the alphabets that keys and tokens use."""
    rng = np.random.default_rng(seed)
    kinds = ("0123456789abcdef", string.ascii_uppercase + "234567", string.ascii_letters + string.digits, _ALPHABET)
    return ["".join(rng.choice(list(kinds[i % len(kinds)]), rng.integers(20, 65))) for i in range(n)]


def plain_examples() -> list[str]:
    """Made-up dates and ruled lines."""
    dates = [f"{1900 + i % 150}-{i % 12 + 1:02}-{i % 28 + 1:02}/{i}" for i in range(3_000)]
    return dates + [c * 40 for c in "+/_=-"] * (WORDS_COUNTED // 400)


def identifiers(word: str) -> list[str]:
    """A word four times alone, and joined to itself as names, paths and constants are."""
    joined = [word + sep + word.capitalize() for sep in ("", "_", "-", "/")]
    plain = [word + sep + word for sep in ("_", "-", "/")]
    return [word] * 4 + joined + plain + [p.upper() for p in plain]


def _pair_counts(examples: list[str]) -> np.ndarray:
    """How often each character follows each other one."""
    code = _CODE[np.frombuffer("\n".join(examples).encode("ascii", "replace"), dtype=np.uint8)]
    kinds = len(_ALPHABET) + 1
    return np.bincount(code[:-1] * kinds + code[1:], minlength=kinds * kinds).reshape(kinds, kinds)


def identifier_pairs(documents: DataFrame) -> np.ndarray:
    """Counts of character pairs in identifiers made of every different word of all documents.

    Words with digits are left out, so that secrets in the texts teach little.
    Only the sum of each pair leaves Spark, at most 68 times 68 numbers.
    """
    words = documents.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(r"\b[A-Za-z_]{3,}\b"), F.lit(0)))).alias("word")).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _pair_counts([e for word in batch.column("word").to_pylist() for e in identifiers(word)]).ravel()
            pairs = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(pairs, -1)), pa.array(np.append(found[pairs], batch.num_rows))],
                                             ["pair", "n"])
    sums = dict(words.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n")).collect())
    n_words = sums.pop(-1, 0)
    kinds = len(_ALPHABET) + 1
    total = np.zeros(kinds * kinds)
    total[list(sums)] = list(sums.values())
    return total.reshape(kinds, kinds) * WORDS_COUNTED / max(1, 4 * n_words)


def fit_ratios(documents: DataFrame) -> np.ndarray:
    """log P(next | character) in random strings minus that in the identifiers, dates and ruled lines of texts."""
    logs = []
    for count in (_pair_counts(random_examples()), _pair_counts(plain_examples()) + identifier_pairs(documents)):
        logs.append(np.log((count + 1) / (count + 1).sum(axis=1, keepdims=True)))
    return logs[0] - logs[1]


def _uncovered(start: int, end: int, spans: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """The parts of start..end that no span, of those in order, covers."""
    for lo, _, hi in spans:
        if lo >= end:
            break
        if lo > start:
            yield start, lo
        start = max(start, hi)
    if start < end:
        yield start, end


def find_secrets(text: str | None, ratios: np.ndarray | None) -> list[tuple[int, int, str]]:
    """(start, kind number, end) of every secret in order, in code points.

    Matches of one kind do not overlap; those of different kinds may.  Random
    strings are only added where no pattern matches.  What a pattern leaves of a
    long token is judged by itself; under 8 characters and set off by a
    separator, as in ``md5=``, it is a label.
    """
    if not text:
        return []
    data = text.encode("ascii", "replace")  # one byte per code point
    found = []
    low = data.lower()
    if any(w in low for w in _WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(data) if len(m[2]) >= 8]
    if b"AKIA" in data:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(data) if m.end() - m.start() >= 16]
    if b"\1" * 32 in data.translate(_IS_HEX):
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(data) if m.end() - m.start() >= 32]
    if ratios is not None and b"\1" * SHORTEST in data.translate(_IS_TOKEN):
        base = sorted(found)
        for m in _TOKEN.finditer(data):
            near = [s for s in base if s[0] < m.end() and m.start() < s[2]]
            for start, end in _uncovered(m.start(), m.end(), near):
                # A match that goes on without a separator lends its next character, so that a single one has a pair.
                lo = start - (start > m.start() and data[start : start + 1].isalnum())
                hi = end + (end < m.end() and data[end - 1 : end].isalnum())
                if end - start < 8 and (lo, hi) == (start, end):
                    continue
                code = _CODE[np.frombuffer(data[lo:hi], dtype=np.uint8)]
                if ratios[code[:-1], code[1:]].mean() > RATIO:
                    found.append((start, 3, end))
    return sorted(found)


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Counts and places of the secrets in every whole text; none in null and empty ones.

    ``base_sha256`` covers the matches of the three patterns, ``spans`` all.
    """
    ratios = fit_ratios(documents)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                spans = find_secrets(text.as_py(), ratios)
                kinds = [kind for _, kind, _ in spans]
                base = _joined([s for s in spans if s[1] < 3])
                rows.append((*(kinds.count(k) for k in range(3)), hashlib.sha256(base.encode()).hexdigest(),
                             _joined(spans)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(c) for c in zip(*rows))],
                    ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")


def redact(text: str | None, ratios: np.ndarray | None) -> str | None:
    """The text with every secret replaced by ``[secret]``."""
    parts, at = [], 0
    for start, _, end in find_secrets(text, ratios):
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def without_secrets(documents: DataFrame) -> DataFrame:
    """All rows in their own columns, secrets in ``text`` replaced and ``n_chars``, if there, counted again."""
    ratios = fit_ratios(documents)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            yield batch.set_column(batch.schema.get_field_index("text"), batch.schema.field("text"),
                                   pa.array([redact(t.as_py(), ratios) for t in text], text.type))
    done = documents.mapInArrow(clean, documents.schema)
    if "n_chars" not in documents.columns:
        return done
    kind = documents.schema["n_chars"].dataType
    return done.withColumn("n_chars", F.length("text").cast(kind))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(read_table(spark, data_dir, "documents"))
