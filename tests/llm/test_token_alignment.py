"""Token alignment against a comparison of every byte's tokens."""

import hashlib
from collections import Counter

import pytest

from tickwise.llm import token_alignment as ta
from tickwise.llm.encoder import tokenizer_file
from tickwise.sources.tables import read_table

PATHS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
SCHEMA = "doc_id bigint, text string, row string, pairs int"


def _expected(texts):
    known = ta.TokenAligner(*PATHS)
    parts, documents = [], Counter()
    for text in texts:
        ids = [known.a.encode(" " + text, add_special_tokens=False).ids, known.b.encode(text)] if text else [[], []]
        pieces = [[table[i] for i in x] for table, x in zip((known.bytes_a, known.bytes_b), ids)]
        if not text or any(b"".join(x) != (" " + text).encode() for x in pieces):
            parts.append(None)
            continue
        owner = [[k for k, piece in enumerate(x) for _ in piece] for x in pieces]
        links = sorted(set(zip(*owner)))
        groups, open_ = [], ([], [])
        for at, (i, j) in enumerate(zip(*owner)):
            for side, k in zip(open_, (i, j)):
                if k not in side:
                    side.append(k)
            if all(at + 1 == len(x) or x[at + 1] != x[at] for x in owner):
                groups.append("|".join(",".join(str(y[k]) for k in side) for y, side in zip(ids, open_)))
                open_ = ([], [])
        pairs = [(ids[0][i], ids[1][j]) for i, j in links]
        documents.update(set(pairs))
        parts.append((len(ids[0]), len(ids[1]), len(groups), pairs, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (first, _), n in documents.items():
        best[first] = max(best[first], n)
    return [(0,) * 6 + ("",) if p is None else
            (*p[:3], len(p[3]), sum(documents[x] == best[x[0]] for x in p[3]), sum(documents[x] for x in p[3]), p[4])
            for p in parts]


@pytest.mark.parametrize("together,broadcast", [(6_000_000, 1 << 17), (50, 10)])
def test_alignment_equals_comparing_bytes(spark, tiny_dir, monkeypatch, together, broadcast):
    monkeypatch.setattr(ta, "TOGETHER", together)
    monkeypatch.setattr(ta, "BROADCAST_PAIRS", broadcast)
    texts = [None, "", " ", "\n", "a  b \n  c ", "x\t y\t\n\nz\t", "héllo wörld 𝄞𝄞 你好", "<|endoftext|> </s> don't", "a▁b",
             "▁", "\nfirst", "tail\n\n", "nul\0l", "é   x　y", "same text", "same text", "word " * 3000]
    texts += [r["text"] for r in read_table(spark, tiny_dir, "documents").limit(40).collect()]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    got = sorted(map(tuple, ta.align_tokens(docs, *PATHS).collect()))
    assert [r[1:] for r in got] == _expected(texts)


def test_no_documents_give_no_rows(spark):
    assert ta.align_tokens(spark.createDataFrame([], SCHEMA), *PATHS).count() == 0
