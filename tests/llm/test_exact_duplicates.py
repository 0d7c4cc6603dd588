"""Exact duplicates against plain grouping, and the filters that screen them."""

import hashlib
import re

import numpy as np
import pytest

from tickwise.llm import exact_duplicates as ed
from tickwise.llm.fuse_filter import build_filter, may_hold

SCHEMA = "doc_id bigint, text string, keep_id string, copies int"
TEXTS = ["a b", "a \n b", "a b ", None, "", " ", "\t", "é", "É", "x " * 50_000, "only here", "a b"]


@pytest.mark.parametrize("n", [1, 2, 50, 20_000])
def test_filters_hold_their_keys_and_few_others(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n + 20_000, dtype=np.uint64)
    made = build_filter(np.concatenate((keys[:n], keys[:1])))
    assert may_hold(made, keys[:n]).all()
    assert may_hold(made, keys[n:]).mean() < 0.01


@pytest.mark.parametrize("per_filter", [1 << 18, 3])
def test_deliveries_equal_grouping_all_rows(spark, monkeypatch, per_filter):
    monkeypatch.setattr(ed, "KEYS_PER_FILTER", per_filter)
    rows = [(None if i % 17 == 5 else i // 2 if i > 60 else i, TEXTS[i * 7 % len(TEXTS)], "clash", 1) for i in range(80)]
    cuts = [rows[60:], [], rows[:5], rows[5:60]]
    got = ed.exact_duplicates([spark.createDataFrame(part, SCHEMA) for part in cuts]).collect()
    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows:
        plain = re.sub("[\x20\x09-\x0d]+", " ", text or "")
        groups.setdefault(hashlib.sha256(plain.encode()).hexdigest(), []).append(doc_id)
    assert sorted(((r["text_sha256"], r["doc_id"]) for r in got), key=str) == sorted(
        ((digest, i) for digest, ids in groups.items() for i in ids), key=str)
    for r in got:
        ids = groups[r["text_sha256"]]
        assert (r["keep_id"], r["group_size"]) == (min((i for i in ids if i is not None), default=None), len(ids))
        assert not r["kept"] or r["doc_id"] == r["keep_id"]
    assert sorted(r["text_sha256"] for r in got if r["kept"]) == sorted(groups)


def test_no_documents_give_no_rows(spark):
    assert ed.exact_duplicates([spark.createDataFrame([], SCHEMA)] * 2).count() == 0
