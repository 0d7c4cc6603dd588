"""The split between documents that models learn from and held-out ones."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def held_out(doc_id="doc_id") -> Column:
    """True for the third of documents, by checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
