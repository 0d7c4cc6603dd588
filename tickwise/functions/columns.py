"""Column expressions shared by the loaders and operators.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c) -> Column:
    """NaN compares above every number in Spark; turn it into SQL NULL."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clean_symbol(c) -> Column:
    """Symbols arrive padded or in lower case; keys use the trimmed upper-case form."""
    return F.upper(F.trim(col(c)))


def strip_ws(c) -> Column:
    """Strip spaces, tabs and line breaks from both ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def ticker_from_file_name(c) -> Column:
    """Ticker of a vendor bar file: the name up to its first '_', then up to its first '-'.

    ``ABCD-DELISTED_30min.txt`` and ``ABCD_30min_r2.txt`` both give ``ABCD``.
    """
    return F.substring_index(F.substring_index(col(c), "_", 1), "-", 1)


def safe_ratio(num, den) -> Column:
    """num / den, null when den is 0 or either side is null."""
    return F.try_divide(col(num), F.when(col(den) != 0, col(den)))


def simple_return(price, previous) -> Column:
    """price / previous - 1, null on a null side or a zero previous."""
    return safe_ratio(price, previous) - F.lit(1.0)
