"""Words and word sequences of texts, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of digits, letters a-z and all characters beyond ASCII, after lower-casing.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str | Column) -> Column:
    """The words of a text in order; null and empty texts have none."""
    column = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.lower(F.coalesce(column.cast("string"), F.lit(""))), NOT_WORD), "")


def gram_hash(words_column: str, position: str | Column, size: int) -> Column:
    """A 64-bit hash of the ``size`` words from ``position`` (from 0) on."""
    at = F.col(position) if isinstance(position, str) else position
    return F.xxhash64(*[F.get(F.col(words_column), at + i) for i in range(size)])


def gram_hashes(words_column: Column, size: int) -> Column:
    """The hashes of all runs of ``size`` words; meant for short texts."""
    starts = F.when(F.size(words_column) >= size, F.sequence(F.lit(0), F.size(words_column) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words_column, i + k) for k in range(size)]))
