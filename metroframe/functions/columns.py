"""Column expressions shared by the operators.  All are JVM-side built-ins."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first, for the time dimension.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round half away from zero (SQL ``ROUND``)."""
    return F.round(col(c), scale)


def round_half_even(c: str | Column, scale: int) -> Column:
    """Round half to even (pandas and NumPy ``round``)."""
    return F.bround(col(c), scale)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def month_date(c: str | Column, allow_single_digit: bool = True, trim: bool = False) -> Column:
    """First day of the month for ``YYYY-MM`` text (optionally ``YYYY-M``); NULL otherwise."""
    text = F.trim(col(c)) if trim else col(c)
    pattern = r"^(\d{4})-(\d{1,2})$" if allow_single_digit else r"^(\d{4})-(\d{2})$"
    year = F.regexp_extract(text, pattern, 1)
    month = F.regexp_extract(text, pattern, 2)
    ok = text.rlike(pattern) & (month.try_cast("int").between(1, 12))
    return F.when(ok, F.make_date(year.try_cast("int"), month.try_cast("int"), F.lit(1)))


def month_name(month: str | Column) -> Column:
    """English month name of a month number 1-12."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.element_at(names, col(month).cast("int"))


def time_key(year: str | Column, month: str | Column) -> Column:
    """Time dimension key of a month: ``year * 100 + month``, unique by construction."""
    return (col(year).cast("long") * 100 + col(month).cast("long"))


def _encode_part(c: Column) -> Column:
    text = c.cast("string")
    return F.when(text.isNull(), F.lit("~")).otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text))


def natural_key_id(parts: Iterable[str | Column]) -> Column:
    """A 64-bit surrogate key of a natural key, null-safe and unambiguous.

    Each part is length-prefixed, and NULL has its own code, so different keys
    give different inputs to the hash; equal keys always give equal ids.
    """
    encoded = [_encode_part(col(p)) for p in parts]
    return F.xxhash64(F.concat_ws("|", *encoded))


def key_text(parts: Iterable[str | Column]) -> Column:
    """Key parts joined by ``|`` as stored, for reports."""
    return F.concat_ws("|", *[col(p).cast("string") for p in parts])
