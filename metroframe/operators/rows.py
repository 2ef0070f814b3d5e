"""Projections, filters and row changes: plain narrow transformations and one-pass aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroframe.functions.columns import month_date


def filter_project(df: DataFrame, columns: list[str], condition: Column) -> DataFrame:
    """Rows where ``condition`` is true (null is not true), projected to ``columns``.

    Both reach the Parquet scan: the filter as pushed predicates where it can
    and the projection as the read schema.
    """
    return df.where(condition).select(*columns)


def _blank(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def drop_nulls(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drop rows with a null (or NaN) in ``subset``, rows entirely null, then all-null columns.

    Finding the all-null columns takes one aggregation whose single row of
    counts is read on the driver.
    """
    kept = df.na.drop(how="any", subset=subset).na.drop(how="all")
    counts = kept.agg(*[F.count_if(~_blank(kept, c)).alias(c) for c in kept.columns]).first()
    return kept.select(*[c for c in kept.columns if counts[c] > 0])


def dedupe_first(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Collapse exact copies, then keep the first row per non-null key by ``order`` and then all columns.

    The first row is a ``min`` over a struct led by the order columns: an
    ordinary aggregate that combines map-side, so a hot key is never sorted
    in one task.  Rows with a null key are kept once per distinct row.
    """
    distinct = df.distinct()
    rest = [c for c in df.columns if c not in order and c != key]
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_first")
    firsts = distinct.where(F.col(key).isNotNull()).groupBy(key).agg(packed).select(
        *[F.col(f"_first.{c}").alias(c) if c != key else F.col(key) for c in df.columns]
    )
    return firsts.unionByName(distinct.where(F.col(key).isNull()))


def update_where(df: DataFrame, column: str, value, update_when: Column, delete_when: Column) -> DataFrame:
    """A new version of the table: ``column`` set on matching rows, deleted rows removed."""
    kept = df.where(~delete_when | delete_when.isNull())
    return kept.withColumn(column, F.when(update_when, F.lit(value).cast(df.schema[column].dataType)).otherwise(F.col(column)))


LEASE_FULL = r"^(\d+)\s+years?\s+(\d+)\s+months?$"
LEASE_YEARS = r"^(\d+)(\s+years?)?$"


def lease_months(c: Column) -> Column:
    """'Y years M months' -> 12Y + M; 'Y years' or 'Y' -> 12Y; anything else -> null."""
    text = F.trim(c)
    full = 12 * F.regexp_extract(text, LEASE_FULL, 1).try_cast("int") + F.regexp_extract(text, LEASE_FULL, 2).try_cast("int")
    years = 12 * F.regexp_extract(text, LEASE_YEARS, 1).try_cast("int")
    return F.when(text.rlike(LEASE_FULL), full).when(text.rlike(LEASE_YEARS), years)


def coerce_clean(df: DataFrame) -> DataFrame:
    """Typed fields from text: sale month, year, remaining lease in months, price per area."""
    md = month_date("month", allow_single_digit=True, trim=True)
    area = F.col("floor_area_sqm")
    return df.select(
        "record_id",
        md.alias("month_date"),
        F.year(md).alias("sale_year"),
        lease_months(F.col("remaining_lease")).alias("lease_months"),
        F.when(area != 0, F.col("resale_price") / area).alias("price_per_area"),
    )


def band_values(c: Column, edges: list[float], labels: list[str]) -> Column:
    """Right-closed bands: a value v is in (edge_i, edge_i+1]; outside all bands gives null."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > lo) & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def flag_members(c: Column, values: list[str]) -> Column:
    """True when the value is in ``values``, false otherwise, null for null."""
    return c.isin(values)
