"""Joins by range without comparing all pairs of a key: validity periods by buckets, comparable sales by running sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroframe.functions.columns import month_date
from metroframe.sources.tables import dealt, stored

#: Months in one bucket of validity periods; versions mostly last longer than a year.
BUCKET_MONTHS = 12


def _month_number(date):
    return F.year(date) * 12 + F.month(date) - 1


def valid_at(facts: DataFrame, versions: DataFrame, key: str, date: str) -> DataFrame:
    """``facts`` with the columns of the version of their ``key`` that is valid on ``date``; facts without one are dropped.

    Versions run from ``valid_from`` to before ``valid_to`` (null: open).  Each is split into buckets of a year, so
    the join runs on key and bucket and compares a fact only with the versions of its year.
    """
    bucket = lambda c: F.floor(_month_number(c) / BUCKET_MONTHS)
    last = facts.agg(F.max(date)).first()[0]
    end = F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last))
    open_then = versions.where(F.col("valid_from") <= F.lit(last))
    split = open_then.withColumn("_bucket", F.explode(F.sequence(bucket(F.col("valid_from")), bucket(end))))
    joined = facts.withColumn("_bucket", bucket(F.col(date))).join(split, [key, "_bucket"])
    inside = (F.col("valid_from") <= F.col(date)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(date)))
    return joined.where(inside).drop("_bucket")


def comparable_sales(sales: DataFrame, months: int = 12, area_span: float = 5.0, most_area: float = 300.0) -> DataFrame:
    """Each resale beside comparable earlier ones: their number, mean price per square metre, and its own against that.

    Comparable are sales of the same town and flat type in the ``months`` before, whose area, in tenths of a
    square metre, differs by at most ``area_span``.  Rows without a month, town, type, price or sound area are left
    out, and copies count once.

    Sales are first summed by month and area.  A sum serves each of the following months, and a window over the
    areas adds up what lies in reach, so a town with very many sales costs no more than its months times its areas.
    """
    size, price = F.col("floor_area_sqm"), F.col("resale_price")
    rows = dealt(sales).dropDuplicates().withColumn("_month", _month_number(month_date("month")))
    sound = (price > 0) & ~F.isnan(price) & (size > 0) & (size <= most_area)
    rows = rows.where(F.col("_month").isNotNull() & F.col("town").isNotNull() & F.col("flat_type").isNotNull() & sound)
    rows = rows.select("record_id", "town", "flat_type", "_month", F.round(F.round(size, 1) * 10).cast("int").alias("_area"), (price / size).alias("_rate"))
    rows = stored(rows, "usable-sales")

    cell = ["town", "flat_type", "_month", "_area"]
    sums = rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("_rate").cast("decimal(28,10)")).alias("_sum"))
    later = F.explode(F.sequence(F.col("_month") + 1, F.col("_month") + months)).alias("_month")
    earlier = sums.select("town", "flat_type", later, "_area", "_n", "_sum")
    own = sums.select(*cell, F.lit(0).cast("long").alias("_n"), F.lit(0).cast("decimal(38,10)").alias("_sum"))
    totals = earlier.unionByName(own).groupBy(*cell).agg(F.sum("_n").alias("_n"), F.sum("_sum").cast("decimal(38,10)").alias("_sum"))
    reach = round(area_span * 10)
    near = Window.partitionBy("town", "flat_type", "_month").orderBy("_area").rangeBetween(-reach, reach)
    found = totals.select(*cell, F.sum("_n").over(near).alias("comparables"), F.sum("_sum").over(near).alias("_total"))
    mean = F.when(F.col("comparables") > 0, F.col("_total").cast("double") / F.col("comparables"))
    return rows.join(found, cell).select("record_id", "comparables", mean.alias("mean_price_per_sqm"), (F.col("_rate") / mean).alias("price_ratio"))


COMPARABLE_SALES_SQL = r"""
WITH s AS (SELECT row_number() OVER () AS i, * FROM (SELECT DISTINCT * FROM resale_raw)
           WHERE regexp_matches(month, '^\d{4}-\d{1,2}$') AND TRY_CAST(substr(month, 6) AS INT) BETWEEN 1 AND 12
             AND town IS NOT NULL AND flat_type IS NOT NULL AND resale_price > 0 AND floor_area_sqm > 0 AND floor_area_sqm <= 300),
t AS (SELECT *, CAST(substr(month, 1, 4) AS INT) * 12 + CAST(substr(month, 6) AS INT) AS m,
             CAST(round(round(floor_area_sqm, 1) * 10) AS INT) AS a, resale_price / floor_area_sqm AS rate FROM s)
SELECT t.record_id, count(o.i) AS comparables, avg(o.rate) AS mean_price_per_sqm, t.rate / avg(o.rate) AS price_ratio
FROM t LEFT JOIN t o ON o.town = t.town AND o.flat_type = t.flat_type AND o.m BETWEEN t.m - 12 AND t.m - 1 AND abs(o.a - t.a) <= 50
GROUP BY t.i, t.record_id, t.rate
"""
