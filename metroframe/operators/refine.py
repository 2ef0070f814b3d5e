"""One trusted table of resales, and the price index that is estimated from it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroframe.functions.columns import nan_to_null
from metroframe.operators.rows import lease_months
from metroframe.sources.tables import dealt, small_shuffles, stored
from metroframe.sources.warehouse import Warehouse

MONTH_TEXT = r"^\s*(\d{4})[-/](\d{1,2})\s*$"
LARGEST_AREA = 300


def one_spelling(name: str) -> Column:
    """Upper case without outer white space; empty text is null."""
    return F.nullif(F.upper(F.regexp_replace(name, r"^\s+|\s+$", "")), F.lit(""))


def refine_resales(raw: DataFrame, wh: Warehouse, refined: str = "resale_refined", quarantine: str = "resale_quarantine") -> DataFrame:
    """Split the distinct rows of ``raw`` into a refined table and a quarantine table, and return the refined one.

    Refined rows have typed months and one spelling for each town, type and model.  The quarantine keeps bad rows as
    received, with an array of all their ``reasons``: the columns that can't be used.  A rerun replaces both tables.
    """
    month = F.regexp_extract("month", MONTH_TEXT, 2).try_cast("int")
    date = F.when(month.between(1, 12), F.make_date(F.regexp_extract("month", MONTH_TEXT, 1).try_cast("int"), month, F.lit(1)))
    area, price = nan_to_null("floor_area_sqm"), nan_to_null("resale_price")
    good = {
        "month": date.isNotNull(), "town": one_spelling("town").isNotNull(), "flat_type": one_spelling("flat_type").isNotNull(),
        "resale_price": price > 0, "floor_area_sqm": (area > 0) & (area <= LARGEST_AREA),
    }
    reasons = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in good.items()]))
    with small_shuffles(raw):
        rows = stored(dealt(raw).distinct().withColumn("reasons", reasons), "resale-reasons")
    wh.write(rows.where(F.size("reasons") > 0), quarantine)
    wh.write(rows.where(F.size("reasons") == 0).select(
        "record_id", date.alias("month"), one_spelling("town").alias("town"), one_spelling("flat_type").alias("flat_type"),
        one_spelling("flat_model").alias("flat_model"), "floor_area_sqm", lease_months(F.col("remaining_lease")).alias("lease_months"), "resale_price",
    ), refined)
    return wh.read(refined)


def constant_quality_index(sales: DataFrame) -> DataFrame:
    """``sales`` and ``price_index`` (first month: 100) of each month, with town, flat type and area held equal.

    Least squares explain the logarithm of the price by an effect for each month, town and flat type and by the
    logarithm of the area.  Spark sums up the equations by cell of month, town and type, and the driver solves them:
    their size depends on the number of months, towns and types, not of sales.  The index is null for a month that no
    chain of shared towns and types ties to the first one.
    """
    area, price = F.log("floor_area_sqm"), F.log("resale_price")
    cells = sales.groupBy("month", "town", "flat_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum(area).alias("area"), F.sum(price).alias("price"),
        F.sum(area * area).alias("area_area"), F.sum(area * price).alias("area_price"),
    ).toPandas()
    kind = "month date, sales long, price_index double"
    if cells.empty:
        return sales.sparkSession.createDataFrame([], kind)
    # The mean area is taken off, which changes only the level and keeps the equations well scaled.
    n, mean = cells["n"].to_numpy(float), cells["area"].sum() / cells["n"].sum()
    centred = cells["area"].to_numpy() - mean * n
    squares = cells["area_area"].to_numpy() - 2 * mean * cells["area"].to_numpy() + mean**2 * n
    products = cells["area_price"].to_numpy() - mean * cells["price"].to_numpy()
    places, size = [], 0
    for name in ("month", "town", "flat_type"):
        values, codes = np.unique(cells[name].to_numpy().astype(str), return_inverse=True)
        places.append(codes + size)
        size += len(values)
    left, right = np.zeros((size + 1, size + 1)), np.zeros(size + 1)
    for a in places:
        np.add.at(right, a, cells["price"].to_numpy())
        np.add.at(left, (a, size), centred)
        np.add.at(left, (size, a), centred)
        for b in places:
            np.add.at(left, (a, b), n)
    left[size, size], right[size] = squares.sum(), products.sum()
    scale = 1 / np.sqrt(np.maximum(left.diagonal(), 1e-12))
    roots, vectors = np.linalg.eigh(left * scale[:, None] * scale)
    free = roots < 1e-10 * roots.max()
    solved = vectors[:, ~free]
    effects = scale * (solved @ ((solved.T @ (scale * right)) / roots[~free]))
    # A difference of two effects is determined if no change that leaves all equations true alters it.
    slack = scale[:, None] * vectors[:, free]
    months = cells.groupby("month")["n"].sum().sort_index()
    rows = []
    for i, (month, count) in enumerate(months.items()):
        tied = np.abs((slack[i] - slack[0]) / (scale[i] + scale[0])).max(initial=0) < 1e-6
        rows.append((month, int(count), float(100 * np.exp(effects[i] - effects[0])) if tied else None))
    return sales.sparkSession.createDataFrame(rows, kind)


RESALE_REFINED_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM resale_raw),
t AS (SELECT record_id, regexp_extract(month, '^\s*(\d{4})[-/](\d{1,2})\s*$', 1) AS y,
             TRY_CAST(regexp_extract(month, '^\s*(\d{4})[-/](\d{1,2})\s*$', 2) AS INTEGER) AS m,
             nullif(upper(regexp_replace(town, '^\s+|\s+$', '', 'g')), '') AS town,
             nullif(upper(regexp_replace(flat_type, '^\s+|\s+$', '', 'g')), '') AS flat_type,
             nullif(upper(regexp_replace(flat_model, '^\s+|\s+$', '', 'g')), '') AS flat_model,
             floor_area_sqm, trim(remaining_lease) AS l, resale_price FROM d)
SELECT record_id, make_date(CAST(y AS INTEGER), m, 1) AS month, town, flat_type, flat_model, floor_area_sqm,
       CAST(CASE WHEN regexp_matches(l, '^\d+\s+years?\s+\d+\s+months?$')
                 THEN 12 * CAST(regexp_extract(l, '^(\d+)', 1) AS INTEGER) + CAST(regexp_extract(l, '(\d+)\s+months?$', 1) AS INTEGER)
                 WHEN regexp_matches(l, '^\d+(\s+years?)?$') THEN 12 * CAST(regexp_extract(l, '^(\d+)', 1) AS INTEGER) END AS INTEGER) AS lease_months,
       resale_price
FROM t WHERE m BETWEEN 1 AND 12 AND town IS NOT NULL AND flat_type IS NOT NULL AND resale_price > 0 AND NOT isnan(resale_price)
  AND floor_area_sqm > 0 AND floor_area_sqm <= 300
"""
