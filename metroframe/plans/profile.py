"""Profiling and statistics queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.operators import profile as p
from metroframe.sources.tables import read_table


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every school column."""
    return p.column_profile(read_table(spark, folder, "school_raw"))


def describe(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the numeric resale columns."""
    return p.describe(read_table(spark, folder, "resale_raw"))


def describe_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch quartiles of resale price per town."""
    return p.describe_approx(read_table(spark, folder, "resale_raw"), "town", "resale_price")


def category_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the first numeric column by the first categorical one."""
    return p.category_means(read_table(spark, folder, "resale_raw"))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty equal-width price bins per flat type."""
    return p.histogram(read_table(spark, folder, "resale_raw"), "resale_price", bins=30, by="flat_type")


def scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded sample of (area, price) points for a scatter chart."""
    return p.scatter_sample(read_table(spark, folder, "resale_raw"), "floor_area_sqm", "resale_price", "town",
                            "record_id", n=2000, seed=42)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations between the numeric school columns."""
    return p.correlation_matrix(read_table(spark, folder, "school_raw"))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of course module names."""
    return p.value_counts(read_table(spark, folder, "feedback_raw"), "module_name")


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Resale prices outside 1.5 IQR of their flat type."""
    return p.iqr_outliers(read_table(spark, folder, "resale_raw"), "flat_type", "resale_price", "record_id")


def shape_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution shape of resale price per flat type."""
    return p.shape_stats(read_table(spark, folder, "resale_raw"), "flat_type", "resale_price")


def two_sample_t(spark: SparkSession, folder: str) -> DataFrame:
    """t test of 4-room against 5-room prices."""
    return p.two_sample_t(spark, read_table(spark, folder, "resale_raw"), "flat_type", "resale_price", "4 ROOM", "5 ROOM")


def chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Independence test of town and flat type."""
    return p.chi_square(read_table(spark, folder, "resale_raw"), "town", "flat_type")


def spearman(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman correlations between the numeric school columns."""
    return p.spearman(read_table(spark, folder, "school_raw"))


def bootstrap_means(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap means of resale price (200 replicates)."""
    return p.bootstrap_means(read_table(spark, folder, "resale_raw"), "resale_price", replicates=200, seed=42)


_SCHOOL_NUMERIC = ["latitude", "longitude", "year", "enrollment_count", "num_classes", "avg_class_size"]


def _profile_sql() -> str:
    cols = ["school_name", "school_type", "zone", "cluster", "address", "postal_code", "latitude", "longitude", "year",
            "level", "enrollment_count", "num_classes", "avg_class_size"]
    types = ["string"] * 6 + ["double", "double", "int", "string", "bigint", "int", "double"]
    parts = []
    for i, (c, t) in enumerate(zip(cols, types)):
        miss = f"{c} IS NULL OR isnan({c})" if t == "double" else f"{c} IS NULL"
        present = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if t == "double" else c
        r = "numeric" if t in ("double", "int", "bigint") else "categorical"
        parts.append(
            f"SELECT '{c}' AS \"column\", {i} AS ordinal, '{t}' AS data_type, '{r}' AS role, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {miss}) AS null_count, count(DISTINCT {present}) AS distinct_count FROM school_raw"
        )
    inner = "\nUNION ALL ".join(parts)
    return (f"SELECT \"column\", CAST(ordinal AS INTEGER) AS ordinal, data_type, role, row_count::BIGINT AS row_count, "
            f"null_count::BIGINT AS null_count, distinct_count::BIGINT AS distinct_count FROM ({inner})")


COLUMN_PROFILE_SQL = _profile_sql()


def _describe_sql() -> str:
    cols = ["floor_area_sqm", "lease_commence_date", "resale_price"]
    parts = []
    for c in cols:
        def r(e):
            return f"round(({e})::DECIMAL(38,9), 2)::DOUBLE"
        parts.append(
            f"SELECT '{c}' AS \"column\", count({c})::BIGINT AS count, {r(f'avg({c})')} AS mean, "
            f"{r(f'stddev_samp({c})')} AS std, {r(f'min({c})')} AS min, {r(f'quantile_cont({c}, 0.25)')} AS q25, "
            f"{r(f'quantile_cont({c}, 0.5)')} AS q50, {r(f'quantile_cont({c}, 0.75)')} AS q75, {r(f'max({c})')} AS max "
            f"FROM resale_raw"
        )
    return "\nUNION ALL ".join(parts)


DESCRIBE_SQL = _describe_sql()

CATEGORY_MEANS_SQL = "SELECT month AS category, avg(floor_area_sqm) AS mean_value FROM resale_raw GROUP BY month"

HISTOGRAM_SQL = """
WITH p AS (SELECT flat_type, resale_price AS v FROM resale_raw WHERE resale_price > 0),
r AS (SELECT min(v) AS lo, max(v) AS hi FROM p),
b AS (SELECT flat_type, CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 30)) AS INTEGER), 29) END AS bin
      FROM p, r)
SELECT flat_type, bin, lo + bin * ((hi - lo) / 30) AS bin_low, lo + (bin + 1) * ((hi - lo) / 30) AS bin_high,
       count(*) AS count
FROM b, r GROUP BY flat_type, bin, lo, hi
"""


def _corr_sql() -> str:
    parts = []
    for a in _SCHOOL_NUMERIC:
        for b in _SCHOOL_NUMERIC:
            expr = (f"CASE WHEN regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0 THEN "
                    f"round((regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))::DECIMAL(38,9), 3)::DOUBLE END")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {expr} AS corr FROM school_raw")
    return "\nUNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()

VALUE_COUNTS_SQL = """
WITH t AS (SELECT count(*) AS n, count(*) FILTER (WHERE module_name IS NULL) AS nn,
                  count(DISTINCT module_name) AS d FROM feedback_raw)
SELECT module_name AS value, count(*) AS count, count(*) / any_value(n) AS share, any_value(d)::BIGINT AS distinct_values,
       round((any_value(nn) * 100.0 / any_value(n))::DECIMAL(38,9), 2)::DOUBLE AS null_pct
FROM feedback_raw, t WHERE module_name IS NOT NULL GROUP BY module_name
"""

IQR_OUTLIERS_SQL = """
WITH q AS (SELECT flat_type, quantile_cont(resale_price, 0.25) AS q1, quantile_cont(resale_price, 0.75) AS q3
           FROM resale_raw WHERE resale_price IS NOT NULL GROUP BY flat_type)
SELECT r.record_id, r.flat_type, r.resale_price, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM resale_raw r JOIN q ON r.flat_type IS NOT DISTINCT FROM q.flat_type
WHERE r.resale_price < q1 - 1.5 * (q3 - q1) OR r.resale_price > q3 + 1.5 * (q3 - q1)
"""

SHAPE_STATS_SQL = """
SELECT flat_type, count(resale_price) AS n, avg(resale_price) AS mean, quantile_cont(resale_price, 0.5) AS median,
       stddev_pop(resale_price) AS std_pop, var_pop(resale_price) AS var_pop,
       quantile_cont(resale_price, 0.75) - quantile_cont(resale_price, 0.25) AS iqr,
       CASE WHEN stddev_pop(resale_price) > 0 THEN skewness(resale_price) * (count(resale_price) - 2)
            / sqrt(count(resale_price) * (count(resale_price) - 1)) END AS skewness
FROM resale_raw WHERE resale_price IS NOT NULL GROUP BY flat_type
"""

CHI_SQUARE_SQL = """
WITH k AS (SELECT town, flat_type FROM resale_raw WHERE town IS NOT NULL AND flat_type IS NOT NULL),
t AS (SELECT DISTINCT town FROM k), f AS (SELECT DISTINCT flat_type FROM k),
o AS (SELECT town, flat_type, count(*) AS c FROM k GROUP BY town, flat_type),
g AS (SELECT t.town, f.flat_type, coalesce(o.c, 0)::BIGINT AS observed FROM t CROSS JOIN f
      LEFT JOIN o ON o.town = t.town AND o.flat_type = f.flat_type),
e AS (SELECT *, sum(observed) OVER (PARTITION BY town) * sum(observed) OVER (PARTITION BY flat_type)
               / sum(observed) OVER () AS expected FROM g)
SELECT town, flat_type, observed, expected, sum((observed - expected) ^ 2 / expected) OVER () AS chi2,
       ((SELECT count(*) FROM t) - 1) * ((SELECT count(*) FROM f) - 1) AS dof
FROM e
"""
