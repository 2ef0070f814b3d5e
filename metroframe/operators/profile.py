"""Profiling and statistics over whole tables.

Most results are one or two aggregations.  Exact quartiles are picked out of
sorted ranges (``ranks.quantiles``), so no task holds all values of a group;
``describe_approx`` takes one pass with a sketch instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroframe.functions.columns import round_half_up
from metroframe.functions.distributions import chi2_sf, t_two_sided_p
from metroframe.operators.ranks import quantiles

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
CATEGORICAL = (T.StringType, T.BooleanType, T.VarcharType, T.CharType)


def role(dt: T.DataType) -> str:
    if isinstance(dt, NUMERIC):
        return "numeric"
    if isinstance(dt, CATEGORICAL):
        return "categorical"
    return "other"


def is_id(name: str) -> bool:
    return name == "id" or name.endswith("_id")


def numeric_columns(df: DataFrame, exclude_ids: bool = True) -> list[str]:
    return [f.name for f in df.schema.fields if role(f.dataType) == "numeric" and not (exclude_ids and is_id(f.name))]


def categorical_columns(df: DataFrame, exclude_ids: bool = True) -> list[str]:
    return [f.name for f in df.schema.fields
            if role(f.dataType) == "categorical" and not (exclude_ids and is_id(f.name))]


def _missing(df: DataFrame, c: str) -> F.Column:
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def _present(df: DataFrame, c: str) -> F.Column:
    """The value, with NaN as null."""
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return F.nanvl(F.col(c), F.lit(None).cast("double"))
    return F.col(c)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: type, role, rows, nulls (NaN as null) and exact distinct values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(_missing(df, c)).alias(f"_n{i}"))
        aggs.append(F.count_distinct(_present(df, c)).alias(f"_d{i}"))
    summary = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column"), F.lit(i).cast("int").alias("ordinal"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.lit(role(f.dataType)).alias("role"),
            F.col("_rows").cast("long").alias("row_count"), F.col(f"_n{i}").cast("long").alias("null_count"),
            F.col(f"_d{i}").cast("long").alias("distinct_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return summary.select(F.inline(F.array(*rows)))


def describe(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per numeric column, 2 dp."""
    cols = columns or numeric_columns(df)
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("grp"), F.col(c).cast("double").alias("value")) for c in cols])))
    x = F.col("value")
    summary = values.groupBy("grp").agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"))
    quartiles = quantiles(values, [0.25, 0.5, 0.75]).select("grp", *[F.col("quantiles")[i].alias(q) for i, q in enumerate(["q25", "q50", "q75"])])
    figures = ["mean", "std", "min", "q25", "q50", "q75", "max"]
    return summary.join(quartiles, "grp", "left").select(
        F.col("grp").alias("column"), "count", *[round_half_up(F.col(c), 2).alias(c) for c in figures])


def describe_approx(df: DataFrame, group: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Per group: exact count, min, max and sketch quartiles (rank error at most 1/accuracy)."""
    v = F.col(value)
    kept = df.where(v.isNotNull())
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return kept.groupBy(group).agg(
        F.count(v).alias("count"), F.min(v).alias("min"), q.alias("_q"), F.max(v).alias("max")
    ).select(group, "count", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
             F.col("_q")[2].alias("q75"), "max")


def category_means(df: DataFrame, category: str | None = None, value: str | None = None) -> DataFrame:
    """Mean of the first numeric column by the first categorical column (ids excluded)."""
    category = category or categorical_columns(df)[0]
    value = value or numeric_columns(df)[0]
    return df.groupBy(category).agg(F.avg(value).alias("mean_value")).select(
        F.col(category).cast("string").alias("category"), "mean_value"
    )


def histogram(df: DataFrame, value: str, bins: int = 30, by: str | None = None) -> DataFrame:
    """Equal-width bin counts over the range of positive values, optionally per category.

    The range is two scalar subqueries; the maximum goes into the last bin.
    """
    v = F.col(value)
    positive = df.where(v.isNotNull() & (v > 0))
    lo = positive.agg(F.min(v)).scalar()
    hi = positive.agg(F.max(v)).scalar()
    width = (hi - lo) / F.lit(bins)
    raw_bin = F.floor((v - lo) / width).cast("int")
    b = F.when(hi == lo, F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1)))
    keys = [by] if by else []
    binned = positive.select(*keys, b.alias("bin"))
    counted = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        *keys, "bin", (lo + F.col("bin") * width).alias("bin_low"), (lo + (F.col("bin") + 1) * width).alias("bin_high"),
        "count",
    )


def scatter_sample(df: DataFrame, x: str, y: str, category: str, key: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """``n`` eligible points chosen by a seeded hash order, independent of partitioning.

    Ordered-limit keeps the best ``n`` per task before merging, so no task
    ever holds more than ``n`` candidate rows.
    """
    eligible = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(key).alias("record_id"), F.col(x).alias("x"), F.col(y).alias("y"), F.col(category).alias("category")
    )
    order = F.xxhash64(F.lit(seed), "record_id", "x", "y", "category")
    return eligible.orderBy(order, "record_id", "x", "y", "category").limit(n)


def _pearson(a: str, b: str) -> F.Column:
    """Pearson r over rows where both are non-null; null for constant sides or under 2 rows."""
    sxy = F.regr_sxy(F.col(b), F.col(a))
    sxx = F.regr_sxx(F.col(b), F.col(a))
    syy = F.regr_syy(F.col(b), F.col(a))
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pairwise-complete Pearson correlations, both directions and the diagonal, 3 dp."""
    cols = columns or numeric_columns(df)
    casted = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    pairs = [(a, b) for a in cols for b in cols]
    aggs = [round_half_up(_pearson(a, b), 3).alias(f"r{i}") for i, (a, b) in enumerate(pairs)]
    summary = casted.agg(*aggs)
    rows = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"r{i}").alias("corr"))
            for i, (a, b) in enumerate(pairs)]
    return summary.select(F.inline(F.array(*rows)))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency and share of each non-null value, with distinct count and null percentage."""
    total = df.agg(F.count(F.lit(1))).scalar()
    nulls = df.agg(F.count_if(F.col(column).isNull())).scalar()
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    distinct = counts.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        F.col(column).alias("value"), "count", (F.col("count") / total).alias("share"),
        distinct.cast("long").alias("distinct_values"), round_half_up(nulls * 100.0 / total, 2).alias("null_pct"),
    )


def quartile_bounds(df: DataFrame, group: str, value: str, k: float = 1.5) -> DataFrame:
    """Per group: exact interpolated q1, q3 and the ``k`` x IQR fences."""
    q = quantiles(df.select(F.col(group).alias("grp"), F.col(value).alias("value")), [0.25, 0.75])
    low, high = F.col("quantiles")[0], F.col("quantiles")[1]
    return q.select(F.col("grp").alias(group), (low - k * (high - low)).alias("lower_bound"), (high + k * (high - low)).alias("upper_bound"))


def iqr_outliers(df: DataFrame, group: str, value: str, key: str, k: float = 1.5) -> DataFrame:
    """Rows more than ``k`` IQRs outside their group's quartiles, with the fences.

    The fences have one row per group and are joined back null-safely; the
    planner broadcasts them when their measured size allows.
    """
    bounds = quartile_bounds(df, group, value, k).withColumnRenamed(group, "_g")
    rows = df.select(key, group, value)
    joined = rows.join(bounds, rows[group].eqNullSafe(bounds["_g"]))
    v = F.col(value)
    return joined.where((v < F.col("lower_bound")) | (v > F.col("upper_bound"))).select(
        key, group, value, "lower_bound", "upper_bound"
    )


def shape_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, mean, median, population std and variance, IQR, skewness."""
    v = F.col(value)
    moments = df.where(v.isNotNull()).groupBy(group).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std_pop"), F.var_pop(v).alias("var_pop"),
        F.when(F.stddev_pop(v) > 0, F.skewness(v)).alias("skewness"),
    )
    quartiles = quantiles(df.select(F.col(group).alias("grp"), v.alias("value")), [0.25, 0.5, 0.75])
    q = F.col("quantiles")
    return moments.join(quartiles, moments[group].eqNullSafe(quartiles["grp"])).select(
        group, "n", "mean", q[1].alias("median"), "std_pop", "var_pop", (q[2] - q[0]).alias("iqr"), "skewness")


T_SCHEMA = "n_a bigint, mean_a double, n_b bigint, mean_b double, t double, df bigint, p_value double"


def two_sample_t(spark: SparkSession, df: DataFrame, group: str, value: str, a: str, b: str) -> DataFrame:
    """Pooled-variance two-sample t test of ``value`` between groups ``a`` and ``b``.

    One aggregation gives both groups' moments; the p value is computed from
    that single summary row.
    """
    v = F.col(value)
    in_a = F.col(group) == a
    in_b = F.col(group) == b
    s = df.where(v.isNotNull() & (in_a | in_b)).agg(
        F.count(F.when(in_a, v)).alias("na"), F.avg(F.when(in_a, v)).alias("ma"), F.var_samp(F.when(in_a, v)).alias("va"),
        F.count(F.when(in_b, v)).alias("nb"), F.avg(F.when(in_b, v)).alias("mb"), F.var_samp(F.when(in_b, v)).alias("vb"),
    ).first()
    na, nb = int(s["na"]), int(s["nb"])
    dof = na + nb - 2
    t = p = None
    if na >= 2 and nb >= 2:
        sp2 = ((na - 1) * s["va"] + (nb - 1) * s["vb"]) / dof
        if sp2 > 0:
            t = (s["ma"] - s["mb"]) / math.sqrt(sp2 * (1.0 / na + 1.0 / nb))
            p = t_two_sided_p(t, dof)
    return spark.createDataFrame([(na, s["ma"], nb, s["mb"], t, dof, p)], T_SCHEMA)


def chi_square(df: DataFrame, row: str, column: str) -> DataFrame:
    """Contingency table over the full grid of observed values, with the independence test.

    Each ``row`` value gets a cell for every observed ``column`` value, with
    zero where the two never occur together.
    """
    kept = df.where(F.col(row).isNotNull() & F.col(column).isNotNull()).select(row, column)
    every = kept.agg(F.collect_set(column)).scalar()
    total = kept.agg(F.count(F.lit(1))).scalar()
    pairs = kept.groupBy(row, column).agg(F.count("*").alias("observed"))
    counts = pairs.groupBy(row).agg(F.map_from_entries(F.collect_list(F.struct(column, "observed"))).alias("counts"))
    grid = counts.select(row, F.explode(every).alias(column), "counts").select(
        row, column, F.coalesce(F.try_element_at("counts", F.col(column)), F.lit(0)).alias("observed"))
    by_row = Window.partitionBy(row)
    by_col = Window.partitionBy(column)
    cells = grid.select(
        row, column, "observed",
        (F.sum("observed").over(by_row) * F.sum("observed").over(by_col) / total).alias("expected"),
    )
    stat = cells.agg(
        F.sum((F.col("observed") - F.col("expected")) ** 2 / F.col("expected")).alias("chi2"),
        F.count_distinct(row).alias("r"), F.count_distinct(column).alias("c"),
    ).first()
    chi2 = float(stat["chi2"]) if stat["chi2"] is not None else None
    dof = (int(stat["r"]) - 1) * (int(stat["c"]) - 1)
    p = chi2_sf(chi2, dof) if chi2 is not None and dof > 0 else None
    return cells.select(
        row, column, "observed", "expected", F.lit(chi2).cast("double").alias("chi2"),
        F.lit(dof).cast("long").alias("dof"), F.lit(p).cast("double").alias("p_value"),
    )


def average_ranks(values: DataFrame, value: str, buckets: int = 64) -> DataFrame:
    """Rank of each distinct value among ``values`` (ties get the mean rank).

    Distinct values are split into ``buckets`` ranges by sketch quantile
    boundaries; ranks are exact: a rank is the count of rows in lower buckets
    (a table of ``buckets`` totals) plus the count of lower values inside the
    bucket (a window over that bucket only).  No task holds more than one
    bucket of distinct values.
    """
    freq = values.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    cuts = values.agg(F.percentile_approx(value, [i / buckets for i in range(1, buckets)], 10000)).first()[0] or []
    edges = F.array(*[F.lit(float(c)) for c in sorted(set(cuts))]) if cuts else F.array().cast("array<double>")
    bucketed = freq.withColumn("_b", F.size(F.filter(edges, lambda e: e < F.col(value))))
    totals = bucketed.groupBy("_b").agg(F.sum("_c").alias("_t"))
    offsets = totals.select("_b", F.coalesce(F.sum("_t").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_c").over(inside), F.lit(0))
    ranked = bucketed.select(value, "_b", "_c", below.alias("_below"))
    return ranked.join(F.broadcast(offsets), "_b").select(
        value, (F.col("_off") + F.col("_below") + (F.col("_c") + 1) / 2.0).alias("_rank"))


def spearman(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Spearman's rho for each unordered pair, over the pair's complete rows."""
    cols = columns or numeric_columns(df)
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            pair = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
                F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b")
            )
            ra = average_ranks(pair.select("a"), "a").withColumnRenamed("_rank", "ra")
            rb = average_ranks(pair.select("b"), "b").withColumnRenamed("_rank", "rb")
            ranked = pair.join(ra, "a").join(rb, "b")
            parts.append(ranked.agg(
                F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), _pearson("ra", "rb").alias("rho")
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def uniform_draws(values: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """A number in [0, 1) for each value and replicate, which depends on nothing but these and the seed."""

    def mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))

    streams = mixed(np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
    return (mixed(mixed(values.view(np.uint64))[:, None] ^ streams[None, :]) >> np.uint64(11)) / 2.0**53


def poisson_draws(draws: np.ndarray, mean: int) -> np.ndarray:
    """Poisson counts with a whole-number ``mean`` from uniform draws, by inverting the distribution function."""
    reach = 12 * math.sqrt(mean) + 30
    low = max(0, int(mean - reach))
    k = np.arange(low + 1, int(mean + reach))
    logs = low * math.log(mean) - mean - math.lgamma(low + 1) + np.concatenate([[0.0], np.cumsum(np.log(mean / k))])
    cdf = np.cumsum(np.exp(logs))
    return low + np.searchsorted(cdf / cdf[-1], draws, side="right")


def bootstrap_means(df: DataFrame, value: str, replicates: int = 200, seed: int = 42) -> DataFrame:
    """Poisson-bootstrap means: ``replicate`` and the ``mean`` of a resample whose expected size is the table's.

    Each row counts a Poisson(1) number of times in a replicate, so n equal values together count a Poisson(n)
    number of times.  Weights are drawn once for each distinct value, and a task gives one sum for each replicate.
    A resample that happens to be empty has a null mean.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weight = np.zeros(replicates), np.zeros(replicates)
        for batch in batches:
            for start in range(0, batch.num_rows, 10_000):
                v, n = (x.to_numpy() for x in batch.slice(start, 10_000).columns)
                weights = uniform_draws(v, replicates, seed)
                for count in np.unique(n):
                    weights[n == count] = poisson_draws(weights[n == count], int(count))
                total += v @ weights
                weight += weights.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(replicates, dtype=np.int32)), pa.array(total), pa.array(weight)], ["replicate", "total", "weight"])

    parts = counts.sortWithinPartitions("v").mapInArrow(sums, "replicate int, total double, weight double")
    return parts.groupBy("replicate").agg(F.try_divide(F.sum("total"), F.sum("weight")).alias("mean"))
