"""Aggregations and marts over the raw resale, transit and energy tables.

Every mart is one hash aggregation with map-side partial aggregation, so a hot
group key (one town may hold a large share of all sales) is combined inside
each task before the shuffle and never lands whole in one task.

Money and energy sums are taken over decimals so the result does not depend on
how rows are split into partitions; means are rounded with the same rule
(half away from zero, or half to even where the staging asset uses it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroframe.functions.columns import nan_to_null, round_half_even, round_half_up

SUM_TYPE = "decimal(28,10)"


def exact_mean(c: str | F.Column) -> F.Column:
    """Mean over decimals: the rounding of a mean that lands on a half does not depend on summation order."""
    return F.avg((F.col(c) if isinstance(c, str) else c).cast(SUM_TYPE))


def _rounded_mean(c, scale: int, rnd) -> F.Column:
    return rnd(exact_mean(c), scale).cast("double")


def _price_measures(price: str, area: str, rnd) -> list:
    return [
        _rounded_mean(price, 2, rnd).alias("avg_price"),
        rnd(F.min(price), 2).alias("min_price"),
        rnd(F.max(price), 2).alias("max_price"),
        _rounded_mean(area, 2, rnd).alias("avg_area"),
    ]


def monthly_price_stats(resale: DataFrame) -> DataFrame:
    """Per month, town and flat type: sales, mean, lowest and highest price, mean area."""
    return resale.groupBy("month", "town", "flat_type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        *_price_measures("resale_price", "floor_area_sqm", round_half_up),
    )


MONTHLY_PRICE_STATS_SQL = """
SELECT month, town, flat_type, count(*) AS txn_count,
       round(avg(resale_price::DECIMAL(28,10))::DECIMAL(38,9), 2)::DOUBLE AS avg_price,
       round(min(resale_price)::DECIMAL(38,9), 2)::DOUBLE AS min_price,
       round(max(resale_price)::DECIMAL(38,9), 2)::DOUBLE AS max_price,
       round(avg(floor_area_sqm::DECIMAL(28,10))::DECIMAL(38,9), 2)::DOUBLE AS avg_area
FROM resale_raw GROUP BY month, town, flat_type
"""


def town_summary(resale: DataFrame) -> DataFrame:
    """Per town: A1's measures and the mean of per-sale price per square metre."""
    ratio = F.when(
        F.col("resale_price").isNotNull() & F.col("floor_area_sqm").isNotNull() & (F.col("floor_area_sqm") != 0),
        F.col("resale_price") / F.col("floor_area_sqm"),
    )
    return resale.groupBy("town").agg(
        F.count(F.lit(1)).alias("total_txns"),
        *_price_measures("resale_price", "floor_area_sqm", round_half_up),
        _rounded_mean(ratio, 2, round_half_up).alias("price_per_sqm"),
    )


TOWN_SUMMARY_SQL = """
SELECT town, count(*) AS total_txns,
       round(avg(resale_price::DECIMAL(28,10))::DECIMAL(38,9), 2)::DOUBLE AS avg_price,
       round(min(resale_price)::DECIMAL(38,9), 2)::DOUBLE AS min_price,
       round(max(resale_price)::DECIMAL(38,9), 2)::DOUBLE AS max_price,
       round(avg(floor_area_sqm::DECIMAL(28,10))::DECIMAL(38,9), 2)::DOUBLE AS avg_area,
       round(avg((resale_price / NULLIF(floor_area_sqm, 0))::DECIMAL(28,10))::DECIMAL(38,9), 2)::DOUBLE AS price_per_sqm
FROM resale_raw GROUP BY town
"""


def town_type_stats(resale: DataFrame) -> DataFrame:
    """Staging asset: per non-null town and flat type, priced sales and price measures, ties to even."""
    return (
        resale.where(F.col("town").isNotNull() & F.col("flat_type").isNotNull())
        .groupBy("town", "flat_type")
        .agg(
            F.count("resale_price").alias("txn_count"),
            *_price_measures("resale_price", "floor_area_sqm", round_half_even),
        )
    )


TOWN_TYPE_STATS_SQL = """
SELECT town, flat_type, count(resale_price) AS txn_count,
       round_even(avg(resale_price::DECIMAL(28,10))::DECIMAL(38,9), 2)::DOUBLE AS avg_price,
       round_even(min(resale_price)::DECIMAL(38,9), 2)::DOUBLE AS min_price,
       round_even(max(resale_price)::DECIMAL(38,9), 2)::DOUBLE AS max_price,
       round_even(avg(floor_area_sqm::DECIMAL(28,10))::DECIMAL(38,9), 2)::DOUBLE AS avg_area
FROM resale_raw WHERE town IS NOT NULL AND flat_type IS NOT NULL GROUP BY town, flat_type
"""


def _trips(tap_in: str = "tap_in_count", tap_out: str = "tap_out_count") -> F.Column:
    return F.when(F.col(tap_in).isNotNull() & F.col(tap_out).isNotNull(), F.col(tap_in) + F.col(tap_out))


def line_summary(usage: DataFrame) -> DataFrame:
    """Per line and colour: distinct stations, tap totals and mean peak-hour share."""
    return usage.groupBy("line_name", "line_color").agg(
        F.count_distinct("station_code").alias("station_count"),
        F.sum("tap_in_count").alias("total_tap_in"),
        F.sum("tap_out_count").alias("total_tap_out"),
        F.sum(_trips()).alias("total_ridership"),
        _rounded_mean("peak_hour_pct", 3, round_half_up).alias("avg_peak_pct"),
    )


LINE_SUMMARY_SQL = """
SELECT line_name, line_color, count(DISTINCT station_code) AS station_count,
       sum(tap_in_count)::BIGINT AS total_tap_in, sum(tap_out_count)::BIGINT AS total_tap_out,
       sum(tap_in_count + tap_out_count)::BIGINT AS total_ridership,
       round(avg(peak_hour_pct::DECIMAL(28,10))::DECIMAL(38,9), 3)::DOUBLE AS avg_peak_pct
FROM transit_usage_raw GROUP BY line_name, line_color
"""


def _energy_sums(rnd) -> list:
    out = []
    for src, name in (("consumption_gwh", "total_gwh"), ("cost_million_sgd", "total_cost"),
                      ("carbon_emission_tonnes", "total_carbon")):
        out.append(rnd(F.sum(nan_to_null(src).cast(SUM_TYPE)), 2).cast("double").alias(name))
    return out


def energy_yearly(energy: DataFrame) -> DataFrame:
    """Per year, sector and energy type: total consumption, cost and carbon (NaN as null)."""
    return energy.groupBy("year", "sector", "energy_type").agg(*_energy_sums(round_half_up))


ENERGY_YEARLY_SQL = """
SELECT year, sector, energy_type,
       round(sum(CASE WHEN isnan(consumption_gwh) THEN NULL ELSE consumption_gwh END::DECIMAL(28,10)), 2)::DOUBLE AS total_gwh,
       round(sum(CASE WHEN isnan(cost_million_sgd) THEN NULL ELSE cost_million_sgd END::DECIMAL(28,10)), 2)::DOUBLE AS total_cost,
       round(sum(CASE WHEN isnan(carbon_emission_tonnes) THEN NULL ELSE carbon_emission_tonnes END::DECIMAL(28,10)), 2)::DOUBLE AS total_carbon
FROM energy_raw GROUP BY year, sector, energy_type
"""


def energy_trends(energy: DataFrame) -> DataFrame:
    """Staging asset: per non-null year and sector, totals (0 when empty), ties to even."""
    sums = []
    for src, name in (("consumption_gwh", "total_gwh"), ("cost_million_sgd", "total_cost"),
                      ("carbon_emission_tonnes", "total_carbon")):
        total = F.coalesce(F.sum(nan_to_null(src).cast(SUM_TYPE)), F.lit(0).cast(SUM_TYPE))
        sums.append(round_half_even(total, 2).cast("double").alias(name))
    return (
        energy.where(F.col("year").isNotNull() & F.col("sector").isNotNull())
        .groupBy("year", "sector")
        .agg(*sums)
    )


ENERGY_TRENDS_SQL = """
SELECT year, sector,
       round_even(coalesce(sum(CASE WHEN isnan(consumption_gwh) THEN NULL ELSE consumption_gwh END::DECIMAL(28,10)), 0), 2)::DOUBLE AS total_gwh,
       round_even(coalesce(sum(CASE WHEN isnan(cost_million_sgd) THEN NULL ELSE cost_million_sgd END::DECIMAL(28,10)), 0), 2)::DOUBLE AS total_cost,
       round_even(coalesce(sum(CASE WHEN isnan(carbon_emission_tonnes) THEN NULL ELSE carbon_emission_tonnes END::DECIMAL(28,10)), 0), 2)::DOUBLE AS total_carbon
FROM energy_raw WHERE year IS NOT NULL AND sector IS NOT NULL GROUP BY year, sector
"""


def price_index(town_type: DataFrame) -> DataFrame:
    """Per town: unweighted mean of flat-type mean prices, total sales, index against the dearest town.

    Takes the output of ``town_type_stats``.  The dearest town's mean is a
    scalar subquery over the (small) per-town result, computed once.
    """
    per_town = town_type.groupBy("town").agg(
        F.avg("avg_price").alias("avg_price"),
        F.sum("txn_count").alias("total_txns"),
    )
    top = per_town.agg(F.max("avg_price")).scalar()
    return per_town.select(
        "town", "avg_price", "total_txns",
        round_half_even(F.col("avg_price") / F.lit(top) * 100, 1).alias("price_index"),
    )


PRICE_INDEX_SQL = """
WITH tt AS (
  SELECT town, flat_type, count(resale_price) AS txn_count,
         round_even(avg(resale_price::DECIMAL(28,10))::DECIMAL(38,9), 2)::DOUBLE AS avg_price
  FROM resale_raw WHERE town IS NOT NULL AND flat_type IS NOT NULL GROUP BY town, flat_type),
pt AS (SELECT town, avg(avg_price) AS avg_price, sum(txn_count)::BIGINT AS total_txns FROM tt GROUP BY town)
SELECT town, avg_price, total_txns,
       round_even((avg_price / (SELECT max(avg_price) FROM pt) * 100)::DECIMAL(38,9), 1)::DOUBLE AS price_index
FROM pt
"""


def rank_desc(df: DataFrame, value: str, name: str = "rank", buckets: int = 64) -> DataFrame:
    """SQL ``RANK()`` by ``value`` descending (nulls last, sharing one rank) without a global window.

    Rows are split into value ranges by sketch quantile boundaries; a rank
    is the number of rows in higher ranges (a table of ``buckets`` totals)
    plus the rank inside its own range.
    """
    v = F.col(value)
    cuts = df.agg(F.percentile_approx(v, [i / buckets for i in range(1, buckets)], 1000)).first()[0] or []
    edges = F.array(*[F.lit(c) for c in sorted(set(cuts))]) if cuts else F.array().cast(f"array<{df.schema[value].dataType.simpleString()}>")
    bucketed = df.withColumn("_b", F.when(v.isNull(), F.lit(buckets + 1)).otherwise(F.size(F.filter(edges, lambda c: c > v))))
    totals = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_t"))
    offsets = totals.select("_b", F.coalesce(F.sum("_t").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    inside = F.rank().over(Window.partitionBy("_b").orderBy(v.desc_nulls_last()))
    return (bucketed.withColumn("_in", inside).join(F.broadcast(offsets), "_b")
            .withColumn(name, (F.col("_off") + F.col("_in")).cast("int")).drop("_b", "_in", "_off"))


def station_rank(usage: DataFrame) -> DataFrame:
    """Stations ranked by total trips, highest first, gaps after ties, null totals last."""
    totals = usage.groupBy("station_name", "station_code", "line_name").agg(F.sum(_trips()).alias("total_trips"))
    return rank_desc(totals, "total_trips").select("station_name", "station_code", "line_name", "total_trips", "rank")


STATION_RANK_SQL = """
WITH t AS (
  SELECT station_name, station_code, line_name, sum(tap_in_count + tap_out_count)::BIGINT AS total_trips
  FROM transit_usage_raw GROUP BY station_name, station_code, line_name)
SELECT station_name, station_code, line_name, total_trips,
       CAST(rank() OVER (ORDER BY total_trips DESC NULLS LAST) AS INTEGER) AS rank
FROM t
"""


def group_having(resale: DataFrame, min_count: int = 1000) -> DataFrame:
    """Towns with more than ``min_count`` sales, with the count and mean price."""
    return (
        resale.groupBy("town")
        .agg(F.count(F.lit(1)).alias("txn_count"), _rounded_mean("resale_price", 2, round_half_up).alias("avg_price"))
        .where(F.col("txn_count") > min_count)
    )


GROUP_HAVING_SQL = """
SELECT town, count(*) AS txn_count, round(avg(resale_price::DECIMAL(28,10))::DECIMAL(38,9), 2)::DOUBLE AS avg_price
FROM resale_raw GROUP BY town HAVING count(*) > 1000
"""


def rank_in_group(resale: DataFrame, buckets: int = 64) -> DataFrame:
    """Each sale's price rank within its town, beside the town's mean price.

    Rank is 1 + the number of sales in the town with a strictly higher price
    (null prices after all others).  It is computed on distinct (town, price)
    pairs: each town's distinct prices are split into ``buckets`` ranges by
    sketch quantile boundaries, ranked inside their range, and offset by the
    counts of the higher ranges.  The result is exact, and a town holding a
    large share of the sales spreads over many tasks; the ranks are joined
    back on both keys.
    """
    pairs = resale.groupBy("town", "resale_price").agg(F.count(F.lit(1)).alias("_n"))
    cuts = (pairs.where(F.col("resale_price").isNotNull()).groupBy("town")
            .agg(F.percentile_approx("resale_price", [i / buckets for i in range(1, buckets)], 1000).alias("_cuts"))
            .withColumnRenamed("town", "_ctown"))
    price = F.col("resale_price")
    higher_cuts = F.size(F.filter(F.array_distinct(F.col("_cuts")), lambda c: c > price))
    bucketed = pairs.join(cuts, pairs["town"].eqNullSafe(cuts["_ctown"]), "left").select(
        "town", "resale_price", "_n",
        F.when(price.isNull(), F.lit(buckets + 1)).otherwise(F.coalesce(higher_cuts, F.lit(0))).alias("_b"))
    totals = bucketed.groupBy("town", "_b").agg(F.sum("_n").alias("_t"))
    offsets = totals.select("town", "_b", F.coalesce(F.sum("_t").over(
        Window.partitionBy("town").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("town", "_b").orderBy(F.col("resale_price").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = bucketed.select("town", "resale_price", "_b", F.coalesce(F.sum("_n").over(inside), F.lit(0)).alias("_in"))
    ranks = ranked.join(offsets, [ranked["town"].eqNullSafe(offsets["town"]), ranked["_b"] == offsets["_b"]]).select(
        ranked["town"].alias("_town"), F.col("resale_price").alias("_price"),
        (F.col("_off") + F.col("_in") + 1).cast("int").alias("price_rank"))
    means = resale.groupBy("town").agg(F.avg("resale_price").alias("town_avg")).withColumnRenamed("town", "_mtown")
    rows = resale.select("record_id", "town", "resale_price")
    joined = rows.join(
        ranks, rows["town"].eqNullSafe(ranks["_town"]) & rows["resale_price"].eqNullSafe(ranks["_price"])
    ).join(means, rows["town"].eqNullSafe(means["_mtown"]))
    return joined.select("record_id", "town", "resale_price", "price_rank", "town_avg")


RANK_IN_GROUP_SQL = """
SELECT record_id, town, resale_price,
       CAST(rank() OVER (PARTITION BY town ORDER BY resale_price DESC NULLS LAST) AS INTEGER) AS price_rank,
       avg(resale_price) OVER (PARTITION BY town) AS town_avg
FROM resale_raw
"""


def above_average(resale: DataFrame) -> DataFrame:
    """Sales priced strictly above the mean of all prices (an uncorrelated scalar subquery)."""
    overall = resale.agg(F.avg("resale_price")).scalar()
    return resale.where(F.col("resale_price") > F.lit(overall)).select(
        "record_id", "town", "flat_type", "resale_price"
    )


ABOVE_AVERAGE_SQL = """
SELECT record_id, town, flat_type, resale_price FROM resale_raw
WHERE resale_price > (SELECT avg(resale_price) FROM resale_raw)
"""


def group_vs_overall(resale: DataFrame) -> DataFrame:
    """Each town's mean price beside the overall mean and their difference."""
    overall = resale.agg(F.avg("resale_price")).scalar()
    per_town = resale.groupBy("town").agg(F.avg("resale_price").alias("_avg"))
    return per_town.select(
        "town",
        round_half_up(F.col("_avg"), 2).alias("town_avg"),
        round_half_up(F.lit(overall), 2).alias("overall_avg"),
        round_half_up(F.col("_avg") - F.lit(overall), 2).alias("diff"),
    )


GROUP_VS_OVERALL_SQL = """
WITH o AS (SELECT avg(resale_price) AS ov FROM resale_raw),
t AS (SELECT town, avg(resale_price) AS ta FROM resale_raw GROUP BY town)
SELECT town, round(ta::DECIMAL(38,9), 2)::DOUBLE AS town_avg, round(ov::DECIMAL(38,9), 2)::DOUBLE AS overall_avg,
       round((ta - ov)::DECIMAL(38,9), 2)::DOUBLE AS diff
FROM t, o
"""


def top_groups(df: DataFrame, category: str = "town", value: str = "resale_price", n: int = 20) -> DataFrame:
    """The ``n`` categories with the highest mean value, ties by category; rank 1..n."""
    means = (
        df.where(F.col(category).isNotNull())
        .groupBy(category)
        .agg(F.avg(value).alias("mean_value"))
        .where(F.col("mean_value").isNotNull())
    )
    top = means.orderBy(F.col("mean_value").desc(), F.col(category).asc()).limit(n)
    w = Window.orderBy(F.col("mean_value").desc(), F.col(category).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), category, "mean_value")


TOP_GROUPS_SQL = """
WITH m AS (SELECT town, avg(resale_price) AS mean_value FROM resale_raw
           WHERE town IS NOT NULL AND resale_price IS NOT NULL GROUP BY town)
SELECT CAST(row_number() OVER (ORDER BY mean_value DESC, town ASC) AS INTEGER) AS rank, town, mean_value
FROM m ORDER BY mean_value DESC, town ASC LIMIT 20
"""


def filtered_group_mean(energy: DataFrame, since_year: int = 2022) -> DataFrame:
    """Filter, then the true count and mean of consumption per sector (not a mean of partial means)."""
    kept = energy.where((F.col("year") >= since_year) & nan_to_null("consumption_gwh").isNotNull())
    return kept.groupBy("sector").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("consumption_gwh").alias("mean_gwh"),
    )


FILTERED_GROUP_MEAN_SQL = """
SELECT sector, count(*) AS count, avg(consumption_gwh) AS mean_gwh FROM energy_raw
WHERE year >= 2022 AND consumption_gwh IS NOT NULL AND NOT isnan(consumption_gwh)
GROUP BY sector
"""


def pivot_mean(df: DataFrame, row_key: str, column_key: str, value: str, columns: list | None = None) -> DataFrame:
    """Mean of ``value`` by ``row_key`` (rows) and ``column_key`` (columns).

    Passing the column values avoids the extra job Spark runs to find them.
    """
    return df.groupBy(row_key).pivot(column_key, columns).agg(F.avg(value))


def latest_rows(df: DataFrame, order: list[str], n: int | None = None) -> DataFrame:
    """Rows newest first by ``order`` (all descending); the first ``n`` when given.

    An ordered limit keeps ``n`` rows per task before merging.
    """
    ordered = df.orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return ordered if n is None else ordered.limit(n)


CHILDREN = ["0-4", "5-9", "10-14"]
SENIORS = ["65-69", "70-74", "75-79", "80-84", "85+"]


def population_profile(counts: DataFrame) -> DataFrame:
    """Population of each planning area and year, its change since the year before, and the shares of children and seniors.

    Repeated rows count once.  The change is null where the year before is missing.
    """
    people = F.col("population_count")
    areas = counts.distinct().groupBy("planning_area", "year").agg(
        F.sum(people).alias("population"), *[F.coalesce(F.sum(F.when(F.col("age_group").isin(ages), people)), F.lit(0)).alias(name)
                                             for name, ages in (("children", CHILDREN), ("seniors", SENIORS))])
    # An area has one row for each year here.
    years = Window.partitionBy("planning_area").orderBy("year")
    before = F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("population").over(years))
    total = F.nullif(F.col("population"), F.lit(0))
    return areas.select("planning_area", "year", "population", (F.col("population") - before).alias("change"),
                        (F.col("children") / total).alias("children_share"), (F.col("seniors") / total).alias("seniors_share"))


POPULATION_PROFILE_SQL = """
WITH a AS (SELECT planning_area, year, sum(population_count)::BIGINT AS population,
                  coalesce(sum(population_count) FILTER (WHERE age_group IN ('0-4', '5-9', '10-14')), 0) AS children,
                  coalesce(sum(population_count) FILTER (WHERE age_group IN ('65-69', '70-74', '75-79', '80-84', '85+')), 0) AS seniors
           FROM (SELECT DISTINCT * FROM population_raw) GROUP BY ALL)
SELECT a.planning_area, a.year, a.population, (a.population - b.population)::BIGINT AS change, a.children / nullif(a.population, 0) AS children_share,
       a.seniors / nullif(a.population, 0) AS seniors_share
FROM a LEFT JOIN a b ON b.planning_area = a.planning_area AND b.year = a.year - 1
"""
