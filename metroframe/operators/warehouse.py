"""Star-schema loading: dimensions with surrogate keys, facts, views and history.

Surrogate keys are a 64-bit hash of the full natural key (null-safe), and the
time key is ``year * 100 + month``.  A fact row can therefore compute its
dimension ids from its own columns: loading a fact is a map over the input
with no lookup join and no shuffle.  ``quality.key_constraints`` verifies
afterwards that every id has its dimension row and that no two keys collide.

Dimensions grow by insert-if-absent (existing rows win) and take their
attributes from the first input row of each key, by an explicit order.
Facts are replaced on every load, so reruns never duplicate them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroframe.functions.columns import month_name, natural_key_id, round_half_up, time_key
from metroframe.operators.ranges import valid_at
from metroframe.sources.tables import dealt
from metroframe.sources.warehouse import Warehouse

LOCATION_KEY = ["town", "block", "street_name", "flat_type", "storey_range"]
PROPERTY_KEY = ["flat_type", "flat_model", "lease_commence_year"]
VALID_MONTH = r"^\d{4}-(0?[1-9]|1[0-2])$"
# Region value the location dimension stores for every resale location.
DEFAULT_REGION = "Region"


@dataclass
class LoadResult:
    """Counts of one load step: input rows, facts written, and new dimension rows."""

    rows_in: int
    facts: int
    dims_added: dict


def first_by(df: DataFrame, key: list[str], order: list[str], attrs: list[str], many_keys: bool = False) -> DataFrame:
    """One row per key: the attributes of the first row by ``order``.

    ``min`` over a struct that leads with the order columns is a plain
    aggregate, so it combines map-side; a hot key never sorts in one task.
    The rows are dealt first, as Spark sorts those of a task to combine them.
    With ``many_keys``, a hash leads the key, so that this sort seldom compares texts.
    """
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(a) for a in attrs])).alias("_first")
    hashed = [F.xxhash64(*key)] if many_keys else []
    return dealt(df.select(*key, *order, *attrs)).groupBy(*hashed, *key).agg(packed).select(*key, *[F.col(f"_first.{a}").alias(a) for a in attrs])


def time_rows(months: DataFrame) -> DataFrame:
    """Time dimension rows for distinct (year, month) pairs."""
    full_date = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    return months.select(
        time_key("year", "month").alias("time_id"),
        full_date.alias("full_date"),
        F.col("year").cast("int").alias("year"),
        F.quarter(full_date).cast("int").alias("quarter"),
        F.col("month").cast("int").alias("month"),
        month_name("month").alias("month_name"),
        F.dayofweek(full_date).cast("int").alias("day_of_week"),
        F.dayofweek(full_date).isin(1, 7).alias("is_weekend"),
    )


def _resale_parts(raw: DataFrame) -> DataFrame:
    """Rows with a town, a flat type and a month from 1 to 12, and their year and month as numbers.

    One pattern decides on a row; its numbers are then cut out by position, as each load reads all rows several times.
    """
    ok = F.col("month").rlike(VALID_MONTH) & F.col("town").isNotNull() & F.col("flat_type").isNotNull()
    return (
        raw.where(ok)
        .withColumn("_y", F.substring("month", 1, 4).try_cast("int"))
        .withColumn("_m", F.substring("month", 6, 2).try_cast("int"))
        .withColumn("lease_commence_year", F.col("lease_commence_date").cast("int"))
    )


def resale_facts(accepted: DataFrame) -> DataFrame:
    """Sales fact rows of accepted resale rows, ids computed from the natural keys."""
    area = F.col("floor_area_sqm")
    per_sqm = (
        F.when(F.col("resale_price").isNull(), F.lit(None).cast("double"))
        .when(area.isNull() | (area <= 0), F.lit(0.0))
        .otherwise(round_half_up(F.col("resale_price") / area, 2))
    )
    return accepted.select(
        F.col("record_id").cast("long").alias("record_id"),
        time_key("_y", "_m").alias("time_id"),
        natural_key_id(PROPERTY_KEY).alias("property_type_id"),
        natural_key_id(LOCATION_KEY).alias("location_id"),
        F.col("resale_price").cast("double").alias("resale_price"),
        per_sqm.alias("price_per_sqm"),
    )


def load_resale(raw: DataFrame, wh: Warehouse) -> LoadResult:
    """Land raw resales and load time, property type, location and the sales fact."""
    rows_in = wh.write(raw, "raw_resale", mode="overwrite")
    accepted = _resale_parts(wh.read("raw_resale"))

    months = accepted.select(F.col("_y").alias("year"), F.col("_m").alias("month")).distinct()
    added_time = wh.append_missing(time_rows(months), "dim_time", ["time_id"])

    props = first_by(accepted, PROPERTY_KEY, ["record_id"], ["remaining_lease"])
    props = props.select(natural_key_id(PROPERTY_KEY).alias("property_type_id"), *PROPERTY_KEY, "remaining_lease")
    added_prop = wh.append_missing(props, "dim_property_type", ["property_type_id"])

    locs = first_by(accepted, LOCATION_KEY, ["record_id"], ["floor_area_sqm"], many_keys=True)
    locs = locs.select(
        natural_key_id(LOCATION_KEY).alias("location_id"),
        *LOCATION_KEY,
        "floor_area_sqm",
        F.col("town").alias("planning_area"),
        F.lit(DEFAULT_REGION).alias("region"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
    )
    added_loc = wh.append_missing(locs, "dim_location", ["location_id"])

    facts = wh.write(resale_facts(accepted), "fact_hdb_transactions", mode="overwrite")
    return LoadResult(rows_in, facts, {"dim_time": added_time, "dim_property_type": added_prop, "dim_location": added_loc})


STATION_ATTRS = ["station_name", "line_name", "line_color", "latitude", "longitude", "opening_year", "is_interchange"]


def load_transit(raw: DataFrame, wh: Warehouse, order_col: str = "_file_order") -> LoadResult:
    """Load the station dimension, missing months and the usage fact.

    ``raw`` carries ``order_col``, the file position; a station keeps the
    attributes of its first row in file order.
    """
    rows_in = raw.count()
    accepted = raw.where(F.col("station_code").isNotNull() & F.col("month").between(1, 12))

    stations = first_by(accepted, ["station_code"], [order_col], STATION_ATTRS)
    stations = stations.select(natural_key_id(["station_code"]).alias("station_id"), "station_code", *STATION_ATTRS)
    added_station = wh.append_missing(stations, "dim_transport_station", ["station_id"])

    months = accepted.select("year", "month").distinct()
    added_time = wh.append_missing(time_rows(months), "dim_time", ["time_id"])

    trips = F.when(F.col("tap_in_count").isNotNull() & F.col("tap_out_count").isNotNull(),
                   F.col("tap_in_count") + F.col("tap_out_count"))
    fact = accepted.select(
        "station_code",
        natural_key_id(["station_code"]).alias("station_id"),
        time_key("year", "month").alias("time_id"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("tap_in_count").cast("long").alias("tap_in_count"),
        F.col("tap_out_count").cast("long").alias("tap_out_count"),
        trips.cast("long").alias("total_trips"),
        F.col("peak_hour_pct").cast("double").alias("peak_hour_pct"),
    )
    facts = wh.write(fact, "fact_transport_usage", mode="overwrite")
    return LoadResult(rows_in, facts, {"dim_transport_station": added_station, "dim_time": added_time})


SCHOOL_ATTRS = ["school_type", "zone", "cluster", "address", "postal_code", "latitude", "longitude"]


def load_schools(raw: DataFrame, wh: Warehouse, order_col: str = "_file_order") -> LoadResult:
    """Load the school dimension (keyed by exact name) and the yearly enrolment fact."""
    rows_in = raw.count()
    named = raw.where(F.col("school_name").isNotNull())
    schools = first_by(named, ["school_name"], [order_col], SCHOOL_ATTRS)
    schools = schools.select(natural_key_id(["school_name"]).alias("school_id"), "school_name", *SCHOOL_ATTRS)
    added = wh.append_missing(schools, "dim_school", ["school_id"])
    fact = named.select(
        natural_key_id(["school_name"]).alias("school_id"),
        "school_name",
        F.col("year").cast("int").alias("year"),
        "level",
        F.col("enrollment_count").cast("long").alias("enrollment_count"),
        F.col("num_classes").cast("int").alias("num_classes"),
        F.col("avg_class_size").cast("double").alias("avg_class_size"),
    )
    facts = wh.write(fact, "fact_school_enrollment", mode="overwrite")
    return LoadResult(rows_in, facts, {"dim_school": added})


POPULATION_TYPES = [("planning_area", "string"), ("year", "int"), ("age_group", "string"), ("gender", "string"),
                    ("population_count", "bigint"), ("density_per_sqkm", "double")]
ENERGY_TYPES = [("year", "int"), ("month", "int"), ("sector", "string"), ("energy_type", "string"),
                ("consumption_gwh", "double"), ("cost_million_sgd", "double"), ("carbon_emission_tonnes", "double")]


def typed(raw: DataFrame, types: list[tuple[str, str]], nan_as_null: bool = False) -> DataFrame:
    """Cast columns to their fact types; optionally NaN to null in floating columns."""
    cols = []
    for name, t in types:
        c = F.col(name).cast(t)
        if nan_as_null and t == "double":
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(name))
    return raw.select(*cols)


def append_fact(rows: DataFrame, wh: Warehouse, table: str) -> LoadResult:
    """Append typed rows to a fact table with no dimensions."""
    n = wh.write(rows, table, mode="append")
    return LoadResult(n, n, {})


FEEDBACK_COLUMNS = ["feedback_id", "module_name", "rating", "comment", "submitted_at"]


def feedback_checked(raw: DataFrame) -> DataFrame:
    """Feedback rows with an ``accepted`` flag and the reason for rejection."""
    no_module = F.col("module_name").isNull() | (F.col("module_name") == "")
    bad_rating = F.col("rating").isNull() | ~F.col("rating").between(1, 5)
    reason = F.when(no_module, F.lit("module_name is required")).when(bad_rating, F.lit("rating must be 1-5"))
    return raw.select(*FEEDBACK_COLUMNS).withColumn("reason", reason).select(
        *FEEDBACK_COLUMNS, F.col("reason").isNull().alias("accepted"), "reason"
    )


def load_feedback(raw: DataFrame, wh: Warehouse) -> LoadResult:
    """Append accepted feedback; rejected rows go to a quarantine table with their reason."""
    checked = feedback_checked(raw)
    accepted = wh.write(checked.where("accepted").select(*FEEDBACK_COLUMNS), "user_feedback", mode="append")
    rejected = wh.write(checked.where("NOT accepted"), "user_feedback_rejected", mode="append")
    return LoadResult(accepted + rejected, accepted, {"user_feedback_rejected": rejected})


def sales_star_view(wh: Warehouse) -> DataFrame:
    """The sales fact with its location, time and property type attributes (inner joins on ids).

    Dimensions are small next to the fact; the planner broadcasts them when
    their measured size is under the broadcast threshold and sort-merges
    otherwise.
    """
    fact = wh.read("fact_hdb_transactions")
    loc = wh.read("dim_location").select("location_id", *LOCATION_KEY)
    tim = wh.read("dim_time").select("time_id", "full_date", "year", "month", "month_name")
    prop = wh.read("dim_property_type").select("property_type_id", "flat_model", "lease_commence_year")
    joined = fact.join(loc, "location_id").join(tim, "time_id").join(prop, "property_type_id")
    return joined.select(
        "record_id", "town", "block", "street_name", "flat_type", "storey_range", "full_date", "year", "month",
        "month_name", "flat_model", "lease_commence_year", "resale_price", "price_per_sqm",
    )


def usage_star_view(wh: Warehouse) -> DataFrame:
    """The usage fact with its station and time attributes."""
    fact = wh.read("fact_transport_usage").drop("station_code", "year", "month")
    st = wh.read("dim_transport_station").select("station_id", "station_name", "station_code", "line_name")
    tim = wh.read("dim_time").select("time_id", "year", "month", "month_name")
    return fact.join(st, "station_id").join(tim, "time_id").select(
        "station_name", "station_code", "line_name", "year", "month", "month_name",
        "tap_in_count", "tap_out_count", "total_trips", "peak_hour_pct",
    )


def star_aggregate(wh: Warehouse) -> DataFrame:
    """Sales by town and year from the star: count, mean, lowest, highest price, mean price per m2."""
    fact = wh.read("fact_hdb_transactions")
    loc = wh.read("dim_location").select("location_id", "town")
    tim = wh.read("dim_time").select("time_id", "year")
    joined = fact.join(loc, "location_id").join(tim, "time_id")
    return joined.groupBy("town", "year").agg(
        F.count(F.lit(1)).alias("txn_count"),
        round_half_up(F.avg(F.col("resale_price").cast("decimal(28,10)")), 2).cast("double").alias("avg_price"),
        F.min("resale_price").alias("min_price"),
        F.max("resale_price").alias("max_price"),
        round_half_up(F.avg(F.col("price_per_sqm").cast("decimal(28,10)")), 2).cast("double").alias("avg_price_per_sqm"),
    )


# --- slowly changing dimensions ------------------------------------------

SCD_ATTRS = ["station_name", "line_name", "line_color"]


def _monthly_attributes(usage: DataFrame) -> DataFrame:
    """One attribute set (``a``) for each station and month (``year * 100 + month``): the smallest, nulls before text."""
    known = usage.where(F.col("station_code").isNotNull() & F.col("month").between(1, 12))
    period = (F.col("year") * 100 + F.col("month")).cast("int").alias("period")
    return known.groupBy("station_code", period).agg(F.min(F.struct(*SCD_ATTRS)).alias("a"))


def _versions(monthly: DataFrame) -> DataFrame:
    """Consecutive months of a station with equal attributes as one version."""
    by_time = Window.partitionBy("station_code").orderBy("period")
    before = F.lag("a").over(by_time)
    changes = monthly.withColumn("_new", (before.isNull() | ~before.eqNullSafe(F.col("a"))).cast("int"))
    numbered = changes.withColumn("_version", F.sum("_new").over(by_time))
    versions = numbered.groupBy("station_code", "_version").agg(F.first("a").alias("a"), F.array_sort(F.collect_list("period")).alias("months"))
    first = F.get("months", F.lit(0))
    versions = versions.withColumn("valid_from", F.make_date(F.floor(first / 100).cast("int"), first % 100, F.lit(1)))
    by_start = Window.partitionBy("station_code").orderBy("valid_from")
    return versions.select(
        "station_code", *[F.col(f"a.{c}").alias(c) for c in SCD_ATTRS], "valid_from",
        F.lead("valid_from").over(by_start).alias("valid_to"),
        F.lead("valid_from").over(by_start).isNull().alias("is_current"),
        F.lag("a.station_name").over(by_start).alias("previous_name"), "months",
    )


def station_versions(usage: DataFrame) -> DataFrame:
    """Type 2 history of station attributes from monthly rows.

    Per code and month the smallest attribute set wins; consecutive months
    with equal attributes form one version, which lists its ``months``.
    Windows are partitioned by station code after reducing to one row per
    station-month.  Rows with a month outside 1-12 are left out.
    """
    return _versions(_monthly_attributes(usage))


def merge_history(history: DataFrame | None, usage: DataFrame) -> DataFrame:
    """Merge new months into an existing type 2 history, closing changed versions.

    The history knows which months each version covers, so late months may
    split a version or join two, and the result is that of a full rebuild.
    A rerun with the same input changes nothing.
    """
    fresh = _monthly_attributes(usage)
    if history is None:
        return _versions(fresh)
    known = history.select("station_code", F.explode("months").alias("period"), F.struct(*SCD_ATTRS).alias("a"))
    return _versions(known.unionByName(fresh).groupBy("station_code", "period").agg(F.min("a").alias("a")))


def usage_as_of(wh: Warehouse, history: DataFrame) -> DataFrame:
    """The usage fact with the station's name, line and colour as they were in its month."""
    fact = wh.read("fact_transport_usage").select("station_code", "year", "month", "total_trips", F.make_date("year", "month", F.lit(1)).alias("first_day"))
    return valid_at(fact, history.select("station_code", *SCD_ATTRS, "valid_from", "valid_to"), "station_code", "first_day").select(
        "station_code", "year", "month", *SCD_ATTRS, "valid_from", "total_trips")


def as_of(history: DataFrame, date) -> DataFrame:
    """Rows of a type 2 history valid on ``date`` (current rows when ``date`` is None)."""
    if date is None:
        kept = history.where("is_current")
    else:
        d = F.lit(date).cast("date")
        kept = history.where((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (F.col("valid_to") > d)))
    return kept.select("station_code", *SCD_ATTRS, "valid_from")
