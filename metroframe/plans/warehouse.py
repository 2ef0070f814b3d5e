"""Warehouse queries: load the star schema from a data folder, then read views and reports.

Each query writes into a fresh run folder under the session's shared folder,
so a run only ever replaces tables it made itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.operators import quality
from metroframe.operators import warehouse as w
from metroframe.operators.marts import latest_rows
from metroframe.plans.steps import Step, run_steps
from metroframe.session import run_dir
from metroframe.sources.tables import read_in_file_order, read_table
from metroframe.sources.warehouse import Warehouse

# Columns each raw table must always fill, by table.
REQUIRED_COLUMNS = {
    "resale_raw": ["record_id", "town", "flat_type"],
    "transit_usage_raw": ["month", "station_code", "year"],
    "population_raw": ["age_group", "planning_area", "year"],
    "school_raw": ["level", "school_name", "year"],
    "energy_raw": ["energy_type", "meter_id", "month", "reading_id", "year"],
}


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, run_dir(spark, label))


def _load_resale(spark, folder, wh):
    return w.load_resale(read_table(spark, folder, "resale_raw"), wh)


def _load_transit(spark, folder, wh):
    return w.load_transit(read_in_file_order(spark, folder, "transit_usage_raw"), wh)


def resale_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load resales into the star and return the sales fact."""
    wh = new_warehouse(spark, "resale_load")
    _load_resale(spark, folder, wh)
    return wh.read("fact_hdb_transactions")


def transit_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load tap counts into the station dimension and the usage fact; return the fact."""
    wh = new_warehouse(spark, "transit_load")
    _load_transit(spark, folder, wh)
    return wh.read("fact_transport_usage")


def school_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load schools into the school dimension and the enrolment fact; return the fact."""
    wh = new_warehouse(spark, "school_load")
    w.load_schools(read_in_file_order(spark, folder, "school_raw"), wh)
    return wh.read("fact_school_enrollment").select(
        "school_id", "school_name", "year", "level", "enrollment_count", "num_classes", "avg_class_size"
    )


def population_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append typed population rows to the population fact; return the fact."""
    wh = new_warehouse(spark, "population_load")
    w.append_fact(w.typed(read_table(spark, folder, "population_raw"), w.POPULATION_TYPES), wh, "fact_population")
    return wh.read("fact_population")


def energy_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append typed energy readings (NaN as null) to the energy fact; return the fact."""
    wh = new_warehouse(spark, "energy_load")
    w.append_fact(w.typed(read_table(spark, folder, "energy_raw"), w.ENERGY_TYPES, nan_as_null=True), wh, "fact_energy")
    return wh.read("fact_energy")


def feedback_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append accepted feedback, quarantine the rest; return every row with its verdict."""
    wh = new_warehouse(spark, "feedback_load")
    raw = read_table(spark, folder, "feedback_raw")
    w.load_feedback(raw, wh)
    return w.feedback_checked(raw)


def validation_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Integrity checks of the raw tables plus the resale rules."""
    loaders = {t: (lambda t=t: read_table(spark, folder, t)) for t in REQUIRED_COLUMNS}
    return quality.validation_suite(spark, loaders, REQUIRED_COLUMNS, {"resale_raw": quality.resale_domain_rules})


def warehouse_run(spark: SparkSession, folder: str) -> DataFrame:
    """Full load in order, then validation; one logged row per step."""
    wh = new_warehouse(spark, "warehouse_run")
    return run_warehouse(spark, folder, wh).select("step_order", "step_name", "status", "rows_processed", "error_message")


def pipeline_history(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The newest ``n`` run-log rows after a full warehouse run, newest first."""
    wh = new_warehouse(spark, "pipeline_history")
    run_warehouse(spark, folder, wh)
    return latest_rows(wh.read("pipeline_runs"), ["finished_at", "step_order"], n)


def run_warehouse(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Run the warehouse load steps into ``wh`` and append their log rows to its run log."""
    loads = ["load_resale", "load_transit", "load_population", "load_schools", "load_energy", "load_feedback"]
    steps = [
        Step("load_resale", lambda: _load_resale(spark, folder, wh).rows_in),
        Step("load_transit", lambda: _load_transit(spark, folder, wh).rows_in),
        Step("load_population", lambda: w.append_fact(
            w.typed(read_table(spark, folder, "population_raw"), w.POPULATION_TYPES), wh, "fact_population").rows_in),
        Step("load_schools", lambda: w.load_schools(read_in_file_order(spark, folder, "school_raw"), wh).rows_in),
        Step("load_energy", lambda: w.append_fact(
            w.typed(read_table(spark, folder, "energy_raw"), w.ENERGY_TYPES, nan_as_null=True), wh, "fact_energy").rows_in),
        Step("load_feedback", lambda: w.load_feedback(read_table(spark, folder, "feedback_raw"), wh).rows_in),
        Step("validate", lambda: wh.write(validation_suite(spark, folder), "validation_results"), depends_on=loads),
    ]
    return run_steps(spark, steps, wh)


def sales_star_view(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact joined to its dimensions."""
    wh = new_warehouse(spark, "sales_star")
    _load_resale(spark, folder, wh)
    return w.sales_star_view(wh)


def usage_star_view(spark: SparkSession, folder: str) -> DataFrame:
    """The usage fact joined to its station and time dimensions."""
    wh = new_warehouse(spark, "usage_star")
    _load_transit(spark, folder, wh)
    return w.usage_star_view(wh)


def star_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Star summary by town and year, written as a table and returned."""
    wh = new_warehouse(spark, "star_aggregate")
    _load_resale(spark, folder, wh)
    wh.write(w.star_aggregate(wh), "hdb_town_year_summary")
    return wh.read("hdb_town_year_summary")


def key_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Key violations of the loaded star and of the raw resale record ids."""
    wh = new_warehouse(spark, "key_constraints")
    _load_resale(spark, folder, wh)
    _load_transit(spark, folder, wh)
    parts = [
        quality.key_report(read_table(spark, folder, "resale_raw"), "resale_raw", "pk_record_id", ["record_id"]),
        quality.key_report(wh.read("dim_location"), "dim_location", "uq_location", w.LOCATION_KEY),
        quality.key_report(wh.read("dim_location"), "dim_location", "pk_location_id", ["location_id"]),
        quality.key_report(wh.read("dim_property_type"), "dim_property_type", "uq_property_type", w.PROPERTY_KEY),
        quality.key_report(wh.read("dim_property_type"), "dim_property_type", "pk_property_type_id", ["property_type_id"]),
        quality.key_report(wh.read("dim_transport_station"), "dim_transport_station", "uq_station_code", ["station_code"]),
        quality.key_report(wh.read("dim_time"), "dim_time", "pk_time_id", ["time_id"]),
        quality.orphan_report(wh.read("fact_hdb_transactions"), wh.read("dim_location"),
                              "fact_hdb_transactions", "fk_location", "location_id"),
        quality.orphan_report(wh.read("fact_hdb_transactions"), wh.read("dim_time"),
                              "fact_hdb_transactions", "fk_time", "time_id"),
        quality.orphan_report(wh.read("fact_hdb_transactions"), wh.read("dim_property_type"),
                              "fact_hdb_transactions", "fk_property_type", "property_type_id"),
        quality.orphan_report(wh.read("fact_transport_usage"), wh.read("dim_transport_station"),
                              "fact_transport_usage", "fk_station", "station_id"),
        quality.orphan_report(wh.read("fact_transport_usage"), wh.read("dim_time"),
                              "fact_transport_usage", "fk_time", "time_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scd_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 station history, merged twice from the same input to show the rerun is a no-op."""
    wh = new_warehouse(spark, "scd")
    usage = read_table(spark, folder, "transit_usage_raw")
    wh.write(w.merge_history(None, usage), "station_history_v1")
    wh.write(w.merge_history(wh.read("station_history_v1"), usage), "station_history_v2")
    return wh.read("station_history_v2").drop("months")


def usage_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Usage facts beside the station version valid in their month."""
    wh = new_warehouse(spark, "usage_as_of")
    _load_transit(spark, folder, wh)
    wh.write(w.station_versions(read_table(spark, folder, "transit_usage_raw")), "station_history")
    return w.usage_as_of(wh, wh.read("station_history"))


def scd_as_of(spark: SparkSession, folder: str, as_of=dt.date(2023, 1, 1)) -> DataFrame:
    """Station attributes valid on a date."""
    history = w.station_versions(read_table(spark, folder, "transit_usage_raw"))
    return w.as_of(history, as_of)


def validate_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Frame check of the school table against its columns plus one that is absent."""
    df = read_table(spark, folder, "school_raw")
    return quality.validate_frame(spark, df, df.columns + ["principal"])


def schema_match(spark: SparkSession, folder: str) -> DataFrame:
    """Type-family check of resale columns."""
    expected = {"month": "int", "town": "string", "resale_price": "float", "floor_area_sqm": "float", "postal": "string"}
    return quality.schema_match(spark, read_table(spark, folder, "resale_raw"), expected)


COUNTED_TABLES = ["resale_raw", "transit_usage_raw", "energy_raw", "population_raw", "school_raw", "feedback_raw",
                  "stream_events", "labelled_texts", "web_pages", "scene_images"]


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw table and in total."""
    return quality.table_counts({t: read_table(spark, folder, t) for t in COUNTED_TABLES})


# --- SQL statements of the same results, for checking against another engine ---

_ACCEPTED_RESALE = r"""
  SELECT *, CAST(regexp_extract(month, '^(\d{4})-(\d{1,2})$', 1) AS INTEGER) AS y,
            CAST(regexp_extract(month, '^(\d{4})-(\d{1,2})$', 2) AS INTEGER) AS m
  FROM resale_raw
  WHERE regexp_matches(month, '^(\d{4})-(\d{1,2})$') AND town IS NOT NULL AND flat_type IS NOT NULL
"""

SALES_STAR_VIEW_SQL = f"""
WITH a AS ({_ACCEPTED_RESALE})
SELECT record_id, town, block, street_name, flat_type, storey_range, make_date(y, m, 1) AS full_date,
       y AS year, m AS month, monthname(make_date(y, m, 1)) AS month_name, flat_model,
       CAST(lease_commence_date AS INTEGER) AS lease_commence_year, resale_price,
       CASE WHEN resale_price IS NULL THEN NULL
            WHEN floor_area_sqm IS NULL OR floor_area_sqm <= 0 THEN 0.0
            ELSE round((resale_price / floor_area_sqm)::DECIMAL(38,9), 2)::DOUBLE END AS price_per_sqm
FROM a WHERE m BETWEEN 1 AND 12
"""

STAR_AGGREGATE_SQL = f"""
WITH a AS ({_ACCEPTED_RESALE}),
f AS (SELECT town, y AS year, resale_price,
             CASE WHEN resale_price IS NULL THEN NULL
                  WHEN floor_area_sqm IS NULL OR floor_area_sqm <= 0 THEN 0.0
                  ELSE round((resale_price / floor_area_sqm)::DECIMAL(38,9), 2)::DOUBLE END AS pps
      FROM a WHERE m BETWEEN 1 AND 12)
SELECT town, year, count(*) AS txn_count,
       round(avg(resale_price::DECIMAL(28,10))::DECIMAL(38,9), 2)::DOUBLE AS avg_price,
       min(resale_price) AS min_price, max(resale_price) AS max_price,
       round(avg(pps::DECIMAL(28,10))::DECIMAL(38,9), 2)::DOUBLE AS avg_price_per_sqm
FROM f GROUP BY town, year
"""

POPULATION_LOAD_SQL = """
SELECT planning_area, CAST(year AS INTEGER) AS year, age_group, gender,
       CAST(population_count AS BIGINT) AS population_count, CAST(density_per_sqkm AS DOUBLE) AS density_per_sqkm
FROM population_raw
"""

ENERGY_LOAD_SQL = """
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, sector, energy_type,
       CASE WHEN isnan(consumption_gwh) THEN NULL ELSE consumption_gwh END AS consumption_gwh,
       CASE WHEN isnan(cost_million_sgd) THEN NULL ELSE cost_million_sgd END AS cost_million_sgd,
       CASE WHEN isnan(carbon_emission_tonnes) THEN NULL ELSE carbon_emission_tonnes END AS carbon_emission_tonnes
FROM energy_raw
"""

FEEDBACK_LOAD_SQL = """
WITH c AS (
  SELECT *, CASE WHEN module_name IS NULL OR module_name = '' THEN 'module_name is required'
                 WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'rating must be 1-5' END AS reason
  FROM feedback_raw)
SELECT feedback_id, module_name, rating, comment, submitted_at, reason IS NULL AS accepted, reason FROM c
"""

TABLE_COUNTS_SQL = """
WITH c AS (
  SELECT 'resale_raw' AS table_name, count(*) AS row_count FROM resale_raw
  UNION ALL SELECT 'transit_usage_raw', count(*) FROM transit_usage_raw
  UNION ALL SELECT 'energy_raw', count(*) FROM energy_raw
  UNION ALL SELECT 'population_raw', count(*) FROM population_raw
  UNION ALL SELECT 'school_raw', count(*) FROM school_raw
  UNION ALL SELECT 'feedback_raw', count(*) FROM feedback_raw
  UNION ALL SELECT 'stream_events', count(*) FROM stream_events
  UNION ALL SELECT 'labelled_texts', count(*) FROM labelled_texts
  UNION ALL SELECT 'web_pages', count(*) FROM web_pages
  UNION ALL SELECT 'scene_images', count(*) FROM scene_images)
SELECT table_name, row_count, CAST(NULL AS INTEGER) AS table_count FROM c
UNION ALL SELECT '_total', sum(row_count)::BIGINT, CAST(count(*) AS INTEGER) FROM c
"""

SCD_APPLY_SQL = """
WITH mon AS (
  SELECT station_code, year, month,
         first({'n': station_name, 'l': line_name, 'c': line_color}
               ORDER BY station_name NULLS FIRST, line_name NULLS FIRST, line_color NULLS FIRST) AS a
  FROM transit_usage_raw WHERE station_code IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY station_code, year, month),
chg AS (
  SELECT *, lag(a) OVER (PARTITION BY station_code ORDER BY year, month) AS prev FROM mon),
st AS (
  SELECT station_code, a.n AS station_name, a.l AS line_name, a.c AS line_color, make_date(year, month, 1) AS valid_from
  FROM chg WHERE prev IS NULL OR prev IS DISTINCT FROM a)
SELECT station_code, station_name, line_name, line_color, valid_from,
       lead(valid_from) OVER (PARTITION BY station_code ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY station_code ORDER BY valid_from) IS NULL AS is_current,
       lag(station_name) OVER (PARTITION BY station_code ORDER BY valid_from) AS previous_name
FROM st
"""

SCD_AS_OF_SQL = f"""
WITH h AS ({SCD_APPLY_SQL})
SELECT station_code, station_name, line_name, line_color, valid_from FROM h
WHERE valid_from <= DATE '2023-01-01' AND (valid_to IS NULL OR valid_to > DATE '2023-01-01')
"""

USAGE_AS_OF_SQL = f"""
WITH h AS ({SCD_APPLY_SQL})
SELECT u.station_code, u.year, u.month, h.station_name, h.line_name, h.line_color, h.valid_from, u.tap_in_count + u.tap_out_count AS total_trips
FROM transit_usage_raw u JOIN h ON h.station_code = u.station_code AND h.valid_from <= make_date(u.year, u.month, 1)
  AND (h.valid_to IS NULL OR h.valid_to > make_date(u.year, u.month, 1))
WHERE u.month BETWEEN 1 AND 12
"""

VALIDATION_SUITE_SQL = """
WITH r AS (SELECT count(*) n, count(*) FILTER (WHERE record_id IS NULL) n1, count(*) FILTER (WHERE town IS NULL) n2,
                  count(*) FILTER (WHERE flat_type IS NULL) n3,
                  count(*) FILTER (WHERE resale_price <= 0) p, count(*) FILTER (WHERE floor_area_sqm <= 0 OR floor_area_sqm > 300) a,
                  count(*) FILTER (WHERE town IS NULL OR town = '') t, count(DISTINCT town) d FROM resale_raw),
u AS (SELECT count(*) n, count(*) FILTER (WHERE month IS NULL) n1, count(*) FILTER (WHERE station_code IS NULL) n2,
             count(*) FILTER (WHERE year IS NULL) n3 FROM transit_usage_raw),
p AS (SELECT count(*) n, count(*) FILTER (WHERE age_group IS NULL) n1, count(*) FILTER (WHERE planning_area IS NULL) n2,
             count(*) FILTER (WHERE year IS NULL) n3 FROM population_raw),
s AS (SELECT count(*) n, count(*) FILTER (WHERE level IS NULL) n1, count(*) FILTER (WHERE school_name IS NULL) n2,
             count(*) FILTER (WHERE year IS NULL) n3 FROM school_raw),
e AS (SELECT count(*) n, count(*) FILTER (WHERE energy_type IS NULL) n1, count(*) FILTER (WHERE meter_id IS NULL) n2,
             count(*) FILTER (WHERE month IS NULL) n3, count(*) FILTER (WHERE reading_id IS NULL) n4,
             count(*) FILTER (WHERE year IS NULL) n5 FROM energy_raw),
x(table_name, "check", "column", observed, status) AS (
  SELECT 'resale_raw', 'row_count', NULL, n, 'pass' FROM r
  UNION ALL SELECT 'resale_raw', 'column_count', NULL, 12, 'pass'
  UNION ALL SELECT 'resale_raw', 'nulls', 'record_id', n1, CASE WHEN n1 = 0 THEN 'pass' ELSE 'warn' END FROM r
  UNION ALL SELECT 'resale_raw', 'nulls', 'town', n2, CASE WHEN n2 = 0 THEN 'pass' ELSE 'warn' END FROM r
  UNION ALL SELECT 'resale_raw', 'nulls', 'flat_type', n3, CASE WHEN n3 = 0 THEN 'pass' ELSE 'warn' END FROM r
  UNION ALL SELECT 'resale_raw', 'non_positive_price', 'resale_price', p, CASE WHEN p = 0 THEN 'pass' ELSE 'fail' END FROM r
  UNION ALL SELECT 'resale_raw', 'invalid_area', 'floor_area_sqm', a, CASE WHEN a = 0 THEN 'pass' ELSE 'fail' END FROM r
  UNION ALL SELECT 'resale_raw', 'missing_town', 'town', t, CASE WHEN t = 0 THEN 'pass' ELSE 'fail' END FROM r
  UNION ALL SELECT 'resale_raw', 'town_diversity', 'town', d, CASE WHEN d >= 5 THEN 'pass' ELSE 'warn' END FROM r
  UNION ALL SELECT 'transit_usage_raw', 'row_count', NULL, n, 'pass' FROM u
  UNION ALL SELECT 'transit_usage_raw', 'column_count', NULL, 13, 'pass'
  UNION ALL SELECT 'transit_usage_raw', 'nulls', 'month', n1, CASE WHEN n1 = 0 THEN 'pass' ELSE 'warn' END FROM u
  UNION ALL SELECT 'transit_usage_raw', 'nulls', 'station_code', n2, CASE WHEN n2 = 0 THEN 'pass' ELSE 'warn' END FROM u
  UNION ALL SELECT 'transit_usage_raw', 'nulls', 'year', n3, CASE WHEN n3 = 0 THEN 'pass' ELSE 'warn' END FROM u
  UNION ALL SELECT 'population_raw', 'row_count', NULL, n, 'pass' FROM p
  UNION ALL SELECT 'population_raw', 'column_count', NULL, 6, 'pass'
  UNION ALL SELECT 'population_raw', 'nulls', 'age_group', n1, CASE WHEN n1 = 0 THEN 'pass' ELSE 'warn' END FROM p
  UNION ALL SELECT 'population_raw', 'nulls', 'planning_area', n2, CASE WHEN n2 = 0 THEN 'pass' ELSE 'warn' END FROM p
  UNION ALL SELECT 'population_raw', 'nulls', 'year', n3, CASE WHEN n3 = 0 THEN 'pass' ELSE 'warn' END FROM p
  UNION ALL SELECT 'school_raw', 'row_count', NULL, n, 'pass' FROM s
  UNION ALL SELECT 'school_raw', 'column_count', NULL, 13, 'pass'
  UNION ALL SELECT 'school_raw', 'nulls', 'level', n1, CASE WHEN n1 = 0 THEN 'pass' ELSE 'warn' END FROM s
  UNION ALL SELECT 'school_raw', 'nulls', 'school_name', n2, CASE WHEN n2 = 0 THEN 'pass' ELSE 'warn' END FROM s
  UNION ALL SELECT 'school_raw', 'nulls', 'year', n3, CASE WHEN n3 = 0 THEN 'pass' ELSE 'warn' END FROM s
  UNION ALL SELECT 'energy_raw', 'row_count', NULL, n, 'pass' FROM e
  UNION ALL SELECT 'energy_raw', 'column_count', NULL, 9, 'pass'
  UNION ALL SELECT 'energy_raw', 'nulls', 'energy_type', n1, CASE WHEN n1 = 0 THEN 'pass' ELSE 'warn' END FROM e
  UNION ALL SELECT 'energy_raw', 'nulls', 'meter_id', n2, CASE WHEN n2 = 0 THEN 'pass' ELSE 'warn' END FROM e
  UNION ALL SELECT 'energy_raw', 'nulls', 'month', n3, CASE WHEN n3 = 0 THEN 'pass' ELSE 'warn' END FROM e
  UNION ALL SELECT 'energy_raw', 'nulls', 'reading_id', n4, CASE WHEN n4 = 0 THEN 'pass' ELSE 'warn' END FROM e
  UNION ALL SELECT 'energy_raw', 'nulls', 'year', n5, CASE WHEN n5 = 0 THEN 'pass' ELSE 'warn' END FROM e)
SELECT table_name, "check", "column", CAST(observed AS BIGINT) AS observed, status FROM x
"""

WAREHOUSE_RUN_SQL = f"""
SELECT CAST(1 AS INTEGER) AS step_order, 'load_resale' AS step_name, 'success' AS status,
       (SELECT count(*) FROM resale_raw) AS rows_processed, CAST(NULL AS VARCHAR) AS error_message
UNION ALL SELECT 2, 'load_transit', 'success', (SELECT count(*) FROM transit_usage_raw), NULL
UNION ALL SELECT 3, 'load_population', 'success', (SELECT count(*) FROM population_raw), NULL
UNION ALL SELECT 4, 'load_schools', 'success', (SELECT count(*) FROM school_raw), NULL
UNION ALL SELECT 5, 'load_energy', 'success', (SELECT count(*) FROM energy_raw), NULL
UNION ALL SELECT 6, 'load_feedback', 'success', (SELECT count(*) FROM feedback_raw), NULL
UNION ALL SELECT 7, 'validate', 'success', (SELECT count(*) FROM ({VALIDATION_SUITE_SQL})), NULL
"""


def _validate_frame_sql() -> str:
    cols = {"school_name": False, "school_type": False, "zone": False, "cluster": False, "address": False,
            "postal_code": False, "latitude": True, "longitude": True, "year": False, "level": False,
            "enrollment_count": False, "num_classes": False, "avg_class_size": True}
    parts = ["SELECT 'missing_column' AS kind, 'principal' AS \"column\", CAST(NULL AS DOUBLE) AS observed, false AS valid"]
    for c, is_float in cols.items():
        miss = f"{c} IS NULL OR isnan({c})" if is_float else f"{c} IS NULL"
        parts.append(f"SELECT 'mostly_null', '{c}', share, false FROM (SELECT count(*) FILTER (WHERE {miss}) / count(*) "
                     f"AS share FROM school_raw) WHERE share > 0.5")
    return "\nUNION ALL ".join(parts)


VALIDATE_FRAME_SQL = _validate_frame_sql()
