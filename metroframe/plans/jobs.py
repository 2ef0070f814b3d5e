"""Materialisation jobs: land raw tables, then build marts, assets and SQL models from them.

Each job writes into a fresh run folder and reports one row per table with the
rows written (counted from the written files' footers, not by a second scan
of the data).  A table whose upstream failed is not written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroframe.operators import marts
from metroframe.plans.rows import read_only_sql
from metroframe.plans.steps import Step, run_steps
from metroframe.plans.warehouse import new_warehouse
from metroframe.sources import files
from metroframe.sources.tables import read_table
from metroframe.sources.warehouse import Warehouse


def materialize(spark: SparkSession, wh: Warehouse, tables: list[tuple[str, Callable[[], DataFrame], list[str]]],
                name_column: str = "table_name") -> DataFrame:
    """Write each (name, build, depends_on) in order; report (step_order, name, rows_written)."""
    steps = [Step(name, (lambda n=name, b=build: wh.write(b(), n)), deps) for name, build, deps in tables]
    log = run_steps(spark, steps, wh, log_table="job_runs")
    return log.where(F.col("status") == "success").select(
        "step_order", F.col("step_name").alias(name_column), F.col("rows_processed").alias("rows_written")
    )


def housing_marts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land resales and build the monthly and town marts."""
    wh = new_warehouse(spark, "housing_job")
    return materialize(spark, wh, [
        ("raw_resale", lambda: read_table(spark, folder, "resale_raw"), []),
        ("hdb_monthly", lambda: marts.monthly_price_stats(wh.read("raw_resale")), ["raw_resale"]),
        ("hdb_town_summary", lambda: marts.town_summary(wh.read("raw_resale")), ["raw_resale"]),
    ])


def transit_marts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land tap counts and build line statistics and station rankings."""
    wh = new_warehouse(spark, "transit_job")
    return materialize(spark, wh, [
        ("raw_transport_usage", lambda: read_table(spark, folder, "transit_usage_raw"), []),
        ("transport_lines", lambda: marts.line_summary(wh.read("raw_transport_usage")), ["raw_transport_usage"]),
        ("station_rankings", lambda: marts.station_rank(wh.read("raw_transport_usage")), ["raw_transport_usage"]),
    ])


def energy_marts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land readings and build the yearly energy mart."""
    wh = new_warehouse(spark, "energy_job")
    return materialize(spark, wh, [
        ("raw_energy", lambda: read_table(spark, folder, "energy_raw"), []),
        ("energy_yearly", lambda: marts.energy_yearly(wh.read("raw_energy")), ["raw_energy"]),
    ])


def transport_summary(usage: DataFrame) -> DataFrame:
    """Staging asset: line statistics over rows with a line name and colour."""
    return marts.line_summary(usage.where(F.col("line_name").isNotNull() & F.col("line_color").isNotNull()))


def asset_materialize(spark: SparkSession, folder: str) -> DataFrame:
    """Staging assets, then the town price index once both of its upstream assets exist."""
    wh = new_warehouse(spark, "assets")
    return materialize(spark, wh, [
        ("hdb_stats", lambda: marts.town_type_stats(read_table(spark, folder, "resale_raw")), []),
        ("transport_summary", lambda: transport_summary(read_table(spark, folder, "transit_usage_raw")), []),
        ("energy_trends", lambda: marts.energy_trends(read_table(spark, folder, "energy_raw")), []),
        ("urban_index", lambda: marts.price_index(wh.read("hdb_stats")), ["hdb_stats", "transport_summary"]),
    ], name_column="asset_name")


# --- extract, load, transform ---------------------------------------------------

STREAMS = {"resale": "resale_raw", "transit": "transit_usage_raw", "energy": "energy_raw"}

# Staging models: name, Spark SQL over the loaded raw tables, dependencies.
STAGING_MODELS = [
    ("stg_hdb_monthly_avg", """
SELECT month, town, flat_type, count(*) AS txn_count,
       CAST(round(avg(CAST(resale_price AS DECIMAL(28,10))), 2) AS DOUBLE) AS avg_price,
       round(min(resale_price), 2) AS min_price, round(max(resale_price), 2) AS max_price,
       CAST(round(avg(CAST(floor_area_sqm AS DECIMAL(28,10))), 2) AS DOUBLE) AS avg_area
FROM raw_resale GROUP BY month, town, flat_type""", ["raw_resale"]),
    ("stg_hdb_town_summary", """
SELECT town, count(*) AS total_txns,
       CAST(round(avg(CAST(resale_price AS DECIMAL(28,10))), 2) AS DOUBLE) AS avg_price,
       round(min(resale_price), 2) AS min_price, round(max(resale_price), 2) AS max_price,
       CAST(round(avg(CAST(floor_area_sqm AS DECIMAL(28,10))), 2) AS DOUBLE) AS avg_area,
       CAST(round(avg(CAST(try_divide(resale_price, nullif(floor_area_sqm, 0)) AS DECIMAL(28,10))), 2) AS DOUBLE)
         AS price_per_sqm
FROM raw_resale GROUP BY town""", ["raw_resale"]),
    ("stg_transport_line_summary", """
SELECT line_name, line_color, count(DISTINCT station_code) AS station_count,
       sum(tap_in_count) AS total_tap_in, sum(tap_out_count) AS total_tap_out,
       sum(tap_in_count + tap_out_count) AS total_ridership,
       CAST(round(avg(CAST(peak_hour_pct AS DECIMAL(28,10))), 3) AS DOUBLE) AS avg_peak_pct
FROM raw_transit GROUP BY line_name, line_color""", ["raw_transit"]),
    ("stg_energy_yearly", """
SELECT year, sector, energy_type,
       CAST(round(sum(CAST(consumption_gwh AS DECIMAL(28,10))), 2) AS DOUBLE) AS total_gwh,
       CAST(round(sum(CAST(cost_million_sgd AS DECIMAL(28,10))), 2) AS DOUBLE) AS total_cost,
       CAST(round(sum(CAST(carbon_emission_tonnes AS DECIMAL(28,10))), 2) AS DOUBLE) AS total_carbon
FROM raw_energy GROUP BY year, sector, energy_type""", ["raw_energy"]),
]


def discovered_types(schema: T.StructType) -> dict[str, str]:
    """Column kinds of a typed source: integer, number, boolean or string."""
    kinds = {}
    for f in schema.fields:
        if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            kinds[f.name] = "integer"
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType, T.DecimalType)):
            kinds[f.name] = "number"
        elif isinstance(f.dataType, T.BooleanType):
            kinds[f.name] = "boolean"
        else:
            kinds[f.name] = "string"
    return kinds


def run_sql_model(spark: SparkSession, wh: Warehouse, name: str, sql: str, depends_on: list[str]) -> int:
    """Run a read-only SQL model over loaded tables and replace its table with the result.

    Every dependency must already be a loaded table; a missing one, or a
    failing query, stores nothing and raises.  The model runs in a session of
    its own, which has no views but its dependencies.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    for dep in depends_on:
        if not wh.exists(dep):
            raise LookupError(f"model {name}: dependency {dep} has not been loaded")
        session.read.parquet(wh.path(dep)).createOrReplaceTempView(dep)
    return wh.write(read_only_sql(session, sql), name, mode="overwrite")


def elt_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each stream as record messages, load raw_<stream>, then run the staging models."""
    wh = new_warehouse(spark, "elt")
    rows = []
    seq = 0
    discovered = []
    for stream, table in STREAMS.items():
        source = read_table(spark, folder, table)
        discovered += [(stream, i, c, k) for i, (c, k) in enumerate(discovered_types(source.schema).items())]
        messages = files.record_envelope(source, stream)
        loaded = wh.write(files.load_records(messages, source.schema), f"raw_{stream}")
        seq += 1
        rows.append((seq, "stream", stream, loaded))
    wh.write(spark.createDataFrame(discovered, "stream string, ordinal int, column string, type string"), "stream_schemas")
    for name, sql, deps in STAGING_MODELS:
        seq += 1
        try:
            rows.append((seq, "model", name, run_sql_model(spark, wh, name, sql, deps)))
        except Exception:
            rows.append((seq, "model", name, None))
    return spark.createDataFrame(rows, "seq int, kind string, name string, rows_loaded bigint")


# Test model: count and mean price per flat type.
FLAT_TYPE_MODEL_SQL = """
SELECT flat_type, count(*) AS txn_count, avg(resale_price) AS avg_price FROM resale_raw GROUP BY flat_type
"""


def elt_custom_model(spark: SparkSession, folder: str) -> DataFrame:
    """A user SQL model over the loaded resale table, run twice; the table is replaced, not doubled."""
    wh = new_warehouse(spark, "custom_model")
    wh.write(read_table(spark, folder, "resale_raw"), "resale_raw")
    run_sql_model(spark, wh, "flat_type_summary", FLAT_TYPE_MODEL_SQL, ["resale_raw"])
    run_sql_model(spark, wh, "flat_type_summary", FLAT_TYPE_MODEL_SQL, ["resale_raw"])
    return wh.read("flat_type_summary")


HOUSING_MARTS_JOB_SQL = """
SELECT 1 AS step_order, 'raw_resale' AS table_name, (SELECT count(*) FROM resale_raw) AS rows_written
UNION ALL SELECT 2, 'hdb_monthly', (SELECT count(*) FROM (SELECT DISTINCT month, town, flat_type FROM resale_raw))
UNION ALL SELECT 3, 'hdb_town_summary', (SELECT count(*) FROM (SELECT DISTINCT town FROM resale_raw))
"""

TRANSIT_MARTS_JOB_SQL = """
SELECT 1 AS step_order, 'raw_transport_usage' AS table_name, (SELECT count(*) FROM transit_usage_raw) AS rows_written
UNION ALL SELECT 2, 'transport_lines', (SELECT count(*) FROM (SELECT DISTINCT line_name, line_color FROM transit_usage_raw))
UNION ALL SELECT 3, 'station_rankings',
  (SELECT count(*) FROM (SELECT DISTINCT station_name, station_code, line_name FROM transit_usage_raw))
"""

ENERGY_MARTS_JOB_SQL = """
SELECT 1 AS step_order, 'raw_energy' AS table_name, (SELECT count(*) FROM energy_raw) AS rows_written
UNION ALL SELECT 2, 'energy_yearly', (SELECT count(*) FROM (SELECT DISTINCT year, sector, energy_type FROM energy_raw))
"""

ASSET_MATERIALIZE_SQL = """
SELECT 1 AS step_order, 'hdb_stats' AS asset_name,
  (SELECT count(*) FROM (SELECT DISTINCT town, flat_type FROM resale_raw WHERE town IS NOT NULL AND flat_type IS NOT NULL))
  AS rows_written
UNION ALL SELECT 2, 'transport_summary', (SELECT count(*) FROM (SELECT DISTINCT line_name, line_color FROM transit_usage_raw
  WHERE line_name IS NOT NULL AND line_color IS NOT NULL))
UNION ALL SELECT 3, 'energy_trends', (SELECT count(*) FROM (SELECT DISTINCT year, sector FROM energy_raw
  WHERE year IS NOT NULL AND sector IS NOT NULL))
UNION ALL SELECT 4, 'urban_index', (SELECT count(DISTINCT town) FROM resale_raw WHERE town IS NOT NULL AND flat_type IS NOT NULL)
"""

ELT_SYNC_SQL = """
SELECT 1 AS seq, 'stream' AS kind, 'resale' AS name, (SELECT count(*) FROM resale_raw) AS rows_loaded
UNION ALL SELECT 2, 'stream', 'transit', (SELECT count(*) FROM transit_usage_raw)
UNION ALL SELECT 3, 'stream', 'energy', (SELECT count(*) FROM energy_raw)
UNION ALL SELECT 4, 'model', 'stg_hdb_monthly_avg', (SELECT count(*) FROM (SELECT DISTINCT month, town, flat_type FROM resale_raw))
UNION ALL SELECT 5, 'model', 'stg_hdb_town_summary', (SELECT count(*) FROM (SELECT DISTINCT town FROM resale_raw))
UNION ALL SELECT 6, 'model', 'stg_transport_line_summary',
  (SELECT count(*) FROM (SELECT DISTINCT line_name, line_color FROM transit_usage_raw))
UNION ALL SELECT 7, 'model', 'stg_energy_yearly', (SELECT count(*) FROM (SELECT DISTINCT year, sector, energy_type FROM energy_raw))
"""

ELT_CUSTOM_MODEL_SQL = FLAT_TYPE_MODEL_SQL
