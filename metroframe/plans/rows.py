"""Row-level queries: filters, null handling, dedupe, updates, coercion, bands, previews, console SQL, files."""

from __future__ import annotations

import os
import re

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.operators import rows
from metroframe.plans.warehouse import new_warehouse
from metroframe.session import run_dir
from metroframe.sources import files
from metroframe.sources.tables import read_table


def filter_project(spark: SparkSession, folder: str) -> DataFrame:
    """Selected resale columns under a compound filter."""
    cond = ((F.col("flat_type").isin("4 ROOM", "5 ROOM") & (F.col("resale_price") > 500000))
            | F.col("floor_area_sqm").isNull())
    return rows.filter_project(read_table(spark, folder, "resale_raw"),
                               ["record_id", "town", "flat_type", "floor_area_sqm", "resale_price"], cond)


def drop_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """School rows with enrolment and classes present, all-null columns removed."""
    return rows.drop_nulls(read_table(spark, folder, "school_raw"), ["enrollment_count", "num_classes"])


def dedupe_first(spark: SparkSession, folder: str) -> DataFrame:
    """First row per station code by month."""
    return rows.dedupe_first(read_table(spark, folder, "transit_usage_raw"), "station_code", ["year", "month"])


def update_where(spark: SparkSession, folder: str) -> DataFrame:
    """Write the updated events as a new table version and return it; the input is never rewritten."""
    wh = new_warehouse(spark, "update_where")
    events = read_table(spark, folder, "stream_events")
    upd = (F.col("event_type") == "mrt_crowding") & (F.col("event_time") < F.lit("2024-03-03 00:00:00").cast("timestamp"))
    new = rows.update_where(events, "processed", 1, upd, F.col("event_type") == "sensor_ping")
    wh.write(new, "stream_events_v2")
    return wh.read("stream_events_v2")


def coerce_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Typed month, year, lease months and price per area."""
    return rows.coerce_clean(read_table(spark, folder, "resale_raw"))


PRICE_EDGES = [0, 300000, 500000, 700000, 1000000]
PRICE_BANDS = ["budget", "mid", "upper", "premium"]
LARGE_FLATS = ["5 ROOM", "EXECUTIVE", "MULTI-GENERATION"]


def band_values(spark: SparkSession, folder: str) -> DataFrame:
    """Price bands and a large-flat flag."""
    df = read_table(spark, folder, "resale_raw")
    return df.select("record_id", rows.band_values(F.col("resale_price"), PRICE_EDGES, PRICE_BANDS).alias("price_band"),
                     rows.flag_members(F.col("flat_type"), LARGE_FLATS).alias("is_large"))


def table_preview(spark: SparkSession, folder: str, limit: int | None = 100) -> DataFrame:
    """The first ``limit`` rows by record id, ties broken by every column (all rows when ``limit`` is None)."""
    df = read_table(spark, folder, "resale_raw")
    ordered = df.orderBy("record_id", *[c for c in df.columns if c != "record_id"])
    return ordered if limit is None else ordered.limit(limit)


def read_only_sql(spark: SparkSession, query: str) -> DataFrame:
    """The result of a single statement that only reads; any other is refused before it runs.

    Spark's grammar has no place for a write inside brackets, so a query that
    parses there can't write.  DESCRIBE doesn't parse there, but never writes.
    """
    body = query.strip().rstrip("; \n")
    if not re.match(r"desc(ribe)?\b", body, re.IGNORECASE):
        try:
            spark.sql(f"SELECT * FROM (\n{body}\n)")
        except ParseException as error:
            raise PermissionError("only single read-only statements (SELECT, WITH, DESCRIBE) are allowed") from error
    return spark.sql(body)


def console_query(spark: SparkSession, query: str, cap: int = 500) -> DataFrame:
    """A read-only query's first ``cap`` rows with a ``truncated`` flag.

    The limit stays inside the plan, so at most ``cap + 1`` rows are ever
    produced to decide truncation.
    """
    result = read_only_sql(spark, query)
    truncated = result.limit(cap + 1).count() > cap
    return result.limit(cap).withColumn("truncated", F.lit(truncated))


def sql_console_query(spark: SparkSession, folder: str) -> DataFrame:
    """A console query over resale rows, capped at 500 rows."""
    read_table(spark, folder, "resale_raw").createOrReplaceTempView("resale_raw")
    return console_query(spark, "SELECT * FROM resale_raw WHERE town = 'KESTREL RISE' ORDER BY record_id")


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """School rows written as header CSV and read back as text."""
    return files.csv_export(read_table(spark, folder, "school_raw"), os.path.join(run_dir(spark, "csv_export"), "school"))


def format_convert(spark: SparkSession, folder: str) -> DataFrame:
    """School rows through Parquet, JSON Lines and CSV."""
    return files.format_round_trip(read_table(spark, folder, "school_raw"), run_dir(spark, "format_convert"))


def partition_reload(spark: SparkSession, folder: str, month: str = "2024-06") -> DataFrame:
    """Load all resales partitioned by month, then reload one month twice; return the table."""
    df = read_table(spark, folder, "resale_raw")
    path = os.path.join(run_dir(spark, "partition_reload"), "resale_by_month")
    files.partition_reload(df, path, "month")
    files.partition_reload(df, path, "month", month)
    files.partition_reload(df, path, "month", month)
    return files.read_partitioned(spark, path, df.schema)


def record_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Energy readings as record messages with a bookmark."""
    return files.record_envelope(read_table(spark, folder, "energy_raw"), "energy")


FILTER_PROJECT_SQL = """
SELECT record_id, town, flat_type, floor_area_sqm, resale_price FROM resale_raw
WHERE (flat_type IN ('4 ROOM', '5 ROOM') AND resale_price > 500000) OR floor_area_sqm IS NULL
"""

UPDATE_WHERE_SQL = """
SELECT event_id, event_type, source, payload, event_time,
       CASE WHEN event_type = 'mrt_crowding' AND event_time < TIMESTAMPTZ '2024-03-03 00:00:00+00' THEN 1
            ELSE processed END AS processed
FROM stream_events WHERE event_type <> 'sensor_ping'
"""

COERCE_CLEAN_SQL = r"""
WITH t AS (SELECT record_id, trim(month) AS m, trim(remaining_lease) AS l, resale_price, floor_area_sqm FROM resale_raw),
d AS (SELECT *, CASE WHEN regexp_matches(m, '^(\d{4})-(\d{1,2})$')
                      AND CAST(regexp_extract(m, '^(\d{4})-(\d{1,2})$', 2) AS INTEGER) BETWEEN 1 AND 12
                     THEN make_date(CAST(regexp_extract(m, '^(\d{4})-(\d{1,2})$', 1) AS INTEGER),
                                    CAST(regexp_extract(m, '^(\d{4})-(\d{1,2})$', 2) AS INTEGER), 1) END AS md FROM t)
SELECT record_id, md AS month_date, CAST(year(md) AS INTEGER) AS sale_year,
       CAST(CASE WHEN regexp_matches(l, '^(\d+)\s+years?\s+(\d+)\s+months?$')
                 THEN 12 * CAST(regexp_extract(l, '^(\d+)\s+years?\s+(\d+)\s+months?$', 1) AS INTEGER)
                      + CAST(regexp_extract(l, '^(\d+)\s+years?\s+(\d+)\s+months?$', 2) AS INTEGER)
                 WHEN regexp_matches(l, '^(\d+)(\s+years?)?$')
                 THEN 12 * CAST(regexp_extract(l, '^(\d+)(\s+years?)?$', 1) AS INTEGER) END AS INTEGER) AS lease_months,
       CASE WHEN floor_area_sqm <> 0 THEN resale_price / floor_area_sqm END AS price_per_area
FROM d
"""

BAND_VALUES_SQL = """
SELECT record_id,
       CASE WHEN resale_price > 0 AND resale_price <= 300000 THEN 'budget'
            WHEN resale_price > 300000 AND resale_price <= 500000 THEN 'mid'
            WHEN resale_price > 500000 AND resale_price <= 700000 THEN 'upper'
            WHEN resale_price > 700000 AND resale_price <= 1000000 THEN 'premium' END AS price_band,
       flat_type IN ('5 ROOM', 'EXECUTIVE', 'MULTI-GENERATION') AS is_large
FROM resale_raw
"""

TABLE_PREVIEW_SQL = """
SELECT * FROM resale_raw ORDER BY record_id, month, town, flat_type, block, street_name, storey_range,
  floor_area_sqm, flat_model, lease_commence_date, remaining_lease, resale_price LIMIT 100
"""

SQL_CONSOLE_QUERY_SQL = """
WITH q AS (SELECT * FROM resale_raw WHERE town = 'KESTREL RISE' ORDER BY record_id)
SELECT *, (SELECT count(*) FROM q) > 500 AS truncated FROM q ORDER BY record_id LIMIT 500
"""

PARTITION_RELOAD_SQL = "SELECT * FROM resale_raw"

FORMAT_CONVERT_SQL = "SELECT * FROM school_raw"

DEDUPE_FIRST_SQL = """
WITH d AS (SELECT DISTINCT * FROM transit_usage_raw),
r AS (SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY year, month, station_name NULLS FIRST,
             line_name NULLS FIRST, line_color NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
             opening_year NULLS FIRST, is_interchange NULLS FIRST, tap_in_count NULLS FIRST, tap_out_count NULLS FIRST,
             peak_hour_pct NULLS FIRST) AS rn
      FROM d WHERE station_code IS NOT NULL)
SELECT station_name, station_code, line_name, line_color, latitude, longitude, opening_year, is_interchange, year, month,
       tap_in_count, tap_out_count, peak_hour_pct FROM r WHERE rn = 1
UNION ALL SELECT * FROM d WHERE station_code IS NULL
"""
