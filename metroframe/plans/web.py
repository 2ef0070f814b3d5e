"""Web extraction queries over the fetched pages table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.plans.warehouse import new_warehouse
from metroframe.sources import web
from metroframe.sources.tables import read_table

# Domains the service knows as data publishers.
KNOWN_DOMAINS = ["stats.civic-data.example", "files.transit-hub.example"]


def _pages(spark, folder):
    return read_table(spark, folder, "web_pages")


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset and archive links per page."""
    return web.page_links(_pages(spark, folder), "datasets|archive", 100)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text blocks per page."""
    return web.page_text(_pages(spark, folder), 200)


def html_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory of the data tables on each page."""
    return web.table_inventory(_pages(spark, folder), 20)


def scrape_table_load(spark: SparkSession, folder: str, table_index: int = 0) -> DataFrame:
    """Load table ``table_index`` of every page; pages without it are written to an error table."""
    wh = new_warehouse(spark, "scrape_table")
    pages = _pages(spark, folder)
    cells = web.table_cells(pages, table_index + 1, table_index).select("page_id", "row_index", "column", "value")
    wh.replace_keys(cells, "scraped_table", "page_id")
    loaded = wh.read("scraped_table").select("page_id", "row_index", "column", "value")
    missing = web.html_pages(pages).select("page_id", "url").join(loaded.select("page_id").distinct(), "page_id",
                                                                   "left_anti")
    wh.write(missing.withColumn("error", F.lit(f"no table at index {table_index}")), "scrape_errors")
    return loaded


def api_json_load(spark: SparkSession, folder: str) -> DataFrame:
    """Record arrays of JSON bodies, appended to a table; non-tabular bodies are reported beside it."""
    wh = new_warehouse(spark, "api_json")
    pages = _pages(spark, folder)
    wh.write(web.json_records(pages), "api_records", mode="append")
    wh.write(web.non_tabular(pages), "non_tabular_bodies")
    return wh.read("api_records")


def known_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Known-publisher flag per fetched URL."""
    return web.known_domain(_pages(spark, folder), KNOWN_DOMAINS)


KNOWN_DOMAIN_SQL = """
WITH h AS (SELECT page_id, lower(regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^@/]*@)?([^/:?#]+)', 1)) AS host
           FROM web_pages)
SELECT page_id, CASE WHEN host = '' THEN NULL ELSE host END AS host,
       coalesce(host IN ('stats.civic-data.example', 'files.transit-hub.example')
                OR host LIKE '%.stats.civic-data.example' OR host LIKE '%.files.transit-hub.example', false) AS known
FROM h
"""
