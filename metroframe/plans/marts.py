"""Mart queries over the raw tables of a data folder: read, aggregate, return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.operators import marts, ranges, refine, timeseries
from metroframe.plans.warehouse import new_warehouse
from metroframe.sources.tables import read_table


def monthly_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly resale mart per month, town and flat type."""
    return marts.monthly_price_stats(read_table(spark, folder, "resale_raw"))


def town_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Town resale mart, including the mean price per square metre."""
    return marts.town_summary(read_table(spark, folder, "resale_raw"))


def town_type_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Staging statistics per town and flat type (priced sales only, ties to even)."""
    return marts.town_type_stats(read_table(spark, folder, "resale_raw"))


def line_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Transit line mart: stations, tap totals and mean peak share per line and colour."""
    return marts.line_summary(read_table(spark, folder, "transit_usage_raw"))


def energy_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Energy mart: yearly totals per sector and energy type."""
    return marts.energy_yearly(read_table(spark, folder, "energy_raw"))


def energy_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Staging energy totals per year and sector."""
    return marts.energy_trends(read_table(spark, folder, "energy_raw"))


def price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Town price index against the dearest town."""
    return marts.price_index(marts.town_type_stats(read_table(spark, folder, "resale_raw")))


def station_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Stations ranked by total trips."""
    return marts.station_rank(read_table(spark, folder, "transit_usage_raw"))


def group_having(spark: SparkSession, folder: str) -> DataFrame:
    """Towns with more than 1,000 sales."""
    return marts.group_having(read_table(spark, folder, "resale_raw"), min_count=1000)


def rank_in_group(spark: SparkSession, folder: str) -> DataFrame:
    """Price rank of every sale within its town, beside the town mean."""
    return marts.rank_in_group(read_table(spark, folder, "resale_raw"))


def above_average(spark: SparkSession, folder: str) -> DataFrame:
    """Sales priced above the overall mean."""
    return marts.above_average(read_table(spark, folder, "resale_raw"))


def group_vs_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Town mean price against the overall mean."""
    return marts.group_vs_overall(read_table(spark, folder, "resale_raw"))


def top_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 towns with the highest mean price."""
    return marts.top_groups(read_table(spark, folder, "resale_raw"), "town", "resale_price", 20)


def filtered_group_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean consumption per sector since 2022."""
    return marts.filtered_group_mean(read_table(spark, folder, "energy_raw"), since_year=2022)


def pivot_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean resale price by town (rows) and flat type (one column per flat type)."""
    df = read_table(spark, folder, "resale_raw").where(F.col("town").isNotNull() & F.col("flat_type").isNotNull())
    return marts.pivot_mean(df, "town", "flat_type", "resale_price")


def comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every resale valued against comparable sales of the twelve months before."""
    return ranges.comparable_sales(read_table(spark, folder, "resale_raw"))


def resale_refine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refine the raw resales into one trusted table, with bad rows set aside and their reasons."""
    return refine.refine_resales(read_table(spark, folder, "resale_raw"), new_warehouse(spark, "refine"))


def constant_quality_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price index of the refined resales with town, flat type and area held equal."""
    return refine.constant_quality_index(resale_refine_job(spark, folder))


def population_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size, yearly change and age structure of every planning area."""
    return marts.population_profile(read_table(spark, folder, "population_raw"))


def energy_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly consumption of every meter and energy type, with missing readings estimated."""
    return timeseries.fill_monthly_gaps(read_table(spark, folder, "energy_raw"), ["meter_id", "energy_type"], "consumption_gwh", "reading_id")
