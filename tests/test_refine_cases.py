"""Refined resales, the price index estimated from them, and gaps in monthly series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from metroframe.operators import refine
from metroframe.operators.quality import key_report
from metroframe.operators.warehouse import first_by
from metroframe.sources.tables import dealt, small_shuffles, stored
from metroframe.sources.warehouse import Warehouse

RAW = ("record_id long, month string, town string, flat_type string, flat_model string, floor_area_sqm double, "
       "remaining_lease string, resale_price double")


def test_bad_rows_are_set_aside_with_all_reasons(spark, tmp_folder):
    good = (1, " 2024/3", " elm\t", "4 room", "", 90.0, "61 years 03 months", 5.0)
    rows = [good, good, (2, "2024-13", "  ", "4 ROOM", "A", float("nan"), None, -1.0), (3, "2024-03", "Elm", None, None, 300.0, None, None),
            (1, "2024-03", "ELM", "4 ROOM", None, 90.0, "61 years 03 months", 5.0)]
    wh = Warehouse(spark, tmp_folder)
    for _ in range(2):  # A rerun replaces both tables.
        refined = refine.refine_resales(spark.createDataFrame(rows, RAW), wh)
    assert [tuple(r) for r in refined.collect()] == [(1, dt.date(2024, 3, 1), "ELM", "4 ROOM", None, 90.0, 735, 5.0)] * 2
    reasons = {r["record_id"]: r["reasons"] for r in wh.read("resale_quarantine").collect()}
    assert reasons == {2: ["month", "town", "resale_price", "floor_area_sqm"], 3: ["flat_type", "resale_price"]}


def test_index_finds_the_price_of_time(spark):
    rng = np.random.default_rng(6)
    level = {1: 1.0, 2: 1.1, 3: 0.9, 4: 1.3}
    rows = []
    for _ in range(600):
        month, town, kind, area = int(rng.integers(1, 5)), int(rng.integers(0, 5)), int(rng.integers(0, 3)), float(rng.uniform(40, 150))
        if town == 4 and month < 3:
            continue  # Towns are sold in different months, which a plain mean would take for a price change.
        rows.append((dt.date(2024, month, 1), f"t{town}", f"k{kind}", area, 1000 * level[month] * (1 + town) * (2 + kind) * area**0.8))
    rows += [(dt.date(2024, 5, 1), "apart", "other", 50.0, 9.0)]
    sales = spark.createDataFrame(rows, "month date, town string, flat_type string, floor_area_sqm double, resale_price double")
    got = {r["month"].month: r["price_index"] for r in refine.constant_quality_index(sales).collect()}
    assert got.pop(5) is None
    assert got == pytest.approx({m: 100 * v for m, v in level.items()})
    dearer = sales.withColumn("resale_price", F.col("resale_price") * F.when(F.col("town") == "t4", 7).otherwise(3))
    again = {r["month"].month: r["price_index"] for r in refine.constant_quality_index(dearer).collect() if r["price_index"]}
    assert again == pytest.approx(got)
    assert refine.constant_quality_index(sales.limit(0)).count() == 0


def test_rows_of_one_large_partition_are_dealt_before_they_are_compared(spark):
    rows = spark.range(20000).coalesce(1).select((F.col("id") % 5000).alias("id"), F.lit("x").alias("name"), F.lit(1).alias("z"))
    sizes = [r["count"] for r in dealt(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20000
    for found in (first_by(rows, ["name"], ["id"], ["z"]), key_report(rows, "t", "pk", ["id"])):
        assert "RepartitionByExpression" in found._jdf.queryExecution().analyzed().toString()
    assert key_report(rows, "t", "pk", ["id"]).count() == 5000


def test_copies_are_removed_in_partitions_of_bounded_size(spark, tmp_folder, monkeypatch):
    name = "spark.sql.shuffle.partitions"
    before, during = spark.conf.get(name), []
    monkeypatch.setattr(refine, "small_shuffles", lambda df: small_shuffles(df, 100))
    monkeypatch.setattr(refine, "stored", lambda df, label: during.append(spark.conf.get(name)) or stored(df, label))
    row = ("2024-03", "ELM", "4 ROOM", None, 90.0, None, 5.0)
    raw = spark.createDataFrame([(i % 1000, *row) for i in range(2000)], RAW)
    assert refine.refine_resales(raw, Warehouse(spark, tmp_folder)).count() == 1000
    assert during == ["20"] and spark.conf.get(name) == before
