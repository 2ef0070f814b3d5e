"""Marts from landed files equal the marts over all rows, across restarts, and no file is read twice."""

from __future__ import annotations

import os

from metroframe.operators import marts
from metroframe.streaming.landing import LANDED_CSV, LandedSales

SCHEMA = "month string, town string, flat_type string, resale_price double, floor_area_sqm double"


def test_each_go_brings_the_marts_up_to_date(spark, tmp_folder):
    folder, root = os.path.join(tmp_folder, "uploads"), os.path.join(tmp_folder, "tables")
    goes = [[("2024-01", "A", "3 ROOM", 100.005, 50.0), ("2024-01", "A", "3 ROOM", None, None), (None, "", "x, \"y\"\nz", 7.0, 0.0)],
            [("2024-01", "A", "3 ROOM", 300.0, 70.0), (None, None, "x, \"y\"\nz", 9.0, 3.0)],
            [("2024-01", "A", "3 ROOM", 100.005, 50.0), (None, "", None, 1.0, 1.0)]]
    rows = []
    for part in goes:
        rows += part
        landed = spark.createDataFrame(part, SCHEMA)
        landed.write.mode("append").options(**LANDED_CSV).csv(folder)
        for _ in range(2):  # the second start finds nothing new
            job = LandedSales(spark, folder, root, landed.schema)
            job.load()
        everything = spark.createDataFrame(rows, SCHEMA)
        for name, whole in (("hdb_monthly", marts.monthly_price_stats), ("hdb_town_summary", marts.town_summary)):
            assert sorted(map(str, job.mart(name).collect())) == sorted(map(str, whole(everything).collect()))
    assert spark.read.parquet(os.path.join(root, "raw_resale")).count() == len(rows)
