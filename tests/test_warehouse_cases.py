"""Star-schema loads on hand-built rows: full-key lookups, reruns, first rows and history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from metroframe.operators import quality
from metroframe.operators import warehouse as w
from metroframe.operators.ranges import valid_at
from metroframe.sources.warehouse import Warehouse

RESALE_SCHEMA = ("record_id long, month string, town string, flat_type string, block string, street_name string, "
                 "storey_range string, floor_area_sqm double, flat_model string, lease_commence_date int, "
                 "remaining_lease string, resale_price double")


def resale_rows(spark):
    rows = [
        (1, "2024-03", "T", "4 ROOM", "1", "S", "01 TO 03", 90.0, "A", 1990, "60 years", 450000.0),
        (2, "2024-3", "T", "4 ROOM", "1", "S", "04 TO 06", 0.0, "A", 1990, "59 years", 460000.0),
        (3, "2024-04", "T", "4 ROOM", "1", "S", "01 TO 03", 95.0, "B", 1990, None, None),
        (3, "2024-04", "T", "4 ROOM", "1", "S", "01 TO 03", 95.0, "B", 1990, None, None),
        (4, "2024-13", "T", "4 ROOM", "1", "S", "01 TO 03", 95.0, "B", 1990, None, 1.0),
        (5, "2024-05", None, "4 ROOM", "1", "S", "01 TO 03", 95.0, "B", 1990, None, 1.0),
        (6, "2024-05", "T", "4 ROOM", None, "S", "01 TO 03", 95.0, "A", 1990, None, 9.0),
    ]
    return spark.createDataFrame(rows, RESALE_SCHEMA)


def test_resale_load_full_keys_and_rerun(spark, tmp_folder):
    wh = Warehouse(spark, tmp_folder)
    raw = resale_rows(spark)
    first = w.load_resale(raw, wh)
    facts1 = sorted(wh.read("fact_hdb_transactions").collect(), key=str)
    second = w.load_resale(raw, wh)
    facts2 = sorted(wh.read("fact_hdb_transactions").collect(), key=str)
    assert first.rows_in == 7 and first.facts == 5 and facts1 == facts2 and second.facts == 5
    assert second.dims_added == {"dim_time": 0, "dim_property_type": 0, "dim_location": 0}
    by_id = {r["record_id"]: r for r in facts1}
    # same (town, block, street) with a different storey is a different location (no partial-key lookup)
    assert by_id[1]["location_id"] != by_id[2]["location_id"]
    assert by_id[1]["time_id"] == by_id[2]["time_id"] == 202403
    assert by_id[2]["price_per_sqm"] == 0.0 and by_id[3]["price_per_sqm"] is None
    assert by_id[1]["price_per_sqm"] == 5000.0
    locs = wh.read("dim_location")
    assert locs.count() == 3
    first_area = locs.where("storey_range = '01 TO 03' AND block = '1'").first()["floor_area_sqm"]
    assert first_area == 90.0
    assert wh.read("dim_location").where(F.col("block").isNull()).count() == 1


def test_star_view_joins_back_to_accepted_rows(spark, tmp_folder):
    wh = Warehouse(spark, tmp_folder)
    w.load_resale(resale_rows(spark), wh)
    view = w.sales_star_view(wh)
    assert view.count() == 5
    march = view.where("record_id = 2").first()
    assert march["month_name"] == "March" and march["full_date"] == dt.date(2024, 3, 1)
    assert quality.orphan_report(wh.read("fact_hdb_transactions"), wh.read("dim_location"), "f", "fk",
                                 "location_id").count() == 0
    assert quality.key_report(wh.read("dim_location"), "d", "pk", ["location_id"]).count() == 0


def test_transit_first_row_in_file_order(spark, tmp_folder):
    rows = [("Old Name", "X1", "L", "Red", 1.0, 2.0, 2000, 0, 2024, 1, 5, 5, 0.4, 0),
            ("New Name", "X1", "L", "red", 1.0, 2.0, 2000, 0, 2023, 12, 5, None, None, 1),
            ("Y", "X2", "L", "Red", 1.0, 2.0, 2000, 0, 2024, 13, 5, 5, 0.4, 2)]
    schema = ("station_name string, station_code string, line_name string, line_color string, latitude double, "
              "longitude double, opening_year int, is_interchange int, year int, month int, tap_in_count long, "
              "tap_out_count long, peak_hour_pct double, pos long")
    df = spark.createDataFrame(rows, schema).withColumn("_file_order", F.struct(F.lit("f"), F.col("pos"))).drop("pos")
    wh = Warehouse(spark, tmp_folder)
    res = w.load_transit(df, wh)
    assert res.rows_in == 3 and res.facts == 2
    assert wh.read("dim_transport_station").first()["station_name"] == "Old Name"
    view = {r["month"]: r for r in w.usage_star_view(wh).collect()}
    assert view[12]["month_name"] == "December" and view[12]["total_trips"] is None


def test_feedback_reasons(spark):
    rows = [(1, "A", 5, "ok", dt.datetime(2024, 1, 1)), (2, "", 3, None, dt.datetime(2024, 1, 1)),
            (3, "B", 0, None, dt.datetime(2024, 1, 1)), (4, None, 9, None, dt.datetime(2024, 1, 1)),
            (5, " b", None, None, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "feedback_id long, module_name string, rating int, comment string, submitted_at timestamp")
    got = {r["feedback_id"]: (r["accepted"], r["reason"]) for r in w.feedback_checked(df).collect()}
    assert got == {1: (True, None), 2: (False, "module_name is required"), 3: (False, "rating must be 1-5"),
                   4: (False, "module_name is required"), 5: (False, "rating must be 1-5")}


def test_station_history_versions_and_as_of(spark):
    rows = [("X1", "A", "L", "Red", 2022, m) for m in (1, 2)] + [("X1", "B", "L", "Red", 2022, 3),
                                                                 ("X1", "A", "L", "Red", 2022, 5)]
    usage = spark.createDataFrame(rows, "station_code string, station_name string, line_name string, "
                                        "line_color string, year int, month int")
    hist = {r["valid_from"]: r for r in w.merge_history(w.station_versions(usage), usage).collect()}
    assert len(hist) == 3
    assert hist[dt.date(2022, 3, 1)]["previous_name"] == "A" and hist[dt.date(2022, 5, 1)]["is_current"]
    assert hist[dt.date(2022, 1, 1)]["valid_to"] == dt.date(2022, 3, 1)
    on = w.as_of(w.station_versions(usage), dt.date(2022, 4, 15)).first()
    assert on["station_name"] == "B"


def test_late_months_give_the_history_of_a_full_rebuild(spark):
    names = {1: "A", 2: "A", 3: "A", 4: "B", 5: "A", 6: "A", 7: None, 8: "C"}
    usage = spark.createDataFrame([("s", 2024, m, n, "line", "red") for m, n in names.items()] + [("s", 2024, 13, "Z", "line", "red")],
                                  "station_code string, year int, month int, station_name string, line_name string, line_color string")
    whole = sorted(map(str, w.station_versions(usage).collect()))
    history = w.merge_history(None, usage.where("month NOT IN (4, 7)"))
    assert history.count() == 2
    history = w.merge_history(w.merge_history(history, usage.where("month = 7")), usage.where("month = 4"))
    assert sorted(map(str, history.collect())) == whole and len(whole) == 5


def test_facts_take_the_version_of_their_date(spark):
    day = lambda y, m: dt.date(y, m, 1)
    versions = spark.createDataFrame([("a", day(2019, 1), day(2021, 6), "old"), ("a", day(2021, 6), None, "new"), ("b", day(2023, 1), None, "b")],
                                     "code string, valid_from date, valid_to date, name string")
    facts = spark.createDataFrame([("a", day(2018, 12)), ("a", day(2019, 1)), ("a", day(2021, 5)), ("a", day(2021, 6)), ("a", day(2030, 1)), ("b", day(2022, 12))],
                                  "code string, day date")
    got = [(r["day"], r["name"]) for r in valid_at(facts, versions, "code", "day").orderBy("day").collect()]
    assert got == [(day(2019, 1), "old"), (day(2021, 5), "old"), (day(2021, 6), "new"), (day(2030, 1), "new")]


def test_months_of_sales_are_matched_once_for_each_row(spark):
    months = ["2024-03", "2024-3", "2024-12", "2024-10\n", "2024-13", "2024-00", "2024-0", "12024-01", "2024-001", " 2024-01", "2024/01", "", None]
    raw = spark.createDataFrame([(i, m, "T", "4 ROOM", "1", "S", "01 TO 03", 90.0, "A", 1990, None, 1.0) for i, m in enumerate(months)], RESALE_SCHEMA)
    accepted = w._resale_parts(raw)
    assert [(r["record_id"], r["_y"], r["_m"]) for r in accepted.orderBy("record_id").collect()] == [(0, 2024, 3), (1, 2024, 3), (2, 2024, 12), (3, 2024, 10)]
    plan = accepted._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("rlike") == 1 and "regexp_extract" not in plan


def test_a_leading_hash_leaves_first_rows_as_they_are(spark):
    rows = spark.createDataFrame([("a", None, 2, "x"), ("a", None, 1, "y"), (None, "a", 3, None), ("a", "b", 1, "z"), ("a", "b", 1, None)], "k string, l string, n int, v string")
    got = [sorted(map(tuple, w.first_by(rows, ["k", "l"], ["n"], ["v"], many_keys=m).collect()), key=str) for m in (False, True)]
    assert got[0] == got[1] == sorted([("a", None, "y"), (None, "a", None), ("a", "b", None)], key=str)
