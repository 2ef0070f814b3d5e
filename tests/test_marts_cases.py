"""Hand-built edge cases for marts, ranks and row operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from metroframe.operators import marts, rows

from helpers import assert_same, duck_query, rows_of

RESALE_SCHEMA = ("record_id long, month string, town string, flat_type string, block string, street_name string, "
                 "storey_range string, floor_area_sqm double, flat_model string, lease_commence_date int, "
                 "remaining_lease string, resale_price double")


def resale(spark, rows_):
    return spark.createDataFrame(rows_, RESALE_SCHEMA)


@pytest.fixture()
def odd_resale(spark):
    return resale(spark, [
        (1, "2024-03", "ASHGROVE", "4 ROOM", "1", "A ST", "01 TO 03", 100.0, "Model A", 1990, "61 years 03 months", 500000.0),
        (2, "2024-03", "ASHGROVE", "4 ROOM", "1", "A ST", "01 TO 03", 0.0, "Model A", 1990, "61 years", 500000.0),
        (2, "2024-03", "ASHGROVE", "4 ROOM", "1", "A ST", "01 TO 03", 0.0, "Model A", 1990, "61 years", 500000.0),
        (3, "2024-3", "ashgrove", "5 ROOM", "2A", "B ST", "04 TO 06", -5.0, "model a", 1991, "61", 0.0),
        (4, None, None, None, None, None, None, None, None, None, None, None),
        (5, "2024/03", "", "3 ROOM", "3", "C ST", "07 TO 09", 300.0, "Model B", 2000, "bad", 2.5),
        (6, "2024-03", "ASHGROVE", "4 ROOM", "9", "D ST", "01 TO 03", 91.0, "Model A", 1990, None, 700000.0),
    ])


def test_town_summary_skips_zero_area_in_ratio(spark, odd_resale):
    got = {r["town"]: r for r in marts.town_summary(odd_resale).collect()}
    ash = got["ASHGROVE"]
    assert ash["total_txns"] == 4
    # ratios 5000 and 700000/91; the zero-area rows are skipped
    assert ash["price_per_sqm"] == round((5000 + 700000 / 91) / 2, 2)
    assert got[None]["total_txns"] == 1 and got[None]["avg_price"] is None


def test_half_rounding_rules(spark):
    df = resale(spark, [(1, "2024-01", "T", "X", "1", "S", "01", 2.5, "M", 2000, None, 2.5),
                        (2, "2024-01", "T", "X", "1", "S", "01", 2.5, "M", 2000, None, 2.5)])
    up = marts.monthly_price_stats(df).first()
    even = marts.town_type_stats(df).first()
    assert up["avg_price"] == 2.5 and even["avg_price"] == 2.5
    df2 = resale(spark, [(1, "2024-01", "T", "X", "1", "S", "01", 1.0, "M", 2000, None, 0.125),
                         (2, "2024-01", "T", "X", "1", "S", "01", 1.0, "M", 2000, None, 0.125)])
    assert marts.monthly_price_stats(df2).first()["avg_price"] == 0.13
    assert marts.town_type_stats(df2).first()["avg_price"] == 0.12


def test_rank_in_group_ties_and_nulls(spark, odd_resale):
    got = marts.rank_in_group(odd_resale)
    expected = duck_query(marts.RANK_IN_GROUP_SQL, frames={"resale_raw": odd_resale.toPandas()})
    assert_same(got, expected)
    ranks = {r["record_id"]: r["price_rank"] for r in got.where("town = 'ASHGROVE'").collect()}
    assert ranks[6] == 1 and ranks[1] == 2 and ranks[2] == 2


def test_rank_in_group_is_independent_of_partitioning(spark, odd_resale):
    a = marts.rank_in_group(odd_resale).toPandas()
    b = marts.rank_in_group(odd_resale.repartition(5)).toPandas()
    assert rows_of(a) == rows_of(b)


def test_station_rank_gaps_after_ties(spark):
    usage = spark.createDataFrame(
        [("A", "X1", "L", 10, 10), ("B", "X2", "L", 15, 5), ("C", "X3", "L", 5, 5), ("D", "X4", "L", None, 5)],
        "station_name string, station_code string, line_name string, tap_in_count long, tap_out_count long")
    ranks = {r["station_code"]: r["rank"] for r in marts.station_rank(usage).collect()}
    assert ranks == {"X1": 1, "X2": 1, "X3": 3, "X4": 4}


def test_group_vs_overall_and_above_average(spark, odd_resale):
    frames = {"resale_raw": odd_resale.toPandas()}
    assert_same(marts.group_vs_overall(odd_resale), duck_query(marts.GROUP_VS_OVERALL_SQL, frames=frames))
    assert_same(marts.above_average(odd_resale), duck_query(marts.ABOVE_AVERAGE_SQL, frames=frames))


def test_bands_are_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 300000.0, 300000.5, 1000000.0, 1000001.0, None]], "p double")
    got = [r[0] for r in df.select(rows.band_values(F.col("p"), [0, 300000, 500000, 700000, 1000000],
                                                    ["budget", "mid", "upper", "premium"])).collect()]
    assert got == [None, "budget", "mid", "premium", None, None]


def test_coerce_clean_parses_and_nulls(spark, odd_resale):
    got = {r["record_id"]: r for r in rows.coerce_clean(odd_resale).collect()}
    assert got[1]["lease_months"] == 735 and got[2]["lease_months"] == 732 and got[3]["lease_months"] == 732
    assert got[3]["month_date"].isoformat() == "2024-03-01" and got[5]["month_date"] is None
    assert got[5]["lease_months"] is None and got[2]["price_per_area"] is None


def test_dedupe_first_keeps_first_by_order(spark):
    df = spark.createDataFrame(
        [("A", 2024, 2, 1), ("A", 2024, 1, 9), ("A", 2024, 1, 9), ("B", 2023, 5, None), (None, 2020, 1, 1),
         (None, 2020, 1, 1), (None, 2021, 1, 1)], "station_code string, year int, month int, v int")
    got = sorted(rows.dedupe_first(df, "station_code", ["year", "month"]).collect(), key=lambda r: str(r))
    assert len(got) == 4
    assert [r for r in got if r["station_code"] == "A"][0]["month"] == 1


def test_drop_nulls_removes_all_null_columns(spark):
    df = spark.createDataFrame([(1, None, float("nan"), "x"), (2, None, 1.0, "y"), (None, None, None, None)],
                               "a long, b string, c double, d string")
    out = rows.drop_nulls(df, ["c"])
    assert out.columns == ["a", "c", "d"] and out.count() == 1


def test_pivot_mean(spark):
    df = spark.createDataFrame([("t", "x", 1.0), ("t", "x", 3.0), ("t", "y", 5.0)], "r string, c string, v double")
    got = marts.pivot_mean(df, "r", "c", "v", ["x", "y"]).first()
    assert got["x"] == 2.0 and got["y"] == 5.0


def test_filter_project_pushes_to_scan(spark, odd_resale, tmp_folder):
    path = f"{tmp_folder}/resale.parquet"
    odd_resale.write.parquet(path)
    df = spark.read.parquet(path)
    q = rows.filter_project(df, ["record_id", "town"], F.col("resale_price") > 1000)
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "resale_price" in plan
    assert q.count() == 4


def test_rank_in_group_bucket_offsets(spark):
    rows = [(i, "2024-01", "HOT" if i % 4 else "COLD", "4 ROOM", "1", "S", "01", 90.0, "M", 2000, None,
             float((i * 37) % 23) * 1000 if i % 11 else None) for i in range(1, 200)]
    df = resale(spark, rows)
    expected = duck_query(marts.RANK_IN_GROUP_SQL, frames={"resale_raw": df.toPandas()})
    for buckets in (2, 5, 64):
        assert_same(marts.rank_in_group(df, buckets=buckets), expected)


def test_rank_desc_matches_sql_rank(spark):
    rows = [(i, float((i * 7) % 13) if i % 9 else None) for i in range(1, 120)]
    df = spark.createDataFrame(rows, "id long, v double")
    expected = duck_query("SELECT id, v, CAST(rank() OVER (ORDER BY v DESC NULLS LAST) AS INTEGER) AS rank FROM t",
                          frames={"t": df.toPandas()})
    for buckets in (2, 4, 64):
        assert_same(marts.rank_desc(df, "v", buckets=buckets).select("id", "v", "rank"), expected)
