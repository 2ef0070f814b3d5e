"""Statistical tests and resampling checked against known values and their laws."""

from __future__ import annotations

import math

import numpy as np
import pytest

from metroframe.functions.distributions import chi2_sf, t_two_sided_p
from metroframe.operators import profile


def test_tail_probabilities():
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.07339, abs=1e-4)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-6)
    assert chi2_sf(10.0, 4) == pytest.approx(0.040428, abs=1e-5)


def test_two_sample_t(spark):
    rows = [("a", float(v)) for v in [1, 2, 3, 4, 5]] + [("b", float(v)) for v in [3, 4, 5, 6, 7, 8]]
    df = spark.createDataFrame(rows, "g string, v double")
    r = profile.two_sample_t(spark, df, "g", "v", "a", "b").first()
    sa, sb = np.var([1, 2, 3, 4, 5], ddof=1), np.var([3, 4, 5, 6, 7, 8], ddof=1)
    sp2 = (4 * sa + 5 * sb) / 9
    t = (3 - 5.5) / math.sqrt(sp2 * (1 / 5 + 1 / 6))
    assert r["t"] == pytest.approx(t) and r["df"] == 9 and 0 < r["p_value"] < 0.05
    single = profile.two_sample_t(spark, df.where("v != 2 OR g = 'b'").where("g = 'b' OR v = 1"), "g", "v", "a", "b").first()
    assert single["t"] is None and single["p_value"] is None


def test_chi_square_zero_cells(spark):
    rows = [("x", "p")] * 3 + [("y", "q")] * 2 + [(None, "p")]
    df = spark.createDataFrame(rows, "town string, flat_type string")
    cells = {(r["town"], r["flat_type"]): r for r in profile.chi_square(df, "town", "flat_type").collect()}
    assert len(cells) == 4 and cells[("x", "q")]["observed"] == 0
    assert cells[("x", "p")]["expected"] == pytest.approx(3 * 3 / 5)
    assert cells[("x", "p")]["dof"] == 1 and cells[("x", "p")]["chi2"] == pytest.approx(5.0)


def test_bootstrap_law(spark):
    rng = np.random.default_rng(1)
    vals = rng.normal(500000, 80000, 4000)
    df = spark.createDataFrame([(float(v),) for v in vals], "resale_price double")
    reps = profile.bootstrap_means(df, "resale_price", 200, 42).toPandas()
    se = vals.std(ddof=1) / math.sqrt(len(vals))
    assert len(reps) == 200
    assert abs(reps["mean"].mean() - vals.mean()) < 4 * se
    assert abs(reps["mean"].std(ddof=1) - se) < 0.25 * se


def test_bootstrap_of_repeated_values(spark):
    rng = np.random.default_rng(2)
    values = np.repeat(rng.normal(100, 20, 40), rng.integers(1, 2000, 40))
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    first = profile.bootstrap_means(df, "v", 200, 7).toPandas().sort_values("replicate")
    again = profile.bootstrap_means(df.repartition(5), "v", 200, 7).toPandas().sort_values("replicate")
    error = values.std(ddof=1) / math.sqrt(len(values))
    assert np.allclose(first["mean"], again["mean"])
    assert abs(first["mean"].mean() - values.mean()) < 4 * error and abs(first["mean"].std(ddof=1) - error) < 0.25 * error


def test_poisson_draws_follow_their_law():
    draws = np.random.default_rng(4).random(200_000)
    for mean in (1, 30, 100_000):
        counts = profile.poisson_draws(draws, mean)
        assert counts.mean() == pytest.approx(mean, abs=5 * math.sqrt(mean / len(draws))) and counts.var() == pytest.approx(mean, rel=0.02)


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, None)], "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in profile.correlation_matrix(df).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] == 1.0 and got[("a", "c")] == 1.0


def test_describe_single_row(spark):
    df = spark.createDataFrame([(7.0,)], "x double")
    r = profile.describe(df).first()
    assert r["count"] == 1 and r["std"] is None and r["q25"] == 7.0 and r["max"] == 7.0


def test_chi_square_takes_values_as_stored(spark):
    rows = [("x", "4 ROOM"), ("x", "4 Room"), ("y", "4 ROOM"), ("y", "1.5"), ("y", "1.5")]
    cells = profile.chi_square(spark.createDataFrame(rows, "a string, b string"), "a", "b").collect()
    assert {(r["a"], r["b"]): r["observed"] for r in cells} == {
        ("x", "4 ROOM"): 1, ("x", "4 Room"): 1, ("x", "1.5"): 0, ("y", "4 ROOM"): 1, ("y", "4 Room"): 0, ("y", "1.5"): 2}
    assert cells[0]["dof"] == 2


def test_describe_column_without_values(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "x double, y double")
    got = {r["column"]: r for r in profile.describe(df).collect()}
    assert got["y"]["count"] == 0 and got["y"]["q50"] is None and got["x"]["q50"] == 1.5
