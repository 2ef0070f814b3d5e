"""Image rules on solid-colour rasters built in the test."""

from __future__ import annotations

import numpy as np
import pytest

from metroframe.operators import images as im

SCHEMA = "image_id long, file_name string, height int, width int, channels int, data binary"


def solid(image_id, rgb, h=8, w=8):
    arr = np.zeros((h, w, 3), dtype=np.uint8)
    arr[:, :] = rgb
    return (image_id, f"{image_id}.raw", h, w, 3, bytearray(arr.tobytes()))


@pytest.fixture()
def scenes(spark):
    rows = [solid(1, (0, 200, 0)), solid(2, (200, 200, 200)), solid(3, (0, 0, 200)), solid(4, (200, 0, 0)),
            (5, "broken.raw", 8, 8, 3, bytearray(b"\x00" * 10)), (6, "empty.raw", 8, 8, 3, None),
            (7, "grey.raw", 4, 4, 1, bytearray(bytes(range(0, 256, 16))))]
    return spark.createDataFrame(rows, SCHEMA)


def test_scene_rules(spark, scenes):
    got = {r["image_id"]: (r["prediction"], r["confidence"]) for r in im.scene_classify(scenes).collect()}
    assert got[1] == ("park/nature", 0.95)
    assert got[2] == ("building/infrastructure", 0.7)
    assert got[3] == ("sky/water", 0.9)
    assert got[4] == ("urban/mixed", 0.5)
    assert 5 not in got and 6 not in got


def test_histogram_counts_sum_to_pixels(spark, scenes):
    hist = im.channel_histograms(scenes).collect()
    per = {}
    for r in hist:
        per[(r["image_id"], r["channel"])] = per.get((r["image_id"], r["channel"]), 0) + r["count"]
    assert per[(1, "Green")] == 64 and per[(7, "Gray")] == 16
    grey = [r for r in hist if r["image_id"] == 7]
    assert all(r["mean"] is None for r in grey) and len(grey) == 8
    green = [r for r in hist if r["image_id"] == 1 and r["channel"] == "Green"]
    assert [r["count"] for r in green if r["bin"] == 6] == [64]


def test_preprocess_marks_invalid(spark, scenes):
    got = {r["image_id"]: r for r in im.preprocess_stats(scenes).collect()}
    assert got[5]["status"] == "invalid" and got[5]["mean"] is None
    assert got[1]["status"] == "ok"
    assert got[1]["mean"] == pytest.approx(round(0.587 * 200) / 255, abs=0.01)


def test_resize_keeps_solid_colour():
    arr = np.full((16, 24, 3), 77, dtype=np.uint8)
    out = im.resize(arr, 64, 64)
    assert out.shape == (64, 64, 3) and int(out.min()) == 77 and int(out.max()) == 77


def test_augment_gives_seven_variants(spark, scenes):
    got = im.augment(scenes).where("image_id = 1").collect()
    assert len(got) == 7
    bright = [r for r in got if r["variant"] == "brightness_1.3"][0]
    assert bright["mean"] == pytest.approx((0 + 255 + 0) / 3, abs=0.5)
