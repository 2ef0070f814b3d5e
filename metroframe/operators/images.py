"""Image features over a table of decoded rasters.

Rows hold ``height, width, channels`` and ``data``: raw bytes, row-major,
channels interleaved.  Pixel work runs in NumPy inside ``mapInPandas`` on
the executors, one Arrow batch of images at a time; rules and thresholds
over the per-image figures are ordinary Spark expressions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroframe.functions.columns import round_half_even

# Weights of the ITU-R 601 grey conversion (red, green, blue).
GREY_WEIGHTS = (0.299, 0.587, 0.114)
# 3 x 3 edge-finding kernel: 8 at the centre, -1 around it.
EDGE_KERNEL = np.array([[-1, -1, -1], [-1, 8, -1], [-1, -1, -1]], dtype=float)


def valid_flag() -> F.Column:
    """True when the bytes hold exactly height x width x channels values."""
    return F.col("data").isNotNull() & (F.length("data") == F.col("height") * F.col("width") * F.col("channels"))


def to_array(data: bytes, h: int, w: int, c: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(h, w, c)


def rgb(arr: np.ndarray) -> np.ndarray:
    """Colour planes: grey repeated three times, RGBA without alpha."""
    if arr.shape[2] == 1:
        return np.repeat(arr, 3, axis=2)
    return arr[:, :, :3]


def _lanczos(x: np.ndarray, a: int = 3) -> np.ndarray:
    x = np.abs(x)
    out = np.sinc(x) * np.sinc(x / a)
    out[x >= a] = 0.0
    return out


def _resample_axis(arr: np.ndarray, size: int, axis: int, a: int = 3) -> np.ndarray:
    """Lanczos resampling along one axis, the filter widened when shrinking."""
    n = arr.shape[axis]
    scale = n / size
    support = a * max(scale, 1.0)
    weights = np.zeros((size, n))
    for i in range(size):
        center = (i + 0.5) * scale
        lo, hi = max(int(math.floor(center - support)), 0), min(int(math.ceil(center + support)), n)
        j = np.arange(lo, hi)
        k = _lanczos((j + 0.5 - center) / max(scale, 1.0), a)
        total = k.sum()
        weights[i, lo:hi] = k / total if total else 0.0
    moved = np.moveaxis(arr.astype(float), axis, 0)
    out = np.tensordot(weights, moved, axes=(1, 0))
    return np.moveaxis(out, 0, axis)


def resize(arr: np.ndarray, height: int, width: int) -> np.ndarray:
    """Lanczos (a = 3) resize to ``height x width``, rounded back to bytes."""
    out = _resample_axis(_resample_axis(arr, width, 1), height, 0)
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def grey(arr: np.ndarray) -> np.ndarray:
    """Grey bytes: 0.299 R + 0.587 G + 0.114 B, rounded."""
    c = rgb(arr).astype(float)
    g = c[:, :, 0] * GREY_WEIGHTS[0] + c[:, :, 1] * GREY_WEIGHTS[1] + c[:, :, 2] * GREY_WEIGHTS[2]
    return np.clip(np.rint(g), 0, 255).astype(np.uint8)


def convolve(arr: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """2-D convolution of every channel with edge replication, clipped to bytes."""
    kh, kw = kernel.shape
    ph, pw = kh // 2, kw // 2
    padded = np.pad(arr.astype(float), ((ph, ph), (pw, pw), (0, 0)), mode="edge")
    out = np.zeros(arr.shape, dtype=float)
    for y in range(kh):
        for x in range(kw):
            out += kernel[y, x] * padded[y:y + arr.shape[0], x:x + arr.shape[1], :]
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def gaussian_kernel(radius: float) -> np.ndarray:
    size = int(math.ceil(radius * 3)) * 2 + 1
    ax = np.arange(size) - size // 2
    g = np.exp(-(ax ** 2) / (2 * radius * radius))
    k = np.outer(g, g)
    return k / k.sum()


def preprocess_stats(df: DataFrame, size: int = 64) -> DataFrame:
    """Resize to ``size x size``, grey, scale to 0-1; min, max, mean and population std (4 dp)."""

    def run(batches):
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                if not r.valid:
                    out.append((r.image_id, "invalid", None, None, None, None))
                    continue
                g = grey(resize(to_array(r.data, r.height, r.width, r.channels), size, size)) / 255.0
                out.append((r.image_id, "ok", round(float(g.min()), 4), round(float(g.max()), 4),
                            round(float(g.mean()), 4), round(float(g.std()), 4)))
            yield pd.DataFrame(out, columns=["image_id", "status", "min", "max", "mean", "std"])

    src = df.select("image_id", "height", "width", "channels", "data", valid_flag().alias("valid"))
    return src.mapInPandas(run, "image_id long, status string, min double, max double, mean double, std double")


def channel_histograms(df: DataFrame, bins: int = 8) -> DataFrame:
    """Per image and channel: counts in ``bins`` equal bins over [0, 256), zero bins included."""
    width = 256 // bins

    def run(batches):
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                arr = to_array(r.data, r.height, r.width, r.channels)
                planes = [("Gray", arr[:, :, 0])] if r.channels == 1 else \
                    list(zip(["Red", "Green", "Blue"], [arr[:, :, i] for i in range(3)]))
                for name, plane in planes:
                    counts = np.bincount((plane.astype(int) // width).ravel(), minlength=bins)[:bins]
                    colour = name != "Gray"
                    mean = float(plane.mean()) if colour else None
                    std = float(plane.std()) if colour else None
                    out += [(r.image_id, name, i, int(counts[i]), mean, std) for i in range(bins)]
            yield pd.DataFrame(out, columns=["image_id", "channel", "bin", "count", "mean", "std"])

    src = df.where(valid_flag()).select("image_id", "height", "width", "channels", "data")
    hist = src.mapInPandas(run, "image_id long, channel string, bin int, count long, mean double, std double")
    return hist.select("image_id", "channel", "bin", "count", round_half_even("mean", 2).alias("mean"),
                       round_half_even("std", 2).alias("std"))


def channel_stats(df: DataFrame) -> DataFrame:
    """Per valid image: mean, population std and median of red, green and blue, and brightness."""

    def run(batches):
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                c = rgb(to_array(r.data, r.height, r.width, r.channels)).astype(float)
                vals = []
                for i in range(3):
                    p = c[:, :, i]
                    vals += [float(p.mean()), float(p.std()), float(np.median(p))]
                out.append((r.image_id, r.channels, *vals, float(c.mean())))
            yield pd.DataFrame(out, columns=["image_id", "channels", "red_mean", "red_std", "red_median", "green_mean",
                                             "green_std", "green_median", "blue_mean", "blue_std", "blue_median",
                                             "brightness"])

    schema = ("image_id long, channels int, red_mean double, red_std double, red_median double, green_mean double, "
              "green_std double, green_median double, blue_mean double, blue_std double, blue_median double, "
              "brightness double")
    src = df.where(valid_flag()).select("image_id", "height", "width", "channels", "data")
    return src.mapInPandas(run, schema)


def color_features(df: DataFrame) -> DataFrame:
    """Colour features of valid three-channel images; green ratio = green mean / (brightness + 1)."""
    stats = channel_stats(df.where(F.col("channels") == 3))
    return stats.select(
        "image_id", "red_mean", "red_std", "red_median", "green_mean", "green_std", "green_median",
        "blue_mean", "blue_std", "blue_median", "brightness",
        (F.col("green_mean") / (F.col("brightness") + 1)).alias("green_ratio"))


def scene_classify(df: DataFrame) -> DataFrame:
    """Rule-based scene label from channel means; the first matching rule wins."""
    stats = channel_stats(df)
    r, g, b = F.col("red_mean"), F.col("green_mean"), F.col("blue_mean")
    s = r + g + b
    green_share = F.when(s > 0, g / s).otherwise(F.lit(0.0))
    blue_share = F.when(s > 0, b / s).otherwise(F.lit(0.0))
    mean3 = s / 3
    spread = F.sqrt(((r - mean3) ** 2 + (g - mean3) ** 2 + (b - mean3) ** 2) / 3)
    label = (F.when(green_share > 0.38, F.lit("park/nature"))
             .when((spread < 15) & (r > 150), F.lit("building/infrastructure"))
             .when(blue_share > 0.38, F.lit("sky/water")).otherwise(F.lit("urban/mixed")))
    conf = (F.when(green_share > 0.38, F.least(green_share * 2, F.lit(0.95)))
            .when((spread < 15) & (r > 150), F.lit(0.7))
            .when(blue_share > 0.38, F.least(blue_share * 2, F.lit(0.9))).otherwise(F.lit(0.5)))
    return stats.select("image_id", label.alias("prediction"), F.round(conf, 4).alias("confidence"),
                        r.alias("avg_red"), g.alias("avg_green"), b.alias("avg_blue"))


RASTER_SCHEMA = "image_id long, variant string, height int, width int, channels int, data binary, mean double"


def _raster_rows(image_id, variant, arr):
    return (image_id, variant, int(arr.shape[0]), int(arr.shape[1]), int(arr.shape[2]), arr.tobytes(), float(arr.mean()))


def filters(df: DataFrame, size: int = 64, blur_radius: float = 2.0) -> DataFrame:
    """Edge-detected and Gaussian-blurred versions of each image resized to ``size x size`` in colour."""
    kernel = gaussian_kernel(blur_radius)

    def run(batches):
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                small = resize(rgb(to_array(r.data, r.height, r.width, r.channels)), size, size)
                out.append(_raster_rows(r.image_id, "edges", convolve(small, EDGE_KERNEL)))
                out.append(_raster_rows(r.image_id, "blurred", convolve(small, kernel)))
            yield pd.DataFrame(out, columns=["image_id", "variant", "height", "width", "channels", "data", "mean"])

    src = df.where(valid_flag()).select("image_id", "height", "width", "channels", "data")
    return src.mapInPandas(run, RASTER_SCHEMA)


def rotate(arr: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate counter-clockwise about the centre, same size, nearest neighbour, black fill."""
    h, w = arr.shape[:2]
    t = math.radians(degrees)
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    yy, xx = np.mgrid[0:h, 0:w]
    sx = math.cos(t) * (xx - cx) - math.sin(t) * (yy - cy) + cx
    sy = math.sin(t) * (xx - cx) + math.cos(t) * (yy - cy) + cy
    sxi, syi = np.rint(sx).astype(int), np.rint(sy).astype(int)
    inside = (sxi >= 0) & (sxi < w) & (syi >= 0) & (syi < h)
    out = np.zeros_like(arr)
    out[inside] = arr[syi[inside], sxi[inside]]
    return out


def brightness(arr: np.ndarray, factor: float) -> np.ndarray:
    return np.clip(np.rint(arr.astype(float) * factor), 0, 255).astype(np.uint8)


def contrast(arr: np.ndarray, factor: float) -> np.ndarray:
    mean = float(np.rint(grey(arr).mean()))
    return np.clip(np.rint(mean + factor * (arr.astype(float) - mean)), 0, 255).astype(np.uint8)


def augment(df: DataFrame) -> DataFrame:
    """Seven variants per image: mirror, rotations of +15 and -15 degrees, brightness 0.7 and 1.3, contrast 0.8 and 1.2."""

    def run(batches):
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                a = to_array(r.data, r.height, r.width, r.channels)
                variants = [("mirror", a[:, ::-1, :]), ("rotate_15", rotate(a, 15)), ("rotate_-15", rotate(a, -15)),
                            ("brightness_0.7", brightness(a, 0.7)), ("brightness_1.3", brightness(a, 1.3)),
                            ("contrast_0.8", contrast(a, 0.8)), ("contrast_1.2", contrast(a, 1.2))]
                out += [_raster_rows(r.image_id, name, np.ascontiguousarray(v)) for name, v in variants]
            yield pd.DataFrame(out, columns=["image_id", "variant", "height", "width", "channels", "data", "mean"])

    src = df.where(valid_flag()).select("image_id", "height", "width", "channels", "data")
    return src.mapInPandas(run, RASTER_SCHEMA)
