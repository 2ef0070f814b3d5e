"""Image queries over the camera image table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.operators import images as im
from metroframe.plans.warehouse import new_warehouse
from metroframe.sources.tables import read_table


def _images(spark, folder):
    return read_table(spark, folder, "scene_images")


def image_preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Grey 64 x 64 pixel statistics per image."""
    return im.preprocess_stats(_images(spark, folder), 64)


def image_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Edge and blur variants per image."""
    return im.filters(_images(spark, folder), 64, 2.0)


def color_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Channel histograms per image."""
    return im.channel_histograms(_images(spark, folder), 8)


def scene_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Scene labels; each prediction is also appended to the model metrics log."""
    wh = new_warehouse(spark, "scene_classify")
    out = im.scene_classify(_images(spark, folder))
    wh.write(out, "scene_predictions")
    preds = wh.read("scene_predictions")
    log = preds.select(F.lit("SimpleImageClassifier").alias("model_name"), F.lit("cv").alias("model_type"),
                       F.lit("confidence").alias("metric_name"), F.col("confidence").alias("metric_value"),
                       F.lit(None).cast("string").alias("parameters"), F.current_timestamp().alias("trained_at"),
                       F.lit(1).cast("long").alias("dataset_size"), F.col("prediction").alias("notes"))
    wh.write(log, "model_metrics", mode="append")
    return preds


def color_features(spark: SparkSession, folder: str) -> DataFrame:
    """Colour features per RGB image."""
    return im.color_features(_images(spark, folder))


def image_augment(spark: SparkSession, folder: str) -> DataFrame:
    """Seven augmented variants per image."""
    return im.augment(_images(spark, folder))
