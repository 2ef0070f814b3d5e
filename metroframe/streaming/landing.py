"""Resale marts kept current from CSV files that land in a folder.

Each go reads only the files that have come since the last one: the stream's
checkpoint remembers them.  Their rows are appended to the raw table, and their
counts, sums and extremes are merged into the stored state of each mart, so no
loaded file or raw row is read again.  Rows and states are written under the
number of their batch, and a state starts from the one before, so a batch that
is repeated after a failure gives the same files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroframe.functions.columns import round_half_up
from metroframe.operators.marts import SUM_TYPE
from metroframe.sources.files import CSV_OPTIONS
from metroframe.sources.tables import is_directory

#: Landed files write a null as \\N, so that it differs from empty text.
LANDED_CSV = {**CSV_OPTIONS, "nullValue": "\\N"}

#: Each mart's keys.
MARTS = {"hdb_monthly": ["month", "town", "flat_type"], "hdb_town_summary": ["town"]}
#: Measures of a state and how two states of one key merge.
MERGED_BY = {"rows": F.sum, "prices": F.sum, "price_sum": F.sum, "min_price": F.min, "max_price": F.max,
             "areas": F.sum, "area_sum": F.sum, "ratios": F.sum, "ratio_sum": F.sum}


def measures(rows: DataFrame, keys: list[str]) -> DataFrame:
    """What a mart needs to know of some rows, in figures that merge with those of others."""
    price, area = F.col("resale_price"), F.col("floor_area_sqm")
    ratio = F.when(area != 0, price / area)
    total = lambda c: F.sum(c.cast(SUM_TYPE)).cast("decimal(38,10)")
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(price).alias("prices"), total(price).alias("price_sum"), F.min(price).alias("min_price"), F.max(price).alias("max_price"),
        F.count(area).alias("areas"), total(area).alias("area_sum"), F.count(ratio).alias("ratios"), total(ratio).alias("ratio_sum"),
    )


def merged(states: DataFrame, keys: list[str]) -> DataFrame:
    """One state for each key; null keys are keys of their own."""
    types = dict(states.dtypes)
    return states.groupBy(*keys).agg(*[by(name).cast(types[name]).alias(name) for name, by in MERGED_BY.items()])


class LandedSales:
    """The raw table and the marts under ``root``, fed from the CSV files in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, root: str, schema: T.StructType):
        self.spark, self.folder, self.root, self.schema = spark, folder, root, schema

    def state(self, mart: str, before: int | None = None) -> DataFrame | None:
        """The newest state of a mart, or the newest of an earlier batch than ``before``."""
        path = os.path.join(self.root, f"{mart}_state")
        if not is_directory(self.spark, path):
            return None
        states = self.spark.read.parquet(path)
        earlier = states if before is None else states.where(F.col("batch_id") < before)
        newest = earlier.agg(F.max("batch_id")).first()[0]
        return None if newest is None else states.where(F.col("batch_id") == newest).drop("batch_id")

    def load(self) -> None:
        """Load all files that have landed since the last call, and stop."""

        def store(part: DataFrame, name: str, batch_id: int) -> None:
            part.write.mode("overwrite").parquet(os.path.join(self.root, name, f"batch_id={batch_id}"))

        def each_batch(batch: DataFrame, batch_id: int) -> None:
            store(batch, "raw_resale", batch_id)
            rows = self.spark.read.schema(self.schema).parquet(os.path.join(self.root, "raw_resale", f"batch_id={batch_id}"))
            for mart, keys in MARTS.items():
                new, old = measures(rows, keys), self.state(mart, batch_id)
                store(new if old is None else merged(old.unionByName(new), keys), f"{mart}_state", batch_id)

        files = self.spark.readStream.schema(self.schema).options(**LANDED_CSV).csv(self.folder)
        query = (files.writeStream.foreachBatch(each_batch).option("checkpointLocation", os.path.join(self.root, "progress"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def mart(self, name: str) -> DataFrame:
        """A mart over every row that has been loaded: counts, mean, lowest and highest price, mean area."""
        state = self.state(name)
        if state is None:
            state = measures(self.spark.createDataFrame([], self.schema), MARTS[name])
        mean = lambda total, n: round_half_up(F.when(F.col(n) > 0, F.col(total) / F.col(n)), 2).cast("double")
        figures = [mean("price_sum", "prices").alias("avg_price"), round_half_up("min_price", 2).alias("min_price"),
                   round_half_up("max_price", 2).alias("max_price"), mean("area_sum", "areas").alias("avg_area")]
        if name == "hdb_monthly":
            return state.select(*MARTS[name], F.col("rows").alias("txn_count"), *figures)
        return state.select(*MARTS[name], F.col("rows").alias("total_txns"), *figures, mean("ratio_sum", "ratios").alias("price_per_sqm"))
