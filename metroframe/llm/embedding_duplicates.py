"""Near-duplicate vectors by a pigeonhole join over blocks of rotated coordinates.

Two unit vectors with a cosine of c are sqrt(2 - 2c) apart.  Their coordinates are rotated and split into blocks, and
in one block at least their squared distance is within the block's share of that.  For each block, vectors in order
of its leading coordinate form chunks of bounded size; only chunks within reach of each other are compared.  A pair
counts in the first block that finds it, after an exact check, so links are summed and never listed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroframe.llm.components import connected_components
from metroframe.llm.tables import map_batches, written

SIMILAR = 0.93
BLOCKS = 4
#: Vectors in a chunk, and in the sample that the rotation is fitted to.  Neither changes the result.
CHUNK_VECTORS, SAMPLE_VECTORS = 2048, 5000
CELLS = 10_000


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, ``size`` and ``unit`` (little-endian doubles) of all vectors that can link."""

    def scale(batch: pa.RecordBatch) -> pa.RecordBatch:
        units = []
        for x in batch.column(2).to_pylist():
            x = np.array(x or [0], np.float64)  # a null item becomes NaN
            top = np.abs(x).max()
            x = x / top if 0 < top < np.inf else x * 0
            units.append((x / np.sqrt(x @ x)).astype("<f8").tobytes() if np.isfinite(x).all() and x.any() else None)
        sizes = pa.array([len(u) // 8 if u else None for u in units], pa.int32())
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes, pa.array(units, pa.binary())], ["vec_id", "label", "size", "unit"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>")).where("label IS NOT NULL AND embedding IS NOT NULL")
    return map_batches(rows, scale, "vec_id long, label string, size int, unit binary").where("unit IS NOT NULL")


def rotation(sample: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Principal axes dealt to ``blocks`` in turn, so that each block leads with a coordinate that varies much; and the blocks' bounds."""
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
    parts = [np.arange(b, axes.shape[1], blocks) for b in range(blocks) if b < axes.shape[1]]
    return axes[:, np.concatenate(parts)], np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def compare(ids, copies, x, side, block: int, bounds: np.ndarray, similar: float):
    """Links between two chunks (or inside one): how many each vector has, and the smallest id it reaches here."""
    n, dims = len(ids), x.shape[1]
    budget = (2 - 2 * similar) * np.diff(bounds) / dims + 1e-9
    left, right = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
    links, root, found = np.zeros(n, np.int64), np.arange(n), []
    cut = slice(bounds[block], bounds[block + 1])
    squares = (x[:, cut] ** 2).sum(axis=1)
    for i in range(0, len(left), 512):
        rows = left[i : i + 512]
        near = squares[rows][:, None] + squares[right][None] - 2 * x[rows, cut] @ x[right, cut].T <= budget[block]
        a, b = np.nonzero(near)
        a, b = rows[a], right[b]
        for k in range(0, len(a), 100_000):
            p, q = a[k : k + 100_000], b[k : k + 100_000]
            keep = (p != q) & ((side[p] != side[q]) | (p < q))
            p, q = p[keep], q[keep]
            keep = np.einsum("ij,ij->i", x[p], x[q]) >= similar
            p, q = p[keep], q[keep]
            apart = np.add.reduceat((x[p] - x[q]) ** 2, bounds[:-1], axis=1) if len(p) else np.zeros((0, len(budget)))
            # Rounding may differ from the search above, so blocks before this one are asked in the same way.
            first = (apart[:, :block] > budget[:block]).all(axis=1)
            found.append((p[first], q[first]))
    if found:
        p, q = (np.concatenate(z) for z in zip(*found))
        np.add.at(links, p, copies[q])
        np.add.at(links, q, copies[p])
        order = np.argsort(ids, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.arange(n)
        low = rank.copy()
        while len(p):
            before = low.copy()
            np.minimum.at(low, p, low[q])
            np.minimum.at(low, q, low[p])
            if (low == before).all():
                break
        root = order[low]
    return links, ids[root]


def vector_links(vectors: DataFrame, similar: float = SIMILAR, blocks: int = BLOCKS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row with ``vec_id``, ``embedding`` and ``label``.

    Only vectors with the same label and size link.  Null or zero vectors, those with a null or endless item and
    those without a label have no links and stay alone.  Equal vectors are compared once and count as often as
    they occur.
    """
    every = written(unit_vectors(vectors), "unit-vectors")
    kinds = ["label", "size", "unit"]
    distinct = written(every.groupBy(*kinds).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    parts = []
    for (size,) in sorted(distinct.select("size").distinct().collect()):
        same = distinct.where(F.col("size") == size)
        axes, bounds = rotation(_matrix(pa.array([bytes(r.unit) for r in same.orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).select("unit").collect()])), blocks)
        parts.append(_links_of_size(same, axes, bounds, similar))
    links = None
    for part in parts:
        links = part if links is None else links.union(part)
    if links is None:
        return vectors.select(F.col("vec_id").cast("long"), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    links = written(links, "vector-links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    of_distinct = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        *kinds, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    linked = every.join(of_distinct, kinds).select("vec_id", "n_links", "component_id").distinct()
    rows = vectors.select(F.col("vec_id").cast("long")).join(linked, "vec_id", "left")
    rows = rows.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return rows.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links_of_size(distinct: DataFrame, axes: np.ndarray, bounds: np.ndarray, similar: float) -> DataFrame:
    reach = [float(np.sqrt((2 - 2 * similar) * n / len(axes))) + 1e-6 for n in np.diff(bounds)]

    def turn(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = _matrix(batch.column(3)) @ axes
        lead = pa.array(list(x[:, bounds[:-1]]), pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([r.tobytes() for r in x], pa.binary()), lead], ["id", "label", "copies", "x", "lead"])

    turned = written(map_batches(distinct.select("id", "label", "copies", "unit"), turn, "id long, label string, copies long, x binary, lead array<double>"), "turned", "none")
    placed = turned.select("id", "label", F.posexplode("lead").alias("block", "at")).withColumn("cell", F.floor(F.col("at") * CELLS))
    # Equal shares of the vectors in order of the coordinate: those of a crowded cell spread over its chunks.
    cells = placed.groupBy("label", "block", "cell").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("label", "block").orderBy("cell")) - F.col("n")
    placed = placed.join(cells.withColumn("before", before), ["label", "block", "cell"])
    chunk = F.floor((F.col("before") + F.pmod(F.xxhash64("id"), F.col("n"))) / CHUNK_VECTORS)
    placed = written(placed.select("id", "label", "block", "at", chunk.alias("chunk")), "chunks")
    ranges = placed.groupBy("label", "block", "chunk").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    other = ranges.select("label", "block", F.col("chunk").alias("other"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    far = F.element_at(F.array(*[F.lit(r) for r in reach]), F.col("block") + 1)
    met = ranges.join(other, ["label", "block"]).where((F.col("chunk") <= F.col("other")) & (F.col("low2") - F.col("high") <= far) & (F.col("low") - F.col("high2") <= far))
    # Side 0 is a chunk against itself, -1 and 1 are two chunks.
    same = F.col("chunk") == F.col("other")
    sides = F.when(same, F.array(F.struct(F.col("chunk").alias("mine"), F.lit(0).alias("side")))).otherwise(
        F.array(F.struct(F.col("chunk").alias("mine"), F.lit(-1).alias("side")), F.struct(F.col("other").alias("mine"), F.lit(1).alias("side")))
    )
    tasks = met.select("label", "block", "chunk", "other", F.inline(sides)).withColumnRenamed("chunk", "first").withColumnRenamed("mine", "chunk")
    rows = placed.select("id", "label", "block", "chunk").join(tasks, ["label", "block", "chunk"]).join(turned.select("id", "copies", "x"), "id")

    def run(table: pa.Table) -> pa.Table:
        ids, copies, side = (table[c].to_numpy() for c in ("id", "copies", "side"))
        links, root = compare(ids, copies, _matrix(table["x"]), side, table["block"][0].as_py(), bounds, similar)
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "root": root[some]})

    return rows.groupBy("label", "block", "first", "other").applyInArrow(run, "id long, links long, root long")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of every row of the ``embeddings`` table."""
    return vector_links(spark.read.parquet(f"{folder}/embeddings.parquet"))
