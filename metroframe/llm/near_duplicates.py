"""Near-duplicate documents by BagMinHash signatures of their five-word sequences, counted with repeats.

The number of times a sequence occurs is cut into levels that double in width.  Each level has a Poisson process of
points in time, so a frequent sequence costs a few levels and not each repeat.  The first point of each signature
slot over all of a document's levels is the same for two documents with the probability of their weighted Jaccard
similarity.  Documents that share a band of slots are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.llm.components import connected_components
from metroframe.llm.shingles import BASE, mix, running_sum, shingle_hashes, sorted_runs
from metroframe.llm.tables import binary_column, early_filters, map_batches, read_documents, slices, written

SIMILAR = 0.8
#: Documents with similarity 0.8 share a band with probability 1 - (1 - 0.8**5)**16 = 0.998.
BANDS, ROWS = 16, 5
SLOTS = BANDS * ROWS
SLICE_BYTES = 1_000_000
#: Documents that meet in one list: about twice this many, and twice these bytes of sequences.
BLOCK_DOCS, BLOCK_BYTES = 256, 4_000_000
SLICE_COLUMNS = 4096


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(hashes: np.ndarray, counts: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """One row of ``SLOTS`` first points for each document; infinite for documents without sequences.

    ``hashes`` are the distinct sequences of each document, ``counts`` how often it holds them.
    """
    found = np.full(n_docs * SLOTS, np.inf)
    weight = np.bincount(doc, counts, minlength=n_docs)
    # By this time nearly every slot has a point; documents that lack one get twice the time.
    until = (np.log(SLOTS) + 4) / np.maximum(weight, 1)
    todo = np.ones(n_docs, bool)
    while len(hashes):
        level = 0
        chosen = np.flatnonzero(todo[doc])
        while len(chosen):
            low, width = (1 << level) - 1, 1 << level
            chosen = chosen[counts[chosen] > low]
            active, state, time = chosen, mix(hashes[chosen] + np.uint64(level + 1)), np.zeros(len(chosen))
            while len(active):
                state = mix(state + np.uint64(0x9E3779B97F4A7C15))
                time = time - np.log(_uniform(state)) / (SLOTS * width)
                early = time <= until[doc[active]]
                active, state, time = active[early], state[early], time[early]
                place = mix(state ^ np.uint64(0xD1B54A32D192ED03))
                inside = low + _uniform(place) * width < counts[active]
                slot = (mix(place) % np.uint64(SLOTS)).astype(np.int64)
                np.minimum.at(found, (doc[active] * SLOTS + slot)[inside], time[inside])
            level += 1
        lacking = np.isinf(found.reshape(n_docs, SLOTS)).any(axis=1) & (weight > 0)
        if not lacking.any():
            break
        todo, until = lacking, until * 2
    return found.reshape(n_docs, SLOTS)


def sketches(docs: DataFrame) -> DataFrame:
    """``id``, ``content`` (equal for equal bags of sequences, null without words) and the hashes of its ``bands``."""

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        contents, bands = [], []
        for i, j in slices(batch.column(1), SLICE_BYTES):
            hashes, bounds = shingle_hashes(batch.column(1)[i:j])
            hashes, new, _ = sorted_runs(hashes, bounds)
            doc = np.repeat(np.arange(j - i), np.diff(bounds))
            sums = np.stack([running_sum(mix(hashes)), running_sum(mix(hashes ^ np.uint64(BASE)))], axis=1)
            content = sums[bounds[1:]] - sums[bounds[:-1]]
            runs = np.flatnonzero(new)
            counts = np.diff(np.append(runs, len(hashes)))
            points = signatures(hashes[runs], counts, doc[runs], j - i).view(np.uint64).reshape(j - i, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (j - i, BANDS)).copy()
            for r in range(ROWS):
                keys = mix(keys + points[:, :, r])
            for k in range(j - i):
                a, b = bounds[k], bounds[k + 1]
                contents.append(content[k].tobytes() if b > a else None)
                bands.append(keys[k].view(np.int64) if b > a else [])
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(contents, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["id", "content", "bands"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), sketch, "id long, content binary, bands array<long>")


def bags(docs: DataFrame) -> DataFrame:
    """``id`` and ``bag``: the sequences as ascending 32-bit hashes, in which repeats differ."""

    def collect(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        for i, j in slices(batch.column(1), SLICE_BYTES):
            hashes, bounds = shingle_hashes(batch.column(1)[i:j])
            hashes, _, nth = sorted_runs(hashes, bounds)
            small = (mix(hashes + nth.astype(np.uint64)) >> np.uint64(32)).astype("<u4")
            for a, b in zip(bounds[:-1], bounds[1:]):
                small[a:b].sort()
            parts.append(binary_column(small, bounds))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.concat_arrays(parts)], ["id", "bag"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), collect, "id long, bag binary")


def similar_pairs(pairs: DataFrame, found: DataFrame, similar: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose bags overlap by ``similar`` of their union or more."""

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(x.as_buffer(), "<u4"), np.frombuffer(y.as_buffer(), "<u4")
            if min(len(x), len(y)) < similar * max(len(x), len(y)):
                keep.append(False)
                continue
            both = np.sort(np.concatenate([x, y]), kind="stable")
            same = int((both[1:] == both[:-1]).sum())
            keep.append(same >= similar * (len(both) - same))
        return batch.select([0, 1]).filter(pa.array(keep))

    rows = pairs.join(found.select(F.col("id").alias("a"), F.col("bag").alias("x")), "a")
    rows = rows.join(found.select(F.col("id").alias("b"), F.col("bag").alias("y")), "b").select("a", "b", "x", "y")
    return map_batches(rows, compare, "a long, b long")


def linked_components(cells: DataFrame, similar: float) -> DataFrame:
    """Pairs ``a``, ``b`` of components that hold similar documents, from ``cells`` of documents (``id``, ``component``, ``bag``)."""

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for cell in batch.column(0):
            docs = cell.values
            component = docs.field("component").to_numpy()
            hashes = [np.frombuffer(bag.as_buffer(), "<u4") for bag in docs.field("bag")]
            size = np.array([len(h) for h in hashes])
            doc, joined = np.repeat(np.arange(len(size)), size), np.concatenate(hashes)
            order = np.argsort(joined, kind="stable")
            doc, column = doc[order], np.cumsum(np.diff(joined[order], prepend=joined[order[:1]]) != 0)
            same = np.zeros((len(size), len(size)))
            # A table of documents by sequences, a slice of the sequences at a time.
            for first in range(0, int(column[-1]) + 1, SLICE_COLUMNS):
                i, j = np.searchsorted(column, [first, first + SLICE_COLUMNS])
                holds = np.zeros((len(size), SLICE_COLUMNS if len(size) > 2 else int(column[j - 1]) - first + 1), np.float32)
                holds[doc[i:j], column[i:j] - first] = 1
                same += holds @ holds.T
            x, y = np.nonzero(same >= similar * (size[:, None] + size[None, :] - same))
            x, y = component[x], component[y]
            found.append(np.unique(np.stack([x[x > y], y[x > y]], axis=1), axis=0))
        pairs = np.concatenate(found)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return map_batches(cells.select("docs"), compare, "a long, b long").distinct()


def separate_members(members: DataFrame, clusters: DataFrame, found: DataFrame) -> DataFrame:
    """Bounded ``docs`` lists in which all documents meet that share a band and are in different ``clusters``.

    The documents outside the largest cluster of a band meet each other and those of that cluster, block by block.
    """
    placed = members.select("id", "band").join(clusters, "id").join(found.select("id", F.length("bag").alias("bytes")), "id")
    sizes = placed.groupBy("band", "component").agg((F.count("*") / BLOCK_DOCS + F.sum("bytes") / BLOCK_BYTES).alias("blocks"))
    bands = sizes.groupBy("band").agg(
        F.max(F.struct("blocks", "component")).alias("main"), F.sum("blocks").alias("blocks"), F.count("*").alias("n")
    ).where("n > 1")
    bands = bands.select("band", F.col("main.component").alias("main"), F.ceil("main.blocks").alias("n_main"), F.ceil(F.col("blocks") - F.col("main.blocks")).alias("n_rest"))
    cells = placed.join(bands, "band").withColumn("inside", F.col("component") == F.col("main"))
    cells = cells.withColumn("block", F.pmod(F.xxhash64("id"), F.when(F.col("inside"), F.col("n_main")).otherwise(F.greatest("n_rest", F.lit(1)))))
    # Blocks of the rest count from 0, those of the largest cluster from -1 down.
    rest = F.sequence(F.lit(0).cast("long"), F.col("n_rest") - 1)
    main = F.transform(F.sequence(F.lit(1).cast("long"), F.col("n_main")), lambda i: -i)
    meets = F.when(F.col("inside"), F.transform(rest, lambda r: F.struct((-F.col("block") - 1).alias("x"), r.alias("y")))).otherwise(
        F.transform(F.concat(main, rest), lambda o: F.struct(F.least(o, F.col("block")).alias("x"), F.greatest(o, F.col("block")).alias("y")))
    )
    cells = cells.select("id", "component", "band", F.explode(meets).alias("cell")).join(found, "id")
    return cells.groupBy("band", "cell").agg(F.collect_list(F.struct("id", "component", "bag")).alias("docs")).where("size(docs) > 1")


def near_duplicate_classes(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest id among its near-duplicates) and ``kept`` for every document.

    Documents without words stay alone, and so does one with a null id.  All documents of a band are compared with
    the one that meets most others, which is the source of a group of edited copies where it has one.  Those that
    are still in different clusters are then compared with each other, so no link between clusters is missed.
    """
    every = written(sketches(docs), "sketches")
    copies = every.where("content IS NOT NULL AND id IS NOT NULL").groupBy("content").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    copies = written(copies, "distinct-documents")
    members = copies.select("id", F.explode("bands").alias("band"))
    members = written(members.join(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"), "bands")
    reach = written(members.groupBy("id").agg(F.sum("n").alias("reach")), "reach")
    with early_filters(docs.sparkSession):
        found = written(bags(docs.select("doc_id", "text").join(reach.where("reach > 1").select(F.col("id").alias("doc_id")), "doc_id")), "bags", "none")

    hubs = members.join(reach, "id").groupBy("band").agg(F.max_by("id", F.struct("reach", -F.col("id"))).alias("hub"))
    met = members.join(hubs, "band").where("id != hub")
    pairs = met.select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct()
    near = connected_components(similar_pairs(pairs, found, similar))
    clusters = written(reach.select("id").join(near, "id", "left").select("id", F.coalesce("component", "id").alias("component")), "clusters")
    joined = connected_components(linked_components(separate_members(members, clusters, found), similar))
    clusters = clusters.join(joined.select(F.col("id").alias("component"), F.col("component").alias("whole")), "component", "left")

    classes = copies.select("content", F.col("id").alias("first")).join(clusters.withColumnRenamed("id", "first"), "first", "left")
    classes = classes.select("content", F.coalesce("whole", "component", "first").alias("class_id"))
    result = every.select("id", "content").join(classes, "content", "left").select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"))
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of the ``documents`` table."""
    return near_duplicate_classes(read_documents(spark, folder))
