"""A manifest of a dataset as a Merkle tree: one root digest, and a short proof for every document.

Each source has a tree over its documents in ``doc_id`` order, and the sources' roots form a tree of their own.
Three neighbouring nodes make a parent.  Trees are kept as segments: the inner nodes of up to six levels, stored
as records from a digest to its children.  Building and proving handle a segment at a time, so that neither the
size of a source nor the height of a tree matters to a task.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroframe.llm.tables import written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
SEGMENT_LEVELS = 6
SEGMENT_NODES = RUN**SEGMENT_LEVELS

NODE = "tree string, rank long, total long, digest string"
SEGMENT = f"{NODE}, records array<struct<digest: string, children: array<string>>>"
PROOF = "array<struct<left: string, right: string>>"


def leaf_digest(text: str = "text") -> Column:
    """SHA-256 of a document's fields: ``-`` for a null, else the size in bytes, a colon and the value."""
    values = [F.col(text if name == "text" else name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in values]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings of its ``proof``, from the leaf's level up, lead to."""
    return F.aggregate(proof, leaf, lambda digest, x: F.sha2(F.concat(x["left"], digest, x["right"]), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda x: F.concat(x["left"], x["right"])), ""), 256)


def digest(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``rank`` (from 0) and ``total`` within each ``tree``; a large tree is ranked in several ranges."""
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = written(nodes.repartitionByRange(parts, "tree", *order).withColumn("part", F.spark_partition_id()), "node-ranges")
    sizes = ranges.groupBy("tree", "part").agg(F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    sizes = sizes.select("tree", "part", before.alias("before"), F.sum("n").over(tree).alias("total"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    rows = ranges.withColumn("place", place).join(sizes, ["tree", "part"])
    return rows.withColumn("rank", F.col("before") + F.col("place")).drop("part", "place", "before")


def levels_left(total: int) -> int:
    """How many levels of parents ``total`` nodes need until one is left."""
    levels = 0
    while total > 1:
        total, levels = -(-total // RUN), levels + 1
    return levels


def segment_of(table: pa.Table) -> pa.Table:
    """Build the parents above neighbouring nodes; the row of the topmost one holds all records."""
    table = table.sort_by("rank")
    tree, rank, total = (table.column(x)[0].as_py() for x in ("tree", "rank", "total"))
    nodes, records = table.column("digest").to_pylist(), []
    for _ in range(min(SEGMENT_LEVELS, levels_left(total))):
        runs = [nodes[i : i + RUN] for i in range(0, len(nodes), RUN)]
        nodes = [digest(x) for x in runs]
        records += [{"digest": x, "children": y} for x, y in zip(nodes, runs)]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))]))]
    row = (tree, rank // SEGMENT_NODES, -(-total // SEGMENT_NODES), nodes[0], records)
    return pa.table([pa.array([x], kind) for x, kind in zip(row, kinds)], names=["tree", "rank", "total", "digest", "records"])


def segments(nodes: DataFrame) -> list[DataFrame]:
    """All segments of the trees over ``nodes``, from the leaves' segments up to those that hold a tree's root."""
    bands = []
    while not bands or (bands[-1].agg(F.max("total")).first()[0] or 1) > 1:
        grouped = nodes.select("tree", "rank", "total", "digest").groupBy("tree", F.floor(F.col("rank") / SEGMENT_NODES).alias("segment"))
        bands.append(written(grouped.applyInArrow(segment_of, SEGMENT), "tree-segments"))
        nodes = bands[-1]
    return bands


def descend(segment: pa.Table, ranks: list[int]) -> pa.Array:
    """The path to each of the nodes ``ranks`` below a segment, from the root down: what lies left and right of it.

    The digits of a rank choose the child at each level, and the children not chosen are collected.
    """
    row = segment.to_pylist()[0]
    children = {x["digest"]: x["children"] for x in row["records"]}
    above = [(x["left"], x["right"]) for x in row["path"]]
    levels, at = 0, row["digest"]
    while at in children and levels < SEGMENT_LEVELS:
        at, levels = children[at][0], levels + 1
    left, right, ends = [], [], [0]
    for rank in ranks:
        node, path = row["digest"], list(above)
        for level in reversed(range(levels)):
            digit = rank // RUN**level % RUN
            below = children[node]
            path.append(("".join(below[:digit]), "".join(below[digit + 1 :])))
            node = below[digit]
        left += [x[0] for x in path]
        right += [x[1] for x in path]
        ends.append(len(left))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"]))


def with_paths(nodes: DataFrame, band: DataFrame, tops: DataFrame) -> DataFrame:
    """``nodes`` with the ``path`` from the root to each and its tree's ``subroot``, both known for the ``tops`` of their segments."""
    names = nodes.columns

    def prove(below: pa.Table, segment: pa.Table) -> pa.Table:
        found = below.select(names).append_column("path", descend(segment, below.column("rank").to_pylist()))
        return found.append_column("subroot", pa.array(segment.column("subroot").to_pylist() * len(below), pa.string()))

    located = nodes.withColumn("segment", F.floor(F.col("rank") / SEGMENT_NODES))
    stored = band.join(tops.select("tree", "rank", "path", "subroot"), ["tree", "rank"]).withColumnRenamed("rank", "segment")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + f", path {PROOF}, subroot string"
    return located.groupBy("tree", "segment").cogroup(stored.groupBy("tree", "segment")).applyInArrow(prove, schema)


def all_paths(nodes: DataFrame, bands: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``nodes`` with ``path`` and ``subroot``, descending band by band from the roots of the trees in ``tops``."""
    for i in reversed(range(1, len(bands))):
        tops = written(with_paths(bands[i - 1].select("tree", "rank"), bands[i], tops), "tree-paths")
    return with_paths(nodes, bands[0], tops)


def document_proofs(docs: DataFrame, received: str | None = None) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot`` (its source's root), ``root`` and ``proof`` of every document.

    ``proof`` lists what lies left and right on each level, from the leaf up.  ``received`` names a column with the
    text as it arrived elsewhere; ``received_leaf`` is then the digest with that text.  Null fields differ from
    empty ones, a null source is a source of its own and comes first, and documents that share an id are ordered
    by their digests.  A table without rows has no root and no proofs.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("."), F.col("source").cast("string")), F.lit("")).alias("tree"), "doc_id",
        leaf_digest().alias("digest"), leaf_digest(received or "text").alias("received_leaf"),
    )
    leaves = written(ranked(written(leaves, "leaves"), "doc_id", "digest"), "ranked-leaves")
    bands = segments(leaves)
    sources = written(ranked(bands[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "source"), "sources")
    top = segments(sources)
    root = top[-1].first()
    start = top[-1].select("tree", "rank", F.array().cast(PROOF).alias("path"), F.lit(None).cast("string").alias("subroot"))
    subroots = all_paths(sources, top, start).select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("rank"), "path", F.col("digest").alias("subroot"))
    found = all_paths(leaves, bands, written(subroots, "source-paths")).withColumn("root", F.lit(root and root["digest"]).cast("string"))
    columns = ["doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.reverse("path").alias("proof")]
    return found.select(*columns, *(["received_leaf"] if received else []))


def verified_documents(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Check every document's received text against the manifest of the published ones.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of the siblings), ``folded_root``
    (what the received text and the siblings lead to) and ``verified``.
    """
    proofs = document_proofs(docs, received).withColumn("folded_root", folded(F.col("received_leaf"), F.col("proof")))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", siblings_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
