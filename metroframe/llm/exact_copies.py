"""Exact copies by an index of live texts that takes new texts and withdrawals.

The index is a cuckoo filter in shards.  Each slot holds a 16-bit mark and, beside it, the stored text's SHA-256
and size.  A mark alone proves nothing, so every hit is checked against what its slot stores.  A shard that
overflows doubles its buckets and refills them from the stored keys.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.llm.tables import read_documents, written

SLOTS = 4
MOST_MOVES = 200
#: Texts of one shard, on average; a shard's index is held in memory.
SHARD_TEXTS = 200_000
#: A text with more than this share of all rows is common; fewer than 1 / share texts can be.
COMMON_SHARE = 0.001

INDEX = "sha256 binary, n_bytes long, doc_id long, row long, copies long"
WITHDRAWN, ADDED = 0, 1


class CuckooIndex:
    """Stored values by digest, each in one of two buckets of four slots."""

    def __init__(self, buckets: int = 256):
        self.clear(buckets)

    def clear(self, buckets: int) -> None:
        self.mask, self.size = buckets - 1, 0
        self.marks, self.stored = array("H", bytes(2 * SLOTS * buckets)), [None] * (SLOTS * buckets)

    def places(self, digest: bytes) -> tuple[int, int, int]:
        """The mark of a digest (never 0, which is a free slot) and its two buckets."""
        mark = int.from_bytes(digest[:2], "little") or 1
        bucket = int.from_bytes(digest[2:10], "little") & self.mask
        return mark, bucket, self.other(bucket, mark)

    def other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def find(self, digest: bytes) -> int:
        """The slot that stores ``digest``, or -1."""
        mark, first, second = self.places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.marks[slot] == mark and self.stored[slot][0] == digest:
                    return slot
        return -1

    def delete(self, slot: int) -> None:
        self.marks[slot], self.stored[slot] = 0, None
        self.size -= 1

    def insert(self, value: tuple) -> None:
        """Store ``value``, whose first item is its digest; the digest must not be there yet."""
        self.size += 1
        mark, bucket, second = self.places(value[0])
        for move in range(MOST_MOVES):
            for at in (bucket, second):
                for slot in range(at * SLOTS, at * SLOTS + SLOTS):
                    if not self.marks[slot]:
                        self.marks[slot], self.stored[slot] = mark, value
                        return
            slot = second * SLOTS + move % SLOTS
            mark, self.marks[slot] = self.marks[slot], mark
            value, self.stored[slot] = self.stored[slot], value
            bucket, second = second, self.other(second, mark)
        everything = [*self.values(), value]
        self.clear(2 * (self.mask + 1))
        for x in everything:
            self.insert(x)

    def values(self) -> Iterator[tuple]:
        return (x for x in self.stored if x is not None)


def keeps(doc_id: int | None, row: int) -> tuple:
    """Of equal texts the row with the largest id stays; a null id comes last, and the later row decides a tie."""
    return (doc_id is not None, doc_id or 0, row)


def live_texts(batches: Iterator[pa.RecordBatch], most: int | None = None) -> Iterator[pa.RecordBatch]:
    """Apply changes (``shard``, ``step`` and the columns of the index) in order and return what is live in each shard.

    With ``most``, the index is emptied whenever it holds that many texts; a text may then come out several times.
    """
    index, shard = CuckooIndex(), None

    def live() -> pa.RecordBatch:
        columns = zip(*index.values())
        names = [x.split()[0] for x in INDEX.split(", ")]
        kinds = [pa.binary(), *[pa.int64()] * 4]
        rows = [pa.array(x, kind) for x, kind in zip(columns, kinds)]
        return pa.RecordBatch.from_arrays([pa.array([shard] * index.size, pa.int32()), pa.array([ADDED] * index.size, pa.int32()), *rows], ["shard", "step", *names])

    for batch in batches:
        for at, step, *value in zip(*(x.to_pylist() for x in batch.columns)):
            if index.size and (at != shard or index.size == most):
                yield live()
                index.clear(256)
            shard = at
            slot = index.find(value[0])
            if slot < 0:
                if step == ADDED:
                    index.insert(tuple(value))
                continue
            old = index.stored[slot]
            index.delete(slot)
            if step == ADDED:
                digest, n_bytes, doc_id, row, copies = max(old, value, key=lambda x: keeps(x[2], x[3]))
                index.insert((digest, n_bytes, doc_id, row, old[4] + value[4]))
    if index.size:
        yield live()


def text_digests(docs: DataFrame) -> DataFrame:
    """``sha256`` and ``n_bytes`` of every whole text (null: empty) with its ``doc_id``; ``row`` tells equal ids apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.unhex(F.sha2(text, 256)).alias("sha256"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), F.lit(1).cast("long").alias("copies"),
    )


def updated_index(added: DataFrame, stored: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """The index after texts were withdrawn from ``stored`` and then others added.

    ``added`` and ``withdrawn`` come from ``text_digests``, ``stored`` from an earlier call.  Returns one row for
    each live text: its ``sha256`` and ``n_bytes``, the ``doc_id`` and ``row`` that stay, and how many ``copies``
    it has.  A withdrawn text loses all its copies, and counts as new when it comes back later.
    """
    spark = added.sparkSession
    names = [x.split()[0] for x in INDEX.split(", ")]
    n_texts = added.count() + (stored.count() if stored is not None else 0)
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_texts // SHARD_TEXTS))
    schema = f"shard int, step int, {INDEX}"

    def step(rows: DataFrame, number: int) -> DataFrame:
        return rows.select(F.lit(0).alias("shard"), F.lit(number).alias("step"), *names)

    # Each task first merges the copies among its own rows, so that a very common text costs a row for each task.
    merged = step(added, ADDED).mapInArrow(lambda batches: live_texts(batches, SHARD_TEXTS), schema)
    changes = merged.withColumn("step", F.lit(2))
    if stored is not None:
        changes = changes.union(step(stored, 0))
    if withdrawn is not None:
        changes = changes.union(step(withdrawn, 1))
    changes = changes.withColumn("shard", F.pmod(F.xxhash64("sha256"), F.lit(shards)).cast("int"))
    ordered = changes.repartitionById(shards, "shard").sortWithinPartitions("shard", "step")
    ordered = ordered.withColumn("step", F.when(F.col("step") == 1, WITHDRAWN).otherwise(ADDED))
    return ordered.mapInArrow(live_texts, schema).select(*names)


def copies_of_texts(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when all their characters are; a null text equals an empty one.  Of equal texts the row with
    the largest ``doc_id`` stays, and exactly one does, also where ids repeat or are null.
    """
    digests = written(text_digests(docs), "text-digests")
    index = written(updated_index(digests), "live-texts").select(
        "sha256", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.col("copies").alias("group_size")
    )
    least = F.lit(digests.count() * COMMON_SHARE)
    common = F.broadcast(index.where(F.col("group_size") > least))
    rare = digests.join(common.select("sha256"), "sha256", "left_anti").join(index.where(F.col("group_size") <= least), "sha256")
    found = digests.join(common, "sha256").unionByName(rare)
    return found.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact copies in the whole ``documents`` table."""
    return copies_of_texts(read_documents(spark, folder))
