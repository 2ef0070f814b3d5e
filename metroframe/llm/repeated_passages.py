"""Bytes of documents that stand in a passage of 50 bytes or more of an earlier document.

Every 50-byte string belongs to the segment around its smallest hashed 24-byte string, so equal strings meet at the
same key wherever they stand.  Equal segments are settled by their hashes alone.  Where segments of one key differ,
at the ends of a repeated passage, suffix arrays over their text find the strings that they share.  Keys with too much
text for one suffix array are common lines in different surroundings; their strings are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.llm.manifest import ranked
from metroframe.llm.shingles import mix, powers, running_sum
from metroframe.llm.suffixes import DEPTH, shared_prefix_groups, suffix_array
from metroframe.llm.tables import map_batches, read_documents, slices, utf8_buffer, written

KEY_BYTES = 24
#: 50-byte strings in a segment, so that its length fits in a byte.
MOST_STRINGS = 100
SLICE_BYTES = 2_000_000
#: Text in one suffix array, on average, and the most that one key may add to it.
SHARD_BYTES = 4_000_000


def segments(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, start, end, key and text hash of the segments of all texts; each 50-byte string lies in one of them."""
    data, offsets = utf8_buffer(column)
    none = np.zeros(0, np.int64)
    if len(data) < DEPTH:
        return none, none, none, none, none
    up, down = powers(len(data))
    total = running_sum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)])
    least = mix((total[KEY_BYTES:] - total[:-KEY_BYTES]) * down[: len(data) - KEY_BYTES + 1])
    wide, width = 1, DEPTH - KEY_BYTES + 1
    while 2 * wide <= width:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    least = np.minimum(least[: len(least) - (width - wide)], least[width - wide :])
    doc = np.repeat(np.arange(len(column)), np.diff(offsets))
    whole = np.flatnonzero(doc[: len(least)] == doc[DEPTH - 1 :])
    key, doc = least[whole], doc[whole]
    if not len(whole):
        return none, none, none, none, none
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])])
    # Text that repeats itself keeps one key for long, and is cut all the same.
    since = np.arange(len(key)) - np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    first = np.flatnonzero(since % MOST_STRINGS == 0)
    last = np.append(first[1:], len(whole)) - 1
    start, end = whole[first], whole[last] + DEPTH
    text = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    return doc[first], start - offsets[doc[first]], end - offsets[doc[first]], key[first].view(np.int64), text.view(np.int64)


def _segment_rows(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for i, j in slices(batch.column(1), SLICE_BYTES):
                row, start, end, key, text = segments(batch.column(1)[i:j])
                place = (start << 8) | (end - start)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(text), pa.array(ids[i:j][row]), pa.array(place)], ["key", "text", "doc_id", "place"])

    return docs.mapInArrow(cut, "key long, text long, doc_id long, place long")


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From segments in the order of key, text and document: those that repeat an earlier document's, and one of each text where a key has several."""
    none = (np.zeros(0, np.int64),) * 4
    held, last_key, several = none, None, False  # the first document's segments of a key's first text
    owner = None  # key, text and first document of the latest text

    def out(rows, repeated):
        return pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.array(rows[2]), pa.array(rows[3]), pa.array(repeated)], ["key", "doc_id", "place", "repeated"])

    for batch in batches:
        if not batch.num_rows:
            continue
        key, text, doc, place = (c.to_numpy() for c in batch.columns)
        new_text = np.concatenate([[owner is None or (key[0], text[0]) != owner[:2]], (key[1:] != key[:-1]) | (text[1:] != text[:-1])])
        at = np.maximum.accumulate(np.where(new_text, np.arange(len(key)), -1))
        first_doc = np.where(at >= 0, doc[at], owner[2] if owner else 0)
        repeated = doc > first_doc
        owner = (key[-1], text[-1], first_doc[-1])
        yield out([x[repeated] for x in (key, text, doc, place)], np.ones(int(repeated.sum()), bool))
        rows = tuple(x[~repeated] for x in (key, text, doc, place))
        rows = tuple(np.concatenate([h, r]) for h, r in zip(held, rows))
        if not len(rows[0]):
            continue
        # A key has several texts if its first and last rows differ; the last key of a batch may go on.
        new_key = np.concatenate([[True], rows[0][1:] != rows[0][:-1]])
        first, group = np.flatnonzero(new_key), np.cumsum(new_key) - 1
        differs = np.maximum.reduceat((rows[1] != rows[1][first][group]).astype(np.int8), first).astype(bool)
        if several and rows[0][0] == last_key:
            differs[0] = True
        ready = differs[group]
        yield out([x[ready] for x in rows], np.zeros(int(ready.sum()), bool))
        open_rows = (group == group[-1]) & ~ready
        held, last_key, several = tuple(x[open_rows] for x in rows), rows[0][-1], bool(differs[-1])


def compare_shard(table: pa.Table) -> pa.Table:
    """Parts of the segments of one shard that also start in a smaller document."""
    doc, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
    texts = table["bytes"].to_pylist()
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    begins = np.cumsum(sizes + 1) - sizes - 1
    groups = shared_prefix_groups(suffix_array(data), data)
    row = np.repeat(np.arange(len(texts)), sizes + 1)
    inside = np.arange(len(data)) - begins[row]
    place = np.flatnonzero(inside + DEPTH <= sizes[row])
    least = np.full(len(data), np.iinfo(np.int64).max)
    np.minimum.at(least, groups[place], doc[row[place]])
    place = place[least[groups[place]] < doc[row[place]]]
    first = np.flatnonzero(np.diff(place, prepend=-9) != 1)
    last = np.append(first[1:], len(place)) - 1 if len(place) else first
    owner, begin = row[place[first]], inside[place[first]]
    begin = start[owner] + begin
    return pa.table({"doc_id": doc[owner], "start": begin, "end": begin + place[last] - place[first] + DEPTH})


def shared_strings(parts: DataFrame) -> DataFrame:
    """What ``compare_shard`` finds, as single 50-byte strings that meet by their own hash and not by the key."""
    at = F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - DEPTH)).alias("at")
    strings = parts.select("doc_id", "start", "bytes", at)
    strings = strings.select("doc_id", (F.col("start") + F.col("at")).alias("start"), F.unhex(F.md5(F.substring("bytes", F.col("at") + 1, F.lit(DEPTH)))).alias("string"))
    # Written, so that the join reads plain rows and Spark can split a string that very many documents share.
    least = written(strings.groupBy("string").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").select("string", "least"), "shared-strings")
    return strings.join(least, "string").where("doc_id > least").select("doc_id", "start", (F.col("start") + DEPTH).alias("end"))


def remove(text: str | None, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of a text's bytes without ``spans``, and how many separate runs that takes out."""
    data, out, done, runs = (text or "").encode(), [], 0, 0
    for i, j in sorted(spans):
        if i > done or not runs:
            out.append(data[done:i])
            runs += 1
        done = max(done, j)
    return b"".join([*out, data[done:]]), runs


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of bytes to remove; the spans of a document may overlap."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = _segment_rows(texts).repartition(parts, "key").sortWithinPartitions("key", "text", "doc_id")
    settled = written(ordered.mapInArrow(settle, "key long, doc_id long, place long, repeated boolean"), "segments")
    begin = F.shiftright("place", 8)
    whole = settled.where("repeated").select("doc_id", begin.alias("start"), (begin + F.col("place") % 256).alias("end"))

    unsettled = settled.where("NOT repeated").groupBy("doc_id").agg(F.collect_list(F.struct("key", "place")).alias("found"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                data, places = text.encode(), [x["place"] for x in found]
                cut = [data[p >> 8 : (p >> 8) + (p & 255)] for p in places]
                columns = [pa.array([x["key"] for x in found], pa.int64()), pa.array([doc] * len(cut), pa.int64()), pa.array([p >> 8 for p in places], pa.int64()), pa.array(cut, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "start", "bytes"])

    parts_of_text = written(texts.join(unsettled, "doc_id").select("doc_id", "text", "found").mapInArrow(fetch, "key long, doc_id long, start long, bytes binary"), "segment-texts")
    # At most one key for each SHARD_BYTES of text, so the list can go to every task.
    large = written(parts_of_text.groupBy("key").agg(F.sum(F.octet_length("bytes")).alias("size")).where(F.col("size") > SHARD_BYTES).select("key"), "large-keys")
    spread = None if large.isEmpty() else shared_strings(parts_of_text.join(F.broadcast(large), "key"))
    if spread is not None:
        parts_of_text = parts_of_text.join(F.broadcast(large), "key", "left_anti")
    size = parts_of_text.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES), parts if size > SHARD_BYTES else 1)
    shared = parts_of_text.groupBy(F.pmod("key", F.lit(shards)).alias("shard")).applyInArrow(compare_shard, "doc_id long, start long, end long")
    return whole.union(shared) if spread is None else whole.union(shared).union(spread)


def distinct_numbers(docs: DataFrame) -> DataFrame:
    """``docs`` with ``number``, which orders them as ``doc_id`` does and tells different texts of one id apart."""
    if docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.withColumn("number", F.col("doc_id"))
    docs = docs.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    numbers = ranked(written(docs.where("doc_id IS NOT NULL").select(F.lit("").alias("tree"), "doc_id", "digest").distinct(), "texts-by-id"), "doc_id", "digest")
    return docs.join(numbers.select("doc_id", "digest", F.col("rank").alias("number")), ["doc_id", "digest"], "left").drop("digest")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document.

    Null and empty texts keep nothing and lose nothing.  Rows with a null id stay whole.  Of different texts that
    share an id one counts as earlier; equal ones with equal ids lose the same.  Strings are judged on the texts as
    given, and never on what is left of them.
    """
    docs = distinct_numbers(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    spans = repeated_spans(docs.select(F.col("number").alias("doc_id"), "text")).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.join(spans.withColumnRenamed("doc_id", "number"), "number", "left")

    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        done = [remove(t, [(s["start"], s["end"]) for s in spans or []]) for t, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([k for k, _ in done], pa.binary()), pa.array([n for _, n in done], pa.int64())], ["doc_id", "text", "kept", "n_spans"])

    found = map_batches(rows.select("doc_id", "text", "spans"), clean, "doc_id long, text string, kept binary, n_spans long")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select("doc_id", "kept", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), "n_spans")


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of the ``documents`` table without passages of earlier ones."""
    left = without_repeated_passages(read_documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
