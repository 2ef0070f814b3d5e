"""Packing documents into training sequences of one length, as a cutting-stock problem.

Long documents are cut into whole sequences and a rest.  The histogram of piece lengths goes through a linear
program over sequence patterns: a knapsack dynamic program prices new patterns until none lowers the number
of sequences.  The rounded patterns are then dealt to the pieces, ranked within their length class.  Only the
histogram and the patterns pass the driver, and their size depends on the sequence length alone.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroframe.llm.tables import map_batches, read_documents, written
from metroframe.llm.tokens import default_tokenizer, encoder

SEQUENCE_TOKENS = 2048
#: Piece lengths are rounded up to a multiple of this many tokens in the linear program.
CLASS_TOKENS = 8


#: ``ids`` has two bytes for each id where the vocabulary allows it.
PIECE = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, ids binary, class int, part int, place long, kind string"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = SEQUENCE_TOKENS, kind: str | None = None) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``length``.

    Returns ``doc_id``, ``start`` (ids before the piece), ``length``, ``doc_tokens``, ``ids`` and the checksum of
    the ids as 32-bit integers.  ``kind`` is the value of that column of ``docs`` (null or no column: empty text).
    ``place`` counts the pieces of one kind and length ``class`` in each ``part``, so that packing needs no order
    over them; the table must be stored before it is used.  A null or empty text gives one piece with the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, part, places = encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        types = [pa.int64()] * 5 + [pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.string()]
        names = [x.split()[0] for x in PIECE.split(", ")]
        end = np.array([end_id], tool.dtype).tobytes()
        for batch in batches:
            rows = []
            for key, text, group in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(tool.encode(text) + end, tool.dtype)
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    size = -(-len(piece) // CLASS_TOKENS)
                    rows.append((key, start, len(piece), len(ids), zlib.crc32(piece.astype("<u4")), piece.tobytes(), size, part, places[group, size], group))
                    places[group, size] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    group = F.coalesce(F.col(kind).cast("string"), F.lit("")) if kind else F.lit("")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), group.alias("kind")).mapInArrow(cut, PIECE)


def price_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size so that the sizes fit in ``capacity`` and their values add up to the most."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        best[room] = best[room - 1]
        if fits:
            total = values[:fits] + best[room - sizes[:fits]]
            top = int(np.argmax(total))
            if total[top] > best[room] + 1e-12:
                best[room], choice[room] = total[top], top
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return pattern


def cutting_stock(demand: np.ndarray, sizes: np.ndarray, capacity: int, most_steps: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often the linear program uses each, for ``demand`` items of ascending ``sizes``.

    Revised simplex by column generation.  Every step keeps a feasible plan, so stopping at ``most_steps``
    costs some padding and nothing else.
    """
    each = capacity // sizes
    patterns, inverse, used = np.diag(each).astype(float), np.diag(1.0 / each), demand / each
    for _ in range(most_steps):
        prices = inverse.sum(axis=0)
        pattern = price_pattern(prices, sizes, capacity)
        if prices @ pattern <= 1 + 1e-7:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratio))
        used = np.maximum(used - ratio[out] * change, 0)
        used[out] = ratio[out]
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        patterns[:, out] = pattern
    return patterns, used


def whole_plan(demand: np.ndarray, sizes: np.ndarray, capacity: int) -> Counter:
    """Patterns with whole counts that use up ``demand``; what rounding down leaves over goes best-fit."""
    patterns, used = cutting_stock(demand, sizes, capacity)
    plan, left = Counter(), demand.astype(np.int64).copy()
    for pattern, times in zip(patterns.T.astype(np.int64), np.floor(used + 1e-6).astype(np.int64)):
        taken = pattern > 0
        times = min(times, int((left[taken] // pattern[taken]).min())) if taken.any() else 0
        if times > 0:
            plan[tuple(pattern)] += times
            left -= times * pattern
    bins: list[list] = [[] for _ in range(capacity + 1)]  # by free room
    for i in np.argsort(-sizes):
        for _ in range(left[i]):
            room = next((r for r in range(sizes[i], capacity + 1) if bins[r]), None)
            items = bins[room].pop() if room else []
            bins[(room or capacity) - sizes[i]].append([*items, i])
    for items in (x for same in bins for x in same):
        plan[tuple(np.bincount(items, minlength=len(sizes)))] += 1
    return plan


def assign_sequences(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of ``token_pieces``.

    A sequence holds pieces of one ``kind``.  A piece's rank in its length class is its place in its part behind the
    parts before, so that only a table with a row for each part and class is joined to the pieces.  Repeated rows
    are packed as often as they occur.
    """
    spark = pieces.sparkSession
    parts = written(pieces.groupBy("kind", "class", "part").agg(F.count("*").alias("n")), "piece-counts")
    histogram = sorted(parts.groupBy("kind", "class").agg(F.sum("n")).collect())
    rows, sequence = [], 0
    for kind, same in groupby(histogram, key=lambda x: x[0]):
        sizes, demand = np.array([x[1:] for x in same], np.int64).T
        cursor = np.zeros(len(sizes), np.int64)
        for pattern, times in whole_plan(demand, sizes, length // CLASS_TOKENS).items():
            for i in np.flatnonzero(pattern):
                rows.append((kind, int(sizes[i]), int(cursor[i]), int(cursor[i] + pattern[i] * times), sequence, int(times)))
                cursor[i] += pattern[i] * times
            sequence += int(times)
    plan = spark.createDataFrame(rows, "kind string, class int, low long, high long, first long, times long")

    before = F.sum("n").over(Window.partitionBy("kind", "class").orderBy("part")) - F.col("n")
    # Stored, so that Spark knows its size and broadcasts it only where it is small.
    before = written(parts.select("kind", "class", "part", before.alias("before")), "piece-ranks")
    ranked = pieces.join(before, ["kind", "class", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    # The plan has a few rows for each kind and length class, so its size doesn't grow with the documents.
    dealt = ranked.join(F.broadcast(plan), ["kind", "class"]).where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    dealt = dealt.withColumn("sequence_id", F.col("first") + (F.col("rank") - F.col("low")) % F.col("times"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank")
    dealt = dealt.withColumn("offset", F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length"))
    return dealt.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids")


def sequences(packed: DataFrame, pad_id: int = 0, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each sequence: its ids as little-endian unsigned 32-bit integers, padded to ``length``.

    A sequence whose size is a power of two keeps its size.
    """

    def join(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for n, parts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            data = b"".join(x["ids"] for x in parts)
            ids = np.full(n if n & (n - 1) == 0 else length, pad_id, "<u4")
            ids[:n] = np.frombuffer(data, f"<u{len(data) // n}")
            out.append(ids.tobytes())
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.binary())], ["sequence_id", "n_tokens", "ids"])

    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    rows = packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
    return map_batches(rows, join, "sequence_id long, n_tokens long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, kind: str | None = None) -> DataFrame:
    """Every piece of every document with its ids, its sequence and its place there.

    With ``kind``, a column of few values such as the language, only documents of one value share a sequence.
    """
    return assign_sequences(written(token_pieces(docs, tokenizer or default_tokenizer("word_bpe_49k.json"), kind=kind), "pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 2048 tokens; each piece shows the checksum of its ids."""
    return pack_documents(read_documents(spark, folder)).drop("ids")
