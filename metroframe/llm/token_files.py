"""Compact files of token ids: one canonical Huffman code for the corpus, decodable in independent blocks.

A folder holds ``codebook`` (token, bits) and ``ids``, Parquet rows in ascending ``doc_id`` order across its
shards.  Each row holds one document: ``words``, the code bits of its ids from the highest bit of big-endian
32-bit words on, and ``blocks``, the bit offset of every 256th id as little-endian unsigned 64-bit integers.
A reader can start at any block.  Codes have 18 bits at most, so one table look-up decodes an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroframe.llm.tables import binary_column, map_batches, read_documents, written
from metroframe.llm.tokens import default_tokenizer, encoder
from metroframe.session import run_dir

CODE_BITS = 18
BLOCK_IDS = 256


def code_lengths(counts: np.ndarray, limit: int = CODE_BITS) -> np.ndarray:
    """Bits of each symbol in an optimal prefix code of at most ``limit`` bits (package-merge); 0 for unused symbols."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols don't fit in codes of {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    symbols = used[np.argsort(counts[used], kind="stable")]
    coins = counts[symbols].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(limit):
        both = np.concatenate([coins, packages])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(coins))
        merged = both[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * (len(coins) - 1)
    for is_coin in reversed(levels):
        cheapest = int(is_coin[:take].sum())
        lengths[symbols[:cheapest]] += 1
        take = 2 * (take - cheapest)
    return lengths


def canonical_code(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes by symbol, and the decoding table by the next ``CODE_BITS`` bits: symbols and their lengths."""
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    room = np.left_shift(1, CODE_BITS - lengths[order].astype(np.int64))
    first = np.cumsum(room) - room
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = first >> (CODE_BITS - lengths[order].astype(np.int64))
    symbols, bits = np.zeros(1 << CODE_BITS, np.uint32), np.ones(1 << CODE_BITS, np.int64)
    symbols[: room.sum()], bits[: room.sum()] = np.repeat(order, room), np.repeat(lengths[order], room)
    return codes, symbols, bits


def pack(ids: np.ndarray, bounds: np.ndarray, codes: np.ndarray, lengths: np.ndarray):
    """Code the documents ``ids[bounds[i]:bounds[i + 1]]``, each from a new word on.

    Returns all words and their bounds by document, and all block offsets and their bounds.
    """
    size = np.diff(bounds)
    bits = lengths[ids].astype(np.int64)
    before = np.concatenate([[0], np.cumsum(bits)])
    words = (before[bounds[1:]] - before[bounds[:-1]] + 31) >> 5
    word_bounds = np.concatenate([[0], np.cumsum(words)])
    inside = before[:-1] - np.repeat(before[bounds[:-1]], size)
    at = inside + np.repeat(word_bounds[:-1] << 5, size)
    value = codes[ids] << (64 - bits - (at & 31)).astype(np.uint64)
    word = at >> 5
    out = np.zeros(word_bounds[-1] + 1, np.uint64)
    if len(ids):
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.add.reduceat(value >> np.uint64(32), first)
        low = value & np.uint64(0xFFFFFFFF)
        over = np.flatnonzero(low)
        out[word[over] + 1] += low[over]
    rank = np.arange(len(ids)) - np.repeat(bounds[:-1], size)
    blocks = (size + BLOCK_IDS - 1) // BLOCK_IDS
    return out[:-1].astype(">u4"), word_bounds, inside[rank % BLOCK_IDS == 0].astype("<u8"), np.concatenate([[0], np.cumsum(blocks)])


def unpack(words: np.ndarray, word_bounds: np.ndarray, blocks: np.ndarray, sizes: np.ndarray, table) -> np.ndarray:
    """The ids of documents that ``pack`` coded; all blocks advance together, one id a step."""
    _, symbols, bits = table
    n_blocks = (sizes + BLOCK_IDS - 1) // BLOCK_IDS
    doc = np.repeat(np.arange(len(sizes)), n_blocks)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
    left = np.minimum(BLOCK_IDS, sizes[doc] - nth * BLOCK_IDS)
    put = (np.cumsum(sizes) - sizes)[doc] + nth * BLOCK_IDS
    at = blocks.astype(np.int64) + (word_bounds[:-1][doc] << 5)
    order = np.argsort(-left, kind="stable")
    left, put, at = left[order], put[order], at[order]
    wide = np.concatenate([words, [0, 0]]).astype(np.uint64)
    wide = (wide[:-1] << np.uint64(32)) | wide[1:]
    ids = np.zeros(int(sizes.sum()), np.uint32)
    active = np.searchsorted(-left, -np.arange(BLOCK_IDS), side="left")
    for step, n in enumerate(active):
        if not n:
            break
        p = at[:n]
        window = (wide[p >> 5] >> (64 - CODE_BITS - (p & 31)).astype(np.uint64)) & np.uint64((1 << CODE_BITS) - 1)
        ids[put[:n] + step] = symbols[window]
        at[:n] += bits[window]
    return ids


def token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids``, the ids of the whole text and ``end_id``, in the encoder's width."""

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        tool = encoder(tokenizer)
        end = np.array([end_id], tool.dtype).tobytes()
        ids = [tool.encode(t) + end for t in batch.column(1).to_pylist()]
        counts = pa.array([len(x) // tool.dtype.itemsize for x in ids], pa.int64())
        return pa.RecordBatch.from_arrays([batch.column(0), counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), encode, "doc_id long, n_tokens long, ids binary")


def id_counts(ids: DataFrame, width: int, size: int) -> np.ndarray:
    """How often each id occurs: one array of ``size`` counts, summed over the tasks' own arrays."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for i, j in groups(np.array([len(x.as_buffer()) // width for x in batch.column(0)])):
                total += np.bincount(np.frombuffer(b"".join(batch.column(0)[i:j].to_pylist()), f"<u{width}"), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], ["token", "n"])

    rows = ids.select("ids").mapInArrow(count, "token int, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(size, np.int64)
    for token, n in rows:
        counts[token] = n
    return counts


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Encode every document and write the folder ``path``.

    Null texts count as empty and hold the end id alone; a null ``doc_id`` sorts first.  Repeated ids stay,
    side by side.  No documents give a folder without rows.  The codebook is the only thing that passes the
    driver: its size is that of the vocabulary.
    """
    spark = docs.sparkSession
    tool = encoder(tokenizer)
    width, size = tool.dtype.itemsize, max(tool.size, end_id + 1)
    ids = written(token_ids(docs, tokenizer, end_id), "token-ids")
    lengths = code_lengths(id_counts(ids, width, size))
    codes = canonical_code(lengths)[0]
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(t), int(lengths[t])) for t in used], "token int, bits int").coalesce(1).write.parquet(f"{path}/codebook")

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = ids.approxQuantile("doc_id", [i / shards for i in range(1, shards)], 0.2 / shards) if shards > 1 else []
    cuts = np.unique(np.array(cuts, np.float64))

    def code(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys, counts, column = batch.column(0), batch.column(1), batch.column(2)
        sizes = counts.to_numpy(zero_copy_only=False)
        shard = np.searchsorted(cuts, keys.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False), side="right")
        for i, j in groups(sizes):
            data = np.frombuffer(b"".join(column[i:j].to_pylist()), f"<u{width}")
            words, word_bounds, blocks, block_bounds = pack(data, np.concatenate([[0], np.cumsum(sizes[i:j])]), codes, lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard[i:j], pa.int32()), keys[i:j], counts[i:j], binary_column(words, word_bounds), binary_column(blocks, block_bounds)],
                ["shard", "doc_id", "n_tokens", "words", "blocks"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from code(batch)

    coded = ids.mapInArrow(run, "shard int, doc_id long, n_tokens long, words binary, blocks binary")
    coded.repartitionById(shards, "shard").sortWithinPartitions("doc_id", "n_tokens").write.option("compression", "none").parquet(f"{path}/ids")


def groups(sizes: np.ndarray, most: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` ids each, one row at least."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield start, end
        start = end


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``shard``, ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of each document in ``path``."""
    book = spark.read.parquet(f"{path}/codebook").collect()
    lengths = np.zeros(max([t for t, _ in book], default=0) + 1, np.uint8)
    for token, bits in book:
        lengths[token] = bits

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = canonical_code(lengths)
        for batch in batches:
            sizes = batch.column(2).to_numpy(zero_copy_only=False)
            for i, j in groups(sizes):
                words, blocks = batch.column(3)[i:j].to_pylist(), batch.column(4)[i:j].to_pylist()
                word_bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in words])])
                ids = unpack(np.frombuffer(b"".join(words), ">u4"), word_bounds, np.frombuffer(b"".join(blocks), "<u8"), sizes[i:j], table)
                found = binary_column(ids.astype("<u4"), np.concatenate([[0], np.cumsum(sizes[i:j])]))
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], batch.column(1)[i:j], found], ["shard", "doc_id", "ids"])

    return spark.read.parquet(f"{path}/ids").select("shard", "doc_id", "n_tokens", "words", "blocks").mapInArrow(decode, "shard int, doc_id long, ids binary")


def token_positions(ids: DataFrame) -> DataFrame:
    """Place and checksum of each document of ``read_token_files`` in the running sequence of all ids."""
    docs = ids.select("shard", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    docs = written(docs, "token-digests")
    # One row for each shard, and each shard holds one range of documents.
    totals = docs.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, 0))
    docs = docs.withColumn("inside", inside - F.col("n_tokens")).join(before, "shard")
    return docs.select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def token_file_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and report each one's place, size and checksum."""
    path = run_dir(spark, "token-files")
    write_token_files(read_documents(spark, folder), tokenizer or default_tokenizer("byte_bpe_50k.json"), path)
    return token_positions(read_token_files(spark, path))
