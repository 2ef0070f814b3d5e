"""Benchmark items that stand in documents, word for word or nearly so.

Windows of an item's size are laid where a document shares a word sequence with it.  SimHash fingerprints of
windows and items meet in blocks of their bits, so that all pairs within the radius are found, and the exact
similarity of their five-word sequences, counted with repeats, decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.llm.tables import read_documents, written
from metroframe.llm.words import gram_hash, gram_hashes, words

SHINGLE_WORDS = 5
SIMILAR = 0.8
BLOCKS, BLOCK_BITS = 4, 16
#: Bits changed in a block on the side of the items and of the windows.  Two fingerprints that differ in fewer
#: than BLOCKS * (ITEM_FLIPS + WINDOW_FLIPS + 1) = 16 bits agree in a block after such changes.
ITEM_FLIPS, WINDOW_FLIPS = 2, 1
RADIUS = BLOCKS * (ITEM_FLIPS + WINDOW_FLIPS + 1) - 1
#: Word sequences of the benchmark go to every task up to this many rows (about 50 MB); beyond, Spark shuffles both sides.
BROADCAST_ROWS = 1_000_000


def simhash(words_column: Column) -> Column:
    """A 64-bit fingerprint: each bit is the majority among the hashes of all words."""
    hashes = F.transform(words_column, lambda w: F.xxhash64(w))
    votes = lambda bit: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.when(F.call_function("getbit", h, bit) == 1, 1).otherwise(-1))
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.when(votes(bit) > 0, F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda whole, bit: whole.bitwiseOR(bit))


def block_keys(fingerprint: str, flips: int) -> Column:
    """The blocks of a fingerprint, each with its number and with up to ``flips`` bits changed."""
    masks = F.array(*[F.lit(sum(1 << b for b in bits)) for n in range(flips + 1) for bits in combinations(range(BLOCK_BITS), n)])
    changed = []
    for i in range(BLOCKS):
        block = F.shiftrightunsigned(fingerprint, i * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1)
        changed.append(F.transform(masks, lambda mask: block.bitwiseXOR(mask) + (i << BLOCK_BITS)))
    return F.flatten(F.array(*changed))


def numbered(hashes: Column) -> Column:
    """Each hash with the count of equal ones before it, so that sets of them compare like multisets."""
    return F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), F.size(F.filter(F.slice(hashes, 1, i), lambda x: x == h)).alias("nth")))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word``, ``n_words``, ``similarity`` of each benchmark item found in a document.

    A pair of document and item gives one row, its most similar window.  Null texts match nothing, and neither do
    items of fewer than five words.
    """
    items = benchmark.select("item_id", words("text").alias("item")).where(F.size("item") >= SHINGLE_WORDS).distinct()
    items = written(items.select("*", gram_hashes(F.col("item"), SHINGLE_WORDS).alias("shingles"), simhash(F.col("item")).alias("item_print")), "items")
    # A window this similar lacks at most this share of an item's sequences, so one more than that finds them all.
    count = F.size("shingles")
    # Rounding may leave a whole number just below itself.
    keys = F.floor(count * (1 - similar) / (1 + similar) + 1e-9).cast("int") + 1
    step = F.greatest(F.floor(count / keys).cast("int"), F.lit(1))
    seeds = items.select(F.size("item").alias("size"), step.alias("step"), keys.alias("keys"), F.posexplode("shingles").alias("place", "shingle"))
    seeds = seeds.where((F.col("place") % F.col("step") == 0) & (F.col("place") < F.col("step") * F.col("keys"))).select("size", "place", "shingle").distinct()
    if seeds.count() <= BROADCAST_ROWS:
        seeds = F.broadcast(seeds)

    texts = docs.select("doc_id", words("text").alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    places = texts.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS)).alias("at"))
    start = F.greatest(F.least(F.col("at") - F.col("place"), F.size("words") - F.col("size")), F.lit(0))
    hits = places.withColumn("shingle", gram_hash("words", "at", SHINGLE_WORDS)).join(seeds, "shingle").withColumn("start", start)
    windows = hits.select("doc_id", "start", "size", F.slice("words", F.col("start") + 1, F.col("size")).alias("window"))
    windows = windows.groupBy("doc_id", "start", "size").agg(F.first("window").alias("window"))
    # Passages repeat across documents: each distinct window is compared once.
    windows = written(windows.withColumn("id", F.xxhash64("window")), "windows")
    distinct = windows.groupBy("id").agg(F.first("window").alias("window")).withColumn("print", simhash(F.col("window")))

    left = distinct.select("id", "print", F.explode(block_keys("print", WINDOW_FLIPS)).alias("key"))
    right = items.select("item_id", "item_print", F.explode(block_keys("item_print", ITEM_FLIPS)).alias("key"))
    near = left.join(right, "key").where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select("id", "item_id").distinct()
    pairs = near.join(distinct.select("id", "window"), "id").join(items.select("item_id", "shingles"), "item_id")
    mine, theirs = numbered(gram_hashes(F.col("window"), SHINGLE_WORDS)), numbered(F.col("shingles"))
    pairs = pairs.withColumn("similarity", F.size(F.array_intersect(mine, theirs)) / F.size(F.array_union(mine, theirs)))
    found = pairs.where(F.col("similarity") >= similar).select("id", "item_id", "similarity").join(windows.select("id", "doc_id", "start", "size"), "id")
    best = F.max_by(F.struct("start", "size", "similarity"), F.struct("similarity", -F.col("start")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", F.col("best.start").cast("long").alias("first_word"), F.col("best.size").cast("long").alias("n_words"), "best.similarity"
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark items that stand in the ``documents`` table."""
    return benchmark_matches(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
