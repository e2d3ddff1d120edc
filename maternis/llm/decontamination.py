"""Training documents that contain benchmark items.

A benchmark item is compared with windows of its own size; a document shorter than
the item is one window.  Windows start where
a document shares a word shingle with some item, at the distance the shingle has
from that item's start; a window without a common shingle can't be alike.
Each window gets a SimHash of its shingles, weighted by how often they occur.
Fingerprints are cut into one block more than the largest distance allows, so any
fingerprint within that distance shares a block with the item's; the blocks of
all items of one size form the index.  Candidates are verified by the exact
weighted similarity of their shingles: common occurrences over all occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.llm.work import full_text, read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
FINGERPRINT_BITS = 64
#: Windows of similarity 0.8 differ in 10 bits on average, and in more than 20 about once in 5,000.
MAX_DISTANCE = 20
#: Rows of a benchmark-sized table that are sent to all executors; a larger one is joined by exchange.
BROADCAST_ROWS = 2_000_000
DOCUMENT = ["doc_id", "text_hash"]


def small(table: DataFrame, rows: int) -> DataFrame:
    """The table, broadcast if ``rows`` bound its size."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of words, in order; a text with fewer words is one shingle, one without words has none."""
    words = words_of(text)
    runs = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - words_per_shingle),
                                 lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(words_per_shingle)]))
    hashed = lambda w: F.when(F.size(w) >= words_per_shingle, runs(w)).when(F.size(w) > 0, F.array(F.xxhash64(w))) \
        .otherwise(F.array().cast("array<long>"))
    return F.get(F.transform(F.array(words), hashed), 0)  # the inner form reads the words once


def simhash(hashes: Column) -> Column:
    """Fingerprint whose bits are set where more than half of the hashes have them set."""
    ones = lambda bit: F.aggregate(hashes, F.lit(0).cast("long"), lambda n, h: n + F.call_function("getbit", h, bit))
    bits = F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda fingerprint, bit: F.when(
        ones(bit) * 2 > F.size(hashes), fingerprint.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))
        .otherwise(fingerprint))


def blocks(fingerprint: Column, distance: int = MAX_DISTANCE) -> Column:
    """The fingerprint cut into ``distance + 1`` blocks."""
    edges = [FINGERPRINT_BITS * i // (distance + 1) for i in range(distance + 2)]
    return F.array(*[F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit(2**(b - a) - 1)) for a, b in zip(edges, edges[1:])])


def contaminated_windows(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id``, ``text_hash``, ``item_id``, ``similarity`` and ``first_shingle`` of each item that a document contains.

    One row per document and item, for the most similar window.  Words are runs of
    letters and digits in lower case.  An item of two to four words is found wherever they
    follow each other, one of a single word only in a document of just this word; items and texts
    without words, or null, match nothing.  Equal rows give one result.  Other columns are
    not read.
    """
    read = benchmark.select(F.col("item_id").cast("long"), shingles(full_text()).alias("item_hashes"), F.size(words_of(full_text())).alias("words")) \
        .where(F.size("item_hashes") > 0).dropDuplicates()
    short = read.where(F.col("words").between(2, SHINGLE_WORDS - 1))
    items = read.where(~F.col("words").between(2, SHINGLE_WORDS - 1)).drop("words")
    item_shingles = items.select("item_id", F.posexplode("item_hashes").alias("offset", "hash"))
    n_shingles = item_shingles.count()
    sized = item_shingles.join(items.select("item_id", F.size("item_hashes").alias("size")), "item_id") \
        .select("hash", "offset", "size").distinct()
    texts = docs.select(F.col("doc_id").cast("long"), full_text().alias("text")).withColumn("text_hash", F.xxhash64("text"))

    starts = texts.select(*DOCUMENT, F.posexplode(shingles(F.col("text"))).alias("at", "hash")) \
        .join(small(sized, n_shingles), "hash").select(*DOCUMENT, (F.col("at") - F.col("offset")).alias("start"), "size")
    windows = starts.groupBy(*DOCUMENT).agg(F.collect_set(F.struct("start", "size")).alias("windows")) \
        .withColumnsRenamed({"doc_id": "hit_id", "text_hash": "hit_hash"})
    cut = texts.join(windows, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))) \
        .dropDuplicates(DOCUMENT).select(*DOCUMENT, "windows", shingles(F.col("text")).alias("hashes")) \
        .select(*DOCUMENT, "hashes", F.explode("windows").alias("w")).select(*DOCUMENT, "hashes", "w.*") \
        .withColumn("start", F.greatest(F.lit(0), F.least("start", F.size("hashes") - F.col("size")))) \
        .select(*DOCUMENT, "start", "size", F.least("size", F.size("hashes")).alias("window_size"), F.slice("hashes", F.col("start") + 1, F.col("size")).alias("hashes"))

    index = items.select("item_id", "item_hashes", F.size("item_hashes").alias("size"), simhash(F.col("item_hashes")).alias("item_bits"))
    probes = index.select("item_id", "size", "item_bits", F.posexplode(blocks(F.col("item_bits"))).alias("block", "value"))
    candidates = cut.withColumn("bits", simhash(F.col("hashes"))) \
        .select("*", F.posexplode(blocks(F.col("bits"))).alias("block", "value")) \
        .join(small(probes, n_shingles), ["size", "block", "value"]) \
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= MAX_DISTANCE) \
        .dropDuplicates([*DOCUMENT, "start", "size", "item_id"])

    pair = [*DOCUMENT, "start", "size", "window_size", "item_id"]
    weights = item_shingles.groupBy("item_id", "hash").agg(F.count("*").alias("item_weight"))
    common = candidates.select(*pair, F.explode("hashes").alias("hash")).groupBy(*pair, "hash").agg(F.count("*").alias("weight")) \
        .join(small(weights, n_shingles), ["item_id", "hash"]) \
        .groupBy(*pair).agg(F.sum(F.least("weight", "item_weight")).alias("common"))
    alike = common.withColumn("similarity", F.col("common") / (F.col("size") + F.col("window_size") - F.col("common"))) \
        .where(F.col("similarity") >= min_similarity)
    found = alike.groupBy(*DOCUMENT, "item_id").agg(
        F.max("similarity").alias("similarity"), F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("first_shingle"))
    for length in sorted(r["words"] for r in short.select("words").distinct().collect()):
        found = found.union(short_items_in(texts, short.where(F.col("words") == length), length))
    return found


def short_items_in(texts: DataFrame, items: DataFrame, words: int) -> DataFrame:
    """Documents that hold all ``words`` words of an item in a row."""
    wanted = items.select("item_id", F.get("item_hashes", 0).alias("hash"))
    return texts.select(*DOCUMENT, F.posexplode(shingles(F.col("text"), words)).alias("at", "hash")) \
        .join(small(wanted, wanted.count()), "hash").groupBy(*DOCUMENT, "item_id") \
        .agg(F.lit(1.0).alias("similarity"), F.min("at").alias("first_shingle"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs``, with all their columns, that contain no benchmark item."""
    hits = contaminated_windows(docs, benchmark).select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"))
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.xxhash64(full_text()).alias("row_hash"))
    same = F.col("document.doc_id").cast("long").eqNullSafe(F.col("hit_id")) & (F.col("row_hash") == F.col("hit_hash"))
    return rows.join(hits, same, "left_anti").select("document.*")


def find_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the item and the similarity, to keep evaluations honest."""
    return contaminated_windows(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")) \
        .select("doc_id", "item_id", "similarity", "first_shingle")
