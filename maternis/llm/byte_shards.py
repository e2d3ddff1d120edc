"""Shards of equal size by a histogram sort.

Documents are ordered by a 63-bit key made of a hash of the text and a hash of
the id, so equal texts stand together and a text that fills whole shards can
still be cut between its copies.  The boundaries between shards come from
histograms: each round counts the exact bytes between evenly spaced candidate
keys inside the ranges that still hold a boundary, and narrows every range to the
two candidates around it.  A range is final when it holds no more bytes than the
tolerance, or one document.  A boundary between copies of a text moves to their
nearer end where few bytes lie between.  Only then do documents move, once, to the
files of their shards; sizes, checksums and positions are read from these.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from maternis.llm.work import full_text, read_table, shared_folder, shuffle_partitions, work_table

SHARDS = 24
#: Bytes that a record takes beside its text.
RECORD_BYTES = 8
KEY_BITS = 63
#: Lower bits of the key, which come from the id.
ID_BITS = 32
#: Each round splits a range into 2^12 parts.
ROUND_BITS = 12
#: Share of a shard's size by which a boundary may be off.
TOLERANCE = 0.0005
#: A boundary may move by this share of a shard's size to keep the copies of a text together.
TEXT_TOLERANCE = 0.03
#: Text that one task sorts and writes.
BYTES_PER_FILE = 64 * 2**20


def order_key(text: Column, doc_id: Column) -> Column:
    low = F.xxhash64(doc_id).bitwiseAND(F.lit(2**ID_BITS - 1))
    return F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit(2**(KEY_BITS - ID_BITS) - 1)), ID_BITS).bitwiseOR(low)


def find_splitters(sized: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """First key of each shard but the first, from columns ``key`` and ``size``."""
    total = sized.agg(F.sum("size")).first()[0] or 0
    targets = {i: total * i / shards for i in range(1, shards)}
    # per open boundary: the range it lies in, as leading bits of the key, and the bytes before that range
    ranges = dict.fromkeys(targets, (0, 0))
    found: dict[int, int] = {}
    width = KEY_BITS
    while ranges and total:
        step = min(ROUND_BITS, width)
        parents = sorted({prefix for prefix, _ in ranges.values()})
        part = F.shiftright("key", width - step)
        counted = sized.where(F.shiftright("key", width).isin(parents)) if width < KEY_BITS else sized
        counts: dict[int, list] = {}
        for row in counted.groupBy(part.alias("part")).agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect():
            counts.setdefault(row["part"] >> step, []).append((row["part"], row["bytes"], row["n"]))
        width -= step
        narrowed = {}
        for i, (prefix, before) in ranges.items():
            for part_key, in_part, n in sorted(counts[prefix]):
                if before + in_part >= targets[i]:
                    break
                before += in_part
            if width and n > 1 and in_part > tolerance * total / shards:
                narrowed[i] = (part_key, before)
            else:  # the candidate nearer to the wanted size
                nearer_end = before + in_part - targets[i] < targets[i] - before
                found[i] = (part_key + nearer_end) << width
        ranges = narrowed
    return [found[i] for i in sorted(found)]


def keep_texts_together(sized: DataFrame, splitters: list[int], shards: int) -> list[int]:
    """Move boundaries that cut the copies of a text to the nearer end of them, where this moves few bytes."""
    if not splitters:
        return splitters
    group = F.shiftright("key", ID_BITS)
    before = [F.sum(F.when((group == s >> ID_BITS) & (F.col("key") < s), F.col("size"))) for s in splitters]
    after = [F.sum(F.when((group == s >> ID_BITS) & (F.col("key") >= s), F.col("size"))) for s in splitters]
    sums = sized.agg(F.sum("size"), *before, *after).first()
    movable = (sums[0] or 0) / shards * TEXT_TOLERANCE
    moved = []
    for s, low, high in zip(splitters, sums[1:], sums[1 + len(splitters):]):
        if low and high and min(low, high) <= movable:
            s = (s >> ID_BITS) + (high < low) << ID_BITS
        moved.append(s)
    return moved


def shard_of(key: Column, splitters: list[int]) -> Column:
    """Number of boundaries at or below the key."""
    return sum((F.when(key >= s, 1).otherwise(0) for s in splitters), F.lit(0)).cast("int")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the rows of ``docs`` as Parquet files of one folder ``shard=N`` per shard; documents are exchanged once.

    The column ``document`` is a struct of all columns.  Within a file, equal texts are neighbours.
    """
    key = order_key(full_text(), F.col("doc_id"))
    size = F.octet_length(full_text()).cast("long") + RECORD_BYTES
    sized = work_table(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    splitters = keep_texts_together(sized, find_splitters(sized, shards), shards)
    total = sized.agg(F.sum("size")).first()[0] or 0
    files = math.ceil(max(shuffle_partitions(docs.sparkSession), total / BYTES_PER_FILE) / shards)
    placed = docs.select(F.struct(*docs.columns).alias("document"), key.alias("key")).withColumn("shard", shard_of(F.col("key"), splitters))
    task = F.col("shard") * files + F.pmod(F.xxhash64("key"), F.lit(files)).cast("int")
    placed.repartitionById(shards * files, task.cast("int")).sortWithinPartitions("shard", "key") \
        .drop("key").write.option("compression", "zstd").partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """``document``, ``shard``, and the place of every written row: ``file_name`` and ``row``."""
    schema = StructType([StructField("document", columns), StructField("shard", IntegerType())])
    return spark.read.schema(schema).parquet(path).select("*", "_metadata.file_name", F.col("_metadata.row_index").alias("row"))


def with_slots(rows: DataFrame) -> DataFrame:
    """Replace ``file_name`` and ``row`` by ``slot``, which numbers a shard's rows from 0, file after file."""
    earlier = Window.partitionBy("shard").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "file_name").agg(F.count("*").alias("n")) \
        .select("shard", "file_name", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return rows.join(offsets, ["shard", "file_name"]).withColumn("slot", F.col("offset") + F.col("row")).drop("file_name", "row", "offset")


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Write shards, and return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row as written.

    Sizes are the UTF-8 bytes of the text and of a record's frame; shards differ by
    about one document at most, or by 3 % where that keeps equal texts in one shard.  Slots
    number a shard's rows from 0 without gaps.  Null texts have no bytes; rows equal
    in id and text share a shard.  An empty table gives no rows.
    """
    path = shared_folder(docs.sparkSession, "shards")
    write_shards(docs, path, shards)
    text = full_text("document.text")
    return with_slots(read_shards(docs.sparkSession, path, docs.schema).select(
        F.col("document.doc_id").cast("long").alias("doc_id"), (F.octet_length(text).cast("long") + RECORD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"), "shard", "file_name", "row"))  # no text is exchanged for the join


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and position of every document, for training workers that read equal numbers of bytes."""
    return assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
