r"""Removal of lines that many documents repeat.

Two lines are the same when they agree without white space at both ends and
without regard to the case of A-Z.  A line of at least 20 characters found in at
least three documents stays only in the document with the largest id.

Documents send no text, only hashes of their lines with document and position.
These are aggregated to the first occurrence in descending document order; the
aggregation starts before the exchange, so a line in a third of all documents is
one small row per task.  What returns to a document is a bitmap of the lines it
keeps, 64 to a number.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.llm.work import full_text, read_table

SHORTEST_KEY = 20
MIN_DOCUMENTS = 3
BLANKS = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def kept_lines(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``kept``: the lines that stay, as bits of consecutive numbers.

    Lines below the shortest key have no bit; they always stay.
    """
    document = ["doc_id", "text_hash"]
    keyed = texts.select(*document, F.posexplode(F.transform("lines", line_key)).alias("at", "key")) \
        .where(F.length("key") >= SHORTEST_KEY)
    # one row per line and document, with every position the document has it at
    held = keyed.groupBy(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), *document) \
        .agg(F.sort_array(F.collect_list("at")).alias("places"))
    holder = F.struct(*document, "places")
    found = held.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.max(holder).alias("first"), F.min(holder).alias("last"))
    keepers = found.select(F.explode(F.when(F.col("n") < MIN_DOCUMENTS, F.array("first", "last"))
                                     .otherwise(F.array("first"))).alias("d")).select("d.*")
    bits = keepers.select(*document, F.explode("places").alias("at")) \
        .select(*document, F.expr("at div 64").alias("word"), F.expr("shiftleft(1L, at % 64)").alias("bits"))
    blank = texts.select(*document, F.explode(F.expr("sequence(0L, (size(lines) - 1) div 64)")).alias("word"),
                         F.lit(0).cast("long").alias("bits"))
    return bits.union(blank).groupBy(*document, "word").agg(F.bit_or("bits").alias("bits")) \
        .groupBy(*document).agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words")) \
        .select(*document, F.col("words.bits").alias("kept"))


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """``document`` (a struct of all columns of ``docs``), ``text`` without dropped lines, ``n_lines`` and ``n_dropped``.

    One row per input row.  Null and empty texts are one empty line.  Rows equal in
    id and text count as one document; rows that only share an id count as several,
    and one of them keeps the line.  A null id is the smallest.
    """
    texts = docs.select(F.struct(*docs.columns).alias("document"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.xxhash64(full_text()).alias("text_hash"), F.split(full_text(), "\n", -1).alias("lines"))
    maps = kept_lines(texts).withColumnsRenamed({"doc_id": "map_id", "text_hash": "map_hash"})
    stays = lambda line, at: (F.length(line_key(line)) < SHORTEST_KEY) | (
        F.get("kept", F.shiftright(at, 6)).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), at % 64)) != 0)
    kept = texts.join(maps, F.col("doc_id").eqNullSafe(F.col("map_id")) & (F.col("text_hash") == F.col("map_hash"))) \
        .withColumn("stay", F.filter("lines", stays))
    return kept.select("document", F.array_join("stay", "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size("stay")).cast("long").alias("n_dropped"))


def deduplicate_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, lines dropped as repeated boilerplate, and a digest of what is left."""
    return deduplicate_lines(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        F.col("document.doc_id").cast("long").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
