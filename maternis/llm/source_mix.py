r"""A training mix that draws every source to its target weight.

A target is a number of words.  A source is read round and round in the order of a
hash of its documents until its target is met: whole passes first, then documents
up to a cut, where one document gives only its first words.  The cut comes from sums
over ranges of the hash, so documents need no numbering.

What a source gives is divided into blocks, equal ranges of its hash order.  A splitting
tree deals them to the shards: it halves the shards again and again, and draws
how many blocks of each source go left from the multivariate hypergeometric
distribution, as if all blocks had been shuffled, though only their numbers are
handled.  Shards take disjoint runs of each source's permuted blocks.  Then the texts
are exchanged once, and each shard shuffles its own.

One row per source reaches the driver, like the recipe of weights itself; its blocks
are at most ``shards * BLOCKS_PER_SHARD`` and one more per source.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maternis.llm.work import full_text, read_table, shared_folder, shuffle_partitions, work_table

SHARDS = 24
BLOCKS_PER_SHARD = 64
#: Bound on what one task writes, about 128 MB of text.
WORDS_PER_TASK = 20_000_000
#: No source, and so no document, is read more often than this.
MOST_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
KEY_BITS = 60
#: Low bits of the key that are left open after each step of the search for a cut.
CUT_STEPS = (52, 44, 36, 0)
SEED = 42


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def order_key() -> Column:
    """Place of a document in its source, as a number of 60 bits; equal rows share it."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), F.col("doc_id"), full_text()), 64 - KEY_BITS)


def repeating_weights(sources: int) -> list[float]:
    """Weights 5, 2, 1, 5, 2, 1, ... for sources in the order of their names."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(sources)]


def share_out(sizes: Sequence[int], weights: Sequence[float], most: int = MOST_PASSES) -> list[float]:
    """Words to take from each source: all words shared by weight, at most ``most`` times a source's size.

    What a full source can't take is shared by weight among the others.
    """
    targets = [0.0] * len(sizes)
    still_open = [i for i, size in enumerate(sizes) if size]
    left = float(sum(sizes))
    while still_open:
        share = left / sum(weights[i] for i in still_open)
        full = [i for i in still_open if weights[i] * share > most * sizes[i]]
        for i in full or still_open:
            targets[i] = float(most * sizes[i]) if full else weights[i] * share
        left -= sum(targets[i] for i in full)
        still_open = [i for i in still_open if i not in set(full)] if full else []
    return targets


def split_blocks(blocks: Sequence[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) that each shard (rows) gets; shards differ by one block at most."""
    left = shards // 2
    if not left:
        return np.array([blocks], np.int64)
    total = int(sum(blocks))
    drawn = rng.multivariate_hypergeometric(blocks, total * left // shards, method="marginals")
    return np.concatenate([split_blocks(drawn, left, rng), split_blocks(np.subtract(blocks, drawn), shards - left, rng)])


def deal_blocks(blocks: Sequence[int], shards: int, seed: int = SEED) -> list[tuple[int, int, int]]:
    """(source number, block, shard) of every block."""
    rng = np.random.default_rng(seed)
    quotas = split_blocks(blocks, shards, rng)
    return [(i, int(block), int(shard)) for i, n in enumerate(blocks)
            for block, shard in zip(rng.permutation(n), np.repeat(np.arange(shards), quotas[:, i]))]


def of_source(df: DataFrame, per_source: DataFrame, *also: str) -> DataFrame:
    """Join a table with one or few rows per source; a null source is a source."""
    renamed = per_source.withColumnsRenamed({c: f"their_{c}" for c in ("source", *also)})
    same = [F.col(c).eqNullSafe(F.col(f"their_{c}")) for c in ("source", *also)]
    return df.join(renamed, same).drop(*[f"their_{c}" for c in ("source", *also)])


def find_cuts(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """``source``, ``cut_key`` and ``cut_words``: where the ``rest`` words of a source's last pass end.

    Documents before the key are taken whole; those at it give ``cut_words`` each.  Each step
    sums the words of at most 256 ranges per source and goes on inside the one that holds the end.
    """
    reached = wanted.withColumn("at", F.lit(0).cast("long"))
    for whole, width in pairwise((KEY_BITS, *CUT_STEPS)):
        inside = of_source(sized.withColumn("at", F.shiftright("key", whole)), reached.select("source", "at", "rest"), "at")
        counted = inside.groupBy("source", "rest", F.shiftright("key", width).alias("at")) \
            .agg(F.sum("size").alias("words"), F.count("*").alias("n"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("at"))
        reached = counted.withColumn("upto", upto).where("upto >= rest and upto - words < rest") \
            .select("source", "at", F.expr("rest - upto + words").alias("rest"), "n")
    return reached.select("source", F.col("at").alias("cut_key"), F.expr("rest div n").alias("cut_words"))


def write_mix(docs: DataFrame, path: str, weigh: Callable[[int], Sequence[float]] = repeating_weights,
              shards: int = SHARDS) -> DataFrame:
    """Write the mix below ``path``, one folder ``shard=N`` per shard; return every row's share in it.

    The mix has one row per document and pass: ``document`` (a struct of all columns
    but the text), ``text``, ``words`` taken, ``pass`` and ``key``.  ``weigh`` gives the weights of
    that many sources, in the order of their names, a null source last.

    The result has ``doc_id``, ``size`` in words, ``source_size``, ``target`` and ``taken``, one row per
    input row.  Texts that are null or without words are never drawn.  Equal rows give equally
    many words.  An empty table gives an empty mix.
    """
    spark = docs.sparkSession
    sized = work_table(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                   count_words(full_text()).alias("size"), order_key().alias("key")), "mix-sizes")
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("n")).collect(),
                     key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["n"] for r in sources]
    targets = share_out(sizes, weigh(len(sizes)))
    goals = [round(t) for t in targets]
    rests = [(r["source"], goal % max(r["n"], 1)) for r, goal in zip(sources, goals)]
    wanted = spark.createDataFrame([r for r in rests if r[1]], "source string, rest long")
    cuts = {r["source"]: (r["cut_key"], r["cut_words"]) for r in find_cuts(sized, wanted).collect()}
    blocks = [math.ceil(goal * shards * BLOCKS_PER_SHARD / sum(goals)) if goal else 0 for goal in goals]
    # written, so that Spark knows their sizes and sends the texts nowhere to meet them
    recipe = work_table(spark.createDataFrame(
        [(r["source"], i, r["n"], target, goal // max(r["n"], 1), *cuts.get(r["source"], (-1, 0)), n)
         for i, (r, target, goal, n) in enumerate(zip(sources, targets, goals, blocks))],
        "source string, number int, source_size long, target double, passes long, cut_key long, cut_words long, blocks long"),
        "mix-recipe")
    dealt = work_table(spark.createDataFrame(deal_blocks(blocks, shards) if blocks else [], "number int, block long, shard int"), "mix-blocks")

    columns = [c for c in docs.columns if c != "text"]
    texts = docs.select(F.struct(*columns).alias("document"), F.col("source").cast("string").alias("source"),
                        full_text().alias("text"), count_words(full_text()).alias("size"), order_key().alias("key"))
    copies = F.expr("""filter(transform(sequence(0L, passes), p -> struct(p as pass, case
        when p < passes or key < cut_key then size when key = cut_key then least(size, cut_words) else 0 end as words)),
        c -> c.words > 0)""")
    place = F.expr(f"(pass * {2.0 ** KEY_BITS} + key) / (passes * {2.0 ** KEY_BITS} + cut_key + 1)")
    drawn = of_source(texts, recipe).withColumn("copy", F.explode(copies)).select("*", "copy.*") \
        .withColumn("block", F.least(F.floor(place * F.col("blocks")), F.col("blocks") - 1)).join(dealt, ["number", "block"])
    first_words = F.array_join(F.slice(F.split("text", WORD_END, -1), 1, F.col("words").cast("int")), "")
    tasks = math.ceil(max(shuffle_partitions(spark), sum(goals) / WORDS_PER_TASK) / shards)
    shuffled = F.xxhash64(F.lit(SEED), "pass", "key")
    drawn.select("document", F.when(F.col("words") < F.col("size"), first_words).otherwise(F.col("text")).alias("text"),
                 "words", "pass", "key", "shard") \
        .repartition(shards * tasks, "shard", F.pmod(shuffled, F.lit(tasks))).sortWithinPartitions("shard", shuffled) \
        .write.option("compression", "zstd").partitionBy("shard").parquet(path)

    schema = "document struct<doc_id long>, words long, pass long, key long"
    taken = spark.read.schema(schema).parquet(path).groupBy(F.col("document.doc_id").alias("mixed_id"), F.col("key").alias("mixed_key")) \
        .agg(F.collect_set(F.struct("pass", "words")).alias("passes")) \
        .withColumn("taken", F.aggregate("passes.words", F.lit(0).cast("long"), lambda a, b: a + b))
    same = F.col("doc_id").eqNullSafe(F.col("mixed_id")) & (F.col("key") == F.col("mixed_key"))
    return of_source(sized, recipe.select("source", "source_size", "target")).join(taken, same, "left") \
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw all documents into a mix of weighted sources; how many words each one gives."""
    return write_mix(read_table(spark, folder, "documents"), shared_folder(spark, "mix"))
