r"""How the sources of each language differ in their use of words.

Terms are runs of letters; a language keeps those found in enough of its documents.
Every source gives a kept term a smoothed share of its words, scaled to whole
numbers, and two shares p and q are ``(p - q)^2 / (p + q)`` apart.  The audit reports how far each two
sources of a language are apart over all kept terms, and which terms a source uses more
than its language does.

The distance of two shares depends on nothing but two counts, and most terms have small ones.  So terms
become rows of a one-hot matrix with a column for each source and count level, and the product
of its transpose with the matrix says how many terms any two sources have at any two levels.
These joint tables are whole numbers, exact in blocks and summed over blocks; each of their cells is
priced once.  Terms are blocked in the order of their counts, so a block has few levels.

Words are counted inside tasks before anything is exchanged.  One row per source and language
reaches the driver and all tasks; the report itself has a row for each two of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maternis.llm.work import full_text, read_table, work_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
#: Counts that a task holds before it passes them on.
HELD_COUNTS = 1_000_000
#: Terms and one-hot columns of one matrix product.
BLOCK_TERMS = 4096
BLOCK_LEVELS = 1024
#: A-Z in lower case; every other byte below 128 that is no letter separates terms.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
COUNTED = "lang string, source string, term string, n long, documents long"
PRICED = "lang string, source string, item string, value long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by language and source, as partial sums."""
    words: Counter[tuple] = Counter()
    documents: Counter[tuple] = Counter()

    def flush() -> pa.RecordBatch:
        lang, source, term = zip(*words) if words else ((), (), ())
        columns = [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()).cast(pa.string()),
                   pa.array(words.values(), pa.int64()), pa.array([documents[k] for k in words], pa.int64())]
        words.clear()
        documents.clear()
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])

    for batch in batches:
        for lang, source, text in zip(*[batch.column(c).to_pylist() for c in ("lang", "source", "text")]):
            for term, n in Counter(text.encode().translate(LETTERS).split()).items():
                words[lang, source, term] += n
                documents[lang, source, term] += 1
            if len(words) > HELD_COUNTS:
                yield flush()
    yield flush()


def kept_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang``, ``term``, ``source``, ``n`` and ``total``, the term's count in the whole language, of all kept terms."""
    counts = docs.select("lang", "source", full_text().alias("text")).mapInArrow(count_terms, COUNTED) \
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")
    return counts.withColumns({"total": F.sum("n").over(term), "found_in": F.sum("documents").over(term)}) \
        .where(F.col("found_in") >= min_documents).select("lang", "term", "source", "n", "total")


def share(count: str, words: str) -> str:
    """SQL of a smoothed share; decimals keep it exact for counts beyond 2^63 / SCALE."""
    return f"1 + (CAST({count} + 2 AS DECIMAL(20, 0)) * {SCALE}) div CAST({words} + 2 * terms AS DECIMAL(20, 0))"


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def price_block(shares: np.ndarray) -> np.ndarray:
    """Distances of all pairs of sources (columns), summed over the terms (rows) of a block."""
    levels = [np.unique(column, return_inverse=True) for column in shares.T]
    first = np.cumsum([0] + [len(level) for level, _ in levels])
    if first[-1] > BLOCK_LEVELS and len(shares) > 1:
        half = len(shares) // 2
        return price_block(shares[:half]) + price_block(shares[half:])
    one_hot = np.zeros((len(shares), first[-1]), np.float32)  # sums up to BLOCK_TERMS are exact
    for start, (_, at) in zip(first, levels):
        one_hot[np.arange(len(shares)), start + at] = 1
    prices = np.concatenate([level for level, _ in levels])
    priced = (one_hot.T @ one_hot).astype(np.int64) * distance(prices[:, None], prices)
    return np.add.reduceat(np.add.reduceat(priced, first[:-1], axis=0), first[:-1], axis=1)


def pair_distances(terms: DataFrame, groups: pd.DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: distance of each two sources over all terms that either uses."""
    names = {lang: list(g["source"]) for lang, g in groups.groupby("lang")}
    unused = {lang: g["unused"].to_numpy(np.int64) for lang, g in groups.groupby("lang")}

    def price(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {lang: np.zeros((len(s), len(s)), np.int64) for lang, s in names.items()}
        at = {lang: {s: i for i, s in enumerate(sources)} for lang, sources in names.items()}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for start in range(0, len(rows), BLOCK_TERMS):
                    block = rows.iloc[start:start + BLOCK_TERMS]
                    shares = np.tile(unused[lang], (len(block), 1))
                    for i, used in enumerate(block["used"]):
                        for u in used:
                            shares[i, at[lang][u["source"]]] = u["p"]
                    sums[lang] += price_block(shares)
        for lang, value in sums.items():
            if value.any():
                a, b = np.nonzero(value)
                of = np.array(names[lang], object)
                yield pd.DataFrame({"lang": lang, "source": of[a], "item": of[b], "value": value[a, b]})

    by_term = terms.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("used"), F.max("total").alias("total"))
    return by_term.sortWithinPartitions("lang", "total").select("lang", "used").mapInPandas(price, PRICED) \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def compare_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` ranks all other sources of the language by their distance; part ``term`` ranks the
    ``top`` terms that the source uses more than its language.  Ties are in the order of the items' bytes.

    Null texts, languages and sources are empty ones.  A language without kept terms
    has pairs at distance 0, one with a single source has none.  Repeated rows count
    as often as they occur.  Other columns are not read.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = work_table(kept_terms(named, min_documents), "kept-terms")
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_words"), F.count_distinct("term").alias("terms"))
    groups = work_table(named.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
                        .na.fill(0), "sources")
    shares = kept.join(groups, ["lang", "source"]).withColumns({"p": F.expr(share("n", "words")), "q": F.expr(share("total", "lang_words"))})
    unused = groups.where("terms > 0").select("lang", "source", F.expr(share("0", "words")).alias("unused")) \
        .orderBy("lang", "source").toPandas()

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    named_pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = named_pairs.join(pair_distances(shares, unused), ["lang", "source", "item"], "left") \
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    return pairs.withColumn("rank", F.row_number().over(order)) \
        .union(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of all documents differ, language by language."""
    return compare_sources(read_table(spark, folder, "documents"))
