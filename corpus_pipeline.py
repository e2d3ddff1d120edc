"""From raw web documents to tokens: the stages of a training-data pipeline.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is written as
Parquet and read again as the next stage's ``docs``.  All but the last return the
columns of ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``.
``folder`` holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.llm import bpe, decontamination, line_dedup, quality, simhash_groups
from maternis.llm.work import read_table, work_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model).where("predicted = 1").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out that many documents repeat."""
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return line_dedup.deduplicate_lines(docs).select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, and every document like no other."""
    return simhash_groups.one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left; ``ids`` holds each document's tokens as packed 32-bit integers."""
    return bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = work_table(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
