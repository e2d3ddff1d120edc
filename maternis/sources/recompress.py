"""Smaller copies of landed datasets for archiving, with proof that no row changed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

REPORT = "system string, rows bigint, bytes_before bigint, bytes_after bigint, saved_pct double, unchanged boolean"
TASK_ROWS = 1_000_000


def data_bytes(spark: SparkSession, path: str) -> int:
    """Size of the data files of a dataset, from the file listing; markers and checksums don't count."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.agg(F.sum("length")).first()[0] or 0


def same_rows(one: DataFrame, other: DataFrame, task_rows: int = TASK_ROWS, rows: int | None = None) -> bool:
    """Whether two datasets have the same columns, types and rows, each row equally often.

    Rows are dealt out by their content before they are counted, so that a task holds about ``task_rows`` of them
    however large the files are.  ``rows`` is the number of rows of ``one`` if it is known; otherwise they are counted first.
    """
    plain = lambda df: [(f.name, f.dataType) for f in df.schema]
    if plain(one) != plain(other):
        return False
    rows = one.count() if rows is None else rows
    both = one.withColumn("surplus of rows", F.lit(1)).union(other.withColumn("surplus of rows", F.lit(-1)))
    columns = [F.col(f"`{c}`") for c in one.columns]
    dealt = both.repartition(max(1, math.ceil(2 * rows / task_rows)), *columns)
    surplus = dealt.groupBy(*columns).agg(F.sum("surplus of rows").alias("surplus of rows"))
    return surplus.agg(F.count_if(F.col("surplus of rows") != 0)).first()[0] == 0


def recompress(spark: SparkSession, before: str, after: str) -> tuple[int, int, int, bool]:
    """Write the Parquet dataset at ``before`` with gzip at level 9 to ``after``; rows, both sizes, and whether the rows are equal."""
    rows, written = spark.read.parquet(before), Observation()
    rows.observe(written, F.count("*").alias("rows")) \
        .write.option("compression", "gzip").option("zlib.compress.level", "BEST_COMPRESSION").parquet(after)
    n = written.get["rows"]
    return n, data_bytes(spark, before), data_bytes(spark, after), same_rows(rows, spark.read.parquet(after), rows=n)


def recompress_datasets(spark: SparkSession, landed: str, archive: str, systems: Sequence[str]) -> DataFrame:
    """Recompress ``landed``/<system> to ``archive``/<system>, which must not exist; one report row per system."""
    report = [(system, *recompress(spark, f"{landed}/{system}", f"{archive}/{system}")) for system in systems]
    return spark.createDataFrame(
        [(s, n, old, new, 100 * (old - new) / old if old else None, same) for s, n, old, new, same in report], REPORT)
