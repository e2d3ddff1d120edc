"""Tables with one row per key, changed in place by upserts.

Rows lie in buckets of a hash of their key.  An upsert finds the buckets that hold a row
that is new or differs, writes only these again into a folder of their own, and then publishes a
version: a small table that says in which folder each bucket lies.  Readers follow the
newest version, so a run that stops half-way changes nothing for them, and a
rerun with the same rows writes nothing.  One job at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.sources.sinks import publish_tables, published_folder

#: A bucket should fit one task; give large tables more, from their first write on.
BUCKETS = 64


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def bucket_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """Folder of every bucket that has rows in the current version."""
    version = published_folder(spark, root)
    return {r["bucket"]: r["folder"] for r in spark.read.parquet(f"{version}/buckets").collect()} if version else {}


def read_keyed(spark: SparkSession, root: str) -> DataFrame | None:
    """The current rows; None before the first upsert."""
    folders = bucket_folders(spark, root)
    return spark.read.parquet(*[f"{folder}/bucket={b}" for b, folder in sorted(folders.items())]) if folders else None


def upsert(changes: DataFrame, root: str, keys: Sequence[str], buckets: int = BUCKETS) -> int:
    """Insert rows with new ``keys`` and replace those that differ; returns how many rows that were.

    ``changes`` has at most one row per key, and no null in a key.
    """
    spark, columns = changes.sparkSession, changes.columns
    stored = read_keyed(spark, root)
    differing = changes
    if stored is not None:
        current = stored.select(*keys, F.struct(*columns).alias("current_row"))
        differing = changes.join(current, list(keys), "left").where(~F.struct(*[changes[c] for c in columns]).eqNullSafe(F.col("current_row"))) \
            .select(*[changes[c] for c in columns])
    differing = differing.withColumn("bucket", bucket_of(keys, buckets)).persist()
    counts = {r["bucket"]: r["count"] for r in differing.groupBy("bucket").count().collect()}
    if counts:
        folders, rows = bucket_folders(spark, root), differing
        kept = {b: folder for b, folder in folders.items() if b in counts}
        if kept:
            old = spark.read.parquet(*[f"{folder}/bucket={b}" for b, folder in kept.items()])
            rows = differing.unionByName(old.join(differing, list(keys), "left_anti").withColumn("bucket", bucket_of(keys, buckets)))
        written = f"{root}/rows/{uuid.uuid4().hex}"
        rows.repartition("bucket").write.partitionBy("bucket").parquet(written)
        version = [*(folders | dict.fromkeys(counts, written)).items()]
        publish_tables(spark, root, {"buckets": spark.createDataFrame(version, "bucket int, folder string").coalesce(1)})
    differing.unpersist()
    return sum(counts.values())
