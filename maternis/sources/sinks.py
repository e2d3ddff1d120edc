"""Table writes used by the jobs: insert-only appends keyed by identifiers, and new versions of whole tables.

``append_new_keys`` is idempotent: rows whose key already exists in the
target are left out, so rerunning a job with the same input appends nothing.
Jobs whose result is recomputed from their full inputs (profiles, current
states, risk tables) publish a new version of their target instead.

``publish_tables`` replaces a set of tables at once without deleting anything:
each version gets a folder of its own, and readers follow the newest entry of a
small log that is written last.  A run that stops half-way changes nothing for them.
"""

from __future__ import annotations

import functools
import hashlib
import time
import uuid
from collections.abc import Mapping, Sequence
from importlib.resources import files as package_files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.sources.staging import _path_exists
from maternis.tables import table_path


def append_new_keys(df: DataFrame, path: str, keys: Sequence[str]) -> int:
    """Append rows whose ``keys`` are not in the table at ``path`` yet; returns the rows appended."""
    spark = df.sparkSession
    fresh = df
    if _path_exists(spark, path):
        existing = spark.read.parquet(path).select(*keys).distinct()
        fresh = df.join(existing, list(keys), "left_anti").select(*df.columns)
    fresh = fresh.persist()
    appended = fresh.count()
    if appended:
        fresh.write.mode("append").parquet(path)
    fresh.unpersist()
    return appended


#: Rows of one file of a large table.  A file may be a single piece to readers, however many rows it packs, so this lets tasks share the table.
ROWS_PER_FILE = 128 * 1024
VERSION_SCHEMA = "folder string, published_ns bigint"


def publish_folder(spark: SparkSession, root: str, folder: str) -> None:
    """Make ``folder`` the version that readers of ``root`` see."""
    entry = spark.createDataFrame([(folder, time.time_ns())], VERSION_SCHEMA).coalesce(1)
    entry.write.parquet(f"{root}/versions/{uuid.uuid4().hex}")


def published_folder(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version below ``root``; None if there is none."""
    log = f"{root}/versions"
    if not _path_exists(spark, log):
        return None
    entries = spark.read.schema(VERSION_SCHEMA).option("recursiveFileLookup", "true").parquet(log)
    return entries.agg(F.max_by("folder", "published_ns")).first()[0]


def publish_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> str:
    """Write ``tables`` as a new version below ``root`` and publish it; returns its folder."""
    folder = f"{root}/{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(f"{folder}/{name}")
    publish_folder(spark, root, folder)
    return folder


def input_version(spark: SparkSession, base_dir: str, tables: Sequence[str]) -> str:
    """Name of the state of the tables' files: changes when one is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [table_path(base_dir, t) for t in tables]).select("path", "length", "modificationTime")
    sums = [F.sum(F.xxhash64(F.lit(salt), "path", "length", "modificationTime").cast("decimal(38,0)")) for salt in (1, 2)]
    return files.agg(F.sha2(F.concat_ws("|", F.count("*"), *sums), 256)).first()[0][:32]


@functools.cache
def code_version() -> str:
    """Digest of the code that derives stored tables, so that answers of other code are not read."""
    digest = hashlib.sha256()
    for part in ("functions", "operators", "plans", "sources"):
        for file in sorted(package_files("maternis").joinpath(part).iterdir(), key=lambda f: f.name):
            if file.name.endswith(".py"):
                digest.update(f"{part}/{file.name}\n".encode() + file.read_bytes())
    return digest.hexdigest()[:16]
