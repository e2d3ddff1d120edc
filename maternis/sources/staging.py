"""Incremental, restart-safe loading of typed landing rows into staging tables.

Layout under ``staging_root``::

    <system>/batch=<id>/ano=<year>/file_state=<uf>/part-*.parquet   typed rows
    _registry/                                                       append-only events

A load run takes the landed files that are not registered yet, writes their
typed rows into a batch folder whose id is derived from the file list (so a
rerun after a crash overwrites the same folder), and only then appends one
``loaded`` event per file to the registry.  Readers see only batches that are
registered, so a half-written batch is invisible.  A reset appends a ``reset``
event: registrations before it are forgotten and their batches no longer read.
Nothing is deleted.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.session import ensure_checkpoint_dir

REGISTRY_SCHEMA = "system STRING, source_file STRING, batch STRING, event STRING, at_ms BIGINT"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_registry(spark: SparkSession, staging_root: str) -> DataFrame:
    path = f"{staging_root}/_registry"
    if _path_exists(spark, path):
        return spark.read.schema(REGISTRY_SCHEMA).parquet(path)
    return spark.createDataFrame([], REGISTRY_SCHEMA)


def last_reset(spark: SparkSession, staging_root: str, system: str) -> int | None:
    """Time of the last reset of ``system`` in milliseconds."""
    return read_registry(spark, staging_root).where((F.col("system") == system) & (F.col("event") == "reset")) \
        .agg(F.max("at_ms")).first()[0]


def registered_files(spark: SparkSession, staging_root: str, system: str) -> DataFrame:
    """Files of ``system`` loaded since its last reset: ``(source_file, batch)``."""
    events = read_registry(spark, staging_root).where(F.col("system") == system)
    reset_ms = last_reset(spark, staging_root, system)
    loaded = events.where(F.col("event") == "loaded")
    if reset_ms is not None:
        loaded = loaded.where(F.col("at_ms") > reset_ms)
    return loaded.select("source_file", "batch").distinct()


def _append_events(spark: SparkSession, staging_root: str, rows: DataFrame) -> None:
    rows.select(*[c.split()[0] for c in REGISTRY_SCHEMA.split(", ")]) \
        .write.mode("append").parquet(f"{staging_root}/_registry")


def reset_system(spark: SparkSession, staging_root: str, system: str) -> None:
    """Forget every registration of ``system``; its staged rows stop being visible."""
    now = int(time.time() * 1000)
    _append_events(spark, staging_root, spark.createDataFrame(
        [(system, None, None, "reset", now)], REGISTRY_SCHEMA))


def register_files(files: DataFrame, system: str, staging_root: str, batch: str | None) -> None:
    """Record ``files`` (``source_file``) as loaded by ``batch``; its rows are visible from now on."""
    now = int(time.time() * 1000)
    _append_events(files.sparkSession, staging_root, files.select(
        F.lit(system).alias("system"), "source_file", F.lit(batch).cast("string").alias("batch"),
        F.lit("loaded").alias("event"), F.lit(now).cast("bigint").alias("at_ms")))


def stage_batch(system: str, files: DataFrame, typed: DataFrame, staging_root: str, batch: str) -> None:
    """Write the typed rows of one batch, replacing an earlier attempt, and then register its files."""
    partition_cols = [c for c in ("ano", "file_state") if c in typed.columns]
    typed.hint("rebalance", *partition_cols).write.mode("overwrite").partitionBy(*partition_cols) \
        .parquet(f"{staging_root}/{system}/batch={batch}")
    register_files(files, system, staging_root, batch)


def load_system(
    spark: SparkSession,
    system: str,
    raw: DataFrame,
    typed: DataFrame,
    staging_root: str,
    partition_cols: tuple[str, ...] | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Load the typed rows of files not registered yet; returns ``(source_file, rows)`` loaded.

    ``raw`` is the landed table (it carries ``source_file`` and ``row_id``),
    ``typed`` the output of the system's ``land_*`` transform, which carries
    ``source_file`` or else is matched by ``row_id``.  It is partitioned by year, and by
    state where it has one.  ``max_files`` bounds the work of one run; the rest is
    taken by the next run.
    """
    partition_cols = partition_cols or tuple(c for c in ("ano", "file_state") if c in typed.columns)
    known = registered_files(spark, staging_root, system)
    pending = raw.select("source_file").distinct().join(known, "source_file", "left_anti")
    if max_files is not None:
        pending = pending.orderBy("source_file").limit(max_files)
    pending = pending.cache()
    sums = [F.sum(F.xxhash64(F.lit(salt), "source_file").cast("decimal(38,0)")) for salt in (1, 2)]
    batch = pending.agg(F.sha2(F.concat_ws("|", F.count("*"), *sums), 256).alias("b"), F.count("*").alias("n")).first()
    if batch["n"] == 0:
        pending.unpersist()
        return spark.createDataFrame([], "source_file STRING, rows BIGINT")
    batch_id = batch["b"][:20]
    if "source_file" in typed.columns:
        rows = typed.join(pending, "source_file", "left_semi")
    else:
        rows = typed.join(raw.select("row_id", "source_file").join(pending, "source_file", "left_semi"), "row_id", "left_semi")
    # One writer per partition folder; adaptive execution splits large ones and joins small ones.
    rows = rows.hint("rebalance", *partition_cols)
    (rows.write.mode("overwrite").partitionBy(*partition_cols)
     .parquet(f"{staging_root}/{system}/batch={batch_id}"))
    ensure_checkpoint_dir(spark)
    # Cut off from the registry: a cached result would be computed anew, and empty, after the append below.
    report = raw.join(pending, "source_file", "left_semi").groupBy("source_file").agg(
        F.count("*").alias("rows")).checkpoint()
    register_files(pending, system, staging_root, batch_id)
    pending.unpersist()
    return report


def read_staged(spark: SparkSession, staging_root: str, system: str) -> DataFrame | None:
    """The visible staging rows of ``system``: registered batches only."""
    path = f"{staging_root}/{system}"
    batches = registered_files(spark, staging_root, system).select("batch").distinct()
    if not _path_exists(spark, path):
        return None
    staged = spark.read.option("basePath", path).parquet(path)
    return staged.join(batches, "batch", "left_semi").drop("batch")


def unparsed_files(raw: DataFrame, parses) -> DataFrame:
    """Files skipped because their names do not parse, with their row counts."""
    return raw.where(~parses).groupBy("source_file").agg(F.count("*").alias("rows"))


def stage_system(system: str, raw: DataFrame, parses: Column, typed: DataFrame, staging_root: str) -> DataFrame:
    """Load what isn't registered yet, report files whose names don't parse, and return all staged rows.

    The report lies in ``_unparsed/<system>``.  ``typed`` carries ``source_file``, which the result leaves out.
    """
    spark = raw.sparkSession
    load_system(spark, system, raw.where(parses), typed, staging_root)
    unparsed_files(raw, parses).write.mode("overwrite").parquet(f"{staging_root}/_unparsed/{system}")
    staged = read_staged(spark, staging_root, system)
    wanted = [f for f in typed.schema if f.name != "source_file"]
    # Partition columns are read back from folder names, with types guessed from them.
    return typed.limit(0).drop("source_file") if staged is None else staged.select(*[F.col(f.name).cast(f.dataType) for f in wanted])


def register_without_loading(spark: SparkSession, staging_root: str, system: str, raw: DataFrame) -> DataFrame:
    """Record the landed files of ``system`` as loaded without staging them (files already loaded elsewhere)."""
    known = registered_files(spark, staging_root, system).select("source_file")
    pending = raw.select("source_file").distinct().join(known, "source_file", "left_anti").cache()
    if pending.count():
        register_files(pending, system, staging_root, None)
    return pending


def load_plan(spark: SparkSession, staging_root: str, landed: dict[str, DataFrame],
              always_reset: tuple[str, ...] = ()) -> DataFrame:
    """Which systems a load run takes: those with landed files and nothing staged, plus those always reset.

    Returns ``(system, files, staged_files, action)`` with action 'reset_and_load', 'load' or 'skip'.
    """
    rows = []
    for system, raw in landed.items():
        files = raw.select("source_file").distinct().count()
        staged = registered_files(spark, staging_root, system).count()
        if system in always_reset:
            action = "reset_and_load"
        elif files > 0 and staged == 0:
            action = "load"
        else:
            action = "skip"
        rows.append((system, files, staged, action))
    return spark.createDataFrame(rows, "system string, files bigint, staged_files bigint, action string")
