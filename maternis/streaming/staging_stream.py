"""Staging as file streams: whatever lands is loaded once, soon after it arrives.

Each landed table is a stream of files with a checkpoint.  A micro-batch writes its
typed rows to a folder named after the batch, and registers their source files last.  When a run
stops in between, Spark repeats the batch and it replaces its own folder.
Source files that the batch loader registered are left out, and a reset of a
system starts its streams anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.functions.codes import file_parses
from maternis.session import work_dir
from maternis.sources import landing, staging
from maternis.streaming.sinks import run_available
from maternis.tables import SCHEMAS, stream_table

SOURCE = ("source_file",)
STREAM_BATCH = "stream-"
FILES_PER_BATCH = 64
#: Staging system of each landed table; nutrition visits land in two formats.
SYSTEMS = {"procedures": "procedures", "notifications": "notifications", "maternal_deaths": "maternal_deaths",
           "facilities": "facilities", "nutrition_visits": "nutrition_visits", "nutrition_csv": "nutrition_visits"}


def typed_rows(table: str, raw: DataFrame) -> DataFrame:
    """Rows of a landed table in the staging schema of its system, with their source file."""
    if SYSTEMS[table] != "nutrition_visits":
        return getattr(landing, f"land_{table}")(raw, SOURCE)
    formats = {t: raw if t == table else raw.sparkSession.createDataFrame([], SCHEMAS[t]) for t in ("nutrition_visits", "nutrition_csv")}
    return landing.land_nutrition_visits(formats["nutrition_visits"], formats["nutrition_csv"], SOURCE)


def stage_new_files(spark: SparkSession, base_dir: str, table: str, staging_root: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Load what landed in ``table`` since the last run."""
    system = SYSTEMS[table]
    run = f"{table}-{staging.last_reset(spark, staging_root, system) or 0}"

    def load(raw: DataFrame, batch_id: int) -> None:
        elsewhere = staging.registered_files(raw.sparkSession, staging_root, system) \
            .where(~F.coalesce(F.col("batch").startswith(STREAM_BATCH), F.lit(False))).select("source_file").distinct()
        fresh = raw.where(file_parses(table)).join(elsewhere, "source_file", "left_anti").select(raw.columns)
        staging.stage_batch(system, fresh.select("source_file").distinct(), typed_rows(table, fresh), staging_root,
                            f"{STREAM_BATCH}{run}-{batch_id}")

    run_available(stream_table(spark, base_dir, table, files_per_batch).writeStream.foreachBatch(load), f"{staging_root}/_streams/{run}")


def stage_landed_files_stream(spark: SparkSession, base_dir: str, staging_root: str | None = None) -> DataFrame:
    """Load all new files of every system; source files and rows staged so far, per system and year.

    Without ``staging_root`` everything is staged anew, in a folder of its own.
    """
    root = staging_root or work_dir(spark, "staging-stream")
    for table in SYSTEMS:
        stage_new_files(spark, base_dir, table, root)
    counts = spark.createDataFrame([], "system string, ano int, files long, rows long")
    for system in dict.fromkeys(SYSTEMS.values()):
        staged = staging.read_staged(spark, root, system)
        if staged is not None:
            counts = counts.union(staged.groupBy(F.lit(system).alias("system"), F.col("ano").cast("int").alias("ano")).agg(
                F.count_distinct("source_file").alias("files"), F.count("*").alias("rows")))
    return counts
