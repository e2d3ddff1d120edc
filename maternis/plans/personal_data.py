"""Answers to data-access requests: every record the app keeps about a person.

Records are written range-partitioned and sorted by person, so a read for one
``user_id`` opens only the row groups whose statistics can hold that person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.session import ensure_checkpoint_dir
from maternis.sources.sinks import publish_tables
from maternis.tables import table_path

# Kind of record → table, its key and the time it was recorded.
RECORDS = {
    "profile": ("profile_submissions", "submission_id", "submitted_at"),
    "pregnancy": ("pregnancies", "pregnancy_id", "created_at"),
    "checkin": ("checkins", "checkin_id", "response_date"),
    "request": ("score_requests", "message_id", "received_at"),
}


def personal_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """All records with their owner; ``user_id`` is NULL where a record belongs to nobody.

    ``content`` is the source row as JSON, with whatever columns its table has.
    """
    parts = []
    for kind, (table, key, recorded_at) in RECORDS.items():
        # The stored schema, not the library's fixed one: columns added later are exported too.
        rows = spark.read.parquet(table_path(base_dir, table))
        record = rows.select(F.struct("*").alias("r"))
        if kind == "checkin":
            owners = spark.read.parquet(table_path(base_dir, "pregnancies")).select("pregnancy_id", "user_id")
            record = record.join(owners, F.col("r.pregnancy_id") == F.col("pregnancy_id"), "left")
        else:
            record = record.withColumn("user_id", F.col("r.user_id"))
        parts.append(record.select(
            "user_id", F.lit(kind).alias("record_type"), F.col(f"r.{key}").cast("string").alias("record_id"),
            F.col(f"r.{recorded_at}").cast("timestamp").alias("recorded_at"), F.to_json("r").alias("content")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def write_export(spark: SparkSession, base_dir: str) -> str:
    """Write ``records`` by person and ``unowned``, the records that belong to nobody; returns their folder."""
    records = personal_records(spark, base_dir)
    order = ["user_id", "record_type", "record_id"]
    owned = records.where(F.col("user_id").isNotNull()).repartitionByRange(*order).sortWithinPartitions(*order)
    unowned = records.where(F.col("user_id").isNull()).select("record_type", "record_id", "recorded_at")
    return publish_tables(spark, f"{ensure_checkpoint_dir(spark)}/personal-data", {"records": owned, "unowned": unowned})


def export_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profile entry, pregnancy, check-in and classification request, by person."""
    return spark.read.parquet(f"{write_export(spark, base_dir)}/records")
