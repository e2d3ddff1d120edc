"""Small helpers shared by the corpus operators: text as bytes, work tables, partition counts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table of a table folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def full_text(column: str = "text") -> Column:
    """The whole text; null counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder name below the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def work_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage and keeps what was computed when executors are lost.
    The folder stays until the owner of the checkpoint folder clears it.
    """
    path = shared_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
