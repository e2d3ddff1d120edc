"""Landed, typed inputs shared by the query plans, read from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maternis.sources import landing
from maternis.tables import read_table


def procedures(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return landing.land_procedures(read_table(spark, base_dir, "procedures"), keep)


def notifications(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return landing.land_notifications(read_table(spark, base_dir, "notifications"), keep)


def maternal_deaths(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return landing.land_maternal_deaths(read_table(spark, base_dir, "maternal_deaths"), keep)


def facilities(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return landing.land_facilities(read_table(spark, base_dir, "facilities"), keep)


def nutrition_visits(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return landing.land_nutrition_visits(read_table(spark, base_dir, "nutrition_visits"),
                                         read_table(spark, base_dir, "nutrition_csv"), keep)
