"""Nutrition visits joined into pregnancies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maternis.plans import inputs

#: Starts this many days apart belong to different pregnancies.
PREGNANCY_DAYS = 280


def weight_courses(visits: DataFrame) -> DataFrame:
    """One row per person and pregnancy, from visits with ``nu_cns``, month, week and weight.

    A visit tells when its pregnancy started: the first day of its month less its weeks.  A person's
    visits belong together as long as each start is less than 280 days after the one before.
    """
    month = F.when(F.col("nu_competencia_aaaamm").rlike("^(19[0-9]{2}|20[0-9]{2}|2100)(0[1-9]|1[0-2])$"),
                   F.to_date(F.concat("nu_competencia_aaaamm", F.lit("01")), "yyyyMMdd"))
    usable = visits.select("nu_cns", month.alias("month"), F.col("nu_semana_gestacional").cast("int").alias("week"),
                           F.col("nu_peso").alias("weight")) \
        .where("nu_cns is not null and month is not null and week between 1 and 42 and weight between 30 and 200").distinct() \
        .withColumn("start", F.expr("date_sub(month, 7 * week)"))
    by_start = Window.partitionBy("nu_cns").orderBy("start")
    apart = F.date_diff("start", F.lag("start").over(by_start)) >= PREGNANCY_DAYS
    numbered = usable.withColumn("another", F.coalesce(apart, F.lit(False)).cast("int")) \
        .withColumn("pregnancy", F.sum("another").over(by_start))
    visit = F.struct("month", "week", "weight")
    courses = numbered.groupBy("nu_cns", "pregnancy").agg(
        F.min("start").alias("started_on"), F.count("*").alias("visits"), F.min(visit).alias("first"), F.max(visit).alias("last"))
    gain = F.when(F.col("visits") > 1, F.col("last.weight") - F.col("first.weight"))
    weeks = F.col("last.week") - F.col("first.week")
    return courses.select("nu_cns", "started_on", "visits", F.col("first.week").alias("first_week"), F.col("last.week").alias("last_week"),
                          gain.alias("weight_gain"), F.when(weeks > 0, gain / weeks).alias("gain_per_week"))


def pregnancy_weight_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight gained in every pregnancy, in total and per week."""
    return weight_courses(inputs.nutrition_visits(spark, base_dir))
