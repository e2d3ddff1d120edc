"""The app's home feed: what a pregnant user sees on a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.operators.ordering import latest_per_key
from maternis.plans.app import checkins, pregnancies, pregnancy_calendar_on
from maternis.tables import read_table

FEED_DAY = "2026-06-30"
#: The row of the weekly content that serves weeks without one of their own.
DEFAULT_WEEK = 0
TIP_FIELDS = ["tip_id", "category", "title", "text"]


def tips_by_cluster(links: DataFrame, tips: DataFrame) -> DataFrame:
    """The advice linked to each cluster, each once and in order of its id; both tables are small references."""
    linked = links.select("cluster_id", "tip_id").distinct().join(tips.select(*TIP_FIELDS), "tip_id")
    return linked.groupBy(F.col("cluster_id").cast("smallint").alias("cluster_id")) \
        .agg(F.sort_array(F.collect_set(F.struct(*TIP_FIELDS))).alias("tips"))


def weekly_home_feed(spark: SparkSession, base_dir: str, day: str = FEED_DAY) -> DataFrame:
    """Week, days to birth, the week's content and the tips of the current care cluster of every active pregnancy."""
    until = F.lit(day).cast("date").cast("timestamp") + F.expr("INTERVAL 1 DAY")
    calendar = pregnancy_calendar_on(pregnancies(spark, base_dir).where(F.col("created_at") < until), day)
    classified = checkins(spark, base_dir).where(F.col("cluster_id").isNotNull() & (F.col("response_date") < until))
    current = latest_per_key(classified, ["pregnancy_id"], ["response_date", "checkin_id"], ["cluster_id"])
    content = read_table(spark, base_dir, "weekly_content").select(
        F.col("week").cast("int").alias("content_week"), F.struct("title", "text").alias("content"))
    default = content.where(F.col("content_week") == DEFAULT_WEEK).select(
        F.col("content_week").alias("default_week"), F.col("content").alias("default"))
    tips = tips_by_cluster(read_table(spark, base_dir, "cluster_tips"), read_table(spark, base_dir, "tips"))
    shown = calendar.join(current, "pregnancy_id", "left").join(tips, "cluster_id", "left") \
        .join(content, F.col("current_week") == F.col("content_week"), "left") \
        .withColumn("_default", F.lit(DEFAULT_WEEK)).join(default, F.col("_default") == F.col("default_week"), "left") \
        .withColumn("content", F.coalesce("content", "default"))
    none = F.array().cast(tips.schema["tips"].dataType)
    return shown.select("pregnancy_id", "user_id", "days_to_birth", "current_week", F.col("content.title").alias("content_title"),
                        F.col("content.text").alias("content_text"), F.col("cluster_id").cast("smallint").alias("cluster_id"),
                        F.coalesce("tips", none).alias("tips"))
