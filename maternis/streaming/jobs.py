"""Streaming jobs over the app and queue tables, each with a checkpoint and restart-safe sinks.

* ``windowed_cluster_counts`` — counts of classified check-ins in tumbling or
  sliding windows.  Each batch first splits off the rows that are later than the allowance; they are
  kept as they are.  The counts of a batch add to those of earlier batches.
* ``pregnancy_state_stream`` — keyed state (one row per pregnancy) kept by a
  streaming ``max_by`` aggregation, so an older late check-in never replaces
  a newer state, whatever the arrival order.
* ``triage_score_requests_stream`` — each correlation id is decided once; later
  redeliveries only add to its delivery count.  Decided ids are remembered for a day;
  only a delivery published before that is looked up among all decisions.  Valid, rejected and
  dead-letter decisions go to separate tables.
* ``request_reply_timeouts_stream`` — requests and replies meet in keyed state.
  A request is reported as soon as it is answered, or once event time has moved
  ten seconds past it; its state ends an hour later.

State that may be older than the newest event is kept in tables that one batch leaves
for the next, because a watermark would drop late rows, which must still count here.

Every job takes the output folder from the caller (or a fresh one under the
session's checkpoint folder), runs the available input in bounded triggers,
and returns the final table read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.plans.requests import REPLY_TIMEOUT_SECONDS, decide_requests
from maternis.session import work_dir
from maternis.streaming.sinks import read_carried, read_log, read_log_before, run_available, write_batch, write_carried
from maternis.tables import SCHEMAS, stream_table

LATE_ALLOWANCE = "32 days"  # covers rows arriving up to 31 days after their response time
WINDOW = "1 hour"
DECISIONS_REMEMBERED = "1 day"
REPLIES_AWAITED = "1 hour"


def _folder(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or work_dir(spark, name)


# ---------------------------------------------------------------- windowed counts

def run_windowed_cluster_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                window: str = WINDOW, slide: str | None = None, allowance: str = LATE_ALLOWANCE) -> str:
    """Count check-ins in windows of ``window``, one starting every ``slide`` (by default they don't overlap)."""
    folder = _folder(spark, "windowed_cluster_counts", out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("cluster_id").isNotNull()).persist()
        earlier = read_carried(spark, f"{folder}/clock", "newest timestamp", batch_id)
        newest = earlier.agg(F.max("newest")).first()[0]
        late = F.coalesce(F.col("response_date") < F.lit(newest).cast("timestamp") - F.expr(f"INTERVAL {allowance}"), F.lit(False))
        counts = rows.where(~late).groupBy(F.window("response_date", window, slide or window).alias("w"), "cluster_id") \
            .agg(F.count("*").alias("checkins"))
        write_batch(counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cluster_id", "checkins"),
                    f"{folder}/counts", batch_id)
        write_batch(rows.where(late), f"{folder}/late", batch_id)
        write_carried(rows.select(F.col("response_date").alias("newest")).union(earlier).agg(F.max("newest").alias("newest")),
                      f"{folder}/clock", batch_id)
        rows.unpersist()

    run_available(stream_table(spark, base_dir, "checkins").writeStream.foreachBatch(process), f"{folder}/checkpoint")
    return folder


def read_windowed_cluster_counts(spark: SparkSession, folder: str) -> DataFrame:
    log = read_log(spark, f"{folder}/counts",
                   "window_start timestamp, window_end timestamp, cluster_id smallint, checkins bigint")
    return log.groupBy("window_start", "window_end", "cluster_id").agg(F.sum("checkins").alias("checkins"))


def read_late_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Classified check-ins that came later than the allowance and are in no window's count."""
    return read_log(spark, f"{folder}/late", SCHEMAS["checkins"]).drop("batch_id")


def windowed_cluster_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classified check-ins per cluster and hourly window of response time (streamed)."""
    return read_windowed_cluster_counts(spark, run_windowed_cluster_counts(spark, base_dir))


# ---------------------------------------------------------------- pregnancy state

STATE_SCHEMA = ("pregnancy_id string, current_cluster_id smallint, current_cluster_name string, "
                "current_risk_level string, current_hex_color string, state_as_of timestamp, checkin_id string")


def run_pregnancy_state(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> str:
    folder = _folder(spark, "pregnancy_state", out_dir)
    events = stream_table(spark, base_dir, "checkins").where(F.col("cluster_id").isNotNull())
    latest = events.groupBy("pregnancy_id").agg(F.max_by(
        F.struct(F.col("cluster_id").alias("current_cluster_id"), F.col("cluster_name").alias("current_cluster_name"),
                 F.col("risk_level").alias("current_risk_level"), F.col("hex_color").alias("current_hex_color"),
                 F.col("response_date").alias("state_as_of"), "checkin_id"),
        F.struct("response_date", "checkin_id")).alias("s"))
    shaped = latest.select("pregnancy_id", "s.*")
    run_available(shaped.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, f"{folder}/state", bid)), f"{folder}/checkpoint")
    return folder


def read_pregnancy_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current state per pregnancy from the upsert log: the newest check-in wins, not the newest batch."""
    log = read_log(spark, f"{folder}/state", STATE_SCHEMA)
    best = log.groupBy("pregnancy_id").agg(F.max_by(
        F.struct("current_cluster_id", "current_cluster_name", "current_risk_level", "current_hex_color",
                 "state_as_of"), F.struct("state_as_of", "checkin_id")).alias("s"))
    return best.select("pregnancy_id", "s.*")


def pregnancy_state_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current classification of each pregnancy maintained from the check-in stream."""
    return read_pregnancy_state(spark, run_pregnancy_state(spark, base_dir))


# ---------------------------------------------------------------- request triage

DECISION_SCHEMA = ("correlation_id string, message_id bigint, status string, errors array<string>, body string, "
                   "user_id string, published_at timestamp, received_at timestamp")
OUTPUTS = {"valid": ("valid",), "rejected": ("rejected", "malformed"), "dead_letter": ("expired",)}


def first_decisions(decided: DataFrame, decisions: DataFrame, memory: str, batch_id: int,
                    remembered: str = DECISIONS_REMEMBERED) -> DataFrame:
    """Decisions of a batch on requests that no earlier batch decided.

    ``memory`` is the folder of recently decided ids, ``decisions`` are all earlier decisions.  A
    redelivery keeps its publishing time, so only one published before the remembered span
    can repeat a forgotten request, and only then are all decisions read.
    """
    spark = decided.sparkSession
    decided = decided.persist()     # judging the bodies costs far more than what follows
    known = read_carried(spark, memory, "correlation_id string, seen_at timestamp", batch_id)
    horizon = known.agg(F.max("seen_at") - F.expr(f"INTERVAL {remembered}")).first()[0]
    fresh = decided.join(known, "correlation_id", "left_anti")
    if horizon is not None:
        old = fresh.where(F.col("published_at") < F.lit(horizon)).select("correlation_id").persist()
        if not old.isEmpty():
            repeated = decisions.join(old, "correlation_id", "left_semi").select("correlation_id")
            fresh = fresh.join(repeated, "correlation_id", "left_anti")
    fresh = fresh.persist()
    seen = known.union(decided.select("correlation_id", F.col("received_at").alias("seen_at"))) \
        .groupBy("correlation_id").agg(F.max("seen_at").alias("seen_at")).persist()
    newest = seen.agg(F.max("seen_at")).first()[0]
    write_carried(seen.where(F.col("seen_at") >= F.lit(newest).cast("timestamp") - F.expr(f"INTERVAL {remembered}")), memory, batch_id)
    seen.unpersist()
    fresh.count()   # from here on it is kept without the batch's decisions
    decided.unpersist()
    return fresh


def run_triage(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int | None = None) -> str:
    folder = _folder(spark, "triage", out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = [read_log_before(spark, f"{folder}/{name}", DECISION_SCHEMA, batch_id).select("correlation_id") for name in OUTPUTS]
        fresh = first_decisions(decide_requests(batch).drop("deliveries"), earlier[0].union(earlier[1]).union(earlier[2]),
                                f"{folder}/remembered", batch_id)
        for name, statuses in OUTPUTS.items():
            write_batch(fresh.where(F.col("status").isin(*statuses)), f"{folder}/{name}", batch_id)
        write_batch(batch.groupBy("correlation_id").agg(F.count("*").alias("deliveries")),
                    f"{folder}/deliveries", batch_id)
        fresh.unpersist()

    requests = stream_table(spark, base_dir, "score_requests", max_files)
    run_available(requests.writeStream.foreachBatch(process), f"{folder}/checkpoint")
    return folder


def read_triage(spark: SparkSession, folder: str) -> DataFrame:
    parts = [read_log(spark, f"{folder}/{name}", DECISION_SCHEMA) for name in OUTPUTS]
    decided = parts[0].unionByName(parts[1]).unionByName(parts[2])
    deliveries = read_log(spark, f"{folder}/deliveries", "correlation_id string, deliveries bigint") \
        .groupBy("correlation_id").agg(F.sum("deliveries").alias("deliveries"))
    return decided.join(deliveries, "correlation_id").select(
        "correlation_id", "message_id", "status", "errors", F.col("deliveries").cast("bigint"))


def triage_score_requests_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming triage of classification requests, one decision per correlation id."""
    return read_triage(spark, run_triage(spark, base_dir))


# ---------------------------------------------------------------- reply timeouts

REPLY = "struct<replied_at: timestamp, outcome: string>"
WAITING_SCHEMA = f"correlation_id string, published_at timestamp, reply {REPLY}, reported boolean, touched_at timestamp"


def reply_status(published_at: str = "published_at", replied_at: str = "reply.replied_at") -> Column:
    in_time = F.unix_micros(replied_at) - F.unix_micros(published_at) <= REPLY_TIMEOUT_SECONDS * 1_000_000
    return F.when(F.coalesce(in_time, F.lit(False)), "answered").otherwise("timeout")


def merged_events(events: DataFrame) -> DataFrame:
    """One row per request: its first publishing time and first reply."""
    return events.groupBy("correlation_id").agg(
        F.min("published_at").alias("published_at"), F.min("reply").alias("reply"),
        F.bool_or("reported").alias("reported"), F.max("touched_at").alias("touched_at"))


def run_reply_timeouts(spark: SparkSession, base_dir: str, out_dir: str | None = None, awaited: str = REPLIES_AWAITED) -> str:
    """Report every request once in ``outcomes``, as answered or timed out; ``closed`` takes what leaves the state."""
    folder = _folder(spark, "reply_timeouts", out_dir)
    requests = stream_table(spark, base_dir, "score_requests").select(
        "correlation_id", "published_at", F.lit(None).cast(REPLY).alias("reply"), F.lit(False).alias("reported"),
        F.col("published_at").alias("touched_at"))
    replies = stream_table(spark, base_dir, "score_replies").select(
        "correlation_id", F.lit(None).cast("timestamp").alias("published_at"), F.struct("replied_at", "outcome").alias("reply"),
        F.lit(False).alias("reported"), F.col("replied_at").alias("touched_at"))

    def process(batch: DataFrame, batch_id: int) -> None:
        known = merged_events(read_carried(spark, f"{folder}/waiting", WAITING_SCHEMA, batch_id).union(batch)).persist()
        clock = F.lit(known.agg(F.max("touched_at")).first()[0]).cast("timestamp")
        over = clock > F.col("published_at") + F.expr(f"INTERVAL {REPLY_TIMEOUT_SECONDS} SECONDS")
        due = F.col("published_at").isNotNull() & ~F.col("reported") & (over | (reply_status() == "answered"))
        write_batch(known.where(due).select("correlation_id", "published_at", reply_status().alias("status")), f"{folder}/outcomes", batch_id)
        ends = F.col("touched_at") < clock - F.expr(f"INTERVAL {awaited}")
        left = known.withColumn("reported", F.col("reported") | F.coalesce(due, F.lit(False)))
        write_batch(left.where(ends), f"{folder}/closed", batch_id)
        write_carried(left.where(~ends), f"{folder}/waiting", batch_id)
        known.unpersist()

    run_available(requests.unionByName(replies).writeStream.foreachBatch(process), f"{folder}/checkpoint")
    return folder


def read_reply_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Every request with its first reply, however late that came; requests still waiting count as timed out."""
    closed = read_log(spark, f"{folder}/closed", WAITING_SCHEMA).drop("batch_id")
    waiting = read_log(spark, f"{folder}/waiting", WAITING_SCHEMA).select(closed.columns)
    return merged_events(closed.union(waiting)).where(F.col("published_at").isNotNull()).select(
        "correlation_id", "published_at", F.col("reply.replied_at").alias("first_reply_at"),
        F.col("reply.outcome").alias("reply_outcome"), reply_status().alias("status"))


def request_reply_timeouts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests answered within ten seconds or timed out, from the request and reply streams."""
    return read_reply_timeouts(spark, run_reply_timeouts(spark, base_dir))
