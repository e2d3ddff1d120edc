"""Streams fed file by file, with rows out of order and stops between the batches.

All events are made up for these tests.
"""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from maternis.streaming import jobs
from maternis.tables import SCHEMAS

START = datetime(2026, 3, 1, 12)


@pytest.fixture
def feed(spark, tmp_path):
    """Adds a file with the given rows to a streamed table."""
    def add(table: str, rows: list[dict]) -> None:
        schema = spark.createDataFrame([], SCHEMAS[table]).schema
        values = [tuple(row.get(f.name) for f in schema) for row in rows]
        spark.createDataFrame(values, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/{table}.parquet")
    return add


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def request(key: str, published: float, received: float | None = None, message: int = 0) -> dict:
    return {"correlation_id": key, "message_id": message, "published_at": at(published),
            "received_at": at(published + 1 if received is None else received), "body": "{}"}


def test_timeouts_are_reported_once(spark, feed, tmp_path):
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"

    def run() -> dict:
        jobs.run_reply_timeouts(spark, source, out)
        return {(r["correlation_id"], r["status"]) for r in spark.read.parquet(f"{out}/outcomes").collect()}

    reply = lambda key, seconds: {"correlation_id": key, "replied_at": at(seconds), "outcome": "scored"}
    feed("score_requests", [request("a", 0), request("b", 1), request("c", 5)])
    feed("score_replies", [reply("a", 3), reply("early", 4)])
    assert run() == {("a", "answered")}
    feed("score_requests", [request("d", 12), request("early", 2)])
    feed("score_replies", [])
    assert run() == {("a", "answered"), ("b", "timeout"), ("early", "answered")}
    feed("score_requests", [request("e", 10_000), request("b", 1)])  # b is delivered again
    feed("score_replies", [reply("b", 40), reply("c", 14)])
    run()
    feed("score_requests", [request("f", 30_000)])
    feed("score_replies", [reply("d", 20_000)])  # long after the state of d has ended
    run()
    reported = spark.read.parquet(f"{out}/outcomes")
    assert reported.groupBy("correlation_id").count().where("count > 1").isEmpty()
    final = {r["correlation_id"]: (r["status"], r["first_reply_at"]) for r in jobs.read_reply_timeouts(spark, out).collect()}
    assert final == {"a": ("answered", at(3)), "b": ("timeout", at(40)), "c": ("answered", at(14)), "d": ("timeout", at(20_000)),
                     "e": ("timeout", None), "f": ("timeout", None), "early": ("answered", at(4))}
    assert spark.read.parquet(f"{out}/waiting/slot=1").count() == 1  # only f is still kept


def test_redeliveries_are_never_decided_twice(spark, feed, tmp_path):
    day = 86_400
    files = [[request("a", 0, message=1), request("b", 5, message=2)], [request("a", 0, 20, 3), request("c", 3 * day, message=4)],
             [request("b", 5, 3 * day, 5), request("late", 7, 3 * day, 6)], [request("late", 7, 3 * day + 5, 7), request("d", 4 * day, message=8)]]
    for rows in files:
        feed("score_requests", rows)
        jobs.run_triage(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    found = {r["correlation_id"]: (r["message_id"], r["deliveries"]) for r in jobs.read_triage(spark, f"{tmp_path}/out").collect()}
    assert found == {"a": (1, 2), "b": (2, 2), "c": (4, 1), "late": (6, 2), "d": (8, 1)}
    assert jobs.read_triage(spark, f"{tmp_path}/out").count() == 5
    assert spark.read.parquet(f"{tmp_path}/out/remembered/slot=1").count() <= 4  # a is forgotten by now


def test_a_batch_is_judged_once(spark, tmp_path):
    judged = spark.sparkContext.accumulator(0)

    @F.udf("timestamp")
    def judge(received):
        judged.add(1)
        return received

    rows = spark.createDataFrame([("a", at(0), at(1)), ("b", at(2), at(3))], "correlation_id string, published_at timestamp, received_at timestamp")
    fresh = jobs.first_decisions(rows.withColumn("received_at", judge("received_at")), rows.limit(0), f"{tmp_path}/memory", 0)
    assert {r["correlation_id"] for r in fresh.collect()} == {"a", "b"} and fresh.count() == 2
    assert judged.value == 2
    fresh.unpersist()


def batches_done(out: str) -> int:
    return sum(name.isdigit() for name in os.listdir(f"{out}/checkpoint/commits"))


def test_small_files_of_requests_share_a_batch(spark, feed, tmp_path):
    for i in range(3):
        feed("score_requests", [request(f"r{i}", i, message=i), request("again", 0, 1 + i, 10 + i)])
    jobs.run_triage(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert batches_done(f"{tmp_path}/out") == 1
    found = {r["correlation_id"]: (r["message_id"], r["deliveries"]) for r in jobs.read_triage(spark, f"{tmp_path}/out").collect()}
    assert found == {"r0": (0, 1), "r1": (1, 1), "r2": (2, 1), "again": (10, 3)}


def test_small_files_of_replies_share_a_batch(spark, feed, tmp_path):
    for i in range(3):
        feed("score_requests", [request(f"r{i}", i)])
        feed("score_replies", [{"correlation_id": f"r{i}", "replied_at": at(i + 8 * i), "outcome": "scored"}])
    jobs.run_reply_timeouts(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert batches_done(f"{tmp_path}/out") == 1
    found = {r["correlation_id"]: r["status"] for r in jobs.read_reply_timeouts(spark, f"{tmp_path}/out").collect()}
    assert found == {"r0": "answered", "r1": "answered", "r2": "timeout"}


def test_small_files_of_checkins_share_a_batch(spark, feed, tmp_path):
    for hours, cluster in ((2, 1), (3, 2), (1, 0)):
        feed("checkins", [{"checkin_id": f"c{hours}", "pregnancy_id": "p", "response_date": at(hours * 3600), "cluster_id": cluster}])
    jobs.run_pregnancy_state(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert batches_done(f"{tmp_path}/out") == 1
    assert [r["current_cluster_id"] for r in jobs.read_pregnancy_state(spark, f"{tmp_path}/out").collect()] == [2]


def test_sliding_windows_keep_late_rows(spark, feed, tmp_path):
    hour = 3600
    checkin = lambda hours, cluster=1: {"checkin_id": "c", "response_date": at(hours * hour), "cluster_id": cluster}
    for rows in ([checkin(0), checkin(0.5), checkin(50, None)], [checkin(40), checkin(1)], [checkin(0), checkin(0, 2), checkin(39)]):
        feed("checkins", rows)
        jobs.run_windowed_cluster_counts(spark, f"{tmp_path}/in", f"{tmp_path}/out", "2 hours", "1 hour", "30 hours")
    counts = jobs.read_windowed_cluster_counts(spark, f"{tmp_path}/out")
    found = {((r["window_start"] - START).total_seconds() / hour, r["cluster_id"]): r["checkins"] for r in counts.collect()}
    assert found == {(-1, 1): 2, (0, 1): 3, (1, 1): 1, (38, 1): 1, (39, 1): 2, (40, 1): 1}
    late = jobs.read_late_checkins(spark, f"{tmp_path}/out")
    assert sorted(r["cluster_id"] for r in late.collect()) == [1, 2] and late.where(F.col("response_date") != START).isEmpty()
