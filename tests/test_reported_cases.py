"""Cases that once gave wrong rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from maternis.functions.codes import whole_json
from maternis.operators.components import connected_components
from maternis.plans import app


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1050)] + [(7, 7), (5000, 5000)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a int, b int")).collect()}
    assert found == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1050)}


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0


def test_text_after_a_json_value_is_refused(spark):
    # bodies are made up for the test
    bodies = ['{"a": 1}', '{"a": 1} xx', '{"a": 1}, {"a": 2}', '{"a": 1}], [1', "", None, "[1, 2]"]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(whole_json("body")).collect()
    assert [r[0] for r in rows] == ['{"a": 1}', None, None, None, None, None, "[1, 2]"]


def test_a_user_whose_created_pregnancy_ended_gets_another(spark, tmp_path):
    at = dt.datetime(2026, 1, 1)
    spark.createDataFrame([("u", at)], "user_id string, published_at timestamp").write.parquet(f"{tmp_path}/score_requests.parquet")
    first = spark.range(1).select(app.new_pregnancy_id(F.lit("u"), F.lit(0))).first()[0]
    row = (first, "u", None, None, "COMPLETED", at, at)
    spark.createDataFrame([row], "pregnancy_id string, user_id string, dum_start_date date, estimated_due_date date, status string,"
                                 " created_at timestamp, updated_at timestamp").write.parquet(f"{tmp_path}/pregnancies.parquet")
    created = app.ensure_active_pregnancy(spark, str(tmp_path)).collect()
    assert len(created) == 1 and created[0]["pregnancy_id"] != first
