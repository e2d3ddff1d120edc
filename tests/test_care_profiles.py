"""The stored care-profile model, its reports, input drift and the personal-data export."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from maternis.plans import drift, personal_data


@pytest.fixture(scope="module")
def small() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def test_drift_by_hand(spark):
    schema = "nu_peso double, nu_altura double, nu_imc_pre_gestacional double, raca_cor double, escolaridade double"
    training = spark.createDataFrame([(float(i), 1.6, None, 1.0, 2.0) for i in range(1, 21)], schema)
    current = spark.createDataFrame([(2.0, 1.6, 20.0, 1.9, 7.0), (2.5, 1.7, None, 2.0, None)], schema)
    rows = {(r["feature"], r["bin"]): r for r in drift.stability(training, current).collect()}
    assert len(rows) == 40
    assert [rows["nu_peso", b]["share_training"] for b in range(1, 11)] == [0.1] * 10
    assert [rows["nu_peso", b]["share_current"] for b in (1, 2, 3)] == [0.5, 0.5, 0.0]
    assert rows["nu_altura", 1]["share_training"] == 1.0 and rows["nu_altura", 10]["share_current"] == 0.5
    assert rows["raca_cor", 1]["share_current"] == 0.5 and rows["escolaridade", 2]["share_current"] == 0.0
    expected = 2 * 0.4 * math.log(5) + 8 * (0.0001 - 0.1) * math.log(0.001)
    assert math.isclose(rows["nu_peso", 1]["feature_psi"], expected)


def test_personal_data_by_person(spark, small):
    folder = personal_data.write_export(spark, small)
    records, unowned = (spark.read.parquet(f"{folder}/{name}") for name in ("records", "unowned"))
    tables = {name: spark.read.parquet(f"{small}/{name}.parquet") for name, _, _ in personal_data.RECORDS.values()}
    assert records.count() + unowned.count() == sum(t.count() for t in tables.values())
    assert records.groupBy("record_type", "record_id").count().where("count > 1").isEmpty()
    owner = tables["checkins"].join(tables["pregnancies"], "pregnancy_id").select("checkin_id", "user_id")
    assert records.where("record_type = 'checkin'").select("record_id", "user_id").exceptAll(owner).isEmpty()
    assert records.where("get_json_object(content, '$.user_id') != user_id").isEmpty()
