"""Custom operators against brute-force versions on small rows built here (odd cases included)."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from maternis.functions.codes import municipality_code, municipality_code_last6, parse_mixed_date
from maternis.operators.ordering import sequence_numbers, with_previous
from maternis.operators.quantiles import exact_quantiles, modes


def test_municipality_codes(spark):
    rows = [(" 0350950",), ("3550308",), ("12",), ("000000",), ("",), (None,), ("  ",), ("0012345678",)]
    got = spark.createDataFrame(rows, "x string").select(
        municipality_code("x").alias("m"), municipality_code_last6("x").alias("l")).collect()
    assert [(r.m, r.l) for r in got] == [
        ("350950", "350950"), ("355030", "550308"), ("000012", "000012"), ("000000", "000000"),
        (None, None), (None, None), (None, None), ("345678", "345678")]


def test_mixed_dates(spark):
    rows = [("20160224",), ("20081987",), ("01012015",), ("31022016",), ("2016022",), (None,), ("18991231",)]
    got = [r.d for r in spark.createDataFrame(rows, "s string").select(parse_mixed_date("s").alias("d")).collect()]
    assert [str(d) if d else None for d in got] == ["2016-02-24", "1987-08-20", "2015-01-01", None, None, None, None]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(50, 10, 997), 1)
    values[::37] = np.nan  # NULLs are skipped
    pdf = pd.DataFrame({"g": rng.integers(0, 3, len(values)), "x": values})
    df = spark.createDataFrame(pdf).withColumn("x", F.when(~F.isnan("x"), F.col("x")))
    got = {(r.g, r.prob): r.value for r in exact_quantiles(df, ["g"], ["x"], [0.01, 0.25, 0.5, 0.99]).collect()}
    for (g, p), v in got.items():
        xs = pdf[(pdf.g == g) & pdf.x.notna()].x.to_numpy()
        assert abs(v - np.percentile(xs, 100 * p)) < 1e-9
    assert exact_quantiles(spark.createDataFrame([(1, None)], "g int, x double"), ["g"], ["x"], [0.5]).count() == 0


def test_modes_prefer_smallest_on_ties(spark):
    df = spark.createDataFrame([(3,), (3,), (1,), (1,), (2,), (None,), (None,), (None,)], "c int")
    assert modes(df, [], ["c"]).first().value == 1.0


def test_sequence_and_previous_match_single_window(spark):
    rng = np.random.default_rng(5)
    n = 400
    keys = np.where(rng.random(n) < 0.5, "hot", rng.choice(["a", "b", "c"], n))
    secs = 1_700_000_000 + rng.integers(0, 20 * 86400, n)
    secs[10:14] = secs[9]  # shared timestamps, broken by the id
    ts = pd.to_datetime(secs, unit="s")
    pdf = pd.DataFrame({"k": keys, "ts": ts, "id": [f"r{i:04d}" for i in range(n)], "v": rng.integers(0, 3, n)})
    df = spark.createDataFrame(pdf)
    seq = sequence_numbers(df, ["k"], "ts", "id", descending=True, bucket_seconds=3600).toPandas()
    prev = with_previous(df, ["k"], "ts", "id", ["id", "v"], bucket_seconds=3600).toPandas()
    expect = pdf.sort_values(["k", "ts", "id"], ascending=False)
    expect["seq"] = expect.groupby("k").cumcount() + 1
    assert dict(zip(seq.id, seq.seq)) == dict(zip(expect.id, expect.seq))
    asc = pdf.sort_values(["k", "ts", "id"])
    asc["prev_id"] = asc.groupby("k").id.shift(1)
    got = dict(zip(prev.id, prev.prev_id))
    assert all((got[i] is None and (p is None or p != p)) or got[i] == p for i, p in zip(asc.id, asc.prev_id))


def test_bucketed_quantiles_match_numpy(spark):
    from maternis.operators.quantiles import quantiles_from_counts, value_counts_long
    rng = np.random.default_rng(8)
    values = np.concatenate([rng.normal(0, 1, 700), np.full(60, 0.25), rng.exponential(3, 240)])
    pdf = pd.DataFrame({"g": rng.integers(0, 2, len(values)), "x": values})
    counts = value_counts_long(spark.createDataFrame(pdf), ["g"], ["x"])
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = quantiles_from_counts(counts, ["g", "feature"], probs, buckets=8).collect()
    assert len(got) == 2 * len(probs)
    for r in got:
        xs = pdf[pdf.g == r.g].x.to_numpy()
        assert abs(r.value - np.percentile(xs, 100 * r.prob)) < 1e-9
