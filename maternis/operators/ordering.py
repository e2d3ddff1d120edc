"""Per-key sequence numbers and previous-row lookups that survive hot keys.

A plain ``row_number().over(partitionBy(key))`` sends every row of a key to one
task; when one pregnancy or user holds a large share of the rows, that task
holds them all.  Here rows are first split by a time bucket that is monotone in
the ordering column, so work is spread over (key, bucket) groups:

* sequence numbers are the row number inside (key, bucket) plus the number of
  the key's rows in earlier buckets (from a small per-(key, bucket) count table);
* the previous row of a bucket's first row is the last row of the key's
  preceding non-empty bucket (from a small per-(key, bucket) table).

Results are exactly those of the single-window form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def _bucket(ts: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts).cast("timestamp")) / F.lit(seconds * 1_000_000)).cast("bigint")


def sequence_numbers(df: DataFrame, key: Sequence[str], ts: str, tie: str, descending: bool = False,
                     name: str = "seq", bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Number rows of each key from 1 in (ts, tie) order (descending when asked)."""
    key = list(key)
    b = _bucket(ts, bucket_seconds)
    d = df.withColumn("_b", -b if descending else b)
    counts = d.groupBy(*key, "_b").agg(F.count("*").alias("_cnt"))
    before = Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    order = [F.col(ts).desc(), F.col(tie).desc()] if descending else [F.col(ts).asc(), F.col(tie).asc()]
    inner = Window.partitionBy(*key, "_b").orderBy(*order)
    numbered = d.withColumn("_rn", F.row_number().over(inner)).join(offsets, key + ["_b"])
    return numbered.withColumn(name, (F.col("_rn") + F.col("_off")).cast("int")).drop("_b", "_rn", "_off")


def with_previous(df: DataFrame, key: Sequence[str], ts: str, tie: str, cols: Sequence[str],
                  prefix: str = "prev_", bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the preceding row of the same key in (ts, tie) order."""
    key = list(key)
    carried = list(dict.fromkeys([ts, tie, *cols]))
    d = df.withColumn("_b", _bucket(ts, bucket_seconds))
    inner = Window.partitionBy(*key, "_b").orderBy(F.col(ts), F.col(tie))
    d = d.withColumn("_rn", F.row_number().over(inner)).withColumn(
        "_lag", F.lag(F.struct(*[F.col(c) for c in carried])).over(inner))
    last = d.groupBy(*key, "_b").agg(
        F.max_by(F.struct(*[F.col(c) for c in carried]), F.struct(F.col(ts), F.col(tie))).alias("_last"))
    by_bucket = Window.partitionBy(*key).orderBy("_b")
    carry = last.withColumn("_carry", F.lag("_last").over(by_bucket)).drop("_last")
    joined = d.join(carry, key + ["_b"])
    prev = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag"))
    joined = joined.withColumn("_prev", prev)
    return joined.withColumns({prefix + c: F.col("_prev").getField(c) for c in carried}) \
        .drop("_b", "_rn", "_lag", "_carry", "_prev")


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per key: ``cols`` of the row with the largest ``order`` tuple (partial aggregation, no sort)."""
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*key).agg(best.alias("_best")).select(*key, *[F.col("_best").getField(c).alias(c)
                                                                   for c in cols])
