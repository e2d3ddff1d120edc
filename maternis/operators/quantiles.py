"""Exact quantiles, modes and other order statistics as distributed DataFrame plans.

``exact_quantiles`` never gathers a column's values in one buffer: values are
first counted per distinct value (map-side combined, so repeated values cost
one row per task), then a running count per (group, feature) window gives each
distinct value its rank interval, and only the rows that cover the wanted
order statistics survive.  Work per task is bounded by the number of
*distinct* values of one feature in one group, not by the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maternis.session import ensure_checkpoint_dir


def to_long(df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Unpivot ``value_cols`` to ``(group..., feature, value)`` as doubles, NULLs dropped."""
    long = df.select(*group_cols, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in value_cols
    ])).alias("kv")).select(*group_cols, "kv.feature", "kv.value")
    return long.where(F.col("value").isNotNull())


def value_counts_long(df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """``(group..., feature, value, cnt)``: occurrences of each distinct non-NULL value."""
    return to_long(df, group_cols, value_cols).groupBy(*group_cols, "feature", "value").agg(
        F.count("*").alias("cnt"))


# Zero-based, possibly fractional place of a share of ``n`` ordered values.
Place = Callable[[Column, Column], Column]


def interpolated_place(n: Column, prob: Column) -> Column:
    return (n - 1) * prob


def _pick(ranked: DataFrame, keys: list[str], probs: Sequence[float], place: Place) -> DataFrame:
    """From rows with ``value, lo_rank, hi_rank, n`` pick the interpolated order statistics per prob."""
    ps = F.array(*[F.lit(float(p)) for p in probs])
    with_p = ranked.select("*", F.explode(ps).alias("prob"))
    pos = place(F.col("n"), F.col("prob"))
    with_p = with_p.withColumns({"lo": F.floor(pos), "hi": F.ceil(pos), "frac": pos - F.floor(pos)})
    covers_lo = (F.col("lo") >= F.col("lo_rank")) & (F.col("lo") <= F.col("hi_rank"))
    covers_hi = (F.col("hi") >= F.col("lo_rank")) & (F.col("hi") <= F.col("hi_rank"))
    picked = with_p.where(covers_lo | covers_hi).groupBy(*keys, "prob").agg(
        F.max(F.when(covers_lo, F.col("value"))).alias("v_lo"),
        F.max(F.when(covers_hi, F.col("value"))).alias("v_hi"),
        F.first("frac").alias("frac"),
        F.first("n").alias("n"),
    )
    value = F.when(F.col("frac") == 0, F.col("v_lo")).otherwise(
        F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo")))
    return picked.select(*keys, "prob", value.alias("value"), "n")


def _bucketed_ranks(tagged: DataFrame, keys: list[str], probs: Sequence[float], place: Place) -> DataFrame:
    """Ranks of only the values in the buckets that hold the wanted order statistics.

    ``_bucket`` cuts the values of each key into ranges in ascending order.  Bucket offsets
    come from a table of one row per key and bucket, and each ranking window covers one bucket.
    """
    per_bucket = tagged.groupBy(*keys, "_bucket").agg(F.sum("cnt").alias("_bcnt"))
    w = Window.partitionBy(*keys).orderBy("_bucket")
    offsets = per_bucket.withColumns({
        "_off": F.coalesce(F.sum("_bcnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "n": F.sum("_bcnt").over(Window.partitionBy(*keys)),
    })
    ps = F.array(*[F.lit(float(p)) for p in probs])
    targets = offsets.select("*", F.explode(ps).alias("_p")).withColumn("_pos", place(F.col("n"), F.col("_p")))
    needed = targets.where(
        ((F.floor("_pos") >= F.col("_off")) & (F.floor("_pos") < F.col("_off") + F.col("_bcnt")))
        | ((F.ceil("_pos") >= F.col("_off")) & (F.ceil("_pos") < F.col("_off") + F.col("_bcnt")))
    ).select(*keys, "_bucket", "_off", "n").dropDuplicates(keys + ["_bucket"])
    inside = tagged.join(needed, keys + ["_bucket"])
    running = Window.partitionBy(*keys, "_bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("_cum", F.sum("cnt").over(running) + F.col("_off"))
    return ranked.select(*keys, "value", "cnt", "n", (F.col("_cum") - F.col("cnt")).alias("lo_rank"),
                         (F.col("_cum") - 1).alias("hi_rank"))


def quantiles_from_counts(counts: DataFrame, keys: Sequence[str], probs: Sequence[float],
                          buckets: int | None = None, place: Place = interpolated_place) -> DataFrame:
    """Exact quantiles from per-value counts ``(keys..., value, cnt)``: ``(keys..., prob, value, n)``.

    The distinct values are dealt to partitions by range, and a partition is a bucket, so no
    task holds all values of a key.  ``buckets`` is left to adaptive execution unless given.
    """
    keys = list(keys)
    ensure_checkpoint_dir(counts.sparkSession)
    order = [*keys, "value"]
    dealt = counts.repartitionByRange(buckets, *order) if buckets else counts.repartitionByRange(*order)
    # Read several times below; what leads to the counts runs once, and buckets stay as they are.
    tagged = dealt.withColumn("_bucket", F.spark_partition_id()).checkpoint()
    return _pick(_bucketed_ranks(tagged, keys, probs, place), keys, probs, place)


def order_statistics(df: DataFrame, value_cols: Sequence[str], parts: int) -> DataFrame:
    """Values that cut each column into ``parts``: for i below ``parts``, the one at place ceil(i·n/parts).

    Returns ``(feature, prob, value, n)`` with ``prob`` = i; only values that occur are returned.
    """
    return quantiles_from_counts(value_counts_long(df, [], value_cols), ["feature"], range(1, parts),
                                 place=lambda n, i: F.ceil(n * i / parts) - 1)


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str],
                    probs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation at position (n−1)·p over non-NULL values.

    Returns ``(group..., feature, prob, value, n)``; a (group, feature) without
    values has no rows.  Matches ``percentile`` / ``quantile_cont``.
    """
    keys = list(group_cols) + ["feature"]
    return quantiles_from_counts(value_counts_long(df, group_cols, value_cols), keys, probs)


def quantile_columns(df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str],
                     probs: dict[str, float]) -> DataFrame:
    """Wide form: one row per (group..., feature) with one column per named probability."""
    keys = list(group_cols) + ["feature"]
    long = exact_quantiles(df, group_cols, value_cols, list(probs.values()))
    return long.groupBy(*keys).agg(*[
        F.max(F.when(F.col("prob") == float(p), F.col("value"))).alias(name) for name, p in probs.items()
    ])


def modes_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Most frequent value per key from per-value counts; the smallest value wins ties."""
    return counts.groupBy(*keys).agg(F.max_by("value", F.struct(F.col("cnt"), -F.col("value"))).alias("value"))


def modes(df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Most frequent non-NULL value per (group..., feature); the smallest value wins ties."""
    keys = list(group_cols) + ["feature"]
    return modes_from_counts(value_counts_long(df, group_cols, value_cols), keys)
