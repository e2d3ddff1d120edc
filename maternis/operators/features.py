"""Feature preparation fitted on DataFrames: imputation, IQR capping, robust scaling, variance.

Fitting runs one distributed aggregation per step (exact quantiles, modes,
variances over all rows) and returns a small parameter table, one row per
feature.  Applying the parameters is a projection with literal values, so it
stays inside whole-stage code generation and needs no join against the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maternis.operators.quantiles import exact_quantiles, modes_from_counts, quantiles_from_counts, value_counts_long


def null_counts(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def _param_rows(long: DataFrame) -> dict[str, float]:
    return {r["feature"]: r["value"] for r in long.select("feature", "value").collect()}


def fit_imputation(df: DataFrame, median_cols: Sequence[str], mode_cols: Sequence[str],
                   zero_cols: Sequence[str]) -> list[tuple[str, str, float | None, int]]:
    """``(feature, method, value, missing)`` per column; no non-NULL value gives value None."""
    counts = value_counts_long(df, [], list(median_cols) + list(mode_cols)).persist()
    medians = _param_rows(quantiles_from_counts(counts.where(F.col("feature").isin(*median_cols)), ["feature"], [0.5]))
    mode_values = _param_rows(modes_from_counts(counts.where(F.col("feature").isin(*mode_cols)), ["feature"]))
    counts.unpersist()
    missing = null_counts(df, list(median_cols) + list(mode_cols) + list(zero_cols))
    rows = [(c, "median", medians.get(c), missing[c]) for c in median_cols]
    rows += [(c, "mode", mode_values.get(c), missing[c]) for c in mode_cols]
    rows += [(c, "zero", 0.0, missing[c]) for c in zero_cols]
    return rows


def apply_imputation(df: DataFrame, params: Sequence[tuple]) -> DataFrame:
    """Fill NULLs; median-filled columns become double (a median may fall between integers)."""
    fills = {}
    for feature, method, value, _ in params:
        if method == "median":
            fills[feature] = F.coalesce(F.col(feature).cast("double"), F.lit(value).cast("double"))
        elif value is not None:
            fills[feature] = F.coalesce(F.col(feature), F.lit(value).cast(df.schema[feature].dataType))
    return df.withColumns(fills)


def fit_capping(df: DataFrame, cols: Sequence[str], factor: float = 2.0) -> list[tuple[str, str, float, float]]:
    """IQR bounds ``Q1 − f·IQR, Q3 + f·IQR``; with IQR = 0 the 1st/99th percentiles; equal bounds skip."""
    q = exact_quantiles(df, [], cols, [0.01, 0.25, 0.75, 0.99]).collect()
    per = {}
    for r in q:
        per.setdefault(r["feature"], {})[r["prob"]] = r["value"]
    out = []
    for c in cols:
        if c not in per:
            continue
        p = per[c]
        iqr = p[0.75] - p[0.25]
        if iqr > 0:
            out.append((c, "iqr", p[0.25] - factor * iqr, p[0.75] + factor * iqr))
        elif p[0.01] != p[0.99]:
            out.append((c, "percentile", p[0.01], p[0.99]))
    return out


def capped_counts(df: DataFrame, bounds: Sequence[tuple]) -> dict[str, int]:
    if not bounds:
        return {}
    row = df.agg(*[F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias(c) for c, _, lo, hi in bounds]).first()
    return {c: row[c] for c, _, _, _ in bounds}


def apply_capping(df: DataFrame, bounds: Sequence[tuple]) -> DataFrame:
    # least/greatest skip NULLs, so NULL inputs are kept NULL explicitly.
    return df.withColumns({c: F.when(F.col(c).isNotNull(), F.least(F.greatest(F.col(c), F.lit(lo)), F.lit(hi)))
                           for c, _, lo, hi in bounds})


def fit_robust_scaling(df: DataFrame, cols: Sequence[str]) -> list[tuple[str, float, float]]:
    """``(feature, center, scale)``: exact median and IQR (1 when the IQR is 0)."""
    q = exact_quantiles(df, [], cols, [0.25, 0.5, 0.75]).collect()
    per = {}
    for r in q:
        per.setdefault(r["feature"], {})[r["prob"]] = r["value"]
    out = []
    for c in cols:
        if c in per:
            iqr = per[c][0.75] - per[c][0.25]
            out.append((c, per[c][0.5], iqr if iqr != 0 else 1.0))
    return out


def apply_scaling(df: DataFrame, params: Sequence[tuple]) -> DataFrame:
    return df.withColumns({c: (F.col(c) - F.lit(center)) / F.lit(scale) for c, center, scale in params})


def sample_variances(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    row = df.agg(*[F.var_samp(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def require_not_null(cols: Sequence[str], message: str) -> dict[str, Column]:
    """Projections that fail the job when a value is NULL (checked lazily, row by row)."""
    return {c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"{message}: {c}"))).otherwise(F.col(c))
            for c in cols}
