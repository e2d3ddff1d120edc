"""Do today's classification requests still resemble the visits the model was trained on?

Population stability index per feature: measures are binned at the deciles of the
training values, race and schooling by their codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maternis.operators.quantiles import order_statistics, value_counts_long
from maternis.plans.requests import field_number, valid_requests
from maternis.plans.visits import visit_features

MEASURES = ("nu_peso", "nu_altura", "nu_imc_pre_gestacional")
CODES = ("raca_cor", "escolaridade")
DECILES = 10
CODE_BINS = 5
SMALLEST_SHARE = 0.0001


def stability(training: DataFrame, current: DataFrame) -> DataFrame:
    """Shares per feature and bin on both sides, their stability index and its sum per feature.

    Both inputs have the five features as numbers; NULLs and codes outside 1-5 are left out.
    A feature without training values has all its current values in the first bin.
    """
    spark = training.sparkSession
    features = [*MEASURES, *CODES]
    bounds = {c: [] for c in MEASURES}
    for r in order_statistics(training, MEASURES, DECILES).collect():  # nine numbers per measure
        bounds[r["feature"]].append(r["value"])
    value = F.col("value")
    bin_of = value.cast("int")
    for c in MEASURES:
        below = sum((F.when(value > b, 1).otherwise(0) for b in bounds[c]), F.lit(1))
        bin_of = F.when(F.col("feature") == c, below).otherwise(bin_of)
    grid = spark.createDataFrame([(c, b) for c in features for b in range(1, (DECILES if c in MEASURES else CODE_BINS) + 1)],
                                 "feature string, bin int")
    for name, rows in (("training", training), ("current", current)):
        counted = value_counts_long(rows, [], features).groupBy("feature", bin_of.alias("bin")).agg(F.sum("cnt").alias(name))
        grid = grid.join(counted, ["feature", "bin"], "left")
    feature = Window.partitionBy("feature")  # ten rows at most

    def share(name: str) -> F.Column:
        return F.coalesce(F.col(name) / F.sum(name).over(feature), F.lit(0.0))

    shares = grid.select("feature", "bin", share("training").alias("share_training"), share("current").alias("share_current"))
    t, c = (F.greatest(F.col(x), F.lit(SMALLEST_SHARE)) for x in ("share_training", "share_current"))
    return shares.withColumn("psi", (c - t) * F.log(c / t)).withColumn("feature_psi", F.sum("psi").over(feature))


def scoring_input_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stability of the values in valid classification requests against the cleaned visits."""
    columns = [*MEASURES, *CODES]
    requests = valid_requests(spark, base_dir).select(*[field_number(F.col("_v"), c).alias(c) for c in columns])
    return stability(visit_features(spark, base_dir).select(*columns), requests)
