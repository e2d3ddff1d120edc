"""Cleaned prenatal nutrition visits with their territory context, and reports on them.

Visits are the large side; the territory table has one row per
(municipality, year).  The join is on that key; a municipality that holds many
visits is a skewed key, which AQE's skew-join splitting handles when the join
is not already a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.functions.codes import municipality_code
from maternis.operators.quantiles import exact_quantiles
from maternis.plans import inputs
from maternis.plans.territory import territory_risk

YEARS = (2014, 2016)

# Nutritional status text (trimmed, lower case) or numeric code → status code
# 0 underweight, 1 adequate, 2 overweight, 3 obesity, 4 obesity II, 5 obesity III.
NUTRITION_STATUS_CODES = {
    "baixo peso": 0, "magreza": 0, "magreza grave": 0, "1": 0,
    "adequado ou eutrófico": 1, "eutrofico": 1, "eutrófico": 1, "adequado": 1, "2": 1,
    "sobrepeso": 2, "3": 2,
    "obesidade": 3, "obesidade grau i": 3, "obeso": 3, "4": 3,
    "obesidade grau ii": 4,
    "obesidade grau iii": 5,
}

# Biological plausibility bounds (inclusive) of the kept visits.
BOUNDS = {
    "nu_peso": (30, 200), "nu_altura": (1.3, 2.2), "nu_imc": (10, 80), "nu_imc_pre_gestacional": (10, 80),
}

CONTEXT_COLUMNS = [
    "sinan_sifilis_gest", "sinan_toxo_gest", "sinan_dengue", "sinan_zika", "sim_obitos_maternos",
    "sia_consultas_prenatal", "taxa_sifilis_gest", "taxa_toxo_gest", "taxa_mortalidade_materna",
    "log_taxa_sifilis_gest", "flag_vdrl", "flag_anti_hiv", "flag_ultrassom", "tem_dado_sia", "cnes_hospitais",
]

VISIT_COLUMNS = [
    "source", "row_id", "ano", "municipio", "nu_peso", "nu_altura", "nu_imc", "nu_imc_pre_gestacional",
    "ganho_imc", "estado_nutricional_cod", "raca_cor", "escolaridade",
] + CONTEXT_COLUMNS


def nutrition_status_code(col: str) -> F.Column:
    lookup = F.create_map(*[F.lit(x) for kv in NUTRITION_STATUS_CODES.items() for x in kv])
    return lookup[F.lower(F.trim(F.col(col)))].cast("int")


def schooling_band(years: F.Column) -> F.Column:
    """Years of study → ordinal band 1-5 (1-3, 4-7, 8-10, 11-14, 15-100); anything else NULL."""
    return (F.when(years.between(1, 3), 1).when(years.between(4, 7), 2).when(years.between(8, 10), 3)
            .when(years.between(11, 14), 4).when(years.between(15, 100), 5))


def plausible(col: str) -> F.Column:
    lo, hi = BOUNDS[col]
    return F.coalesce(F.col(col).between(lo, hi), F.lit(False))


def visits_in_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.nutrition_visits(spark, base_dir).where(F.col("ano").between(*YEARS))


def derive_visit_columns(visits: DataFrame) -> DataFrame:
    school = F.when(~F.col("nu_escolaridade").isin(0, 99), F.col("nu_escolaridade"))
    return visits.select(
        "source", "row_id", "ano",
        municipality_code("co_municipio_ibge").alias("municipio"),
        "nu_peso", "nu_altura", "nu_imc", "nu_imc_pre_gestacional",
        (F.col("nu_imc") - F.col("nu_imc_pre_gestacional")).alias("ganho_imc"),
        nutrition_status_code("ds_st_nutricional").alias("estado_nutricional_cod"),
        F.when(~F.col("co_raca_cor").isin(0, 99), F.col("co_raca_cor")).cast("int").alias("raca_cor"),
        schooling_band(school).cast("int").alias("escolaridade"),
    )


def clean_visits(visits: DataFrame) -> DataFrame:
    """Derived codes and BMI gain; rows failing a plausibility bound (or NULL) are dropped."""
    keep = plausible("nu_peso") & plausible("nu_altura") & plausible("nu_imc") & plausible("nu_imc_pre_gestacional")
    return derive_visit_columns(visits.where(keep))


def attach_context(visits: DataFrame, territory: DataFrame) -> DataFrame:
    context = territory.select("municipio", "ano", *CONTEXT_COLUMNS)
    return visits.join(context, ["municipio", "ano"], "left").select(*VISIT_COLUMNS)


def visit_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return attach_context(clean_visits(visits_in_window(spark, base_dir)), territory_risk(spark, base_dir))


def build_visit_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned 2014-2016 visits with codes, BMI gain and territory context."""
    return visit_features(spark, base_dir)


def visit_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per year kept and removed at each cleaning step."""
    visits = visits_in_window(spark, base_dir)
    missing = F.col("nu_peso").isNull() | F.col("nu_altura").isNull() | F.col("nu_imc").isNull()
    ok = plausible("nu_peso") & plausible("nu_altura") & plausible("nu_imc") & plausible("nu_imc_pre_gestacional")
    report = visits.groupBy("ano").agg(
        F.count("*").alias("rows"),
        F.count_if(missing).alias("missing_measure"),
        F.count_if(~missing & ~ok).alias("out_of_range"),
    )
    return report.withColumn("kept", F.col("rows") - F.col("missing_measure") - F.col("out_of_range"))


def visit_match_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of cleaned visits per year that find a territory row."""
    features = visit_features(spark, base_dir)
    return features.groupBy("ano").agg(
        F.count("*").alias("visits"),
        F.count_if(F.col("tem_dado_sia") == 1).alias("matched"),
    ).withColumn("share", F.col("matched") / F.col("visits"))


def yearly_visit_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-year visits, exact medians of BMI and BMI gain, municipalities and consultations."""
    features = visit_features(spark, base_dir)
    counts = features.groupBy("ano").agg(
        F.count("*").alias("visits"),
        F.countDistinct("municipio").alias("municipalities"),
    )
    medians = exact_quantiles(features, ["ano"], ["nu_imc", "ganho_imc"], [0.5]).groupBy("ano").agg(
        F.max(F.when(F.col("feature") == "nu_imc", F.col("value"))).alias("median_imc"),
        F.max(F.when(F.col("feature") == "ganho_imc", F.col("value"))).alias("median_ganho_imc"),
    )
    consults = features.where(F.col("tem_dado_sia") == 1).select("ano", "municipio", "sia_consultas_prenatal") \
        .dropDuplicates(["ano", "municipio"]).groupBy("ano").agg(
            F.sum("sia_consultas_prenatal").cast("bigint").alias("consultas_total"))
    return counts.join(medians, "ano", "left").join(consults, "ano", "left").select(
        "ano", "visits", "median_imc", "median_ganho_imc", "municipalities",
        F.coalesce("consultas_total", F.lit(0)).cast("bigint").alias("consultas_total"))
