"""Descriptive reports over the landed health systems.

Each job aggregates with map-side partial aggregation first, so a municipality
or cause that holds a large share of rows only costs one partial row per task
before the shuffle.  Top-k reports use ``orderBy().limit()``, which Spark runs
as a per-partition top-k plus a final merge, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.functions.codes import file_parses, municipality_code
from maternis.plans import inputs
from maternis.session import work_dir
from maternis.sources.staging import stage_system
from maternis.tables import read_table

# Unit types that count as hospitals: general hospital, specialised hospital, maternity, birth centre.
HOSPITAL_UNIT_TYPES = ("05", "07", "15", "61")
SOURCE = ("source_file",)
# Procedure code of an outpatient prenatal consultation.
PRENATAL_CONSULTATION = "0301010072"


def land(spark: SparkSession, base_dir: str, system: str, typed: DataFrame, staging_root: str | None) -> DataFrame:
    """Load the files of a system that aren't staged yet; all its staged rows.

    Without ``staging_root`` everything is staged anew, in a folder of its own.
    """
    return stage_system(system, read_table(spark, base_dir, system), file_parses(system), typed,
                        staging_root or work_dir(spark, "staging"))


def land_procedures(spark: SparkSession, base_dir: str, staging_root: str | None = None) -> DataFrame:
    """Stage prenatal procedure lines."""
    return land(spark, base_dir, "procedures", inputs.procedures(spark, base_dir, SOURCE), staging_root)


def land_notifications(spark: SparkSession, base_dir: str, staging_root: str | None = None) -> DataFrame:
    """Stage notifications in pregnancy."""
    return land(spark, base_dir, "notifications", inputs.notifications(spark, base_dir, SOURCE), staging_root)


def land_maternal_deaths(spark: SparkSession, base_dir: str, staging_root: str | None = None) -> DataFrame:
    """Stage obstetric deaths."""
    return land(spark, base_dir, "maternal_deaths", inputs.maternal_deaths(spark, base_dir, SOURCE), staging_root)


def land_facilities(spark: SparkSession, base_dir: str, staging_root: str | None = None) -> DataFrame:
    """Stage facility snapshots."""
    return land(spark, base_dir, "facilities", inputs.facilities(spark, base_dir, SOURCE), staging_root)


def land_nutrition_visits(spark: SparkSession, base_dir: str, staging_root: str | None = None) -> DataFrame:
    """Stage nutrition visits of both formats in one typed schema."""
    raw = [read_table(spark, base_dir, t).select("source_file") for t in ("nutrition_visits", "nutrition_csv")]
    return stage_system("nutrition_visits", raw[0].union(raw[1]), file_parses("nutrition_visits") | file_parses("nutrition_csv"),
                        inputs.nutrition_visits(spark, base_dir, SOURCE), staging_root or work_dir(spark, "staging"))


def notifications_by_disease_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notifications per disease and year, re-loaded copies included."""
    rows = inputs.notifications(spark, base_dir, keep=("agravo",))
    return rows.groupBy("agravo", "ano").agg(F.count("*").alias("notificacoes"))


def top_maternal_death_causes(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` (state, year, underlying cause) groups with the most obstetric deaths."""
    rows = inputs.maternal_deaths(spark, base_dir).where(F.col("causabas").startswith("O"))
    counts = rows.groupBy(F.col("file_state").alias("estado"), "ano", "causabas").agg(
        F.count("*").alias("obitos"))
    return counts.orderBy(F.desc("obitos"), "estado", "ano", "causabas").limit(top)


def obstetric_beds_by_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hospitals with obstetric beds and their beds per municipality and monthly snapshot.

    A facility seen several times in a snapshot (both file groups, reloaded
    copies) counts once, with its largest bed count there.
    """
    rows = inputs.facilities(spark, base_dir).select(
        municipality_code("raw_municipality").alias("municipio"), "ano",
        F.col("file_month").alias("mes"), "cnes", "raw_unit_type", "qt_leito_obs",
    ).where(
        F.col("raw_unit_type").isin(*HOSPITAL_UNIT_TYPES) & (F.col("qt_leito_obs") > 0)
        & F.col("municipio").isNotNull() & F.col("cnes").isNotNull()
    )
    per_facility = rows.groupBy("municipio", "ano", "mes", "cnes").agg(F.max("qt_leito_obs").alias("beds"))
    return per_facility.groupBy("municipio", "ano", "mes").agg(
        F.count("*").alias("n_estabelecimentos"),
        F.sum("beds").cast("bigint").alias("leitos_obs_total"),
    )


def top_prenatal_consultation_municipalities(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` municipality-years by approved prenatal consultations."""
    rows = inputs.procedures(spark, base_dir).where(F.col("pa_proc_id") == PRENATAL_CONSULTATION) \
        .select(municipality_code("pa_munpcn").alias("municipio"), "ano", "pa_qtdapr") \
        .where(F.col("municipio").isNotNull())
    sums = rows.groupBy("municipio", "ano").agg(
        F.coalesce(F.sum("pa_qtdapr"), F.lit(0)).cast("bigint").alias("consultas_aprovadas"))
    return sums.orderBy(F.desc("consultas_aprovadas"), "municipio", "ano").limit(top)


def trimester_label(week) -> F.Column:
    """Gestational trimester label of a week number (1-13, 14-27, 28 and later)."""
    return (F.when(week <= 13, "1º Trimestre").when(week <= 27, "2º Trimestre")
            .otherwise("3º Trimestre"))


def nutrition_by_trimester(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits, mean BMI and mean weight per trimester and recorded nutritional status."""
    rows = inputs.nutrition_visits(spark, base_dir).where(F.col("nu_semana_gestacional").between(1, 42))
    return rows.groupBy(
        trimester_label(F.col("nu_semana_gestacional")).alias("trimestre"),
        F.col("ds_st_nutricional").alias("estado_nutricional"),
    ).agg(
        F.count("*").alias("n"),
        # Means of the exact decimal values, so half-up rounding sees 27.795 rather than its binary neighbour.
        F.round(F.avg(F.col("nu_imc").cast("decimal(20,6)")), 2).cast("double").alias("imc_medio"),
        F.round(F.avg(F.col("nu_peso").cast("decimal(20,6)")), 1).cast("double").alias("peso_medio_kg"),
    )


# Race labels of the notification race code; every other code (3 included) is grouped as other/ignored.
RACE_LABELS = {1: "Branca", 2: "Preta", 4: "Parda", 5: "Indígena"}


def syphilis_trend_by_race(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gestational syphilis cases per year and race code, labelled."""
    rows = inputs.notifications(spark, base_dir, keep=("agravo",)).where(F.col("agravo") == "SIFG")
    counts = rows.groupBy("ano", "cs_raca").agg(F.count("*").alias("casos"))
    label = F.lit("Outras/Ignorado")
    for code, name in sorted(RACE_LABELS.items(), reverse=True):
        label = F.when(F.col("cs_raca") == code, name).otherwise(label)
    return counts.select("ano", "cs_raca", label.alias("raca"), "casos")


def procedure_group_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and approved quantity per year by group, subgroup and form of the procedure code."""
    rows = inputs.procedures(spark, base_dir)
    ok = F.col("pa_proc_id").rlike(r"^[0-9]{10}$")
    return rows.groupBy(
        "ano",
        F.when(ok, F.substring("pa_proc_id", 1, 2)).alias("grupo"),
        F.when(ok, F.substring("pa_proc_id", 3, 2)).alias("subgrupo"),
        F.when(ok, F.substring("pa_proc_id", 5, 2)).alias("forma"),
    ).agg(
        F.count("*").alias("lines"),
        F.coalesce(F.sum("pa_qtdapr"), F.lit(0)).cast("bigint").alias("approved"),
    )


def hospital_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hospital-type facility rows of 2014-2016 with a municipality: the basis of hospital counts."""
    return inputs.facilities(spark, base_dir).select(
        municipality_code("raw_municipality").alias("municipio"), "ano", "cnes", "raw_unit_type",
    ).where(
        F.col("raw_unit_type").isin(*HOSPITAL_UNIT_TYPES) & F.col("ano").between(2014, 2016)
        & F.col("municipio").isNotNull()
    )


def approx_facilities_per_municipality(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hospitals per municipality-year.

    The sketch is merged map-side, so the shuffle carries one small register
    array per group and task instead of every facility id.
    """
    return hospital_rows(spark, base_dir).groupBy("municipio", "ano").agg(
        F.approx_count_distinct("cnes", rsd).alias("facilities"))


def approx_weight_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of weight and BMI per year (Greenwald-Khanna sketches)."""
    rows = inputs.nutrition_visits(spark, base_dir)
    probs = [0.25, 0.5, 0.75]
    peso = F.percentile_approx("nu_peso", probs, accuracy)
    imc = F.percentile_approx("nu_imc", probs, accuracy)
    agg = rows.groupBy("ano").agg(F.count("nu_peso").alias("n"), peso.alias("p"), imc.alias("i"))
    return agg.select(
        "ano", "n",
        *[F.col("p")[i].alias(f"peso_{n}") for i, n in enumerate(("q1", "median", "q3"))],
        *[F.col("i")[i].alias(f"imc_{n}") for i, n in enumerate(("q1", "median", "q3"))],
    )
