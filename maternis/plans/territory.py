"""Territory (municipality × year) risk table and the features published for scoring.

Four systems are each reduced to one row per (municipality, year) before any
join: codes are normalised *before* grouping so that two raw spellings of one
municipality never produce two rows.  The procedures aggregate is both the
spine and the procedure sums, so the largest table is scanned once.  The other
aggregates are small (bounded by municipalities × years); AQE turns their joins
into broadcast joins from measured sizes, and otherwise sort-merge joins them on
the shared key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.functions.codes import municipality_code
from maternis.plans import inputs
from maternis.plans.reports import hospital_rows

KEY = ["municipio", "ano"]

# Notification columns and their disease codes, in table order.
DISEASE_COLUMNS = [
    ("sinan_sifilis_gest", "SIFG"), ("sinan_sifilis_cong", "SIFC"), ("sinan_toxo_gest", "TOXG"),
    ("sinan_dengue", "DENG"), ("sinan_zika", "ZIKA"), ("sinan_hepatite", "HEPA"), ("sinan_chik", "CHIK"),
]
# Procedure sums and the procedure codes each one adds up.
PROCEDURE_COLUMNS = [
    ("sia_consultas_prenatal", ("0301010072",)), ("sia_vdrl", ("0202050025",)),
    ("sia_anti_hiv", ("0214010015",)), ("sia_ultrassom", ("0209010061", "0209010070")),
    ("sia_glicemia", ("0202010597",)), ("sia_toxo_exame", ("0202010201",)),
]
SPINE_PROCEDURES = tuple(code for _, codes in PROCEDURE_COLUMNS for code in codes)
# Death cause prefixes: hypertensive disorders, and haemorrhages.
HYPERTENSIVE_PREFIXES = ("O1",)
HAEMORRHAGE_PREFIXES = ("O7", "O44", "O45", "O46")
# Rates per thousand consultations: output column and the count it is computed from.
RATE_COLUMNS = [
    ("taxa_sifilis_gest", "sinan_sifilis_gest"), ("taxa_sifilis_cong", "sinan_sifilis_cong"),
    ("taxa_toxo_gest", "sinan_toxo_gest"), ("taxa_mortalidade_materna", "sim_obitos_maternos"),
]
FLAG_COLUMNS = [("flag_vdrl", "sia_vdrl"), ("flag_anti_hiv", "sia_anti_hiv"), ("flag_ultrassom", "sia_ultrassom")]

TERRITORY_COLUMNS = (
    ["municipio", "ano"] + [c for c, _ in DISEASE_COLUMNS]
    + ["sim_obitos_maternos", "sim_hipertensivos", "sim_hemorragicos"]
    + [c for c, _ in PROCEDURE_COLUMNS] + ["cnes_hospitais"] + [c for c, _ in RATE_COLUMNS]
    + ["log_taxa_sifilis_gest"] + [c for c, _ in FLAG_COLUMNS] + ["tem_dado_sia"]
)


def _starts_with_any(col: str, prefixes) -> F.Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col(col).startswith(p)
    return cond


def procedure_aggregate(procedures: DataFrame) -> DataFrame:
    """Spine and procedure sums in one pass: one row per (municipality, year) with a spine code."""
    rows = procedures.where(F.col("pa_proc_id").isin(*SPINE_PROCEDURES)).select(
        municipality_code("pa_munpcn").alias("municipio"), "ano", "pa_proc_id", "pa_qtdapr",
    ).where(F.col("municipio").isNotNull())
    return rows.groupBy(*KEY).agg(*[
        F.coalesce(F.sum(F.when(F.col("pa_proc_id").isin(*codes), F.col("pa_qtdapr"))), F.lit(0))
        .cast("bigint").alias(name)
        for name, codes in PROCEDURE_COLUMNS
    ])


def notification_aggregate(notifications: DataFrame) -> DataFrame:
    rows = notifications.select(municipality_code("id_municip").alias("municipio"), "ano", "agravo")
    return rows.groupBy(*KEY).agg(*[
        F.count_if(F.col("agravo") == code).alias(name) for name, code in DISEASE_COLUMNS
    ])


def death_aggregate(deaths: DataFrame) -> DataFrame:
    rows = deaths.where(F.col("causabas").startswith("O")).select(
        municipality_code("codmunres").alias("municipio"), "ano", "causabas")
    return rows.groupBy(*KEY).agg(
        F.count("*").alias("sim_obitos_maternos"),
        F.count_if(_starts_with_any("causabas", HYPERTENSIVE_PREFIXES)).alias("sim_hipertensivos"),
        F.count_if(_starts_with_any("causabas", HAEMORRHAGE_PREFIXES)).alias("sim_hemorragicos"),
    )


def hospital_aggregate(hospitals: DataFrame) -> DataFrame:
    """Exact distinct hospitals per (municipality, year).

    Spark plans this as a two-level aggregate (distinct pairs first, then
    counts), so no single task ever holds one municipality's id set.
    """
    return hospitals.groupBy(*KEY).agg(F.countDistinct("cnes").alias("cnes_hospitais"))


def assemble_territory_risk(proc: DataFrame, notif: DataFrame, deaths: DataFrame, hosp: DataFrame) -> DataFrame:
    """Left-join the per-key aggregates onto the procedure spine and derive rates and flags."""
    table = proc.join(notif, KEY, "left").join(deaths, KEY, "left").join(hosp, KEY, "left")
    counts = [c for c, _ in DISEASE_COLUMNS] + ["sim_obitos_maternos", "sim_hipertensivos",
                                                "sim_hemorragicos", "cnes_hospitais"]
    table = table.select(*KEY, *[c for c, _ in PROCEDURE_COLUMNS],
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    denom = F.when(F.col("sia_consultas_prenatal") != 0, F.col("sia_consultas_prenatal"))
    rates = {name: F.bround(F.lit(1000.0) * F.col(count) / denom, 4) for name, count in RATE_COLUMNS}
    table = table.withColumns(rates)
    table = table.withColumns({
        "log_taxa_sifilis_gest": F.log1p(F.coalesce(F.col("taxa_sifilis_gest"), F.lit(0.0))),
        **{flag: (F.col(src) > 0).cast("int") for flag, src in FLAG_COLUMNS},
        "tem_dado_sia": F.lit(1),
    })
    return table.select(*TERRITORY_COLUMNS)


def territory_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return assemble_territory_risk(
        procedure_aggregate(inputs.procedures(spark, base_dir)),
        notification_aggregate(inputs.notifications(spark, base_dir, keep=("agravo",))),
        death_aggregate(inputs.maternal_deaths(spark, base_dir)),
        hospital_aggregate(hospital_rows(spark, base_dir)),
    )


def build_territory_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Territory risk table: counts, sums, rates per thousand consultations, log rate and flags."""
    return territory_risk(spark, base_dir)


def territory_features(territory: DataFrame) -> DataFrame:
    """The per municipality-year features that online scoring looks up."""
    return territory.select(
        F.col("municipio").alias("cod_municipio"), "ano", "log_taxa_sifilis_gest",
        F.col("cnes_hospitais").cast("double").alias("cnes_hospitais"),
        F.log1p(F.col("sia_consultas_prenatal").cast("double")).alias("cobertura_prenatal_log"),
        F.lit(True).alias("tem_dado_sia"),
    )


def publish_territory_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published scoring features per municipality-year."""
    return territory_features(territory_risk(spark, base_dir))
