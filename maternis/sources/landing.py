"""Typed landing of the five public-health systems.

Each ``land_*`` function turns the rows of one landed table into its typed
staging shape: attributes come from the file name (rows of files whose name
does not parse are dropped), system-specific filters are applied, text is
trimmed and dates are typed.  They are pure DataFrame transforms; writing and
incremental registration live in ``maternis.sources.staging``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maternis.functions.codes import (
    whole_json,
    blank_to_null,
    decimal_comma_double,
    file_part,
    file_parses,
    parse_mixed_date,
    safe_int_truncated,
)

# Outpatient procedure codes of prenatal care kept at landing (SIGTAP codes).
PRENATAL_PROCEDURES = (
    "0301010072", "0211010050", "0202010473", "0202010597", "0202050025", "0214010015",
    "0202050017", "0301060029", "0209010061", "0209010070", "0202010201", "0202030300",
)
# Sex codes meaning female in the procedure files.
FEMALE_CODES = ("F", "3")
# Diseases whose notifications are kept only when the patient is pregnant, and the pregnant codes.
PREGNANCY_FILTERED_DISEASES = ("DENG", "ZIKA", "CHIK", "HEPA")
PREGNANT_CODES = (1, 2, 3, 4)


def land_procedures(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Female prenatal procedure lines with state, year and month taken from the file name."""
    kept = raw.where(
        file_parses("procedures")
        & F.col("pa_proc_id").isin(*PRENATAL_PROCEDURES)
        & F.col("pa_sexo").isin(*FEMALE_CODES)
    )
    return kept.select(
        "row_id",
        file_part("procedures", 1).alias("file_state"),
        file_part("procedures", 2).cast("smallint").alias("ano"),
        file_part("procedures", 3).cast("smallint").alias("file_month"),
        *[blank_to_null(c).alias(c) for c in ("pa_cmp", "pa_munpcn", "pa_proc_id", "pa_sexo")],
        "pa_idade",
        blank_to_null("pa_racacor").alias("pa_racacor"),
        "pa_qtdpro",
        "pa_qtdapr",
        *keep,
    )


def land_notifications(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Notifications in pregnancy; four diseases keep only rows flagged pregnant."""
    disease = file_part("notifications", 1)
    kept = raw.where(
        file_parses("notifications")
        & (~disease.isin(*PREGNANCY_FILTERED_DISEASES) | F.col("cs_gestant").isin(*PREGNANT_CODES))
    )
    return kept.select(
        "row_id",
        disease.alias("file_disease"),
        file_part("notifications", 2).cast("smallint").alias("ano"),
        parse_mixed_date("dt_notific").alias("notified_on"),
        parse_mixed_date("dt_nasc").alias("born_on"),
        blank_to_null("id_municip").alias("id_municip"),
        blank_to_null("id_mn_resi").alias("id_mn_resi"),
        "cs_gestant",
        "cs_raca",
        "cs_escol_n",
        *keep,
    )


OBSTETRIC_CAUSE = r"^O[0-9]{2}"


def land_maternal_deaths(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Deaths whose underlying cause, exactly as given, is an obstetric ICD-10 code (O00-O99)."""
    kept = raw.where(file_parses("maternal_deaths") & F.col("causabas").rlike(OBSTETRIC_CAUSE))
    return kept.select(
        "row_id",
        file_part("maternal_deaths", 1).alias("file_state"),
        file_part("maternal_deaths", 2).cast("smallint").alias("ano"),
        "causabas",
        parse_mixed_date("dtobito").alias("died_on"),
        blank_to_null("codmunres").alias("codmunres"),
        blank_to_null("codmunocor").alias("codmunocor"),
        "racacor",
        *keep,
    )


def land_facilities(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Facility snapshots; municipality and unit type are recovered from the raw JSON row."""
    kept = raw.where(file_parses("facilities"))
    return kept.select(
        "row_id",
        file_part("facilities", 1).alias("file_group"),
        file_part("facilities", 2).alias("file_state"),
        file_part("facilities", 3).cast("smallint").alias("ano"),
        file_part("facilities", 4).cast("smallint").alias("file_month"),
        "cnes",
        F.get_json_object(whole_json("dado_raw"), "$.CODUFMUN").alias("raw_municipality"),
        F.get_json_object(whole_json("dado_raw"), "$.TP_UNID").alias("raw_unit_type"),
        "qt_leito_obs",
        *keep,
    )


NUTRITION_COLUMNS = (
    "source string, row_id bigint, ano smallint, nu_cns string, co_municipio_ibge string, "
    "nu_competencia_aaaamm string, nu_semana_gestacional smallint, nu_peso double, nu_altura double, "
    "nu_imc double, ds_st_nutricional string, nu_imc_pre_gestacional double, co_raca_cor smallint, "
    "nu_escolaridade smallint"
)


def land_nutrition_visits(parquet_rows: DataFrame, csv_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed schema over the Parquet and CSV formats of nutrition visits."""
    from_parquet = parquet_rows.where(file_parses("nutrition_visits")).select(
        F.lit("parquet").alias("source"),
        "row_id",
        file_part("nutrition_visits", 1).cast("smallint").alias("ano"),
        blank_to_null("nu_cns").alias("nu_cns"),
        blank_to_null("co_municipio_ibge").alias("co_municipio_ibge"),
        blank_to_null("nu_competencia_aaaamm").alias("nu_competencia_aaaamm"),
        "nu_semana_gestacional",
        *[F.col(c).cast("double").alias(c) for c in ("nu_peso", "nu_altura", "nu_imc")],
        blank_to_null("ds_st_nutricional").alias("ds_st_nutricional"),
        F.col("nu_imc_pre_gestacional").cast("double").alias("nu_imc_pre_gestacional"),
        "co_raca_cor",
        "nu_escolaridade",
        *keep,
    )
    return from_parquet.unionByName(land_nutrition_csv(csv_rows, keep))


def land_nutrition_csv(csv_rows: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the CSV format, with ``carried`` columns of the input in front."""
    pre = F.trim(F.col("ds_imc_pre_gestacional"))
    return csv_rows.where(
        file_parses("nutrition_csv") & pre.isNotNull() & ~pre.isin("", "0")
    ).select(
        *carried,
        F.lit("csv").alias("source"),
        "row_id",
        file_part("nutrition_csv", 1).cast("smallint").alias("ano"),
        F.lit(None).cast("string").alias("nu_cns"),
        blank_to_null("co_municipio_ibge").alias("co_municipio_ibge"),
        F.substring(blank_to_null("nu_competencia"), 1, 6).alias("nu_competencia_aaaamm"),
        F.lit(None).cast("smallint").alias("nu_semana_gestacional"),
        decimal_comma_double("nu_peso").alias("nu_peso"),
        decimal_comma_double("nu_altura").alias("nu_altura"),
        decimal_comma_double("ds_imc").alias("nu_imc"),
        blank_to_null("co_estado_nutri_adulto").alias("ds_st_nutricional"),
        decimal_comma_double("ds_imc_pre_gestacional").alias("nu_imc_pre_gestacional"),
        safe_int_truncated("co_raca_cor", "smallint").alias("co_raca_cor"),
        safe_int_truncated("co_escolaridade", "smallint").alias("nu_escolaridade"),
    )
