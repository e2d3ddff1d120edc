"""Fixed schemas of the landed and app tables, and a reader that never infers.

A table ``name`` lives at ``<base_dir>/<name>.parquet``.  Reading with an explicit
schema keeps a changed upstream file from silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "procedures": (
        "row_id BIGINT, source_file STRING, estado STRING, ano SMALLINT, mes SMALLINT, pa_cmp STRING, "
        "pa_coduni STRING, pa_munpcn STRING, pa_proc_id STRING, pa_sexo STRING, pa_idade SMALLINT, "
        "pa_racacor STRING, pa_qtdpro INT, pa_qtdapr INT"
    ),
    "notifications": (
        "row_id BIGINT, source_file STRING, agravo STRING, ano SMALLINT, dt_notific STRING, sg_uf_not STRING, "
        "id_municip STRING, dt_nasc STRING, cs_sexo STRING, cs_gestant SMALLINT, cs_raca SMALLINT, "
        "cs_escol_n SMALLINT, sg_uf STRING, id_mn_resi STRING"
    ),
    "maternal_deaths": (
        "row_id BIGINT, source_file STRING, estado STRING, ano SMALLINT, causabas STRING, causabas_o STRING, "
        "obitograv SMALLINT, obitopuerp SMALLINT, dtobito STRING, dtnasc STRING, sexo SMALLINT, racacor SMALLINT, "
        "esc SMALLINT, esc2010 SMALLINT, codmunres STRING, codmunocor STRING, gestacao SMALLINT, "
        "semanagest STRING, tpmorteoco SMALLINT"
    ),
    "facilities": (
        "row_id BIGINT, source_file STRING, estado STRING, ano SMALLINT, mes SMALLINT, grupo STRING, "
        "codmunicipio STRING, cnes STRING, tp_unidade STRING, qt_leito_obs INT, co_latitude DECIMAL(10,6), "
        "co_longitude DECIMAL(10,6), dado_raw STRING"
    ),
    "nutrition_visits": (
        "row_id BIGINT, source_file STRING, ano SMALLINT, nu_cns STRING, co_municipio_ibge STRING, "
        "nu_competencia_aaaamm STRING, nu_semana_gestacional SMALLINT, nu_peso DECIMAL(6,2), "
        "nu_altura DECIMAL(5,2), nu_imc DECIMAL(6,2), ds_st_nutricional STRING, "
        "nu_imc_pre_gestacional DECIMAL(6,2), ds_acompanhamento STRING, co_raca_cor SMALLINT, "
        "nu_escolaridade SMALLINT"
    ),
    "nutrition_csv": (
        "row_id BIGINT, source_file STRING, co_municipio_ibge STRING, nu_competencia STRING, nu_peso STRING, "
        "nu_altura STRING, ds_imc STRING, ds_imc_pre_gestacional STRING, co_estado_nutri_adulto STRING, "
        "co_estado_nutri_imc_semgest STRING, dt_acompanhamento STRING, co_raca_cor STRING, co_escolaridade STRING"
    ),
    "profile_submissions": (
        "submission_id BIGINT, user_id STRING, kind STRING, name STRING, email STRING, phone STRING, "
        "height DECIMAL(5,2), pre_gestational_weight DECIMAL(5,2), previous_pregnancies INT, "
        "education_level INT, race_color INT, zip_code STRING, had_previous_complication BOOLEAN, "
        "birth_date DATE, submitted_at TIMESTAMP"
    ),
    "pregnancies": (
        "pregnancy_id STRING, user_id STRING, dum_start_date DATE, estimated_due_date DATE, status STRING, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "checkins": (
        "checkin_id STRING, pregnancy_id STRING, current_weight DECIMAL(5,2), current_appointments SMALLINT, "
        "had_new_complications BOOLEAN, anti_hiv_flag SMALLINT, cluster_id SMALLINT, cluster_name STRING, "
        "risk_level STRING, hex_color STRING, calculated_imc DECIMAL(5,2), "
        "recommendations ARRAY<STRUCT<categoria: STRING, texto: STRING>>, "
        "metrics STRUCT<nu_imc_calculado: DOUBLE, ganho_imc: DOUBLE, estado_nutricional: STRING, "
        "cnes_hospitais_municipio: DOUBLE>, response_date TIMESTAMP"
    ),
    "score_requests": (
        "message_id BIGINT, correlation_id STRING, user_id STRING, published_at TIMESTAMP, "
        "received_at TIMESTAMP, body STRING"
    ),
    "score_replies": "correlation_id STRING, replied_at TIMESTAMP, outcome STRING",
    "zip_directory": "zip_code STRING, city STRING, uf STRING, region STRING, ibge_code STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}

LANDED_SYSTEMS = ("procedures", "notifications", "maternal_deaths", "facilities", "nutrition_visits",
                  "nutrition_csv")

TRIGGER_BYTES = 128 << 20


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its fixed schema (or as stored when it has none here)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream; each trigger takes new files of at most ``TRIGGER_BYTES``, or one larger file.

    A bound by size keeps the number of triggers in proportion to the data, however small its files are.
    With ``max_files_per_trigger`` the bound is a number of files instead.

    The path is given as a one-file glob, so a table stored as a single file and
    a table stored as a folder of part files (``<name>.parquet/part-*``) both
    stream: new files matching the glob are picked up by later triggers.
    """
    path = table_path(base_dir, name)
    pattern = f"{path[:-1]}[{path[-1]}]"
    bound = ("maxBytesPerTrigger", TRIGGER_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.schema(SCHEMAS[name]).option(*bound).parquet(pattern)
