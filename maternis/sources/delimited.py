"""Loading yearly text exports of nutrition visits whose headers differ from year to year.

An export is a file, or a folder of part files, named like the file it came from.  Fields
are separated by ';' and encoded in ISO-8859-1; the first line of every file names the
columns, in any case and order.  Exports without the adult nutritional status carry the
status by gestational week instead.  Each export is loaded once: it is registered after
its rows are written, and later runs read only exports that are not registered.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.sources.landing import land_nutrition_csv
from maternis.sources.staging import load_system, read_staged, registered_files
from maternis.tables import SCHEMAS

SYSTEM = "delimited_nutrition"
FORMAT = {"sep": ";", "encoding": "ISO-8859-1", "header": "true", "quote": '"', "escape": '"',
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
STATUS, STATUS_BY_WEEK = "co_estado_nutri_adulto", "co_estado_nutri_imc_semgest"
RAW_COLUMNS = [c.split()[0] for c in SCHEMAS["nutrition_csv"].split(", ")]
COLUMNS = ["source_file", "row_id", "ano", "co_municipio_ibge", "nu_competencia_aaaamm", "nu_peso", "nu_altura", "nu_imc",
           "ds_st_nutricional", "nu_imc_pre_gestacional", "co_raca_cor", "nu_escolaridade"]


def exports_in(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Text files below ``folder`` by the name of their export; contents are not read."""
    name = F.element_at(F.split(F.element_at(F.split("path", f"/{folder.rstrip('/').split('/')[-1]}/"), -1), "/"), 1)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(folder)
    found = defaultdict(list)
    for row in files.select("path", name.alias("name")).collect():
        found[row["name"]].append(row["path"])
    return dict(found)


def read_exports(spark: SparkSession, exports: dict[str, Sequence[str]]) -> DataFrame:
    """Raw rows of ``exports``, columns found by name; one read per export, as each has its own header."""
    parts = []
    for name, paths in exports.items():
        rows = spark.read.options(**FORMAT).csv(list(paths))
        rows = rows.toDF(*[c.strip().lower() for c in rows.columns]).withColumn("source_file", F.lit(name))
        status = STATUS if STATUS in rows.columns else STATUS_BY_WEEK
        rows = rows.withColumn(STATUS, F.col(status) if status in rows.columns else F.lit(None))
        parts.append(rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast("bigint" if c == "row_id" else "string")
                                   .alias(c) for c in RAW_COLUMNS]))
    out = spark.createDataFrame([], SCHEMAS["nutrition_csv"])
    for part in parts:
        out = out.unionByName(part)
    return out


def load_exports(spark: SparkSession, folder: str, staging_root: str) -> DataFrame:
    """Load the exports below ``folder`` that are not registered yet; returns ``(source_file, rows)`` loaded."""
    known = {r["source_file"] for r in registered_files(spark, staging_root, SYSTEM).select("source_file").collect()}
    raw = read_exports(spark, {n: p for n, p in exports_in(spark, folder).items() if n not in known})
    typed = land_nutrition_csv(raw, ("source_file",)).select(*COLUMNS)
    return load_system(spark, SYSTEM, raw, typed, staging_root, partition_cols=("ano",))


def loaded_visits(spark: SparkSession, staging_root: str) -> DataFrame:
    """All rows of registered exports."""
    staged = read_staged(spark, staging_root, SYSTEM)
    return staged.withColumn("ano", F.col("ano").cast("smallint")).select(*COLUMNS)
