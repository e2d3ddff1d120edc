"""Audits of what was landed: files, row counts, reloaded copies and municipality codes,
plus compaction of monthly facility files and the nearest obstetric facility.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.functions.codes import file_part, file_parses, municipality_code, municipality_code_last6
from maternis.operators.ordering import latest_per_key
from maternis.operators.pairwise import nearest
from maternis.plans.reports import HOSPITAL_UNIT_TYPES
from maternis.session import ensure_checkpoint_dir
from maternis.sources.landing import land_facilities
from maternis.tables import LANDED_SYSTEMS, read_table

WRITE_SALT = 4
DUPLICATE_AUDIT_SYSTEMS = ("procedures", "notifications", "maternal_deaths", "facilities", "nutrition_visits")
# Raw municipality code columns of each source table.
MUNICIPALITY_COLUMNS = {
    "procedures": ["pa_munpcn"],
    "notifications": ["id_municip", "id_mn_resi"],
    "maternal_deaths": ["codmunres", "codmunocor"],
    "nutrition_visits": ["co_municipio_ibge"],
    "nutrition_csv": ["co_municipio_ibge"],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def source_file_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per landed file of every system, whether its name parses, and a grand total."""
    per_file = _union([
        read_table(spark, base_dir, s).groupBy("source_file").agg(F.count("*").alias("rows")).select(
            F.lit(s).alias("system"), "source_file", "rows", file_parses(s).alias("parsed"))
        for s in LANDED_SYSTEMS
    ])
    total = per_file.agg(F.sum("rows").alias("rows")).select(
        F.lit("TOTAL").alias("system"), F.lit(None).cast("string").alias("source_file"),
        F.col("rows").cast("bigint").alias("rows"), F.lit(None).cast("boolean").alias("parsed"))
    return per_file.unionByName(total)


def load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and files per landed table, and their totals."""
    per_system = _union([
        read_table(spark, base_dir, s).agg(F.count("*").alias("rows"), F.countDistinct("source_file").alias("files"))
        .select(F.lit(s).alias("system"), "rows", "files")
        for s in LANDED_SYSTEMS
    ])
    total = per_system.agg(F.sum("rows").alias("rows"), F.sum("files").alias("files")).select(
        F.lit("TOTAL").alias("system"), F.col("rows").cast("bigint").alias("rows"),
        F.col("files").cast("bigint").alias("files"))
    return per_system.unionByName(total)


def duplicate_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of rows equal in every column but ``row_id`` (a file loaded twice), per file."""
    frames = []
    for s in DUPLICATE_AUDIT_SYSTEMS:
        df = read_table(spark, base_dir, s)
        cols = [c for c in df.columns if c != "row_id"]
        groups = df.groupBy(*cols).agg(F.count("*").alias("size")).where(F.col("size") >= 2)
        frames.append(groups.groupBy("source_file").agg(
            F.count("*").alias("groups"), F.sum(F.col("size") - 1).alias("extra_rows"))
            .select(F.lit(s).alias("system"), "source_file", "groups", F.col("extra_rows").cast("bigint")))
    return _union(frames)


def municipality_code_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw municipality code with its normalised and legacy 6-digit forms."""
    raw = _union([
        read_table(spark, base_dir, table).select(F.col(c).alias("raw_code"))
        for table, cols in MUNICIPALITY_COLUMNS.items() for c in cols
    ]).where(F.col("raw_code").isNotNull())
    counts = raw.groupBy("raw_code").agg(F.count("*").alias("occurrences"))
    mun, last6 = municipality_code("raw_code"), municipality_code_last6("raw_code")
    return counts.select("raw_code", mun.alias("municipio"), last6.alias("last6"),
                         F.coalesce(mun != last6, mun.isNull() != last6.isNull()).alias("differs"), "occurrences")


def facility_snapshot_files(raw: DataFrame) -> DataFrame:
    return raw.where(file_parses("facilities")).select(
        "*", file_part("facilities", 1).alias("file_group"), file_part("facilities", 2).alias("file_state"),
        file_part("facilities", 3).cast("smallint").alias("file_year"),
        file_part("facilities", 4).cast("smallint").alias("file_month"))


def compaction_summary(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy(F.col("file_group").alias("grupo"), F.col("file_state").alias("estado"),
                             F.col("file_year").alias("ano")).agg(
        F.countDistinct("file_month").cast("int").alias("months"), F.count("*").alias("rows"),
        F.countDistinct("cnes").alias("distinct_facilities"))


def compact_facility_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months, rows and distinct facilities of each (group, state, year) consolidation."""
    return compaction_summary(facility_snapshot_files(read_table(spark, base_dir, "facilities")))


def _existing_partitions(spark: SparkSession, out_dir: str) -> DataFrame | None:
    from maternis.sources.staging import _path_exists
    if not _path_exists(spark, out_dir):
        return None
    return spark.read.parquet(out_dir).select("grupo", "estado", "ano").distinct()


def write_compacted_facilities(spark: SparkSession, raw: DataFrame, out_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Write one compressed dataset per (group, state, year) not consolidated yet; returns its summary.

    Each (group, state, year) lands in its own partition folder, so a rerun
    finds it and adds nothing.  With ``csv_dir`` the new combinations are also
    exported as CSV with a UTF-8 byte-order mark before the header.
    """
    snaps = facility_snapshot_files(raw).drop("grupo", "estado", "ano").withColumnsRenamed(
        {"file_group": "grupo", "file_state": "estado", "file_year": "ano"})
    existing = _existing_partitions(spark, out_dir)
    fresh = snaps if existing is None else snaps.join(existing, ["grupo", "estado", "ano"], "left_anti")
    summary = compaction_summary(fresh.withColumnsRenamed({"grupo": "file_group", "estado": "file_state",
                                                           "ano": "file_year"})).cache()
    summary.count()
    # A salt spreads a dominant (group, state, year) over a few writer tasks (a few files in its folder).
    salted = fresh.repartition("grupo", "estado", "ano", F.pmod(F.xxhash64("row_id"), F.lit(WRITE_SALT)))
    (salted.write.mode("append").option("compression", "snappy")
     .partitionBy("grupo", "estado", "ano").parquet(out_dir))
    if csv_dir is not None:
        # The BOM goes before the first written header name (partition columns are not written).
        first = next(c for c in salted.columns if c not in ("grupo", "estado", "ano"))
        (salted.withColumnRenamed(first, "\ufeff" + first).write.mode("append")
         .option("header", True).option("encoding", "UTF-8").partitionBy("grupo", "estado", "ano").csv(csv_dir))
    return summary


def latest_facility_rows(raw: DataFrame) -> DataFrame:
    """Each facility's latest row: largest (year, month), then largest row_id."""
    typed = land_facilities(raw, keep=("co_latitude", "co_longitude"))
    return latest_per_key(typed.where(F.col("cnes").isNotNull()), ["cnes"], ["ano", "file_month", "row_id"],
                          ["raw_unit_type", "qt_leito_obs", "co_latitude", "co_longitude"])


def nearest_obstetric_facility(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each located facility without obstetric beds, the nearest one with them (great-circle km)."""
    latest = latest_facility_rows(read_table(spark, base_dir, "facilities"))
    located = latest.where(F.col("co_latitude").isNotNull() & F.col("co_longitude").isNotNull()).select(
        "cnes", F.array(F.col("co_latitude").cast("double"), F.col("co_longitude").cast("double")).alias("vec"),
        # A NULL unit type or bed count means "not obstetric", never unknown.
        F.coalesce(F.col("raw_unit_type").isin(*HOSPITAL_UNIT_TYPES) & (F.col("qt_leito_obs") > 0), F.lit(False))
        .alias("obstetric"))
    # Numeric ids for the pairwise operator: the facility code is a digit string.
    ensure_checkpoint_dir(spark)
    keyed = located.withColumn("id", F.xxhash64("cnes")).checkpoint()  # read many times by the search
    ids = keyed.select("id", "cnes")
    best = nearest(keyed.where(~F.col("obstetric")).select("id", "vec"),
                   keyed.where(F.col("obstetric")).select("id", "vec", F.col("cnes").alias("tie")), 1,
                   metric="haversine")
    return best.join(ids, "id").join(ids.withColumnsRenamed({"id": "neighbour_id", "cnes": "nearest_cnes"}),
                                     "neighbour_id").select("cnes", "nearest_cnes", F.col("distance").alias("distance_km"))
