"""Loading gzip-compressed death records whose headers differ from file to file.

An export lies in a folder ``source_file=<name>`` and is text with one header line.
Columns are found by their names, whatever their case or place, and some by
part of their name.  Which column selects maternal deaths is settled per file: the one about
pregnancy if the file has it, else the underlying cause.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.functions.codes import blank_to_null, file_part, parse_mixed_date
from maternis.sources.landing import OBSTETRIC_CAUSE
from maternis.sources.staging import load_system, read_staged, registered_files

SYSTEM = "compressed_deaths"
FORMAT = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: Parts of a column name, the preferred one first.
PREGNANCY = ("GRAVID",)
CAUSE = ("CAUSABAS", "CAUSABAS_O")
LOADED = ("row_id bigint, source_file string, file_state string, ano smallint, selected_by string, cause string, died_on date, "
          "codmunres string, codmunocor string, racacor smallint")


def column_containing(columns: Sequence[str], parts: Sequence[str]) -> str | None:
    """First column whose name contains the first of ``parts`` that any name contains."""
    return next((c for part in parts for c in columns if part in c.upper()), None)


def column_named(columns: Sequence[str], names: Sequence[str]) -> str | None:
    """Column with the first of ``names`` that the file has, in any case."""
    by_name = {c.strip().upper(): c for c in reversed(columns)}
    return next((by_name[n.upper()] for n in names if n.upper() in by_name), None)


def files_by_header(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Exports below ``folder`` by their header line.

    One line per export reaches the driver; all others are passed over where they are read.
    """
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id())
    lines = spark.read.text(folder).select(F.col("source_file").cast("string"), "value", place.alias("place"))
    found = defaultdict(list)
    for row in lines.groupBy("source_file").agg(F.min_by("value", "place").alias("header")).collect():
        found[row["header"]].append(row["source_file"])
    return dict(found)


def read_files(spark: SparkSession, folder: str, header: str, names: Sequence[str]) -> DataFrame:
    """Maternal deaths of all exports with one header."""
    columns = [c.lstrip("\ufeff") for c in next(csv.reader([header]))]
    # Numbered names keep columns apart that differ only in case.
    schema = ", ".join(f"c{i} string" for i in range(len(columns))) + ", source_file string"
    rows = spark.read.schema(schema).options(**FORMAT).csv(folder).where(F.col("source_file").isin(*names))

    def field(*wanted: str) -> F.Column:
        name = column_named(columns, wanted)
        return F.lit(None).cast("string") if name is None else F.col(f"c{columns.index(name)}")

    pregnancy = column_containing(columns, PREGNANCY)
    cause = F.nullif(field(*CAUSE), F.lit(""))
    kept = F.nullif(F.col(f"c{columns.index(pregnancy)}"), F.lit("")).isNotNull() if pregnancy else cause.rlike(OBSTETRIC_CAUSE)
    fields = {"dtobito": field("dtobito"), "codmunres": field("codmunres"), "codmunocor": field("codmunocor")}
    return rows.where(kept).withColumns(fields).select(
        field("row_id").cast("bigint").alias("row_id"), "source_file", file_part("maternal_deaths", 1).alias("file_state"),
        file_part("maternal_deaths", 2).cast("smallint").alias("ano"), F.lit("pregnancy" if pregnancy else "cause").alias("selected_by"),
        cause.alias("cause"), parse_mixed_date("dtobito").alias("died_on"), blank_to_null("codmunres").alias("codmunres"),
        blank_to_null("codmunocor").alias("codmunocor"), field("racacor").cast("smallint").alias("racacor"))


def load_deaths(spark: SparkSession, folder: str, staging_root: str) -> DataFrame:
    """Load the exports below ``folder`` that aren't registered yet; all rows loaded so far."""
    known = {r["source_file"] for r in registered_files(spark, staging_root, SYSTEM).select("source_file").collect()}
    typed = spark.createDataFrame([], LOADED)
    new: list[tuple[str]] = []
    for header, names in files_by_header(spark, folder).items():
        fresh = [n for n in names if n not in known]
        if fresh:
            typed = typed.unionByName(read_files(spark, folder, header, fresh))
            new += [(n,) for n in fresh]
    load_system(spark, SYSTEM, spark.createDataFrame(new, "source_file string"), typed, staging_root)
    staged = read_staged(spark, staging_root, SYSTEM)
    return typed if staged is None else staged.select(*[F.col(f.name).cast(f.dataType) for f in typed.schema])
