"""Jobs that write what they compute, and return the table as it is stored.

``root`` is the folder that holds the tables; by default each call gets a new one below
the session's shared work folder.  With the same ``root``, a rerun with the same input adds
nothing, and readers never see a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maternis.plans import app, matrix, territory, visits
from maternis.session import work_dir
from maternis.sources.keyed import read_keyed, upsert
from maternis.sources.sinks import publish_tables


def replaced(table: DataFrame, root: str | None, name: str) -> DataFrame:
    """Replace table ``name`` as a whole."""
    spark = table.sparkSession
    folder = publish_tables(spark, f"{root or work_dir(spark, 'tables')}/{name}", {"rows": table})
    return spark.read.schema(table.schema).parquet(f"{folder}/rows")


def upserted(rows: DataFrame, root: str | None, name: str, key: str) -> DataFrame:
    """Insert or replace rows of table ``name`` by their key."""
    path = f"{root or work_dir(rows.sparkSession, 'tables')}/{name}"
    upsert(rows, path, [key])
    stored = read_keyed(rows.sparkSession, path)
    return rows.limit(0) if stored is None else stored.select(rows.columns)


def store_territory_risk(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the territory risk table."""
    return replaced(territory.build_territory_risk(spark, base_dir), root, "territory_risk")


def store_territory_features(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the published features that scoring looks up."""
    return replaced(territory.publish_territory_features(spark, base_dir), root, "territory_features")


def store_visit_features(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the visit feature table."""
    return replaced(visits.build_visit_features(spark, base_dir), root, "visit_features")


def store_cluster_matrix(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the model matrix; a scaled column whose median isn't 0 ends the job before anything is published."""
    table = matrix.build_cluster_matrix(spark, base_dir)
    if not matrix.scaled_medians_ok(table):
        raise ValueError("a scaled column of the model matrix has a median other than 0")
    return replaced(table, root, "cluster_matrix")


def store_users(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Insert accepted accounts, and rejected registrations with their reason, into tables of their own."""
    root = root or work_dir(spark, "tables")
    decided = app.register_users(spark, base_dir)
    return upserted(decided.where("accepted"), root, "users", "submission_id") \
        .union(upserted(decided.where("not accepted"), root, "rejected_users", "submission_id"))


def store_profiles(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Bring the profile table up to date."""
    return upserted(app.merge_profiles(spark, base_dir), root, "profiles", "user_id")


def store_locations(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Bring every user's place up to date; ``status`` tells places found from codes that were rejected."""
    return upserted(app.resolve_user_locations(spark, base_dir), root, "locations", "user_id")


def store_pregnancy_states(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Bring every pregnancy's current classification up to date."""
    return upserted(app.pregnancy_current_state(spark, base_dir), root, "pregnancy_states", "pregnancy_id")


def store_new_pregnancies(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Insert the pregnancies created for users who asked for a classification without having one."""
    return upserted(app.ensure_active_pregnancy(spark, base_dir), root, "new_pregnancies", "user_id")
