"""Pregnancy-app records: accounts, profiles, locations, pregnancies and check-ins.

These are the data rules of the app back end expressed as batch jobs over its
tables: unique e-mails on registration, partial profile edits, ZIP lookup,
check-in history and the current classification of each pregnancy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.operators.ordering import latest_per_key, sequence_numbers, with_previous
from maternis.tables import read_table

PROFILE_FIELDS = ["name", "email", "phone", "height", "pre_gestational_weight", "previous_pregnancies",
                  "education_level", "race_color", "zip_code", "had_previous_complication", "birth_date"]
GESTATION_DAYS = 280
DEFAULT_HEIGHT_M = 1.6
UNKNOWN_MUNICIPALITY = "0000000"


def checkins(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "checkins")


def pregnancies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pregnancies")


# ---------------------------------------------------------------- accounts

def registration_decisions(submissions: DataFrame) -> DataFrame:
    """Accept the first registration of each e-mail (exact text); reject the rest and NULL e-mails.

    The first registration of an e-mail in (submitted_at, submission_id) order
    always finds no earlier owner, so it is the accepted one; every later
    registration of that e-mail collides with it.
    """
    regs = submissions.where(F.col("kind") == "register")
    owners = regs.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.min_by(F.struct("submission_id", "user_id"), F.struct("submitted_at", "submission_id")).alias("o"))
    decided = regs.join(owners, "email", "left")
    first = F.col("o.submission_id") == F.col("submission_id")
    return decided.select(
        "submission_id", "user_id", "email",
        F.coalesce(first, F.lit(False)).alias("accepted"),
        F.when(F.col("email").isNull(), "missing_email").when(~first, "email_taken").alias("reason"),
        F.when(~first, F.col("o.user_id")).alias("conflict_user_id"),
        "submitted_at",
    )


def register_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and rejected registrations, with the reason and the colliding account."""
    return registration_decisions(read_table(spark, base_dir, "profile_submissions")).drop("submitted_at")


def accepted_registrations(submissions: DataFrame) -> DataFrame:
    """One accepted registration per user (the earliest when a user has several)."""
    decided = registration_decisions(submissions).where("accepted").select("submission_id")
    regs = submissions.join(decided, "submission_id", "left_semi")
    return latest_per_key(
        regs.withColumns({"_neg_ts": -F.unix_micros("submitted_at"), "_neg_id": -F.col("submission_id")}),
        ["user_id"], ["_neg_ts", "_neg_id"], PROFILE_FIELDS + ["submitted_at"])


def merged_profiles(submissions: DataFrame) -> DataFrame:
    """Registration fields overwritten by the user's later non-NULL update fields, in time order."""
    base = accepted_registrations(submissions)
    updates = submissions.where(F.col("kind") == "update").join(base.select("user_id"), "user_id", "left_semi")
    order = [F.col("submitted_at"), F.col("submission_id")]
    latest = updates.groupBy("user_id").agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v")))).alias(c) for c in PROFILE_FIELDS],
        F.max("submitted_at").alias("_last_update"),
    )
    merged = base.join(latest, "user_id", "left")
    return merged.select(
        "user_id",
        *[F.coalesce(latest[c].getField("v"), base[c]).alias(c) for c in PROFILE_FIELDS],
        F.coalesce(F.col("_last_update"), base["submitted_at"]).alias("updated_at"),
    )


def merge_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profile of every registered user."""
    return merged_profiles(read_table(spark, base_dir, "profile_submissions"))


def user_locations(profiles: DataFrame, zip_directory: DataFrame) -> DataFrame:
    """ZIP → city, state and municipality; malformed and unknown codes are marked.

    The ZIP directory is a fixed-size reference (it does not grow with the
    data), so it is broadcast.
    """
    digits = F.regexp_replace("zip_code", r"[^0-9]", "")
    users = profiles.select("user_id", digits.alias("zip_digits"))
    zips = F.broadcast(zip_directory.select(F.col("zip_code").alias("zip_digits"), "city", "uf", "ibge_code"))
    joined = users.join(zips, "zip_digits", "left")
    well_formed = F.coalesce(F.length("zip_digits") == 8, F.lit(False))
    status = F.when(~well_formed, "malformed").when(F.col("city").isNull(), "unknown").otherwise("found")
    found = status == "found"
    return joined.select("user_id", "zip_digits", status.alias("status"),
                         *[F.when(found, F.col(c)).alias(c) for c in ("city", "uf", "ibge_code")])


def resolve_user_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location of each registered user from their ZIP code."""
    return user_locations(merge_profiles(spark, base_dir), read_table(spark, base_dir, "zip_directory"))


def orphan_records_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check-ins without a pregnancy and pregnancies without a registered user."""
    preg = pregnancies(spark, base_dir)
    users = register_users(spark, base_dir).where("accepted").select("user_id")
    lost_checkins = checkins(spark, base_dir).join(preg, "pregnancy_id", "left_anti").select(
        F.lit("checkin_without_pregnancy").alias("kind"), F.col("checkin_id").alias("record_id"),
        F.col("pregnancy_id").alias("parent_id"))
    lost_pregnancies = preg.join(users, "user_id", "left_anti").select(
        F.lit("pregnancy_without_user").alias("kind"), F.col("pregnancy_id").alias("record_id"),
        F.col("user_id").alias("parent_id"))
    return lost_checkins.unionByName(lost_pregnancies)


# ---------------------------------------------------------------- pregnancies and check-ins

def checkin_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check-ins of each known pregnancy numbered from the newest."""
    # numbered before the join, whose partitioning would bring a pregnancy's rows into one task
    numbered = sequence_numbers(checkins(spark, base_dir), ["pregnancy_id"], "response_date", "checkin_id", descending=True)
    owned = numbered.join(pregnancies(spark, base_dir).select("pregnancy_id", "user_id"), "pregnancy_id")
    return owned.select("pregnancy_id", "seq", "checkin_id", "user_id", "response_date", "current_weight",
                           "cluster_id", "risk_level", F.col("cluster_id").isNotNull().alias("classified"))


def checkin_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight change, days elapsed and cluster change against the previous check-in."""
    rows = checkins(spark, base_dir).select("checkin_id", "pregnancy_id", "current_weight", "cluster_id",
                                            "response_date")
    prev = with_previous(rows, ["pregnancy_id"], "response_date", "checkin_id",
                         ["checkin_id", "current_weight", "cluster_id", "response_date"])
    seconds = F.unix_micros("response_date") - F.unix_micros("prev_response_date")
    changed = F.when(F.col("cluster_id").isNotNull() & F.col("prev_cluster_id").isNotNull(),
                     F.col("cluster_id") != F.col("prev_cluster_id"))
    return prev.select(
        "checkin_id", "pregnancy_id", "prev_checkin_id",
        (F.col("current_weight") - F.col("prev_current_weight")).cast("decimal(6,2)").alias("weight_change"),
        (seconds / 1e6 / 86400.0).alias("days_between"),
        "prev_cluster_id", changed.alias("cluster_changed"),
    )


def pregnancy_calendar_on(preg: DataFrame, as_of) -> DataFrame:
    due = F.coalesce(F.col("estimated_due_date"), F.date_add("dum_start_date", GESTATION_DAYS))
    active = preg.where(F.col("status") == "ACTIVE").select("pregnancy_id", "user_id", due.alias("due_date"))
    # greatest() skips NULLs, so a missing due date is kept NULL explicitly.
    days = F.when(F.col("due_date").isNotNull(),
                  F.greatest(F.datediff(F.col("due_date"), F.lit(as_of).cast("date")), F.lit(0)))
    timed = active.withColumn("days_to_birth", days.cast("int"))
    week = F.when(F.col("days_to_birth").isNotNull(), F.least(
        F.greatest(F.floor((GESTATION_DAYS - F.col("days_to_birth")) / 7), F.lit(1)), F.lit(40)))
    timed = timed.withColumn("current_week", week.cast("int"))
    return timed.withColumn("trimester", F.when(F.col("current_week") <= 13, 1).when(F.col("current_week") <= 27, 2)
                            .when(F.col("current_week").isNotNull(), 3))


def pregnancy_calendar(spark: SparkSession, base_dir: str, as_of: str = "2025-06-30") -> DataFrame:
    """Due date, days to birth, gestational week and trimester of active pregnancies on ``as_of``."""
    return pregnancy_calendar_on(pregnancies(spark, base_dir), as_of)


STATE_FIELDS = [("cluster_id", "current_cluster_id"), ("cluster_name", "current_cluster_name"),
                ("risk_level", "current_risk_level"), ("hex_color", "current_hex_color"),
                ("response_date", "state_as_of")]


def latest_classification(rows: DataFrame) -> DataFrame:
    """Latest classified check-in per pregnancy (largest response_date, then checkin_id)."""
    classified = rows.where(F.col("cluster_id").isNotNull())
    latest = latest_per_key(classified, ["pregnancy_id"], ["response_date", "checkin_id"],
                            [c for c, _ in STATE_FIELDS])
    return latest.select("pregnancy_id", *[F.col(c).alias(n) for c, n in STATE_FIELDS])


def pregnancy_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current classification of every pregnancy (NULL when never classified)."""
    preg = pregnancies(spark, base_dir).select("pregnancy_id")
    return preg.join(latest_classification(checkins(spark, base_dir)), "pregnancy_id", "left")


def new_pregnancy_id(user_id, earlier) -> F.Column:
    """A stable identifier (UUID layout, name-based) for the pregnancy created after ``earlier`` ones of a user."""
    h = F.md5(F.concat(F.lit("auto-pregnancy:"), user_id, F.lit(":"), earlier.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("5"), F.substring(h, 14, 3)),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def ensure_active_pregnancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """New active pregnancies for users who requested a classification while having none."""
    requests = read_table(spark, base_dir, "score_requests").where(F.col("user_id").isNotNull())
    preg = pregnancies(spark, base_dir)
    active = preg.where(F.col("status") == "ACTIVE").select("user_id")
    users = requests.groupBy("user_id").agg(F.min("published_at").alias("first_request_at"))
    earlier = preg.groupBy("user_id").agg(F.count("*").alias("earlier"))
    needing = users.join(active, "user_id", "left_anti").join(earlier, "user_id", "left")
    new_id = new_pregnancy_id(F.col("user_id"), F.coalesce("earlier", F.lit(0)))
    return needing.select("user_id", new_id.alias("pregnancy_id"), F.lit("ACTIVE").alias("status"), "first_request_at")


def scoring_payloads(checkin_rows: DataFrame, preg: DataFrame, profiles: DataFrame,
                     locations: DataFrame) -> DataFrame:
    owned = checkin_rows.join(preg.select("pregnancy_id", "user_id"), "pregnancy_id")
    with_profile = owned.join(profiles, "user_id").join(locations.select("user_id", "status", "ibge_code"),
                                                        "user_id", "left")
    height = F.col("height").cast("double")
    weight = F.col("pre_gestational_weight").cast("double")
    usable = height.isNotNull() & (height != 0) & weight.isNotNull() & (weight != 0)
    return with_profile.select(
        "checkin_id", "pregnancy_id", "user_id",
        F.col("current_weight").cast("double").alias("nu_peso"),
        F.when(height.isNull() | (height == 0), F.lit(DEFAULT_HEIGHT_M)).otherwise(height).alias("nu_altura"),
        F.when(usable, weight / (height * height)).otherwise(F.lit(0.0)).alias("nu_imc_pre_gestacional"),
        F.col("race_color").cast("int").alias("raca_cor"),
        F.col("education_level").cast("int").alias("escolaridade"),
        F.when((F.col("status") == "found") & F.col("ibge_code").isNotNull(), F.col("ibge_code"))
        .otherwise(F.lit(UNKNOWN_MUNICIPALITY)).alias("cod_municipio"),
        F.coalesce(F.col("anti_hiv_flag"), F.lit(0)).cast("int").alias("flag_anti_hiv"),
    )


def build_scoring_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classification request of each check-in from its owner's current profile and location."""
    profiles = merge_profiles(spark, base_dir)
    locations = user_locations(profiles, read_table(spark, base_dir, "zip_directory"))
    return scoring_payloads(checkins(spark, base_dir), pregnancies(spark, base_dir), profiles, locations)


# ---------------------------------------------------------------- writes

def insert_accepted_users(spark: SparkSession, base_dir: str, users_path: str, rejected_path: str) -> int:
    """Insert accepted accounts (once per user) and rejected registrations (once per submission)."""
    from maternis.sources.sinks import append_new_keys
    decisions = register_users(spark, base_dir)
    append_new_keys(decisions.where(~F.col("accepted")), rejected_path, ["submission_id"])
    return append_new_keys(decisions.where("accepted").select("user_id", "email", "submission_id"), users_path,
                           ["user_id"])


def append_new_pregnancies(spark: SparkSession, base_dir: str, pregnancies_path: str) -> int:
    """Append the pregnancies created for requesting users; a rerun appends nothing."""
    from maternis.sources.sinks import append_new_keys
    return append_new_keys(ensure_active_pregnancy(spark, base_dir), pregnancies_path, ["pregnancy_id"])


def write_locations(spark: SparkSession, base_dir: str, locations_path: str, rejected_path: str) -> int:
    """Found locations (one per user) go to the location table; malformed and unknown codes are reported."""
    from maternis.sources.sinks import append_new_keys
    located = resolve_user_locations(spark, base_dir)
    append_new_keys(located.where(F.col("status") != "found"), rejected_path, ["user_id"])
    return append_new_keys(located.where(F.col("status") == "found"), locations_path, ["user_id"])
