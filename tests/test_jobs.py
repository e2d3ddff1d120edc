"""Job-level checks: incremental staging, streams against their batch forms, validation, invariants."""

import tempfile

from pyspark.sql import functions as F

from maternis.plans import app, matrix, visits
from maternis.sources import landing, staging
from maternis.streaming import jobs
from maternis.tables import read_table


def test_incremental_load_and_reset(spark, sf001):
    root = tempfile.mkdtemp(prefix="maternis-staging-")
    raw = read_table(spark, sf001, "maternal_deaths")
    typed = landing.land_maternal_deaths(raw)
    first = staging.load_system(spark, "maternal_deaths", raw, typed, root, max_files=40)
    assert first.count() == 40
    staging.load_system(spark, "maternal_deaths", raw, typed, root)
    again = staging.load_system(spark, "maternal_deaths", raw, typed, root)
    assert again.count() == 0
    staged = staging.read_staged(spark, root, "maternal_deaths")
    assert staged.count() == typed.count()
    assert sorted(staged.columns) == sorted(typed.columns)
    staging.reset_system(spark, root, "maternal_deaths")
    assert staging.read_staged(spark, root, "maternal_deaths").count() == 0
    staging.load_system(spark, "maternal_deaths", raw, typed, root)
    assert staging.read_staged(spark, root, "maternal_deaths").count() == typed.count()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_restart_adds_nothing(spark, sf001):
    folder = tempfile.mkdtemp(prefix="maternis-triage-")
    jobs.run_triage(spark, sf001, folder)
    before = _rows(jobs.read_triage(spark, folder))
    jobs.run_triage(spark, sf001, folder)
    assert _rows(jobs.read_triage(spark, folder)) == before


def test_visit_counts_agree(spark, sf001):
    kept = {r.ano: r.kept for r in visits.visit_quality_report(spark, sf001).collect()}
    built = {r.ano: r.n for r in visits.build_visit_features(spark, sf001).groupBy("ano")
             .agg(F.count("*").alias("n")).collect()}
    assert kept == built


def test_matrix_is_scaled_and_complete(spark, sf001):
    features, model = matrix.fitted_features(spark, sf001)
    m = matrix.apply_matrix_model(features, model)
    assert m.count() == features.count()
    assert matrix.scaled_medians_ok(m)
    assert {c for c, *_ in model.scaling} == set(matrix.SCALED_COLUMNS)
    features.unpersist()


def test_registration_first_email_wins(spark):
    # Registrations made up for this test; the second reuses the first e-mail.
    rows = [(1, "u1", "register", "a@x", "2025-01-01 00:00:00"), (2, "u2", "register", "a@x", "2025-01-02 00:00:00"),
            (3, "u3", "register", None, "2025-01-03 00:00:00"), (4, "u4", "register", "A@x", "2025-01-04 00:00:00")]
    df = spark.createDataFrame(rows, "submission_id long, user_id string, kind string, email string, submitted_at string") \
        .withColumn("submitted_at", F.to_timestamp("submitted_at"))
    got = {r.submission_id: (r.accepted, r.reason, r.conflict_user_id) for r in app.registration_decisions(df).collect()}
    assert got == {1: (True, None, None), 2: (False, "email_taken", "u1"), 3: (False, "missing_email", None),
                   4: (True, None, None)}


def test_compaction_skips_existing_and_marks_csv(spark, sf001):
    import glob

    from maternis.sources import audits
    folder = tempfile.mkdtemp(prefix="maternis-compact-")
    raw = read_table(spark, sf001, "facilities")
    first = audits.write_compacted_facilities(spark, raw, f"{folder}/pq", f"{folder}/csv")
    again = audits.write_compacted_facilities(spark, raw, f"{folder}/pq", f"{folder}/csv")
    assert first.count() > 0 and again.count() == 0
    assert spark.read.parquet(f"{folder}/pq").count() == first.agg(F.sum("rows")).first()[0]
    sample = sorted(glob.glob(f"{folder}/csv/*/*/*/*.csv"))[0]
    with open(sample, encoding="utf-8") as fh:
        assert fh.read(1) == "\ufeff"


def test_insert_only_writes_are_idempotent(spark, sf001):
    from maternis.plans import app as app_jobs
    folder = tempfile.mkdtemp(prefix="maternis-app-")
    first = app_jobs.insert_accepted_users(spark, sf001, f"{folder}/users", f"{folder}/rejected")
    assert first > 0
    assert app_jobs.insert_accepted_users(spark, sf001, f"{folder}/users", f"{folder}/rejected") == 0
    assert app_jobs.append_new_pregnancies(spark, sf001, f"{folder}/pregnancies") > 0
    assert app_jobs.append_new_pregnancies(spark, sf001, f"{folder}/pregnancies") == 0
    found = app_jobs.write_locations(spark, sf001, f"{folder}/locations", f"{folder}/bad_zip")
    assert found == spark.read.parquet(f"{folder}/locations").select("user_id").distinct().count()


def test_sync_and_load_plan(spark, sf001):
    root = tempfile.mkdtemp(prefix="maternis-sync-")
    deaths = read_table(spark, sf001, "maternal_deaths")
    plan = {r.system: r.action for r in staging.load_plan(spark, root, {"maternal_deaths": deaths}).collect()}
    assert plan == {"maternal_deaths": "load"}
    synced = staging.register_without_loading(spark, root, "maternal_deaths", deaths).count()
    assert synced == deaths.select("source_file").distinct().count()
    plan = {r.system: r.action for r in staging.load_plan(spark, root, {"maternal_deaths": deaths}).collect()}
    assert plan == {"maternal_deaths": "skip"}
    typed = landing.land_maternal_deaths(deaths)
    assert staging.load_system(spark, "maternal_deaths", deaths, typed, root).count() == 0
