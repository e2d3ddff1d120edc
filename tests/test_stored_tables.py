"""Tables that jobs write: upserts by key, whole replacements, staging of every system, and erasure."""

import pytest
from pyspark.sql import functions as F

from maternis.plans import reports, stored
from maternis.sources import keyed, landing, sinks, staging
from maternis.tables import read_table

LANDINGS = {"procedures": reports.land_procedures, "notifications": reports.land_notifications, "maternal_deaths": reports.land_maternal_deaths,
            "facilities": reports.land_facilities, "nutrition_visits": reports.land_nutrition_visits}


def rows_of(df) -> list[str]:
    return sorted(map(str, df.collect()))


def files_below(path) -> set[str]:
    return {str(p) for p in path.rglob("*.parquet") if p.is_file()}


def test_upsert_writes_only_what_differs(spark, tmp_path):
    root, schema = str(tmp_path / "people"), "id long, name string, places array<string>"
    table = lambda rows: spark.createDataFrame(rows, schema)
    assert keyed.read_keyed(spark, root) is None
    first = [(i, f"n{i}", ["a"]) for i in range(100)] + [(100, None, None)]
    assert keyed.upsert(table(first), root, ["id"], buckets=8) == 101
    files = files_below(tmp_path)
    assert keyed.upsert(table(first[::-1]), root, ["id"], buckets=8) == 0 and files_below(tmp_path) == files
    assert keyed.upsert(table([(3, None, ["a"]), (4, "n4", ["a"]), (200, "new", [])]), root, ["id"], buckets=8) == 2
    expected = {i: (n, p) for i, n, p in first} | {3: (None, ["a"]), 200: ("new", [])}
    assert {r["id"]: (r["name"], r["places"]) for r in keyed.read_keyed(spark, root).collect()} == expected
    touched = [f for f in files_below(tmp_path) - files if "bucket=" in f]
    assert 1 <= len({f.split("bucket=")[1].split("/")[0] for f in touched}) <= 2


def test_a_stopped_upsert_is_invisible(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "people")
    table = lambda name: spark.createDataFrame([(1, name), (2, "b")], "id long, name string")
    keyed.upsert(table("a"), root, ["id"])

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(keyed, "publish_tables", stop)
        with pytest.raises(RuntimeError):
            keyed.upsert(table("changed"), root, ["id"])
    assert rows_of(keyed.read_keyed(spark, root)) == rows_of(table("a"))
    assert keyed.upsert(table("changed"), root, ["id"]) == 1 and rows_of(keyed.read_keyed(spark, root)) == rows_of(table("changed"))


@pytest.mark.parametrize("system", LANDINGS)
def test_every_system_is_staged_once(spark, sf001, tmp_path, system, monkeypatch):
    root = str(tmp_path)

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(staging, "_append_events", stop)  # rows are written, but their files not registered
        with pytest.raises(RuntimeError):
            LANDINGS[system](spark, sf001, root)
    assert staging.registered_files(spark, root, system).isEmpty()
    loaded = LANDINGS[system](spark, sf001, root)
    raw = [read_table(spark, sf001, t) for t in ([system, "nutrition_csv"] if system == "nutrition_visits" else [system])]
    expected = getattr(landing, f"land_{system}")(*raw)
    assert loaded.schema.simpleString() == expected.schema.simpleString()
    assert rows_of(loaded) == rows_of(expected)
    files = files_below(tmp_path / system)
    assert rows_of(LANDINGS[system](spark, sf001, root)) == rows_of(expected) and files_below(tmp_path / system) == files
    unparsed = {r["source_file"] for r in spark.read.parquet(f"{root}/_unparsed/{system}").collect()}
    assert unparsed.isdisjoint(r["source_file"] for r in staging.registered_files(spark, root, system).collect())
    staging.reset_system(spark, root, system)
    assert staging.registered_files(spark, root, system).isEmpty()


def test_stored_jobs_agree_on_a_rerun(spark, sf001, tmp_path):
    for job in (stored.store_users, stored.store_profiles, stored.store_locations, stored.store_new_pregnancies, stored.store_territory_features):
        first = rows_of(job(spark, sf001, str(tmp_path)))
        assert first and rows_of(job(spark, sf001, str(tmp_path))) == first


def test_tasks_share_a_stored_table_that_one_task_wrote(spark, tmp_path):
    folder = sinks.publish_tables(spark, str(tmp_path), {"rows": spark.range(600_000).selectExpr("id", "id % 7 AS few").coalesce(1)})
    stored = spark.read.parquet(f"{folder}/rows")
    sizes = [r["count"] for r in stored.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(sizes) == 600_000 and max(sizes) <= 300_000
