"""Landed files loaded by the streaming loader: each once, also after a stop and beside the batch loader."""

import pytest

from maternis.plans import reports
from maternis.sources import staging
from maternis.streaming import staging_stream
from maternis.tables import read_table


def staged(spark, root) -> list[str]:
    found = staging.read_staged(spark, root, "procedures")
    return sorted(found.select("row_id").toPandas()["row_id"])


def test_new_files_are_loaded_once(spark, sf001, tmp_path, monkeypatch):
    base, root = tmp_path / "landed", str(tmp_path / "staging")
    rows = read_table(spark, sf001, "procedures").where("ano = 2015")
    low, high = rows.where("row_id % 3 = 0"), rows.where("row_id % 3 > 0")
    low.repartition(3).write.parquet(f"{base}/procedures.parquet")
    expected = lambda landed: sorted(reports.inputs.landing.land_procedures(landed).toPandas()["row_id"])
    load = lambda: staging_stream.stage_new_files(spark, str(base), "procedures", root, files_per_batch=1)

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:  # between writing the rows and registering their files
        patch.setattr(staging, "register_files", stop)
        with pytest.raises(Exception, match="stopped"):
            load()
    assert staging.registered_files(spark, root, "procedures").count() == 0
    load()
    assert staged(spark, root) == expected(low)
    load()
    assert staged(spark, root) == expected(low)
    high.coalesce(1).write.mode("append").parquet(f"{base}/procedures.parquet")  # the same source files go on
    load()
    assert staged(spark, root) == expected(rows)
    staging.reset_system(spark, root, "procedures")
    load()
    assert staged(spark, root) == expected(rows)


def test_files_of_the_batch_loader_are_left_out(spark, sf001, tmp_path):
    root = str(tmp_path / "staging")
    landed = reports.land_procedures(spark, sf001, root).count()
    staging_stream.stage_new_files(spark, sf001, "procedures", root)
    assert staging.read_staged(spark, root, "procedures").count() == landed


def test_every_system_is_staged_with_the_rows_of_the_batch_loader(spark, table_dirs):
    smallest, totals = table_dirs[1], {}
    for r in staging_stream.stage_landed_files_stream(spark, smallest).collect():
        totals[r["system"]] = totals.get(r["system"], 0) + r["rows"]
    assert totals == {s: getattr(reports, f"land_{s}")(spark, smallest).count() for s in dict.fromkeys(staging_stream.SYSTEMS.values())}
