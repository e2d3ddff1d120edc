"""Comparison of two datasets row by row; the rows are made up for the test."""

import pytest

from maternis.sources.recompress import recompress_datasets, same_rows


def test_rows_are_compared_in_small_tasks(spark):
    table = lambda *rows: spark.createDataFrame(list(rows), "a string, b long")
    one = table(("x", 1), ("x", 1), (None, 2), ("", None))
    assert same_rows(one, table(("", None), ("x", 1), (None, 2), ("x", 1)), task_rows=2)
    assert not same_rows(one, table(("", None), ("x", 1), (None, 2), (None, 2)), task_rows=2)
    assert not same_rows(one, table(("x", 1), ("x", 1), ("", 2), ("", None)), task_rows=2)
    assert not same_rows(one, one.limit(3), task_rows=2)


def test_rows_are_counted_while_they_are_written(spark, tmp_path, monkeypatch):
    tables = {"some": [("x", 1), ("x", 1), (None, 2), ("", None), (None, None)], "none": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, "a string, b long").write.parquet(f"{tmp_path}/landed/{name}")
    monkeypatch.setattr(type(spark.range(1)), "count", lambda _: pytest.fail("the rows are read once more to be counted"))
    report = recompress_datasets(spark, f"{tmp_path}/landed", f"{tmp_path}/archive", list(tables)).collect()
    assert [(r["system"], r["rows"], r["unchanged"]) for r in report] == [("some", 5, True), ("none", 0, True)]
    assert sorted(spark.read.parquet(f"{tmp_path}/archive/some").collect(), key=repr) == sorted(tables["some"], key=repr)
