"""K-means with shared passes against plain NumPy, on small rows built here."""

import numpy as np
import pytest
from pyspark import RDD

from maternis.operators.kmeans import fit_indices, fit_restarts, pack_points
from maternis.plans.research import _align, cut_tree, indices_row, labelled, ward_merges
from maternis.sources.sinks import publish_tables


def blobs(spark, sizes=(60, 90, 30)):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(10.0 * i, 1.0, (n, 2)) for i, n in enumerate(sizes)])
    labels = np.repeat(range(len(sizes)), sizes)
    rows = [(i, [float(v) for v in p], int(c), [True, bool(c != 2)]) for i, (p, c) in enumerate(zip(x, labels))]
    return x, labels, spark.createDataFrame(rows, "id long, vec array<double>, label int, samples array<boolean>").repartition(3)


def test_the_best_restart_finds_separate_groups(spark):
    x, labels, points = blobs(spark)
    best = min(fit_restarts(points, 3, range(8)), key=lambda f: f.inertia)
    means = np.array([x[labels == i].mean(axis=0) for i in range(3)])
    assert np.allclose(best.centres[best.centres[:, 0].argsort()], means)
    assert np.isclose(best.inertia, ((x - means[labels]) ** 2).sum())


def test_a_fit_of_a_sample_reads_only_its_rows(spark):
    x, labels, points = blobs(spark)
    whole, part = fit_restarts(points, 1, [1, 1], samples=[0, 1])
    assert np.allclose(whole.centres[0], x.mean(axis=0)) and np.allclose(part.centres[0], x[labels != 2].mean(axis=0))


def test_fits_of_different_sizes_share_passes(spark):
    _, _, points = blobs(spark)
    together = fit_restarts(points, [2, 3], [5, 6])
    alone = fit_restarts(points, 2, [5])[0], fit_restarts(points, 3, [6])[0]
    assert all(np.allclose(a.centres, b.centres) and np.isclose(a.inertia, b.inertia) for a, b in zip(together, alone))


def test_odd_inputs_of_a_fit(spark):
    same = spark.createDataFrame([([1.0, 2.0],)] * 5, "vec array<double>")
    assert np.allclose(fit_restarts(same, 3, [1])[0].centres, [1.0, 2.0]) and fit_restarts(same, 3, [1])[0].inertia == 0
    assert fit_restarts(same.limit(0), 3, [1]) == []


def test_ward_merges_the_closest_first():
    merges = ward_merges(np.array([[0.0], [1.0], [10.0], [12.0]]), np.ones(4))
    assert [m[:2] for m in merges] == [(0, 1), (2, 3), (4, 5)] and np.isclose(merges[0][2], 1.0)
    labels = cut_tree(4, merges, 2)
    assert labels[0] == labels[1] != labels[2] == labels[3]


def test_labels_are_matched_by_total_distance():
    centres = np.array([[float(i)] for i in range(10)])
    order = np.random.default_rng(1).permutation(10)
    assert _align(centres, centres[order] + 0.1) == dict(enumerate(order))


def test_indices_of_many_fits_take_three_passes(spark, monkeypatch):
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(m, 1, (60, 3)) for m in (0, 3, 9)])
    flags = rng.random((len(x), 2)) < 0.8
    points = spark.createDataFrame([(i, v.tolist(), f.tolist()) for i, (v, f) in enumerate(zip(x, flags))], "id long, vec array<double>, samples array<boolean>")
    sets = [x[[0, 70, 130]], x[[1, 2]], x[[5, 80, 140, 150]]]
    passes, reduce = [], RDD.treeReduce
    monkeypatch.setattr(RDD, "treeReduce", lambda *a, **k: passes.append(1) or reduce(*a, **k))
    found = fit_indices(points, sets, [0, 1, 1])
    assert len(passes) == 3
    for centres, sample, indices in zip(sets, (0, 1, 1), found):
        expected = indices_row(labelled(points.where(f"samples[{sample}]"), centres))
        assert indices == pytest.approx(expected, rel=1e-9)


def test_tasks_share_the_points_of_a_stored_table(spark, tmp_path):
    points = spark.range(600_000).selectExpr("array(double(id), double(id % 7)) AS vec").coalesce(1)
    folder = publish_tables(spark, str(tmp_path), {"points": points})
    rows = pack_points(spark.read.parquet(f"{folder}/points")).map(lambda block: len(block[0])).glom().map(sum).collect()
    assert sum(rows) == 600_000 and max(rows) <= 300_000
