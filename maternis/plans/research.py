"""Care-profile clustering research over the model matrix.

The matrix is projected on its principal components (kept to 90 % of the
variance); the projection is a linear expression per component, so it runs
inside code generation.  K-means restarts share one pass over the data per
iteration; validity indices are exact over all rows.  Hierarchical Ward runs on
weighted micro-clusters (a bounded number of k-means centres), and density
clustering links core points through a sparse radius graph.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maternis.operators.components import connected_components
from maternis.operators.kmeans import Fit, fit_indices, fit_restarts, pack_points, squared_distances
from maternis.operators.mixtures import Mixture, fit_mixtures, membership_means
from maternis.operators.pairwise import counts_within, linked_marks, nearest
from maternis.operators.quantiles import exact_quantiles
from maternis.operators.sampling import stratified_split
from maternis.plans.matrix import apply_matrix_model, fitted_features, store_root
from maternis.plans.vectors import validity_of
from maternis.session import ensure_checkpoint_dir
from maternis.sources.sinks import publish_tables, published_folder

VARIANCE_KEPT = 0.90
SCAN_RESTARTS = 10
RESTARTS = 20
REFIT_RESTARTS = 5
REFERENCE_RESTARTS = 3
MAX_ITER = 300
PARALLEL_FITS = 8
MICRO_CLUSTERS = 256
DBSCAN_MIN_POINTS = 5
DBSCAN_NOISE_RULE = 0.15
STABLE_DEVIATION = 0.005


@dataclass
class Projection:
    columns: list[str]
    means: np.ndarray
    components: np.ndarray      # d × d, columns sorted by decreasing eigenvalue
    eigenvalues: np.ndarray
    kept: int


def model_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    features, model = fitted_features(spark, base_dir)
    matrix = apply_matrix_model(features, model)
    # Integer row id, unique across both source formats.
    return matrix.withColumn("id", F.col("row_id") * 2 + (F.col("source") == "csv").cast("long"))


def matrix_columns(matrix: DataFrame) -> list[str]:
    return [c for c in matrix.columns if c not in ("source", "row_id", "id")]


def covariance(matrix: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Means and sample covariance of ``cols``: one pass for means, one for centred products.

    Each batch of rows becomes its d × d sums of products, which Spark adds up per cell.
    """
    d = len(cols)
    first = matrix.agg(F.count("*").alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n = first["n"]
    means = np.array([first[f"m{i}"] or 0.0 for i in range(d)])

    def gram(batches):
        total = np.zeros((d, d))
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float) - means
            total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(d * d), "g": total.ravel()})

    sums = matrix.select(*cols).mapInPandas(gram, "cell int, g double").groupBy("cell").agg(F.sum("g").alias("g")).collect()
    g = np.zeros(d * d)
    for r in sums:
        g[r["cell"]] = r["g"]
    return means, g.reshape(d, d) / max(n - 1, 1), n


def fit_projection(matrix: DataFrame, variance_kept: float = VARIANCE_KEPT) -> Projection:
    """Eigen-decomposition of the sample covariance; keeps the fewest components above ``variance_kept``."""
    cols = matrix_columns(matrix)
    d = len(cols)
    means, cov, _ = covariance(matrix, cols)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = np.clip(values[order], 0.0, None), vectors[:, order]
    cumulative = np.cumsum(values) / values.sum() if values.sum() > 0 else np.ones(d)
    kept = int(np.argmax(cumulative > variance_kept) + 1) if np.any(cumulative > variance_kept) else d
    return Projection(cols, means, vectors, values, kept)


def projection_column(proj: Projection):
    """Centred scores on the kept components as one ``array<double>`` expression."""
    scores = []
    for j in range(proj.kept):
        expr = F.lit(0.0)
        for i, c in enumerate(proj.columns):
            w = float(proj.components[i, j])
            if w != 0.0:
                expr = expr + (F.col(c) - F.lit(float(proj.means[i]))) * F.lit(w)
        scores.append(expr)
    return F.array(*scores)


def project(matrix: DataFrame, proj: Projection) -> DataFrame:
    """Model rows as ``(source, row_id, id, vec)`` with ``vec`` their component scores."""
    return matrix.select("source", "row_id", "id", projection_column(proj).alias("vec"))


def pca_explained_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance, ratio and cumulative ratio per principal component, and which are kept."""
    proj = fit_projection(model_matrix(spark, base_dir))
    total = proj.eigenvalues.sum()
    rows, cum = [], 0.0
    for i, lam in enumerate(proj.eigenvalues):
        ratio = float(lam / total) if total > 0 else 0.0
        cum += ratio
        rows.append((i + 1, float(lam), ratio, cum, i < proj.kept))
    return spark.createDataFrame(rows, "component int, variance double, ratio double, cumulative double, kept boolean")


def component_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component scores of every model row, stored once per state of the input files."""
    root = store_root(spark, base_dir, "visit-components")
    folder = published_folder(spark, root)
    if folder is None:
        matrix = model_matrix(spark, base_dir)
        folder = publish_tables(spark, root, {"points": project(matrix, fit_projection(matrix))})
    return spark.read.parquet(f"{folder}/points")


def kmeans_scan(pts: DataFrame, ks: Sequence[int], restarts: int, seed: int = 1) -> dict[int, Fit]:
    """Best of ``restarts`` fits (lowest inertia) for every number of clusters, all in the same passes."""
    fits = fit_restarts(pts, [k for k in ks for _ in range(restarts)], [*range(seed, seed + restarts)] * len(ks), MAX_ITER)
    return {k: min(fits[i * restarts:(i + 1) * restarts], key=lambda f: (f.inertia, f.seed)) for i, k in enumerate(ks)}


def kmeans_best(pts: DataFrame, k: int, restarts: int, seed: int = 1) -> tuple[np.ndarray, float, int]:
    """Best of ``restarts`` fits (lowest inertia) as ``(centres, inertia, seed)``."""
    best = kmeans_scan(pts, [k], restarts, seed)[k]
    return best.centres, best.inertia, best.seed


def in_parallel(fn, items, parallelism: int = PARALLEL_FITS) -> list:
    """Run independent Spark jobs (fits, index computations) concurrently from a thread pool."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(items)))) as pool:
        return list(pool.map(fn, items))


def nearest_index(centres: np.ndarray, vec: str = "vec"):
    """Index of the nearest centre (ties to the lower index) as an expression over the small centre set."""
    dist = [F.aggregate(F.zip_with(vec, F.array(*[F.lit(float(x)) for x in c]), lambda a, b: (a - b) * (a - b)),
                        F.lit(0.0), lambda acc, x: acc + x) for c in centres]
    return F.array_min(F.array(*[F.struct(dd.alias("d"), F.lit(i).alias("i")) for i, dd in enumerate(dist)]))["i"]


def labelled(pts: DataFrame, centres: np.ndarray) -> DataFrame:
    """Points ``(id, vec)`` with the index of their nearest centre as ``label``."""
    return pts.select("id", "vec", nearest_index(centres).alias("label"))


def squared_silhouette(pts: DataFrame) -> float:
    """Mean silhouette over squared distances: exact for all rows from sums per cluster, in linear time."""
    rows = pts.select(array_to_vector("vec").alias("features"), F.col("label").cast("double").alias("label"))
    return ClusteringEvaluator(predictionCol="label", metricName="silhouette", distanceMeasure="squaredEuclidean").evaluate(rows)


def indices_row(pts: DataFrame) -> dict:
    """Validity indices of labelled points."""
    rows = pts.persist()
    v = validity_of(rows)
    v |= {"silhouette": squared_silhouette(rows) if v["k"] >= 2 else None}
    rows.unpersist()
    return v


def kmeans_k_scan(spark: SparkSession, base_dir: str, k_min: int = 2, k_max: int = 10,
                  restarts: int = SCAN_RESTARTS) -> DataFrame:
    """Inertia, silhouette, Calinski-Harabasz, Davies-Bouldin and elbow drop for K = 2..10."""
    pts = component_points(spark, base_dir)

    ks = list(range(k_min, k_max + 1))
    fits = kmeans_scan(pts, ks, restarts)
    results = fit_indices(pts, [fits[k].centres for k in ks])
    rows, prev = [], None
    for k, v in zip(ks, results):
        drop = None if prev is None else 100.0 * (prev - v["inertia"]) / prev
        rows.append((k, v["inertia"], v["silhouette"], v["calinski_harabasz"], v["davies_bouldin"], drop))
        prev = v["inertia"]
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double, calinski_harabasz double, "
                                       "davies_bouldin double, inertia_drop_pct double")


def gap_statistic(spark: SparkSession, base_dir: str, k_min: int = 2, k_max: int = 8, references: int = 10,
                  seed: int = 7) -> DataFrame:
    """Gap(K) against uniform reference sets in the bounding box, with the look-ahead choice of K."""
    pts = component_points(spark, base_dir)
    d = len(pts.first()["vec"])
    n = pts.count()
    box = pts.select(*[F.col("vec")[i].alias(f"x{i}") for i in range(d)]).agg(
        *[F.min(f"x{i}").alias(f"lo{i}") for i in range(d)], *[F.max(f"x{i}").alias(f"hi{i}") for i in range(d)]
    ).first()

    parts = pts.rdd.getNumPartitions()

    def reference(b: int) -> DataFrame:
        return spark.range(0, n, 1, parts).select(F.array(*[
            F.lit(box[f"lo{i}"]) + F.rand(seed * 1000 + b * 31 + i) * F.lit(box[f"hi{i}"] - box[f"lo{i}"])
            for i in range(d)]).alias("vec"))

    def log_inertia(b: int) -> dict[int, float]:
        data, restarts = (pts, REFIT_RESTARTS) if b < 0 else (reference(b), REFERENCE_RESTARTS)
        return {k: math.log(fit.inertia) for k, fit in kmeans_scan(data, range(k_min, k_max + 1), restarts).items()}

    of_data, *of_references = in_parallel(log_inertia, list(range(-1, references)))
    rows = []
    for k in range(k_min, k_max + 1):
        ref_logs = [logs[k] for logs in of_references]
        gap = float(np.mean(ref_logs) - of_data[k])
        s = float(np.std(ref_logs) * math.sqrt(1 + 1.0 / references))
        rows.append((k, gap, s))
    choice = next((k for (k, g, _), (_, g1, s1) in zip(rows, rows[1:]) if g >= g1 - s1), max(rows, key=lambda r: r[1])[0])
    return spark.createDataFrame([(k, g, s, k == choice) for k, g, s in rows],
                                 "k int, gap double, std_error double, chosen boolean")


def ward_merges(centres: np.ndarray, weights: np.ndarray) -> list[tuple[int, int, float, int]]:
    """Weighted Ward agglomeration of micro-cluster centres: ``(a, b, height, id of the merged cluster)``."""
    centres, weights, ids = centres.astype(float), weights.astype(float), np.arange(len(centres))
    leaves, merges = len(ids), []
    while len(ids) > 1:
        cost = squared_distances(centres, centres) * np.outer(weights, weights) / np.add.outer(weights, weights)
        cost[np.tril_indices(len(ids))] = np.inf
        a, b = np.unravel_index(cost.argmin(), cost.shape)
        merged = np.average(centres[[a, b]], axis=0, weights=weights[[a, b]])
        new = leaves + len(merges)
        merges.append((int(ids[a]), int(ids[b]), math.sqrt(2 * cost[a, b]), new))
        centres = np.vstack([np.delete(centres, [a, b], axis=0), merged])
        weights = np.append(np.delete(weights, [a, b]), weights[a] + weights[b])
        ids = np.append(np.delete(ids, [a, b]), new)
    return merges


def cut_tree(n_leaves: int, merges: list, k: int) -> dict[int, int]:
    parent = {}
    for a, b, _, new in merges[: n_leaves - k]:
        parent[a] = new
        parent[b] = new

    def root(x):
        while x in parent:
            x = parent[x]
        return x
    roots = sorted({root(i) for i in range(n_leaves)})
    index = {r: i for i, r in enumerate(roots)}
    return {i: index[root(i)] for i in range(n_leaves)}


def ward_partition(pts: DataFrame, micro: int = MICRO_CLUSTERS) -> DataFrame:
    """Points with their micro-cluster, their Ward cluster at K=3 and K=4, and the cut heights."""
    spark = pts.sparkSession
    rows = pts.withColumn("features", array_to_vector("vec"))
    # So many centres would take as many passes to draw one by one; k-means|| draws them in a few.
    model = KMeans(k=int(min(micro, pts.count())), seed=1, maxIter=50, solver="block", predictionCol="micro").fit(rows)
    centres = np.array(model.clusterCenters())
    assigned = model.transform(rows).drop("features")
    sizes = {r["micro"]: r["n"] for r in assigned.groupBy("micro").agg(F.count("*").alias("n")).collect()}
    weights = np.array([sizes.get(i, 0) for i in range(len(centres))], dtype=float)
    live = [i for i in range(len(centres)) if weights[i] > 0]
    merges = ward_merges(centres[live], weights[live])
    k3, k4 = cut_tree(len(live), merges, 3), cut_tree(len(live), merges, 4)
    mapping = spark.createDataFrame([(live[i], k3[i], k4[i]) for i in range(len(live))],
                                    "micro int, ward_k3 int, ward_k4 int")
    heights = sorted(h for _, _, h, _ in merges)
    threshold_k3 = (heights[-3] + heights[-2]) / 2 if len(heights) >= 3 else None
    threshold_k4 = (heights[-4] + heights[-3]) / 2 if len(heights) >= 4 else None
    return assigned.join(F.broadcast(mapping), "micro").select(
        *pts.columns, "micro", "ward_k3", "ward_k4", F.lit(threshold_k3).alias("cut_height_k3"),
        F.lit(threshold_k4).alias("cut_height_k4"), F.lit(heights[-1] if heights else None).alias("max_merge_height"))


def ward_microcluster_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ward partitions at K=3 and K=4 over weighted micro-clusters, propagated to every row."""
    return ward_partition(component_points(spark, base_dir)).drop("id", "vec")


def grid_cell(radius: float) -> Column:
    """Number of the grid cell of ``vec``; any two points of one cell are within ``radius``.

    So a cell links its core points without a row for each pair.
    """
    side = F.lit(radius) * (1 - 1e-9) / F.sqrt(F.size("vec"))
    return F.xxhash64(F.transform("vec", lambda x: F.floor(x / side)) if radius else F.col("vec"))


def density_partition(pts: DataFrame, min_points: int = DBSCAN_MIN_POINTS, quantile: float = 0.05) -> DataFrame:
    """Points with their density cluster (-1: noise), the radius and the share of noise."""
    ensure_checkpoint_dir(pts.sparkSession)
    ids = pts.select("id", "vec")
    d5 = nearest(ids, ids, min_points).where(F.col("rank") == min_points).select("id", F.col("distance").alias("d"))
    eps = exact_quantiles(d5, [], ["d"], [quantile]).first()["value"]
    counted = ids.join(counts_within(ids, ids, eps), "id").withColumn("mark", grid_cell(eps)).checkpoint()
    core, others = counted.where(F.col("neighbours") >= min_points), counted.where(F.col("neighbours") < min_points)
    links = linked_marks(core, core, eps).where("mark < neighbour_mark")
    reached = connected_components(links.select(F.col("mark").alias("id"), F.col("neighbour_mark").alias("neighbour_id")))
    marked = core.join(reached.withColumnRenamed("node", "mark"), "mark", "left") \
        .select("id", "mark", F.coalesce("component", "mark").alias("component")).checkpoint()
    names = marked.groupBy("component").agg(F.min("id").alias("comp"))
    by_mark = marked.select("mark", "component").distinct().join(names, "component").select(F.col("mark").alias("neighbour_mark"), "comp")
    border = linked_marks(others.withColumn("mark", F.col("id")), core, eps).join(by_mark, "neighbour_mark") \
        .groupBy(F.col("mark").alias("id")).agg(F.min("comp").alias("comp"))
    assigned = marked.join(names, "component").select("id", "comp").unionByName(border)
    labels = pts.join(assigned, "id", "left").checkpoint()
    noise_share = labels.agg(F.avg(F.col("comp").isNull().cast("double"))).first()[0]
    return labels.select(*pts.columns, F.coalesce(F.col("comp"), F.lit(-1)).alias("cluster"),
                         F.lit(eps).alias("eps"), F.lit(noise_share).alias("noise_share"),
                         F.lit(noise_share is not None and noise_share < DBSCAN_NOISE_RULE).alias("structure_confirmed"))


def dbscan_density_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """DBSCAN over components: radius from fifth-neighbour distances, cores, components, borders, noise."""
    return density_partition(component_points(spark, base_dir)).drop("id", "vec")


def starting_mixture(data: DataFrame, k: int, seed: int) -> Mixture:
    """``k`` components around the means of a few rows of ``features`` each, before any iteration."""
    model = GaussianMixture(k=k, seed=seed, maxIter=0).fit(data)
    return Mixture(np.array(model.weights), np.array([g.mean.toArray() for g in model.gaussians]),
                   np.array([g.cov.toArray() for g in model.gaussians]))


def mixture_scan(pts: DataFrame, blocks: RDD, ks: Sequence[int], restarts: int, seed: int) -> tuple[dict[int, Mixture], np.ndarray]:
    """For every number of components the likeliest of ``restarts`` fits, all in the same passes over ``blocks``, and the mean of the points."""
    data = pts.select(array_to_vector("vec").alias("features")).persist()
    centre = data.agg(Summarizer.mean(F.col("features"))).first()[0].toArray()
    starts = in_parallel(lambda fit: starting_mixture(data, *fit), [(k, seed + r) for k in ks for r in range(restarts)])
    data.unpersist()
    fits = fit_mixtures(blocks, starts, centre)
    return {k: max(fits[i * restarts:(i + 1) * restarts], key=lambda m: m.log_likelihood) for i, k in enumerate(ks)}, centre


def gaussian_mixture_sweep(spark: SparkSession, base_dir: str, k_min: int = 2, k_max: int = 8,
                           restarts: int = REFERENCE_RESTARTS, seed: int = 11) -> DataFrame:
    """Full-covariance mixtures for K = 2..8: log-likelihood, BIC, AIC, mean memberships and entropy."""
    pts = component_points(spark, base_dir)
    n, blocks = pts.count(), pack_points(pts).persist(StorageLevel.MEMORY_AND_DISK)
    best, centre = mixture_scan(pts, blocks, range(k_min, k_max + 1), restarts, seed)
    d, rows = len(centre), []
    for (k, model), (shares, entropy) in zip(best.items(), membership_means(blocks, list(best.values()), centre)):
        ll, p = model.log_likelihood, k * d * (d + 3) / 2 + k - 1
        rows.append((k, ll, float(-2 * ll + p * math.log(n)), float(-2 * ll + 2 * p), shares.tolist(), entropy))
    blocks.unpersist()
    return spark.createDataFrame(rows, "k int, log_likelihood double, bic double, aic double, "
                                       "mean_membership array<double>, mean_entropy double")


def _align(reference: np.ndarray, other: np.ndarray) -> dict[int, int]:
    """Map labels of ``other`` to ``reference`` by the smallest total distance between matched centres."""
    cost = np.linalg.norm(other[:, None] - reference[None], axis=2)
    best = {frozenset(): (0.0, {})}     # sets of used reference labels -> cheapest matching of the labels so far
    for j in range(len(other)):
        longer = {}
        for used, (total, matched) in best.items():
            for i in set(range(len(reference))) - used:
                candidate = (total + cost[j, i], matched | {j: i})
                longer[used | {i}] = min(longer.get(used | {i}, candidate), candidate, key=lambda c: c[0])
        best = longer
    return min(best.values(), key=lambda c: c[0])[1]


def holdout_cluster_evaluation(spark: SparkSession, base_dir: str, k: int = 3, restarts: int = RESTARTS,
                               seed: int = 42) -> DataFrame:
    """Fit on 90 %, assign the 10 %, compare indices per set and agreement after label alignment."""
    from maternis.functions.stats import adjusted_rand_index
    pts = component_points(spark, base_dir)
    full_centres, _, _ = kmeans_best(pts, k, restarts)
    full = labelled(pts, full_centres)
    split = stratified_split(full, "label", ["id"], seed).select("id", "in_test")
    train_pts = pts.join(split.where(~F.col("in_test")), "id", "left_semi")
    test_pts = pts.join(split.where("in_test"), "id", "left_semi")
    train_centres, _, _ = kmeans_best(train_pts, k, restarts)
    mapping = _align(full_centres, train_centres)
    remap = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    rows = []
    for name, subset in (("full", pts), ("train", train_pts), ("test", test_pts)):
        lab = labelled(subset, train_centres).withColumn("label", remap[F.col("label")])
        v = fit_indices(subset, [train_centres])[0]
        joined = lab.select("id", F.col("label").alias("a")).join(full.select("id", F.col("label").alias("b")), "id")
        cells = joined.groupBy("a", "b").count().collect()
        table = np.zeros((k, k))
        for r in cells:
            table[int(r["a"]), int(r["b"])] = r["count"]
        rows.append((name, v["n"], v["silhouette"], v["calinski_harabasz"], v["davies_bouldin"], v["inertia"],
                     adjusted_rand_index(table)))
    return spark.createDataFrame(rows, "subset string, n bigint, silhouette double, calinski_harabasz double, "
                                       "davies_bouldin double, inertia double, ari_vs_full double")


def seed_stability(spark: SparkSession, base_dir: str, ks: tuple[int, ...] = (3, 4), seeds: int = 20) -> DataFrame:
    """Indices over refits with ``seeds`` seeds: mean and population deviation, stable when that is below 0.005."""
    pts = component_points(spark, base_dir)

    rows = []
    for k in ks:
        fits = fit_restarts(pts, k, range(1000, 1000 + seeds * REFIT_RESTARTS))
        best = [min(fits[i:i + REFIT_RESTARTS], key=lambda f: f.inertia) for i in range(0, len(fits), REFIT_RESTARTS)]
        fits = fit_indices(pts, [f.centres for f in best])
        for key in ("silhouette", "inertia", "calinski_harabasz", "davies_bouldin"):
            values = np.array([f[key] for f in fits if f[key] is not None], dtype=float)
            if len(values):
                rows.append((k, key, float(values.mean()), float(values.std()), bool(values.std() < STABLE_DEVIATION)))
    return spark.createDataFrame(rows, "k int, metric string, mean double, std_pop double, stable boolean")


def subsample_interval(spark: SparkSession, base_dir: str, k: int = 3, draws: int = 30, share: float = 0.9) -> DataFrame:
    """2.5 and 97.5 percentiles of indices over ``draws`` refits on 90 % subsamples without replacement."""
    pts = component_points(spark, base_dir)
    chance = {f"h{i}": F.shiftrightunsigned(F.xxhash64(F.lit(500 + i), "id"), 12).cast("double") for i in range(draws)}
    limits = {r["feature"]: r["value"] for r in exact_quantiles(pts.select(*[h.alias(c) for c, h in chance.items()]), [],
                                                                list(chance), [share]).collect()}
    drawn = [h <= F.lit(limits[c]) for c, h in chance.items()]
    sampled = pts.withColumn("samples", F.array(*drawn))
    fits = fit_restarts(sampled, k, range(draws * REFIT_RESTARTS),
                        samples=[i // REFIT_RESTARTS for i in range(draws * REFIT_RESTARTS)])
    best = [min(fits[i:i + REFIT_RESTARTS], key=lambda f: f.inertia) for i in range(0, len(fits), REFIT_RESTARTS)]
    fits = fit_indices(sampled, [f.centres for f in best], range(draws))
    values = {key: [f[key] for f in fits if f[key] is not None]
              for key in ("silhouette", "inertia", "calinski_harabasz", "davies_bouldin")}
    rows = [(key, float(np.percentile(xs, 2.5)), float(np.percentile(xs, 97.5)), len(xs)) for key, xs in values.items() if xs]
    return spark.createDataFrame(rows, "metric string, p2_5 double, p97_5 double, draws int")


def centroid_label_alignment(spark: SparkSession, base_dir: str, restarts: int = RESTARTS) -> DataFrame:
    """Confusion counts and row shares between aligned fits, and the K=3 → K=4 migration table."""
    pts = component_points(spark, base_dir)
    fits = fit_restarts(pts, [3] * 2 * restarts + [4] * restarts, [*range(1, 1 + restarts), *range(101, 101 + restarts), *range(1, 1 + restarts)],
                        MAX_ITER)
    m3a, m3b, m4 = (min(fits[i:i + restarts], key=lambda f: (f.inertia, f.seed)).centres for i in range(0, len(fits), restarts))
    mapping = _align(m3a, m3b)
    remap = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    a = labelled(pts, m3a).select("id", F.col("label").alias("from_label"))
    b = labelled(pts, m3b).select("id", remap[F.col("label")].alias("to_label"))
    c = labelled(pts, m4).select("id", F.col("label").alias("to_label"))
    parts = []
    for name, other in (("k3_refit_aligned", b), ("k3_to_k4", c)):
        counts = a.join(other, "id").groupBy("from_label", "to_label").agg(F.count("*").alias("n"))
        parts.append(counts.select(F.lit(name).alias("table"), "from_label", "to_label", "n",
                                   (F.col("n") / F.sum("n").over(Window.partitionBy("from_label"))).alias("row_share")))
    return parts[0].unionByName(parts[1])
