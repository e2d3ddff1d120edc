"""K-means with many restarts in one pass over the data per iteration.

Points are packed once into blocks of rows.  Every pass over the blocks moves the
centres of all restarts together, so twenty restarts read the data as often as the
slowest one alone.  Starting centres are drawn as k-means++ does, each with a
chance proportional to its squared distance from the centres drawn before it.

The passes run on an RDD of packed blocks: a fit takes dozens of short passes with the
same small function, and planning a query for each would take longer than the pass.
Every task returns one small array, and arrays are merged in a tree.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
SLICE_ROWS = 256
MOVE_TOLERANCE = 1e-4   # squared movement of all centres, relative to the variance within clusters
NOWHERE = 1e100     # coordinates of a centre that a fit with fewer clusters does not use


@dataclass
class Fit:
    centres: np.ndarray     # k × d
    inertia: float          # summed squared distance of all points to their nearest centre
    seed: int


def pack_points(points: DataFrame) -> RDD:
    """Points as pairs of arrays: up to ``BLOCK_ROWS`` rows of doubles, and which samples use each row (rows × samples)."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), BLOCK_ROWS):
                part = pdf.iloc[start:start + BLOCK_ROWS]
                rows, used = np.stack(part["vec"].to_numpy()), np.stack(part["samples"].to_numpy())
                yield pd.DataFrame({"n": [len(part)], "block": [rows.astype(float).tobytes()], "used": [used.astype(np.uint8).tobytes()]})

    samples = F.col("samples") if "samples" in points.columns else F.array(F.lit(True))
    packed = points.select("vec", samples.alias("samples")).mapInPandas(pack, "n int, block binary, used binary").rdd
    return packed.map(lambda r: (np.frombuffer(r["block"]).reshape(r["n"], -1), np.frombuffer(r["used"], np.uint8).reshape(r["n"], -1)))


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    flat = (x ** 2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres ** 2).sum(axis=1)
    return np.maximum(flat, 0.0)


def draw_centres(blocks: RDD, drawn: np.ndarray, seeds: Sequence[int], sample: np.ndarray) -> np.ndarray:
    """One more starting centre per restart; ``drawn`` holds those before it (restarts × so far × d).

    The point with the smallest exponential variate divided by its weight is a draw by weight,
    and such minima combine over partitions.
    """
    step = drawn.shape[1]

    def draw(part: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        for x, used in part:
            content = zlib.crc32(x.tobytes())
            found = []
            for r, seed in enumerate(seeds):
                weight = squared_distances(x, drawn[r]).min(axis=1) if step else np.ones(len(x))
                weight = weight * used[:, sample[r]]
                chance = np.random.default_rng([content, step, seed]).exponential(size=len(x))
                race = np.divide(chance, weight, out=np.full(len(x), np.inf), where=weight > 0)
                first = race.argmin()
                found.append([race[first], *x[first]])
            yield np.array(found)

    winners = blocks.mapPartitions(draw).treeReduce(lambda a, b: np.where(b[:, :1] < a[:, :1], b, a))
    return np.concatenate([drawn, winners[:, None, 1:]], axis=1)


def assignment_sums(blocks: RDD, centres: np.ndarray, sample: np.ndarray, clusters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Points, squared distance and vector sum of each centre's nearest points, for all restarts.

    ``clusters`` is each restart's number of centres.  A block goes through in slices small enough for the processor's
    cache, and one centre of every restart is compared at a time.
    """
    restarts, k, d = centres.shape
    order = np.argsort(-clusters, kind="stable")    # restarts that have a centre j come first
    having = [int((clusters > j).sum()) for j in range(k)]
    # |x - c|² - |x|² is one product of (x, 1) with (-2c, |c|²).
    weights = [np.vstack([-2 * centres[order[:m], j].T, (centres[order[:m], j] ** 2).sum(axis=1)]) for j, m in enumerate(having)]
    flags_of = sample[order]

    def add(part: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        total = np.zeros((restarts, k, d + 2))
        for x, flags in part:
            rows = np.column_stack([x, np.ones(len(x))])
            for start in range(0, len(x), SLICE_ROWS):
                at = rows[start:start + SLICE_ROWS]
                used = flags[start:start + SLICE_ROWS, flags_of] != 0
                best = at @ weights[0]
                label = np.zeros(best.shape, np.int16)
                for j in range(1, k):
                    found = at @ weights[j]
                    nearer = found < best[:, :having[j]]
                    np.copyto(best[:, :having[j]], found, where=nearer)
                    np.copyto(label[:, :having[j]], j, where=nearer)
                label[~used] = -1
                best += (at[:, :-1] ** 2).sum(axis=1)[:, None]
                total[:, 0, 1] += (np.maximum(best, 0.0) * used).sum(axis=0)
                for j, m in enumerate(having):
                    sums = (label[:, :m] == j).astype(float).T @ at
                    total[:m, j, 0] += sums[:, -1]
                    total[:m, j, 2:] += sums[:, :-1]
        yield total

    table = np.zeros((restarts, k, d + 2))
    table[order] = blocks.mapPartitions(add).treeReduce(np.add)
    return table[..., 0], table[..., 1].sum(axis=1), table[..., 2:]


def fit_restarts(points: DataFrame, k: int | Sequence[int], seeds: Sequence[int], max_iter: int = 300,
                 samples: Sequence[int] | None = None) -> list[Fit]:
    """One k-means fit per seed over all rows of ``points`` (column ``vec``); none when there are no rows.

    ``k`` may differ by seed.  To fit samples of the rows in the same passes, give ``points`` a column ``samples`` of
    flags, one per sample, and name the sample of each seed.

    A fit ends when its centres hardly move (``MOVE_TOLERANCE``), or after ``max_iter`` passes.
    With fewer distinct points than ``k``, some centres coincide.
    """
    blocks = pack_points(points).persist(StorageLevel.MEMORY_AND_DISK)
    first = blocks.take(1)
    if not first:
        blocks.unpersist()
        return []
    d = first[0][0].shape[1]
    sample = np.array(samples if samples is not None else [0] * len(seeds))
    centres = np.zeros((len(seeds), 0, d))
    clusters = np.array([k] * len(seeds) if isinstance(k, int) else k)
    for step in range(clusters.max()):
        centres = draw_centres(blocks, centres, seeds, sample)
        centres[clusters <= step, step] = NOWHERE
    fits: list[Fit | None] = [None] * len(seeds)
    active = np.arange(len(seeds))
    for passes in range(1, max_iter + 1):
        n, cost, sums = assignment_sums(blocks, centres[active], sample[active], clusters[active])
        moved = np.where(n[..., None] > 0, sums / np.maximum(n, 1)[..., None], centres[active])
        variance = cost / np.maximum(n.sum(axis=1), 1) / d
        done = ((moved - centres[active]) ** 2).sum(axis=(1, 2)) <= MOVE_TOLERANCE * variance
        if passes == max_iter:
            done[:] = True
        for i in np.flatnonzero(done):
            fits[active[i]] = Fit(centres[active[i], :clusters[active[i]]].copy(), float(cost[i]), seeds[active[i]])
        centres[active] = moved
        active = active[~done]
        if not len(active):
            break
    blocks.unpersist()
    return fits


def fit_indices(points: DataFrame, centres: Sequence[np.ndarray], samples: Sequence[int] | None = None) -> list[dict]:
    """Validity indices of the points labelled by their nearest centre, for every set of centres in the same three passes.

    They are exact over all rows: the mean squared distance to the points of a cluster, which the silhouette
    compares, is that to their mean plus their variance.  ``samples`` is as in ``fit_restarts``.
    """
    blocks = pack_points(points).persist(StorageLevel.MEMORY_AND_DISK)
    sample = samples if samples is not None else [0] * len(centres)

    def totals(measure: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> list[np.ndarray]:
        def add(part: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[list[np.ndarray]]:
            sums = [np.zeros(1)] * len(centres)
            for x, used in part:
                for i, c in enumerate(centres):
                    at = x[used[:, sample[i]] != 0]
                    label = squared_distances(at, c).argmin(axis=1)
                    sums[i] = sums[i] + np.eye(len(c))[label].T @ measure(i, at, label)
            yield sums
        return blocks.mapPartitions(add).treeReduce(lambda a, b: [p + q for p, q in zip(a, b)])

    def own_distances(i: int, x: np.ndarray, label: np.ndarray) -> np.ndarray:
        return ((x - means[i][label]) ** 2).sum(axis=1)

    def spread(i: int, x: np.ndarray, label: np.ndarray) -> np.ndarray:
        own = own_distances(i, x, label)
        return np.column_stack([own, np.sqrt(own)])

    def silhouettes(i: int, x: np.ndarray, label: np.ndarray) -> np.ndarray:
        n, rows = sizes[i], np.arange(len(x))
        variance = within[i][:, 0] / np.maximum(n, 1)
        others = np.where(n > 0, squared_distances(x, means[i]) + variance, np.inf)
        others[rows, label] = np.inf
        a = (own_distances(i, x, label) + variance[label]) * n[label] / np.maximum(n[label] - 1, 1)
        b = others.min(axis=1)
        top = np.maximum(a, b)
        return np.divide(b - a, top, out=np.zeros(len(x)), where=(top > 0) & np.isfinite(top) & (n[label] > 1))[:, None]

    first = totals(lambda i, x, label: np.column_stack([np.ones(len(x)), x]))
    sizes = [t[:, 0] for t in first]
    means = [t[:, 1:] / np.maximum(t[:, :1], 1) for t in first]
    within = totals(spread)
    likeness = totals(silhouettes)
    blocks.unpersist()
    return [indices_of(*parts) for parts in zip(sizes, means, within, likeness)]


def indices_of(sizes: np.ndarray, means: np.ndarray, within: np.ndarray, silhouettes: np.ndarray) -> dict:
    """Indices from each cluster's size, mean, summed squared and plain distances to the mean, and summed silhouettes."""
    held = sizes > 0
    sizes, means, within = sizes[held], means[held], within[held]
    n, k, w = int(sizes.sum()), len(sizes), float(within[:, 0].sum())
    if k < 2:
        return {"n": n, "k": k, "inertia": w, "calinski_harabasz": None, "davies_bouldin": None, "silhouette": None}
    between = float(sizes @ ((means - sizes @ means / n) ** 2).sum(axis=1))
    scatter = within[:, 1] / sizes
    apart = np.sqrt(((means[:, None] - means) ** 2).sum(axis=2))
    ratios = np.divide(scatter[:, None] + scatter, apart, out=np.zeros((k, k)), where=apart > 0)
    return {"n": n, "k": k, "inertia": w, "davies_bouldin": float(ratios.max(axis=1).mean()), "silhouette": float(silhouettes.sum() / n),
            "calinski_harabasz": None if n == k else 1.0 if w == 0 else (between / (k - 1)) / (w / (n - k))}
