"""A Merkle manifest of a dataset, with a proof for every document.

The leaves of a source, in the order of their ids, form a tree in which each three
consecutive nodes have one parent.  The roots of all sources are the leaves of one more
tree, whose root stands for the dataset.  A document's proof is the nodes beside its
path to that root: with them anybody who holds the document can recompute the root.

Nodes are kept in an append log.  A builder takes an aligned run of leaves, so
that its subtree is whole but for the end of the source, and appends every node
as soon as its children are complete, which is postorder.  The roots of these subtrees are the
leaves of the next tier, until one node per source is left.  The place of a node in the log follows from
the sizes of the subtrees before it, so proofs read siblings by position and nothing is
searched.  No task holds more than the leaves of one run, however large a source is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maternis.llm.work import read_table, shuffle_partitions, work_table

#: Children of a node.
WIDTH = 3
#: Levels that one builder adds; its run has WIDTH ** TIER_LEVELS leaves.
TIER_LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGITS = 64
RUN_SCHEMA = "tree long, run long, leaves long, nodes string, root string"
PATH_SCHEMA = "tree long, at long, before array<string>, after array<string>"
PROOF_SCHEMA = "doc_id long, tree long, node string, proof string, folded string"
RESULT_SCHEMA = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_above(leaves: int) -> int:
    """Levels between the leaves and the root."""
    levels = 0
    while WIDTH ** levels < leaves:
        levels += 1
    return levels


def append_nodes(leaves: Sequence[str], levels: int) -> list[str]:
    """Log of the tree over ``leaves``: every node, in the order in which nodes become complete."""
    log: list[str] = []
    children: list[list[str]] = [[] for _ in range(levels + 1)]

    def complete(node: str, level: int) -> None:
        log.append(node)
        children[level].append(node)
        if level < levels and len(children[level]) == WIDTH:
            close(level)

    def close(level: int) -> None:
        node = digest("".join(children[level]))
        children[level] = []
        complete(node, level + 1)

    for leaf in leaves:
        complete(leaf, 0)
    for level in range(levels):  # the last nodes may have fewer children
        if children[level]:
            close(level)
    return log


def log_position(level: int, index: int, leaves: int, levels: int) -> int:
    """Place in the log of node ``index`` of a level.

    When the node is complete, the log holds all nodes that the leaves up to its last one fill, but not its ancestors.
    """
    seen = min((index + 1) * WIDTH ** level, leaves)
    return sum(-(-seen // WIDTH ** k) for k in range(levels + 1)) - (levels - level) - 1


def siblings(log: str, at: int, leaves: int, levels: int) -> tuple[list[str], list[str]]:
    """Nodes left and right of the path from leaf ``at`` to the root, one string of digests per level."""
    before, after = [], []
    for level in range(levels):
        index, count = at // WIDTH ** level, -(-leaves // WIDTH ** level)
        first = index - index % WIDTH
        node = lambda i: log[(p := log_position(level, i, leaves, levels) * DIGITS):p + DIGITS]
        before.append("".join(node(i) for i in range(first, index)))
        after.append("".join(node(i) for i in range(index + 1, min(first + WIDTH, count))))
    return before, after


def fold(leaf: str, before: Sequence[str], after: Sequence[str]) -> str:
    """Root that a leaf and the siblings of its path lead to."""
    for left, right in zip(before, after):
        leaf = digest(left + leaf + right)
    return leaf


def leaf_digest(text: Column) -> Column:
    """Digest of a row whose text is ``text``; each field is its byte count and value, or ``-`` if null."""
    values = [text if name == "text" else F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def numbered(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``, a row's number from 0 in its group, and ``leaves``, the rows of the group; nulls come first.

    Rows are dealt to tasks by range of group and order, so a large group is spread; the numbers inside a
    range are then moved up by the rows of earlier ranges.
    """
    parts = shuffle_partitions(rows.sparkSession)
    placed = work_table(rows.repartitionByRange(parts, group, *order).sortWithinPartitions(group, *order)
                        .withColumn("place", F.monotonically_increasing_id()), f"{name}-order") \
        .withColumn("part", F.shiftright("place", 33))
    parts_of = Window.partitionBy("its_group").orderBy("its_part")
    counts = placed.groupBy(F.col(group).alias("its_group"), F.col("part").alias("its_part")) \
        .agg(F.min("place").alias("first"), F.count("*").alias("n")) \
        .withColumn("earlier", F.sum("n").over(parts_of) - F.col("n")) \
        .withColumn("leaves", F.sum("n").over(Window.partitionBy("its_group")))
    same = F.col(group).eqNullSafe(F.col("its_group")) & (F.col("part") == F.col("its_part"))
    return placed.join(counts, same).withColumn(name, F.col("place") - F.col("first") + F.col("earlier")) \
        .drop("place", "part", "its_group", "its_part", "first", "n", "earlier")


def build_run(run: pd.DataFrame, tier_levels: int) -> pd.DataFrame:
    run = run.sort_values("at")
    log = append_nodes(list(run["node"]), min(tier_levels, levels_above(int(run["leaves"].iloc[0]))))
    return run[["tree", "run", "leaves"]].head(1).assign(nodes="".join(log), root=log[-1])


def append_log(leaves: DataFrame, tier_levels: int = TIER_LEVELS) -> list[DataFrame]:
    """Log of all trees, lowest tier first; a row is one builder's run: ``tree``, ``run``, ``leaves``, ``nodes`` and ``root``.

    ``leaves`` has ``tree``, ``at`` (from 0), ``node`` and ``leaves``, the number of leaves of the tree.
    """
    tiers: list[DataFrame] = []
    width = WIDTH ** tier_levels
    largest = leaves.agg(F.max("leaves")).first()[0]
    while largest:
        runs = leaves.select("tree", "at", "node", "leaves", F.expr(f"at div {width}").alias("run"))
        tiers.append(work_table(runs.groupBy("tree", "run").applyInPandas(lambda run: build_run(run, tier_levels), RUN_SCHEMA), "manifest-log"))
        leaves = tiers[-1].select("tree", F.col("run").alias("at"), F.col("root").alias("node"),
                                  F.expr(f"(leaves + {width - 1}) div {width}").alias("leaves"))
        largest = 0 if largest <= width else -(-largest // width)
    return tiers


def walk_run(run: pd.Series, tier_levels: int) -> list[tuple[list[str], list[str]]]:
    """Siblings of every leaf of a run, up to the root that ``before`` and ``after`` of the run lead to."""
    width = WIDTH ** tier_levels
    count = min(width, int(run["leaves"]) - int(run["run"]) * width)
    levels = min(tier_levels, levels_above(int(run["leaves"])))
    own = (siblings(run["nodes"], at, count, levels) for at in range(count))
    return [([*before, *run["before"]], [*after, *run["after"]]) for before, after in own]


def path_rows(runs: pd.DataFrame, tier_levels: int) -> pd.DataFrame:
    run = runs.iloc[0]
    before, after = zip(*walk_run(run, tier_levels))
    first = int(run["run"]) * WIDTH ** tier_levels
    return pd.DataFrame({"tree": run["tree"], "at": range(first, first + len(before)), "before": before, "after": after})


def paths(led: DataFrame, tier_levels: int) -> DataFrame:
    """Siblings on the way from every leaf to the top: ``tree``, ``at``, ``before`` and ``after``."""
    return led.groupBy("tree", "run").applyInPandas(lambda runs: path_rows(runs, tier_levels), PATH_SCHEMA)


def led_to_root(tiers: Sequence[DataFrame], above: DataFrame, tier_levels: int) -> DataFrame:
    """The lowest runs with the siblings ``before`` and ``after`` on the way from each run's root to the top.

    ``above`` has the way on from each tree's own root.
    """
    for tier in reversed(tiers[1:]):
        above = paths(tier.join(above.withColumnRenamed("at", "run"), ["tree", "run"]), tier_levels)
    return tiers[0].join(above.withColumnRenamed("at", "run"), ["tree", "run"])


def prove_run(rows: pd.DataFrame, runs: pd.DataFrame, tier_levels: int) -> pd.DataFrame:
    """Digest of each row's proof, and the root that its received text leads to."""
    ways = walk_run(runs.iloc[0], tier_levels)
    mine = [ways[at % WIDTH ** tier_levels] for at in rows["at"]]
    return rows[["doc_id", "tree", "node"]].assign(
        proof=[digest("".join(b + a for b, a in zip(*way))) for way in mine],
        folded=[fold(leaf, *way) for leaf, way in zip(rows["received"], mine)])


def verify_documents(docs: DataFrame, received: Column, tier_levels: int = TIER_LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and check each row's ``received`` text against it.

    One row per input row: ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``proof_sha256``,
    ``folded_root`` and ``verified``.  A null source is a source, and the first; null ids come first in it.  Rows
    with one id are ordered by their digests, so the row order of the input doesn't matter.  Columns beside
    ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text`` are not read.  An empty table has no root and gives no rows.
    """
    rows = work_table(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                  leaf_digest(F.col("text")).alias("node"), leaf_digest(received).alias("received")), "manifest-leaves")
    sources = work_table(numbered(rows.select("source").distinct().withColumn("all", F.lit(0)), "all", ["source"], "tree")
                         .select(F.col("source").alias("its_source"), "tree", F.col("leaves").alias("sources")), "manifest-sources")
    leaves = numbered(rows, "source", ["doc_id", "node"], "at") \
        .join(sources, F.col("source").eqNullSafe(F.col("its_source"))).select("doc_id", "tree", "at", "node", "received", "leaves")
    tiers = append_log(leaves, tier_levels)
    if not tiers:
        return docs.sparkSession.createDataFrame([], RESULT_SCHEMA)
    subroots = tiers[-1].select("tree", F.col("root").alias("subroot"))
    top = append_log(sources.join(subroots, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.col("subroot").alias("node"), F.col("sources").alias("leaves")), tier_levels)
    end = top[-1].select("tree", F.lit(0).cast("long").alias("at"), *[F.array().cast("array<string>").alias(c) for c in ("before", "after")])
    above = paths(led_to_root(top, end, tier_levels), tier_levels) \
        .select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "before", "after")
    root = top[-1].first()["root"]
    by_run = leaves.withColumn("run", F.expr(f"at div {WIDTH ** tier_levels}")).groupBy("tree", "run")
    return by_run.cogroup(led_to_root(tiers, above, tier_levels).groupBy("tree", "run")) \
        .applyInPandas(lambda rows, runs: prove_run(rows, runs, tier_levels), PROOF_SCHEMA) \
        .join(subroots, "tree").select(
            "doc_id", F.col("node").alias("leaf"), "subroot", F.lit(root).alias("root"), F.col("proof").alias("proof_sha256"),
            F.col("folded").alias("folded_root"), (F.col("folded") == root).alias("verified"))


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the manifest; half of them arrive without their line breaks, to show that it is noticed."""
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    received = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return verify_documents(read_table(spark, folder, "documents"), received)
