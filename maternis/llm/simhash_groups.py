"""Groups of near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit i is set when it is set in more than half of the
hashes of the text's word shingles.  Texts whose fingerprints differ in few bits
are linked, and linked texts form a group.

All pairs within the distance are found by the general pigeonhole principle.
Correlated bits are grouped into parts, so that parts are independent of each
other.  Every part gets a threshold of its own; if the thresholds add up to
``distance - parts + 1``, two fingerprints within the distance agree up to its
threshold in at least one part.  Dynamic programming picks the thresholds with
the fewest expected candidates, estimated from how often each part's values occur
among all fingerprints.  A part with threshold t is probed once for every way to
leave out t of its bits; fingerprints that then have the same value are compared
in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from maternis.llm.work import full_text, read_table, work_table
from maternis.operators.components import connected_components

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Numbers of parts whose expected work is compared.
PART_COUNTS = (2, 3, 4, 5)
#: Work of sorting one probe into place, in comparisons of two fingerprints.
PROBE_WORK = 20
#: Fingerprints with equal probes are compared pair by pair up to this many, else by search from one to the next.
SMALL_BUCKET = 32


def simhash(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a whole text: A-Z in lower case, words parted by ASCII white space, repeats included.

    A text with fewer words than a shingle is one shingle; without words the fingerprint is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
    starts = [0, *(e + 1 for e in ends)]
    shingles = zip(starts, ends[words_per_shingle - 1:] or ends[-1:])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in shingles], ">u8")
    set_bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep`` and ``bits`` (the fingerprint as a signed long) of every row; null texts are empty."""
    texts = docs.select(F.col("doc_id").cast("long"), *keep, full_text().alias("text"))
    kept = ["doc_id", *keep]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [simhash(t.as_py(), words_per_shingle) for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in kept} | {"bits": pa.array(bits, pa.int64())})

    return texts.mapInArrow(rows, StructType([*texts.schema[:-1], StructField("bits", LongType())]))


def bit_correlations(prints: DataFrame) -> np.ndarray:
    """Absolute correlation of every two bits over all fingerprints."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = np.asarray(batch["bits"]).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8)).reshape(-1, BITS).astype(np.float32)
            both, n = both + bits.T @ bits, n + len(bits)
        i, j = np.triu_indices(BITS)
        yield pa.RecordBatch.from_pydict({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()),
                                          "both": pa.array(both[i, j]), "n": pa.array(np.full(len(i), n), pa.int64())})

    sums = prints.select("bits").mapInArrow(counts, "i int, j int, both double, n long") \
        .groupBy("i", "j").agg(F.sum("both").alias("both"), F.sum("n").alias("n")).collect()
    both, n = np.zeros((BITS, BITS)), 1
    for row in sums:
        both[row["i"], row["j"]] = both[row["j"], row["i"]] = row["both"]
        n = max(row["n"], 1)
    share = np.diag(both) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    return np.abs((both / n - np.outer(share, share)) / np.outer(spread, spread))


def group_bits(correlations: np.ndarray, parts: int) -> list[int]:
    """Masks of ``parts`` equal groups of bits, each grown by the bit most correlated with it so far."""
    left, masks = list(range(BITS)), []
    for part in range(parts):
        size = (BITS * (part + 1)) // parts - (BITS * part) // parts
        inner = correlations[np.ix_(left, left)] * (1 - np.eye(len(left)))
        members = [left[int(inner.max(1).argmax())]]
        while len(members) < size:
            rest = [b for b in left if b not in members]
            members.append(rest[int(correlations[np.ix_(rest, members)].mean(1).argmax())])
        left = [b for b in left if b not in members]
        masks.append(sum(1 << (BITS - 1 - b) for b in members))
    return masks


def choose_thresholds(masks: list[int], same: list[float], n: int, distance: int) -> tuple[float, list[int]]:
    """Thresholds of least expected work that add up to ``distance - parts + 1``; -1 leaves a part out.

    ``same`` holds, per part, the number of ordered pairs of fingerprints with one value there.
    """

    def work(part: int, threshold: int) -> float:
        if threshold < 0:
            return 0.0
        probes = math.comb(masks[part].bit_count(), threshold)
        return probes * (PROBE_WORK * n + 2**threshold * same[part] / 2)

    best = {0: (0.0, [])}
    for part in range(len(masks)):
        options = [(total + t, cost + work(part, t), [*chosen, t])
                   for total, (cost, chosen) in best.items() for t in range(-1, distance + 1)]
        best = {}
        for total, cost, chosen in options:
            if total not in best or cost < best[total][0]:
                best[total] = (cost, chosen)
    return best[distance - len(masks) + 1]


def signed(value: int) -> int:
    return value - 2**BITS if value >= 2**(BITS - 1) else value


def plan_probes(prints: DataFrame, distance: int) -> list[int]:
    """Masks under which fingerprints are probed; any two within ``distance`` are equal under one of them."""
    correlations, n = bit_correlations(prints), prints.count()
    layouts = {parts: group_bits(correlations, parts) for parts in PART_COUNTS}
    masks = [(parts, i, m) for parts, layout in layouts.items() for i, m in enumerate(layout)]
    each = prints.select("bits", F.posexplode(F.array(*[F.lit(signed(m)) for *_, m in masks])).alias("at", "mask"))
    repeats = each.groupBy("at", F.col("bits").bitwiseAND(F.col("mask"))).count() \
        .groupBy("at").agg(F.sum(F.col("count").cast("double") * F.col("count")).alias("same")).collect()
    same = {masks[row["at"]][:2]: row["same"] for row in repeats}
    plans = [(*choose_thresholds(layout, [same.get((parts, i), 0.0) for i in range(parts)], n, distance), layout)
             for parts, layout in layouts.items()]
    _, thresholds, layout = min(plans, key=lambda plan: plan[0])
    probes = []
    for mask, threshold in zip(layout, thresholds):
        ones = [1 << b for b in range(BITS) if mask >> b & 1]
        probes += [signed(mask - sum(out)) for out in combinations(ones, threshold)] if threshold >= 0 else []
    return probes


def differing_bits(left: np.ndarray, right: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))  # of signed numbers it would count the absolute value's bits


def links_in_bucket(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join what is connected within ``distance`` in one bucket: at most one per fingerprint."""
    links, left = [], values
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = differing_bits(left, at) <= distance
            links += [(int(at), int(x)) for x in left[near]]
            queue += list(left[near])
            left = left[~near]
    return links


def verified_links(buckets: np.ndarray, values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links within ``distance`` among fingerprints whose bucket numbers, in order, are equal."""
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    sizes = np.diff(starts, append=len(buckets))
    linked = sizes > SMALL_BUCKET
    number = np.repeat(np.arange(len(starts)), sizes)
    small = np.flatnonzero(~linked[number])
    for shift in range(1, min(SMALL_BUCKET, sizes.max(initial=0))):
        small = small[small + shift < len(values)]
        small = small[buckets[small] == buckets[small + shift]]
        near = differing_bits(values[small], values[small + shift]) <= distance
        linked[number[small[near]]] = True
    return [link for i in np.flatnonzero(linked) for link in links_in_bucket(values[starts[i]:starts[i] + sizes[i]], distance)]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``bits`` within ``distance`` of each other."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"a": pa.int64(), "b": pa.int64()})
        as_batch = lambda links: pa.RecordBatch.from_arrays(
            [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], schema=schema)
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, [np.asarray(batch[c]).astype(np.int64) for c in ("probe", "value", "bits")]], axis=1)
            edges = np.flatnonzero((np.diff(held[0]) != 0) | (np.diff(held[1]) != 0)) + 1
            if len(edges):  # the last bucket may go on in the next batch
                buckets = np.searchsorted(edges, np.arange(edges[-1]), side="right")
                yield as_batch(verified_links(buckets, held[2][:edges[-1]], distance))
                held = held[:, edges[-1]:]
        yield as_batch(verified_links(np.zeros(held.shape[1], np.int64), held[2], distance))

    probes = F.array(*[F.lit(m) for m in plan_probes(prints, distance)])
    probed = prints.select("bits", F.posexplode(probes).alias("probe", "mask")) \
        .select("probe", F.col("bits").bitwiseAND(F.col("mask")).alias("value"), "bits")
    return probed.repartition("probe", "value").sortWithinPartitions("probe", "value").mapInArrow(rows, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                          distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` differing bits.  Texts without words share the fingerprint 0 and
    are linked like any other.  Null texts are empty, null ids are never the
    smallest, repeated rows stay.  Other columns are not read.
    """
    prints = work_table(fingerprints(docs, words_per_shingle), "simhash")
    distinct = work_table(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    reached = connected_components(near_links(distinct, distance)).withColumnRenamed("node", "bits").join(distinct, "bits")
    smallest = reached.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # written before the join, so that Spark can split the rows of a very common fingerprint
    groups = work_table(distinct.join(reached.join(smallest, "component").select("bits", "component_id"), "bits", "left")
                        .select("bits", F.coalesce("component_id", "first_id").alias("component_id")), "simhash-groups")
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row, with all its columns, of every group of near-duplicates; a row like no other is a group of its own.

    The row with the smallest id stays.  Null ids come last, and rows that share an
    id are told apart by a hash of all columns.  Of equal rows one stays.
    """
    row_hash = F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns])  # the hash alone skips nulls
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"), row_hash.alias("row_hash"))
    prints = work_table(fingerprints(rows, words_per_shingle, keep=["row_hash"]), "simhash-rows")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_hash")).alias("first")
    distinct = work_table(prints.groupBy("bits").agg(first), "simhash-distinct")
    reached = connected_components(near_links(distinct, distance)).withColumnRenamed("node", "bits")
    kept = distinct.join(reached, "bits", "left").groupBy(F.coalesce("component", "bits")).agg(F.min("first").alias("first")) \
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.row_hash").alias("kept_hash"))
    same = (F.col("row_hash") == F.col("kept_hash")) & F.col("doc_id").cast("long").eqNullSafe(F.col("kept_id"))
    return rows.join(kept, same, "left_semi").select("document.*").distinct()


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, so that one text of each group can be kept."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
