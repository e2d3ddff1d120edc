"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a 200-byte string that also starts elsewhere is removed.

*Finding candidates.*  Each 200-byte window has an anchor: its 32-byte piece with
the smallest hash.  Equal windows have equal anchors at the same place, so only
windows with a repeated anchor can repeat.  Neighbouring windows mostly share
their anchor; such a run is one row with a hash of the anchor and one of all bytes
the run covers.  Runs whose bytes occur again as a whole are settled by these
hashes.

*Sorting suffixes.*  What remains are runs that agree around the anchor and differ
further out.  One of each kind is sent with its bytes, and all their suffixes are
merge-sorted.  Two suffixes are compared by a binary search for the length they
have in common, using polynomial hashes of all prefixes, so a comparison takes a
logarithmic number of steps.  Neighbours in this order with 200 bytes in common
repeat each other; their bytes are compared to rule out hash collisions.

Anchors that very many runs share are sorted in slices.  The distinct windows of
the slices are then matched by hash, which Spark combines before the exchange.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.llm.work import full_text, read_table, work_table

LENGTH = 200
ANCHOR = 32
#: Distinct runs with one anchor that are sorted together.
SLICE = 10_000
#: Suffixes sorted, and windows compared, at once.
SUFFIXES_AT_ONCE = 400_000
WINDOWS_AT_ONCE = 50_000
MULTIPLIER = 0x5851F42D4C957F2D
PLACE_BITS = np.uint64(24)
PLACES = np.uint64((1 << 24) - 1)


class PrefixHashes:
    """Polynomial hashes modulo 2^64 of all prefixes of a byte string, for the hash of any part of it."""

    inverse = np.ones(1, np.uint64)
    powers = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if len(PrefixHashes.powers) <= len(data):
            series = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(2 * len(data), base, np.uint64)])
            PrefixHashes.powers, PrefixHashes.inverse = series(MULTIPLIER), series(pow(MULTIPLIER, -1, 2**64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]

    def of_all(self, length: int) -> np.ndarray:
        """Hashes of all parts of one length, in order of their start."""
        return (self.sums[length:] - self.sums[:-length]) * self.inverse[:len(self.sums) - length]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def anchored_runs(data: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: hashes of anchor and of covered bytes, first window, windows, anchor's offset."""
    n_windows = len(data) - length + 1
    hashes = PrefixHashes(data)
    pieces = mixed(hashes.of_all(anchor))
    span = length - anchor + 1
    starts = []
    for base in range(0, n_windows, int(PLACES) // 2):  # places fit into the low bits
        here = pieces[base:base + int(PLACES) // 2 + span - 1]
        ranked = here >> PLACE_BITS << PLACE_BITS | np.arange(len(here), dtype=np.uint64)
        blocks = np.r_[ranked, np.full(-len(ranked) % span, ~np.uint64(0))].reshape(-1, span)
        ahead = np.minimum.accumulate(blocks, 1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        n = len(here) - span + 1
        starts.append(base + (np.minimum(behind[:n], ahead[span - 1:span - 1 + n]) & PLACES).astype(np.int64))
    place = np.concatenate(starts)
    first = np.r_[0, np.flatnonzero(place[1:] != place[:-1]) + 1]
    count = np.diff(first, append=n_windows)
    lead = place[first] - first
    whole = mixed(hashes.of(first, count - 1 + length) ^ (lead.astype(np.uint64) << np.uint64(32)))
    return {"anchor": pieces[place[first]].view(np.int64), "whole": whole.view(np.int64), "first": first, "count": count, "lead": lead}


def runs_of(texts: DataFrame) -> DataFrame:
    """All runs of all texts, with the text's ``key``."""

    types = {"anchor": pa.int64(), "whole": pa.int64(), "first": pa.int64(), "count": pa.int32(), "lead": pa.int32()}

    def as_batch(held: list[tuple[int, dict[str, np.ndarray]]]) -> pa.RecordBatch:
        keys = np.repeat([key for key, _ in held], [len(found["first"]) for _, found in held])
        return pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.int64())} | {
            c: pa.array(np.concatenate([found[c] for _, found in held]).astype(t.to_pandas_dtype()), t) for c, t in types.items()})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (np.frombuffer(text.as_py().encode(), np.uint8) for text in batch["text"])
            held = [(key, anchored_runs(data)) for key, data in zip(batch["key"].to_pylist(), texts) if len(data) >= LENGTH]
            if held:
                yield as_batch(held)

    return texts.mapInArrow(rows, "key long, anchor long, whole long, first long, count int, lead int")


class SuffixSorter:
    """Sorts suffixes of a byte string, as far as ``length`` bytes, by comparing hashes."""

    def __init__(self, data: np.ndarray, length: int = LENGTH) -> None:
        self.data, self.length, self.hashes = np.r_[data, np.zeros(1, np.uint8)], length, PrefixHashes(data)
        self.steps = [1 << i for i in reversed(range(length.bit_length()))]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length that suffixes have in common, ``length`` at most, by binary search."""
        same = np.zeros(len(a), np.int64)
        for step in self.steps:
            fits = np.minimum(step, self.length - same)
            same += np.where(self.hashes.of(a + same, fits) == self.hashes.of(b + same, fits), fits, 0)
        return same

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.hashes.of(a, self.length) == self.hashes.of(b, self.length)

    def before(self, a: np.ndarray, b: np.ndarray, or_same: np.ndarray) -> np.ndarray:
        first = or_same.copy()
        for start in range(0, len(a), WINDOWS_AT_ONCE):
            differ = start + np.flatnonzero(~self.equal(a[start:start + WINDOWS_AT_ONCE], b[start:start + WINDOWS_AT_ONCE]))
            one, other = a[differ], b[differ]
            same = self.common(one, other)
            first[differ] = self.data[one + same] < self.data[other + same]
        return first

    def sort(self, suffixes: np.ndarray, groups: np.ndarray, least: int = 2) -> np.ndarray:
        """Merge sort within groups of at least ``least``, all merges of one level at once; ``groups`` is in order."""
        start = np.flatnonzero(np.diff(groups, prepend=-1))
        size = np.diff(start, append=len(groups))
        base, size = np.repeat(start, size), np.repeat(np.where(size < least, 0, size), size)
        suffixes, run = suffixes.copy(), 1
        while len(active := np.flatnonzero(size > run)):
            at = active - base[active]
            mine = at // run
            low = np.minimum((mine ^ 1) * run, size[active])
            end = np.minimum(low + run, size[active])
            other, left = low.copy(), mine % 2 == 0
            while len(open_ := np.flatnonzero(low < end)):  # place of each suffix in the run beside its own
                middle = (low[open_] + end[open_]) // 2
                smaller = self.before(suffixes[base[active[open_]] + middle], suffixes[active[open_]], ~left[open_])
                low[open_] = np.where(smaller, middle + 1, low[open_])
                end[open_] = np.where(smaller, end[open_], middle)
            merged = base[active] + mine // 2 * 2 * run + at % run + low - other
            suffixes[merged] = suffixes[active]
            run *= 2
        return suffixes

    def repeated(self, suffixes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Starts, among ``suffixes``, of strings of ``length`` bytes that occur twice in their group."""
        order = self.sort(suffixes, groups, least=3)  # two suffixes are neighbours in any order
        near = np.flatnonzero(groups[1:] == groups[:-1])
        near = near[self.equal(order[near], order[near + 1])]
        windows = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        sure = [near[i:i + WINDOWS_AT_ONCE][(windows[order[part]] == windows[order[part + 1]]).all(1)]
                for i in range(0, len(near), WINDOWS_AT_ONCE) for part in [near[i:i + WINDOWS_AT_ONCE]]]
        pairs = np.concatenate([*sure, np.zeros(0, np.int64)])
        return np.unique(np.r_[order[pairs], order[pairs + 1]])


def sort_runs(runs: DataFrame) -> DataFrame:
    """Repeated stretches of runs that share an anchor: ``key``, ``start``, ``end``.

    For anchors cut into slices, ``window`` holds the hash of each distinct window
    as well; ``key`` is then null if the window is settled.
    """
    schema = pa.schema({"key": pa.int64(), "start": pa.int64(), "end": pa.int64(), "window": pa.int64()})

    def solved(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        data = np.frombuffer(b"".join(r["bytes"] for r in rows), np.uint8)
        offset = np.cumsum([0, *(len(r["bytes"]) for r in rows)])[:-1]
        counts = np.array([r["count"] for r in rows])
        row = np.repeat(np.arange(len(rows)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        bucket = np.cumsum([0, *((a["anchor"], a["slice"]) != (b["anchor"], b["slice"]) for a, b in zip(rows, rows[1:]))])
        # equal windows have their anchor at the same offset
        groups = bucket[row] * 2 * LENGTH + np.array([r["lead"] for r in rows])[row] - within + LENGTH
        order = np.argsort(groups, kind="stable")
        sorter, starts = SuffixSorter(data), offset[row] + within
        twice = np.isin(starts, sorter.repeated(starts[order], groups[order]))
        out = []
        for i, places in enumerate(np.split(np.flatnonzero(twice), np.searchsorted(np.flatnonzero(twice), np.cumsum(counts)[:-1]))):
            if len(places) and rows[i]["copies"] == 1:  # every repeated window holds the anchor: they form one stretch
                first = rows[i]["first"]
                out.append((rows[i]["key"], first + int(within[places[0]]), first + int(within[places[-1]]) + LENGTH, None))
        many = np.array([r["slices"] > 1 for r in rows])[row]
        if many.any():
            at = np.flatnonzero(many)
            hashes = mixed(sorter.hashes.of(starts[at], LENGTH))
            _, one = np.unique(hashes ^ mixed(bucket[row[at]].astype(np.uint64) + np.uint64(1)), return_index=True)
            for h, i in zip(hashes[one].view(np.int64).tolist(), at[one].tolist()):  # once for each slice
                r, place = rows[row[i]], rows[row[i]]["first"] + int(within[i])
                settled = twice[i] or r["copies"] > 1
                out.append((None if settled else r["key"], place, place + LENGTH, h))
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in out], schema=schema)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        suffixes = 0
        for batch in batches:
            for r in batch.to_pylist():
                if suffixes > SUFFIXES_AT_ONCE and (r["anchor"], r["slice"]) != (rows[-1]["anchor"], rows[-1]["slice"]):
                    yield from solved(rows)
                    rows, suffixes = [], 0
                rows.append(r)
                suffixes += r["count"]
        if rows:
            yield from solved(rows)

    return runs.repartition("anchor", "slice").sortWithinPartitions("anchor", "slice").mapInArrow(
        buckets, "key long, start long, end long, window long")


def with_bytes(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the bytes that each run covers."""
    columns = [c for c in runs.columns if c != "key"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text, wanted in zip(*(batch[c].to_pylist() for c in ("key", "text", "runs"))):
                data = text.encode()
                out += [r | {"key": key, "bytes": data[r["first"]:r["first"] + r["count"] - 1 + LENGTH]} for r in wanted]
            yield pa.RecordBatch.from_pylist(out, schema=target)

    wanted = runs.groupBy("key").agg(F.collect_list(F.struct(*columns)).alias("runs"))
    kinds = {"bigint": pa.int64(), "int": pa.int32()}
    target = pa.schema({name: kinds[kind] for name, kind in runs.dtypes} | {"bytes": pa.binary()})
    return texts.dropDuplicates(["key"]).join(wanted, "key").select("key", "text", "runs").mapInArrow(
        cut, ", ".join(f"`{name}` {kind}" for name, kind in runs.dtypes) + ", bytes binary")


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """``key``, ``start`` and ``end`` of stretches of bytes that occur elsewhere; they may overlap."""
    runs = runs_of(texts)
    # written before the join, so that Spark can split the runs of a very common anchor
    shared = work_table(runs.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
        .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("differ")), "shared-anchors")
    candidates = work_table(runs.join(shared, "anchor"), "repeated-anchors")
    stretch = ["key", F.col("first").alias("start"), (F.col("first") + F.col("count") - 1 + LENGTH).alias("end")]
    mixed_runs = candidates.where("differ")
    kinds = work_table(mixed_runs.groupBy("anchor", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "first", "count", "lead")).alias("one"))
        .select("anchor", "whole", "copies", "one.*"), "run-kinds")
    slices = kinds.groupBy("anchor").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices"))
    sliced = kinds.join(slices, "anchor").withColumn("slice", F.pmod("whole", "slices").cast("int")).drop("whole")
    found = work_table(sort_runs(with_bytes(sliced, texts)), "sorted-suffixes")
    across = found.where("window is not null").groupBy("window").agg(
        F.count("*").alias("n"), F.collect_list(F.when(F.col("key").isNotNull(), F.struct("key", "start", "end"))).alias("open")) \
        .where("n > 1").select(F.explode("open").alias("w")).select("w.*")
    return candidates.where("not differ").select(*stretch) \
        .union(mixed_runs.join(kinds.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"]).select(*stretch)) \
        .union(found.where("window is null").select("key", "start", "end")).union(across)


def remove_repeated_substrings(docs: DataFrame) -> DataFrame:
    """``document`` (a struct of all columns of ``docs``), ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Texts are UTF-8 bytes, and what is kept may end inside a character.  Null texts
    are empty; texts below 200 bytes stay whole.  Every row counts as a text of its
    own, so equal rows remove each other.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("document"), full_text().alias("text")) \
        .withColumn("key", F.xxhash64("document.doc_id", "text"))
    stretches = repeated_stretches(keyed.select("key", "text")).groupBy("key") \
        .agg(F.collect_list(F.struct("start", "end")).alias("stretches"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(texts, found):
        import pandas as pd

        rows = []
        for text, stretches in zip(texts, found):
            data, kept, spans, at = text.encode(), [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in (stretches if stretches is not None else [])):
                if start > at or not spans:
                    kept.append(data[at:start])
                    spans += 1
                at = max(at, end)
            kept = b"".join([*kept, data[at:]])
            rows.append((kept, len(data), len(data) - len(kept), spans))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return keyed.join(stretches, "key", "left").select("document", remove("text", "stretches").alias("r")).select("document", "r.*")


def remove_repeated_document_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and spans removed from every document as repeated text, and a digest of what is left."""
    return remove_repeated_substrings(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        F.col("document.doc_id").cast("long").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
