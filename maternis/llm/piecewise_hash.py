"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over seven bytes ends a chunk wherever its low bits are zero, so
chunk boundaries move with the content.  Every chunk gives one character of a
signature.  The block size is a power of two above 1/64 of the length, doubled
until a signature has at most 64 characters; a fingerprint holds the signatures of that size and of
twice that size, so texts whose lengths differ by up to a factor of two still
have a size in common.  Two signatures of one block size are compared by the
edit distance with insertions and deletions, computed for many pairs at once.

A fingerprint reads ``block size:signature:signature at twice the size``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maternis.llm.work import full_text, read_table, work_table

LONGEST = 64
#: Signatures must share a run of this many characters to count as alike at all.
COMMON_RUN = 7
SMALLEST_BLOCK = 4
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
#: The rolling multiplier and its second and third power modulo 2^32.
ROLL, ROLL_2, ROLL_3 = (np.uint32(pow(0x2C9277B5, i, 2**32)) for i in (1, 2, 3))
SPREAD = np.uint32(0x9E3779B1)
CHUNK = 0x5851F42D4C957F2D
PAIRS_AT_ONCE = 4096


class Powers:
    """Powers of the odd chunk multiplier and of its inverse modulo 2^64, grown as texts need them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def grown(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            series = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])
            self.up, self.down = series(CHUNK), series(pow(CHUNK, -1, 2**64))
        return self.up, self.down


POWERS = Powers()


def rolling(data: np.ndarray) -> np.ndarray:
    """Hash of the seven bytes that end at each position (fewer at the start)."""
    shifted = lambda a, by: np.concatenate([np.zeros(min(by, len(a)), a.dtype), a[:-by]])
    x = data.astype(np.uint32) + np.uint32(1)
    two = x * ROLL + shifted(x, 1)
    four = two * ROLL_2 + shifted(two, 2)
    seven = four * ROLL_3 + shifted(two * ROLL + shifted(x, 2), 4)
    seven ^= seven >> np.uint32(15)
    return (seven * SPREAD) >> np.uint32(7)


def signature(data: np.ndarray, weighted: np.ndarray, ends: np.ndarray) -> str:
    """One character per chunk; ``ends`` holds the last position of every closed chunk."""
    starts = np.concatenate([[0], ends + 1]).astype(np.int64)
    if starts[-1] == len(data):
        starts = starts[:-1]
    sums = np.add.reduceat(weighted, starts) * POWERS.down[starts]
    sums ^= sums >> np.uint64(29)
    return ALPHABET[(sums * np.uint64(CHUNK)) >> np.uint64(58)].tobytes().decode()


def fingerprint(text: bytes) -> str:
    """Fingerprint of a whole text; the empty text gives two empty signatures."""
    if not text:
        return f"{SMALLEST_BLOCK}::"
    data = np.frombuffer(text, np.uint8)
    hashes = rolling(data)
    up, _ = POWERS.grown(len(data) + 1)
    weighted = (data.astype(np.uint64) + np.uint64(1)) * up[:len(data)]
    block = max(SMALLEST_BLOCK, 1 << (len(data) // LONGEST).bit_length())
    ends = np.flatnonzero((hashes & np.uint32(block - 1)) == 0)
    while len(ends) >= LONGEST:
        block *= 2
        ends = ends[(hashes[ends] & np.uint32(block - 1)) == 0]
    wider = ends[(hashes[ends] & np.uint32(2 * block - 1)) == 0]
    return f"{block}:{signature(data, weighted, ends)}:{signature(data, weighted, wider)}"


def as_matrix(signatures: list[str]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(s) for s in signatures])
    return np.frombuffer("".join(s.ljust(LONGEST, "\0") for s in signatures).encode(), np.uint8).reshape(-1, LONGEST), lengths


def similarities(left: list[str], right: list[str]) -> np.ndarray:
    """1 - edit distance / total length of each pair of signatures; 0 without a common run.

    The longest common subsequence comes from one 64-bit word per pair, whose
    bits stand for the characters of the left signature.
    """
    a, n = as_matrix(left)
    b, m = as_matrix(right)
    one = np.uint64(1)
    places = np.zeros((len(left), 256), np.uint64)
    rows = np.arange(len(left))
    for i in range(LONGEST):
        places[rows, a[:, i]] |= one << np.uint64(i)
    places[:, 0] = 0
    common = np.full(len(left), ~np.uint64(0))
    need = np.minimum(COMMON_RUN, np.minimum(n, m))
    runs, longest = np.zeros((COMMON_RUN, len(left)), np.uint64), np.zeros(len(left), np.int64)
    for j in range(LONGEST):
        match = places[rows, b[:, j]]
        hit = common & match
        common = np.where(match > 0, (common + hit) | (common - hit), common)
        runs = np.concatenate([match[None], match & (runs[:-1] << one)])
        longest = np.maximum(longest, (runs > 0).sum(0))
    total = n + m
    score = 2 * np.bitwise_count(~common).astype(float) / np.maximum(total, 1)
    return np.where(total == 0, 1.0, np.where((longest >= need) & (need > 0), score, 0.0))


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """Likeness of fingerprints from 0 to 1: the best over the block sizes that both hold; equal ones give 1."""
    best = np.zeros(len(left))
    jobs: list[tuple[int, str, str]] = []
    for i, (x, y) in enumerate(zip(left, right)):
        if x == y:
            best[i] = 1.0
            continue
        (p, *xs), (q, *ys) = x.split(":"), y.split(":")
        sizes = {int(q): ys[0], 2 * int(q): ys[1]}
        jobs += [(i, s, sizes[size]) for size, s in ((int(p), xs[0]), (2 * int(p), xs[1])) if size in sizes]
    for at in range(0, len(jobs), PAIRS_AT_ONCE):
        index, xs, ys = zip(*jobs[at:at + PAIRS_AT_ONCE])
        np.maximum.at(best, list(index), similarities(list(xs), list(ys)))
    return best


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of the following text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


COLUMNS = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
           "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}
SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string," \
         " near_edited double, near_next double"


def compared(ids: list[int], texts: list[str], following: list[str], prints: list[str], next_prints: list[str]) -> dict:
    changed = [edited(a, b).encode() for a, b in zip(texts, following)]
    changed_prints = [fingerprint(c) for c in changed]
    values = (ids, [len(t) for t in texts], [hashlib.sha256(c).hexdigest() for c in changed], prints, changed_prints,
              likeness(prints, changed_prints), likeness(prints, next_prints))
    return {name: pa.array(v, kind) for (name, kind), v in zip(COLUMNS.items(), values)}


def fingerprint_against_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and compare it with its edited form and with the next document.

    Documents are ordered by descending ``doc_id`` (null last; rows with equal ids
    by a hash of their text), and the first follows the last.  Tasks read ranges
    of that order.  The last document of a range needs the first of the next
    range: only these, two per task, are matched in a second step.  Null texts
    are empty.  One row per input row; other columns are not read.
    """
    slim = docs.select(F.col("doc_id").cast("long"), full_text().alias("text"))
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        edge = lambda kind, i, text: pa.RecordBatch.from_pydict(
            {n: pa.array([i if n == "doc_id" else None], k) for n, k in COLUMNS.items()}
            | {"part": pa.array([part], pa.int32()), "edge": pa.array([kind]), "text": pa.array([text])})
        held: tuple[list[int], list[str], list[str]] = ([], [], [])
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            if not held[0]:
                yield edge("first", ids[0], texts[0])
            prints = held[2] + [fingerprint(t.encode()) for t in texts]
            ids, texts = held[0] + ids, held[1] + texts
            done = len(ids) - 1
            if done:
                yield pa.RecordBatch.from_pydict(
                    compared(ids[:-1], texts[:-1], texts[1:], prints[:-1], prints[1:])
                    | {"part": pa.nulls(done, pa.int32()), "edge": pa.nulls(done, pa.string()), "text": pa.nulls(done, pa.string())})
            held = (ids[-1:], texts[-1:], prints[-1:])
        if held[0]:
            yield edge("last", held[0][0], held[1][0])

    def closed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, following = batch["text"].to_pylist(), batch["following"].to_pylist()
            prints = [[fingerprint(t.encode()) for t in column] for column in (texts, following)]
            yield pa.RecordBatch.from_pydict(compared(batch["doc_id"].to_pylist(), texts, following, *prints))

    found = work_table(slim.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        ranges, SCHEMA + ", part int, edge string, text string"), "fingerprints")
    first, last = (found.where(F.col("edge") == kind) for kind in ("first", "last"))
    parts = first.select("part")  # one number per task
    following = parts.select("part", F.coalesce(
        F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy(F.lit(0)))).alias("next_part"))
    pairs = last.select("doc_id", "text", "part").join(following, "part").join(
        first.select(F.col("part").alias("next_part"), F.col("text").alias("following")), "next_part")
    return found.where(F.col("edge").isNull()).select(*COLUMNS).unionByName(
        pairs.select("doc_id", "text", "following").mapInArrow(closed, SCHEMA))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, with its likeness to a half-edited copy and to its neighbour."""
    return fingerprint_against_next(read_table(spark, folder, "documents"))
