"""Token counts of whole documents, counting the pieces of each distinct pre-token once.

1. Each Arrow batch of documents becomes one *block*: the block's distinct
   pre-tokens and, per document, which of them it holds and how often.
2. The pre-tokens of all blocks are sorted by text, so equal ones are neighbours;
   each distinct one is split into pieces once and only its number of pieces is kept.
3. The numbers return to their blocks, where they are multiplied with the
   documents' frequencies and summed.

No token ids are kept and no text is shuffled.  A very common pre-token is one
row per block, however often it occurs.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from maternis.llm.bpe import Splitter, ship_tokenizer
from maternis.llm.work import full_text, read_table, work_table

TOKEN_LIMIT = 2048
WORDS_AT_ONCE = 20_000


class PreTokens:
    """Cuts texts as a ``tokenizers`` file with NFC, lower case and a ``Split`` pattern does."""

    def __init__(self, definition: dict) -> None:
        steps = definition["pre_tokenizer"]["pretokenizers"]
        names = [n["type"] for n in definition["normalizer"]["normalizers"]]
        if names != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
            raise ValueError("this tokenizer normalizes or splits texts in another way")
        self.words = Splitter(steps[0]["pattern"]["Regex"])
        specials = sorted((t["content"] for t in definition["added_tokens"]), key=len, reverse=True)
        self.specials = re.compile("|".join(map(re.escape, specials)) or r"(?!)")

    def frequencies(self, text: str) -> tuple[Counter[str], int]:
        """How often each pre-token occurs, and the number of special tokens written out in the text."""
        parts = self.specials.split(text)
        found: Counter[str] = Counter()
        for part in parts:
            # a capital sigma has one lower-case form here, wherever it stands
            found.update(self.words.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()))
        return found, len(parts) - 1


def definition_of(file_name: str) -> dict:
    with open(SparkFiles.get(file_name), encoding="utf-8") as f:
        return json.load(f)


@functools.cache
def pre_tokens(file_name: str) -> PreTokens:
    return PreTokens(definition_of(file_name))


@functools.cache
def piece_model(file_name: str) -> Tokenizer:
    """The tokenizer without the steps that pre-tokens have already been through."""
    definition = definition_of(file_name)
    steps = definition["pre_tokenizer"]["pretokenizers"]
    definition |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": steps[-1], "truncation": None, "padding": None}
    return Tokenizer.from_str(json.dumps(definition))


def packed(values: np.ndarray | list[int]) -> bytes:
    """Compressed differences of 32-bit integers, byte by byte: small steps take about one byte."""
    steps = np.diff(np.asarray(values, "<i4"), prepend=np.int32(0)).astype("<i4")
    return zlib.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<i4").ravel(), dtype="<i4")


def as_blocks(docs: DataFrame, file_name: str) -> DataFrame:
    """One row per batch of documents: ids, sizes, distinct pre-tokens and packed frequencies."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = pre_tokens(file_name)
        for batch in batches:
            if not batch.num_rows:
                continue
            index: dict[str, int] = {}
            sizes, specials, held, at, times = [], [], [], [], []
            for text in batch["text"]:
                text = text.as_py()
                found, extra = cut.frequencies(text)
                sizes.append(len(text.encode()))
                specials.append(extra)
                held.append(len(found))
                at += [index.setdefault(word, len(index)) for word in found]
                times += found.values()
            order = np.lexsort((at, np.repeat(np.arange(len(held)), held)))  # each document's words in block order
            at, times = np.array(at, "<i4")[order], np.array(times, "<i4")[order]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([uuid.uuid4().hex]), "doc_ids": pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                "sizes": pa.array([sizes], pa.list_(pa.int64())), "specials": pa.array([packed(specials)]),
                "held": pa.array([packed(held)]), "at": pa.array([packed(at)]), "times": pa.array([packed(times)]),
                "words": pa.array([list(index)], pa.list_(pa.string()))})

    return docs.select(F.col("doc_id").cast("long"), full_text().alias("text")).mapInArrow(
        rows, "block string, doc_ids array<long>, sizes array<long>, specials binary, held binary, at binary,"
              " times binary, words array<string>")


def count_pieces(words: DataFrame, file_name: str) -> DataFrame:
    """Number of pieces of each row's ``word``; rows come sorted, so a distinct word is split once."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, last, last_n = piece_model(file_name), None, 0
        for batch in batches:
            runs = pc.run_end_encode(batch["word"])
            distinct = runs.values.to_pylist()
            counts = []
            for i in range(0, len(distinct), WORDS_AT_ONCE):
                part = distinct[i:i + WORDS_AT_ONCE]
                known = part[0] == last
                counts += [last_n] * known + [len(e) for e in model.encode_batch_fast(part[known:], add_special_tokens=False)]
                last, last_n = part[-1], counts[-1]
            lengths = np.diff(np.asarray(runs.run_ends), prepend=0)
            yield pa.RecordBatch.from_pydict({"block": batch["block"], "place": batch["place"],
                                              "pieces": pa.array(np.repeat(np.asarray(counts, "i4"), lengths))})

    return words.mapInArrow(rows, "block string, place int, pieces int")


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of each whole text.

    One row per input row, repeated ids included; null and empty texts have no
    tokens.  Special strings written out in a text count as one token each.
    Other columns of ``docs`` are not read.
    """
    name = ship_tokenizer(docs.sparkSession, tokenizer_path)
    blocks = work_table(as_blocks(docs, name), "token-blocks")
    words = blocks.select("block", F.posexplode("words").alias("place", "word"))
    pieces = count_pieces(words.repartition("word").sortWithinPartitions("word"), name)
    by_block = pieces.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "pieces"))).alias("found")) \
        .select("block", F.col("found.pieces").alias("pieces"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = lambda name: batch[name][row].as_py()
                held, at, times = (unpacked(value(c)) for c in ("held", "at", "times"))
                pieces = np.asarray(batch["pieces"][row].values if batch["pieces"][row].is_valid else [], "i8")
                sums_so_far = np.concatenate([[0], np.cumsum(pieces[at] * times)])
                ends = np.cumsum(held)
                tokens = sums_so_far[ends] - sums_so_far[ends - held] + unpacked(value("specials"))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(value("doc_ids"), pa.int64()), "n_bytes": pa.array(value("sizes"), pa.int64()),
                    "n_tokens": pa.array(tokens, pa.int64()), "over_limit": pa.array(tokens > limit)})

    return blocks.drop("words").join(by_block, "block", "left").mapInArrow(
        sums, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def count_document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, to budget training runs and find texts over the context length."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, folder, "documents"), path)
