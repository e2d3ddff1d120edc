"""Byte-level BPE encoding and decoding of whole documents.

A text is cut into short words by the tokenizer's split pattern.  A word is
merged over one contiguous array: the boundaries of its parts and, beside each
boundary, the rank of joining that part with the next one.  The array is
scanned for the smallest rank, that boundary is deleted, and the two
neighbouring ranks are refreshed, until no pair can be joined.  Words repeat, so
each task keeps the ids of the words it has met, packed as little-endian 32-bit
integers; a document's ids are then one join of byte strings.

The vocabulary comes from a public ``tokenizers`` JSON file with a ``ByteLevel``
pre-tokenizer, no normalizer and no prefix space.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import struct
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.llm.work import full_text, read_table

#: The split pattern of byte-level BPE vocabularies; letters first, as most words are.
BYTE_LEVEL_SPLIT = r" ?\p{L}+| ?\p{N}+|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words remembered by one task, and the longest word worth remembering.
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64
#: Unicode's White_Space property.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
NO_RANK = sys.maxsize


@functools.cache
def unicode_class(major: str, last: int) -> str:
    """Ranges of characters up to ``last``, for use inside brackets, of a general category such as ``L``."""
    members = [i for i in range(last + 1) if unicodedata.category(chr(i))[0] == major]
    edges = [i for i, code in enumerate(members) if not i or code != members[i - 1] + 1]
    return "".join(f"\\U{members[a]:08x}-\\U{members[b - 1]:08x}" for a, b in zip(edges, [*edges[1:], len(members)]))


def compiled(pattern: str, last: int) -> re.Pattern[str]:
    out, inside = [], False
    for piece in re.findall(r"\\p\{\w\}|\\[sS]|\\.|.", pattern, re.DOTALL):
        if piece in "[]":
            inside = piece == "["
        elif piece == "\\S":
            piece = f"[^{SPACES}]"
        elif piece == "\\s" or piece.startswith("\\p"):
            ranges = SPACES if piece == "\\s" else unicode_class(piece[3], last)
            piece = ranges if inside else f"[{ranges}]"
        out.append(piece)
    return re.compile("".join(out))


class Splitter:
    r"""A tokenizer's split pattern for :mod:`re`, with ``\p{..}`` and ``\s`` spelled out as ranges.

    Texts without characters beyond U+FFFF use shorter ranges, which match several times faster.
    """

    def __init__(self, pattern: str) -> None:
        self.narrow, self.wide = compiled(pattern, 0xFFFF), compiled(pattern, sys.maxunicode)
        self.beyond = re.compile("[\U00010000-\U0010ffff]")

    def findall(self, text: str) -> list[str]:
        return (self.wide if self.beyond.search(text) else self.narrow).findall(text)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe(dict):
    """Word -> packed ids; a missing word is merged on first use."""

    def __init__(self, definition: dict) -> None:
        super().__init__()
        symbols = byte_symbols()
        to_bytes = lambda token: bytes(symbols[c] for c in token)
        model = definition["model"]
        specials = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.ids = {to_bytes(token): i for token, i in model["vocab"].items() if token not in specials}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {to_bytes(a) + to_bytes(b): rank for rank, (a, b) in enumerate(pairs)}
        self.specials = specials
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")
        self.words = Splitter(BYTE_LEVEL_SPLIT)
        size = max([*self.ids.values(), *specials.values()]) + 1
        self.pieces = [b""] * size
        for piece, i in [*self.ids.items(), *((text.encode(), i) for text, i in specials.items())]:
            self.pieces[i] = piece

    def merge(self, word: bytes) -> list[bytes]:
        """Parts of one word after all merges; a pair's rank is that of the part it would make."""
        rank_of, bounds = self.ranks.get, list(range(len(word) + 1))
        ranks = [rank_of(word[i:i + 2], NO_RANK) for i in range(len(word) - 1)]
        while ranks and (least := min(ranks)) != NO_RANK:
            at = ranks.index(least)
            del bounds[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of(word[bounds[at]:bounds[at + 2]], NO_RANK)
            if at:
                ranks[at - 1] = rank_of(word[bounds[at - 1]:bounds[at + 1]], NO_RANK)
        return [word[a:b] for a, b in zip(bounds, bounds[1:])]

    def __missing__(self, word: str) -> bytes:
        ids = [self.ids[part] for part in self.merge(word.encode())]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, packed; special strings in the text become their own ids."""
        out, at = [], 0
        for found in self.special_pattern.finditer(text):
            out += map(self.__getitem__, self.words.findall(text[at:found.start()]))
            out.append(struct.pack("<I", self.specials[found[0]]))
            at = found.end()
        out += map(self.__getitem__, self.words.findall(text[at:] if at else text))
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """Text of packed ids, special ids included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


@functools.cache
def load_vocabulary(file_name: str) -> ByteBpe:
    with open(SparkFiles.get(file_name), encoding="utf-8") as f:
        return ByteBpe(json.load(f))


def ship_tokenizer(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to the executors; returns the name tasks open it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, keep_ids: bool = False) -> DataFrame:
    """Encode each text and decode its ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and, with
    ``keep_ids``, ``ids`` as packed little-endian 32-bit integers.  One row per
    input row, repeated ids included; null and empty texts have no tokens.
    Other columns of ``docs`` are not read.
    """
    name = ship_tokenizer(docs.sparkSession, tokenizer_path)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_vocabulary(name)
        for batch in batches:
            counts, id_hashes, text_hashes, kept = [], [], [], []
            for text in batch["text"]:
                packed = bpe.encode(text.as_py())
                counts.append(len(packed) // 4)
                id_hashes.append(hashlib.sha256(packed).hexdigest())
                text_hashes.append(hashlib.sha256(bpe.decode(packed).encode()).hexdigest())
                kept.append(packed if keep_ids else None)
            columns = {"doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64()),
                       "ids_sha256": pa.array(id_hashes, pa.string()), "decoded_sha256": pa.array(text_hashes, pa.string())}
            yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(kept, pa.binary())} if keep_ids else {}))

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), full_text().alias("text")).mapInArrow(rows, schema)


def encode_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document of the corpus."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_and_decode(read_table(spark, folder, "documents"), path)
