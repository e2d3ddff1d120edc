"""Web archives in WARC files with a two-level capture index.

*Writing.*  Each task writes one file of gzip members, one per record, to the shared
checkpoint folder.  A payload seen before is written as a revisit record, which keeps the
HTTP headers and names the record that holds the payload.

*Index.*  Captures are sorted by their URL with the host reversed, so a site's pages
stand together, and written in compressed blocks.  A sparse directory holds only
the first and last key of each block with its place.  A lookup searches the
directory by bisection, reads the blocks that can hold the key, and then just the
bytes of the records found there.

Files are written and read through ``pyarrow.fs``, so the shared folder may lie in
any store that it supports.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.llm.work import read_table, shared_folder, work_table

#: Smaller payloads are always stored again.
SMALLEST_REVISIT = 1000
CAPTURES_PER_BLOCK = 3000
#: Records are read in groups of this many bytes of one file.
READ_BYTES = 64 << 20
GZIP = 31
END = b"\r\n\r\n"
#: A line of an index block.
CAPTURE = ("url_key", "file", "offset", "length")


def url_key(url: str | None) -> str:
    """The URL with its host reversed and without scheme: ``http://www.example.com/a`` -> ``com,example,www)/a``."""
    url = url or ""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:  # not a URL; it is its own key
        return url
    port = parts.netloc.rpartition("@")[2].partition(":")[2]
    return ",".join(reversed(host.split("."))) + f":{port}" * bool(port) + ")" + parts.path + f"?{parts.query}" * bool(parts.query)


def record_id(page_id: int | None) -> str:
    """A page's record id; its low 64 bits are the page id."""
    return f"<{uuid.UUID(int=(page_id & (1 << 64) - 1) if page_id is not None else 1 << 64).urn}>"


def page_of(record: str) -> int | None:
    value = uuid.UUID(record.strip("<>")).int
    return None if value >> 64 else value - (value >> 63 << 64)


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id), "WARC-Date": date,
        "WARC-Target-URI": target, "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": record_id(refers_to),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items())]).encode() + END + block + END


def read_record(data: bytes) -> dict:
    """What a record says of its page; ``payload`` is None for a revisit."""
    head, _, rest = data.partition(END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(END)
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": page_of(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
            "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex() if revisit
            else hashlib.sha1(payload).hexdigest(),
            "refers_to": page_of(fields["WARC-Refers-To"]) if revisit else None, "payload": None if revisit else payload}


def compressed(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(data) + packer.flush()


def store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder, which exists afterwards."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return system, path


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to``: of equal payloads, all refer to the page with the largest id."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digested = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    # written before the join, so that Spark can split the copies of a very common payload
    repeated = work_table(digested.where(F.octet_length("payload") >= SMALLEST_REVISIT).groupBy("digest")
                          .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    return digested.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write all pages to WARC files in ``folder``; returns the captures: ``url_key``, ``file``, ``offset``, ``length``.

    A repeated task writes a file of its own, and only the files of finished tasks
    are named in the result.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = store(folder)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                rows = []
                for page in batch.to_pylist():
                    data = compressed(warc_record(page["page_id"], page["url"], page["payload"], page["refers_to"], date))
                    out = out or system.open_output_stream(f"{path}/{name}", compression=None)
                    out.write(data)
                    rows.append({"url_key": url_key(page["url"]), "file": name, "offset": offset, "length": len(data)})
                    offset += len(data)
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    {"url_key": pa.string(), "file": pa.string(), "offset": pa.int64(), "length": pa.int64()}))
        finally:
            if out:
                out.close()

    return work_table(with_revisits(pages).mapInArrow(write, "url_key string, file string, offset long, length long"), "captures")


def write_index(captures: DataFrame, folder: str) -> str:
    """Write sorted blocks of captures to ``folder``; returns the folder of the block directory."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = store(folder)
        name, offset, out, held = f"{uuid.uuid4().hex}.idx.gz", 0, None, []

        def block(rows: list[dict]) -> dict:
            nonlocal offset, out
            data = compressed("\n".join(json.dumps([r[c] for c in CAPTURE]) for r in rows).encode())
            out = out or system.open_output_stream(f"{path}/{name}", compression=None)
            out.write(data)
            offset += len(data)
            return {"first": rows[0]["url_key"], "last": rows[-1]["url_key"], "file": name, "offset": offset - len(data), "length": len(data)}

        schema = pa.schema({"first": pa.string(), "last": pa.string(), "file": pa.string(), "offset": pa.int64(), "length": pa.int64()})
        try:
            for batch in batches:
                held += batch.to_pylist()
                while len(held) >= CAPTURES_PER_BLOCK:
                    yield pa.RecordBatch.from_pylist([block(held[:CAPTURES_PER_BLOCK])], schema=schema)
                    held = held[CAPTURES_PER_BLOCK:]
            if held:
                yield pa.RecordBatch.from_pylist([block(held)], schema=schema)
        finally:
            if out:
                out.close()

    order = ["url_key", "file", "offset"]
    directory = shared_folder(captures.sparkSession, "block-directory")
    captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "first string, last string, file string, offset long, length long").write.parquet(directory)
    return directory


def find_captures(urls: DataFrame, folder: str, directory: str) -> DataFrame:
    """``file``, ``offset`` and ``length`` of all captures of the distinct URLs in the column ``url``.

    Keys are looked up in order, so a task reads only the part of the block directory around its own keys.
    """
    # one row per file of the directory: the range of keys it covers
    parts = urls.sparkSession.read.parquet(directory).groupBy(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("part")) \
        .agg(F.min("first").alias("first"), F.max("last").alias("last")).collect()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"key": pa.array([url_key(u) for u in batch["url"].to_pylist()], pa.string())})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(directory)
        for batch in batches:
            wanted = batch["key"].to_pylist()
            if not wanted:
                continue
            low, high = wanted[0], wanted[-1]
            around = (pc.field("last") >= low) & (pc.field("first") <= high)
            near = [pq.read_table(f"{path}/{p['part']}", filesystem=system, filters=around)
                    for p in parts if p["first"] <= high and p["last"] >= low]
            if not near:
                continue
            known = pa.concat_tables(near).sort_by([("first", "ascending"), ("last", "ascending")]).to_pydict()
            rows = []
            for key in wanted:
                for i in range(bisect_left(known["last"], key), bisect_right(known["first"], key)):
                    rows.append({"key": key} | {c: known[c][i] for c in ("file", "offset", "length")})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                {"key": pa.string(), "file": pa.string(), "offset": pa.int64(), "length": pa.int64()}))

    places = pa.schema({"file": pa.string(), "offset": pa.int64(), "length": pa.int64()})

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = store(folder)
        rows = (r for batch in batches for r in batch.to_pylist())
        for (name, offset, length), wanted in groupby(rows, lambda r: (r["file"], r["offset"], r["length"])):
            with system.open_input_file(f"{path}/{name}") as file:
                lines = zlib.decompress(file.read_at(length, offset), GZIP).splitlines()
            keys = {r["key"] for r in wanted}
            hits = [dict(zip(CAPTURE, c)) for c in map(json.loads, lines) if c[0] in keys]
            yield pa.RecordBatch.from_pylist(hits, schema=places)

    place = ["file", "offset", "length"]
    ordered = urls.select("url").mapInArrow(keys, "key string").distinct().repartitionByRange("key").sortWithinPartitions("key")
    return ordered.mapInArrow(blocks, "key string, file string, offset long, length long").distinct() \
        .repartition(*place).sortWithinPartitions(*place).mapInArrow(captures, "file string, offset long, length long")


def read_captures(captures: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """The records at the given places, each read by its range of bytes."""
    types = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(),
             "refers_to": pa.int64()} | ({"payload": pa.binary()} if with_payload else {})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = store(folder)
        for batch in batches:
            for name, places in groupby(batch.to_pylist(), lambda r: r["file"]):
                with system.open_input_file(f"{path}/{name}") as file:
                    records = [read_record(zlib.decompress(file.read_at(r["length"], r["offset"]), GZIP)) for r in places]
                yield pa.RecordBatch.from_pylist([{c: r[c] for c in types} for r in records], schema=pa.schema(types))

    near = F.floor(F.col("offset") / READ_BYTES)
    return captures.repartition("file", near).sortWithinPartitions("file", "offset").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * with_payload)


def archive_and_read_back(pages: DataFrame) -> DataFrame:
    """Write pages to WARC files, index them, and read the records of all their URLs back through the index.

    One row per input row.  A null html is an empty payload, a null url an empty
    one.  Rows that share the largest page id of equal payloads are all responses.
    Other columns are not read.
    """
    archive, index = (shared_folder(pages.sparkSession, label) for label in ("warc", "capture-index"))
    directory = write_index(write_archives(pages, archive), index)
    return read_captures(find_captures(pages, index, directory), archive)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives hold of every web page: size and digest of the payload, and where repeated payloads refer to."""
    return archive_and_read_back(read_table(spark, folder, "pages"))
