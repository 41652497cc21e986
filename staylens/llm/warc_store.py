"""Writing pages to WARC archives and reading them back.

The archive does not depend on partitioning or on the run: records are dealt
into shards by ranges of their id, chosen from exact byte counts, and sorted
within them; only rows with equal ids or without one are dealt over several
shards by a hash, when they are too large for one; a shard rolls over to a new file when its compressed size reaches
a limit; headers and digests are made anew from the content.

Files are written under temporary names and renamed when complete. The manifest,
a Parquet table of the finished files, is written last, and readers open only
what it lists, so leftovers of failed attempts do no harm.

A page whose content another page has as well is stored as a revisit record
that refers to it. Every record is a gzip member of its own.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.membership import flag_possible
from staylens.llm.storage import store

RANGES = 16_384
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "shard int, file string, records long, bytes long"
RECORD = "record_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` and the path in it."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    if "://" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), os.path.abspath(folder)


def _name(record_id: int | None) -> str:
    return f"<urn:x-record:{'' if record_id is None else record_id}>"


def record(record_id: int | None, url: str | None, payload: bytes | None, size: int, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; ``payload`` is None for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    digest = lambda raw: "sha1:" + base64.b32encode(raw).decode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or _name(record_id)[1:-1]
    headers = ["WARC/1.1", f"WARC-Type: {'response' if payload is not None else 'revisit'}", f"WARC-Record-ID: {_name(record_id)}",
               f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: {digest(bytes.fromhex(sha1))}",
               f"WARC-Block-Digest: {digest(hashlib.sha1(block).digest())}"]
    if payload is None:
        headers += [f"WARC-Refers-To: {_name(refers_to)}", f"WARC-Profile: {PROFILE}"]
    headers += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _with_shards(records: DataFrame, narrow: DataFrame, shard_bytes: int) -> DataFrame:
    """Add ``shard`` to ``records``, whose ids and sizes ``narrow`` holds as well.

    Ids are cut into ranges, and a range over ``shard_bytes`` once more between
    its own smallest and largest id. Neighbouring small ranges share a shard. What
    is still too large, as rows with equal ids or without one, takes several
    shards by a hash of its rows. The tables of ranges, which are broadcast, have
    up to ``RANGES`` rows and a few per shard.
    """
    ends = narrow.agg(F.min("_id"), F.max("_id")).first()
    low, width = int(ends[0] or 0), (int(ends[1] or 0) - int(ends[0] or 0)) // RANGES + 1
    range_of = F.coalesce(F.expr(f"(_id - {low}) div {width}"), F.lit(-1))
    cuts = store(narrow.groupBy(range_of.alias("_range")).agg(F.sum("_size").alias("_bytes"), F.min("_id").alias("_low"), F.max("_id").alias("_high"))
                 .select("_range", "_low", F.when(F.col("_bytes") > shard_bytes, F.expr(f"(_high - _low) div (4 * (_bytes div {shard_bytes} + 1)) + 1")).alias("_width")), "id-ranges")

    def cut(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("_own", range_of).join(F.broadcast(cuts), F.col("_own") == F.col("_range"))
                .withColumn("_piece", F.coalesce(F.expr("(_id - _low) div _width"), F.lit(0))).drop("_range", "_low", "_width"))

    before = Window.orderBy("_own", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    last = F.expr(f"cast((_before + _bytes) div {shard_bytes} as int)")
    shards = (cut(narrow).groupBy("_own", "_piece").agg(F.sum("_size").alias("_bytes"))
              .withColumn("_before", F.coalesce(F.sum("_bytes").over(before), F.lit(0)))
              .withColumn("shard", F.expr(f"cast(_before div {shard_bytes} as int)"))
              .select("_own", "_piece", "shard", F.when(F.col("_bytes") > shard_bytes, last - F.col("shard") + 1).otherwise(1).alias("_parts")))
    return cut(records).join(F.broadcast(shards), ["_own", "_piece"]).withColumn(
        "shard", (F.col("shard") + F.pmod(F.xxhash64("_id", "_url", "_sha1"), F.col("_parts"))).cast("int"))


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", shard_bytes: int = 256 << 20, file_bytes: int = 16 << 20,
                  least_revisit: int = 1_000, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write one record per row of ``pages`` under ``folder`` and return the manifest.

    Shards hold about ``shard_bytes`` of payload and files at most about
    ``file_bytes`` compressed, by default far less than a full shard comes to.
    ``date`` goes into every record. Of equal
    payloads of ``least_revisit`` bytes or more, the row with the largest id is
    stored and the others refer to it. Null payloads are empty; rows without an
    id are always stored. ``folder`` must be one that all executors can write to.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = (pages.select(F.col(id_col).cast("long").alias("_id"), F.col(url_col).alias("_url"), body.alias("_body"))
            .withColumn("_size", F.octet_length("_body")).withColumn("_sha1", F.sha1("_body")))
    narrow = store(rows.select("_id", "_size", "_sha1"), "payload-digests")
    originals = store(narrow.where(F.col("_size") >= least_revisit).groupBy("_sha1").agg(F.max("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
                      .where("_n > 1 and _first is not null").select(F.col("_sha1").alias("_same"), "_first"), "repeated-payloads")
    flagged = flag_possible(rows, [F.col("_sha1")], originals.select("_same"), "_maybe")
    again = F.col("_first") != F.col("_id")
    checked = (flagged.where("_maybe")
               .join(originals, F.col("_sha1") == F.col("_same"), "left")
               .withColumn("_refers", F.when(again, F.col("_first"))).withColumn("_body", F.when(F.col("_refers").isNull(), F.col("_body"))))
    columns = ["_id", "_url", "_size", "_sha1", "_refers", "_body"]
    records = flagged.where("not _maybe").withColumn("_refers", F.lit(None).cast("long")).select(columns).unionByName(checked.select(columns))

    dealt = _with_shards(records, narrow, shard_bytes).select("shard", *columns).repartition("shard").sortWithinPartitions("shard", "_id", "_url", "_sha1")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        shard, number, out, temporary, count, size = None, 0, None, "", 0, 0

        def finish() -> pa.RecordBatch:
            out.close()
            name = f"shard-{shard:05d}-{number:05d}.warc.gz"
            system.move(temporary, f"{path}/{name}")
            return pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "file": [name], "records": [count], "bytes": [size]})

        for batch in batches:
            for to, i, url, length, sha1, refers, payload in zip(*(c.to_pylist() for c in batch.columns)):
                if out and (to != shard or size >= file_bytes):
                    yield finish()
                    out, number = None, number + 1
                if to != shard:
                    shard, number = to, 0
                if not out:
                    temporary, count, size = f"{path}/.{uuid.uuid4().hex}.tmp", 0, 0
                    out = system.open_output_stream(temporary, compression=None)
                packer = zlib.compressobj(6, wbits=31)
                data = packer.compress(record(i, url, payload, length, sha1, refers, date)) + packer.flush()
                out.write(data)
                count, size = count + 1, size + len(data)
        if out:
            yield finish()

    manifest = f"{folder}/manifest"
    dealt.mapInArrow(run, MANIFEST).write.parquet(manifest)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def parse(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open archive, reading as it goes."""
    reader, data = zlib.decompressobj(31), b""
    parts: list[bytes] = []
    while data or (data := stream.read(1 << 20)):
        parts.append(reader.decompress(data))
        data = b""
        if reader.eof:
            data, reader = reader.unused_data, zlib.decompressobj(31)
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            parts = []
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, rest[:int(headers["Content-Length"])]
    if parts:
        raise ValueError("the archive ends within a record")


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archive that ``write_archive`` left in ``folder``.

    payload_bytes and payload_digest (SHA-1, hex) describe the full payload,
    for revisits that of the record they refer to; digests of stored payloads
    are checked. ``payload`` is null for revisits and without ``payloads``.
    """
    number = lambda name: int(name.rstrip(">").rpartition(":")[2]) if name and not name.endswith(":>") else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        schema = pa.schema([("record_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        rows, held = [], 0
        for batch in batches:
            for name in batch["file"].to_pylist():
                with system.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for headers, block in parse(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        stored = headers["WARC-Type"] == "response"
                        if stored and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{name}: the payload of {headers['WARC-Record-ID']} does not fit its digest")
                        rows.append((number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"], number(headers.get("WARC-Refers-To")),
                                     int(http.rpartition(b": ")[2]), digest, payload if stored and payloads else None))
                        held += len(payload) * payloads + 200
                        if held >= 16 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    files = read_manifest(spark, folder).select("file")
    return files.repartition(F.col("file")).mapInArrow(run, RECORD)
