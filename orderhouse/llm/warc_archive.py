"""Write web pages as sharded WARC archives and read them back.

The same pages always give the same files: records are range-sorted by page id
into shards of about equal size, every record's headers and digests are
regenerated from the page, and a shard's files roll at a compressed size.  A
file is written under a temporary name and renamed when complete, so a repeated
task replaces it by the same bytes; only files in the manifest, which is
written last, belong to the archive.

Pages with equal payloads of at least ``REVISIT_BYTES`` are stored once, as the
response with the largest page id; the others are revisit records that refer to
it.  A NULL payload counts as empty, a NULL url becomes ``urn:page:<id>``.
Repeated rows and ids are written as often as they occur.  Pages without an id
are responses, named by url and payload.  An empty table gives an archive
without files; other columns are not written.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators.ranking import smaller_counts
from orderhouse.sources.store import checkpoint_root

REVISIT_BYTES = 1000
SHARD_BYTES = 32 << 20
FILE_BYTES = 256 << 20
RECORD_SPACE = 0x6F726465727761726300 >> 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long, first_page long, last_page long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=(RECORD_SPACE << 64) | (page_id & (2**64 - 1)))}>"


def _page_id(record_id: str) -> int | None:
    space, value = divmod(uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int, 2**64)
    return value - (value >> 63 << 64) if space == RECORD_SPACE else None


def _record(page_id: int | None, url: str | None, payload: bytes, sha1: bytes, refers_to: int | None, date: str) -> bytes:
    digest = "sha1:" + base64.b32encode(sha1).decode()
    if page_id is None:
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {digest}')}>"
    else:
        record_id = _record_id(page_id)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else f'urn:page:{page_id}'}",
        f"WARC-Payload-Digest: {digest}",
        "WARC-Block-Digest: sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _RollingFiles:
    """The files of one shard."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.store, self.path = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.number = shard, file_bytes, 0
        self.out = None

    def add(self, page_id: int, record: bytes) -> dict | None:
        """Write a record; if that completes a file, its manifest entry."""
        if self.out is None:
            self.name = f"part-{self.shard:06d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.path}/.{self.name}-{uuid.uuid4().hex}"
            self.out = self.store.open_output_stream(self.temporary, compression=None)
            self.entry = {"file": self.name, "records": 0, "bytes": 0, "first_page": page_id}
        packed = gzip.compress(record, 6, mtime=0)
        self.out.write(packed)
        self.entry["records"] += 1
        self.entry["bytes"] += len(packed)
        self.entry["last_page"] = page_id
        return self.close() if self.entry["bytes"] >= self.file_bytes else None

    def close(self) -> dict | None:
        if self.out is None:
            return None
        self.out.close()
        self.store.move(self.temporary, f"{self.path}/{self.name}")
        self.out, self.number = None, self.number + 1
        return self.entry


def _shards(pages: DataFrame, shard_bytes: int):
    """The shard of a page id, and their number.  Shards are ranges of ids with about
    ``shard_bytes`` each, however the ids are spread: one begins wherever the bytes of
    all smaller ids pass the next multiple."""
    size = F.coalesce(F.octet_length("html"), F.lit(0)) + 500
    sizes = pages.where("page_id is not null").groupBy(F.col("page_id").alias("_v")).agg(F.sum(size).alias("_c"))
    filled = smaller_counts(sizes).groupBy(F.expr(f"_smaller div {shard_bytes}")).agg(F.min("_v").alias("first"))
    firsts = np.array(sorted(row.first for row in filled.select("first").toLocalIterator()), np.int64)

    @F.pandas_udf("int")
    def shard(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.maximum(np.searchsorted(firsts, page_id.to_numpy(np.int64), "right") - 1, 0))

    first = int(firsts[0]) if len(firsts) else 0
    return shard(F.coalesce("page_id", F.lit(first).cast("long"))), max(len(firsts), 1)


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str = "2024-01-01T00:00:00Z",
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write ``page_id, url, html`` to ``folder``, which every executor must be
    able to reach, and return the manifest: a row per file."""
    checkpoint_root(pages.sparkSession)
    pages = pages.select("page_id", "url", "html")
    large = pages.where((F.octet_length("html") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
    digests = large.select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"))
    stored = (
        digests.groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("times"))
        .where("times > 1")
        .select("digest", "refers_to")
        .checkpoint()
    )
    revisits = digests.join(stored, "digest").where("page_id <> refers_to").select("page_id", "refers_to", "digest")
    shard, count = _shards(pages, shard_bytes)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def write(batches):
        files, page, refers = None, None, {}
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["page_id"] != page:
                    page, refers = row["page_id"], {}
                if row["refers_to"] is not None:  # comes before its page
                    refers[row["digest"]] = row["refers_to"]
                    continue
                if files is None or files.shard != row["shard"]:
                    done.append(files.close() if files else None)
                    files = _RollingFiles(folder, row["shard"], file_bytes)
                payload = (row["html"] or "").encode()
                sha1 = hashlib.sha1(payload)
                known = refers.get(sha1.hexdigest())
                done.append(files.add(page, _record(page, row["url"], payload, sha1.digest(), known, date)))
            yield from entries(done)
        yield from entries([files.close() if files else None])

    def entries(done):
        done = [x for x in done if x]
        if done:
            yield pa.RecordBatch.from_pylist(done)

    rows = pages.unionByName(revisits, allowMissingColumns=True)
    placed = rows.withColumn("shard", shard).repartitionById(count, F.col("shard"))
    ordered = placed.sortWithinPartitions("shard", "page_id", F.col("refers_to").asc_nulls_last())
    ordered.mapInArrow(write, MANIFEST).write.json(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).json(f"{folder}/manifest")


def _records(stream):
    """Headers and block of every record."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of an archive: ``page_id, payload_bytes,
    payload_digest, record_type, refers_to``.  A payload that does not match
    its digest fails the job."""

    def read(batches):
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with gzip.open(store.open_input_stream(f"{path}/{name}", compression=None)) as stream:
                    for headers, block in _records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
                        kind, other = headers["WARC-Type"], headers.get("WARC-Refers-To")
                        if kind == "response" and hashlib.sha1(payload).digest() != digest:
                            raise ValueError(f"{name}: {headers['WARC-Record-ID']} does not match its digest")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        rows.append(
                            {
                                "page_id": _page_id(headers["WARC-Record-ID"]),
                                "payload_bytes": size,
                                "payload_digest": digest.hex(),
                                "record_type": kind,
                                "refers_to": _page_id(other) if other else None,
                            }
                        )
                yield pa.RecordBatch.from_pylist(rows, ARROW_RECORD)

    files = spark.read.schema(MANIFEST).json(f"{folder}/manifest").select("file")
    return files.repartition(max(files.count(), 1), "file").mapInArrow(read, RECORD)


ARROW_RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
    ]
)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an archive of all pages holds for each page.

    The archive lies in the shared checkpoint folder until its records are
    read back.
    """
    folder = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    records = read_archive(spark, folder).checkpoint()
    store, path = fs.FileSystem.from_uri(folder)
    store.delete_dir(path)
    return records
