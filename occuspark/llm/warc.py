"""Web archive output: deterministic, range-sorted WARC files, and their reader.

Pages are sorted by id.  Ranges of ids are cut where the summed payload size
passes a multiple of the shard size, so the same pages always give the same
shards.  Each shard's task writes gzip-compressed records and starts a new file
when the current one has reached ``FILE_BYTES`` compressed bytes.  HTTP and WARC
headers, digests and record ids are made anew from the payload and the page id.

Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
largest id is a response record and the others are revisit records that refer to
it and carry no payload.

Files are written under temporary names and moved to names that contain a digest
of their content; the manifest, written when all shards are done, lists the files
that make up the archive.

Defined results for odd input: null html is an empty payload; null ids come first
and are never referred to while another copy has an id; of rows with the same id
and payload the first is the response; null urls are left out of the record; an
empty table gives a manifest without files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from occuspark.llm.files import read_file, write_file
from occuspark.operators.joins import bounded_broadcast
from occuspark.session import cut_lineage, new_work_dir

FILE_BYTES = 64_000_000      # compressed
SHARD_BYTES = 16_000_000     # payload, at least
MAX_SHARDS = 20_000
READ_BYTES = 32_768          # given to the decompressor at once
ID_BLOCK = 256               # ids counted together when shards are cut
MAX_BROADCAST_ROWS = 500_000
RECORD_SPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:page-archive")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, fields: list[tuple[str, object]], block: bytes) -> bytes:
    """One gzip member holding one WARC record."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}"]
    lines += [f"{name}: {re.sub(r'[\r\n]+', ' ', str(value))}" for name, value in fields if value is not None]
    lines += [f"WARC-Block-Digest: sha1:{base32_sha1(block)}", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(RECORD_SPACE, f'{page_id}/{digest}')}>"


def page_record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None, revisit: bool) -> bytes:
    digest = base32_sha1(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [("WARC-Record-ID", record_id(page_id, digest)), ("WARC-Date", date), ("WARC-Target-URI", url),
              ("Page-ID", page_id), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response")]
    if not revisit:
        return _record("response", fields, http + payload)
    return _record("revisit", [*fields, ("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", record_id(refers_to, digest)),
                               ("Refers-To-Page", refers_to)], http)


def write_archive(pages: DataFrame, folder: str, date: str = "2020-01-01T00:00:00Z", min_revisit_bytes: int = 0,
                  file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``page_id, url, html`` into ``folder``; returns the manifest, one row per file."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha"), F.octet_length(html).alias("n_bytes"),
                        F.floor(F.coalesce("page_id", F.lit(-2 ** 62)) / ID_BLOCK).alias("id_block"))
    copies = cut_lineage(rows.filter(F.col("n_bytes") >= min_revisit_bytes).groupBy("sha")
                         .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
                         .filter("n > 1").select(F.col("sha").alias("c_sha"), "original"))
    sizes = cut_lineage(rows.groupBy("id_block").agg(F.sum("n_bytes").alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    shard_bytes = max(SHARD_BYTES, total // MAX_SHARDS)
    before = F.sum("size").over(Window.orderBy("id_block")) - F.col("size")
    cuts = sizes.select(F.col("id_block").alias("c_block"), F.floor(before / shard_bytes).cast("int").alias("shard"))
    ready = rows.join(bounded_broadcast(copies, MAX_BROADCAST_ROWS), F.col("sha") == F.col("c_sha"), "left") \
        .join(bounded_broadcast(cuts, MAX_BROADCAST_ROWS), F.col("id_block") == F.col("c_block")) \
        .select("shard", "page_id", "url", "sha", F.col("original").alias("refers_to"), F.col("c_sha").isNotNull().alias("copied"),
                F.col("page_id").isNull().alias("no_id"), F.encode("html", "UTF-8").alias("payload")) \
        .repartitionById(total // shard_bytes + 1, F.col("shard")) \
        .sortWithinPartitions(F.col("no_id").desc(), "page_id", "sha", "url")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, n, number, last, shard = [], 0, 0, 0, None, 0

        def flush() -> pd.DataFrame:
            nonlocal held, size, n, number
            info = _record("warcinfo", [("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(RECORD_SPACE, f'{shard}/{number}')}>"),
                                        ("WARC-Date", date), ("Content-Type", "application/warc-fields")],
                           b"format: WARC File Format 1.1\r\n")
            data = [info, *held]
            digest = hashlib.sha1()
            for part in data:
                digest.update(part)
            path = write_file(f"{folder}/pages-{shard:05d}-{number:05d}-{digest.hexdigest()[:16]}.warc.gz", *data)
            row = pd.DataFrame({"path": [path], "shard": [shard], "number": [number], "n_records": [n],
                                "n_bytes": [sum(map(len, data))], "sha1": [digest.hexdigest()]})
            held, size, n, number = [], 0, 0, number + 1
            return row

        for batch in batches:
            for row in batch.itertuples(index=False):
                shard = row.shard
                page_id = None if row.no_id else int(row.page_id)
                original = None if pd.isna(row.refers_to) else int(row.refers_to)
                # the copy with the largest id holds the payload; of equal rows, the first
                revisit = bool(row.copied) and (page_id != original or last == (page_id, row.sha))
                last = (page_id, row.sha)
                held.append(page_record(page_id, row.url, row.payload, date, original, revisit))
                size, n = size + len(held[-1]), n + 1
                if size >= file_bytes:
                    yield flush()
        if held:
            yield flush()

    ready.mapInPandas(write, "path string, shard int, number int, n_records bigint, n_bytes bigint, sha1 string") \
        .write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record of a compressed WARC file."""
    view, at = memoryview(data), 0
    while at < len(view):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof and at < len(view):
            parts.append(unpacker.decompress(view[at:at + READ_BYTES]))
            at = min(at + READ_BYTES, len(view)) - len(unpacker.unused_data)
        record = b"".join(parts)
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        fields = {name.lower(): value for name, value in fields.items()}
        block = rest[: int(fields["content-length"])]
        if f"sha1:{base32_sha1(block)}" != fields["warc-block-digest"]:
            raise ValueError(f"damaged record {fields.get('warc-record-id')}")
        yield fields, block


def read_archive(manifest: DataFrame) -> DataFrame:
    """Page records of the archive: id, full payload size and digest, type, and the page a revisit refers to."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                found = []
                for fields, block in records(read_file(path)):
                    if fields["warc-type"] == "warcinfo":
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    if fields["warc-type"] == "response" and (size, digest) != (len(payload), base32_sha1(payload)):
                        raise ValueError(f"damaged payload {fields['warc-record-id']}")
                    found.append((fields.get("page-id"), size, digest, fields["warc-type"], fields.get("refers-to-page")))
                frame = pd.DataFrame(found, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                for name in ("page_id", "refers_to"):
                    frame[name] = pd.array([None if v is None else int(v) for v in frame[name]], "Int64")
                yield frame

    files = max(1, manifest.count())
    return manifest.select("path").repartition(files, "path").mapInPandas(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archive_report(pages: DataFrame) -> DataFrame:
    """Write the pages as an archive in the shared folder and describe each record from the files."""
    return read_archive(write_archive(pages, new_work_dir(pages.sparkSession, "warc")))
