"""Web archives (WARC 1.1): writing pages as records, and reassembling segmented records.

Archives are written by Spark's text writer: a record is one row, and the two
line breaks that end a record are the line separator. So archives reach any
store Spark can write to, and a failed task leaves no partial file. Payloads of
many pages are equal; only one of them is stored, and the others refer to it.
A record longer than a segment is continued in further records, which a reader
may find in any order and in other archives.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concept_usage.llm.byte_text import slices
from concept_usage.llm.staging import staged

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
#: Records in an archive, each of at most a segment: a reader holds 128 MB at most.
ARCHIVE_RECORDS = 4096
#: Smaller payloads are stored each time: a reference would be no shorter.
LEAST_SHARED = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "segment int, origin_id string, total_length bigint, block binary"
)


def with_first_copies(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``html`` with the payload's ``digest`` and the smallest page id that has it.

    ``first_page`` is null where the payload is stored with the page itself.
    """
    digested = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    shared = (
        digested.where(F.octet_length("html") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = digested.join(shared.select("digest", "first_page"), "digest", "left")
    elsewhere = ~F.col("page_id").eqNullSafe(F.col("first_page"))
    return joined.withColumn("first_page", F.when(elsewhere, F.col("first_page")))


def record_name(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest[:32]}>"


def chunked(payload: bytes) -> bytes:
    """A payload in the chunked transfer framing of HTTP/1.1."""
    parts = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; trailers and chunk extensions are ignored."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        if len(parts[-1]) < size or body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is shorter than its stated size")
        at = end + 4 + size


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page: dict, date: str) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response with as many continuations as it needs."""
    payload, name = (page["html"] or "").encode(), record_name(page["page_id"], page["digest"])
    common = {
        "WARC-Record-ID": name,
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
    }
    if page["first_page"] is not None:
        refers = {"WARC-Refers-To": record_name(page["first_page"], page["digest"]), "WARC-Profile": REVISIT_PROFILE}
        yield _record({"WARC-Type": "revisit", **common, **refers}, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    segments = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    several = {"WARC-Segment-Number": 1} if len(segments) > 1 else {}
    yield _record({"WARC-Type": "response", **common, **several}, segments[0])
    for number, segment in enumerate(segments[1:], 2):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{name[:-1]}:{number}>",
            "WARC-Date": date,
            "WARC-Segment-Origin-ID": name,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(segments) else None,
        }
        yield _record(fields, segment)


def write_archives(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Write a record per page into compressed archives under ``path``.

    Reads ``page_id``, ``url`` and ``html``; null html is an empty payload. Of
    pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with
    the smallest id is stored and the others are revisits of it.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            made = [record for page in batch.to_pylist() for record in page_records(page, date)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["value"])

    rows = with_first_copies(pages).mapInArrow(records, "value binary").select(F.col("value").cast("string"))
    writer = rows.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", ARCHIVE_RECORDS)
    writer.option("compression", "gzip").text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive, compressed or not."""
    while archive[:2] == b"\x1f\x8b":  # one gzip member per record, or one for all
        plain, rest = [], archive
        while rest[:2] == b"\x1f\x8b":
            stream = zlib.decompressobj(31)
            plain.append(stream.decompress(rest))
            rest = stream.unused_data
        archive = b"".join(plain)
    at = 0
    while (at := archive.find(b"WARC/", at)) >= 0:
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        at = end + 4 + int(fields["content-length"])
        if at > len(archive):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, archive[end + 4 : at]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, as they stand; one task reads an archive whole."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in
             (c.split() for c in RECORDS.split(", "))]
        )
        for batch in batches:
            for archive in batch.column("content"):
                rows, held = [], 0
                for fields, block in parse_records(archive.as_py()):
                    number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
                    rows.append(
                        {
                            "record_id": fields.get("warc-record-id"),
                            "record_type": fields.get("warc-type"),
                            "target_uri": fields.get("warc-target-uri"),
                            "refers_to": fields.get("warc-refers-to"),
                            "payload_digest": fields.get("warc-payload-digest"),
                            "segment": number and int(number),
                            "origin_id": fields.get("warc-segment-origin-id"),
                            "total_length": total and int(total),
                            "block": block,
                        }
                    )
                    held += len(block)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.where("length > 0").select("content").mapInArrow(parse, RECORDS)


def reassemble(records: DataFrame) -> DataFrame:
    """Whole records: continuations are joined to the record they continue.

    Continuations are grouped by the record they name as their origin, put in
    the order of their segment numbers (repeated ones count once), and the length
    of the whole is checked. ``complete`` is false where segments are missing.
    """
    apart = staged(records, "warc-records")
    rest = apart.where("record_type = 'continuation'").groupBy(F.col("origin_id").alias("record_id")).agg(
        F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("rest"),
        F.max("total_length").alias("whole_length"),
    )
    columns = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "block"]
    single = apart.where("record_type <> 'continuation' and segment is null").select(
        *columns, F.lit(True).alias("complete")
    )
    first = apart.where("record_type <> 'continuation' and segment is not null").join(rest, "record_id", "left")
    block = F.concat("block", F.unhex(F.array_join(F.transform("rest", lambda s: F.hex(s["block"])), "")))
    several = first.withColumn("block", F.coalesce(block, F.col("block"))).withColumn(
        "complete", F.coalesce(F.octet_length("block") == F.col("whole_length"), F.lit(False))
    )
    return single.unionByName(several.select(*columns, "complete"))


def http_payload(block: bytes) -> tuple[bytes, int]:
    """The payload of an HTTP response without its framing, and the length its header states."""
    head, _, body = block.partition(b"\r\n\r\n")
    if re.search(rb"(?im)^transfer-encoding:\s*chunked\s*$", head):
        body = unchunked(body)
        return body, len(body)
    stated = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", head)
    return body, int(stated[1]) if stated else len(body)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the archives under ``path``: id, record type, payload, its length and SHA-256.

    A revisit has no payload of its own; its length and digest are those of the
    page it refers to. Raises where segments are missing or a digest is wrong.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "block"):
            payloads, sizes, digests = [], [], []
            for row in batch.select(["record_id", "record_type", "payload_digest", "block", "complete"]).to_pylist():
                if not row["complete"]:
                    raise ValueError(f"segments of record {row['record_id']} are missing")
                payload, size = http_payload(row["block"])
                digest = row["payload_digest"].removeprefix("sha256:")
                if row["record_type"] == "revisit":
                    payload = None
                elif hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"the payload of record {row['record_id']} does not match its digest")
                payloads.append(payload)
                sizes.append(size)
                digests.append(digest)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("record_id", "record_type", "refers_to")),
                 pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64()), pa.array(digests)],
                ["record_id", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"],
            )

    pages = reassemble(read_records(spark, path)).mapInArrow(
        decode,
        "record_id string, record_type string, refers_to string, payload binary, payload_bytes bigint, "
        "payload_digest string",
    )

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:page:(-?\d*):", 1).try_cast("bigint")

    return pages.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "payload",
    )
