"""Web archives: writing pages as WARC records and reading them back.

Records longer than a limit are written in segments, and long bodies in the chunked
framing that web servers send.  Reading puts segments together again by the record they
started from, checks the total length and removes the framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from io import BytesIO
from itertools import takewhile
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.common import fence

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 4 << 10
#: Records in one file, at most.  With segments of 32 KB a file unpacks to 165 MB or less, and is unpacked bit by bit.
FILE_RECORDS = 5000

_END = b"\r\n\r\n"
_FIELDS = (
    "record_id string, record_type string, page_id long, url string, refers_to long, payload_digest string,"
    " origin string, segment int, total_length long, block binary"
)
_PAGES = (
    "record_id string, record_type string, page_id long, url string, refers_to long, payload binary,"
    " payload_bytes long, payload_digest string, intact boolean"
)


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC records give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunk_encode(body: bytes, size: int) -> bytes:
    """The body in HTTP chunked framing."""
    parts = [body[at : at + size] for at in range(0, len(body), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in [*parts, b""])


def chunk_decode(framed: bytes) -> bytes:
    """The body inside HTTP chunked framing; raises ValueError if it is cut short."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size + 2
        if at > len(framed):
            raise ValueError("chunk cut short")
        parts.append(framed[line + 2 : at - 2])


def _header(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + _END


def _fields(header: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _records(page_id: int | None, url: str | None, body: bytes, refers_to: int | None, segment: int, chunk: int) -> Iterator[bytes]:
    """A page's record, or its segments, each without the blank lines that end it."""
    http = {"Content-Type": "text/html; charset=utf-8"}
    if refers_to is None and len(body) > chunk:
        block = _header("HTTP/1.1 200 OK", http | {"Transfer-Encoding": "chunked"}) + chunk_encode(body, chunk)
    else:
        block = _header("HTTP/1.1 200 OK", http | {"Content-Length": len(body)}) + (b"" if refers_to is not None else body)
    name = f"<urn:uuid:{uuid.uuid4()}>"
    parts = [block[at : at + segment] for at in range(0, len(block), segment)]
    for number, part in enumerate(parts, 1):
        fields: dict[str, object] = {"WARC-Record-ID": name if number == 1 else f"<urn:uuid:{uuid.uuid4()}>"}
        if number == 1:
            fields |= {
                "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Page-ID": page_id,
                "WARC-Target-URI": " ".join(url.split()) if url else None, "WARC-Refers-To-Page-ID": refers_to,
                "WARC-Payload-Digest": f"sha1:{digest(body)}",
            }
        else:
            fields |= {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": name}
        if len(parts) > 1:
            fields["WARC-Segment-Number"] = number
            fields["WARC-Segment-Total-Length"] = len(block) if number == len(parts) else None
        yield _header("WARC/1.1", fields | {"Content-Length": len(part)}) + part


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write each row of ``pages`` (page_id, url, html) as a record of gzipped WARC files under ``path``.

    Of pages with equal payloads of ``revisit_bytes`` or more, that with the smallest page_id is
    written in full and the others refer to it.  A null html is an empty payload.  Pages without an
    id and repeated rows of the smallest id are written in full.  Other columns are not archived.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", body.alias("body")).withColumn("sha1", F.sha1("body"))
    first = rows.groupBy("sha1").agg(F.min("page_id").alias("first"))
    again = (F.octet_length("body") >= revisit_bytes) & (F.col("page_id") > F.col("first"))
    # The fence has the first pages dealt out anew, which lets Spark split the join where many pages have one payload.
    known = rows.join(fence(first), "sha1").select("page_id", "url", "body", F.when(again, F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                rows = batch.slice(at, 100).to_pylist()
                records = [x for row in rows for x in _records(**row, segment=segment_bytes, chunk=chunk_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    # The text writer puts the blank lines after each record that the format asks for.
    records = known.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    records.write.options(lineSep=_END.decode(), compression="gzip", maxRecordsPerFile=FILE_RECORDS).text(path)


def parse_records(file: BinaryIO) -> Iterator[dict]:
    """The records of one archive file, read one after another; what follows a damaged header or a cut record is left out."""
    # A header ends with an empty line, a file with an empty read.
    while header := b"".join(takewhile(lambda line: line.strip(b"\r\n"), iter(file.readline, b""))):
        fields = _fields(header)
        size = fields.get("content-length", "")
        block = file.read(int(size)) if size.isdigit() else b""
        if not size.isdigit() or len(block) < int(size):
            return
        number = lambda name: int(fields[name]) if fields.get(name, "").lstrip("-").isdigit() else None
        yield {
            "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"), "page_id": number("warc-page-id"),
            "url": fields.get("warc-target-uri"), "refers_to": number("warc-refers-to-page-id"),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "origin": fields.get("warc-segment-origin-id") or fields.get("warc-record-id"),
            "segment": number("warc-segment-number"), "total_length": number("warc-segment-total-length"), "block": block,
        }
        file.read(len(_END))


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 100) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _page(record: dict) -> dict:
    """The payload of a whole record, without transfer framing, and whether it is what was written."""
    head, _, body = (record.pop("block") or b"").partition(_END)
    fields = _fields(head)
    if record["record_type"] == "revisit":
        size = fields.get("content-length", "")
        return record | {"payload": None, "payload_bytes": int(size) if size.isdigit() else None, "intact": True}
    try:
        payload = chunk_decode(body) if fields.get("transfer-encoding", "").lower() == "chunked" else body
    except ValueError:
        payload = None
    if payload is None or not record.pop("whole"):
        return record | {"payload": payload, "payload_bytes": None, "intact": False}
    own = digest(payload)
    return record | {"payload": payload, "payload_bytes": len(payload), "payload_digest": own, "intact": own == record["payload_digest"]}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit record of the archives under ``path``.

    ``payload`` is the body without framing, null for revisits, whose ``payload_bytes`` and
    ``payload_digest`` are those of the page they refer to.  ``intact`` is false where segments
    are missing or the payload differs from its digest.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    record_schema, page_schema = (_arrow(spark, fields) for fields in (_FIELDS, _PAGES))

    def records(segments: bool) -> DataFrame:
        """Segments, or the records that are in one piece; Python passes on only what is asked for."""
        def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            files = (x.as_py() for batch in batches for x in batch.column("content"))
            plain = (gzip.open(BytesIO(x)) if x[:2] == b"\x1f\x8b" else BytesIO(x) for x in files)
            found = (record for file in plain for record in parse_records(file))
            yield from _batches((record for record in found if (record["segment"] is not None) == segments), record_schema)

        return files.mapInArrow(parse, _FIELDS)

    single = records(segments=False).where("record_type IN ('response', 'revisit')").withColumn("whole", F.lit(True))
    parts = F.array_sort(F.collect_list(F.struct("segment", "block")))
    head = F.min_by(F.struct("record_id", "record_type", "page_id", "url", "refers_to", "payload_digest"), "segment")
    joined = (
        records(segments=True).groupBy("origin")
        .agg(head.alias("head"), parts.alias("parts"), F.max("total_length").alias("total_length"))
        .withColumn("block", F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["block"])))
        .where("head.record_type IN ('response', 'revisit')")
        .select("head.*", "block", F.coalesce(F.octet_length("block") == F.col("total_length"), F.lit(False)).alias("whole"))
    )

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_page(row) for batch in batches for at in range(0, batch.num_rows, 100)
                             for row in batch.slice(at, 100).to_pylist()), page_schema)

    return single.select(*joined.columns).union(joined).mapInArrow(pages, _PAGES)


def _arrow(spark: SparkSession, fields: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], fields).schema)
