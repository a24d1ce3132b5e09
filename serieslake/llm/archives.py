"""Web archives in WARC files: writing, reading back and reassembly of segmented records.

Each page becomes a response record with its payload in chunked HTTP framing.
Long records are cut into segments: the first keeps the record's type, the rest
are continuation records that name their origin.  A page whose payload another
page has already becomes a revisit record that points to it.

Reading groups the segments of a record by origin, puts them in order, checks
the total length and takes the chunks apart.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.llm.stages import read_table
from serieslake.session import new_run_folder

#: Payloads of at least this many bytes may be replaced by a revisit record.
LEAST_REVISIT_BYTES = 100
#: A record's block is cut into segments of about this size; archives close at about this size.
SEGMENT_BYTES, ARCHIVE_BYTES = 32 << 10, 4 << 20
_CHUNK_BYTES = 8 << 10

_LINE_ENDS = re.compile(r"[\r\n]+")


def _cuts(data: bytes, size: int) -> Iterator[bytes]:
    """Pieces of about ``size`` bytes that don't split a UTF-8 character."""
    start = 0
    while start < len(data):
        end = start + size
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        yield data[start:end]
        start = end


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in _cuts(payload, _CHUNK_BYTES)) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; raises if the framing is broken."""
    parts, place = [], 0
    while True:
        line = body.index(b"\r\n", place)
        size = int(body[place:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        start, place = line + 2, line + 4 + size
        if body[place - 2 : place] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[start : start + size])


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def page_records(page_id: int, url: str | None, payload: bytes, digest: str, revisits: int | None, date: str) -> Iterator[bytes]:
    """The records of one page: one, or as many as its segments."""
    record_id = f"urn:page:{page_id}:{digest}"
    fields = {
        "WARC-Type": "response" if revisits is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _LINE_ENDS.sub(" ", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisits is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{revisits}:{digest}>"
        yield _record(fields, b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
        return
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = head + chunked(payload)
    segments = list(_cuts(block, SEGMENT_BYTES))
    for number, segment in enumerate(segments, 1):
        if number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{record_id}:{number}>",
                "WARC-Date": date,
                "WARC-Segment-Origin-ID": f"<{record_id}>",
            }
        if len(segments) > 1:
            fields["WARC-Segment-Number"] = number
            fields["WARC-Segment-Total-Length"] = len(block) if number == len(segments) else None
        yield _record(fields, segment)


def write_archives(pages: DataFrame, folder: str, *, date: datetime | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files of about ``ARCHIVE_BYTES`` before compression.

    Of pages with the same payload of ``LEAST_REVISIT_BYTES`` or more, the one
    with the least id is stored and the others revisit it.  NULL pages have an
    empty payload.  Rows without an id are left out; rows that repeat id and
    payload are one page.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    ).where("page_id is not null")
    digested = payloads.withColumn("digest", F.sha2("payload", 256))
    stored = (
        digested.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"))
    )
    revisits = F.col("first_page") < F.col("page_id")
    planned = digested.join(stored, "digest", "left").select(
        "page_id",
        "url",
        F.when(F.coalesce(revisits, F.lit(False)), F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        "digest",
        F.when(revisits, F.col("first_page")).alias("revisits"),
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def archive() -> pa.RecordBatch:
            # The writer ends each row with a line feed, which is the last byte of the last record.
            return pa.RecordBatch.from_arrays([pa.array([b"".join(records)[:-1]], pa.binary())], ["records"])

        records, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                for record in page_records(row["page_id"], row["url"], row["payload"], row["digest"], row["revisits"], stamp):
                    records.append(record)
                    size += len(record)
                    if size >= ARCHIVE_BYTES:
                        yield archive()
                        records, size = [], 0
        if records:
            yield archive()

    packed = planned.mapInArrow(pack, "records binary").select(F.col("records").cast("string").alias("value"))
    packed.write.option("maxRecordsPerFile", 1).option("compression", "gzip").text(folder)


def _parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    place = 0
    while place < len(data):
        end = data.index(b"\r\n\r\n", place)
        version, *lines = data[place:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record starts at byte {place}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + 4
        place = start + int(fields["content-length"])
        yield fields, data[start:place]
        place += 4


_SEGMENTS = "origin string, type string, url string, digest string, refers_to string, number int, total long, block binary"


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record of each archive."""
    names = [field.split()[0] for field in _SEGMENTS.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for fields, block in _parse(gzip.decompress(content.as_py())):
                total = fields.get("warc-segment-total-length")
                rows.append(
                    (
                        fields.get("warc-segment-origin-id", fields["warc-record-id"]).strip("<>"),
                        fields["warc-type"],
                        fields.get("warc-target-uri"),
                        fields.get("warc-payload-digest"),
                        fields.get("warc-refers-to", "").strip("<>") or None,
                        int(fields.get("warc-segment-number", 1)),
                        int(total) if total else None,
                        block,
                    )
                )
            if not rows:  # A partition without pages leaves an empty archive.
                continue
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names
            )


def _payload(segments: Iterable[dict], total: int | None) -> bytes:
    """Payload of a record from its ordered segments; raises if the length or the framing is wrong."""
    numbers = [segment["number"] for segment in segments]
    block = b"".join(segment["block"] for segment in segments)
    if numbers != list(range(1, len(numbers) + 1)) or (total is not None and len(block) != total):
        raise ValueError("segments of a record are missing")
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _reassemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the payload in the place of each record's segments."""
    for batch in batches:
        rows = zip(batch["segments"].to_pylist(), batch["total"].to_pylist(), batch["type"].to_pylist(), strict=True)
        payloads = [_payload(segments, total) if kind == "response" else None for segments, total, kind in rows]
        names = ["origin", "type", "url", "digest", "refers_to"]
        yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), pa.array(payloads, pa.binary())], [*names, "payload"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read archives back: one row per page, with whole payloads.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit),
    ``refers_to`` (the page that a revisit points to), ``payload`` (NULL for a
    revisit) and ``payload_digest`` as stored.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    records = files.mapInArrow(_segments, _SEGMENTS)
    whole = records.groupBy("origin").agg(
        F.max(F.when(F.col("type") != "continuation", F.struct("type", "url", "digest", "refers_to"))).alias("head"),
        F.max("total").alias("total"),
        F.array_sort(F.collect_set(F.struct("number", "block"))).alias("segments"),
    )

    def page(urn: str) -> Column:
        return F.split(urn, ":")[2].cast("long")

    return (
        whole.select("origin", "head.*", "total", "segments")
        .mapInArrow(_reassemble, "origin string, type string, url string, digest string, refers_to string, payload binary")
        .select(
            page("origin").alias("page_id"),
            "url",
            F.col("type").alias("record_type"),
            page("refers_to").alias("refers_to"),
            "payload",
            F.split("digest", ":")[1].alias("payload_digest"),
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and describe each page's full payload."""
    folder = new_run_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    measured = read_archives(spark, folder).select(
        "page_id",
        "record_type",
        "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    stored = measured.where("record_type = 'response'").drop("refers_to")
    revisits = measured.where("record_type = 'revisit'").select("page_id", "refers_to")
    resolved = revisits.join(stored.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"), "refers_to")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (
        stored.withColumn("refers_to", F.lit(None).cast("long"))
        .select(columns)
        .unionAll(resolved.withColumn("record_type", F.lit("revisit")).select(columns))
    )
