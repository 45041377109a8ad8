"""WARC archives of web pages: writing, normalising to one gzip member per record, and reading by offset.

``write_archives`` lets Spark write the records, which leaves each file as one
long gzip stream.  Such a file can only be read from its start.
``normalise_archives`` inflates every stream once, packs each record as a gzip
member of its own and notes where it begins in an index beside the archive.
``read_archives`` follows the index, so one large archive can be read by many
tasks.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.storage import stored

_LINE = "\r\n"
_ID = "<urn:page:{}>"
#: Bytes of an archive that one task reads back.
READ_BYTES = 32 << 20
#: Equal payloads below this size are stored again instead of referring to another record.
LEAST_SHARED_BYTES = 1000


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with payload, size, digest and refers_to.

    Of equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, the page with
    the largest id keeps its content and the others refer to it.  Rows that
    repeat that id all keep theirs.
    """
    held = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1(F.col("payload").cast("binary"))}
    )
    shared = stored(
        held.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES)
        .groupBy("payload_digest", "payload_bytes")
        .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies"),
        "shared-payloads",
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("kept_id")), F.col("kept_id"))
    return held.join(shared, ["payload_digest", "payload_bytes"], "left").withColumn("refers_to", refers).drop("kept_id")


def write_archives(pages: DataFrame, folder: str, written_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per page to gzip streams in ``folder``; ``written_at`` dates the records.

    A page that refers to another becomes a revisit record, which keeps the
    HTTP header (and so the payload's length) but not the payload.  A null html
    is an empty payload; a null url leaves out its header line.
    """
    resolved = resolve_revisits(pages)
    revisit = F.col("refers_to").isNotNull()

    def number(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "), number("payload_bytes"),
        F.lit(_LINE * 2),
    )
    content = F.concat(head, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    # A line break or space in an address would end the header line.
    address = F.regexp_replace("url", r"[\s\x00-\x1f]", "%20")
    before, after = (F.lit(x) for x in _ID.split("{}"))
    fields = [
        F.lit(f"WARC/1.1{_LINE}WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit(f"{_LINE}WARC-Record-ID: "), before, number("page_id"), after,
        F.lit(f"{_LINE}WARC-Date: {written_at}"),
        F.coalesce(F.concat(F.lit(f"{_LINE}WARC-Target-URI: "), address), F.lit("")),
        F.lit(f"{_LINE}WARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(revisit, F.concat(
            F.lit(f"{_LINE}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{_LINE}WARC-Refers-To: "),
            before, number("refers_to"), after,
        )).otherwise(F.lit("")),
        F.lit(f"{_LINE}Content-Type: application/http;msgtype=response{_LINE}Content-Length: "),
        F.octet_length("content").cast("string"), F.lit(_LINE * 2), F.col("content"),
    ]
    records = resolved.withColumn("content", content).select(F.concat(*fields).alias("value"))
    records.write.option("lineSep", _LINE * 2).option("compression", "gzip").text(folder)


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a Hadoop-style address."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", path)))


def _records(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and raw bytes of each record of a stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        lines = [line]
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = dict(x.decode().rstrip(_LINE).split(": ", 1) for x in lines[1:])
        yield fields, b"".join([*lines, line, stream.read(int(fields["Content-Length"]))])


def normalise_archives(spark: SparkSession, folder: str, target: str) -> int:
    """Rewrite the gzip streams in ``folder`` to ``target`` and return the number of records.

    Each archive keeps its name and gets an index of the same name and ending
    ``.index``, one JSON object per record with its offset and length.  Files
    get their final names when they are complete, so a repeated task does no
    harm.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [_normalise(path, target) for path in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["records"])

    spread = archives.repartition(spark.sparkContext.defaultParallelism, "path").select("path")
    return spread.mapInArrow(run, "records long").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


def _normalise(path: str, target: str) -> int:
    source, plain = _opened(path)
    store, base = _opened(target)
    name = re.sub(r"(\.txt)?\.gz$", ".warc.gz", plain.rsplit("/", 1)[-1])
    store.create_dir(base, recursive=True)
    attempt = f"{base}/_{name}.{uuid.uuid4().hex}"
    entries, offset = [], 0
    with source.open_input_stream(plain, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream, store.open_output_stream(attempt, compression=None) as out:
        for fields, record in _records(stream):
            member = gzip.compress(record + (_LINE * 2).encode(), compresslevel=6, mtime=0)
            out.write(member)
            entries.append({"archive": f"{target}/{name}", "offset": offset, "length": len(member), "record": fields["WARC-Record-ID"]})
            offset += len(member)
    with store.open_output_stream(f"{attempt}.index") as out:
        out.write("".join(json.dumps(e) + "\n" for e in entries).encode())
    store.move(attempt, f"{base}/{name}")
    store.move(f"{attempt}.index", f"{base}/{name}.index")
    return len(entries)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of normalised archives: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    Size and digest of a response are those of the payload that was read; a
    revisit has no payload and reports what its header says of it.
    """
    index = spark.read.schema("archive string, offset long, length long").option("pathGlobFilter", "*.index").json(folder)
    parts = index.repartition("archive", F.floor(F.col("offset") / READ_BYTES)).sortWithinPartitions("archive", "offset")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, file = None, None
        for batch in batches:
            rows, held = [], 0
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if archive != current:
                    store, plain = _opened(archive)
                    current, file = archive, store.open_input_file(plain)
                rows.append(_parsed(gzip.decompress(file.read_at(length, offset))))
                held += len(rows[-1]["payload"] or b"")
                if held > READ_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    raw = parts.mapInArrow(run, "page_id long, url string, record_type string, refers_to long, header_bytes long, header_digest string, payload binary")
    return raw.select(
        "page_id", "url", "record_type", "refers_to",
        F.coalesce(F.octet_length("payload").cast("long"), "header_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "header_digest").alias("payload_digest"), "payload",
    )


_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
     ("header_bytes", pa.int64()), ("header_digest", pa.string()), ("payload", pa.binary())]
)


def _parsed(record: bytes) -> dict:
    head, content = record.removesuffix((_LINE * 2).encode()).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split(_LINE)[1:])
    http, _, payload = content.partition(b"\r\n\r\n")

    def number(field: str) -> int | None:
        found = re.search(r"-?\d+", fields.get(field, ""))
        return int(found[0]) if found else None

    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"), "header_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "header_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload": None if revisit else payload,
    }
