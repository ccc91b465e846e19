"""Write web captures as WARC archives, and assemble captures from an archive's records."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import run_folder, ship_package

#: Payloads of fewer bytes are always written out; a revisit record would hardly be smaller.
LEAST_REVISIT = 1000

_END = "\r\n\r\n"


def _record(kind: str, fields: list, block) -> F.Column:
    """One WARC record. Its fields are (name, column); null ones are left out."""
    lines = [F.concat(F.lit(f"\r\n{name}: "), F.regexp_replace(value, "[\r\n]+", " ")) for name, value in fields]
    return F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: {kind}"), *(F.coalesce(line, F.lit("")) for line in lines),
                    F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(_END), block)


def write_archives(pages: DataFrame, date: str, path: str | None = None, per_file: int = 20_000) -> str:
    """Write a capture for each row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped WARC files.

    A capture has a request, a metadata record that names the ``page_id``, and a
    response with the HTML (null: empty). Of equal payloads of at least
    `LEAST_REVISIT` bytes only the one with the largest ``page_id`` is a response;
    the others are revisits, which have its digest instead of the payload. Repeated
    rows of that page are responses, too. A null url is left out. Other columns are
    not read. ``per_file`` bounds the captures in a file. Returns the path.
    """
    path = path or run_folder(pages.sparkSession, "archives")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    again = (pages.filter(F.octet_length("html") >= LEAST_REVISIT).groupBy("digest")
             .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    pages = pages.join(again, "digest", "left").withColumn(
        "id", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))
    target, when = ("WARC-Target-URI", F.col("url")), ("WARC-Date", F.lit(date))
    own, other = ("WARC-Record-ID", F.col("id")), ("WARC-Concurrent-To", F.col("id"))
    part = lambda name: ("WARC-Record-ID", F.regexp_replace("id", ">$", f"-{name}>"))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    http = ("Content-Type", F.lit("application/http"))
    ok = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END))
    request = _record("request", [target, when, part("request"), other, http], F.concat(
        F.lit("GET "), F.coalesce(F.regexp_replace("url", r"\s", "%20"), F.lit("/")), F.lit(" HTTP/1.1" + _END)))
    response = F.when(
        F.col("first").isNull() | F.col("page_id").eqNullSafe(F.col("first")),
        _record("response", [target, when, own, digest, http], F.concat(ok, "html"))).otherwise(
        _record("revisit", [target, when, own, digest, http, ("WARC-Profile", F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))], ok))
    metadata = _record("metadata", [target, when, part("metadata"), other, ("Content-Type", F.lit(
        "application/warc-fields"))], F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                                               F.lit("\r\n")))
    (pages.select(F.concat_ws(_END, request, response, metadata)).write.option("lineSep", _END)
     .option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path))
    return path


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, in lower case, and the block of each record of an archive, gzipped or not."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    at = data.find(b"WARC/")
    while at >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        stop = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4:stop]
        at = data.find(b"WARC/", stop)


def _hex_digest(field: str | None) -> str | None:
    """SHA-1 of a digest field, which is written in base 32 or 16."""
    value = (field or "").rpartition(":")[2]
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower() or None


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row for each capture in the archives under ``path``, assembled from its concurrent records.

    ``capture`` (the response's or revisit's record id), ``record_type``,
    ``payload`` (null for revisits), ``payload_bytes``, ``payload_digest`` (hex
    SHA-1, of the payload itself where there is one), ``request`` and ``metadata``
    (each with ``uri``, ``date`` and the record's ``block``, null if it is missing).
    Records that belong to no response or revisit give no row. A file is read as a whole.
    """
    ship_package(spark)
    names = ["capture", "kind", "uri", "date", "digest", "size", "block"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["content"]:
                rows, size = [], 0
                for fields, block in records(file.as_buffer().to_pybytes()):
                    kind, digest = fields.get("warc-type"), _hex_digest(fields.get("warc-payload-digest"))
                    capture = fields.get("warc-record-id")
                    if kind in ("request", "metadata"):
                        capture = fields.get("warc-concurrent-to")
                    elif kind == "response":
                        block = block.partition(b"\r\n\r\n")[2]
                        digest = hashlib.sha1(block).hexdigest()
                    rows.append((capture, kind, fields.get("warc-target-uri"), fields.get("warc-date"), digest,
                                 len(block), None if kind == "revisit" else block))
                    size += len(block)
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows, strict=True))], names).cast(schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows, strict=True))], names).cast(schema)

    schema = pa.schema([(n, pa.int64() if n == "size" else pa.binary() if n == "block" else pa.string()) for n in names])
    found = spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        parse, "capture string, kind string, uri string, date string, digest string, size long, block binary")
    main = F.col("kind").isin("response", "revisit")
    of = lambda column, when: F.first(F.when(when, F.col(column)), ignorenulls=True)
    part = lambda kind: F.when(F.count_if(F.col("kind") == kind) > 0, F.struct(*(
        of(c, F.col("kind") == kind).alias(c) for c in ("uri", "date", "block"))))
    return found.filter("capture IS NOT NULL").groupBy("capture").agg(
        of("kind", main).alias("record_type"), of("block", main).alias("payload"),
        of("size", F.col("kind") == "response").alias("payload_bytes"), of("digest", main).alias("payload_digest"),
        part("request").alias("request"), part("metadata").alias("metadata")).filter("record_type IS NOT NULL")


def page_captures(captures: DataFrame) -> DataFrame:
    """``page_id`` of each of `read_captures`, as text, and revisits resolved: ``refers_to`` and ``payload_bytes``."""
    page = F.nullif(F.regexp_extract(F.col("metadata.block").cast("string"), "page-id: (.*)\r\n", 1), F.lit(""))
    rows = captures.withColumn("page_id", page)
    first = (rows.filter("record_type = 'response'").groupBy("payload_digest")
             .agg(F.max(F.struct(F.col("page_id").cast("long"), "page_id", "payload_bytes")).alias("_first")))
    revisit = F.col("record_type") == "revisit"
    return (rows.join(first, "payload_digest", "left")
            .withColumn("refers_to", F.when(revisit, F.col("_first.page_id")))
            .withColumn("payload_bytes", F.when(revisit, F.col("_first.payload_bytes")).otherwise(F.col("payload_bytes")))
            .drop("_first"))
