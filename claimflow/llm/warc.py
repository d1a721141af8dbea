"""Web archives: writing page captures as WARC records and reading them back.

A capture is a request, a response and a metadata record.  Request and
metadata name the response in ``WARC-Concurrent-To``; reading joins them
through it to one nested row per capture.  A page whose payload another page
already holds is a revisit record that refers to it and carries no payload.
"""

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import written

CRLF = "\r\n"
# Smaller payloads are always written in full.
MIN_REVISIT_BYTES = 100
CAPTURES_PER_FILE = 20_000


def _record(kind: str, identifier: Column, body: Column, fields: dict[str, Column]) -> Column:
    """A WARC record up to its closing empty lines; fields that are NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields.items()]
    return F.concat_ws(
        CRLF, F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), identifier),
        *lines, F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")), F.lit(""), body,
    )


def _named_captures(rows: DataFrame) -> DataFrame:
    """Add each capture's own ``name`` and, for a revisit, the name it ``refers`` to.

    A capture is named by its page; further captures of a page and those
    without a page add a number of their own.  The numbers are written before
    anything refers to them, so that they never change.
    """
    rows = written(rows.withColumn("number", F.monotonically_increasing_id()), "captures", compression="zstd")
    page = F.col("page").cast("string")
    slim = rows.select("number", "page", "digest", "size")
    earliest = slim.groupBy("page").agg(F.min("number").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    named = slim.join(earliest, "page", "left").withColumn(
        "name",
        F.when(page.isNull(), F.concat(F.lit("unnamed:"), "number"))
        .when(F.col("number") > F.col("earliest"), F.concat_ws(":", page, "number")).otherwise(page),
    )
    place = F.struct(F.col("page").isNull().alias("unnamed"), "page", "number", "name")
    first = named.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min(place).alias("first"), F.count("*").alias("n")
    ).where("n > 1").drop("n")
    refers = F.when(F.col("number") != F.col("first.number"), F.col("first.name"))
    # Few captures differ from the plain case, so the payloads seldom need a shuffle.
    special = named.join(first, "digest", "left").withColumn("refers", refers).where(
        F.col("refers").isNotNull() | ~F.col("name").eqNullSafe(page)
    ).select("number", "name", "refers")
    return rows.join(written(special, "capture-names"), "number", "left").withColumn("name", F.coalesce("name", page))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html") -> None:
    """Write every row as a capture to gzipped WARC files in a new folder.

    Of captures with equal payloads one with the smallest key is the
    response.  A NULL page has an empty payload.  Line breaks in a URL become
    spaces, since a header field is one line.
    """
    rows = _named_captures(pages.select(
        F.col(key).alias("page"), F.regexp_replace(F.col(url), r"[\r\n]+", " ").alias("url"),
        F.coalesce(F.col(body), F.lit("")).alias("payload"),
    ).withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")}))
    name = F.concat(F.lit("<urn:page:"), "name")
    response, request, metadata = (F.concat(name, F.lit(f":{part}>")) for part in ("response", "request", "metadata"))
    head = F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}")
    common = {"WARC-Target-URI": F.col("url")}
    held = common | {
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"), "Content-Type": F.lit("application/http; msgtype=response"),
    }
    linked = common | {"WARC-Concurrent-To": response}
    facts = F.concat_ws(CRLF, F.concat(F.lit("page: "), F.col("page").cast("string")), F.concat(F.lit("payload-bytes: "), "size"))
    answer = F.when(F.col("refers").isNull(), _record("response", response, F.concat(head, "payload"), held)).otherwise(
        _record("revisit", response, head, held | {"WARC-Refers-To": F.concat(F.lit("<urn:page:"), F.col("refers"), F.lit(":response>"))})
    )
    records = F.concat_ws(
        CRLF * 2,
        _record("request", request, F.lit(f"GET / HTTP/1.1{CRLF}{CRLF}"), linked | {"Content-Type": F.lit("application/http; msgtype=request")}),
        answer,
        _record("metadata", metadata, facts, linked | {"Content-Type": F.lit("application/warc-fields")}),
    )
    # Two line breaks end a WARC record, so they serve as the line separator.
    rows.select(records).write.option("lineSep", CRLF * 2).option("compression", "gzip").option(
        "maxRecordsPerFile", CAPTURES_PER_FILE
    ).text(folder)


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, in lower case, and content of every record, read one after the other."""
    while line := archive.readline():
        if not line.strip():
            continue
        fields = {}
        while line := archive.readline().decode().rstrip(CRLF):
            name, _, value = line.partition(":")
            fields[name.lower()] = value.lstrip()
        yield fields, archive.read(int(fields["content-length"]))


_RECORD = {
    "type": "string", "id": "string", "concurrent_to": "string", "refers_to": "string", "url": "string",
    "declared_digest": "string", "payload_digest": "string", "payload_bytes": "long", "content": "binary",
}
_FIELDS = ["warc-type", "warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-payload-digest"]


def read_records(spark: SparkSession, folder: str, with_content: bool = True) -> DataFrame:
    """One row per record; digest and size are those of the payload that was read.

    A file may hold one gzip member, or one for each record as most archives
    do.  It is unpacked record by record.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 7 + [pa.int64(), pa.binary()]
        for batch in batches:
            for file in batch["content"]:
                rows = []
                for fields, content in parse_records(gzip.open(io.BytesIO(file.as_py()))):
                    payload = content.partition(b"\r\n\r\n")[2] if fields["warc-type"] == "response" else content
                    rows.append((
                        *map(fields.get, _FIELDS), hashlib.sha256(payload).hexdigest(), len(payload),
                        content if with_content or fields["warc-type"] == "metadata" else None,
                    ))
                    if len(rows) == 2000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=list(_RECORD))
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=list(_RECORD))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(parse, ", ".join(f"{n} {t}" for n, t in _RECORD.items()))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``id`` and the nested ``response``, ``request`` and ``metadata`` records.

    A capture without a request or metadata record has NULL there.
    """
    columns = F.struct(*[c for c in _RECORD if c != "concurrent_to"])
    captures = records.where(F.col("type").isin("response", "revisit")).select("id", columns.alias("response"))
    for part in ("request", "metadata"):
        own = records.where(F.col("type") == part).select(F.col("concurrent_to").alias("id"), columns.alias(part))
        captures = captures.join(own, "id", "left")
    return captures
