"""Web archives: writing captures as WARC records, reading them back, and assembling transactions.

An archive holds three records per capture: the response (or a revisit of an
earlier response with the same payload), the request, and metadata.  Request and
metadata name the response they belong to in ``WARC-Concurrent-To``.  Reading
parses every record by its stated length, so payloads may hold anything, record
headers included.  Assembly joins the three record types on that identifier and
gives one nested row per capture.

Defined results: a null page text is an empty payload; a null url is written as
``about:blank``; repeated pages are captures of their own, all but the first
revisits; a capture without request or metadata record has null there.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from itertools import takewhile

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockface.llm.common import numbered, prepare
from blockface.session import work_dir
from blockface.sources.tables import read_table

CRLF = "\r\n"
# Rows per archive file: files stay small enough to be read whole by one task.
CAPTURES_PER_FILE = 5_000

RECORD = (
    "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, content_length long, fields map<string,string>, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """Upper-case base-32 SHA-1: each 10 hexadecimal digits are 8 digits of base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(
        F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _record(record_type: Column, record_id: Column, headers: list[Column], block: Column) -> Column:
    """One record without its last line break, which the text writer adds; null headers are left out."""
    return F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), record_type),
        F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
        *headers,
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
        F.lit(""),
        F.concat(block, F.lit(CRLF)),
    )


def write_captures(pages: DataFrame, path: str) -> None:
    """Archives of ``pages`` (page_id, url, html) in the new folder ``path``.

    Of the pages with equal payloads, the first by page_id is stored in full.
    """
    payload = F.coalesce("html", F.lit(""))
    # The row number fixes one response among repeated page ids.
    rows = numbered(pages.select(F.col("page_id").alias("doc_id"), "url", payload.alias("body")))
    keyed = rows.withColumnRenamed("doc_id", "page_id").withColumn("digest", base32_sha1(F.col("body").cast("binary")))
    place = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "row")
    first = keyed.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = keyed.join(first.drop("n"), "digest", "left")
    revisit = F.col("first").isNotNull() & (F.col("first.row") != F.col("row"))
    name = lambda kind, row: F.concat(F.lit(f"urn:capture:{kind}:"), row.cast("string"))
    response = name("response", F.col("row"))
    uri = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]", "%20")
    about = F.concat(F.lit("WARC-Target-URI: "), uri)
    concurrent = F.concat(F.lit("WARC-Concurrent-To: <"), response, F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length("body").cast("string"),
        F.lit(CRLF * 2),
        F.when(revisit, "").otherwise(F.col("body")),
    )
    metadata = F.concat_ws(
        CRLF,
        F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
        F.concat(F.lit("revisited-page-id: "), F.when(revisit, F.col("first.page_id")).cast("string")),
        F.lit(""),
    )
    records = F.concat_ws(
        CRLF,
        _record(
            F.when(revisit, "revisit").otherwise("response"),
            response,
            [
                about,
                F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
                F.when(
                    revisit,
                    F.concat(
                        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                        F.lit(f"{CRLF}WARC-Refers-To: <"),
                        name("response", F.col("first.row")),
                        F.lit(">"),
                    ),
                ),
                F.lit("Content-Type: application/http;msgtype=response"),
            ],
            http,
        ),
        _record(
            F.lit("request"),
            name("request", F.col("row")),
            [about, concurrent, F.lit("Content-Type: application/http;msgtype=request")],
            F.concat(F.lit("GET "), uri, F.lit(f" HTTP/1.1{CRLF * 2}")),
        ),
        _record(
            F.lit("metadata"),
            name("metadata", F.col("row")),
            [about, concurrent, F.lit("Content-Type: application/warc-fields")],
            metadata,
        ),
    )
    rows.select(records).write.option("lineSep", CRLF).option("compression", "gzip").option(
        "maxRecordsPerFile", CAPTURES_PER_FILE
    ).text(path)


def _headers(raw: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in raw.decode("utf-8", "replace").split(CRLF) if ":" in line)
    return {k.strip().lower(): v.strip() for k, _, v in lines}


def parse(archive: bytes) -> Iterator[tuple]:
    """The records of one archive, plain or gzipped (also member by member), in order.

    An archive is unpacked record by record, so it takes no more memory than its file and one record.
    """
    source = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        source = gzip.GzipFile(fileobj=source)
    for line in iter(source.readline, b""):
        if not line.startswith(b"WARC/"):
            continue
        head = _headers(b"".join(takewhile(bytes.strip, iter(source.readline, b""))))
        size = int(head.get("content-length", 0))
        block = source.read(size)
        fields, payload = {}, block
        if "application/http" in head.get("content-type", ""):
            raw, _, payload = block.partition(b"\r\n\r\n")
            fields = _headers(raw)
        elif "warc-fields" in head.get("content-type", ""):
            fields, payload = _headers(block), b""
        bare = lambda k: head[k].strip("<>") if k in head else None
        digest = head.get("warc-payload-digest")
        yield (
            head.get("warc-type"),
            bare("warc-record-id"),
            bare("warc-concurrent-to"),
            bare("warc-refers-to"),
            head.get("warc-target-uri"),
            digest and digest.removeprefix("sha1:"),
            size,
            fields,
            payload,
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in folder ``path``."""
    names = [part.split()[0] for part in RECORD.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows, held = [], 0
                for row in parse(archive):
                    rows.append(row)
                    held += row[6]
                    if held > 1 << 25:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    files = prepare(spark).read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInPandas(run, RECORD)


def transactions(records: DataFrame) -> DataFrame:
    """One row per capture: its uri, and nested response, request and metadata."""
    fields = ["record_id", "payload_digest", "refers_to", "fields", "payload"]
    answers = records.where(F.col("record_type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture_id"), "target_uri", F.struct("record_type", *fields).alias("response")
    )
    side = lambda kind: (
        records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
        .groupBy(F.col("concurrent_to").alias("capture_id"))
        .agg(F.min_by(F.struct("record_id", "fields"), "record_id").alias(kind))
    )
    return answers.join(side("request"), "capture_id", "left").join(side("metadata"), "capture_id", "left")


def archived_pages(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write all pages as web archives, read these back, and describe each capture.

    ``capture`` nests the records of the transaction: response, request and metadata.

    The archives go to the new folder ``path``, by default one in the shared checkpoint storage.
    """
    pages = read_table(prepare(spark), base_dir, "pages")
    folder = path or work_dir(spark, "archives")
    write_captures(pages, folder)
    records = read_records(spark, folder)
    checked = records.withColumns(
        {
            "payload_digest": F.when(
                F.col("record_type") == "response", base32_sha1(F.col("payload"))
            ).otherwise(F.col("payload_digest")),
            "payload": F.lit(None).cast("binary"),
        }
    )
    got = transactions(checked)
    kind = pages.schema["page_id"].dataType
    return got.select(
        F.col("metadata.fields")["page-id"].cast(kind).alias("page_id"),
        F.col("response.fields")["content-length"].cast("long").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.col("metadata.fields")["revisited-page-id"].cast(kind).alias("refers_to"),
        "target_uri",
        F.struct(
            "capture_id", F.col("response").dropFields("payload").alias("response"), "request", "metadata"
        ).alias("capture"),
    )
