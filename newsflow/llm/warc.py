"""Web pages as WARC archives, and captures assembled from their records.

Each capture has three records: the request, the response (or a revisit of an earlier one with the same
payload) and metadata. Request and metadata name the response in WARC-Concurrent-To. The reader parses
records wherever they lie; a join through these identifiers brings a capture together again."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
RECORDS_PER_FILE = 15_000  # a reader task holds one compressed file
ROWS_PER_FRAME = 256
RECORD = ("record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
          "payload_digest string, payload_bytes long, payload binary, fields map<string,string>")


def base32_of_hex(digest: Column) -> Column:
    """A SHA-1 in hexadecimal as 32 base32 characters: 20 bits are five digits of one and four of the other."""
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(kind: str, page: Column) -> Column:
    """A stable identifier: a retried task writes the same one."""
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        F.md5(F.concat(F.lit(kind + ":"), F.coalesce(page.cast("string"), F.lit("null")))),
        "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def record(headers: dict[str, str | Column], block: Column) -> Column:
    """One record without its closing blank lines; headers that are null are left out."""
    lines = [F.coalesce(F.concat(F.lit(f"\r\n{k}: "), v if isinstance(v, Column) else F.lit(v)), F.lit("")) for k, v in headers.items()]
    return F.concat(F.lit("WARC/1.1"), *lines, F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(END), block)


def write_pages(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """Writes ``pages`` (page_id, url, html) as gzip-compressed WARC files into the new folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, that with the largest page_id is the response;
    the others are revisits, which hold no payload. A null html is an empty payload; line ends in a url
    become blanks."""
    pages = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", " ").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("sha1", F.sha1("html"))
    # copies meet by digest without their html, which is then dealt by page
    digests = pages.filter(F.octet_length("html") >= least_bytes).select("page_id", "sha1")
    owners = digests.groupBy("sha1").agg(F.max("page_id").alias("owner"), F.count("*").alias("copies")).filter("copies > 1")
    revisits = digests.join(owners, "sha1").filter("owner is not null and not page_id <=> owner").select(
        F.col("page_id").alias("_page"), F.col("sha1").alias("_sha1"), "owner").distinct()
    page, owner = F.col("page_id"), F.col("owner")
    revisit = owner.isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(END))
    common = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    tied = {**common, "WARC-Concurrent-To": record_id("response", page)}
    response = record({
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": record_id("response", page), **common,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_of_hex(F.col("sha1"))),
        "WARC-Refers-To": F.when(revisit, record_id("response", owner)),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": "application/http;msgtype=response",
    }, F.concat(http, F.when(revisit, "").otherwise(F.col("html"))))
    request = record({"WARC-Type": "request", "WARC-Record-ID": record_id("request", page), **tied,
                      "Content-Type": "application/http;msgtype=request"},
                     F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1" + END)))
    metadata = record({"WARC-Type": "metadata", "WARC-Record-ID": record_id("metadata", page), **tied, "Content-Type": "application/warc-fields"},
                      F.coalesce(F.concat(F.lit("page-id: "), page.cast("string"), F.lit("\r\n")), F.lit("")))
    (pages.join(revisits, page.eqNullSafe(F.col("_page")) & (F.col("sha1") == F.col("_sha1")), "left").select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse(stream: io.BufferedIOBase, payloads: bool) -> Iterator[tuple]:
    """The records of one archive, one at a time."""
    def headers() -> dict[str, str]:
        out = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            out[name.decode().strip().lower()] = value.decode(errors="replace").strip()
        return out

    while (line := stream.readline()):
        if not line.startswith(b"WARC/"):
            continue  # the blank lines between records
        head = headers()
        block = stream.read(int(head["content-length"]))
        kind, fields, payload, size, digest = head.get("warc-type"), {}, None, None, head.get("warc-payload-digest", "").removeprefix("sha1:")
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(END.encode())
            fields = {k.decode().lower(): v.decode().strip() for k, _, v in (x.partition(b":") for x in http.split(b"\r\n")[1:])}
            size = int(fields.get("content-length", 0))
            if kind == "response":
                size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        elif kind == "metadata":
            fields = {k.decode(): v.decode().strip() for k, _, v in (x.partition(b":") for x in block.split(b"\r\n") if x)}
        yield (kind, head.get("warc-record-id"), head.get("warc-concurrent-to"), head.get("warc-refers-to"), head.get("warc-target-uri"),
               digest or None, size, payload if payloads and kind == "response" else None, fields)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the gzip-compressed WARC files in ``path``. Length and digest of a response are
    those of the bytes read; a revisit has what its headers say of the full payload. Without ``payloads``,
    that column is null."""
    names = [x.split()[0] for x in RECORD.split(", ")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                rows = []
                with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
                    for row in parse(stream, payloads):
                        rows.append(row)
                        if len(rows) == ROWS_PER_FRAME:
                            yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})
                            rows = []
                yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: capture_id, response, request and metadata (each a record, null if it is
    missing) and revisited_page, the page-id of the capture that a revisit refers to.

    A capture is a response or revisit and the records concurrent to it. A record read twice counts once."""
    parts = F.struct("record_type", "record_id", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload", "fields")
    of = lambda *kinds: F.any_value(F.when(F.col("record_type").isin(*kinds), parts), ignoreNulls=True)
    captures = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        of("response", "revisit").alias("response"), of("request").alias("request"), of("metadata").alias("metadata"))
    named = records.filter("record_type = 'metadata'").groupBy(F.col("concurrent_to").alias("refers_to")).agg(
        F.any_value(F.col("fields")["page-id"]).alias("revisited_page"))
    # captures that refer to none join on an id of their own, which matches nothing, and so are spread evenly
    refers_to = F.coalesce("response.refers_to", F.concat(F.lit("none "), "capture_id"))
    return captures.withColumn("refers_to", refers_to).join(named, "refers_to", "left").drop("refers_to")
