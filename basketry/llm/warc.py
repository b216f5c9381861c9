"""Web archives that hold every payload once.

Pages become WARC records. Only their headers are shuffled, by payload
digest: the newest page with a payload is its response, and every other one
becomes a revisit record that refers to it and carries no payload. Archives
are written with Spark's text writer, whose separator is the two line breaks
that end a WARC record, so they commit like any table and lie on any file
system Spark can write. Reading joins revisits to their responses again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import output_dir

from .tables import read_table, written

#: A task reads an archive as a whole, and Spark takes files of up to 2 GiB. So an
#: archive holds this many pages of up to LARGE_PAGE bytes, or one larger page.
RECORDS_PER_FILE = 2_000
LARGE_PAGE = 1_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _digest(html: Column) -> Column:
    """`payload_digest` of a text's UTF-8 bytes, by built-in functions: base 32 takes ten hexadecimal digits to eight."""
    digest = F.sha1(html)
    parts = (F.lpad(F.conv(F.substring(digest, 1 + k, 10), 16, 32), 8, "0") for k in range(0, 40, 10))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """`records` (page_id, payload_digest, ...) with refers_to: the largest page_id of equal payloads, null for that page itself.

    The newest record per digest is found with a map-side maximum, and the
    join back can split a digest that very many records share. Rows that
    repeat the newest page_id are all responses; so is a null page_id.
    """
    newest = records.groupBy("payload_digest").agg(F.max("page_id").alias("newest"))
    refers = F.when(F.col("page_id") < F.col("newest"), F.col("newest"))
    return records.join(newest, "payload_digest").withColumn("refers_to", refers).drop("newest")


def _header(name: str, value: Column) -> Column:
    """A header line, or null, which drops it, for a null value. Line breaks in a value are escaped."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(f"{name}: "), value)


def write_archives(records: DataFrame, path: str) -> None:
    """Write resolved records (page_id, url, html, payload_digest, refers_to) as gzipped WARC files with fresh headers.

    Large pages go to the folder `large` under `path`, the others to `pages`.
    """
    html, revisit = F.coalesce(F.col("html"), F.lit("")), F.col("refers_to").isNotNull()
    http = F.concat_ws(_END, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), _header("Content-Length", F.octet_length(html)), F.lit(_END))
    block = F.when(revisit, http).otherwise(F.concat(http, html))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    headers = F.concat_ws(
        _END,
        F.lit("WARC/1.1"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", page("page_id")),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _header("WARC-Refers-To", F.when(revisit, page("refers_to"))),
        _header("WARC-Profile", F.when(revisit, PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response"),
        _header("Content-Length", F.octet_length(block)),
        F.lit(_END),
    )
    large = F.octet_length(html) > LARGE_PAGE
    for folder, some, most in (("pages", ~large, RECORDS_PER_FILE), ("large", large, 1)):
        writer = records.filter(some).select(F.concat(headers, block).alias("value")).write
        writer.option("lineSep", _END * 2).option("compression", "gzip").option("maxRecordsPerFile", most).text(f"{path}/{folder}")


def archive_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers in lower case, payload) of every record of an archive, by their stated lengths."""
    while version := file.readline():
        if not version.strip():
            continue
        headers: dict[str, str] = {}
        while (line := file.readline().decode().rstrip(_END)) :
            name, _, value = line.partition(":")
            headers[name.lower()] = value.strip()
        block = file.read(int(headers["content-length"]))
        yield headers, block.partition(b"\r\n\r\n")[2]


def _page(value: str | None) -> int | None:
    digits = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "record_type", "payload_digest", "refers_to", "html"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            with gzip.open(io.BytesIO(content.as_py())) as file:
                for headers, payload in archive_records(file):
                    revisit = headers["warc-type"] == "revisit"
                    # The digest of a response is taken anew from what was read.
                    digest = headers["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload)
                    html = None if revisit else payload.decode("utf-8", "surrogatepass")
                    rows.append((_page(headers["warc-record-id"]), headers.get("warc-target-uri"), headers["warc-type"], digest, _page(headers.get("warc-refers-to")), html))
                    size += len(payload)
                    if size > 8 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under `path`: page_id, url, record_type, payload_digest, refers_to, html (null for revisits)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load([f"{path}/pages", f"{path}/large"])
    return files.select("content").mapInArrow(
        _read, "page_id long, url string, record_type string, payload_digest string, refers_to long, html string"
    )


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write `pages` (page_id, url, html) without repeated payloads under `path` and return what the archives hold.

    One record per row; a null html is an empty payload. payload_bytes and
    payload_digest describe the full payload, for revisits that of the
    response they refer to. An empty table gives archives without records.
    """
    digest = _digest(F.coalesce("html", F.lit(""))).alias("payload_digest")
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", digest)
    # Only headers meet by digest; the pages themselves are joined by page, which no popular payload can crowd.
    heads = resolve_revisits(records.select("page_id", "payload_digest").distinct())
    heads = heads.select(F.col("page_id").alias("of_page"), F.col("payload_digest").alias("of_digest"), "refers_to")
    same = F.col("page_id").eqNullSafe(F.col("of_page")) & (F.col("payload_digest") == F.col("of_digest"))
    write_archives(records.join(written(heads, "headers"), same), path)
    read = read_archives(pages.sparkSession, path).select(
        "page_id", "url", "payload_digest", "record_type", "refers_to", F.octet_length("html").cast("long").alias("own_bytes")
    )
    originals = read.filter("record_type = 'response'").groupBy("payload_digest").agg(F.max("own_bytes").alias("payload_bytes"))
    return read.join(originals, "payload_digest", "left").select("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    return archive_pages(read_table(spark, tables, "pages"), output_dir(spark, "archives"))
