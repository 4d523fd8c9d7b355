"""Web archives (WARC 1.1) in which every payload is stored once.

Records with equal payloads are found by payload digest. One of them stays a response record; the
others become revisit records that name it and carry no payload.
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

from duesight.llm.graph import scratch_table

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_SCHEMA = "record_id long, url string, record_type string, digest string, payload_bytes long, refers_to long, payload binary"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, as archives write it."""
    digest = F.sha1(payload)
    letters = []
    for group in range(8):  # five hexadecimal digits are four base32 letters
        number = F.conv(F.substring(digest, 5 * group + 1, 5), 16, 10).cast("int")
        letters += [F.lit(_BASE32).substr(F.shiftright(number, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def resolve_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Decide which records keep their payload.

    ``records`` has record_id (long), url, payload (binary; null where it isn't at hand, as in
    earlier revisits), digest, payload_bytes and refers_to. Of the records with the same digest and
    a payload of at least ``least_bytes``, the one with the smallest record_id becomes the response
    and the others revisit it; equal rows with that id are all responses. Smaller payloads are all
    responses. A record without payload revisits that response too, or else what it referred to
    before.

    Only headers are brought together by digest, so a payload that very many pages share is no
    heavier than others. Payloads are read again afterwards, for responses alone; ``records`` must
    give the same rows each time.
    """
    held = F.col("payload").isNotNull()
    heads = scratch_table(records.select("record_id", "url", "digest", "payload_bytes", "refers_to", held.alias("held")), "warc_headers")
    large = F.col("payload_bytes") >= least_bytes
    groups = heads.where(large & F.col("digest").isNotNull()).groupBy("digest").agg(F.min(F.when(F.col("held"), F.col("record_id"))).alias("original"), F.count("*").alias("copies"))
    repeated = groups.where("copies > 1 and original is not null").select(F.col("digest").alias("repeated_digest"), "original")
    joined = heads.join(repeated, large & (F.col("digest") == F.col("repeated_digest")), "left")
    other = F.col("original").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("original"))
    revisits = scratch_table(joined.where(~F.col("held") | other).withColumn("refers_to", F.coalesce("original", "refers_to")), "warc_revisits")

    # A record is told by its id and digest: rows with both in common share their fate, if they hold a payload.
    copies = revisits.where("held").select(F.col("record_id").alias("copy_id"), F.col("digest").alias("copy_digest")).distinct()
    is_copy = F.col("record_id").eqNullSafe(F.col("copy_id")) & (F.col("digest") == F.col("copy_digest"))
    responses = records.where(held).join(copies, is_copy, "left_anti")
    columns = lambda kind, refers_to, payload: ["record_id", "url", F.lit(kind).alias("record_type"), "digest", "payload_bytes", refers_to, payload]
    without = F.lit(None).cast("binary").alias("payload")
    return responses.select(*columns("response", F.lit(None).cast("long").alias("refers_to"), "payload")).union(revisits.select(*columns("revisit", "refers_to", without)))


def _record(date: Column) -> Column:
    """The text of a record up to its closing empty lines."""
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    urn = lambda key: F.concat(F.lit("<urn:record:"), F.col(key), F.lit(">"))
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Length: "), F.col("payload_bytes"), F.lit("\r\n\r\n"))
    payload = F.coalesce("payload", F.lit("").cast("binary"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", urn("record_id")),
        line("WARC-Date", date),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Profile", F.when(revisit, _PROFILE)),
        line("WARC-Refers-To", F.when(revisit, urn("refers_to"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(http) + F.octet_length(payload)),
        F.lit("\r\n"),
    )
    return F.concat(head.cast("binary"), http.cast("binary"), payload).cast("string")


def write_archive(records: DataFrame, path: str, per_file: int = 10000) -> None:
    """Write resolved records as gzipped archives of at most ``per_file`` records, all with new headers."""
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    # A record ends with two line ends, which the writer puts after each row.
    lines = records.select(_record(date).alias("value")).write.mode("errorifexists")
    lines.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path)


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode(errors="replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _parse(content: bytes, payloads: bool) -> Iterator[dict]:
    """Records of one archive, read one at a time; each payload is checked against its digest."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))
    number = lambda urn: int(urn.strip("<>").rpartition(":")[2]) if urn else None
    while version := stream.readline():
        if not version.strip():
            continue
        head = _headers(stream)
        block = stream.read(int(head["content-length"]))
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        response = head["warc-type"] == "response"
        if response and digest != (own := base64.b32encode(hashlib.sha1(payload).digest()).decode()):
            raise ValueError(f"record {head.get('warc-record-id')}: the payload has digest {own}, not {digest}")
        size = len(payload) if response else int(_headers(io.BytesIO(http.partition(b"\r\n")[2] + b"\r\n\r\n"))["content-length"])
        yield {
            "record_id": number(head.get("warc-record-id")),
            "url": head.get("warc-target-uri"),
            "record_type": head["warc-type"],
            "digest": digest,
            "payload_bytes": size,
            "refers_to": number(head.get("warc-refers-to")),
            "payload": payload if payloads and response else None,
        }


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of archives that ``write_archive`` wrote; without ``payloads`` that column is null."""
    fields = ["record_id", "url", "record_type", "digest", "payload_bytes", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    schema = pa.schema(list(zip(fields, types)))

    def parse(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in _parse(content.as_buffer().to_pybytes(), payloads):
                    rows.append(record)
                    size += len(record["payload"] or b"") + 200
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, _SCHEMA)


def page_records(pages: DataFrame) -> DataFrame:
    """Records of crawled pages (page_id: long, url, html); a null html is an empty payload."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("record_id"), "url", payload.alias("payload"))
    return rows.select("*", payload_digest(F.col("payload")).alias("digest"), F.octet_length("payload").cast("long").alias("payload_bytes"), F.lit(None).cast("long").alias("refers_to"))


def deduplicate_archive(spark: SparkSession, source: str, target: str, least_bytes: int = 0) -> DataFrame:
    """Read an archive, store each payload once in a new one at ``target``, and return its records without payloads."""
    write_archive(resolve_revisits(read_archive(spark, source), least_bytes), target)
    return read_archive(spark, target, payloads=False)
