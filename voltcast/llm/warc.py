"""Deduplicated WARC archives.

Pages with the same payload are stored once. The page to keep becomes a
``response`` record with its payload; the others become ``revisit`` records that
carry headers only and refer to it. Revisits are resolved by shuffling headers
by payload digest and joining each page to the original response of its digest.
Archives are written by Spark's own writer, so lost or repeated tasks leave no
partial or doubled files.

Defined cases: a null payload counts as empty; a null page id is written without
an id and reads back as null; rows that repeat the id that is kept are all
responses; line breaks in an address are percent-encoded; an empty table gives
an archive without records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary payload in upper-case base32, as archives write it.

    Five hexadecimal digits hold four base-32 digits.
    """
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with payload size, digest and the page each one revisits.

    ``original`` is null for responses. Of equal payloads of at least
    ``min_bytes``, the page with the largest id is the response.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", "html").withColumns(
        {"payload_bytes": F.octet_length(payload).cast("long"), "digest": payload_digest(payload)}
    )
    originals = (
        records.where(F.col("payload_bytes") >= min_bytes).groupBy("digest")
        .agg(F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "original")
    )
    revisits = (F.col("payload_bytes") >= min_bytes) & ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
    return records.join(originals, "digest", "left").withColumn(
        "original", F.when(F.col("original").isNotNull() & revisits, F.col("original"))
    )


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _address(url: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A")


def warc_record(date: str) -> Column:
    """The text of one record, without the blank lines that end it."""
    original = F.col("original")
    is_revisit = original.isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"), F.lit(RECORD_END),
    )
    block = F.concat(http, F.when(is_revisit, "").otherwise(F.coalesce("html", F.lit(""))))
    headers = F.concat_ws(
        "\r\n",
        F.lit(VERSION),
        F.concat(F.lit("WARC-Type: "), F.when(is_revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), _address(F.col("url"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(is_revisit, f"WARC-Profile: {REVISIT_PROFILE}"),
        F.when(is_revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(original["page_id"]))),
        F.when(is_revisit, F.concat(F.lit("WARC-Refers-To-Target-URI: "), _address(original["url"]))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(F.encode(block, "UTF-8")).cast("string")),
    )
    return F.concat(headers, F.lit(RECORD_END), block)


def write_archives(resolved: DataFrame, path: str, date: datetime | None = None, records_per_file: int = 20_000) -> str:
    """Writes gzip-compressed archives below ``path``, of at most ``records_per_file`` records each."""
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    (resolved.select(warc_record(stamp).alias("value")).write.option("lineSep", RECORD_END)
     .option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))
    return path


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record, by the lengths that the headers state."""
    stream = gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


RECORD_FIELDS = ("page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, "
                 "url string, payload binary")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives below ``path``.

    Size and digest of a response are taken from its payload, those of a revisit
    from its headers, which describe the payload that it stands for.
    """

    def page(record_id: str | None) -> int | None:
        number = (record_id or "").strip("<>").rpartition(":")[2]
        return int(number) if number else None

    def row(headers: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if headers["warc-type"] == "revisit":
            size = int(http.lower().rpartition(b"content-length:")[2].split(b"\r\n")[0])
            digest = headers["warc-payload-digest"].removeprefix("sha1:")
        return (page(headers["warc-record-id"]), headers["warc-type"], page(headers.get("warc-refers-to")), size,
                digest, headers.get("warc-target-uri"), payload if payloads else None)

    def rows(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]
        for contents in files:
            for content in contents["content"]:
                group, held = [], 0
                for headers, block in parse_archive(content):
                    group.append(row(headers, block))
                    held += len(block)
                    if held > 16_000_000 or len(group) > 10_000:
                        yield pd.DataFrame(group, columns=names, dtype=object)
                        group, held = [], 0
                yield pd.DataFrame(group, columns=names, dtype=object)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInPandas(rows, RECORD_FIELDS)
