"""Content-addressed web archive: payloads once by digest, record headers apart.

An archive is a folder of two tables. ``payloads`` holds each distinct payload once
under its SHA-256. ``headers`` holds the exact header block of every WARC record and
the digest of its payload. A join gives back each record byte for byte, and every
payload that is read is hashed again and compared with its key.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import keep

BASE32_OF_SPARK, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of binary data in upper-case base 32, as WARC headers give it: 40 bits make eight characters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), BASE32_OF_SPARK, BASE32)


def _header(min_bytes: int, date: datetime) -> Column:
    revisit = (F.col("page_id") != F.col("holder")) & (F.col("bytes") >= min_bytes)
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn("page_id")),
        F.lit(f"WARC-Date: {date.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("holder"))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 0, date: datetime | None = None) -> None:
    """Write a WARC record for every row of ``pages`` into a new archive in ``folder``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. The payload
    is the HTML in UTF-8, and null is an empty one. Of the records with equal payloads of
    at least ``min_bytes`` bytes, the one with the largest ``page_id`` is a response and the
    others revisit it; all others are responses. A null URL leaves its header line out, and
    rows without a ``page_id`` are left out. ``date`` is when the pages were fetched, by default now.
    """
    payload = F.coalesce(F.encode(F.col("html").cast("string"), "UTF-8"), F.lit(b""))
    pages = pages.where("page_id is not null").select("page_id", "url", payload.alias("payload"))
    known = keep(pages.select(
        "page_id", "url", F.octet_length("payload").cast("long").alias("bytes"), F.sha2("payload", 256).alias("digest"),
        base32_sha1(F.col("payload")).alias("sha1"),
    ))
    holders = keep(known.groupBy("digest").agg(F.max("page_id").alias("holder")))
    known.join(holders, "digest").select("digest", _header(min_bytes, date or datetime.now(timezone.utc)).alias("header")).write.parquet(f"{folder}/headers")
    # Equal ids meet in this join, so repeated rows go without another shuffle.
    kept = pages.withColumn("digest", F.sha2("payload", 256)).join(holders.withColumnRenamed("holder", "page_id"), ["page_id", "digest"], "left_semi")
    kept.dropDuplicates(["page_id", "digest"]).select("digest", "payload").write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive: ``record_type``, ``page_id``, ``refers_to``, ``payload`` and ``record``.

    ``record`` is the whole WARC record with the payload that it stores itself. A revisit
    stores none, and its ``payload`` is that of the record to which it refers. A payload
    that doesn't match its digest stops the read.
    """
    records = spark.read.parquet(f"{folder}/headers").join(spark.read.parquet(f"{folder}/payloads"), "digest", "left")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("missing or damaged payload "), F.col("digest"))).cast("binary")
    )
    field = lambda pattern: F.nullif(F.regexp_extract("header", pattern, 1), F.lit(""))
    kind = field(r"\r\nWARC-Type: (\w+)")
    stored = F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.withColumn("payload", sound).select(
        kind.alias("record_type"),
        field(r"\r\nWARC-Record-ID: <urn:page:(-?\d+)>").cast("long").alias("page_id"),
        field(r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        "payload",
        F.concat(F.encode("header", "UTF-8"), stored, F.lit(b"\r\n\r\n")).alias("record"),
    )
