"""A content-addressed archive of WARC records.

The archive is a folder with two tables. ``payloads`` holds every distinct
payload once, under its SHA-256 digest. ``headers`` holds each record's exact
header block with the digest of its payload. Reading joins them again and checks
every payload against its digest.

Among records with equal payloads, the one with the smallest id is the
``response``; the others are ``revisit`` records that refer to it and carry no
block of their own. Payloads shorter than ``least_shared`` bytes are all stored
as responses.

Defined results: a null payload is empty; a null target leaves its header line
out; line breaks in a target are percent-encoded. Ids must be unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, as WARC headers write it."""
    digits = F.sha1(payload)
    # Five hexadecimal digits are four of base 32.
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(date: str) -> Column:
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(LINE))

    def urn(record: Column) -> Column:
        return F.concat(F.lit("<urn:record:"), record.cast("string"), F.lit(">"))

    revisit = F.col("record_id") != F.col("first_id")
    target = F.replace(F.replace(F.col("target"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("record_id"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", target), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", urn(F.col("first_id"))))).otherwise(""),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
        F.lit(LINE))


def write_archive(records: DataFrame, folder: str, record_id: str, target: str, payload: str, date: str, least_shared=0) -> None:
    """Store ``records`` in a new archive; ``date`` is their capture time in WARC form."""
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = records.select(F.col(record_id).alias("record_id"), F.col(target).alias("target"), content.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))

    stored = rows.groupBy("digest").agg(F.min("record_id").alias("first_id"), F.any_value("payload").alias("payload"))
    stored.write.option("compression", "zstd").parquet(f"{folder}/payloads")

    first = records.sparkSession.read.parquet(f"{folder}/payloads").select("digest", "first_id")
    facts = rows.select("record_id", "target", "digest", base32_sha1(F.col("payload")).alias("sha1"), F.length("payload").alias("size"))
    facts = facts.join(first, "digest").withColumn("first_id", F.when(F.col("size") >= least_shared, F.col("first_id")).otherwise(F.col("record_id")))
    facts.select("record_id", "digest", _header(date).alias("header")).write.option("compression", "zstd").parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records: ``record_id, header, payload, payload_bytes, payload_digest, record_type, refers_to``.

    A revisit record comes with the payload that it refers to. A stored payload
    that does not match its digest stops the read.
    """
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(damaged)
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", sound.alias("payload"))
    payloads = payloads.select(
        "digest", "payload", F.length("payload").cast("bigint").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    headers = spark.read.parquet(f"{folder}/headers")
    refers = F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:record:([^>]*)>\r\n", 1)
    return headers.join(payloads, "digest").select(
        "record_id", "header", "payload", "payload_bytes", "payload_digest",
        F.regexp_extract("header", r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        F.when(refers != "", refers).cast(headers.schema["record_id"].dataType).alias("refers_to"))


def export_warc(archive: DataFrame, folder: str) -> None:
    """Write the records of ``read_archive`` as WARC files."""
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.col("header").cast("binary"), block, F.lit(LINE.encode()))
    archive.select(record.cast("string").alias("record")).write.option("lineSep", LINE).text(folder)
