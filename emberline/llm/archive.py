"""Web archive whose payloads are stored once, addressed by their SHA-256 digest.

Two tables make up an archive: ``payloads`` (digest, bytes) and ``records``
(record id, exact WARC header text, digest). A page whose payload was already
captured is a ``revisit`` record that refers to the first capture. Full records
come back by joining the two tables on the digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SHARED_BYTES = 100  # smaller payloads are always recorded in full
RECORD_URI = "urn:page:"
LINE = "\r\n"


def _header(revisit: Column, capture_date: str) -> Column:
    """Header text of one record, up to and including its blank line."""
    def field(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit(LINE))).otherwise("")

    uri = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    identify = lambda c: F.concat(F.lit(f"<{RECORD_URI}"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    return F.concat(
        F.lit(f"WARC/1.1{LINE}"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", identify("page_id")), field("WARC-Target-URI", uri),
        field("WARC-Date", F.lit(capture_date)), field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("WARC-Refers-To", F.when(revisit, identify("first_id"))),
        field("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")), F.lit(LINE))


def write_archive(pages: DataFrame, folder: str, capture_date: str = "2024-01-01T00:00:00Z",
                  min_shared: int = MIN_SHARED_BYTES) -> None:
    """Archives page_id, url and html of every page under ``folder``.

    A null html is an empty payload, a null url leaves out its header line. Of
    equal payloads of at least ``min_shared`` bytes the least page_id is the
    response (all its rows, if it is repeated) and the others revisit it; a null
    page_id is a response only where no other page has the payload. Copies are
    folded before the shuffle, so a payload that a third of all pages share
    costs one row per task. Payloads of one digest must agree in length and in
    a second, independent hash, or the archive fails.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("long"),
                               "second": F.xxhash64("payload")})
    same = (F.min("size") == F.max("size")) & (F.min("second") == F.max("second"))
    (pages.groupBy("digest").agg(F.first("payload").alias("payload"), F.min("page_id").alias("first_id"), same.alias("same"))
     .select("digest", F.when(F.col("same"), F.col("payload"))
             .otherwise(F.raise_error(F.lit("two payloads share one SHA-256 digest"))).alias("payload"), "first_id")
     .write.parquet(f"{folder}/payloads"))
    firsts = spark.read.parquet(f"{folder}/payloads").select("digest", "first_id")
    revisit = (F.col("size") >= min_shared) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    (pages.select("page_id", "url", "digest", "size").join(firsts, "digest")
     .select("page_id", "digest", _header(revisit, capture_date).alias("header")).write.parquet(f"{folder}/records"))


def header_field(header: Column, name: str) -> Column:
    """Value of one header line, null if the record has none."""
    found = F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as page_id, record (its exact WARC bytes) and payload (the full one, also for revisits)."""
    records, payloads = (spark.read.parquet(f"{folder}/{t}") for t in ("records", "payloads"))
    body = F.when(header_field(F.col("header"), "WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.join(payloads.select("digest", "payload"), "digest").select(
        "page_id", F.concat(F.col("header").cast("binary"), body, F.lit(LINE * 2).cast("binary")).alias("record"), "payload")


def describe_records(spark: SparkSession, folder: str) -> DataFrame:
    """What the archive holds for each page, measured on the stored bytes and read from the stored headers.

    Each payload is measured and hashed once, before the join, so the join moves
    no payload bytes. A payload that no longer matches its digest fails the job.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"))
    intact = payloads.withColumn("payload_digest", F.when(F.col("digest") == F.col("payload_digest"), F.col("digest"))
                                 .otherwise(F.raise_error(F.lit("stored payload does not match its digest"))))
    header = F.col("header")
    return (spark.read.parquet(f"{folder}/records").join(intact, "digest").select(
        "page_id", "payload_bytes", "payload_digest", header_field(header, "WARC-Type").alias("record_type"),
        F.regexp_extract(header_field(header, "WARC-Refers-To"), f"{RECORD_URI}(-?[0-9]+)", 1).try_cast("long").alias("refers_to")))
