"""Content-addressed web archive: every distinct payload is stored once, record headers are kept apart.

An archive is a folder with two Parquet tables. ``payloads`` maps the SHA-256 of a payload to its bytes.
``headers`` holds one exact WARC header block per record and the address of its payload. Joining the two
restores every record; each payload is hashed again on the way and must match its address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read_table
from panelcast.session import new_workspace

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column, as WARC digests write it: four letters for every 20 bits."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html) below ``path``, one record per row; other columns are ignored.

    Of the records that share a payload of at least ``min_revisit_bytes``, the one with the smallest page_id
    is a ``response`` and the others are ``revisit`` records that refer to it. Null html is an empty payload.
    Rows that repeat the smallest page_id are all responses; a null page_id never is one beside known ids.
    ``date`` is written as the capture time of each record.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("address", F.sha2("payload", 256))
    pages.select("address", "payload").dropDuplicates(["address"]).write.parquet(f"{path}/payloads")

    first = pages.groupBy("address").agg(F.min("page_id").alias("first_id"))
    records = pages.select(
        "page_id", "url", "address", F.length("payload").alias("n_bytes"), base32_sha1(F.col("payload")).alias("digest")
    ).join(first, "address")
    revisit = (F.col("n_bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    one_line = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), one_line),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("first_id")))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("n_bytes")).cast("string")),
    )
    records.select("address", header.alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: page_id, url, record_type, refers_to, its header and its full payload.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored bytes. Reading fails when a payload
    does not match its address. Without the ``payload`` column in the result, no payload leaves the scan.
    """
    payload = F.col("payload")
    intact = F.when(F.sha2(payload, 256) == F.col("address"), F.length(payload).cast("long"))
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "address",
        "payload",
        F.coalesce(intact, F.raise_error(F.lit("a stored payload does not match its address")).cast("long")).alias("payload_bytes"),
        base32_sha1(payload).alias("payload_digest"),
    )

    def field(name: str, value: str) -> Column:
        found = F.regexp_extract("header", f"(?md)^{name}: {value}\r?$", 1)
        return F.when(found != "", found)

    return spark.read.parquet(f"{path}/headers").join(payloads, "address").select(
        field("WARC-Record-ID", "<urn:page:(-?[0-9]+)>").cast("long").alias("page_id"),
        field("WARC-Target-URI", "([^\r\n]*)").alias("url"),
        "payload_bytes",
        "payload_digest",
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"),
        "header",
        "payload",
    )


def record_bytes(records: DataFrame) -> DataFrame:
    """Adds ``record``: the bytes of each record as a WARC file holds them; a revisit has an empty block."""
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.withColumn(
        "record", F.concat(F.col("header").cast("binary"), F.lit(b"\r\n\r\n"), block, F.lit(b"\r\n\r\n"))
    )


def run_page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and list each page's record: its digest, type and reference."""
    path = new_workspace(spark, "page-archive")
    write_archive(read_table(spark, folder, "pages"), path)
    return read_archive(spark, path).drop("url", "header", "payload")
