"""A content-addressed archive of WARC 1.1 records, implemented with built-in Spark expressions.

Payloads are deduplicated and keyed by SHA-256 digest. Everything that precedes the payload in a record is stored
byte for byte in a second table, and joining on the digest reconstructs the original records. See ``warc_files``
for reading and writing standard WARC files.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedesk.operators.skew import adaptive_salted_join
from pricedesk.workspace import materialize, release_shuffle_files

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Spark's base-32 alphabet, followed by the RFC 4648 alphabet.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


class Archive(NamedTuple):
    """WARC records split into ``headers`` (head, digest, holds_payload) and unique ``payloads`` (digest, payload).

    ``headers`` has one row per record, where ``head`` is the WARC header plus any HTTP header. A revisit record
    references its payload by digest but does not contain it.
    """

    headers: DataFrame
    payloads: DataFrame

    @classmethod
    def of_pages(
        cls,
        pages: DataFrame,
        min_bytes: int = 0,
        captured_at: str = "1970-01-01T00:00:00Z",
    ) -> Archive:
        """Build an archive with one record per (page_id, url, html) row, including duplicate rows.

        The payload is the full HTML encoded as UTF-8. Among records with identical payloads of at least
        ``min_bytes``, the one with the largest (page_id, url) is the response and the others are revisits. A null id
        sorts lowest and omits the Page-ID field, null HTML is treated as empty, and a null URL becomes about:blank.
        Other columns are ignored. Records are dated ``captured_at``. Empty input produces an empty archive.
        """
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
        hashed = pages.select("page_id", "url", payload).withColumn(
            "digest", _payload_digest(F.col("payload"))
        )
        page = F.struct(
            "page_id", "url", F.expr("concat('<urn:uuid:', uuid(), '>') as record_id")
        ).alias("page")
        fingerprint = F.struct(
            F.sha1("payload").alias("sha1"), F.length("payload").alias("n_bytes")
        ).alias("checks")
        metadata = materialize(hashed.select(page, "digest", fingerprint))
        responses = metadata.groupBy("digest").agg(
            F.max(F.struct("page", "checks")).alias("response")
        )

        fingerprints_match = F.col("checks") == F.col("response.checks")
        digest = F.when(fingerprints_match, F.col("digest")).otherwise(
            _raise_digest_error("different payloads have the digest")
        )
        is_revisit = (F.col("checks.n_bytes") >= min_bytes) & (
            F.col("page") != F.col("response.page")
        )
        headers = adaptive_salted_join(metadata, responses, "digest").select(
            _head(is_revisit, captured_at).alias("head"),
            digest.alias("digest"),
            (~is_revisit).alias("holds_payload"),
        )
        return cls(
            headers, hashed.select("digest", "payload").dropDuplicates(["digest"])
        )

    @classmethod
    def of_records(cls, records: DataFrame) -> Archive:
        """Build an archive from (head, payload) records, resolving each revisit to its target's payload if present."""
        head = F.col("head")
        hashed = records.select(
            "head", "payload", _payload_digest(F.col("payload")).alias("digest")
        )
        holds_payload = ~field(head, "WARC-Type").eqNullSafe("revisit") | (
            F.length("payload") > 0
        )
        metadata = materialize(
            hashed.select("head", "digest", holds_payload.alias("holds_payload"))
        )
        full_records = metadata.filter("holds_payload")
        revisits = metadata.filter("not holds_payload")
        targets = full_records.groupBy(
            field(head, "WARC-Record-ID").alias("target")
        ).agg(F.max("digest").alias("digest"))
        revisits = revisits.select(
            "head", "holds_payload", field(head, "WARC-Refers-To").alias("target")
        )
        headers = full_records.unionByName(
            adaptive_salted_join(revisits, targets, "target", "left").drop("target")
        )
        return cls(
            headers,
            hashed.filter(holds_payload)
            .select("digest", "payload")
            .dropDuplicates(["digest"]),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Archive:
        """Load an archive saved by ``write``."""
        return cls(
            spark.read.schema(
                "head binary, digest binary, holds_payload boolean"
            ).parquet(f"{path}/headers"),
            spark.read.schema("digest binary, payload binary").parquet(
                f"{path}/payloads"
            ),
        )

    def write(self, path: str) -> None:
        """Write the archive to a new directory, payloads first so that no header references a missing payload."""
        self.payloads.write.parquet(f"{path}/payloads", compression="zstd")
        release_shuffle_files(self.payloads.sparkSession)
        self.headers.write.parquet(f"{path}/headers", compression="zstd")

    def records(self) -> DataFrame:
        """Reconstruct each ``record`` with the full ``payload`` it contains or references (null if never supplied).

        Each payload is verified against its digest once, regardless of how many records reference it. A missing or
        corrupt payload fails the job. Skewed digests are salted to spread their records across tasks.
        """
        checked_payloads = self.payloads.withColumn(
            "verified", _payload_digest(F.col("payload")) == F.col("digest")
        )
        is_valid = F.col("digest").isNull() | F.col("verified")
        payload = F.when(is_valid, F.col("payload")).otherwise(
            _raise_digest_error("missing or damaged payload")
        )
        inline_payload = F.when(F.col("holds_payload"), F.col("payload")).otherwise(
            F.lit(b"")
        )
        return (
            adaptive_salted_join(self.headers, checked_payloads, "digest", "left")
            .withColumn("payload", payload)
            .select(
                F.concat("head", inline_payload, F.lit(RECORD_END)).alias("record"),
                "payload",
            )
        )


def field(record: Column, name: str) -> Column:
    """Extract a WARC header field from a record or head, or null if absent. Only the WARC header is searched."""
    header = F.substring_index(record.cast("string"), "\r\n\r\n", 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def sha1_to_base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 to the uppercase Base32 encoding used by WARC digests."""
    chunks = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return F.translate(F.concat(*chunks), *_BASE32_DIGITS)


def _head(is_revisit: Column, captured_at: str) -> Column:
    n_bytes = F.col("checks.n_bytes")
    http_header = F.format_string(_HTTP_HEAD, n_bytes)
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("page.record_id"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": _sanitize_uri(F.col("page.url")),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), sha1_to_base32(F.col("checks.sha1"))
        ),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("response.page.record_id")),
        "WARC-Refers-To-Target-URI": F.when(
            is_revisit, _sanitize_uri(F.col("response.page.url"))
        ),
        "WARC-Refers-To-Date": F.when(is_revisit, captured_at),
        "Page-ID": F.col("page.page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("response.page.page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(n_bytes),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header).cast(
        "binary"
    )


def _sanitize_uri(url: Column) -> Column:
    """Percent-encode tabs, line breaks and spaces in a URL to prevent header injection."""
    for character in "\t\n\r ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(url, F.lit("about:blank"))


def _payload_digest(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _raise_digest_error(message: str) -> Column:
    return F.raise_error(
        F.concat(F.lit(f"{message} sha256:"), F.lower(F.hex("digest")))
    )
