"""Checking and fingerprinting uploaded files, and linking them to the cases
their create requests produced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseworks import policy
from caseworks.functions.columns import sha256_prefix, utf8

MIME_TYPE = "application/pdf"
DEFAULT_UPLOAD_NAME = "attachment.pdf"
DEFAULT_INTAKE_NAME = "application.pdf"


def _check(content: Column, file_name: Column) -> list[Column]:
    pages = F.greatest(F.lit(1), F.ceil(F.octet_length(content) / F.lit(policy.PAGE_BYTES))).cast("int")
    return [
        file_name.alias("file_name"),
        (F.octet_length(content) > 0).alias("valid"),
        pages.alias("pages"),
        (pages * F.lit(policy.PAGE_BYTES // 1024)).cast("int").alias("size_kb"),
        sha256_prefix(F.concat(content, utf8(file_name))).alias("checksum"),
        F.lit(MIME_TYPE).alias("mime_type"),
    ]


def _checked_uploads(attachments: DataFrame, default_name: str) -> DataFrame:
    """The check of every distinct upload. Repeats are told by the digest of
    their content, so the content itself is never shuffled."""
    name = F.coalesce(F.col("file_name"), F.lit(default_name))
    checked = attachments.select(
        "seq",
        "uploaded_at",
        *_check(F.col("content"), name),
        F.col("file_name").alias("_given_name"),
        F.sha2("content", 256).alias("_digest"),
    )
    return checked.distinct().drop("_given_name", "_digest")


def fingerprint_attachments(attachments: DataFrame, default_name: str = DEFAULT_UPLOAD_NAME) -> DataFrame:
    """Validity, page estimate, size, checksum and type per distinct upload.
    ``attachments`` may hold repeated rows."""
    return _checked_uploads(attachments, default_name)


def intake_with_attachment(created: DataFrame, attachments: DataFrame) -> DataFrame:
    """One row per accepted create and matching distinct upload (by seq); a
    create without an upload gets one row with only the default file name.

    ``created`` holds (seq, id) of the accepted creates.
    """
    uploads = _checked_uploads(attachments, DEFAULT_INTAKE_NAME).drop("uploaded_at")
    joined = created.select("seq", F.col("id").alias("case_id")).join(uploads, "seq", "left")
    return joined.withColumn("file_name", F.coalesce("file_name", F.lit(DEFAULT_INTAKE_NAME)))
