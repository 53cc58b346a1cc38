"""Declared schemas of the stored tables.

Every column is nullable in the declared schema so that a dirty file still
loads; the audits report the rows that break the rules.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


CASES = _schema(
    ("id", LongType()),
    ("case_number", StringType()),
    ("citizen_name", StringType()),
    ("case_type", StringType()),
    ("status", StringType()),
    ("priority", StringType()),
    ("assigned_officer", StringType()),
    ("sla_due_date", TimestampType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
    ("closed_at", TimestampType()),
)

CASE_NOTES = _schema(
    ("id", LongType()),
    ("case_id", LongType()),
    ("author", StringType()),
    ("body", StringType()),
    ("created_at", TimestampType()),
)

COMMAND_LOG = _schema(
    ("seq", LongType()),
    ("ts", TimestampType()),
    ("method", StringType()),
    ("path", StringType()),
    ("body", StringType()),
)

SETTING_PATCHES = COMMAND_LOG

SETTINGS = _schema(
    ("name", StringType()),
    ("enabled", BooleanType()),
    ("intensity", IntegerType()),
    ("updated_at", TimestampType()),
)

REQUESTS = _schema(
    ("seq", LongType()),
    ("started_at", TimestampType()),
    ("finished_at", TimestampType()),
    ("flow", StringType()),
    ("method", StringType()),
    ("path", StringType()),
    ("case_id", LongType()),
    ("http_status", IntegerType()),
)

ATTACHMENTS = _schema(
    ("seq", LongType()),
    ("file_name", StringType()),
    ("content", BinaryType()),
    ("uploaded_at", TimestampType()),
)

# Table name -> (schema, key). Rows that share the key are exact copies of
# each other, so one per key is kept; a table without a key drops exact
# repeats over all columns.
TABLES = {
    "cases": (CASES, "id"),
    "case_notes": (CASE_NOTES, "id"),
    "command_log": (COMMAND_LOG, "seq"),
    "setting_patches": (SETTING_PATCHES, "seq"),
    "settings": (SETTINGS, "name"),
    "requests": (REQUESTS, "seq"),
    "attachments": (ATTACHMENTS, None),
}

CASE_COLUMNS = [f.name for f in CASES.fields]
NOTE_COLUMNS = [f.name for f in CASE_NOTES.fields]
REQUEST_COLUMNS = [f.name for f in REQUESTS.fields]
