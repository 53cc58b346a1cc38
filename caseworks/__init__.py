"""Caseload analytics on PySpark.

Plain DataFrame functions over a case-management database: dashboards, triage
queues, nested case records, command-log replay, settings history, request
telemetry and data-quality audits, plus Structured Streaming versions of the
continuous jobs.
"""

__version__ = "0.1.0"
