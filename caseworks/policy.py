"""Business rules of the case domain: value domains, SLA days and triage ranks.

All values compare exactly: case and white space matter, so ``'closed'`` or
``'Approved '`` are values of their own, never members of a domain.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Case types, in display order.
CASE_TYPES = ("Benefits Claim", "FOIA Request", "Permit Application", "Appeal")

# Case statuses, in display order.
STATUSES = ("New", "In Review", "Pending Info", "Approved", "Denied", "Closed")

# Statuses that end a case; every other value counts as open.
TERMINAL_STATUSES = ("Approved", "Denied", "Closed")

# Priorities, in display order.
PRIORITIES = ("Low", "Medium", "High", "Urgent")

# Priority used when a create request sends none or an unknown one.
DEFAULT_PRIORITY = "Medium"

# Triage rank per priority; any other value ranks last (3).
TRIAGE_RANK = {"Urgent": 0, "High": 1, "Medium": 2}
OTHER_TRIAGE_RANK = 3

# SLA length in days per priority; any other value gets 30.
SLA_DAYS = {"Urgent": 5, "High": 12, "Medium": 21}
OTHER_SLA_DAYS = 30

# The dimensions of the dashboard breakdowns and their domains.
DIMENSIONS = (("status", STATUSES), ("case_type", CASE_TYPES), ("priority", PRIORITIES))

# Request flows of the load-testing client.
FLOWS = ("browseQueue", "openCase", "dashboard", "search", "createCase", "changeStatus", "addNote")

# Flows whose path carries a case id.
CASE_FLOWS = ("openCase", "changeStatus", "addNote")

# Settings keys: three failure scenarios and the load generator.
SCENARIOS = ("HIGH_CPU", "DB_FAILURE_RATE", "BACKEND_SLOWDOWN")
LOADGEN = "loadgen"
SETTING_NAMES = ("BACKEND_SLOWDOWN", "DB_FAILURE_RATE", "HIGH_CPU", "loadgen")
LOADGEN_MAX_RPS = 100

# Default snapshot time of the case tables and end of the logged traffic week.
AS_OF = datetime(2026, 3, 1, tzinfo=timezone.utc)
LOG_END = datetime(2026, 3, 8, tzinfo=timezone.utc)

# Case numbers are this prefix plus the id padded to six digits.
CASE_NUMBER_PREFIX = "CSA-2026-"

# System authors of generated notes.
INTAKE_AUTHOR = "Intake System"
ADJUDICATION_AUTHOR = "Adjudication System"
DEFAULT_NOTE_AUTHOR = "Case Officer"

# Body of the audit note a create adds.
INTAKE_AUDIT_BODY = "Case created through the online intake form."

# Body of the audit note a status change adds.
STATUS_NOTE = 'Status changed to "%s".'

# Document kinds of the derived document manifest, indexed from 0.
DOCUMENT_KINDS = ("Application Form", "Proof of Identity", "Supporting Statement", "Income Verification")

# Page size of the triage queue: default and bounds.
PAGE_SIZE = 25
MIN_PAGE_SIZE = 1
MAX_PAGE_SIZE = 100

# Bytes per estimated attachment page.
PAGE_BYTES = 65536
