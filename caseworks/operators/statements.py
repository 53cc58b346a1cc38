"""DuckDB statements that state what a query returns, over views named
after the tables. Tests run them next to the Spark jobs and compare rows.

Each statement lives in ``sql/<what it computes>.sql`` beside the operators.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

# Query name -> statement file.
FILES = {
    "count_by_status": "cases_per_status.sql",
    "count_by_type": "cases_per_type.sql",
    "count_by_priority": "cases_per_priority.sql",
    "avg_days_to_close": "mean_days_to_close.sql",
    "percent_of_max": "label_percent_of_max.sql",
    "dashboard": "caseload_dashboard.sql",
    "officer_workload": "officer_case_counts.sql",
    "breach_by_type_priority": "breaches_by_type_and_priority.sql",
    "daily_intake_and_closures": "cases_created_and_closed_per_day.sql",
    "open_backlog_by_day": "open_backlog_at_end_of_day.sql",
    "time_to_close_by_type": "days_to_close_per_type.sql",
    "sla_breach_flag": "breach_flag_per_case.sql",
    "filter_cases": "all_distinct_cases.sql",
    "search_cases": "all_case_numbers.sql",
    "overdue_cases": "overdue_open_cases.sql",
    "lookup_cases": "opened_case_lookup.sql",
    "sla_due_date": "rule_due_dates.sql",
    "due_date_mismatches": "due_dates_off_rule.sql",
    "triage_order": "triage_positions.sql",
    "paginate_all": "triage_pages.sql",
    "queue_page": "first_queue_page.sql",
    "page_summary": "first_page_summary.sql",
    "count_matching": "matching_case_count.sql",
    "case_with_notes": "notes_nested_per_case.sql",
    "note_timeline": "notes_numbered_per_case.sql",
    "document_manifest": "derived_documents.sql",
    "case_detail": "nested_case_records.sql",
    "stale_open_cases": "open_cases_without_recent_notes.sql",
    "intake_notes": "intake_seed_notes.sql",
    "pending_notes": "pending_seed_notes.sql",
    "constraint_audit": "constraint_violation_counts.sql",
    "ingest_case_snapshot": "cases_with_problems.sql",
    "flow_counters": "request_counters_by_flow.sql",
    "hot_cases_top_k": "most_requested_cases.sql",
    "error_rate_by_minute": "failure_rate_per_minute.sql",
    "fingerprint_attachments": "attachment_fingerprints.sql",
    "display_columns": "report_display_columns.sql",
    "ingest_request_log": "requests_with_problems.sql",
    "validate_intake": "checked_create_requests.sql",
    "validate_status": "checked_status_requests.sql",
    "validate_notes": "checked_note_requests.sql",
    "case_aging_buckets": "open_case_age_buckets.sql",
    "sla_compliance_by_priority": "closed_on_time_by_priority.sql",
    "stream_flow_counters": "request_counters_by_flow.sql",
    "stream_error_rate_windows": "failure_rate_per_minute.sql",
    "stream_with_settings": "settings_tagged_requests.sql",
}


def statement(name: str) -> str:
    return (_SQL_DIR / FILES[name]).read_text()


def statements() -> dict[str, str]:
    return {name: statement(name) for name in FILES}
