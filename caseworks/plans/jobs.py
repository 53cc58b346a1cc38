"""Jobs: each reads the tables it needs from a folder of Parquet tables and
returns the operator's result as a DataFrame, with default parameters.

Every job takes ``(spark, location)``; ``location`` holds one
``<table>.parquet`` per table. Jobs that write outputs do so under the
session's shared folder (see ``caseworks.session``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks import policy
from caseworks.operators import assignment, attachments, caseload, incidents, outlook, quality, queue, queue_log, records, seeding, traffic, workflow
from caseworks.operators import settings as settings_ops
from caseworks.plans.ordering import stable
from caseworks.session import prepare, run_dir
from caseworks.sources import decoding, sinks
from caseworks.sources.tables import read_distinct, read_raw, table_path
from caseworks.streaming import case_state as case_stream
from caseworks.streaming import error_windows as error_stream
from caseworks.streaming import flow_counters as flow_stream
from caseworks.streaming import live_dashboard, ordered_replay, settings_history
from caseworks.streaming import settings_tags as settings_stream


def _cases(spark: SparkSession, location: str, columns: list[str] | None = None) -> DataFrame:
    return read_distinct(prepare(spark), location, "cases", columns)


# Columns each family of caseload queries reads.
_COUNT = ["status", "case_type", "priority"]
_TOTALS = ["status", "sla_due_date", "created_at", "closed_at"]
_DASH = ["status", "case_type", "priority", "sla_due_date", "created_at", "closed_at"]


# Caseload analytics -------------------------------------------------------


def count_by_status(spark: SparkSession, location: str) -> DataFrame:
    return caseload.count_by_status(_cases(spark, location, ["status"]))


def count_by_type(spark: SparkSession, location: str) -> DataFrame:
    return caseload.count_by_type(_cases(spark, location, ["case_type"]))


def count_by_priority(spark: SparkSession, location: str) -> DataFrame:
    return caseload.count_by_priority(_cases(spark, location, ["priority"]))


def caseload_totals(spark: SparkSession, location: str) -> DataFrame:
    return caseload.caseload_totals(_cases(spark, location, _TOTALS))


def avg_days_to_close(spark: SparkSession, location: str) -> DataFrame:
    return caseload.avg_days_to_close(_cases(spark, location, _TOTALS))


def zero_filled_counts(spark: SparkSession, location: str) -> DataFrame:
    return caseload.zero_filled_counts(_cases(spark, location, _COUNT))


def percent_of_max(spark: SparkSession, location: str) -> DataFrame:
    return caseload.percent_of_max(caseload.zero_filled_counts(_cases(spark, location, _COUNT)))


def dashboard(spark: SparkSession, location: str) -> DataFrame:
    return caseload.dashboard(_cases(spark, location, _DASH))


def officer_workload(spark: SparkSession, location: str) -> DataFrame:
    return caseload.officer_workload(_cases(spark, location, ["assigned_officer", *_TOTALS]))


def breach_by_type_priority(spark: SparkSession, location: str) -> DataFrame:
    return caseload.breach_by_type_priority(_cases(spark, location, _DASH))


def daily_intake_and_closures(spark: SparkSession, location: str) -> DataFrame:
    return caseload.daily_intake_and_closures(_cases(spark, location, ["created_at", "closed_at"]))


def open_backlog_by_day(spark: SparkSession, location: str) -> DataFrame:
    return caseload.open_backlog_by_day(_cases(spark, location, _TOTALS))


def officer_backlog_by_day(spark: SparkSession, location: str) -> DataFrame:
    return caseload.officer_backlog_by_day(_cases(spark, location, ["assigned_officer", "sla_due_date", "created_at", "closed_at"]))


def closing_curve(spark: SparkSession, location: str) -> DataFrame:
    return outlook.closing_curve(_cases(spark, location, ["priority", "created_at", "closed_at"]))


def breach_forecast(spark: SparkSession, location: str) -> DataFrame:
    columns = ["status", "priority", "assigned_officer", "sla_due_date", "created_at", "closed_at"]
    return outlook.breach_forecast(_cases(spark, location, columns))


def assign_officers(spark: SparkSession, location: str) -> DataFrame:
    return assignment.assign_officers(_cases(spark, location, ["status", "priority", "assigned_officer", "sla_due_date"]))


def time_to_close_by_type(spark: SparkSession, location: str) -> DataFrame:
    return caseload.time_to_close_by_type(_cases(spark, location, ["case_type", "created_at", "closed_at"]))


def case_aging_buckets(spark: SparkSession, location: str) -> DataFrame:
    return caseload.case_aging_buckets(_cases(spark, location, ["status", "priority", "created_at"]))


def sla_compliance_by_priority(spark: SparkSession, location: str) -> DataFrame:
    return caseload.sla_compliance_by_priority(_cases(spark, location, ["priority", "sla_due_date", "closed_at"]))


# Queue --------------------------------------------------------------------


def sla_breach_flag(spark: SparkSession, location: str) -> DataFrame:
    return queue.sla_breach_flag(_cases(spark, location, ["status", "sla_due_date"]))


def filter_cases(spark: SparkSession, location: str) -> DataFrame:
    return queue.filter_cases(_cases(spark, location))


def search_cases(spark: SparkSession, location: str) -> DataFrame:
    return queue.search_cases(_cases(spark, location, ["case_number", "citizen_name"]))


def overdue_cases(spark: SparkSession, location: str) -> DataFrame:
    return queue.overdue_cases(_cases(spark, location, ["status", "priority", "sla_due_date"]))


def lookup_cases(spark: SparkSession, location: str) -> DataFrame:
    """Answers every logged open-case request at once: the ids are the
    distinct case ids those requests target."""
    requests = read_distinct(prepare(spark), location, "requests", ["flow", "case_id"])
    ids = requests.where((F.col("flow") == "openCase") & F.col("case_id").isNotNull()).select(
        F.col("case_id").alias("id")
    )
    return queue.lookup_cases(_cases(spark, location), ids)


def sla_due_date(spark: SparkSession, location: str) -> DataFrame:
    return queue.sla_due_date(_cases(spark, location, ["priority", "created_at"]))


def due_date_mismatches(spark: SparkSession, location: str) -> DataFrame:
    return queue.due_date_mismatches(_cases(spark, location, ["priority", "sla_due_date", "created_at"]))


def display_columns(spark: SparkSession, location: str) -> DataFrame:
    return queue.display_columns(_cases(spark, location, ["status", "priority", "assigned_officer", "sla_due_date", "created_at", "closed_at"]))


def triage_order(spark: SparkSession, location: str) -> DataFrame:
    return queue.triage_order(_cases(spark, location, ["priority", "sla_due_date"]))


def paginate_all(spark: SparkSession, location: str) -> DataFrame:
    return queue.paginate_all(_cases(spark, location, ["priority", "sla_due_date"]))


def queue_page(spark: SparkSession, location: str) -> DataFrame:
    return queue.queue_page(read_raw(prepare(spark), location, "cases"))


def queue_page_filtered(spark: SparkSession, location: str) -> DataFrame:
    """Overdue benefits claims in review that match a search, on four pages."""
    filters = queue.QueueFilters(status="In Review", case_type="Benefits Claim", q="O%E", breached_only=True)
    return queue.queue_pages(read_raw(prepare(spark), location, "cases"), filters, pages=[1, 3, 20, 200], page_size=5)


def page_summary(spark: SparkSession, location: str) -> DataFrame:
    return queue.page_summary(_cases(spark, location, ["status", "case_type", "priority", "sla_due_date", "citizen_name", "case_number"]))


def count_matching(spark: SparkSession, location: str) -> DataFrame:
    return queue.count_matching(_cases(spark, location, ["status", "case_type", "priority", "sla_due_date", "citizen_name", "case_number"]))


# Shared readers -------------------------------------------------------------


def _notes(spark: SparkSession, location: str, columns: list[str] | None = None) -> DataFrame:
    return read_distinct(prepare(spark), location, "case_notes", columns)


def _requests(spark: SparkSession, location: str, columns: list[str] | None = None) -> DataFrame:
    return read_distinct(prepare(spark), location, "requests", columns)


def _commands(spark: SparkSession, location: str) -> DataFrame:
    return decoding.decode_commands(read_distinct(prepare(spark), location, "command_log"))


def _patches(spark: SparkSession, location: str) -> DataFrame:
    return decoding.decode_setting_patches(read_distinct(prepare(spark), location, "setting_patches"))


def _patch_history(spark: SparkSession, location: str) -> DataFrame:
    """The decoded patches, stored once: Spark would copy their parsing into
    every place that filters or compares them."""
    return stable(_patches(spark, location))


def _settings(spark: SparkSession, location: str) -> DataFrame:
    return read_distinct(prepare(spark), location, "settings")


def _replay(spark: SparkSession, location: str, ops: tuple[str, ...] | None = None) -> workflow.Replay:
    commands = _commands(spark, location)
    if ops is not None:
        commands = commands.where(F.col("op").isin(list(ops)))
    return workflow.Replay(
        _cases(spark, location),
        _notes(spark, location),
        commands,
        max_case_id=_largest_id(spark, location, "cases"),
        max_note_id=_largest_id(spark, location, "case_notes"),
        case_ids=_cases(spark, location, ["id"]),
    )


def _largest_id(spark: SparkSession, location: str, name: str) -> Column:
    return read_raw(spark, location, name).select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()


# Records --------------------------------------------------------------------


def case_with_notes(spark: SparkSession, location: str) -> DataFrame:
    return records.case_with_notes(_cases(spark, location, ["id"]), _notes(spark, location))


def note_timeline(spark: SparkSession, location: str) -> DataFrame:
    return records.note_timeline(_notes(spark, location))


def document_manifest(spark: SparkSession, location: str) -> DataFrame:
    return records.document_manifest(read_distinct(prepare(spark), location, "cases", ["id"]))


def case_detail(spark: SparkSession, location: str) -> DataFrame:
    return records.case_detail(_cases(spark, location), _notes(spark, location))


def export_case_json(spark: SparkSession, location: str) -> DataFrame:
    """Writes one JSON line per case under the run folder and returns the
    (id, json) rows."""
    out = records.export_case_json(_cases(spark, location), _notes(spark, location))
    folder = run_dir(spark, "export_case_json")
    sinks.write_parquet(out, folder + "/records")
    written = spark.read.parquet(folder + "/records")
    sinks.write_json_lines(written, "json", folder + "/json")
    return written


def stale_open_cases(spark: SparkSession, location: str) -> DataFrame:
    cases = _cases(spark, location, ["status", "assigned_officer", "created_at"])
    return records.stale_open_cases(cases, _notes(spark, location, ["case_id", "created_at"]))


# Seed notes -----------------------------------------------------------------


def seed_notes(spark: SparkSession, location: str) -> DataFrame:
    return seeding.seed_notes(_cases(spark, location, ["status", "assigned_officer", "created_at", "closed_at"]))


def intake_notes(spark: SparkSession, location: str) -> DataFrame:
    return seeding.intake_notes(_cases(spark, location, ["status", "assigned_officer", "created_at"]))


def outcome_notes(spark: SparkSession, location: str) -> DataFrame:
    return seeding.outcome_notes(_cases(spark, location, ["status", "assigned_officer", "closed_at"]))


def pending_notes(spark: SparkSession, location: str) -> DataFrame:
    return seeding.pending_notes(_cases(spark, location, ["status", "assigned_officer", "created_at"]))


# Quality --------------------------------------------------------------------


def constraint_audit(spark: SparkSession, location: str) -> DataFrame:
    spark = prepare(spark)
    return quality.constraint_audit(read_raw(spark, location, "cases"), read_raw(spark, location, "case_notes"))


def ingest_case_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Writes clean and quarantined cases and notes under the run folder and
    returns every distinct case with its problems."""
    cases = quality.case_problems(_cases(spark, location))
    notes = quality.note_problems(_notes(spark, location), _cases(spark, location))
    folder = run_dir(spark, "ingest_case_snapshot")
    checked = sinks.write_parquet(cases, folder + "/checked_cases")
    cases = spark.read.parquet(checked)
    clean = F.size("problems") == 0
    sinks.write_parquet(cases.where(clean).drop("problems"), folder + "/cases")
    sinks.write_parquet(cases.where(~clean), folder + "/quarantine/cases")
    sinks.write_parquet(notes.where(clean).drop("problems"), folder + "/case_notes")
    sinks.write_parquet(notes.where(~clean), folder + "/quarantine/case_notes")
    return cases


def missing_status_notes(spark: SparkSession, location: str) -> DataFrame:
    return quality.missing_status_notes(_cases(spark, location, ["status", "updated_at"]), read_raw(prepare(spark), location, "case_notes"))


def unknown_case_refs(spark: SparkSession, location: str) -> DataFrame:
    return quality.unknown_case_refs(
        _cases(spark, location, ["id"]),
        decoding.command_targets(read_distinct(prepare(spark), location, "command_log", ["method", "path"])),
        _notes(spark, location, ["case_id"]),
        _requests(spark, location, ["case_id"]),
    )


RETENTION_DAYS = 90


def cascade_delete(spark: SparkSession, location: str) -> DataFrame:
    """Retention purge: deletes the cases closed more than 90 days before
    the snapshot together with their notes, writes the remaining tables under
    the run folder and returns every removed row."""
    spark = prepare(spark)
    cases = read_raw(spark, location, "cases")
    cutoff = F.lit(policy.AS_OF) - F.expr(f"INTERVAL {RETENTION_DAYS} DAYS")
    expired = cases.where(F.col("closed_at") < cutoff).select("id")
    removed, cases_left, notes_left = quality.cascade_delete(cases, read_raw(spark, location, "case_notes"), expired)
    folder = run_dir(spark, "cascade_delete")
    sinks.write_parquet(removed, folder + "/removed")
    sinks.write_parquet(cases_left, folder + "/cases")
    sinks.write_parquet(notes_left, folder + "/case_notes")
    return spark.read.parquet(folder + "/removed")


def ingest_request_log(spark: SparkSession, location: str) -> DataFrame:
    """Writes the clean log partitioned by day and the quarantined rows under
    the run folder, and returns every distinct request with its problems."""
    checked = quality.request_problems(_requests(spark, location))
    folder = run_dir(spark, "ingest_request_log")
    sinks.write_parquet(checked, folder + "/checked")
    checked = spark.read.parquet(folder + "/checked")
    clean = F.size("problems") == 0
    # Each day goes to as few tasks as its size asks for, so it has few files.
    by_day = checked.where(clean).drop("problems").withColumn("day", F.to_date("started_at")).hint("rebalance", "day")
    sinks.write_parquet(by_day, folder + "/requests", ["day"])
    sinks.write_parquet(checked.where(~clean), folder + "/quarantine/requests")
    return checked


# Decoding and validation ----------------------------------------------------


def decode_commands(spark: SparkSession, location: str) -> DataFrame:
    return _commands(spark, location)


def decode_setting_patches(spark: SparkSession, location: str) -> DataFrame:
    return _patches(spark, location)


def validate_intake(spark: SparkSession, location: str) -> DataFrame:
    return workflow.validate_intake(_commands(spark, location))


def validate_status(spark: SparkSession, location: str) -> DataFrame:
    return workflow.validate_status(_commands(spark, location))


def validate_notes(spark: SparkSession, location: str) -> DataFrame:
    return workflow.validate_notes(_commands(spark, location))


# Workflow -------------------------------------------------------------------


def assign_ids(spark: SparkSession, location: str) -> DataFrame:
    return workflow.assign_ids(_replay(spark, location, ("create",)))


def create_cases(spark: SparkSession, location: str) -> DataFrame:
    return workflow.create_cases(_replay(spark, location, ("create",)))


def apply_status_changes(spark: SparkSession, location: str) -> DataFrame:
    replay = _replay(spark, location, ("set_status",))
    return replay.result_cases.select("id", "status", "assigned_officer", "updated_at", "closed_at", "sla_due_date")


def audit_notes(spark: SparkSession, location: str) -> DataFrame:
    return workflow.audit_notes(_replay(spark, location))


def add_notes(spark: SparkSession, location: str) -> DataFrame:
    """Appends the valid note requests: writes the updated cases and the new
    notes under the run folder and returns the new notes."""
    replay = _replay(spark, location, ("add_note",))
    folder = run_dir(spark, "add_notes")
    sinks.write_parquet(replay.result_cases, folder + "/cases")
    sinks.write_parquet(replay.appended_notes.drop("op"), folder + "/new_notes")
    return spark.read.parquet(folder + "/new_notes").select("seq", "id", "case_id", "author", "body", "created_at")


def replay_output(spark: SparkSession, location: str, folder: str | None = None) -> str:
    """Runs the full replay and writes cases, appended notes and rejects to a
    folder of its own; returns that folder."""
    replay = _replay(spark, location)
    folder = folder or run_dir(spark, "replay_commands")
    sinks.write_parquet(replay.result_cases, folder + "/cases")
    sinks.write_parquet(replay.appended_notes.drop("op"), folder + "/new_notes")
    sinks.write_parquet(replay.rejects, folder + "/rejects")
    return folder


def replay_commands(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(replay_output(spark, location) + "/cases")


def command_rejects(spark: SparkSession, location: str) -> DataFrame:
    return workflow.command_rejects(_replay(spark, location))


def replayed_notes(spark: SparkSession, location: str) -> DataFrame:
    return workflow.replayed_notes(_replay(spark, location))


def status_transitions(spark: SparkSession, location: str) -> DataFrame:
    return workflow.status_transitions(_replay(spark, location))


def case_status_history(spark: SparkSession, location: str) -> DataFrame:
    return workflow.case_status_history(_replay(spark, location))


def reopened_cases(spark: SparkSession, location: str) -> DataFrame:
    return workflow.reopened_cases(_replay(spark, location))


def dashboard_after_replay(spark: SparkSession, location: str) -> DataFrame:
    return caseload.dashboard(_replay(spark, location).result_cases, policy.LOG_END)


def fingerprint_attachments(spark: SparkSession, location: str) -> DataFrame:
    return attachments.fingerprint_attachments(read_raw(prepare(spark), location, "attachments"))


def intake_with_attachment(spark: SparkSession, location: str) -> DataFrame:
    replay = _replay(spark, location, ("create",))
    return attachments.intake_with_attachment(replay.created, read_raw(prepare(spark), location, "attachments"))


# Settings -------------------------------------------------------------------


def settings_state(spark: SparkSession, location: str) -> DataFrame:
    """Writes the compacted settings table ordered by name and returns it."""
    state = settings_ops.settings_state(_settings(spark, location), _patch_history(spark, location))
    folder = run_dir(spark, "settings_state")
    sinks.write_parquet(state.coalesce(1), folder + "/settings")
    return spark.read.parquet(folder + "/settings")


def settings_as_of(spark: SparkSession, location: str) -> DataFrame:
    return settings_ops.settings_as_of(
        read_raw(prepare(spark), location, "requests"), _settings(spark, location), _patch_history(spark, location)
    )


def scenario_episodes(spark: SparkSession, location: str) -> DataFrame:
    return settings_ops.scenario_episodes(_settings(spark, location), _patch_history(spark, location))


def scenario_impact(spark: SparkSession, location: str) -> DataFrame:
    requests = read_raw(prepare(spark), location, "requests")
    return settings_ops.scenario_impact(requests, _settings(spark, location), _patch_history(spark, location))


def load_report_timeline(spark: SparkSession, location: str) -> DataFrame:
    requests = _requests(spark, location, ["started_at", "finished_at", "http_status"])
    return settings_ops.load_report_timeline(requests, _settings(spark, location), _patch_history(spark, location))


def errors_during_scenarios(spark: SparkSession, location: str) -> DataFrame:
    return settings_ops.errors_during_scenarios(settings_as_of(spark, location))


# Traffic --------------------------------------------------------------------


def flow_counters(spark: SparkSession, location: str) -> DataFrame:
    return traffic.flow_counters(_requests(spark, location, ["flow", "http_status"]))


def detect_incidents(spark: SparkSession, location: str) -> DataFrame:
    return incidents.detect_incidents(_requests(spark, location, ["flow", "started_at", "finished_at", "http_status"]))


def hot_cases_top_k(spark: SparkSession, location: str) -> DataFrame:
    return traffic.hot_cases_top_k(_requests(spark, location, ["case_id", "http_status"]))


def error_rate_by_minute(spark: SparkSession, location: str) -> DataFrame:
    return traffic.error_rate_by_minute(_requests(spark, location, ["flow", "started_at", "http_status"]))


def request_latency_percentiles(spark: SparkSession, location: str) -> DataFrame:
    return traffic.request_latency_percentiles(_requests(spark, location, ["flow", "started_at", "finished_at"]))


def distinct_cases_touched(spark: SparkSession, location: str) -> DataFrame:
    return traffic.distinct_cases_touched(_requests(spark, location, ["flow", "started_at", "case_id"]))


# Streaming --------------------------------------------------------------------
# Each job processes the whole table as a file stream (availableNow), in a
# run folder of its own, and returns the final result.


def stream_flow_counters(spark: SparkSession, location: str) -> DataFrame:
    spark = prepare(spark)
    return flow_stream.run(spark, table_path(location, "requests"), run_dir(spark, "stream_flow_counters"))


def stream_case_state(spark: SparkSession, location: str) -> DataFrame:
    spark = prepare(spark)
    state = case_stream.run(
        spark,
        table_path(location, "command_log"),
        run_dir(spark, "stream_case_state"),
        _cases(spark, location),
        _notes(spark, location),
    )
    return state.current_cases()


def stream_ordered_replay(spark: SparkSession, location: str) -> DataFrame:
    """The cases after a command stream in any order, put back in order."""
    spark = prepare(spark)
    source, folder = table_path(location, "command_log"), run_dir(spark, "stream_ordered_replay")
    replay = ordered_replay.run(spark, source, folder, _cases(spark, location), _notes(spark, location))
    replay.finish()
    return replay.cases.current_cases()


def stream_dashboard(spark: SparkSession, location: str) -> DataFrame:
    """The last report of the dashboard that follows the command stream."""
    spark = prepare(spark)
    source, folder = table_path(location, "command_log"), run_dir(spark, "stream_dashboard")
    return live_dashboard.run(spark, source, folder, _cases(spark, location), _notes(spark, location)).report()


def stream_with_settings(spark: SparkSession, location: str) -> DataFrame:
    spark = prepare(spark)
    return settings_stream.run(
        spark, table_path(location, "requests"), table_path(location, "settings"), run_dir(spark, "stream_with_settings")
    )


def stream_settings_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Requests tagged with the settings of their time, from streams of both."""
    spark = prepare(spark)
    requests, patches = (table_path(location, t) for t in ("requests", "setting_patches"))
    return settings_history.run(spark, requests, patches, run_dir(spark, "stream_settings_as_of"), _settings(spark, location)).output()


def stream_error_rate_windows(spark: SparkSession, location: str) -> DataFrame:
    spark = prepare(spark)
    return error_stream.run(spark, table_path(location, "requests"), run_dir(spark, "stream_error_rate_windows"))


def queue_request_totals(spark: SparkSession, location: str) -> DataFrame:
    return queue_log.queue_request_totals(
        _requests(spark, location, ["method", "path"]),
        _cases(spark, location, ["status", "case_type", "priority", "sla_due_date", "citizen_name", "case_number"]),
    )
