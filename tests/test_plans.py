"""Physical plan properties: pushdown, top-k, single scans, no Python."""

import os
import re

import pytest

from caseworks.operators import caseload, queue
from caseworks.plans import jobs
from caseworks.plans.ordering import stable
from caseworks.sources.tables import read_distinct
from tests.conftest import data_root

LOCATION = os.path.join(data_root(), "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_equality_filter_reaches_the_scan(spark):
    cases = read_distinct(spark, LOCATION, "cases")
    p = plan(queue.filter_cases(cases, status="In Review", priority="High"))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(priority), EqualTo(status,In Review), EqualTo(priority,High)]" in p


def test_projection_reaches_the_scan(spark):
    p = plan(caseload.count_by_status(read_distinct(spark, LOCATION, "cases", ["status"])))
    assert "ReadSchema: struct<id:bigint,status:string>" in p


def test_queue_page_is_a_top_k(spark):
    p = plan(queue.queue_page(read_distinct(spark, LOCATION, "cases"), page=2))
    assert "TakeOrderedAndProject" in p


@pytest.mark.parametrize(
    "job, unread",
    [(jobs.case_with_notes, "citizen_name"), (jobs.stale_open_cases, "citizen_name"), (jobs.stale_open_cases, "author"),
     (jobs.unknown_case_refs, "body")],
)
def test_columns_that_a_job_does_not_use_are_not_read(spark, job, unread):
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", job(spark, LOCATION)._jdf.queryExecution().toString())
    assert schemas and not any(f"{unread}:" in schema for schema in schemas)


def test_settings_are_tagged_with_one_shuffle_of_the_requests(spark):
    p = plan(jobs.settings_as_of(spark, LOCATION))
    assert len(re.findall(r"Exchange hashpartitioning\(seq", p)) == 1 and "rangepartitioning" not in p


def test_dashboard_scans_once(spark):
    p = plan(caseload.dashboard(read_distinct(spark, LOCATION, "cases")))
    assert p.count("FileScan parquet") == 1
    assert "Expand" in p


@pytest.mark.parametrize("job", [jobs.fingerprint_attachments, jobs.intake_with_attachment])
def test_uploaded_contents_are_not_shuffled(spark, job):
    text = job(spark, LOCATION)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text)
    assert exchanges and not any("content#" in columns for columns in exchanges)


NON_STREAMING = [
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
    and not n.startswith("stream_") and n not in {"replay_output", "export_case_json", "ingest_case_snapshot", "cascade_delete",
                                                   "ingest_request_log", "add_notes", "settings_state", "replay_commands"}
]


@pytest.mark.parametrize("name", NON_STREAMING)
def test_no_python_evaluation(spark, name):
    p = plan(getattr(jobs, name)(spark, LOCATION))
    assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p


@pytest.mark.parametrize("job", [jobs.settings_state, jobs.settings_as_of, jobs.scenario_episodes, jobs.errors_during_scenarios])
def test_bodies_of_settings_updates_are_parsed_once(spark, job, monkeypatch):
    parses = []

    def count(frame):
        parses.append(frame._jdf.queryExecution().optimizedPlan().toString().count("parseJson"))
        return stable(frame)

    monkeypatch.setattr(jobs, "stable", count)
    assert "parseJson" not in job(spark, LOCATION)._jdf.queryExecution().optimizedPlan().toString()
    assert len(parses) == 1 and 1 <= parses[0] <= 2
