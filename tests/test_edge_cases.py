"""Edge cases on small hand-built tables. Names, officers and texts below are
made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caseworks import policy
from caseworks.operators import caseload, queue, records, workflow
from caseworks.sources import decoding
from caseworks.sources.schemas import CASE_NOTES, CASES, COMMAND_LOG

UTC = dt.timezone.utc
AS_OF = policy.AS_OF


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def nv(*a):
    """A collected timestamp: naive, in UTC."""
    return dt.datetime(*a)


def case(i, status="New", priority="Medium", due=None, created=None, closed=None, officer=None, name="Pat Doe", kind="Appeal"):
    created = created or ts(2026, 1, 1)
    return (i, f"CSA-2026-{i:06d}", name, kind, status, priority, officer, due, created, created, closed)


@pytest.fixture
def cases_of(spark):
    def make(rows):
        return spark.createDataFrame(rows, CASES)

    return make


def test_empty_dashboard_has_zeros_and_every_label(spark, cases_of):
    row = caseload.dashboard(cases_of([])).collect()[0]
    assert (row.total, row.open, row.sla_breaches, row.avg_days_to_close) == (0, 0, 0, None)
    assert set(row.by_status) == set(policy.STATUSES) and set(row.by_status.values()) == {0}
    assert len(row.by_type) == 4 and len(row.by_priority) == 4
    assert caseload.zero_filled_counts(cases_of([])).count() == 14
    assert caseload.caseload_totals(cases_of([])).collect()[0].asDict() == {"total": 0, "open": 0, "sla_breaches": 0}
    assert caseload.breach_by_type_priority(cases_of([])).collect()[0].asDict() == {
        "case_type": None, "priority": None, "total": 0, "open": 0, "breached": 0}


def test_status_variants_are_open_and_get_their_own_label(cases_of):
    rows = [case(1, "closed"), case(2, "Approved "), case(3, "Closed", closed=ts(2026, 1, 3))]
    dash = caseload.dashboard(cases_of(rows)).collect()[0]
    assert dash.open == 2
    assert dash.by_status["closed"] == 1 and dash.by_status["Approved "] == 1 and dash.by_status["Closed"] == 1
    assert dash.avg_days_to_close == 2.0


def test_breach_flag_edges(cases_of):
    rows = [
        case(1, due=AS_OF),
        case(2, due=AS_OF - dt.timedelta(microseconds=1)),
        case(3, due=None),
        case(4, "Denied", due=None),
        case(5, "Closed", due=ts(2020, 1, 1)),
    ]
    flags = {r.id: r.sla_breached for r in queue.sla_breach_flag(cases_of(rows)).collect()}
    assert flags == {1: False, 2: True, 3: None, 4: False, 5: False}


def test_no_due_date_sorts_last_within_priority(cases_of):
    rows = [case(1, due=None), case(2, due=ts(2026, 2, 1)), case(3, priority="Urgent", due=None), case(4, priority="urgent", due=ts(2020, 1, 1))]
    order = [r.id for r in queue.triage_order(cases_of(rows)).orderBy("position").collect()]
    assert order == [3, 2, 1, 4]


def test_search_case_folding_and_wildcards(cases_of):
    rows = [case(1, name="Jo SMITH"), case(2, name="Ann Smyth"), case(3, name="Zoë Lane"), case(4, name="100% Ltd"), case(5, name="a_b"),
            case(6, name="back\\slash x")]
    df = cases_of(rows)

    def ids(q):
        return sorted(r.id for r in queue.search_cases(df, q).collect())

    assert ids("smith") == [1]
    assert ids("sm_th") == [1, 2]
    assert ids("%") == [1, 2, 3, 4, 5, 6]
    assert ids("zoe") == []
    assert ids("ZOË") == [3]
    assert ids("0\\%") == [4]
    assert ids("a\\_b") == [5]
    assert ids("\\Smith") == [1]
    assert ids("000004") == [4]
    assert ids(None) == ids("") == [1, 2, 3, 4, 5, 6]
    assert ids("k\\\\s") == [6]
    assert ids("\\\\slash") == [6]
    assert ids("slash x\\") == [6]


def test_page_clamps_and_past_the_end(cases_of):
    df = cases_of([case(i, due=ts(2026, 1, 1) + dt.timedelta(days=i)) for i in range(1, 8)])
    assert [r.position for r in queue.queue_page(df, page=0, page_size=0).collect()] == [1]
    assert queue.queue_page(df, page=1, page_size=500).count() == 7
    assert queue.queue_page(df, page=9, page_size=2).count() == 0
    s = queue.page_summary(df, page=9, page_size=2).collect()[0]
    assert (s.total, s.page, s.page_size, s.from_row, s.to_row, s.pages) == (7, 9, 2, 17, 7, 4)
    assert s.page_links == []
    s = queue.page_summary(df, page=3, page_size=2).collect()[0]
    assert s.page_links == [1, 2, 3, 4]
    one = queue.page_summary(df, page=1, page_size=100).collect()[0]
    assert one.page_links == [] and one.pages == 1
    empty = queue.page_summary(df, queue.QueueFilters(status="Nope")).collect()[0]
    assert (empty.total, empty.from_row, empty.to_row, empty.pages) == (0, 0, 0, 1)


def test_deep_page_uses_full_numbering(cases_of, monkeypatch):
    df = cases_of([case(i, due=ts(2026, 1, 1) + dt.timedelta(hours=i)) for i in range(1, 40)])
    shallow = [r.id for r in queue.queue_page(df, page=3, page_size=5).collect()]
    monkeypatch.setattr(queue, "TOP_K_LIMIT", 1)
    deep = [r.id for r in queue.queue_page(df, page=3, page_size=5).collect()]
    assert sorted(shallow) == sorted(deep) == list(range(11, 16))


def _commands(spark, rows):
    raw = spark.createDataFrame(rows, COMMAND_LOG)
    return decoding.decode_commands(raw)


def _replay(spark, cases, rows):
    return workflow.Replay(spark.createDataFrame(cases, CASES), spark.createDataFrame([], CASE_NOTES), _commands(spark, rows))


def test_create_with_lower_case_priority_gets_medium(spark):
    r = _replay(spark, [case(5)], [(1, ts(2026, 3, 2), "POST", "/api/cases/", '{"citizenName": "Ann", "caseType": "Appeal", "priority": "urgent"}')])
    new = r.new_cases.collect()[0]
    assert (new.id, new.priority, new.status, new.case_number) == (6, "Medium", "New", "CSA-2026-000006")
    assert new.sla_due_date == nv(2026, 3, 23)


@pytest.mark.parametrize("span_bits", [0, 1, 20])
def test_closing_time_history(spark, monkeypatch, span_bits):
    monkeypatch.setattr(workflow, "SPAN_BITS", span_bits)
    cmds = [
        (1, ts(2026, 3, 2), "PATCH", "/api/cases/1/status", '{"status": "Approved"}'),
        (2, ts(2026, 3, 3), "PATCH", "/api/cases/1/status", '{"status": "Closed"}'),
        (3, ts(2026, 3, 2), "PATCH", "/api/cases/2/status", '{"status": "Closed"}'),
        (4, ts(2026, 3, 3), "PATCH", "/api/cases/2/status", '{"status": "In Review"}'),
        (5, ts(2026, 3, 4), "PATCH", "/api/cases/2/status", '{"status": "Denied"}'),
        (6, ts(2026, 3, 5), "PATCH", "/api/cases/3/status", '{"status": "In Review", "officer": ""}'),
    ]
    r = _replay(spark, [case(1), case(2), case(3, officer="Officer A")], cmds)
    out = {c.id: c for c in r.result_cases.collect()}
    assert out[1].closed_at == nv(2026, 3, 2) and out[1].status == "Closed"
    assert out[2].closed_at == nv(2026, 3, 4) and out[2].status == "Denied"
    assert out[3].assigned_officer == "Officer A"
    notes = {n.seq: n for n in r.appended_notes.collect()}
    assert notes[6].author == "Case Officer" and notes[6].body == 'Status changed to "In Review".'


def test_command_before_and_after_its_create(spark):
    cmds = [
        (1, ts(2026, 3, 2), "POST", "/api/cases/6/notes", '{"body": "too early"}'),
        (2, ts(2026, 3, 2), "POST", "/api/cases", '{"citizenName": "Ann", "caseType": "Appeal"}'),
        (3, ts(2026, 3, 3), "POST", "/api/cases/6/notes", '{"body": "on time"}'),
    ]
    r = _replay(spark, [case(5)], cmds)
    assert {(x.seq, x.reason) for x in r.rejects.collect()} == {(1, "case_not_found")}
    assert r.result_cases.where(F.col("id") == 6).collect()[0].updated_at == nv(2026, 3, 3)


def test_note_of_spaces_accepted_unless_trimmed(spark):
    cmds = [(1, ts(2026, 3, 2), "POST", "/api/cases/1/notes", '{"body": " \\t\\n "}'), (2, ts(2026, 3, 2), "POST", "/api/cases/1/notes", '{"body": "\\u00a0ok\\u2003"}')]
    decoded = _commands(spark, cmds)
    plain = {r.seq: r.reject_reason for r in workflow.validate_notes(decoded).collect()}
    trimmed = {r.seq: (r.reject_reason, r.body) for r in workflow.validate_notes(decoded, trim=True).collect()}
    assert plain == {1: None, 2: None}
    assert trimmed == {1: ("empty_body", ""), 2: (None, "ok")}


def test_decoding_odd_bodies(spark):
    cmds = [
        (1, ts(2026, 3, 2), "POST", "/api/cases", None),
        (2, ts(2026, 3, 2), "POST", "/api/cases", "[1, 2]"),
        (3, ts(2026, 3, 2), "POST", "/api/cases", '{"citizenName": "Ann'),
        (4, ts(2026, 3, 2), "POST", "/api/cases", '{"citizenName": "Ren\\u00e9", "caseType": 3, "priority": null}'),
        (5, ts(2026, 3, 2), "PATCH", "/api/cases/ 12 /status", '{"status": "New"}'),
        (6, ts(2026, 3, 2), "PATCH", "/api/cases/1e3/status", "{}"),
        (7, ts(2026, 3, 2), "PATCH", "/api/cases/99999999999999999999/status", "{}"),
        (8, ts(2026, 3, 2), "DELETE", "/api/cases/1", "{}"),
        (9, ts(2026, 3, 2), "POST", "/api/cases", '{"citizenName": "Ann"} trailing'),
    ]
    out = {r.seq: r for r in _commands(spark, cmds).collect()}
    assert out[1].decode_error is None and out[1].citizen_name is None
    assert out[2].decode_error is None and out[2].citizen_name is None
    assert out[3].decode_error == "malformed_body" and out[3].raw == '{"citizenName": "Ann'
    assert (out[4].citizen_name, out[4].case_type, out[4].priority) == ("René", "3", None)
    assert out[5].case_id == 12 and out[6].case_id is None and out[7].case_id is None
    assert out[8].op == "unknown" and out[9].decode_error == "malformed_body"


def test_documents_for_case_seven(spark, cases_of):
    docs = records.document_manifest(cases_of([case(7)])).orderBy("position").collect()
    assert len(docs) == 4
    assert (docs[0].name, docs[0].pages) == ("Income Verification.pdf", 8)


def test_case_detail_survives_missing_documents(spark, cases_of, tmp_path):
    cases = cases_of([case(7), case(8)])
    notes = spark.createDataFrame([], CASE_NOTES)
    missing = str(tmp_path / "no_such_documents")
    out = records.case_detail(cases, notes, documents=lambda: spark.read.parquet(missing)).collect()
    assert len(out) == 2
    assert all(r.documents == [] and r.documents_error for r in out)
    derived = records.document_manifest(cases)
    given = {r.id: r.documents for r in records.case_detail(cases, notes, documents=derived).collect()}
    plain = {r.id: r.documents for r in records.case_detail(cases, notes).collect()}
    assert given == plain


def test_write_snapshot_round_trip(spark, cases_of, tmp_path):
    from caseworks.sources.sinks import write_snapshot
    from tests.compare import rows_of_spark

    cases = cases_of([case(1, "Closed", closed=ts(2026, 1, 2)), case(2)])
    notes = spark.createDataFrame([(1, 1, "Ann", "made-up note", ts(2026, 1, 2))], CASE_NOTES)
    path = write_snapshot(cases, notes, str(tmp_path / "snap"), partition_by_status=True)
    back = spark.read.schema(CASES).parquet(path + "/cases").select(*CASES.fieldNames())
    assert rows_of_spark(back) == rows_of_spark(cases)
    assert rows_of_spark(spark.read.parquet(path + "/new_notes")) == rows_of_spark(notes)


def test_display_slugs_and_dates(cases_of):
    rows = [case(1, "Approved ", priority=" Very\tHigh", officer=""), case(2, "In  Review", due=ts(2026, 3, 1, 23, 59))]
    out = {r.id: r for r in queue.display_columns(cases_of(rows)).collect()}
    assert out[1].status_slug == "approved-" and out[1].priority_slug == "-very-high"
    assert out[1].officer_display == "Unassigned" and out[1].due_display == "—" and out[1].closed_display == "—"
    assert out[2].status_slug == "in-review" and out[2].due_display == "Mar 1, 2026"
    assert out[2].created_display == "Jan 1, 2026"


def test_numbering_helpers_agree(spark):
    from caseworks.plans.ordering import number_by_key, number_rows, number_within

    keys = [1, 2, 5, 70000, 70001, 200000, -3, 65535, 65536]
    df = spark.createDataFrame([(k, k % 3) for k in keys], "seq long, g long").repartition(5)
    want = {k: i + 1 for i, k in enumerate(sorted(keys))}
    assert {r.seq: r.position for r in number_by_key(df, "seq", width=4).collect()} == want
    far = df.withColumn("seq", F.col("seq") * 10**13)  # one bucket for each row, in many blocks
    assert {r.seq // 10**13: r.position for r in number_by_key(far, "seq").collect()} == want
    assert {r.seq: r.position for r in number_by_key(df, "seq").collect()} == want
    assert {r.seq: r.position for r in number_rows(df, ["seq"], partitions=3).collect()} == want
    within = {r.seq: r.n for r in number_within(df, ["g"], ["seq"], partitions=3).collect()}
    for g in range(3):
        members = sorted(k for k in keys if k % 3 == g)
        assert [within[k] for k in members] == list(range(1, len(members) + 1))


def test_lookup_by_one_id_list_or_frame(spark, cases_of):
    df = cases_of([case(1), case(2), case(3)])
    assert [r.id for r in queue.lookup_cases(df, 2).collect()] == [2]
    assert sorted(r.id for r in queue.lookup_cases(df, [3, 3, 9, 1]).collect()) == [1, 3]
    ids = spark.createDataFrame([(2,), (2,), (7,)], "case_id long")
    assert [r.id for r in queue.lookup_cases(df, ids).collect()] == [2]
    notes = spark.createDataFrame([], CASE_NOTES)
    assert [r.id for r in records.case_detail(df, notes, ids=1).collect()] == [1]
