"""The set-based replay equals applying commands one at a time."""

import os

import duckdb
import pytest

from caseworks import policy
from caseworks.operators.statements import statements
from caseworks.plans import jobs
from caseworks.sources.schemas import CASE_COLUMNS
from tests import models
from tests.compare import assert_same, norm
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=SCALES)
def world(request, spark):
    location = os.path.join(data_root(), request.param)
    raw = spark.read.parquet(os.path.join(location, "command_log.parquet")).distinct()
    decoded = [models.decode_command(r.seq, r.ts, r.method, r.path, r.body) for r in raw.collect()]
    cases = _rows(spark.read.parquet(os.path.join(location, "cases.parquet")).distinct())
    notes = _rows(spark.read.parquet(os.path.join(location, "case_notes.parquet")).distinct())
    model = models.replay(cases, notes, decoded)
    return location, decoded, model


def _same(got, want):
    got = sorted((tuple(norm(x) for x in r) for r in got), key=repr)
    want = sorted((tuple(norm(x) for x in r) for r in want), key=repr)
    assert len(got) == len(want)
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:3]


def test_decode_commands(spark, world):
    location, decoded, _ = world
    got = jobs.decode_commands(spark, location).collect()
    cols = ["seq", "ts", "op", "case_id", "citizen_name", "case_type", "priority", "status", "actor", "note_body", "file_name", "raw", "decode_error"]
    _same(got, [[d[c] for c in cols] for d in decoded])


def test_replay_cases(spark, world):
    location, _, (state, _, _, _) = world
    got = jobs.replay_commands(spark, location).collect()
    cols = ["id", "case_number", "citizen_name", "case_type", "status", "priority", "assigned_officer", "sla_due_date", "created_at", "updated_at", "closed_at"]
    _same(got, [[c[k] for k in cols] for c in state.values()])


def test_rejects(spark, world):
    location, _, (_, _, rejects, _) = world
    _same(jobs.command_rejects(spark, location).collect(), rejects)


def test_replayed_notes(spark, world):
    location, _, (_, appended, _, _) = world
    want = [[n["id"], n["case_id"], n["author"], n["body"], n["created_at"]] for n in appended]
    _same(jobs.replayed_notes(spark, location).collect(), want)


def test_status_transitions(spark, world):
    location, _, (_, _, _, moves) = world
    counts = {}
    for _, _, _, a, b in moves:
        counts[(a, b)] = counts.get((a, b), 0) + 1
    _same(jobs.status_transitions(spark, location).collect(), [[a, b, n] for (a, b), n in counts.items()])


def test_reopened_cases(spark, world):
    location, _, (state, _, _, moves) = world
    per = {}
    for seq, ts, cid, a, b in moves:
        if a in models.TERMINAL and b not in models.TERMINAL:
            n, last = per.get(cid, (0, (-1, None)))
            per[cid] = (n + 1, max(last, (seq, ts)))
    want = [[cid, n, last[1], state[cid]["status"]] for cid, (n, last) in per.items()]
    _same(jobs.reopened_cases(spark, location).collect(), want)


def test_dashboard_after_replay_equals_a_statement_over_the_replayed_cases(spark, world, tmp_path):
    location, _, _ = world
    jobs.replay_commands(spark, location).write.parquet(str(tmp_path / "cases"))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW cases AS SELECT * FROM read_parquet('{tmp_path}/cases/*.parquet')")
    at_log_end = statements()["dashboard"].replace(f"{policy.AS_OF:%Y-%m-%d}", f"{policy.LOG_END:%Y-%m-%d}")
    assert_same(jobs.dashboard_after_replay(spark, location), con, at_log_end)


def test_apply_status_changes_alone(spark, world):
    location, decoded, _ = world
    cases = _rows(spark.read.parquet(os.path.join(location, "cases.parquet")).distinct())
    state, _, _, _ = models.replay(cases, [], [d for d in decoded if d["op"] == "set_status"])
    cols = ["id", "status", "assigned_officer", "updated_at", "closed_at", "sla_due_date"]
    _same(jobs.apply_status_changes(spark, location).collect(), [[c[k] for k in cols] for c in state.values()])


def test_add_notes_alone(spark, world):
    location, decoded, _ = world
    cases = _rows(spark.read.parquet(os.path.join(location, "cases.parquet")).distinct())
    notes = _rows(spark.read.parquet(os.path.join(location, "case_notes.parquet")).distinct())
    _, appended, _, _ = models.replay(cases, notes, [d for d in decoded if d["op"] == "add_note"])
    want = [[n["seq"], n["id"], n["case_id"], n["author"], n["body"], n["created_at"]] for n in appended]
    _same(jobs.add_notes(spark, location).collect(), want)


def test_create_cases_and_ids(spark, world):
    location, decoded, (state, appended, _, _) = world
    created = [c for c in state.values() if "_created_seq" in c]
    _same(jobs.assign_ids(spark, location).collect(), [[c["_created_seq"], c["id"]] for c in created])
    audit = [[n["seq"], n["case_id"], n["author"], n["body"], n["created_at"]] for n in appended if n["op"] != "add_note"]
    _same(jobs.audit_notes(spark, location).collect(), audit)


def test_create_cases_alone(spark, world):
    location, decoded, _ = world
    cases = _rows(spark.read.parquet(os.path.join(location, "cases.parquet")).distinct())
    state, _, _, _ = models.replay(cases, [], [d for d in decoded if d["op"] == "create"])
    want = [[c[k] for k in CASE_COLUMNS] for c in state.values() if "_created_seq" in c]
    _same(jobs.create_cases(spark, location).collect(), want)


def test_validate_intake_reasons(spark, world):
    location, decoded, (_, _, rejects, _) = world
    got = {r.seq: r.reject_reason for r in jobs.validate_intake(spark, location).collect()}
    creates = [d for d in decoded if d["op"] == "create"]
    assert set(got) == {d["seq"] for d in creates}
    refused = {seq: reason for seq, op, reason in rejects if op == "create"}
    assert {s: r for s, r in got.items() if r is not None} == refused


def test_settings_state(spark):
    location = os.path.join(data_root(), "sf0.01")
    raw = spark.read.parquet(os.path.join(location, "setting_patches.parquet")).distinct().collect()
    patches = [models.decode_patch(r.seq, r.ts, r.path, r.body) for r in raw]
    got = jobs.decode_setting_patches(spark, location).collect()
    _same(got, [[p[k] for k in ("seq", "ts", "name", "enabled", "intensity", "reject_reason")] for p in patches])
    settings = _rows(spark.read.parquet(os.path.join(location, "settings.parquet")))
    final = models.apply_patches(settings, patches)
    want = [[s["name"], s["enabled"], s["intensity"], s["updated_at"]] for s in final.values()]
    _same(jobs.settings_state(spark, location).collect(), want)
    assert [r.name for r in jobs.settings_state(spark, location).collect()] == sorted(final)
