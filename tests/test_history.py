"""Settings history, references and telemetry against direct models."""

import bisect
import datetime as dt
import hashlib
import json
import math
import os

import pytest

from caseworks.plans import jobs
from tests import models
from tests.compare import norm
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]
SCENARIOS = ["HIGH_CPU", "DB_FAILURE_RATE", "BACKEND_SLOWDOWN"]


def _same(got, want):
    got = sorted((tuple(norm(x) for x in r) for r in got), key=repr)
    want = sorted((tuple(norm(x) for x in r) for r in want), key=repr)
    assert len(got) == len(want)
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:3]


@pytest.fixture(scope="module", params=SCALES)
def tables(request, spark):
    location = os.path.join(data_root(), request.param)

    def rows(name):
        return [r.asDict() for r in spark.read.parquet(os.path.join(location, f"{name}.parquet")).distinct().collect()]

    raw = rows("setting_patches")
    patches = [models.decode_patch(p["seq"], p["ts"], p["path"], p["body"]) for p in raw]
    return location, rows, patches


def _state_at(settings, patches, t):
    return models.apply_patches(settings, [p for p in patches if p["ts"] <= t])


def test_settings_as_of(spark, tables):
    location, rows, patches = tables
    settings = rows("settings")
    counted = sorted((p for p in patches if p["reject_reason"] is None), key=lambda p: p["ts"])
    times = [p["ts"] for p in counted]
    cache = {}
    want = []
    for r in rows("requests"):
        k = bisect.bisect_right(times, r["started_at"])
        if k not in cache:
            cache[k] = models.apply_patches(settings, counted[:k])
        s = cache[k]
        row = [r["seq"], r["started_at"], r["flow"], r["http_status"]]
        for n in SCENARIOS:
            row += [bool(s[n]["enabled"] and s[n]["intensity"] > 0), s[n]["intensity"]]
        row += [s["loadgen"]["enabled"], s["loadgen"]["intensity"]]
        want.append(row)
    _same(jobs.settings_as_of(spark, location).collect(), want)


def test_errors_during_scenarios(spark, tables):
    location, _, _ = tables
    counts = {}
    for row in jobs.settings_as_of(spark, location).collect():
        if row.http_status is not None:
            total, failed = counts.get((row.flow, row.db_failure_rate_on), (0, 0))
            counts[row.flow, row.db_failure_rate_on] = total + 1, failed + (not 200 <= row.http_status <= 299)
    want = [[flow, on, total, failed, failed / total, 1 - failed / total] for (flow, on), (total, failed) in counts.items()]
    _same(jobs.errors_during_scenarios(spark, location).collect(), want)


def test_scenario_episodes(spark, tables):
    location, rows, patches = tables
    settings = {s["name"]: s for s in rows("settings")}
    want = []
    for name in SCENARIOS:
        s = dict(settings[name])
        steps = [(s["updated_at"], bool(s["enabled"] and s["intensity"] > 0), s["intensity"])]
        for p in sorted(patches, key=lambda p: p["seq"]):
            if p["reject_reason"] is not None or p["name"] != name:
                continue
            if p["enabled"] is not None:
                s["enabled"] = p["enabled"]
            if p["intensity"] is not None:
                s["intensity"] = p["intensity"]
            steps.append((p["ts"], bool(s["enabled"] and s["intensity"] > 0), s["intensity"]))
        run = None
        for ts, on, intensity in steps:
            if on and run is None:
                run = [ts, intensity]
            elif on:
                run[1] = max(run[1], intensity)
            elif run is not None:
                want.append((name, run[0], ts, run[1]))
                run = None
        if run is not None:
            want.append((name, run[0], None, run[1]))
    _same(jobs.scenario_episodes(spark, location).collect(), want)


def test_unknown_case_refs(spark, tables):
    location, rows, _ = tables
    ids = {c["id"] for c in rows("cases")}
    raw = rows("command_log")
    decoded = [models.decode_command(r["seq"], r["ts"], r["method"], r["path"], r["body"]) for r in raw]
    want = [("command", d["seq"], d["case_id"]) for d in decoded if d["op"] in ("set_status", "add_note") and d["case_id"] not in ids]
    want += [("note", n["id"], n["case_id"]) for n in rows("case_notes") if n["case_id"] not in ids]
    want += [("request", r["seq"], r["case_id"]) for r in rows("requests") if r["case_id"] is not None and r["case_id"] not in ids]
    _same(jobs.unknown_case_refs(spark, location).collect(), want)


def test_validate_status_and_notes(spark, tables):
    location, rows, _ = tables
    decoded = [models.decode_command(r["seq"], r["ts"], r["method"], r["path"], r["body"]) for r in rows("command_log")]
    status = [
        (d["seq"], d["case_id"], d["status"], d["actor"] or None,
         "malformed_body" if d["decode_error"] else None if d["status"] in models.STATUSES else "invalid_status")
        for d in decoded if d["op"] == "set_status"
    ]
    _same(jobs.validate_status(spark, location).collect(), status)
    notes = [
        (d["seq"], d["case_id"], d["actor"] or "Case Officer", d["note_body"],
         "malformed_body" if d["decode_error"] else None if d["note_body"] else "empty_body")
        for d in decoded if d["op"] == "add_note"
    ]
    _same(jobs.validate_notes(spark, location).collect(), notes)


def test_intake_with_attachment(spark, tables):
    location, rows, _ = tables
    cases = rows("cases")
    decoded = [models.decode_command(r["seq"], r["ts"], r["method"], r["path"], r["body"]) for r in rows("command_log")]
    state, _, _, _ = models.replay(cases, [], [d for d in decoded if d["op"] == "create"])
    by_seq = {}
    for a in rows("attachments"):
        by_seq.setdefault(a["seq"], []).append(a)
    want = []
    for c in state.values():
        if "_created_seq" not in c:
            continue
        seq = c["_created_seq"]
        for a in by_seq.get(seq, [None]):
            if a is None:
                want.append((seq, c["id"], "application.pdf", None, None, None, None, None))
                continue
            name = a["file_name"] or "application.pdf"
            content = bytes(a["content"])
            pages = max(1, math.ceil(len(content) / 65536))
            digest = hashlib.sha256(content + name.encode()).hexdigest()[:16]
            want.append((seq, c["id"], name, len(content) > 0, pages, pages * 64, digest, "application/pdf"))
    _same(jobs.intake_with_attachment(spark, location).collect(), want)


def test_export_case_json_matches_detail(spark, tables):
    location, _, _ = tables
    detail = {r.id: r for r in jobs.case_detail(spark, location).collect()}
    exported = jobs.export_case_json(spark, location).collect()
    assert len(exported) == len(detail)

    def iso(ts):
        return None if ts is None else ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ")

    for row in exported[:500]:
        doc = json.loads(row.json)
        d = detail[row.id]
        assert doc["sla_breached"] == d.sla_breached
        assert doc["assigned_officer"] == d.assigned_officer and "closed_at" in doc
        assert doc["created_at"] == iso(d.created_at) and doc["closed_at"] == iso(d.closed_at)
        assert [n["id"] for n in doc["notes"]] == [n.id for n in d.notes]
        assert [n["body"] for n in doc["notes"]] == [n.body for n in d.notes]
        assert [x["checksum"] for x in doc["documents"]] == [x.checksum for x in d.documents]


def test_latency_percentiles_within_one_percent(spark, tables):
    location, rows, _ = tables
    by_flow = {}
    for r in rows("requests"):
        if r["finished_at"] is not None:
            ms = (r["finished_at"] - r["started_at"]) / dt.timedelta(milliseconds=1)
            by_flow.setdefault(r["flow"], []).append(ms)
    got = {r.flow: r for r in jobs.request_latency_percentiles(spark, location).collect()}
    assert set(got) == set(by_flow)
    for flow, values in by_flow.items():
        values.sort()
        n = len(values)
        assert got[flow].requests == n
        for q, est in ((0.5, got[flow].p50), (0.95, got[flow].p95), (0.99, got[flow].p99)):
            exact = math.ceil(q * n)
            lo, hi = bisect.bisect_left(values, est) + 1, bisect.bisect_right(values, est)
            assert lo <= hi, "estimate is not a latency of the flow"
            assert min(abs(lo - exact), abs(hi - exact)) <= max(1, 0.01 * n) or lo <= exact <= hi


def test_distinct_cases_touched(spark, tables):
    location, rows, _ = tables
    exact = {}
    for r in rows("requests"):
        if r["case_id"] is not None:
            key = (r["flow"], r["started_at"].date())
            n, s = exact.get(key, (0, set()))
            s.add(r["case_id"])
            exact[key] = (n + 1, s)
    got = {(r.flow, r.day): r for r in jobs.distinct_cases_touched(spark, location).collect()}
    assert set(got) == set(exact)
    for key, (n, s) in exact.items():
        assert got[key].requests == n
        if len(s) < 1000:
            assert got[key].cases == len(s)
        else:
            assert abs(got[key].cases - len(s)) <= 0.05 * len(s)
