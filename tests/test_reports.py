"""Reports over time and the hand-out of cases, against plain row-by-row models."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from caseworks.operators import assignment, outlook, traffic
from caseworks.plans import jobs
from caseworks.plans.ordering import running_totals
from caseworks.sources.schemas import CASES, REQUESTS
from tests import models
from tests.compare import norm
from tests.conftest import data_root

AS_OF = dt.datetime(2026, 3, 1)
DAY = dt.timedelta(days=1)


def _same(got, want):
    got = sorted((tuple(norm(x) for x in r) for r in got), key=repr)
    want = sorted((tuple(norm(x) for x in r) for r in want), key=repr)
    assert len(got) == len(want)
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:3]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    location = os.path.join(data_root(), request.param)
    kept = {}

    def rows(name):
        if name not in kept:
            kept[name] = [r.asDict() for r in spark.read.parquet(os.path.join(location, f"{name}.parquet")).distinct().collect()]
        return kept[name]

    return location, rows


def _ok(request):
    return 200 <= request["http_status"] <= 299


def _impact(requests, episodes):
    """``episodes``: (name, started_at, ended_at) in patch order."""
    numbers, during, quiet = Counter(), defaultdict(list), defaultdict(list)
    numbered = []
    for name, start, end in episodes:
        numbers[name] += 1
        numbered.append((name, numbers[name], start, end))
    for r in requests:
        if r["http_status"] is None or r["finished_at"] is None:
            continue
        measured = (not _ok(r), (r["finished_at"] - r["started_at"]) / dt.timedelta(milliseconds=1))
        hit = [e for e in numbered if e[2] <= r["started_at"] and (e[3] is None or r["started_at"] < e[3])]
        for e in hit:
            during[e, r["flow"]].append(measured)
        if not hit:
            quiet[r["flow"]].append(measured)

    def means(values):
        return [sum(v) / len(values) for v in zip(*values)] if values else [None, None]

    return [[*e, flow, len(values), *means(values), *means(quiet[flow])] for (e, flow), values in during.items()]


def test_scenario_impact(spark, tables):
    location, rows = tables
    episodes = [tuple(r)[:3] for r in sorted(jobs.scenario_episodes(spark, location).collect(), key=lambda r: (r.name, r.started_at))]
    _same(jobs.scenario_impact(spark, location).collect(), _impact(rows("requests"), episodes))


def _patch(seq, minute, name, enabled=None, intensity=None):
    return seq, AS_OF + dt.timedelta(minutes=minute), name, enabled, intensity, None


def test_load_report_timeline(spark, tables):
    location, rows = tables
    requests = rows("requests")
    step = dt.timedelta(seconds=15)

    def tick(t):
        return AS_OF + -((AS_OF - t) // step) * step

    started = Counter(tick(r["started_at"]) for r in requests)
    answers = Counter((tick(max(r["started_at"], r["finished_at"] or r["started_at"])), _ok(r)) for r in requests if r["http_status"] is not None)
    patches = [models.decode_patch(p["seq"], p["ts"], p["path"], p["body"]) for p in rows("setting_patches")]
    patches = sorted((p for p in patches if p["reject_reason"] is None and p["name"] == "loadgen"), key=lambda p: p["ts"])
    settings = [s for s in rows("settings") if s["name"] == "loadgen"]
    at, last = min(started), max([*started, *(t for t, _ in answers)])
    total = ok = failed = applied = 0
    want, state = [], models.apply_patches(settings, [])["loadgen"]
    while at <= last:
        total, ok, failed = total + started[at], ok + answers[at, True], failed + answers[at, False]
        if applied < len(patches) and patches[applied]["ts"] <= at:
            while applied < len(patches) and patches[applied]["ts"] <= at:
                applied += 1
            state = models.apply_patches(settings, patches[:applied])["loadgen"]
        want.append([at, state["enabled"], state["intensity"], total - ok - failed, total, ok, failed])
        at += step
    got = jobs.load_report_timeline(spark, location).collect()
    _same(got, want)
    end = max(got, key=lambda r: r.tick)
    (overall,) = jobs.flow_counters(spark, location).where("flow IS NULL").collect()
    assert (end.total, end.ok, end.failed, end.in_flight) == (overall.total, overall.ok, overall.failed, overall.in_flight)


def test_report_ticks_without_requests(spark):
    assert traffic.report_ticks(spark.createDataFrame([], REQUESTS)).count() == 0


def test_running_totals_cross_spans(spark):
    keys = [-9, -8, -1, 0, 3, 7, 8, 40]
    frame = spark.createDataFrame([(k, None if k == 3 else k * k) for k in keys], "k long, n long")
    got = {r.k: r.n for r in running_totals(frame, "k", ["n"], width=4).collect()}
    assert got == {k: sum(x * x for x in keys if x <= k and x != 3) for k in keys}


def test_case_status_history(spark, tables):
    location, rows = tables
    commands = [models.decode_command(r["seq"], r["ts"], r["method"], r["path"], r["body"]) for r in rows("command_log")]
    officers = {c["seq"]: c["actor"] for c in commands}
    cases = rows("cases")
    final, _, _, moves = models.replay(cases, [], commands)
    periods = {c["id"]: [[c["status"], None, None, None]] for c in cases}
    for c in final.values():
        if "_created_seq" in c:
            periods[c["id"]] = [["New", c["created_at"], None, "Intake System"]]
    for seq, ts, case, before, after in moves:
        if before != after:
            periods[case][-1][2] = ts
            periods[case].append([after, ts, None, officers[seq] or "Case Officer"])
    want = [[case, k, *p] for case, stretches in periods.items() for k, p in enumerate(stretches, 1)]
    got = jobs.case_status_history(spark, location).collect()
    _same(got, want)
    assert {r.id: r.status for r in got if r.valid_to is None} == {c["id"]: c["status"] for c in final.values()}


def test_missing_status_notes(spark, tables):
    location, rows = tables
    latest = {}
    for n in sorted(rows("case_notes"), key=lambda n: (n["created_at"], n["id"])):
        for status in models.STATUSES:
            if n["body"] == f'Status changed to "{status}".':
                latest[n["case_id"]] = (status, n["created_at"])
    want = [
        (c["id"], c["status"], *latest[c["id"]], c["updated_at"]) for c in rows("cases") if c["id"] in latest and latest[c["id"]][0] != c["status"]
    ]
    _same(jobs.missing_status_notes(spark, location).collect(), want)


def test_officer_backlog_by_day(spark, tables):
    location, rows = tables
    cases = rows("cases")
    day, want, by_day = min(c["created_at"] for c in cases).replace(hour=0, minute=0, second=0, microsecond=0), [], {}
    groups = defaultdict(list)
    for c in cases:
        groups[c["assigned_officer"]].append(c)
    while day < AS_OF:
        end, sums = day + DAY, [0, 0]
        for officer, own in groups.items():
            still = [c for c in own if c["created_at"] < end and (c["closed_at"] is None or c["closed_at"] >= end)]
            late = [c for c in still if c["sla_due_date"] is not None and c["sla_due_date"] < end]
            want.append((officer, day.date(), len(still), len(late)))
            sums = [sums[0] + len(still), sums[1] + len(late)]
        by_day[day.date()] = tuple(sums)
        day = end
    _same(jobs.officer_backlog_by_day(spark, location).collect(), want)
    assert {r.day: (r.open_at_end, r.overdue_at_end) for r in jobs.open_backlog_by_day(spark, location).collect()} == by_day


def _curves(cases, as_of=AS_OF):
    ages = defaultdict(list)
    for c in cases:
        if c["created_at"] <= as_of:
            closed = c["closed_at"] is not None and c["closed_at"] <= as_of
            ages[c["priority"]].append((max(0, ((c["closed_at"] if closed else as_of) - c["created_at"]) // DAY), closed))
    curves = {}
    for priority, found in ages.items():
        share, curve = 1.0, []
        for age in sorted({a for a, closed in found if closed}):
            risk, closed = sum(a >= age for a, _ in found), sum(a == age and c for a, c in found)
            share *= 1 - closed / risk
            curve.append((age, risk, closed, share))
        curves[priority] = curve
    return curves


def test_closing_curve(spark, tables):
    location, rows = tables
    want = [(priority, *point) for priority, curve in _curves(rows("cases")).items() for point in curve]
    _same(jobs.closing_curve(spark, location).collect(), want)


def test_breach_forecast(spark, tables):
    location, rows = tables
    curves, want = _curves(rows("cases")), []
    for c in rows("cases"):
        due = c["sla_due_date"]
        if c["status"] in models.TERMINAL or due is None or due < AS_OF or c["created_at"] > AS_OF:
            continue
        now, then = (
            [share for age, _, _, share in curves.get(c["priority"], []) if age <= (t - c["created_at"]) // DAY][-1:] or [1.0] for t in (AS_OF, due)
        )
        want.append((c["id"], c["priority"], c["assigned_officer"], due, then[0] / now[0] if now[0] else None))
    got = jobs.breach_forecast(spark, location).collect()
    _same(got, want)
    assert all(r.breach_risk is None or 0 <= r.breach_risk <= 1 for r in got)


def _hand_out(cases):
    rank = {"Urgent": 0, "High": 1, "Medium": 2}
    loads = {c["assigned_officer"]: 0 for c in cases if c["assigned_officer"]}
    waiting = []
    for c in cases:
        if c["status"] not in models.TERMINAL:
            if c["assigned_officer"]:
                loads[c["assigned_officer"]] += 1
            else:
                waiting.append(c)
    never = dt.datetime.max
    for c in sorted(waiting, key=lambda c: (rank.get(c["priority"], 3), c["sla_due_date"] or never, c["id"])):
        officer = min(loads, key=lambda o: (loads[o], o), default=None)
        yield c["id"], officer, loads.get(officer)
        if officer is not None:
            loads[officer] += 1


def test_assign_officers(spark, tables):
    location, rows = tables
    _same(jobs.assign_officers(spark, location).collect(), _hand_out(rows("cases")))


@pytest.mark.parametrize("officers", [[], ["A"], ["B", "A", "A", "A", "C", "C"], ["Zoë"] * 30 + ["ß", "a"]])
def test_assign_officers_fills_up_to_even_loads(spark, officers, monkeypatch):
    monkeypatch.setattr(assignment, "_RUN", 4)
    held = ["New"] * len(officers)
    rows = [
        (i, f"n{i}", "x", "Appeal", status, ["Low", "Urgent"][i % 2], officer, AS_OF + (i * 7 % 5) * DAY, AS_OF, AS_OF, None)
        for i, (officer, status) in enumerate([*zip(officers, held), *[(None, "New"), ("", "In Review")] * 9, (None, "Closed")])
    ]
    frame = spark.createDataFrame(rows, CASES)
    _same(assignment.assign_officers(frame).collect(), _hand_out([dict(zip(CASES.names, r)) for r in rows]))


def test_outlook_of_an_empty_table(spark):
    empty = spark.createDataFrame([], CASES)
    assert outlook.closing_curve(empty).count() == outlook.breach_forecast(empty).count() == assignment.assign_officers(empty).count() == 0
