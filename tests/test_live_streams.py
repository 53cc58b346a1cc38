"""Streams that keep little: seen keys as ranges, counts instead of cases."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from caseworks import policy
from caseworks.operators import caseload
from caseworks.plans import jobs
from caseworks.sources import sinks
from caseworks.sources.schemas import CASES, REQUESTS
from caseworks.sources.tables import read_distinct, read_raw
from caseworks.streaming import case_state, flow_counters
from caseworks.streaming.live_dashboard import LiveDashboard
from caseworks.streaming.seen_keys import BLOCK_BITS, SeenKeys
from tests.compare import rows_of_spark
from tests.conftest import data_root

LOCATION = os.path.join(data_root(), "sf0.01")
START = dt.datetime(2026, 3, 1)


def test_requests_count_once_and_their_keys_stay_few(spark, tmp_path):
    """Batches overlap, one comes late and one runs twice; keys start near a block's end."""
    counters, rng = flow_counters.FlowCounters(spark, str(tmp_path)), random.Random(2)
    first = (1 << BLOCK_BITS) - 350
    batches = [list(range(first + 100 * k, first + 100 * k + 130)) for k in range(8)]
    batches.insert(6, batches.pop(2)[20:] + [first + 5] * 3)
    seen, sizes = set(), []
    for k, keys in enumerate(batches):
        rng.shuffle(keys)
        rows = [(key, START, None, "a" if key % 3 else "b", "GET", "/", None, 200 if key % 2 else None) for key in keys]
        for _ in range(1 + (k == 3)):
            counters.apply(spark.createDataFrame(rows, REQUESTS), k)
        seen |= set(keys)
        report = {r.flow: r.total for r in flow_counters.latest_report(spark, str(tmp_path)).collect()}
        assert report == {None: len(seen), "a": sum(key % 3 > 0 for key in seen), "b": sum(key % 3 == 0 for key in seen)}
        ranges = counters.seen.ranges(k).collect()
        assert {key for r in ranges for key in range(r.low, r.high + 1)} == seen
        sizes.append(len(ranges))
    assert max(sizes) <= 3 and sizes[-1] <= 3


def test_ranges_of_scattered_and_negative_keys(spark, tmp_path):
    seen = SeenKeys(spark, str(tmp_path), "k")
    for batch, keys in enumerate([[-3, -1, 5, 1 << 40], [-2, 7, 7, None], [6, 0]]):
        seen.remember(spark.createDataFrame([(k,) for k in keys], "k long"), batch)
    assert sorted((r.low, r.high) for r in seen.ranges(2).collect()) == [(-3, -1), (0, 0), (5, 7), (1 << 40, 1 << 40)]


def _change(seq, case, status, minute=0):
    return seq, START + dt.timedelta(minutes=minute), "PATCH", f"/api/cases/{case}/status", f'{{"status": "{status}"}}'


LOG = "seq long, ts timestamp, method string, path string, body string"


def test_compaction_writes_only_changed_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(case_state, "RANGE_BITS", 3)
    rows = [(i, f"n{i}", "x", "Appeal", "New", "Low", None, START, START, START, None) for i in range(40)]
    cases = spark.createDataFrame(rows, CASES)
    state = case_state.CaseState(spark, str(tmp_path), cases, read_distinct(spark, LOCATION, "case_notes").limit(0), compact_every=2)
    for batch, case in enumerate([1, 2, 9, 3, 9]):
        state.apply(spark.createDataFrame([_change(batch + 1, case, "Closed")], LOG), batch)
    written = {b: sorted(d for d in sinks.list_dirs(spark, state.folder("base", b)) if d.startswith("_range")) for b in (0, 2, 4)}
    assert written == {0: [f"_range={r}" for r in range(5)], 2: ["_range=0", "_range=1"], 4: ["_range=0", "_range=1"]}
    assert {r.id: r.status for r in state.current_cases().collect()} == {i: "Closed" if i in (1, 2, 3, 9) else "New" for i in range(40)}


def test_live_dashboard_equals_the_dashboard_after_each_batch(spark, tmp_path):
    """Commands arrive out of order, and one batch runs twice."""
    cases, notes = (read_distinct(spark, LOCATION, t) for t in ("cases", "case_notes"))
    board = LiveDashboard(spark, str(tmp_path), cases, notes, compact_every=2)
    assert rows_of_spark(board.report()) == rows_of_spark(caseload.dashboard(cases))
    latest = policy.AS_OF.replace(tzinfo=None)
    for batch in range(4):
        rows = read_raw(spark, LOCATION, "command_log").where(F.pmod(F.hash("seq"), F.lit(4)) == batch).cache()
        for _ in range(1 + (batch == 1)):  # once more, as after a failure before its commit
            board.apply(rows, batch)
        latest = max(latest, rows.agg(F.max("ts")).first()[0])
        assert rows_of_spark(board.report()) == rows_of_spark(caseload.dashboard(board.cases.current_cases(), latest))


def test_dashboard_of_a_whole_stream(spark):
    as_of = max(policy.AS_OF.replace(tzinfo=None), read_raw(spark, LOCATION, "command_log").agg(F.max("ts")).first()[0])
    want = caseload.dashboard(jobs.replay_commands(spark, LOCATION), as_of)
    assert rows_of_spark(jobs.stream_dashboard(spark, LOCATION)) == rows_of_spark(want)
