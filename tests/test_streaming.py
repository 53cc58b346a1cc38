"""Each stream, fed in several files over several micro-batches and a
restart, ends equal to its batch twin."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from caseworks.operators import traffic
from caseworks.operators.workflow import Replay
from caseworks.plans import jobs
from caseworks.sources.decoding import decode_commands
from caseworks.sources.tables import read_distinct, read_raw
from caseworks.streaming import case_state, error_windows, flow_counters, settings_tags
from tests.compare import rows_of_spark
from tests.conftest import data_root

LOCATION = os.path.join(data_root(), "sf0.01")


def _split(spark, table, order, parts, root):
    """Writes ``table`` as ``parts`` files, in ``order``, into two folders:
    the first half, and all of them (for the run after a restart)."""
    df = read_raw(spark, LOCATION, table).withColumn("_part", F.pmod(F.abs(F.hash(order)), F.lit(parts)))
    first, full = os.path.join(root, "first"), os.path.join(root, "full")
    for p in range(parts):
        chunk = df.where(F.col("_part") == p).drop("_part").coalesce(1)
        chunk.write.parquet(os.path.join(full, f"part{p}"))
        if p < parts // 2:
            chunk.write.parquet(os.path.join(first, f"part{p}"))
    return first, full


def _files(folder):
    return [os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")]


def _stage(paths, target):
    """Links the given files into one flat folder, as arriving files, with
    modification times in the order given (the order the source reads them)."""
    os.makedirs(target, exist_ok=True)
    for i, p in enumerate(sorted(paths)):
        dest = os.path.join(target, f"{i:04d}.parquet")
        if not os.path.exists(dest):
            os.link(p, dest)
            os.utime(dest, (1_700_000_000 + i, 1_700_000_000 + i))
    return target


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="caseworks-stream-")


def test_flow_counters_stream_equals_batch(spark, scratch):
    root = os.path.join(scratch, "flow")
    first, full = _split(spark, "requests", "seq", 4, root)
    feed = os.path.join(root, "feed")
    out = os.path.join(root, "out")
    flow_counters.run(spark, _stage(_files(first), feed), out, files_per_trigger=1)
    early = {r.flow: r.total for r in flow_counters.latest_report(spark, out).collect()}
    final = flow_counters.run(spark, _stage(_files(full) + _files(first), feed), out, files_per_trigger=1)
    batch = traffic.flow_counters(read_distinct(spark, LOCATION, "requests"))
    assert rows_of_spark(final) == rows_of_spark(batch)
    late = {r.flow: r.total for r in final.collect()}
    assert all(late[f] >= n for f, n in early.items())


def test_case_state_stream_in_seq_order_equals_replay(spark, scratch):
    root = os.path.join(scratch, "cases")
    cmd = read_raw(spark, LOCATION, "command_log")
    # Files cut by seq ranges, so batches arrive in seq order.
    bounds = cmd.agg(F.min("seq"), F.max("seq")).collect()[0]
    step = (bounds[1] - bounds[0]) // 4 + 1
    staged = cmd.withColumn("_part", ((F.col("seq") - bounds[0]) / step).cast("int"))
    feed = os.path.join(root, "feed")
    for p in range(4):
        staged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(root, "src", f"p{p}"))
    files = sorted(_files(os.path.join(root, "src")))
    cases = read_distinct(spark, LOCATION, "cases")
    notes = read_distinct(spark, LOCATION, "case_notes")
    out = os.path.join(root, "out")
    case_state.run(spark, _stage(files[:2], feed), out, cases, notes, files_per_trigger=1, compact_every=3)
    state = case_state.run(spark, _stage(files, feed), out, cases, notes, files_per_trigger=1, compact_every=3)
    assert rows_of_spark(state.current_cases()) == rows_of_spark(jobs.replay_commands(spark, LOCATION))
    replayed = jobs.replayed_notes(spark, LOCATION)
    appended = state.all_notes().join(notes, "id", "left_anti")
    assert rows_of_spark(appended.select("id", "case_id", "author", "body", "created_at")) == rows_of_spark(replayed)
    assert state.rejects().where(F.col("reason") == "out_of_order").count() == 0


def test_case_state_out_of_order_goes_to_rejects(spark, scratch):
    root = os.path.join(scratch, "cases_ooo")
    first, full = _split(spark, "command_log", "seq", 3, root)
    feed = os.path.join(root, "feed")
    out = os.path.join(root, "out")
    cases = read_distinct(spark, LOCATION, "cases")
    notes = read_distinct(spark, LOCATION, "case_notes")
    state = case_state.run(spark, _stage(_files(full), feed), out, cases, notes, files_per_trigger=1)
    rejects = state.rejects()
    late = rejects.where(F.col("reason") == "out_of_order")
    assert late.count() > 0
    # Every seq is either applied, refused on its merits, or late, once.
    assert rejects.select("seq").distinct().count() == rejects.count()
    in_time = read_distinct(spark, LOCATION, "command_log").join(late, "seq", "left_anti")
    assert rows_of_spark(state.current_cases()) == rows_of_spark(Replay(cases, notes, decode_commands(in_time)).result_cases)


def test_case_state_reads_only_the_targeted_ranges_of_the_base(spark, scratch, monkeypatch):
    monkeypatch.setattr(case_state, "RANGE_BITS", 8)
    cases = read_distinct(spark, LOCATION, "cases")
    state = case_state.CaseState(spark, os.path.join(scratch, "cases_ranges"), cases, read_distinct(spark, LOCATION, "case_notes"))
    state.apply(read_raw(spark, LOCATION, "command_log").limit(0), 0)
    files = state._cases_as_of(0, 0, [0, 2]).inputFiles()
    assert state._cases_as_of(0, 0, [0, 2]).agg(F.max("id")).first()[0] < 3 * 256
    assert rows_of_spark(state.current_cases()) == rows_of_spark(cases) and files


def test_settings_stream_keeps_last_good_copy(spark, scratch):
    root = os.path.join(scratch, "settings_fail")
    tagger = settings_tags.SettingsTagger(spark, os.path.join(LOCATION, "settings.parquet"), root)
    good = tagger.settings().collect()
    tagger.settings_path = os.path.join(root, "missing.parquet")
    assert tagger.settings().collect() == good
    assert tagger.failed_reads == 1
    fresh = settings_tags.SettingsTagger(spark, os.path.join(root, "missing.parquet"), root)
    assert fresh.settings().collect() == good


def test_error_windows_single_batch_equals_batch(spark, scratch):
    out = os.path.join(scratch, "errors_one")
    got = error_windows.run(spark, os.path.join(LOCATION, "requests.parquet"), out)
    want = traffic.error_rate_by_minute(read_distinct(spark, LOCATION, "requests"))
    assert rows_of_spark(got.select("flow", "minute", "total", "failed", "failure_rate")) == rows_of_spark(
        want.select("flow", "minute", "total", "failed", "failure_rate")
    )


def test_error_windows_drop_late_rows(spark, scratch):
    import datetime as dt

    root = os.path.join(scratch, "errors_late")
    first, full = _split(spark, "requests", "seq", 4, root)
    feed = _stage(_files(full), os.path.join(root, "feed"))
    out = os.path.join(root, "out")
    got = error_windows.run(spark, feed, out, delay_seconds=60, files_per_trigger=1)
    # Model: one file per batch; the watermark is the highest start time of
    # earlier batches minus the delay; rows below it are dropped as late.
    watermark, top, seen, kept, late = None, None, set(), {}, 0
    for f in sorted(os.listdir(feed)):
        rows = spark.read.parquet(os.path.join(feed, f)).distinct().collect()
        for r in rows:
            if watermark is not None and r.started_at < watermark:
                late += 1
                continue
            if r.seq in seen:
                continue
            seen.add(r.seq)
            if r.http_status is not None:
                key = (r.flow, r.started_at.replace(second=0, microsecond=0))
                t, x = kept.get(key, (0, 0))
                kept[key] = (t + 1, x + (0 if 200 <= r.http_status <= 299 else 1))
        batch_top = max(r.started_at for r in rows)
        top = batch_top if top is None else max(top, batch_top)
        watermark = top - dt.timedelta(minutes=1)
    recorded = error_windows.ErrorWindows(spark, out).late_rows().agg(F.sum("late_rows")).collect()[0][0]
    assert late > 0 and recorded == late
    want = sorted((k[0], k[1], t, x, x / t) for k, (t, x) in kept.items())
    got_rows = sorted(tuple(r) for r in got.select("flow", "minute", "total", "failed", "failure_rate").collect())
    assert got_rows == want


def test_settings_stream_picks_up_changed_settings(spark, scratch):
    import datetime as dt

    from caseworks.sources.schemas import SETTINGS

    root = os.path.join(scratch, "settings_change")
    first, full = _split(spark, "requests", "seq", 2, root)
    feed = os.path.join(root, "feed")
    out = os.path.join(root, "out")
    settings_path = os.path.join(root, "settings")
    when = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

    def write(enabled):
        rows = [(n, enabled, 10, when) for n in ("BACKEND_SLOWDOWN", "DB_FAILURE_RATE", "HIGH_CPU", "loadgen")]
        spark.createDataFrame(rows, SETTINGS).write.mode("overwrite").parquet(settings_path)

    write(False)
    before = settings_tags.run(spark, _stage(_files(first), feed), settings_path, out, files_per_trigger=1)
    n_before = before.count()
    assert before.where(F.col("db_failure_rate_on")).count() == 0
    write(True)
    after = settings_tags.run(spark, _stage(_files(full) + _files(first), feed), settings_path, out, files_per_trigger=1)
    assert after.select("seq").distinct().count() == after.count() == read_distinct(spark, LOCATION, "requests").count()
    assert after.where(~F.col("db_failure_rate_on")).count() == n_before


def test_case_state_rerun_of_a_batch_applies_nothing_twice(spark, scratch):
    out = os.path.join(scratch, "cases_rerun")
    cases = read_distinct(spark, LOCATION, "cases")
    notes = read_distinct(spark, LOCATION, "case_notes")
    cmd = read_raw(spark, LOCATION, "command_log")
    cut = cmd.agg(F.expr("percentile_approx(seq, 0.5)")).collect()[0][0]
    early, late = cmd.where(F.col("seq") <= cut), cmd.where(F.col("seq") > cut)
    state = case_state.CaseState(spark, out, cases, notes)
    state.apply(early, 0)
    state.apply(early, 0)  # the same batch again, as after a failure before its commit
    state.apply(late, 1)
    assert rows_of_spark(state.current_cases()) == rows_of_spark(jobs.replay_commands(spark, LOCATION))
    appended = state.all_notes().join(notes, "id", "left_anti")
    assert appended.count() == appended.select("id").distinct().count() == jobs.replayed_notes(spark, LOCATION).count()


def test_error_windows_rerun_of_a_batch_counts_nothing_twice(spark, scratch):
    req = read_raw(spark, LOCATION, "requests")
    cut = req.agg(F.expr("percentile_approx(seq, 0.5)")).collect()[0][0]
    early, late = req.where(F.col("seq") <= cut), req.where(F.col("seq") > cut)
    once = error_windows.ErrorWindows(spark, os.path.join(scratch, "errors_once"))
    once.apply(early, 0)
    once.apply(late, 1)
    twice = error_windows.ErrorWindows(spark, os.path.join(scratch, "errors_twice"))
    twice.apply(early, 0)
    twice.apply(early, 0)  # the same batch again, as after a failure before its commit
    twice.apply(late, 1)
    assert rows_of_spark(twice.output()) == rows_of_spark(once.output())
    assert rows_of_spark(twice.late_rows()) == rows_of_spark(once.late_rows())
