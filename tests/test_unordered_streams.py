"""Streams whose rows arrive in any order end like their batch twins."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F
from caseworks.plans import jobs
from caseworks.sources.decoding import decode_setting_patches
from caseworks.sources.schemas import CASE_NOTES, CASES, COMMAND_LOG
from caseworks.sources.tables import read_distinct, read_raw
from caseworks.streaming import kept_rows, ordered_replay, settings_history
from tests.compare import rows_of_spark
from tests.conftest import data_root

LOCATION = os.path.join(data_root(), "sf0.01")
START = dt.datetime(2026, 3, 1)


def _change(seq, status, day=0):
    return seq, START + dt.timedelta(days=day), "PATCH", "/api/cases/1/status", f'{{"status": "{status}"}}'


def _replay(spark, folder, **options):
    case = (1, "n1", "x", "Appeal", "New", "Low", None, START, START, START, None)
    return ordered_replay.OrderedReplay(spark, str(folder), spark.createDataFrame([case], CASES), spark.createDataFrame([], CASE_NOTES), **options)


def _state(replay):
    late = replay.cases.rejects().where("reason = 'out_of_order'")
    return (
        replay.cases.current_cases().first().status,
        sorted(r.seq for r in replay.waiting().collect()),
        sorted(r.seq for r in late.collect()),
    )


def test_commands_wait_for_those_before_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(kept_rows, "EVERY", 2)
    replay = _replay(spark, tmp_path, max_wait=dt.timedelta(days=2))
    batches = [
        ([_change(3, "Denied"), _change(2, "Approved")], ("New", [2, 3], [])),
        ([_change(1, "In Review"), _change(3, "Denied")], ("Denied", [], [])),
        ([_change(6, "Closed", 1), _change(8, "New", 3), _change(2, "Approved")], ("Denied", [6, 8], [])),
        # Exactly two days past number 6 is not yet too long; a moment more is.
        ([_change(5, "Pending Info", 3)], ("Denied", [5, 6, 8], [])),
        ([_change(9, "In Review", 3.001)], ("Closed", [8, 9], [])),
        ([_change(4, "Approved", 1), _change(4, "Approved", 1)], ("Closed", [8, 9], [4])),
        ([_change(4, "Approved", 1), _change(7, "Pending Info", 3)], ("In Review", [], [4])),
        ([_change(11, "Closed", 3)], ("In Review", [11], [4])),
    ]
    for number, (rows, expected) in enumerate(batches):
        for _ in range(1 + (number == 4)):  # one again, as after a failure before its commit
            replay.apply(spark.createDataFrame(rows, COMMAND_LOG), number)
        assert _state(replay) == expected, number
    for _ in range(2):
        replay.finish()
        assert _state(replay) == ("Closed", [], [4])
    replay.apply(spark.createDataFrame([_change(10, "Denied", 3)], COMMAND_LOG), len(batches))
    assert _state(replay) == ("Closed", [], [4])


def _files(spark, table, parts, folder):
    """The rows of a table in ``parts`` files, dealt without regard to order."""
    rows = read_raw(spark, LOCATION, table).withColumn("part", F.pmod(F.hash("seq"), F.lit(parts)))
    rows.repartition(1).write.partitionBy("part").parquet(folder)
    paths = [[os.path.join(d, f) for f in files if f.endswith(".parquet")] for d, _, files in os.walk(folder)]
    return [p for found in paths for p in found]


def _arrive(paths, feed):
    os.makedirs(feed, exist_ok=True)
    for path in paths:
        os.link(path, os.path.join(feed, f"{len(os.listdir(feed))}.parquet"))


def test_shuffled_log_ends_like_the_replay(spark, tmp_path):
    files, feed = _files(spark, "command_log", 4, str(tmp_path / "src")), str(tmp_path / "feed")
    cases, notes = (read_distinct(spark, LOCATION, t) for t in ("cases", "case_notes"))
    for arriving in (files[:2], files[2:] + files[:1]):  # a restart, and one file delivered again
        _arrive(arriving, feed)
        replay = ordered_replay.run(spark, feed, str(tmp_path / "out"), cases, notes, files_per_trigger=1)
    replay.finish()
    assert rows_of_spark(replay.cases.current_cases()) == rows_of_spark(jobs.replay_commands(spark, LOCATION))
    appended = replay.cases.all_notes().join(notes, "id", "left_anti")
    want = jobs.replayed_notes(spark, LOCATION)
    assert rows_of_spark(appended.select(*want.columns)) == rows_of_spark(want)
    assert rows_of_spark(replay.cases.rejects()) == rows_of_spark(jobs.command_rejects(spark, LOCATION).select("seq", "op", "reason"))


def test_two_streams_end_like_the_settings_job(spark, tmp_path):
    asked = _files(spark, "requests", 3, str(tmp_path / "requests"))
    changed = _files(spark, "setting_patches", 3, str(tmp_path / "patches"))
    feeds = [str(tmp_path / "feed" / name) for name in ("requests", "patches")]
    settings = read_distinct(spark, LOCATION, "settings")
    for some in (slice(0, 2), slice(1, 3)):
        _arrive(asked[some], feeds[0])
        _arrive(changed[some], feeds[1])
        history = settings_history.run(spark, *feeds, str(tmp_path / "out"), settings, files_per_trigger=1)
    assert rows_of_spark(history.output()) == rows_of_spark(jobs.settings_as_of(spark, LOCATION))
