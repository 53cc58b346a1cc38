"""Jobs that write: what lands on disk is complete and consistent."""

import os

from pyspark.sql import functions as F
from caseworks.plans import jobs
from caseworks.session import run_dir, shared_dir
from caseworks.sources.tables import read_raw
from tests.conftest import data_root

LOCATION = os.path.join(data_root(), "odd")


def _latest(spark, job):
    root = os.path.dirname(run_dir(spark, job))
    runs = sorted((os.path.getmtime(os.path.join(root, d)), d) for d in os.listdir(root))
    return os.path.join(root, runs[-1][1])


def test_ingest_case_snapshot_splits_clean_and_quarantine(spark):
    checked = jobs.ingest_case_snapshot(spark, LOCATION)
    folder = _latest(spark, "ingest_case_snapshot")
    clean = spark.read.parquet(folder + "/cases")
    bad = spark.read.parquet(folder + "/quarantine/cases")
    assert clean.count() + bad.count() == checked.count() == read_raw(spark, LOCATION, "cases").select("id").distinct().count()
    assert bad.where(F.size("problems") == 0).count() == 0
    notes_clean = spark.read.parquet(folder + "/case_notes").count()
    notes_bad = spark.read.parquet(folder + "/quarantine/case_notes")
    assert notes_clean + notes_bad.count() == read_raw(spark, LOCATION, "case_notes").distinct().count()
    assert notes_bad.where(F.array_contains("problems", "orphan_note")).count() > 0


def test_cascade_delete_keeps_every_other_row(spark):
    removed = jobs.cascade_delete(spark, LOCATION)
    folder = _latest(spark, "cascade_delete")
    gone_cases = {r.id for r in removed.where(F.col("table_name") == "cases").collect()}
    cases = read_raw(spark, LOCATION, "cases")
    notes = read_raw(spark, LOCATION, "case_notes")
    left = spark.read.parquet(folder + "/cases")
    assert left.count() == cases.where(~F.col("id").isin(list(gone_cases))).count()
    assert left.where(F.col("id").isin(list(gone_cases))).count() == 0
    notes_left = spark.read.parquet(folder + "/case_notes")
    assert notes_left.where(F.col("case_id").isin(list(gone_cases))).count() == 0
    assert notes_left.count() + notes.where(F.col("case_id").isin(list(gone_cases))).count() == notes.count()


def test_ingest_request_log_partitions_clean_rows_by_day(spark):
    checked = jobs.ingest_request_log(spark, LOCATION)
    folder = _latest(spark, "ingest_request_log")
    days = [d for d in os.listdir(folder + "/requests") if d.startswith("day=")]
    assert len(days) >= 7
    clean = spark.read.parquet(folder + "/requests")
    bad = spark.read.parquet(folder + "/quarantine/requests")
    assert clean.count() + bad.count() == checked.count()
    assert clean.where(F.to_date("started_at") != F.col("day")).count() == 0


def test_outputs_live_under_the_checkpoint_folder(spark):
    assert run_dir(spark, "x", "r1").startswith(shared_dir(spark))
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
