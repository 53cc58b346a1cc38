"""Incidents against a model that goes through the requests one by one."""

import random
import re
from datetime import datetime, timedelta

import pytest

from caseworks.operators import incidents
from caseworks.operators.incidents import detect_incidents
from caseworks.plans import jobs
from caseworks.plans.ordering import stable
from caseworks.sources.tables import read_distinct

COLUMNS = ["seq", "flow", "started_at", "finished_at", "http_status"]
SCHEMA = "seq long, flow string, started_at timestamp, finished_at timestamp, http_status int"


def modelled(rows):
    flows, found = {}, []
    for row in rows:
        if row["http_status"] is not None and row["finished_at"] is not None:
            flows.setdefault(row["flow"], []).append(row)
    for flow, log in flows.items():
        log.sort(key=lambda row: (row["started_at"], row["seq"]))
        waits = sorted(row["finished_at"] - row["started_at"] for row in log)
        limit = 4 * waits[(len(waits) + 1) // 2 - 1]
        for kind in ("failures", "slow"):
            score, stretches = 0, []
            for i, row in enumerate(log):
                failed = not 200 <= row["http_status"] <= 299
                bad = failed if kind == "failures" else row["finished_at"] - row["started_at"] > limit
                if bad and score == 0:
                    stretches.append([row, i, 0, None, 0, 0])
                score = max(0, score + (10 if bad else -1))
                if stretches:
                    now = stretches[-1]
                    now[5] += bad
                    if score > now[2]:
                        now[2:5] = score, row, (i - now[1] + 1, now[5])
            for first, _, peak, last, counts, _ in stretches:
                if peak >= 100:
                    found.append((kind, flow, first["seq"], first["started_at"], last["started_at"], *counts, peak))
    return sorted(found)


@pytest.mark.parametrize("seed", [1, 2])
def test_incidents_equal_the_model_on_built_rows(spark, seed):
    """Bad spells of several lengths, ties in time and unanswered requests."""
    chance, rows, start = random.Random(seed), [], datetime(2026, 3, 1)
    for seq in range(3000):
        spell = (seq // 150) % 3 == 0
        at = start + timedelta(seconds=seq // 3)
        slow = chance.random() < (0.2 if spell else 0.05)
        end = at + timedelta(milliseconds=chance.randint(80, 120) * (9 if slow else 1))
        status = chance.choice([500, 404]) if chance.random() < (0.15 if spell else 0.06) else 200
        rows.append((seq, chance.choice("aab"), at, None if seq % 97 == 0 else end, None if seq % 89 == 0 else status))
    chance.shuffle(rows)
    expected = modelled([dict(zip(COLUMNS, row)) for row in rows])
    assert len(expected) > 3
    assert sorted(map(tuple, detect_incidents(spark.createDataFrame(rows, SCHEMA)).collect())) == expected


def test_no_requests_no_incidents(spark):
    assert detect_incidents(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incidents_of_the_log_equal_the_model(spark, root, folder):
    rows = read_distinct(spark, f"{root}/{folder}", "requests", COLUMNS).collect()
    assert sorted(map(tuple, jobs.detect_incidents(spark, f"{root}/{folder}").collect())) == modelled(rows)


def test_no_task_gets_all_requests_of_a_flow(spark, root, monkeypatch):
    """The medians join the requests without dealing these by flow."""
    plans = []

    def seen(frame):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return stable(frame)

    monkeypatch.setattr(incidents, "stable", seen)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # large tables are not broadcast by their size either
    try:
        jobs.detect_incidents(spark, f"{root}/sf0.01")
    finally:
        spark.conf.set(threshold, before)
    joins = re.findall(r"(\w+Join) \[flow#\d+(?:, coarse#\d+L)?\]", "".join(plans))
    assert joins and set(joins) == {"BroadcastHashJoin"}
