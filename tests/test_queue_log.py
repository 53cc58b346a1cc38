"""Logged queue requests answered at once equal answering each one alone."""

import math
import os
import re
import urllib.parse

import pytest

from caseworks.operators.queue_log import search_candidates
from caseworks.plans import jobs
from tests.conftest import data_root

TERMINAL = {"Approved", "Denied", "Closed"}


def _like(q):
    """Python regex for ILIKE '%q%' with the search escape rules."""
    out, i = [], 0
    while i < len(q):
        ch = q[i]
        if ch == "\\" and i + 1 < len(q) and q[i + 1] in "%_\\":
            out.append(re.escape(q[i + 1]))
            i += 2
            continue
        if ch == "\\":
            i += 1
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.compile(".*" + "".join(out) + ".*", re.S)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_queue_request_totals_match_one_by_one(spark, scale):
    import datetime as dt

    location = os.path.join(data_root(), scale)
    as_of = dt.datetime(2026, 3, 1)
    cases = spark.read.parquet(os.path.join(location, "cases.parquet")).distinct().collect()
    reqs = spark.read.parquet(os.path.join(location, "requests.parquet")).distinct().collect()
    got = {r.seq: r for r in jobs.queue_request_totals(spark, location).collect()}
    want = {}
    memo = {}
    for r in reqs:
        if r.method != "GET" or not r.path.startswith("/api/cases?"):
            continue
        params = {}
        for part in r.path.split("?", 1)[1].split("&"):
            k, _, v = part.partition("=")
            if k not in params and "=" in part:
                params[k] = urllib.parse.unquote_plus(v)
        f = tuple(params.get(k) or None for k in ("status", "type", "priority", "q")) + (params.get("slaBreached") == "true",)
        if f not in memo:
            status, kind, prio, q, breached = f
            rx = _like(q.lower()) if q else None
            n = 0
            for c in cases:
                if status and c.status != status or kind and c.case_type != kind or prio and c.priority != prio:
                    continue
                if breached and not (c.status not in TERMINAL and c.sla_due_date is not None and c.sla_due_date < as_of):
                    continue
                if rx and not (rx.fullmatch(c.citizen_name.lower()) or rx.fullmatch(c.case_number.lower())):
                    continue
                n += 1
            memo[f] = n
        page = params.get("page")
        page = int(page) if page and re.fullmatch(r"-?[0-9]+", page) else 1
        size = params.get("pageSize")
        size = int(size) if size and re.fullmatch(r"-?[0-9]+", size) else 25
        page, size = max(1, page), min(100, max(1, size))
        want[r.seq] = (memo[f], page, size, max(1, math.ceil(memo[f] / size)))
    assert set(got) == set(want)
    bad = [(s, tuple(got[s])[1:], w) for s, w in want.items() if tuple(got[s])[1:] != w]
    assert not bad, bad[:5]


def test_literal_key_of_patterns(spark):
    from pyspark.sql import functions as F

    from caseworks.operators.queue_log import _literal_key

    rows = [("Thorne",), ("sm_th",), ("a%bcd",), ("x\\%y",), ("k\\\\s",), ("%",), ("\\Ab",)]
    df = spark.createDataFrame(rows, "q string")
    keys = [r.k for r in df.select(_literal_key(F.col("q")).alias("k")).collect()]
    assert keys == ["thorne", "sm", "bcd", "x%y", "k\\s", "", "ab"]


def test_odd_query_strings(spark):
    import datetime as dt

    from caseworks.operators.queue_log import queue_request_totals
    from caseworks.sources.schemas import CASES, REQUESTS

    utc = dt.timezone.utc
    t0 = dt.datetime(2026, 1, 1, tzinfo=utc)
    # Made-up cases and request paths for the test.
    cases = spark.createDataFrame(
        [
            (1, "CSA-2026-000001", "Ann Lee", "Appeal", "New", "High", None, dt.datetime(2026, 2, 1, tzinfo=utc), t0, t0, None),
            (2, "CSA-2026-000002", "Bo Lee", "Appeal", "In Review", "Low", None, dt.datetime(2026, 4, 1, tzinfo=utc), t0, t0, None),
            (3, "CSA-2026-000003", "Cy Ray", "FOIA Request", "New", "High", None, None, t0, t0, None),
        ],
        CASES,
    )
    paths = {
        1: "/api/cases?pageSize=1&page=2",
        2: "/api/cases?q=lee&q=ray",
        3: "/api/cases?q=Ann+Lee",
        4: "/api/cases?q=%41nn%20L",
        5: "/api/cases?page=-4&pageSize=500",
        6: "/api/cases?page=abc&pageSize=x",
        7: "/api/cases?slaBreached=true",
        8: "/api/cases?slaBreached=TRUE",
        9: "/api/cases?priority=High&type=Appeal",
        10: "/api/cases?status=",
        11: "/api/cases?qq=zzz&q",
    }
    reqs = spark.createDataFrame(
        [(s, t0, None, "search", "GET", p, None, 200) for s, p in paths.items()]
        + [(99, t0, None, "search", "POST", "/api/cases?q=x", None, 200)],
        REQUESTS,
    )
    got = {r.seq: (r.total, r.page, r.page_size, r.pages) for r in queue_request_totals(reqs, cases).collect()}
    assert got == {
        1: (3, 2, 1, 3),
        2: (2, 1, 25, 1),
        3: (1, 1, 25, 1),
        4: (1, 1, 25, 1),
        5: (3, 1, 100, 1),
        6: (3, 1, 25, 1),
        7: (1, 1, 25, 1),
        8: (3, 1, 25, 1),
        9: (1, 1, 25, 1),
        10: (3, 1, 25, 1),
        11: (3, 1, 25, 1),
    }


def test_case_number_searches_meet_only_their_case(spark):
    cases = spark.range(300).selectExpr("id", "'Ann' AS citizen_name", "format_string('CSA-2026-%06d', id) AS case_number")
    searched = cases.where("id < 200").selectExpr("case_number AS _combo", "lower(case_number) AS _key")
    pairs = search_candidates(searched, cases).collect()
    assert sorted((p["_combo"], p["id"]) for p in pairs) == [(f"CSA-2026-{i:06d}", i) for i in range(200)]
