"""Request bodies and numbers at the edges of what JSON and an int allow."""

import datetime as dt

import pytest

from caseworks.operators import queue, queue_log
from caseworks.plans import jobs
from caseworks.session import prepare
from caseworks.sources.decoding import decode_commands, decode_setting_patches
from caseworks.sources.tables import read_distinct

TS = dt.datetime(2026, 3, 1)
# Made-up bodies, broken on purpose.
BROKEN = ['{"body":"x"}}', '{"body":"x"} {"x":1}', '{"body":"x"} x }', "12 abc", "[1] [2]", "1,2", '{"body":', "]"]


def commands(spark, bodies):
    rows = [(i, TS, "POST", "/api/cases/1/notes", body) for i, body in enumerate(bodies)]
    frame = prepare(spark).createDataFrame(rows, "seq long, ts timestamp, method string, path string, body string")
    return decode_commands(frame).orderBy("seq").collect()


def test_broken_bodies_are_refused(spark):
    assert [(row.raw, row.decode_error) for row in commands(spark, BROKEN)] == [(body, "malformed_body") for body in BROKEN]


@pytest.mark.parametrize(
    "body, text",
    [
        ('{"body":"a","body":"b"}', "b"),
        ('{"body":{"b":1,"a":[1,2]}}', '{"b":1,"a":[1,2]}'),
        ('{"body":' + "1234567890" * 5 + "}", "1234567890" * 5),
        (' {"body" : "\\u00e9" }\n', "é"),
        ('{"body":0.1000000000000000000000000000001}', "0.1000000000000000000000000000001"),
        ('{"x":-1,"body":1e2}', "1e2"),
        ('{"body":1.50}', "1.50"),
        ('{"body":"x","body":[1, 2.0]}', "[1,2.0]"),
        ('{"body":[1, 2],"body":"5"}', "5"),
        ('{"a":"\\\\","b":"\\"1","body":{"n": 1.50, "s": "2.50 \\" 3"}}', '{"n":1.50,"s":"2.50 \\" 3"}'),
        ('{"body":"' + "a1 \\u00e9" * 20000 + '"}', "a1 é" * 20000),
        ('{"body":null}', None),
        ("[1]", None),
        ("", None),
    ],
)
def test_valid_bodies_keep_their_text(spark, body, text):
    (row,) = commands(spark, [body])
    assert (row.note_body, row.decode_error) == (text, None)


def test_patches(spark):
    bodies = ['{"intensity":5}}', '{"intensity":5,"intensity":6}', '{"enabled":true,"intensity":3000000000}', '{"enabled":true}']
    rows = [(i, TS, "/api/scenarios/HIGH_CPU", body) for i, body in enumerate(bodies)]
    found = decode_setting_patches(prepare(spark).createDataFrame(rows, "seq long, ts timestamp, path string, body string")).orderBy("seq")
    assert [(row.enabled, row.intensity, row.reject_reason) for row in found.collect()] == [
        (None, None, "malformed_body"), (None, 6, None), (True, None, "out_of_range"), (True, None, None),
    ]


def test_huge_page_sizes_are_clamped(spark):
    paths = ["/api/cases?pageSize=99999999999", "/api/cases?pageSize=-99999999999&page=99999999999", "/api/cases?pageSize=x"]
    frame = spark.createDataFrame([(i, "GET", path) for i, path in enumerate(paths)], "seq long, method string, path string")
    rows = queue_log.parse_queue_requests(frame).orderBy("seq").collect()
    assert [row.page_size for row in rows] == [100, 1, 25] and rows[1].page == 2**31 - 1


def test_filtered_pages_are_parts_of_the_filtered_queue(spark, root):
    location = f"{root}/sf0.01"
    cases = read_distinct(prepare(spark), location, "cases").toPandas()
    ranks = {"Urgent": 1, "High": 2, "Medium": 3}
    fit = cases[(cases.status == "In Review") & (cases.case_type == "Benefits Claim") & (cases.sla_due_date < "2026-03-01")]
    fit = fit[fit.citizen_name.str.contains("(?is)o.*e") | fit.case_number.str.contains("(?is)o.*e")]
    fit = fit.assign(rank=fit.priority.map(lambda p: ranks.get(p, 4))).sort_values(["rank", "sla_due_date", "id"])
    ids = fit.id.tolist()
    expected = {p: ids[p - 1] for page in (1, 3, 20, 200) for p in range(5 * page - 4, 5 * page + 1) if p <= len(ids)}
    rows = jobs.queue_page_filtered(spark, location).collect()
    assert expected and {row.position: row.id for row in rows} == expected and all(row.sla_breached for row in rows)
    near = queue.queue_pages(read_distinct(spark, location, "cases"), queue.QueueFilters(), [2, 2], page_size=7)
    assert sorted(row.position for row in near.collect()) == list(range(8, 15))
