"""URL rules, archives and nearest neighbours against plain models."""

import base64
import hashlib
import re

import numpy as np
import pytest

from caseworks.llm import archives, neighbours, url_rules
from caseworks.llm.shipping import ship_package


@pytest.fixture(scope="module")
def shipped(spark):
    ship_package(spark)
    return spark


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.Example.com", "/en/", "allow"), ("net", "/es/", "block"), ("a.b.net", "", "block")]
# Made-up addresses, some of them broken.
URLS = [
    None, "", "no scheme", "http://", "http://example.com", "http://EXAMPLE.com/en/x?q#f", "https://www.example.com/en/", "https://m.www.example.com/en/1",
    "http://badexample.com/en/1", "ftp://x.net/es/a", "http://x.net/es", "http://a.b.net?x=/es/", "http://y.a.b.net#z", "http://com/", "http://x.com:80/", "a\n://Ü.com/b\nc?d",
    "http://example.com/en/x?q#f",
]


def judged(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), match[1]) if match else ""
    path = match[2] if match else ""
    fit = [(len(h + p), h.lower() + p, v) for h, p, v in RULES if ("." + host).endswith("." + h.lower()) and path.startswith(p)]
    _, rule, verdict = max(fit, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_url_verdicts(shipped):
    pages = shipped.createDataFrame([(i, url, "extra") for i, url in enumerate(URLS)], "page_id long, url string, host string")
    rules = shipped.createDataFrame(RULES, "host string, path string, verdict string")
    rows = url_rules.judge_urls(pages, rules).collect()
    assert sorted((tuple(row) for row in rows), key=lambda row: row[0]) == [(i, *judged(url)) for i, url in enumerate(URLS)]
    assert {row["verdict"] for row in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert url_rules.judge_urls(pages.limit(0), rules).collect() == []


@pytest.mark.parametrize("least", [0, 5])
def test_archives_give_back_every_page(shipped, tmp_path, least):
    htmls = ["<p>é</p>", None, "", "<p>é</p>", "x", "x", "long " * 300_000, "\r\n\r\nContent-Length: 3\r\n\r\n"]
    pages = shipped.createDataFrame([(10 - i, f"http://x/{i}\r\nInjected: 1", html) for i, html in enumerate(htmls)], "page_id long, url string, html string")
    folder = str(tmp_path / "archive")
    index = archives.write_archives(pages, folder, least)
    rows = {row["page_id"]: row for row in archives.read_archives(index, folder).collect()}
    assert len(rows) == len(htmls)
    by_content = {}
    for i, html in enumerate(htmls):
        by_content.setdefault(html or "", []).append(10 - i)
    for content, ids in by_content.items():
        data = content.encode()
        for page in ids:
            row = rows[page]
            revisits = len(data) >= least and page != min(ids)
            assert row["payload_bytes"] == len(data)
            assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
            assert (row["record_type"], row["refers_to"]) == (("revisit", min(ids)) if revisits else ("response", None))
            assert row["payload"] == (None if revisits else data)


def test_archives_of_no_pages(shipped, tmp_path):
    pages = shipped.createDataFrame([], "page_id long, url string, html string")
    index = archives.write_archives(pages, str(tmp_path / "none"))
    assert archives.read_archives(index, str(tmp_path / "none")).collect() == []


def test_nearest_neighbours_against_all_distances(shipped):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(1500, 16)).astype(np.float32)
    points[700:760] = points[5]
    rows = [(i, point.tolist()) for i, point in enumerate(points)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [])]
    vectors = shipped.createDataFrame(rows, "vec_id long, embedding array<float>")
    queries = vectors.where("vec_id % 50 = 0 OR vec_id IN (5, 701)")
    found = {}
    for row in neighbours.nearest(vectors, queries, shard_rows=500).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["score"], row["vec_id"]))
    hits = 0
    for query in [*range(0, 1500, 50), 5, 701]:
        exact = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1500), exact)) if i != query][:10]
        assert len(found[query]) == 10 and found[query] == sorted(found[query])
        assert all(abs(score - exact[i]) < 1e-9 for score, i in found[query])
        hits += len(set(best) & {i for _, i in found[query]})
    assert set(found) == {*range(0, 1500, 50), 5, 701}
    assert hits >= 0.95 * 10 * len(found)


def test_few_or_no_vectors(shipped):
    vectors = shipped.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0, 0.0])], "vec_id long, embedding array<float>")
    rows = neighbours.nearest(vectors, vectors).orderBy("query_id", "rank").collect()
    assert [(row["query_id"], row["vec_id"]) for row in rows] == [(1, 3), (1, 2), (2, 1), (2, 3), (3, 1), (3, 2)]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).collect() == []
