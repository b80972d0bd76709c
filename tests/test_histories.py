"""Stored daily delays, sitemap files and the comparison of two crawls."""

from __future__ import annotations

import datetime as dt
import math
import os
import urllib.parse

import pytest

from crawlkit import jobs
from crawlkit.plans import sitemaps
from crawlkit.plans.delay_history import add_fetches, delay_quantiles
from crawlkit.sources.tables import URLIDS_SCHEMA, URLINFOS_SCHEMA
from tests.compare import duck, spark_rows

DELAYS_SQL = """
SELECT regexp_extract(path, '^/[^/]*/?') AS dir, (delay1_ms + delay2_ms) // 2 AS delay
FROM urlids JOIN urlinfos USING (url_id)
WHERE starts_with(path, '/') AND delay1_ms IS NOT NULL AND delay2_ms IS NOT NULL AND CAST(crawled_at AS DATE) BETWEEN ? AND ?
"""


def _day(n: int) -> dt.date:
    return dt.date(2026, 5, n)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("days", [(4, 10), (6, 6), (1, 31)])
def test_delay_ranks_are_near(spark, request, tables, days):
    folder = request.getfixturevalue(tables)
    con = duck(folder)
    want = {}
    for name, delay in con.execute(DELAYS_SQL, [_day(days[0]), _day(days[1])]).fetchall():
        want.setdefault(name.lower(), []).append(delay)
    con.close()
    rows = jobs.delay_quantiles_by_period(spark, folder, _day(days[0]), _day(days[1])).collect()
    assert {r.first_dir: r.pairs for r in rows} == {name: len(d) for name, d in want.items()}
    for r in rows:
        delays = sorted(want[r.first_dir])
        for q, value in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            ranks = [i for i, d in enumerate(delays, 1) if d == value]
            target = math.ceil(round(q * len(delays), 6))
            assert ranks and ranks[0] - 0.01 * len(delays) <= target <= ranks[-1] + 0.01 * len(delays)


def test_late_fetches_only_touch_their_day(spark, scratch):
    urlids = spark.createDataFrame([(1, "https", "a.test", "/x/1")], URLIDS_SCHEMA)

    def fetches(*rows):
        return spark.createDataFrame([(1, 0, dt.datetime(2026, 5, d, 23, 59), "200", 1, ms, ms, 0) for d, ms in rows], URLINFOS_SCHEMA)

    root = os.path.join(scratch, "delays")
    add_fetches(urlids, fetches((4, 10), (5, 20), (6, 70)), root)
    before = {day: set(os.listdir(os.path.join(root, day))) for day in os.listdir(root) if day.startswith("day=")}
    add_fetches(urlids, fetches((5, 40), (5, 30)), root)
    after = {day: set(os.listdir(os.path.join(root, day))) for day in os.listdir(root) if day.startswith("day=")}
    assert {day for day in after if after[day] != before[day]} == {"day=2026-05-05"}
    assert spark_rows(delay_quantiles(spark, root, _day(4), _day(5))) == [("/x/", 4, 20, 40, 40)]
    assert spark_rows(delay_quantiles(spark, root, _day(7), _day(9))) == []


def test_both_crawls_keep_their_values(spark, sf0001, scratch):
    out = os.path.join(scratch, "comparison")
    rows = spark_rows(jobs.compare_crawls(spark, sf0001, out))
    assert [r[:4] for r in rows if r[3] is not None] == spark_rows(jobs.crawl_report_all(spark, sf0001))
    assert [r[:3] + r[4:] for r in rows if r[4] is not None] == spark_rows(jobs.crawl_report_from_text(spark, sf0001))
    assert len({r[:3] for r in rows}) == len(rows)
    with pytest.raises(FileExistsError):
        jobs.compare_crawls(spark, sf0001, out)


def test_paths_are_encoded_by_byte(spark):
    paths = ["/a b+c", "/été/ß?x=1&y=%20#z", "/~!$&'()*+,;=:@/?%-._", '/"<>[]\\^`{|}', "/中\U0001f600\t", "/%7E%2525"]
    frame = spark.createDataFrame([(p,) for p in paths], "path string")
    found = [r[0] for r in frame.select(sitemaps.encoded_path("path")).collect()]
    assert found == [urllib.parse.quote(p, safe="-._~!$&'()*+,;=:@/?%") for p in paths]


@pytest.mark.parametrize("most_bytes", [1_000, 10_000_000])
def test_sitemaps_stay_within_limits(spark, scratch, monkeypatch, most_bytes):
    monkeypatch.setattr(sitemaps, "MAX_BYTES", most_bytes)
    pages = [(i, "HTTPS" if i % 2 else "https", "A.test", f"/p/{i // 2 * 2}") for i in range(400)]
    pages += [(400, "http", "a.test", "/x"), (401, "ftp", "a.test", "/x"), (402, "https", "", "/x"), (403, "https", None, "/x"),
              (404, "https", "b.test", "/gone"), (405, "https", "b.test", "/" + "x" * 2033), (406, "https", "b.test", "/" + "x" * 2032),
              (407, "https", "b.test", "x"), (None, "https", "b.test", "/x")]
    codes = {404: "404", 400: " 200\t"}
    fetches = [(p[0], 0, dt.datetime(2026, 5, 1), codes.get(p[0], "200"), 1, 1, 1, 0) for p in pages]
    out = os.path.join(scratch, "sitemaps")
    if most_bytes < 2_048:
        pages = pages[:405]
    args = spark, spark.createDataFrame(pages, URLIDS_SCHEMA), spark.createDataFrame(fetches, URLINFOS_SCHEMA), out
    rows = sitemaps.write_sitemaps(*args, max_urls=60).collect()
    want = {f"https://a.test/p/{i}" for i in range(0, 400, 2)} | {"http://a.test/x"}
    assert sorted(r.url for r in rows) == sorted(want | ({"https://b.test/" + "x" * 2032} if most_bytes > 2_048 else set()))
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file, []).append(r.url)
    for file, urls in by_file.items():
        with open(os.path.join(out, file), "rb") as f:
            raw = f.read()
        assert sorted(raw.decode().split()) == sorted(urls)
        assert len(urls) <= 60 and len(raw) <= most_bytes and len({u.split("/")[2] + u.split(":")[0] for u in urls}) == 1
    with pytest.raises(FileExistsError):
        sitemaps.write_sitemaps(*args)
