"""Outages, visits and running values on small rows made up for the tests, with one key in many pieces."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from crawlkit.operators import listening, outages
from crawlkit.sources import tables as t

DAY = dt.datetime(2026, 1, 5)


def _rows(df):
    return sorted(tuple(row) for row in df.collect())


def _at(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def _fetches(spark, *rows):
    return spark.createDataFrame([(page, 1, _at(m), code, 1, 10, 10, 0) for page, m, code in rows], t.URLINFOS_SCHEMA)


@pytest.fixture()
def small_tasks(spark):
    """No merging of small partitions, so that a key of a few hundred rows lies in all of them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_outages_end_with_the_next_working_fetch(spark):
    fetches = _fetches(
        spark, (1, 0, "200"), (1, 1, "404"), (1, 2, "500"), (1, 2, "500"), (1, 3, "200"), (1, 4, "503"),
        (2, 0, "500"), (2, 0, "200"), (3, 0, "200"), (3, 0, "404"), (3, 5, ""),
    )
    # Of two fetches at the same time the greater status counts: page 2 fails, and so does page 3.
    assert _rows(outages.page_outages(fetches.where("url_id = 1"))) == [(1, _at(1), _at(2), _at(3)), (1, _at(4), _at(4), None)]
    assert _rows(outages.page_outages(fetches.where("url_id > 1"))) == [(2, _at(0), _at(0), None), (3, _at(0), _at(0), _at(5))]


def test_long_outages_of_one_page_cross_pieces(spark, small_tasks):
    rng = random.Random(5)
    codes = [("404" if (i // rng.choice([40, 41])) % 2 else "200") for i in range(900)]
    expected, down = [], None
    for i, code in enumerate(codes):
        if code == "404" and down is None:
            down = i
        elif code == "200" and down is not None:
            expected.append((7, _at(down), _at(i - 1), _at(i)))
            down = None
    expected += [] if down is None else [(7, _at(down), _at(899), None)]
    assert _rows(outages.page_outages(_fetches(spark, *[(7, i, c) for i, c in enumerate(codes)]))) == expected


def test_a_page_that_comes_back_is_not_down_with_the_next(spark):
    pages = spark.createDataFrame([(i, "https", "h", f"/{'ab'[i > 3]}/x{i}") for i in range(1, 6)], t.URLIDS_SCHEMA)
    fetches = _fetches(spark, (1, 0, "500"), (1, 5, "200"), (2, 5, "500"), (2, 9, "200"), (3, 8, "500"), (5, 1, "200"), (99, 0, "500"))
    assert _rows(outages.outage_overlaps(pages, fetches)) == [("/a/", 2, _at(8))]


def test_links_take_the_status_their_target_had(spark):
    fetches = _fetches(spark, (1, 5, "200"), (2, 1, "200"), (2, 5, "301"), (2, 5, "404"), (2, 6, "200"), (3, 9, "200"))
    links = spark.createDataFrame([("a", "1", s, d, None) for s, d in [(1, 2), (1, 2), (1, 3), (1, 1), (1, 8), (1, -1), (1, None), (8, 1), (3, 2)]], t.PAGE_LINKS_SCHEMA)
    got = {(s, d): (at, code) for s, d, at, code in outages.link_status_when_fetched(fetches, links).collect()}
    assert got == {(1, 1): (_at(5), "200"), (1, 2): (_at(5), "404"), (1, 3): (_at(5), None), (1, 8): (_at(5), None), (3, 2): (_at(9), "200")}


def test_visits_split_at_half_an_hour(spark):
    rows = [("a", 1, 2, _at(0)), ("a", 1, 1, _at(29)), ("a", None, 1, _at(29)), ("a", 2, 1, _at(59)), ("A", 2, 5, _at(1)), ("a", 1, 2, _at(0))]
    plays = spark.createDataFrame(rows, "key string, item long, plays long, heard_at timestamp")
    assert _rows(listening.listening_visits(plays)) == [("A", _at(1), _at(1), 5, 1), ("a", _at(0), _at(29), 6, 1), ("a", _at(59), _at(59), 1, 1)]
