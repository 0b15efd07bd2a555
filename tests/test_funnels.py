"""Funnels over made-up visits."""

from __future__ import annotations

import datetime as dt

from dimcraft.plans.funnels import funnel_of


def test_pages_count_in_order_within_a_day(spark):
    visits = [
        # 1 goes through, with a search too early and a repeated delivery; 2 turns the order round; 3 does all at one moment.
        (1, "/b", 1, 8), (1, "/a", 1, 9), (1, "/a", 1, 9), (1, "/b", 1, 10), (1, "/a", 1, 11),
        (2, "/b", 1, 9), (2, "/a", 1, 10), (3, "/a", 1, 9), (3, "/b", 1, 9),
        # 4 goes on the next day; 5 never begins; the last ones lack a user, a page or a time.
        (4, "/a", 1, 23), (4, "/b", 2, 1), (4, "/a", 2, 2), (5, "/b", 2, 3), (None, "/a", 3, 1), (6, None, 3, 1), (6, "/a", None, None),
    ]
    rows = [(u, url, None if day is None else dt.datetime(2023, 1, day, hour)) for u, url, day, hour in visits]
    events = spark.createDataFrame(rows, "user_id long, url string, event_ts timestamp_ntz")
    got = sorted((r.date.day, r.step, r.url, r.n_users) for r in funnel_of(events, ["/a", "/b", "/a"]).collect())
    assert got == [(1, 1, "/a", 4), (1, 2, "/b", 1), (1, 3, "/a", 1), (2, 1, "/a", 1), (2, 2, "/b", 0), (2, 3, "/a", 0)]
    assert funnel_of(events.limit(0), ["/a", "/b"]).count() == 0
