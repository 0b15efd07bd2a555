"""The text parsers against plain-Python versions, on generated and deliberately malformed
strings (made up for the test)."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimcraft.functions.clock import clock_minutes
from dimcraft.functions.times import parse_event_time

DIGITS = st.text(alphabet="0123456789", min_size=0, max_size=3)


def py_event_time(text):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?", text or "")
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def py_clock(text):
    if text is None:
        return None
    parts = text.split(":")
    ok = re.compile(r"[0-9]+(\.[0-9]+)?")
    if not ok.fullmatch(parts[0]) or (len(parts) > 1 and not ok.fullmatch(parts[1])):
        return None
    return float(parts[0]) + (float(parts[1]) / 60 if len(parts) > 1 else 0.0)


times = st.one_of(
    st.builds(
        lambda y, mo, d, sep, h, mi, s, frac: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from([" ", "T", "  ", "t"]),
        st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
        st.one_of(st.just(""), st.text(alphabet="0123456789", min_size=1, max_size=8).map(lambda x: "." + x)),
    ),
    st.text(alphabet="0123456789-: T./", max_size=28),
)
clocks = st.one_of(
    st.builds(lambda a, b, c: f"{a}:{b}{c}", DIGITS, DIGITS, st.sampled_from(["", ":00", ":", ".5"])),
    st.builds(lambda a, b: f"{a}.{b}", DIGITS, DIGITS),
    st.text(alphabet="0123456789:. -a", max_size=8),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(times, min_size=20, max_size=60))
def test_event_time_parser_matches_python(spark, values):
    values = [*values, *(f"{v}\n" for v in values[:10]), "2023-01-01 00:00:00\n"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_event_time(F.col("t")).alias("ts")).collect()}
    for v in values:
        assert got[v] == py_event_time(v), v


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(clocks, min_size=20, max_size=60))
def test_clock_parser_matches_python(spark, values):
    values = [*values, *(f"{v}\n" for v in values[:10]), "12\n"]
    df = spark.createDataFrame([(v,) for v in values], "m string")
    got = {r.m: r.x for r in df.select("m", clock_minutes(F.col("m")).alias("x")).collect()}
    for v in values:
        want = py_clock(v)
        assert (got[v] is None) == (want is None), v
        if want is not None:
            assert abs(got[v] - want) <= 1e-6 * max(1.0, abs(want)), (v, got[v], want)
