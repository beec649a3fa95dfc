"""Property tests: render-then-parse round trips, rating against plain Python, ANSI independence."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from petrel.functions.text import lenient_cast
from petrel.operators.billing import rate_events
from petrel.plans import billing_reports as br
from petrel.plans import traffic_reports as tr
from petrel.plans.quote_reports import FIXED_QUOTE_LAYOUT
from petrel.sources.fixed_width import split_fixed_width

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

quote_rows = st.lists(st.tuples(
    st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", min_size=1, max_size=6),
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)).map(
        lambda d: d.replace(microsecond=0)),
    *[st.integers(min_value=-3999, max_value=39999).map(lambda q: q / 4) for _ in range(5)],
), min_size=1, max_size=30)


def _render(row):
    stock, ts, *prices = row
    text = f"{stock:<6}" + f"{ts:%d/%m/%Y %H:%M:%S}".ljust(24)
    return text + "".join(f"{p:7.2f}" for p in prices)


@SLOW
@given(quote_rows)
def test_fixed_width_round_trip(spark, rows):
    lines = spark.createDataFrame([(_render(r),) for r in rows], "line string")
    got = split_fixed_width(lines, FIXED_QUOTE_LAYOUT, "line").collect()
    assert sorted(map(tuple, got)) == sorted(rows)


events = st.lists(st.tuples(
    st.sampled_from(["a", "b", " a", "", None]), st.sampled_from(["a", "f", "g", "f ", None]),
    st.one_of(st.none(), st.integers(min_value=-1, max_value=12)),
    st.one_of(st.none(), st.integers(min_value=-1, max_value=50))), min_size=0, max_size=40)
free_lists = st.lists(st.sampled_from(["f", "f", "g ", None, "z"]), max_size=5)


def _python_bill(rows, free):
    listed = {f for f in free if f is not None}
    totals = {}
    for src, dst, region, sms in rows:
        if src is None or dst is None:
            continue
        rate = 0.0 if dst in listed else 1.5 if region is not None and 1 <= region <= 5 else 2.0
        amount = None if sms is None else rate * sms
        cur = totals.get(src, None)
        totals[src] = cur if amount is None else (amount if cur is None else cur + amount)
    return totals


@SLOW
@given(events, free_lists)
def test_rating_matches_python(spark, rows, free):
    ev = spark.createDataFrame(rows, "id_source string, id_destination string, region int, sms int")
    fl = spark.createDataFrame([(f,) for f in free], "id string")
    got = {r[0]: r[1] for r in rate_events(ev, fl).groupBy("id_source")
           .agg(F.sum("amount")).collect()}
    assert got == _python_bill(rows, free)


def test_integer_cast_truncates_fraction(spark):
    df = spark.createDataFrame([("12.7",), (" 3 ",), ("x1",), ("",), ("-4.0",)], "v string")
    got = [r[0] for r in df.select(lenient_cast(F.col("v"), "integer")).collect()]
    assert got == [12, 3, None, None, -4]


def test_results_do_not_depend_on_ansi_mode(spark, sf001):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append((sorted(map(tuple, br.sms_revenue_by_user(spark, sf001).collect()), key=repr),
                            sorted(map(tuple, tr.pair_activity_streaks(spark, sf001).collect()), key=repr)))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, br.top_payers_by_region(spark, sf001).collect()), key=repr))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
