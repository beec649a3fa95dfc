"""Telecom billing and traffic reports against SQL reference answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from petrel.plans import billing_reports as br
from petrel.plans import event_quality as eq
from petrel.plans import traffic_reports as tr
from tests.oracle import duck_rows


def test_revenue_adds_up_to_total(spark, sf001):
    total = br.sms_total_billed(spark, sf001).first()[0]
    by_user = br.sms_revenue_by_user(spark, sf001).agg(F.sum("total_amount")).first()[0]
    assert total == by_user


def test_worked_example(spark, tmp_dir):
    """Nine events made up for this test: null ids, a NULL region, region 10, NULL sms, a repeated free id."""
    events = [
        ("A", "B", 1, 20210120, 16, 2, 20, 0), ("B", "A", 5, 20210120, 16, 0, 0, 3),
        ("A", "F", 7, 20210120, 17, 1, 30, 10), ("C", "B", 6, 20210120, 9, 4, 100, 2),
        ("C", "A", None, 20210121, 9, 0, 0, 1), ("D", "B", 10, 20210121, 23, 1, 5, 3),
        (None, "B", 1, 20210121, 0, 9, 90, 9), ("A", None, 1, 20210121, 0, 9, 90, 9),
        ("E", "A", 2, 20210121, 23, 1, 5, None),
    ]
    schema = ("id_source string, id_destination string, region int, date int, hour int, "
              "calls int, seconds int, sms int")
    (spark.createDataFrame(events, schema).withColumn("file_name", F.lit("events_20210121.csv.gz"))
     .write.parquet(f"{tmp_dir}/telecom_events.parquet"))
    spark.createDataFrame([("F",), ("F",)], "id string").write.parquet(
        f"{tmp_dir}/free_destinations.parquet")
    assert br.sms_total_billed(spark, tmp_dir).first()[0] == 16.5
    top = [tuple(r) for r in br.top_sms_payers(spark, tmp_dir).collect()]
    assert [(r[0], r[1]) for r in top] == [("C", 6.0), ("D", 6.0), ("B", 4.5), ("A", 0.0), ("E", None)]
    assert dict((r[0], r[2]) for r in top)["A"] == "7fc56270e7a70fa81a5935b72eacbe29"
    hours = [tuple(r) for r in tr.calls_per_hour(spark, tmp_dir).collect()]
    assert hours == [(9, 4), (16, 2), (17, 1), (23, 2)]


def test_bill_percentiles_within_rank_bound(spark, sf001):
    import math
    totals = sorted(r[0] for r in duck_rows(sf001, br.SMS_REVENUE_BY_USER_SQL) if r[1] is not None
                    for r in [(r[1], r[1])])
    n = len(totals)
    for q, value in br.bill_percentiles_approx(spark, sf001).collect():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(totals) if v == value]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_approx_daily_senders_within_five_percent(spark, sf001):
    exact = dict(duck_rows(sf001, tr.VALID_SQL + "SELECT date, COUNT(DISTINCT id_source) FROM valid GROUP BY date"))
    got = dict(tuple(r) for r in tr.approx_daily_senders(spark, sf001).collect())
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= round(0.05 * n)


def test_approx_top_senders_bounds(spark, sf001):
    exact = dict(duck_rows(sf001, tr.VALID_SQL + "SELECT id_source, COUNT(*) FROM valid GROUP BY 1"))
    n = sum(exact.values())
    got = dict(tuple(r) for r in tr.approx_top_senders(spark, sf001).collect())
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    for k, c in got.items():
        assert exact[k] >= 0.005 * n and abs(c - exact[k]) <= 0.001 * n


def test_top_payers_plan_is_top_k_without_full_sort(spark, sf001):
    plan = br.top_payers(br.load_rated(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan


def test_null_id_filter_reaches_scan(spark, sf001):
    df = tr.calls_per_hour(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(id_source)" in plan and "IsNotNull(id_destination)" in plan


def test_every_event_row_is_accounted_for(spark, sf001, tmp_dir):
    clean = eq.event_clean_table(spark, sf001, f"{tmp_dir}/run")
    broken, contradictory = (spark.read.parquet(f"{tmp_dir}/run/{name}") for name in ("broken", "contradictory"))
    events, again = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("telecom_events", "telecom_redeliveries"))
    delivered = events.join(again.select("file_name").distinct(), "file_name", "left_anti").unionByName(again)
    kept = delivered.exceptAll(broken.select(delivered.columns)).join(clean, clean.columns[:4], "left_semi")
    assert broken.where("size(reasons) = 0").count() == 0 and contradictory.count() > 0
    assert delivered.count() == broken.count() + contradictory.count() + kept.count()
    assert contradictory.groupBy(*clean.columns[:4]).count().where("count < 2").count() == 0
