"""Physical plan checks: pushed filters, pruned scans, partial limits, no Python on the data path."""

from __future__ import annotations

import pytest

from petrel.operators import protein_records as pr
from petrel.operators.property_graph import EDGE_SCHEMA, merge_edges
from petrel.plans import billing_reports as br
from petrel.plans import event_quality as eq
from petrel.plans import protein_graph as pg
from petrel.plans import quote_reports as q
from petrel.plans import traffic_reports as tr


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query", [
    br.sms_revenue_by_user, br.sms_revenue_by_file, br.top_payers_by_region, br.cumulative_daily_bill,
    br.free_sms_by_destination, tr.calls_per_hour, tr.peak_hour_per_day, tr.reciprocal_contacts,
    tr.pair_activity_streaks, eq.event_quarantine, eq.late_event_rows, q.quote_bad_lines,
    q.quote_daily_bars, q.quote_duplicate_lines, pg.protein_flat, pg.author_flat,
], ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("query", [
    pg.protein_entries, pg.protein_flat, pg.gene_flat, pg.modified_residue_flat, pg.full_name_flat,
    pg.organism_flat, pg.taxon_flat, pg.reference_flat, pg.author_flat, pg.scope_flat,
], ids=lambda f: f.__name__)
def test_documents_are_parsed_once(spark, sf0001, query):
    assert _optimized(query(spark, sf0001)).count("from_xml(") == 1


def test_one_shuffle_of_events(spark, sf0001):
    for query in (tr.reciprocal_contacts, tr.pair_activity_streaks):
        plan = _plan(query(spark, sf0001))
        assert plan.count("FileScan parquet") == 1 and plan.count("Exchange hashpartitioning") == 1


def test_group_limit_before_shuffle(spark, sf0001):
    plan = _plan(br.top_payers_by_region(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = tr.calls_per_hour(spark, sf0001)
    scan = [line for line in _plan(df).splitlines() if "FileScan parquet" in line][0]
    assert "calls" in scan and "sms" not in scan and "file_name" not in scan


def test_stored_edges_are_moved_once(spark, tmp_dir):
    stored = spark.createDataFrame([], EDGE_SCHEMA)
    stored.write.parquet(f"{tmp_dir}/stored")
    stored.selectExpr("*", "struct(1 AS pos) AS seq").write.parquet(f"{tmp_dir}/new")
    lines = _plan(merge_edges(spark.read.parquet(f"{tmp_dir}/stored"), spark.read.parquet(f"{tmp_dir}/new"))).splitlines()
    shuffles = {name: sum("Exchange hashpartitioning" in line and line.index("Exchange") < at for line in lines[:row])
                for name in ("stored", "new") for row, at in
                [next((i, line.index("FileScan")) for i, line in enumerate(lines) if "FileScan" in line and f"/{name}]" in line)]}
    assert shuffles == {"stored": 1, "new": 2}


def test_edges_and_their_ends_are_built_once(spark, sf0001):
    plan = _optimized(pr.graph_elements(pg.load_entries(spark, sf0001))[1])
    assert plan.count("HAS_AUTHOR") == 1
    assert plan.count("sha2(") == 9  # one for each label, also where a node is an end of several types of edges
