"""Input audits against SQL and plain-Python restatements."""

from __future__ import annotations

from collections import Counter

from petrel.plans import audits
from tests import quote_reference as ref
from tests.oracle import assert_same_rows


def test_free_list_audit(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        assert_same_rows(audits.free_list_audit(spark, tables), tables, audits.FREE_LIST_AUDIT_SQL)


def test_quote_line_reconciliation(spark, sf001):
    lines = [r.asDict() for r in spark.read.parquet(f"{sf001}/quote_lines.parquet").collect()]
    want = {}
    for r in lines:
        c = want.setdefault(r["file_name"], Counter())
        c["lines"] += 1
        if r["line_no"] == 1:
            c["header"] += 1
        elif r["line"].strip() == "":
            c["blank"] += 1
        else:
            c["data"] += 1
            reasons = ref.reasons(r["line"])
            c["clean"] += not reasons
            for reason in reasons:
                c[reason] += 1
    got = {r.file_name: (r.n_lines, r.n_header, r.n_blank, r.n_data, r.n_clean, r.n_field_count,
                         r.n_bad_date, r.n_bad_price)
           for r in audits.quote_line_reconciliation(spark, sf001).collect()}
    assert got == {f: (c["lines"], c["header"], c["blank"], c["data"], c["clean"], c["field_count"],
                       c["bad_date"], c["bad_price"]) for f, c in want.items()}
