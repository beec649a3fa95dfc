"""Quote reports from the raw line tables against plain-Python restatements."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from petrel.plans import quote_reports as q
from tests import quote_reference as ref
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def lines(spark, tables):
    return [r.asDict() for r in spark.read.parquet(f"{tables}/quote_lines.parquet").collect()]


@pytest.fixture(scope="module")
def fixed(spark, tables):
    return [r.asDict() for r in spark.read.parquet(f"{tables}/quote_fixed_lines.parquet").collect()]


def test_bad_lines(spark, tables, lines):
    want = sorted((r["line_id"], ref.reasons(r["line"])) for r in ref.data_lines(lines)
                  if ref.reasons(r["line"]))
    got = sorted((r.line_id, r.reasons) for r in q.quote_bad_lines(spark, tables).collect())
    assert got == want


def test_upsert_keeps_last_line(spark, tables, lines):
    last = {}
    for row in sorted(ref.clean_rows(lines), key=lambda r: (r[8], r[9])):
        last[(row[0], row[1])] = row[:8]
    got = {(r.stock, r.transaction_date): tuple(r) for r in q.quote_upsert(spark, tables).collect()}
    assert got == last


def test_median_close_within_rank_bound(spark, tables, lines):
    closes = defaultdict(list)
    for row in ref.clean_rows(lines):
        closes[row[0]].append(row[3])
    got = {r.stock: (r.n_rows, r.median_close) for r in q.quote_median_close_approx(spark, tables).collect()}
    assert set(got) == set(closes)
    for stock, values in closes.items():
        values.sort()
        n, median = got[stock]
        assert n == len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert min(abs(r - math.ceil(n / 2)) for r in ranks) <= max(1, 0.01 * n)


def _bars(fixed):
    groups = defaultdict(list)
    for r in fixed:
        row = ref.fixed_row(r["line"])
        if row[0] != "" and row[1] is not None:
            groups[(row[0], row[1].date())].append((row[1], r["file_name"], r["line_no"], row))
    bars = {}
    for key, rows in groups.items():
        rows.sort(key=lambda x: x[:3])
        highs = [x[3][4] for x in rows if x[3][4] is not None]
        lows = [x[3][5] for x in rows if x[3][5] is not None]
        bars[key] = (rows[0][3][2], max(highs) if highs else None, min(lows) if lows else None,
                     rows[-1][3][3], len(rows))
    return bars


def test_daily_bars_latest_and_average(spark, tables, fixed):
    bars = _bars(fixed)
    got = {(r.stock, r.day): (r.open, r.high, r.low, r.close, r.n_quotes)
           for r in q.quote_daily_bars(spark, tables).collect()}
    assert got == bars
    latest = {}
    for r in sorted(fixed, key=lambda r: (r["file_name"], r["line_no"])):
        row = ref.fixed_row(r["line"])
        if row[0] != "" and row[1] is not None:
            if row[0] not in latest or row[1] >= latest[row[0]][1]:
                latest[row[0]] = row
    assert {r.stock: tuple(r) for r in q.quote_latest_per_stock(spark, tables).collect()} == latest
    per_stock = defaultdict(list)
    for (stock, day), bar in sorted(bars.items()):
        per_stock[stock].append((day, bar[3]))
    want = {}
    for stock, items in per_stock.items():
        for i, (day, close) in enumerate(items):
            window = [c for _, c in items[max(0, i - 4):i + 1] if c is not None]
            want[(stock, day)] = (close, sum(window) / len(window) if window else None)
    got = {(r.stock, r.day): (r.close, r.ma5) for r in q.quote_moving_average(spark, tables).collect()}
    assert got.keys() == want.keys()
    for k, (c, m) in want.items():
        assert got[k][0] == c and (m is None) == (got[k][1] is None)
        assert m is None or abs(got[k][1] - m) < 1e-6


def test_duplicate_lines(spark, tables):
    assert_same_rows(q.quote_duplicate_lines(spark, tables), tables, q.QUOTE_DUPLICATE_LINES_SQL)


def test_upsert_is_idempotent(spark, tables):
    once = q.upsert_quotes(None, q.clean_quotes(spark, tables))
    twice = q.upsert_quotes(once, q.clean_quotes(spark, tables))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_feeds_side_by_side(spark, sf0001):
    import numpy as np
    delimited = {(r.stock, r.transaction_date): float(np.float32(r.close_price))
                 for r in q.quote_upsert(spark, sf0001).collect()}
    fixed = {(r.stock, r.day): r.close for r in q.quote_daily_bars(spark, sf0001).collect()}
    want = {}
    for key in delimited.keys() | fixed.keys():
        a, b = delimited.get(key), fixed.get(key)
        status = ("only_delimited" if key not in fixed else "only_fixed" if key not in delimited
                  else "same" if a == b else "different")
        want[key] = (a, b, status)
    rows = q.quote_feed_reconciliation(spark, sf0001).collect()
    assert {(r.stock, r.day): (r.delimited_close, r.fixed_close, r.status) for r in rows} == want
    assert len(rows) == len(want)


def test_price_history_has_no_gaps(spark, tables):
    closes = {(r.stock, r.day): (r.delimited_close, r.fixed_close) for r in q.quote_feed_reconciliation(spark, tables).collect()
              if r.stock and (r.delimited_close is not None or r.fixed_close is not None)}
    days = sorted({day for _, day in closes})
    want = []
    for stock in {stock for stock, _ in closes}:
        own = [day for day in days if (stock, day) in closes]
        last = None
        for day in days[days.index(own[0]):days.index(own[-1]) + 1]:
            delimited, fixed = closes.get((stock, day), (None, None))
            close = fixed if fixed is not None else delimited if delimited is not None else last
            source = "fixed" if fixed is not None else "delimited" if delimited is not None else "carried"
            want.append((stock, day, close, source, close / last - 1 if last else None))
            last = close
    got = [tuple(r) for r in q.quote_price_history(spark, tables).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
    assert {r[3] for r in got} == {"fixed", "delimited", "carried"}
