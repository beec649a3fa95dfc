"""Inputs that must not lose or change rows: quoting, blank lines, equal file names, long paths.

All rows are made up for the tests.
"""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from petrel.functions.text import lenient_cast
from petrel.operators.graph_algorithms import connected_components
from petrel.operators.xml_records import stage_xsd
from petrel.plans.quote_reports import split_csv_line
from petrel.sources.delimited import scan_by_format, scan_delimited
from petrel.sources.fixed_width import read_lines
from petrel.sources.ingest_config import ColumnSpec


def columns(**types: str) -> tuple[ColumnSpec, ...]:
    return tuple(ColumnSpec(name=name, type=kind) for name, kind in types.items())


def test_doubled_quotes_and_long_fields(spark, tmp_dir):
    long = "x" * 100_000
    lines = ['"A""B, C",1', f'"{long}",2', '"",3']
    with open(f"{tmp_dir}/a.csv", "w") as f:
        f.write("\n".join(lines))
    read = scan_delimited(spark, tmp_dir, columns(name="string", n="integer")).orderBy("n").collect()
    assert [row.name for row in read] == ['A"B, C', long, None]
    n, fields = split_csv_line(F.col("line"), 2)
    found = spark.createDataFrame([(line,) for line in lines[:2]], "line string").select(n.alias("n"), fields.alias("f")).collect()
    assert [(row.n, row.f[0]) for row in found] == [(2, 'A"B, C'), (2, long)]


@pytest.mark.parametrize("encoding", ["utf-8", "latin-1"])
@pytest.mark.parametrize("header", [False, True])
def test_blank_lines_stay(spark, tmp_dir, encoding, header):
    for name in ("a", "b"):
        with open(f"{tmp_dir}/{name}.txt", "wb") as f:
            f.write("first é\n\n  \nlast ü\n".encode(encoding))
    lines = sorted(row.value for row in read_lines(spark, tmp_dir, header, encoding).collect())
    assert lines == sorted(2 * ["", "  ", "last ü"] + ([] if header else 2 * ["first é"]))


def test_unknown_encoding_is_refused(spark, tmp_dir):
    with pytest.raises(ValueError, match="utf-16"):
        read_lines(spark, tmp_dir, encoding="utf-16")


def test_typed_parquet_keeps_its_numbers(spark, tmp_dir):
    spark.createDataFrame([("Q", 1, 2.5, "7.9")], "stock string, n int, price double, t string").write.parquet(f"{tmp_dir}/p")
    read = scan_by_format(spark, f"{tmp_dir}/p", "parquet", columns(stock="string", n="long", price="double", t="integer", x="float"))
    assert [tuple(row) for row in read.collect()] == [("Q", 1, 2.5, 7, None)]


def test_a_fraction_alone_is_zero_as_integer(spark):
    rows = spark.createDataFrame([(".5",), ("-.5",), ("12.7",), (".",), ("",)], "t string")
    assert [row[0] for row in rows.select(lenient_cast(F.col("t"), "integer")).collect()] == [0, 0, 12, None, None]


def test_components_of_a_long_chain(spark):
    edges = spark.range(2000).selectExpr("(id * 7919) % 2003 AS src", "((id + 1) * 7919) % 2003 AS dst")
    found = connected_components(edges).collect()
    assert len(found) == 2001 and {row.component for row in found} == {min(row.id for row in found)}


def test_unknown_xml_schema_name(spark):
    with pytest.raises(ValueError, match="nothing"):
        stage_xsd(spark, spark.createDataFrame([("a", "b")], "name string, xsd string"), "nothing")
