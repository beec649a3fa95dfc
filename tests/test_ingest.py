"""Config-driven ingest: scans, typing, constants and the written files."""

from __future__ import annotations

import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from petrel.plans import ingest
from petrel.sources.ingest_config import ColumnSpec, IngestConfig, config_problem, parse_config

# Quote files made up for these tests, with a quoted comma, a blank line and a short line.
QUOTES_CSV = (
    "stock,transaction_date,open_price,close_price,max_price,min_price,variation\n"
    "AAA,03-Jan-2012,10.25,10.75,11.00,10.00,0.50\n"
    '"B,B",04-JAN-2012,20.00,,21.00,19.00,-0.25\n'
    "\n"
    "CCC,not-a-date,5.00\n"
)

# Fixed-width lines made up for these tests: padding, a shifted line, touching fields, a bad date.
QUOTES_FIXED = (
    "AAA   03/01/2012 09:30:00       10.25  10.75  11.00  10.00   0.50\n"
    "  BB  04/01/2012 16:00:00.123 1020.251019.751021.001019.00  -0.50\n"
    "CCC   31/02/2012 09:30:00         n/a   5.00\n"
)

COLUMNS = ["stock", "transaction_date", "open_price", "close_price", "max_price", "min_price",
           "variation"]


def csv_config(**parquet):
    cols = [{"name": c, "type": "date" if c == "transaction_date" else "string"} for c in COLUMNS]
    cols[1]["dateFormat"] = "dd-MMM-yyyy"
    cfg = {"source": "in/", "target": "out/",
           "metadata": {"extension": "csv", "header": True, "sep": ",", "encoding": "utf-8",
                        "inferSchema": True, "columns": cols},
           "parquet": {"partition_by": "partition_date", "number_of_files": 4,
                       "compression": "gzip", "savemode": "overwrite", **parquet},
           "add_columns": {"partition_date": 20200807}}
    return json.dumps(cfg)


def fixed_config():
    widths = [6, 24, 7, 7, 7, 7, 7]
    types = ["string", "timestamp", "float", "float", "float", "float", "float"]
    cols = [{"name": n, "Datatype": t, "lenght": w} for n, t, w in zip(COLUMNS, types, widths)]
    return json.dumps({"source": "in/", "target": "out/",
                       "metadata": {"extension": "text", "header": False, "encoding": "utf-8",
                                    "columns": cols},
                       "parquet": {"partition_by": "stock", "number_of_files": 1,
                                   "compression": "gzip", "savemode": "overwrite"},
                       "add_columns": {}})


def _write(base, name, text):
    os.makedirs(f"{base}/in", exist_ok=True)
    with open(f"{base}/in/{name}", "w", encoding="utf-8") as f:
        f.write(text)


def test_delimited_sample(spark, tmp_dir):
    _write(tmp_dir, "quotes.csv", QUOTES_CSV)
    target = ingest.job_ingest(spark, csv_config(), tmp_dir)
    rows = sorted(tuple(r) for r in spark.read.parquet(target).select(*COLUMNS, "partition_date").collect())
    assert rows == [("AAA", "03-Jan-2012", "10.25", "10.75", "11.00", "10.00", "0.50", 20200807),
                    ("B,B", "04-JAN-2012", "20.00", None, "21.00", "19.00", "-0.25", 20200807),
                    ("CCC", "not-a-date", "5.00", None, None, None, None, 20200807)]
    cfg = parse_config(csv_config())
    dated = ingest.prepare(spark, cfg, tmp_dir, parse_dates=True)
    got = sorted((r.stock, r.transaction_date and r.transaction_date.isoformat()) for r in dated.collect())
    assert got == [("AAA", "2012-01-03"), ("B,B", "2012-01-04"), ("CCC", None)]


def test_fixed_width_sample(spark, tmp_dir):
    _write(tmp_dir, "quotes.txt", QUOTES_FIXED)
    cfg = parse_config(fixed_config())
    rows = sorted(tuple(r) for r in ingest.prepare(spark, cfg, tmp_dir).collect())
    import datetime as dt
    assert rows == [
        ("AAA", dt.datetime(2012, 1, 3, 9, 30), 10.25, 10.75, 11.0, 10.0, 0.5),
        ("BB", dt.datetime(2012, 1, 4, 16, 0), 1020.25, 1019.75, 1021.0, 1019.0, -0.5),
        ("CCC", None, None, 5.0, None, None, None),
    ]


def test_written_files(spark, tmp_dir):
    lines = QUOTES_CSV + "".join(f"D{i % 3},05-Jan-2012,1.00,2.00,3.00,4.00,0.{i % 10}\n" for i in range(200))
    _write(tmp_dir, "quotes.csv", lines)
    cfg_text = csv_config(partition_by="stock", number_of_files=2)
    target = ingest.job_ingest(spark, cfg_text, tmp_dir)
    for folder in glob.glob(f"{target}/stock=*"):
        files = glob.glob(f"{folder}/*.parquet")
        assert 1 <= len(files) <= 2
        for f in files:
            meta = pq.ParquetFile(f).metadata
            assert meta.row_group(0).column(0).compression == "GZIP"
    before = spark.read.parquet(target).count()
    # Overwrite with data for one partition only: the other partitions stay.
    os.remove(f"{tmp_dir}/in/quotes.csv")
    _write(tmp_dir, "quotes.csv", QUOTES_CSV.splitlines()[0] + "\nD0,06-Jan-2012,9,9,9,9,9\n")
    ingest.job_ingest(spark, cfg_text, tmp_dir)
    after = spark.read.parquet(target)
    n_d0 = sum(1 for i in range(200) if i % 3 == 0)
    assert after.count() == before - n_d0 + 1
    assert after.where(F.col("stock") == "D1").count() == sum(1 for i in range(200) if i % 3 == 1)
    # Append doubles, ignore leaves the target alone, error refuses.
    ingest.job_ingest(spark, csv_config(partition_by="stock", savemode="append"), tmp_dir)
    assert spark.read.parquet(target).count() == after.count() + 1
    ingest.job_ingest(spark, csv_config(partition_by="stock", savemode="ignore"), tmp_dir)
    assert spark.read.parquet(target).count() == after.count() + 1
    with pytest.raises(Exception):
        ingest.job_ingest(spark, csv_config(partition_by="stock", savemode="error"), tmp_dir)


def test_constants_keep_json_types(spark, tmp_dir):
    _write(tmp_dir, "quotes.csv", QUOTES_CSV)
    cfg = json.loads(csv_config())
    cfg["add_columns"] = {"partition_date": 1, "source_system": "feed", "is_backfill": False,
                          "quality": 0.5, "tags": ["a", "b"], "stock": "replaced"}
    df = ingest.prepare(spark, parse_config(json.dumps(cfg)), tmp_dir)
    types = dict(df.dtypes)
    assert types["partition_date"] == "int" and types["quality"] == "double"
    assert types["is_backfill"] == "boolean" and types["tags"] == "array<string>"
    assert df.columns[0] == "stock" and {r.stock for r in df.collect()} == {"replaced"}


@pytest.mark.parametrize("text,ok", [
    (csv_config(), True),
    (fixed_config(), True),
    ("", False),
    ('{"source": "x"', False),
    ("[1, 2]", False),
    (json.dumps({"target": "t", "metadata": {}, "parquet": {}}), False),
    (csv_config(savemode="replace"), False),
    (fixed_config().replace('"float"', '"number"'), False),
    (fixed_config().replace('"lenght": 7', '"length": 7'), True),
    (fixed_config().replace('"lenght": 6', '"lenght": 0'), False),
    (csv_config().replace('20200807', '{"y": 1}'), False),
    (csv_config().replace('20200807', 'null'), False),
    (csv_config().replace('"type": "string"', '"type": "whatever"'), True),
])
def test_config_checks(text, ok):
    assert (config_problem(text) is None) == ok


def test_config_check_table(spark, sf001):
    rows = {r.config_id: (r.valid, r.error) for r in ingest.ingest_config_check(spark, sf001).collect()}
    assert [k for k, (v, _) in sorted(rows.items()) if v] == [1, 2, 3, 4, 10]
    assert all(e for v, e in rows.values() if not v)


def test_text_with_header_and_latin1(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in")
    body = "HEADER LINE\n" + QUOTES_FIXED.replace("AAA   ", "ÅÄÖ   ")
    with open(f"{tmp_dir}/in/quotes.txt", "w", encoding="latin-1") as f:
        f.write(body)
    cfg = json.loads(fixed_config())
    cfg["metadata"]["header"] = True
    cfg["metadata"]["encoding"] = "latin1"
    rows = ingest.prepare(spark, parse_config(json.dumps(cfg)), tmp_dir).collect()
    assert sorted(r.stock for r in rows) == ["BB", "CCC", "ÅÄÖ"]


def test_empty_overwrite_deletes_nothing(spark, tmp_dir):
    _write(tmp_dir, "quotes.csv", QUOTES_CSV)
    target = ingest.job_ingest(spark, csv_config(partition_by="stock"), tmp_dir)
    before = spark.read.parquet(target).count()
    os.remove(f"{tmp_dir}/in/quotes.csv")
    _write(tmp_dir, "quotes.csv", QUOTES_CSV.splitlines()[0] + "\n")
    ingest.job_ingest(spark, csv_config(partition_by="stock"), tmp_dir)
    assert spark.read.parquet(target).count() == before


def test_runs_report_the_rows_they_wrote(spark, tmp_dir):
    # Quote rows made up for this test.
    with open(f"{tmp_dir}/quotes.csv", "w") as file:
        file.write("stock,price\nAAA,1.5\nBBB,2.5\n")
    def config(mode):
        return json.dumps({"source": "quotes.csv", "target": "out", "add_columns": {},
                           "metadata": {"extension": "csv", "sep": ",", "header": True,
                                        "columns": [{"name": "stock", "type": "string"}, {"name": "price", "type": "double"}]},
                           "parquet": {"number_of_files": 1, "compression": "gzip", "savemode": mode}})
    configs = spark.createDataFrame([(k, config(mode)) for k, mode in enumerate(["append", "append", "ignore", "error"])],
                                    "config_id bigint, config_json string")
    reports = ingest.run_configs(spark, configs, tmp_dir)
    assert [(r.status, r.rows_written) for r in reports] == [("written", 2), ("written", 2), ("written", 0), ("failed", None)]
    assert spark.read.parquet(f"{tmp_dir}/out").count() == 4


def test_value_loss_by_column(spark, tmp_dir):
    """Fields made up for this test: numbers that don't fit their type, blanks, quoted nothing and short lines."""
    os.makedirs(f"{tmp_dir}/csv")
    os.makedirs(f"{tmp_dir}/fixed")
    with open(f"{tmp_dir}/csv/a.csv", "w", encoding="utf-8") as file:
        file.write('name,price\nA,1.5\nB,n/a\n"",\nC, \nD\n')
    with open(f"{tmp_dir}/fixed/a.txt", "w", encoding="utf-8") as file:
        file.write("AB 12\n   xx\nCD\n")
    csv = IngestConfig(source="csv", target="t", extension="csv", header=True, columns=(
        ColumnSpec("name", "string"), ColumnSpec("price", "double")))
    fixed = IngestConfig(source="fixed", target="t", extension="text", columns=(ColumnSpec("name", "string", 3), ColumnSpec("n", "integer", 2)))
    found = [sorted(tuple(row) for row in ingest.value_loss(spark, config, tmp_dir).collect()) for config in (csv, fixed)]
    assert found == [[("name", 5, 1, 0), ("price", 5, 2, 2)], [("n", 3, 1, 1), ("name", 3, 1, 0)]]
