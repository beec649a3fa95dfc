"""Daily event files: inferred and declared reads, and loading each file exactly once."""

from __future__ import annotations

import gzip
import os

import pytest
from petrel.sources.sinks import open_folders

HEADER = "id_source,id_destination,region,date,hour,calls,seconds,sms\n"


def _write(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with gzip.open(f"{folder}/{name}", "wt", encoding="utf-8") as f:
        f.write(HEADER + "".join(rows))


def test_open_folders_take_any_number_of_parts(spark, tmp_dir):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with open_folders(spark, 5):
        assert spark.conf.get(name) == "5"
        spark.range(20).selectExpr("id", "id % 9 AS part").write.partitionBy("part").parquet(f"{tmp_dir}/parts")
    assert spark.conf.get(name) == before
    assert sorted((r.id, r.part) for r in spark.read.parquet(f"{tmp_dir}/parts").collect()) == [(k, k % 9) for k in range(20)]
