"""The command line runs an ingest config end to end."""

from __future__ import annotations

import json

from petrel.__main__ import main
from tests.test_ingest import QUOTES_CSV, _write, csv_config


def test_ingest_from_the_command_line(spark, tmp_dir):
    _write(tmp_dir, "quotes.csv", QUOTES_CSV)
    with open(f"{tmp_dir}/config.json", "w") as f:
        f.write(csv_config())
    assert main(["ingest", f"{tmp_dir}/config.json", "--base-dir", tmp_dir]) == 0
    target = json.loads(csv_config())["target"]
    assert spark.read.parquet(f"{tmp_dir}/{target}").count() == 3
