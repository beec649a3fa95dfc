"""Web archives: an exact round trip, and the merged index against a plain sort."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from petrel.llm.archives import (
    archive_records,
    merge_captures,
    merge_sorted,
    read_captures,
    url_key,
    write_archives,
)
from petrel.llm.queries import archived_pages

SCHEMA = "page_id bigint, url string, html string, digest string, size int, record string"


def stored(spark, folder: str) -> list[tuple[dict[str, str], bytes]]:
    files = spark.read.format("binaryFile").load(folder).select("content").collect()
    return [(headers, block) for row in files for _, headers, block in archive_records(bytes(row[0]))]


def test_pages_come_back_from_the_archives(spark, tmp_dir):
    again = "same text\r\n\r\nWARC/1.1\r\n\0"
    pages = [(5, "http://a.example/x y", again), (3, "http://www.a.example/", again), (9, None, again), (4, "http://b.example/é?q=1", "Ünï 😀"),
             (7, "http://a.example/\r\nWARC-Type: x", None), (6, "http://c.example", ""), (8, "http://c.example", "x" * 17_000_000)]
    table = spark.createDataFrame([(*page, "", 0, "") for page in pages], SCHEMA).repartition(3)
    write_archives(table, f"{tmp_dir}/archives")
    records = stored(spark, f"{tmp_dir}/archives")
    payloads = {int(headers["warc-record-id"].rpartition(":")[2][:-1]): block.partition(b"\r\n\r\n")[2].decode()
                for headers, block in records if headers["warc-type"] == "response"}
    assert payloads == {3: again, 4: "Ünï 😀", 6: "", 8: "x" * 17_000_000}
    index = {row["record_id"].rpartition(":")[2]: row for row in read_captures(spark, f"{tmp_dir}/archives").collect()}
    assert len(index) == len(pages) == len(records)
    for key, _, html in pages:
        data = (html or "").encode()
        assert index[str(key)]["payload_bytes"] == len(data)
        assert index[str(key)]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {key: row["refers_to"] and row["refers_to"].rpartition(":")[2] for key, row in index.items() if row["record_type"] == "revisit"} == {
        "5": "3", "9": "3", "7": "6"}


def test_short_payloads_are_always_written(spark, tmp_dir):
    table = spark.createDataFrame([(i, None, html, "", 0, "") for i, html in enumerate(["abc", "abc", "abcd", "abcd"])], SCHEMA)
    write_archives(table, f"{tmp_dir}/archives", least_bytes=4, captured=F.lit("2020-02-03 04:05:06").cast("timestamp"))
    rows = {row["record_id"][-1]: row for row in read_captures(spark, f"{tmp_dir}/archives").collect()}
    assert [rows[key]["record_type"] for key in "0123"] == ["response"] * 3 + ["revisit"]
    assert {row["captured"] for row in rows.values()} == {"2020-02-03T04:05:06Z"}


def test_histories_are_in_one_order(spark, tmp_dir):
    draw = random.Random(1)
    hosts = ["http://busy.example/"] * 6 + ["http://www.b.example/1", "https://b.example/1", "http://a.b.example/", None]
    table = spark.createDataFrame([(i, draw.choice(hosts), str(i), "", 0, "") for i in range(2_000)], SCHEMA).repartition(7)
    day = F.timestamp_seconds(F.pmod(F.xxhash64("page_id"), F.lit(50)) * 1000)
    write_archives(table, f"{tmp_dir}/archives", captured=day)
    captures = read_captures(spark, f"{tmp_dir}/archives")
    merged = merge_captures(captures, range_captures=150)
    order = ["url_key", "captured", "record_id"]
    rows = [tuple(row[name] for name in order) for row in merged.collect()]
    assert merged.rdd.getNumPartitions() > 5
    assert rows == sorted(tuple(row[name] for name in order) for row in captures.collect())


def test_merging_sorted_runs():
    draw = random.Random(2)
    for count in (0, 1, 2, 3, 7, 8, 13):
        runs = [sorted(draw.randrange(20) for _ in range(draw.choice([0, 1, 5, 40]))) for _ in range(count)]
        expected = sorted((item, run, place) for run, items in enumerate(runs) for place, item in enumerate(items))
        assert list(merge_sorted(runs)) == [(run, place) for _, run, place in expected]


def test_other_archives_and_damaged_ones():
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    for content in (record * 2, gzip.compress(record * 2), gzip.compress(record) * 2):
        assert [block for _, _, block in archive_records(content)] == [b"abc"] * 2
    for content in (record[:-6], gzip.compress(record)[:-9], b"no archive"):
        with pytest.raises(ValueError):
            list(archive_records(content))


def test_keys_of_urls():
    assert url_key("https://user@www.Shop.Example:8080/A?b=1#c") == "example,shop)/A?b=1"
    assert url_key("http://shop.example") == "example,shop)/"


def test_odd_and_empty_tables(spark, tmp_dir, odd_dir):
    assert archived_pages(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/pages.parquet").count()
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_dir}/pages.parquet")
    assert archived_pages(spark, tmp_dir).collect() == []
    nameless = spark.createDataFrame([(None, "u", "a", "", 0, ""), (None, "u", "a", "", 0, ""), (2, "u", "a", "", 0, "")], SCHEMA)
    write_archives(nameless, f"{tmp_dir}/archives")
    assert sorted(row["record_type"] for row in read_captures(spark, f"{tmp_dir}/archives").collect()) == ["response", "revisit", "revisit"]
