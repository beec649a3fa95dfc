"""Published stream batches: current rows before and after a compaction."""

from __future__ import annotations

from petrel.streaming.changelog import compact, current_rows, publisher

SCHEMA = "k STRING, n INT"


def test_compaction_keeps_the_current_rows(spark, tmp_dir):
    sink = f"{tmp_dir}/sink"
    publish = publisher(sink)

    def current():
        return sorted(tuple(row) for row in current_rows(spark, sink, ["k"], SCHEMA).collect())

    compact(spark, sink, ["k"], SCHEMA)
    assert current() == []
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)]]):
        publish(spark.createDataFrame(rows, SCHEMA), batch_id)
    before = current()
    compact(spark, sink, ["k"], SCHEMA)
    assert current() == before == [("a", 2), ("b", 1), ("c", 3)]
    publish(spark.createDataFrame([("c", 3)], SCHEMA), 2)  # replayed after a restart
    publish(spark.createDataFrame([("b", 4)], SCHEMA), 3)
    assert current() == [("a", 2), ("b", 4), ("c", 3)]
    compact(spark, sink, ["k"], SCHEMA)
    assert current() == [("a", 2), ("b", 4), ("c", 3)]
