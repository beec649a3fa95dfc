"""A batch-keyed changelog sink for streaming aggregations in update mode.

Each micro-batch writes its changed rows to ``<sink>/batch_id=<id>``,
replacing that folder if the batch is replayed after a restart, so the
sink is exactly-once.  The current table is, per key, the row of the
highest batch id.  A compaction writes that table as a snapshot, after
which readers open only the snapshot and later batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def publisher(sink_dir: str):
    """A foreachBatch function that publishes each batch's changed rows."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir.rstrip('/')}/batch_id={batch_id}")
    return publish


def _published(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame | None:
    """All rows that can be current, with their batch id: the last snapshot and the batches after it."""
    columns = f"{schema}, batch_id BIGINT"
    try:
        log = spark.read.schema(columns).parquet(sink_dir)
    except AnalysisException:
        return None
    try:
        snapshot = spark.read.parquet(f"{sink_dir.rstrip('/')}_snapshots").orderBy(F.desc("batch_id")).first()
    except AnalysisException:
        return log
    return log.where(F.col("batch_id") > snapshot["batch_id"]).unionByName(spark.read.schema(columns).parquet(snapshot["path"]))


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def current_rows(spark: SparkSession, sink_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The latest published row per key.

    ``schema`` lists the published columns; the batch id is read from the
    folder names.
    """
    log = _published(spark, sink_dir, schema)
    return spark.createDataFrame([], schema) if log is None else _latest(log, keys).drop("batch_id")


def compact(spark: SparkSession, sink_dir: str, keys: list[str], schema: str) -> None:
    """Write the current rows as a snapshot, so that reading stays cheap however many batches there were.

    Safe while the stream runs: the newest batch, which may still be written or
    replayed, stays out, and the snapshot counts only once it is complete.  Batch
    folders that it covers are not read again and can be removed.  One compaction
    runs at a time.
    """
    log = _published(spark, sink_dir, schema)
    newest = None if log is None else log.agg(F.max("batch_id")).first()[0]
    if not newest:
        return
    path = f"{sink_dir.rstrip('/')}_snapshot_files/{uuid.uuid4().hex}"
    _latest(log.where(F.col("batch_id") < newest), keys).write.parquet(path)
    (spark.createDataFrame([(newest - 1, path)], "batch_id BIGINT, path STRING").coalesce(1)
     .write.mode("append").parquet(f"{sink_dir.rstrip('/')}_snapshots"))
