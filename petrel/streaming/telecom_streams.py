"""Streaming jobs over daily event files arriving in a folder.

Each job reads the files as a stream with the declared event schema, keeps
its progress and state in a checkpoint folder, and can be stopped and
started again at any point: every input row is counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petrel.functions.billing import STANDARD_TARIFF, Tariff
from petrel.functions.calendar import date_to_yyyymmdd, file_day, is_calendar_day, yyyymmdd_to_date
from petrel.operators.billing import billing_totals, rate_events
from petrel.sources.event_files import EVENT_COLUMNS, EVENT_FILE_SCHEMA, file_basename
from petrel.streaming.changelog import current_rows, publisher


FILES_PER_BATCH = 100  # one gzip file is one task


def read_event_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = FILES_PER_BATCH,
                      null_value: str | None = None) -> DataFrame:
    """Event files as a stream, oldest first, with the file name of each row.

    ``null_value`` names the text that marks NULL; with it set, an empty
    quoted field stays an empty string instead of turning NULL.
    """
    reader = (spark.readStream.schema(EVENT_FILE_SCHEMA).option("header", True)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return (reader.csv(source_dir)
            .withColumn("file_name", file_basename(F.col("_metadata.file_path"))))


BILL_SCHEMA = "id_source STRING, total_amount DOUBLE, total_sms BIGINT, n_events BIGINT"


def start_billing_stream(spark: SparkSession, source_dir: str, free_list: DataFrame,
                         checkpoint_dir: str, sink_dir: str,
                         tariff: Tariff = STANDARD_TARIFF, null_value: str | None = None,
                         files_per_batch: int = FILES_PER_BATCH, **trigger) -> StreamingQuery:
    """Keep per-sender SMS bills current as files arrive.

    The running sums live in the stream's state store; after each batch the
    senders whose bill changed are published to ``sink_dir``.
    """
    rated = rate_events(read_event_stream(spark, source_dir, files_per_batch, null_value), free_list, tariff)
    totals = rated.groupBy("id_source").agg(*billing_totals())
    writer = (totals.writeStream.outputMode("update").foreachBatch(publisher(sink_dir))
              .option("checkpointLocation", checkpoint_dir))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_bills(spark: SparkSession, sink_dir: str) -> DataFrame:
    return current_rows(spark, sink_dir, ["id_source"], BILL_SCHEMA)


def _usable() -> Column:
    """A valid event with a real calendar day and an hour 0-23."""
    return (F.col("id_source").isNotNull() & F.col("id_destination").isNotNull()
            & is_calendar_day(F.col("date")) & F.col("hour").between(0, 23))


def _too_late(max_days_late: int) -> Column:
    """The file day is more than ``max_days_late`` days after the event day; never without a file day."""
    lateness = F.datediff(file_day(F.col("file_name")), yyyymmdd_to_date(F.col("date")))
    return F.coalesce(lateness > max_days_late, F.lit(False))


HOURLY_SCHEMA = "date INT, hour INT, total_calls BIGINT, n_events BIGINT, n_dropped BIGINT"


def start_hourly_calls_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                              sink_dir: str, max_days_late: int = 2, null_value: str | None = None,
                              files_per_batch: int = FILES_PER_BATCH, **trigger) -> StreamingQuery:
    """Hourly call totals by event hour, dropping rows delivered too late.

    A row is kept when it is a valid event with a real calendar day and an
    hour 0-23, and its file day is at most ``max_days_late`` days after its
    event day (a file name without a day keeps the row).  Dropped rows are
    counted per hour.  The state holds one row per event day and hour.
    """
    events = read_event_stream(spark, source_dir, files_per_batch, null_value)
    usable, too_late = _usable(), _too_late(max_days_late)
    kept = usable & ~too_late
    hourly = (events.where(usable).groupBy("date", "hour")
              .agg(F.sum(F.when(kept, F.col("calls"))).cast("bigint").alias("total_calls"),
                   F.count(F.when(kept, 1)).alias("n_events"),
                   F.count(F.when(too_late, 1)).alias("n_dropped")))
    writer = (hourly.writeStream.outputMode("update").foreachBatch(publisher(sink_dir))
              .option("checkpointLocation", checkpoint_dir))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_hourly_calls(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Final (date, hour) totals of kept rows; hours with only dropped rows are left out."""
    rows = current_rows(spark, sink_dir, ["date", "hour"], HOURLY_SCHEMA)
    return rows.where(F.col("n_events") > 0).select("date", "hour", "total_calls", "n_events")


def dropped_late_rows(spark: SparkSession, sink_dir: str) -> DataFrame:
    rows = current_rows(spark, sink_dir, ["date", "hour"], HOURLY_SCHEMA)
    return rows.agg(F.coalesce(F.sum("n_dropped"), F.lit(0)).alias("n_dropped"))


DROPPED_SCHEMA = "file_day INT, n_dropped BIGINT"


def start_dropped_rows_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                              sink_dir: str, max_days_late: int = 2, null_value: str | None = None,
                              files_per_batch: int = FILES_PER_BATCH, **trigger) -> StreamingQuery:
    """Rows that the hourly call totals drop as too late, counted per day of the file that brought them."""
    events = read_event_stream(spark, source_dir, files_per_batch, null_value)
    dropped = (events.where(_usable() & _too_late(max_days_late))
               .groupBy(date_to_yyyymmdd(file_day(F.col("file_name"))).alias("file_day"))
               .agg(F.count(F.lit(1)).alias("n_dropped")))
    writer = (dropped.writeStream.outputMode("update").foreachBatch(publisher(sink_dir))
              .option("checkpointLocation", checkpoint_dir))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def dropped_by_file_day(spark: SparkSession, sink_dir: str) -> DataFrame:
    return current_rows(spark, sink_dir, ["file_day"], DROPPED_SCHEMA)


def start_dedup_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                       sink_dir: str, null_value: str | None = None,
                       files_per_batch: int = FILES_PER_BATCH, **trigger) -> StreamingQuery:
    """Drop rows equal in all nine columns to an earlier row; append the rest as Parquet.

    The file name is one of the compared columns and a file arrives whole in
    one batch, so rows can only repeat within a batch.  No state outlives it,
    and a batch that is replayed after a restart replaces its own folder.
    """
    events = read_event_stream(spark, source_dir, files_per_batch, null_value).select(*EVENT_COLUMNS)
    publish = publisher(sink_dir)
    writer = (events.writeStream.foreachBatch(lambda batch, number: publish(batch.dropDuplicates(EVENT_COLUMNS), number))
              .option("checkpointLocation", checkpoint_dir))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_dedup_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.parquet(sink_dir).select(*EVENT_COLUMNS)
