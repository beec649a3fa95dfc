"""The whole SMS billing job, from delivered gzip CSV files to its three results.

It rates the events and writes the total billed, the 100 highest bills (as
gzip Parquet) and the hourly call table.  Per-sender
totals are computed once and checkpointed; the total and the top list are
both derived from them, so the events are rated in a single pass.  The
hourly table is read from the valid events before any join, so repeated
free-list ids cannot inflate it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.functions.billing import STANDARD_TARIFF, Tariff, md5_id
from petrel.operators.billing import rate_events, top_by_amount, valid_events
from petrel.plans.billing_reports import write_top_payers
from petrel.sources.event_files import read_event_files, read_free_list
from petrel.workspace import shared_dir


@dataclass(frozen=True)
class BillingResult:
    total: DataFrame
    top_payers: DataFrame
    calls_per_hour: DataFrame


def job_billing(spark: SparkSession, events_path: str, free_path: str, top_target: str,
                tariff: Tariff = STANDARD_TARIFF, k: int = 100) -> BillingResult:
    """Write the top payers to ``top_target``, the other results beside it, and return all as read back."""
    events = read_event_files(spark, events_path, with_file_name=False)
    free = read_free_list(spark, free_path)
    shared_dir(spark)
    totals = (rate_events(events, free, tariff).groupBy("id_source")
              .agg(F.sum("amount").alias("total_amount"))).checkpoint()
    total = totals.agg(F.sum("total_amount").alias("total_amount"))
    top = top_by_amount(totals, k).select("id_source", "total_amount",
                                          md5_id(F.col("id_source")).alias("id_md5"))
    written = write_top_payers(top, top_target)
    hourly = (valid_events(events).groupBy("hour").agg(F.sum("calls").cast("bigint").alias("total_calls"))
              .orderBy(F.col("hour").asc_nulls_first()))
    beside = top_target.rstrip("/")
    total.write.mode("overwrite").parquet(f"{beside}_total")
    hourly.coalesce(1).write.mode("overwrite").parquet(f"{beside}_calls_per_hour")
    return BillingResult(spark.read.parquet(f"{beside}_total"), written,
                         spark.read.parquet(f"{beside}_calls_per_hour").orderBy(F.col("hour").asc_nulls_first()))
