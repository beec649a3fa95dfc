"""Rating and billing of SMS traffic.

The pipeline is: keep valid events (both ids present), flag events whose
destination is on the free list, price each event by the tariff, and sum.
Every step is a built-in expression, so the work stays in generated JVM
code; sums use partial aggregation, so a sender holding a large share of
the rows is pre-aggregated on every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrel.functions.billing import STANDARD_TARIFF, Tariff, sms_amount, sms_rate

EVENT_COLUMNS = ["id_source", "id_destination", "region", "date", "hour",
                 "calls", "seconds", "sms", "file_name"]


def valid_events(events: DataFrame) -> DataFrame:
    """Events whose source and destination ids are both present.

    Empty and space-padded ids are kept: ids compare as exact strings.
    """
    return events.where(F.col("id_source").isNotNull() & F.col("id_destination").isNotNull())


def free_ids(free_list: DataFrame, column: str = "id") -> DataFrame:
    """Distinct non-NULL free destination ids, so list repeats never duplicate events."""
    return (free_list.where(F.col(column).isNotNull())
            .select(F.col(column).alias("_free_id")).distinct())


def flag_free(events: DataFrame, free_list: DataFrame) -> DataFrame:
    """Add ``is_free``: the destination equals a free id exactly."""
    flagged = events.join(free_ids(free_list).withColumn("_hit", F.lit(True)),
                          F.col("id_destination") == F.col("_free_id"), "left")
    return (flagged.withColumn("is_free", F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_free_id", "_hit"))


def rate_events(events: DataFrame, free_list: DataFrame,
                tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Valid events with ``is_free``, ``sms_rate`` and ``amount``."""
    flagged = flag_free(valid_events(events), free_list)
    rate = sms_rate(F.col("is_free"), F.col("region"), tariff)
    return (flagged.withColumn("sms_rate", rate)
            .withColumn("amount", sms_amount(F.col("sms_rate"), F.col("sms"))))


def total_billed(rated: DataFrame) -> DataFrame:
    """One row: the sum of non-NULL amounts, NULL when there are none."""
    return rated.agg(F.sum("amount").alias("total_amount"))


def billing_totals() -> list[Column]:
    """Amount, SMS and event totals for any grouping of rated events."""
    return [F.sum("amount").alias("total_amount"),
            F.sum("sms").cast("bigint").alias("total_sms"),
            F.count(F.lit(1)).alias("n_events")]


def revenue_by(rated: DataFrame, *keys: str) -> DataFrame:
    """Total amount, SMS and events per value of ``keys`` (NULL keys kept)."""
    return rated.groupBy(*keys).agg(*billing_totals())


def top_by_amount(totals: DataFrame, k: int, id_col: str = "id_source",
                  amount_col: str = "total_amount") -> DataFrame:
    """The ``k`` rows with the largest amount, NULL last, ties by id ascending.

    Planned as a per-task top-k followed by one merge, not a full sort.
    """
    return totals.orderBy(F.col(amount_col).desc_nulls_last(), F.col(id_col).asc()).limit(k)


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k without ties.

    A row_number filter lets Spark insert a group limit on the map side,
    so a group holding most of the rows is cut to k before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))
