"""SMS billing reports over the telecom event table.

Each report takes the folder holding the ``telecom_events`` and
``free_destinations`` tables and returns a lazy DataFrame.  Rating
follows :mod:`petrel.operators.billing`; the ``*_SQL`` constants state the
same results in plain SQL over tables of the same names and serve as
reference answers in the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.functions.billing import STANDARD_TARIFF, THREE_BAND_TARIFF, Tariff, md5_id, sms_amount, sms_rate
from petrel.operators.billing import (
    flag_free,
    free_ids,
    rate_events,
    revenue_by,
    top_by_amount,
    top_k_per_group,
    total_billed,
    valid_events,
)
from petrel.sources.sinks import write_gzip_parquet
from petrel.sources.tables import read_table
from petrel.workspace import scratch_path


def load_rated(spark: SparkSession, tables_dir: str,
               tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    events = read_table(spark, tables_dir, "telecom_events")
    free = read_table(spark, tables_dir, "free_destinations")
    return rate_events(events, free, tariff)


RATED_EVENTS_SQL = """
WITH valid AS (
  SELECT * FROM telecom_events WHERE id_source IS NOT NULL AND id_destination IS NOT NULL
), free AS (
  SELECT DISTINCT id FROM free_destinations WHERE id IS NOT NULL
), rated AS (
  SELECT v.*,
         CASE WHEN f.id IS NOT NULL THEN 0.0
              WHEN v.region BETWEEN 1 AND 5 THEN 1.5
              ELSE 2.0 END * v.sms AS amount
  FROM valid v LEFT JOIN free f ON v.id_destination = f.id
)
"""


def sms_total_billed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total SMS amount billed over all valid events."""
    return total_billed(load_rated(spark, tables_dir))


SMS_TOTAL_BILLED_SQL = RATED_EVENTS_SQL + "SELECT SUM(amount) AS total_amount FROM rated"


def sms_revenue_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill of every sender, senders owing nothing included."""
    return revenue_by(load_rated(spark, tables_dir), "id_source")


SMS_REVENUE_BY_USER_SQL = RATED_EVENTS_SQL + """
SELECT id_source, SUM(amount) AS total_amount, CAST(SUM(sms) AS BIGINT) AS total_sms,
       COUNT(*) AS n_events
FROM rated GROUP BY id_source"""


def sms_revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, SMS and events per region value, invalid regions as their own rows."""
    return revenue_by(load_rated(spark, tables_dir), "region")


SMS_REVENUE_BY_REGION_SQL = RATED_EVENTS_SQL + """
SELECT region, SUM(amount) AS total_amount, CAST(SUM(sms) AS BIGINT) AS total_sms,
       COUNT(*) AS n_events
FROM rated GROUP BY region"""


def sms_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, SMS and events per event day as stored."""
    return revenue_by(load_rated(spark, tables_dir), "date")


SMS_REVENUE_BY_DAY_SQL = RATED_EVENTS_SQL + """
SELECT date, SUM(amount) AS total_amount, CAST(SUM(sms) AS BIGINT) AS total_sms,
       COUNT(*) AS n_events
FROM rated GROUP BY date"""


def sms_revenue_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation per delivered file: rows, valid rows and revenue it carried."""
    events = read_table(spark, tables_dir, "telecom_events")
    free = read_table(spark, tables_dir, "free_destinations")
    valid = F.col("id_source").isNotNull() & F.col("id_destination").isNotNull()
    flagged = flag_free(events, free)
    amount = sms_amount(sms_rate(F.col("is_free"), F.col("region")), F.col("sms"))
    return (flagged
            .withColumn("amount", F.when(valid, amount))
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(valid, 1)).alias("n_valid"),
                 F.sum("amount").alias("total_amount")))


SMS_REVENUE_BY_FILE_SQL = RATED_EVENTS_SQL + """
SELECT e.file_name, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE e.id_source IS NOT NULL AND e.id_destination IS NOT NULL) AS n_valid,
       (SELECT SUM(r.amount) FROM rated r WHERE r.file_name = e.file_name) AS total_amount
FROM telecom_events e GROUP BY e.file_name"""


def user_daily_bill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily SMS bill per sender."""
    return (load_rated(spark, tables_dir).groupBy("id_source", "date")
            .agg(F.sum("amount").alias("total_amount"),
                 F.sum("sms").cast("bigint").alias("total_sms")))


USER_DAILY_BILL_SQL = RATED_EVENTS_SQL + """
SELECT id_source, date, SUM(amount) AS total_amount, CAST(SUM(sms) AS BIGINT) AS total_sms
FROM rated GROUP BY id_source, date"""


def sms_bill_custom_tariff(spark: SparkSession, tables_dir: str,
                           tariff: Tariff = THREE_BAND_TARIFF) -> DataFrame:
    """Per-sender bill under a configurable region tariff."""
    return (load_rated(spark, tables_dir, tariff).groupBy("id_source")
            .agg(F.sum("amount").alias("total_amount")))


SMS_BILL_CUSTOM_TARIFF_SQL = """
WITH valid AS (
  SELECT * FROM telecom_events WHERE id_source IS NOT NULL AND id_destination IS NOT NULL
), free AS (
  SELECT DISTINCT id FROM free_destinations WHERE id IS NOT NULL
)
SELECT v.id_source,
       SUM(CASE WHEN f.id IS NOT NULL THEN 0.0
                WHEN v.region BETWEEN 1 AND 3 THEN 1.0
                WHEN v.region BETWEEN 4 AND 6 THEN 1.75
                WHEN v.region BETWEEN 7 AND 9 THEN 2.25
                ELSE 3.0 END * v.sms) AS total_amount
FROM valid v LEFT JOIN free f ON v.id_destination = f.id
GROUP BY v.id_source"""


def top_payers_by_region(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-billed senders within each valid region 1-9."""
    rated = load_rated(spark, tables_dir).where(F.col("region").between(1, 9))
    totals = rated.groupBy("region", "id_source").agg(F.sum("amount").alias("total_amount"))
    ranked = top_k_per_group(totals, "region",
                             [F.col("total_amount").desc_nulls_last(), F.col("id_source").asc()], k)
    return ranked.select("region", "rank", "id_source", "total_amount")


TOP_PAYERS_BY_REGION_SQL = RATED_EVENTS_SQL + """
, totals AS (
  SELECT region, id_source, SUM(amount) AS total_amount
  FROM rated WHERE region BETWEEN 1 AND 9 GROUP BY region, id_source
), ranked AS (
  SELECT region, CAST(ROW_NUMBER() OVER (PARTITION BY region
           ORDER BY total_amount DESC NULLS LAST, id_source ASC) AS INTEGER) AS rank,
         id_source, total_amount
  FROM totals
)
SELECT * FROM ranked WHERE rank <= 10"""


def cumulative_daily_bill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running SMS bill per sender across event days, in integer day order.

    The running sum is taken over one row per sender and day, so a window
    partition never holds more rows than there are days.
    """
    from pyspark.sql import Window

    daily = (load_rated(spark, tables_dir).groupBy("id_source", "date")
             .agg(F.sum("amount").alias("daily_amount")))
    w = (Window.partitionBy("id_source").orderBy(F.col("date").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_amount", F.sum("daily_amount").over(w))


CUMULATIVE_DAILY_BILL_SQL = RATED_EVENTS_SQL + """
, daily AS (SELECT id_source, date, SUM(amount) AS daily_amount FROM rated GROUP BY id_source, date)
SELECT id_source, date, daily_amount,
       SUM(daily_amount) OVER (PARTITION BY id_source ORDER BY date ASC NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_amount
FROM daily"""


def free_sms_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SMS volume sent to each free destination, which is not billed."""
    events = valid_events(read_table(spark, tables_dir, "telecom_events"))
    free = free_ids(read_table(spark, tables_dir, "free_destinations"))
    hits = events.join(free, F.col("id_destination") == F.col("_free_id"), "inner")
    return (hits.groupBy("id_destination")
            .agg(F.sum("sms").cast("bigint").alias("total_sms"),
                 F.count(F.lit(1)).alias("n_events"),
                 F.countDistinct("id_source").alias("n_senders")))


FREE_SMS_BY_DESTINATION_SQL = """
SELECT e.id_destination, CAST(SUM(e.sms) AS BIGINT) AS total_sms, COUNT(*) AS n_events,
       COUNT(DISTINCT e.id_source) AS n_senders
FROM telecom_events e
WHERE e.id_source IS NOT NULL AND e.id_destination IS NOT NULL
  AND e.id_destination IN (SELECT id FROM free_destinations WHERE id IS NOT NULL)
GROUP BY e.id_destination"""


def top_sms_destinations(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` destinations receiving the most SMS, ranked 1..k."""
    events = valid_events(read_table(spark, tables_dir, "telecom_events"))
    totals = events.groupBy("id_destination").agg(F.sum("sms").cast("bigint").alias("total_sms"))
    top = top_by_amount(totals, k, "id_destination", "total_sms")
    # The top-k is bounded by k rows, so numbering it in one partition is cheap.
    from pyspark.sql import Window
    w = Window.orderBy(F.col("total_sms").desc_nulls_last(), F.col("id_destination").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "id_destination", "total_sms")


TOP_SMS_DESTINATIONS_SQL = """
WITH totals AS (
  SELECT id_destination, CAST(SUM(sms) AS BIGINT) AS total_sms FROM telecom_events
  WHERE id_source IS NOT NULL AND id_destination IS NOT NULL GROUP BY id_destination
), ranked AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sms DESC NULLS LAST, id_destination) AS INTEGER) AS rank,
         id_destination, total_sms FROM totals
)
SELECT * FROM ranked WHERE rank <= 20"""


def top_payers(rated: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` senders with the highest bill, each with the MD5 of its id.

    The id is hashed after the limit, so only ``k`` hashes are computed.
    """
    totals = rated.groupBy("id_source").agg(F.sum("amount").alias("total_amount"))
    top = top_by_amount(totals, k)
    return top.select("id_source", "total_amount", md5_id(F.col("id_source")).alias("id_md5"))


def write_top_payers(top: DataFrame, target: str) -> DataFrame:
    """Overwrite ``target`` with the report as gzip Parquet and read it back in order."""
    write_gzip_parquet(top.coalesce(1), target)
    spark = top.sparkSession
    return (spark.read.parquet(target)
            .orderBy(F.col("total_amount").desc_nulls_last(), F.col("id_source").asc()))


def top_sms_payers(spark: SparkSession, tables_dir: str, target: str | None = None,
                   k: int = 100) -> DataFrame:
    """The 100 highest-billed senders with MD5 ids, written as gzip Parquet."""
    target = target or scratch_path(spark, "top_sms_payers")
    return write_top_payers(top_payers(load_rated(spark, tables_dir), k), target)


TOP_SMS_PAYERS_SQL = RATED_EVENTS_SQL + """
SELECT id_source, SUM(amount) AS total_amount, md5(id_source) AS id_md5
FROM rated GROUP BY id_source
ORDER BY total_amount DESC NULLS LAST, id_source ASC LIMIT 100"""


def bill_percentiles_approx(spark: SparkSession, tables_dir: str,
                            quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of the per-sender bill from one mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per task and merges them,
    so no sender list is gathered in one place; with ``accuracy`` 10000 the
    rank error is at most n / 10000.
    """
    totals = (load_rated(spark, tables_dir).groupBy("id_source")
              .agg(F.sum("amount").alias("total_amount"))
              .where(F.col("total_amount").isNotNull()))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = totals.agg(F.percentile_approx("total_amount", qs, accuracy).alias("v"))
    return (values.select(F.posexplode("v").alias("i", "value"))
            .select(qs[F.col("i")].alias("q"), F.col("value").cast("double")))


def sms_bill_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit or charge due to each sender after corrected event files were delivered.

    A file that was delivered again counts with its new rows only.  Both bills
    come from one pass over all deliveries.
    """
    again = read_table(spark, tables_dir, "telecom_redeliveries")
    replaced = again.select(F.col("file_name").alias("_file")).distinct()
    first = read_table(spark, tables_dir, "telecom_events").join(replaced, F.col("file_name") == F.col("_file"), "left")
    columns = ["id_source", "id_destination", "region", "sms"]
    deliveries = first.select(*columns, F.lit(True).alias("was"), F.col("_file").isNull().alias("now")).unionByName(
        again.select(*columns, F.lit(False).alias("was"), F.lit(True).alias("now")))

    def bill(flag: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("amount"))), F.lit(0.0))

    bills = (rate_events(deliveries, read_table(spark, tables_dir, "free_destinations")).groupBy("id_source")
             .agg(bill("was").alias("old_amount"), bill("now").alias("new_amount")))
    return bills.withColumn("adjustment", F.col("new_amount") - F.col("old_amount")).where("adjustment != 0")


# Bills over the first deliveries and over the corrected ones, where they differ.
SMS_BILL_ADJUSTMENTS_SQL = """
WITH free AS (SELECT DISTINCT id FROM free_destinations WHERE id IS NOT NULL),
deliveries AS (
  SELECT id_source, id_destination, region, sms, TRUE AS was,
         file_name NOT IN (SELECT file_name FROM telecom_redeliveries) AS now FROM telecom_events
  UNION ALL
  SELECT id_source, id_destination, region, sms, FALSE, TRUE FROM telecom_redeliveries
), rated AS (
  SELECT d.*, CASE WHEN f.id IS NOT NULL THEN 0.0 WHEN region BETWEEN 1 AND 5 THEN 1.5 ELSE 2.0 END * sms AS amount
  FROM deliveries d LEFT JOIN free f ON d.id_destination = f.id
  WHERE id_source IS NOT NULL AND id_destination IS NOT NULL
), bills AS (
  SELECT id_source, COALESCE(SUM(amount) FILTER (was), 0) AS old_amount, COALESCE(SUM(amount) FILTER (now), 0) AS new_amount
  FROM rated GROUP BY id_source
)
SELECT id_source, CAST(old_amount AS DOUBLE) AS old_amount, CAST(new_amount AS DOUBLE) AS new_amount,
       CAST(new_amount - old_amount AS DOUBLE) AS adjustment
FROM bills WHERE old_amount <> new_amount"""
