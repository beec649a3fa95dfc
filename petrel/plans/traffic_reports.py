"""Call and message traffic reports over valid telecom events.

Valid events are rows with both ids present; every row counts as stored,
repeats included.  Sums skip NULL and are NULL when every value is NULL.
The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrel.functions.calendar import is_calendar_day, yyyymmdd_to_date
from petrel.operators.billing import valid_events
from petrel.sources.tables import read_table

VALID_SQL = """
WITH valid AS (
  SELECT * FROM telecom_events WHERE id_source IS NOT NULL AND id_destination IS NOT NULL
)
"""


def load_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_events(read_table(spark, tables_dir, "telecom_events"))


def _sum(col: str, alias: str):
    return F.sum(col).cast("bigint").alias(alias)


def calls_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram data: total calls per hour of day over all dates, NULL hour first."""
    return (load_valid(spark, tables_dir).groupBy("hour")
            .agg(_sum("calls", "total_calls"))
            .orderBy(F.col("hour").asc_nulls_first()))


CALLS_PER_HOUR_SQL = VALID_SQL + """
SELECT hour, CAST(SUM(calls) AS BIGINT) AS total_calls FROM valid GROUP BY hour
ORDER BY hour ASC NULLS FIRST"""


def calls_by_day_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and call seconds per event day and hour, both as stored."""
    return (load_valid(spark, tables_dir).groupBy("date", "hour")
            .agg(_sum("calls", "total_calls"), _sum("seconds", "total_seconds")))


CALLS_BY_DAY_HOUR_SQL = VALID_SQL + """
SELECT date, hour, CAST(SUM(calls) AS BIGINT) AS total_calls,
       CAST(SUM(seconds) AS BIGINT) AS total_seconds
FROM valid GROUP BY date, hour"""


def sms_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SMS volume per hour of day over all dates."""
    return load_valid(spark, tables_dir).groupBy("hour").agg(_sum("sms", "total_sms"))


SMS_BY_HOUR_SQL = VALID_SQL + """
SELECT hour, CAST(SUM(sms) AS BIGINT) AS total_sms FROM valid GROUP BY hour"""


def call_seconds_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average call length per hour of day; NULL when the hour had no calls."""
    totals = (load_valid(spark, tables_dir).groupBy("hour")
              .agg(_sum("calls", "total_calls"), _sum("seconds", "total_seconds")))
    avg = F.when(F.col("total_calls") != 0,
                 F.col("total_seconds").cast("double") / F.col("total_calls").cast("double"))
    return totals.withColumn("avg_seconds_per_call", avg)


CALL_SECONDS_BY_HOUR_SQL = VALID_SQL + """
, t AS (SELECT hour, CAST(SUM(calls) AS BIGINT) AS total_calls,
               CAST(SUM(seconds) AS BIGINT) AS total_seconds FROM valid GROUP BY hour)
SELECT hour, total_calls, total_seconds,
       CASE WHEN total_calls <> 0 THEN CAST(total_seconds AS DOUBLE) / total_calls END
         AS avg_seconds_per_call
FROM t"""


def peak_hour_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest calling hour of each day; ties go to the smallest hour.

    The peak is a plain aggregate (max of a (calls, -hour) pair), so it
    combines partially on every task instead of sorting each day.
    """
    per_hour = (load_valid(spark, tables_dir).where(F.col("hour").between(0, 23))
                .groupBy("date", "hour").agg(_sum("calls", "total_calls"))
                .where(F.col("total_calls").isNotNull()))
    peak = per_hour.groupBy("date").agg(
        F.max(F.struct(F.col("total_calls"), (-F.col("hour")).alias("neg_hour"))).alias("p"))
    return peak.select("date", (-F.col("p.neg_hour")).cast("int").alias("hour"),
                       F.col("p.total_calls").alias("total_calls"))


PEAK_HOUR_PER_DAY_SQL = VALID_SQL + """
, per_hour AS (
  SELECT date, hour, CAST(SUM(calls) AS BIGINT) AS total_calls FROM valid
  WHERE hour BETWEEN 0 AND 23 GROUP BY date, hour
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY date ORDER BY total_calls DESC, hour ASC) AS rn
  FROM per_hour WHERE total_calls IS NOT NULL
)
SELECT date, hour, total_calls FROM ranked WHERE rn = 1"""


def hourly_volume_outliers(spark: SparkSession, tables_dir: str, n_std: float = 2.0) -> DataFrame:
    """Day-hours whose SMS volume exceeds the hour-of-day mean by ``n_std`` deviations.

    The statistics window is partitioned by hour of day and holds one row
    per day, so its size is bounded by the number of days.
    """
    per_day_hour = (load_valid(spark, tables_dir)
                    .where(is_calendar_day(F.col("date")) & F.col("hour").between(0, 23))
                    .groupBy("date", "hour").agg(_sum("sms", "total_sms")))
    w = Window.partitionBy("hour")
    stats = (per_day_hour
             .withColumn("mean_sms", F.avg("total_sms").over(w))
             .withColumn("std_sms", F.stddev_pop("total_sms").over(w)))
    return (stats.where(F.col("total_sms") > F.col("mean_sms") + n_std * F.col("std_sms"))
            .select("date", "hour", "total_sms", "mean_sms", "std_sms"))


HOURLY_VOLUME_OUTLIERS_SQL = VALID_SQL + """
, g AS (
  SELECT date, hour, CAST(SUM(sms) AS BIGINT) AS total_sms FROM valid
  WHERE hour BETWEEN 0 AND 23 AND date BETWEEN 10000101 AND 99991231
    AND try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL
  GROUP BY date, hour
), s AS (
  SELECT *, AVG(total_sms) OVER (PARTITION BY hour) AS mean_sms,
         STDDEV_POP(total_sms) OVER (PARTITION BY hour) AS std_sms FROM g
)
SELECT date, hour, total_sms, mean_sms, std_sms FROM s WHERE total_sms > mean_sms + 2 * std_sms"""


def user_pair_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic totals for every directed pair of users."""
    return (load_valid(spark, tables_dir).groupBy("id_source", "id_destination")
            .agg(_sum("calls", "total_calls"), _sum("seconds", "total_seconds"),
                 _sum("sms", "total_sms"), F.count(F.lit(1)).alias("n_events")))


USER_PAIR_TRAFFIC_SQL = VALID_SQL + """
SELECT id_source, id_destination, CAST(SUM(calls) AS BIGINT) AS total_calls,
       CAST(SUM(seconds) AS BIGINT) AS total_seconds, CAST(SUM(sms) AS BIGINT) AS total_sms,
       COUNT(*) AS n_events
FROM valid GROUP BY id_source, id_destination"""


def _active(calls, sms):
    return (calls > 0) | (sms > 0)


def reciprocal_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of users who contacted each other in both directions.

    Both directions of a pair meet in one group, keyed by the smaller and the
    larger id, and are summed apart there.
    """
    forth = F.col("id_source") < F.col("id_destination")
    active = _active(F.col("calls"), F.col("sms"))

    def total(col, way, alias):
        return F.sum(F.when(way, F.col(col))).cast("bigint").alias(alias)

    pairs = (load_valid(spark, tables_dir).where(F.col("id_source") != F.col("id_destination"))
             .groupBy(F.least("id_source", "id_destination").alias("user_a"),
                      F.greatest("id_source", "id_destination").alias("user_b"))
             .agg(total("sms", forth, "sms_ab"), total("sms", ~forth, "sms_ba"),
                  total("calls", forth, "calls_ab"), total("calls", ~forth, "calls_ba"),
                  F.max(forth & active).alias("active_ab"), F.max(~forth & active).alias("active_ba")))
    return pairs.where("active_ab AND active_ba").drop("active_ab", "active_ba")


RECIPROCAL_CONTACTS_SQL = VALID_SQL + """
, p AS (
  SELECT id_source AS a, id_destination AS b, CAST(SUM(sms) AS BIGINT) AS sms,
         CAST(SUM(calls) AS BIGINT) AS calls,
         BOOL_OR(id_source <> id_destination AND (calls > 0 OR sms > 0)) AS active
  FROM valid GROUP BY id_source, id_destination
)
SELECT x.a AS user_a, x.b AS user_b, x.sms AS sms_ab, y.sms AS sms_ba,
       x.calls AS calls_ab, y.calls AS calls_ba
FROM p x JOIN p y ON x.a = y.b AND x.b = y.a
WHERE x.a < x.b AND x.active AND y.active"""


def pair_activity_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive active clock hours per directed pair.

    Hours are numbered on one clock (days since epoch times 24 plus hour);
    within a pair, hour number minus its place in order is constant along a
    run (gaps and islands).  Each task reduces a pair to its set of hours, at
    most one per clock hour of the observed span, before the only shuffle.
    """
    active = (load_valid(spark, tables_dir)
              .where(is_calendar_day(F.col("date")) & F.col("hour").between(0, 23)
                     & _active(F.col("calls"), F.col("sms")))
              .select("id_source", "id_destination",
                      (F.unix_date(yyyymmdd_to_date(F.col("date"))).cast("bigint") * 24
                       + F.col("hour")).alias("clock"))
              .groupBy("id_source", "id_destination").agg(F.sort_array(F.collect_set("clock")).alias("hours")))
    runs = (active.select("id_source", "id_destination", F.posexplode("hours").alias("place", "clock"))
            .withColumn("run", F.col("clock") - F.col("place")))
    streaks = (runs.groupBy("id_source", "id_destination", "run")
               .agg(F.min("clock").alias("start"), F.count(F.lit(1)).cast("int").alias("n_hours")))
    start_day = F.date_from_unix_date(F.floor(F.col("start") / 24).cast("int"))
    return streaks.select(
        "id_source", "id_destination",
        F.date_format(start_day, "yyyyMMdd").cast("int").alias("start_date"),
        (F.col("start") % 24).cast("int").alias("start_hour"),
        "n_hours")


PAIR_ACTIVITY_STREAKS_SQL = VALID_SQL + """
, a AS (
  SELECT DISTINCT id_source, id_destination,
         CAST(date_diff('day', DATE '1970-01-01',
              CAST(strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE)) AS BIGINT) * 24 + hour AS clock
  FROM valid
  WHERE hour BETWEEN 0 AND 23 AND date BETWEEN 10000101 AND 99991231
    AND try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL
    AND (calls > 0 OR sms > 0)
), r AS (
  SELECT *, clock - ROW_NUMBER() OVER (PARTITION BY id_source, id_destination ORDER BY clock) AS run
  FROM a
), s AS (
  SELECT id_source, id_destination, MIN(clock) AS start, CAST(COUNT(*) AS INTEGER) AS n_hours
  FROM r GROUP BY id_source, id_destination, run
)
SELECT id_source, id_destination,
       CAST(strftime(DATE '1970-01-01' + CAST(start // 24 AS INTEGER), '%Y%m%d') AS INTEGER) AS start_date,
       CAST(start % 24 AS INTEGER) AS start_hour, n_hours
FROM s"""


def daily_active_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct users sending SMS each day."""
    return (load_valid(spark, tables_dir).where(F.col("sms") > 0)
            .groupBy("date").agg(F.countDistinct("id_source").alias("n_senders")))


DAILY_ACTIVE_SENDERS_SQL = VALID_SQL + """
SELECT date, COUNT(DISTINCT id_source) AS n_senders FROM valid WHERE sms > 0 GROUP BY date"""


def approx_daily_senders(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct senders per day from a HyperLogLog++ sketch.

    Sketches merge across tasks, so memory per day stays a few kilobytes
    regardless of the number of senders.
    """
    return (load_valid(spark, tables_dir).groupBy("date")
            .agg(F.approx_count_distinct("id_source", rsd).alias("n_senders_approx")))


def approx_top_senders(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Senders starting at least ``share`` of all valid events, with their counts.

    Counts per sender are combined on every task before the shuffle, so
    a bulk sender costs one partial row per task; the threshold needs the
    total, a single-row aggregate used as a scalar subquery.
    """
    valid = load_valid(spark, tables_dir).select("id_source")
    counts = valid.groupBy("id_source").agg(F.count(F.lit(1)).alias("est_count"))
    n_valid = valid.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_count") >= F.lit(share) * n_valid)
