"""Data-quality jobs over raw telecom rows: duplicates, rule breaks, late rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.functions.calendar import file_day, is_calendar_day, yyyymmdd_to_date
from petrel.operators.billing import EVENT_COLUMNS
from petrel.sources.tables import read_table
from petrel.workspace import scratch_path


def dedup_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row, NULL equal to NULL in every column."""
    return df.dropDuplicates()


def event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telecom rows with exact repeats removed; rows differing anywhere all stay."""
    return dedup_rows(read_table(spark, tables_dir, "telecom_events").select(*EVENT_COLUMNS))


EVENT_DEDUP_SQL = "SELECT DISTINCT * FROM telecom_events"


def event_rules():
    """Field rules of the event feed, in reporting order, each with its break test."""
    return [
        ("null_id", F.col("id_source").isNull() | F.col("id_destination").isNull()),
        ("bad_region", F.col("region").isNull() | ~F.col("region").between(1, 9)),
        ("bad_date", ~F.coalesce(is_calendar_day(F.col("date")), F.lit(False))),
        ("bad_hour", F.col("hour").isNull() | ~F.col("hour").between(0, 23)),
        ("bad_count", F.col("calls").isNull() | F.col("sms").isNull() | (F.col("calls") < 0)
         | (F.col("seconds") < 0) | (F.col("sms") < 0)),
        ("seconds_without_calls", (F.col("seconds") > 0) & (F.col("calls") == 0)),
    ]


def with_rule_breaks(events: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the broken rules, in rule order."""
    flags = [F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in event_rules()]
    return events.withColumn("reasons", F.array_compact(F.array(*flags)))


def split_quarantine(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reasons) from one tagging pass."""
    tagged = with_rule_breaks(events)
    bad = tagged.where(F.size("reasons") > 0)
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    return clean, bad


def write_quarantine(events: DataFrame, clean_target: str, quarantine_target: str) -> None:
    """Write clean and quarantined rows to separate Parquet datasets."""
    clean, bad = split_quarantine(events)
    bad.write.mode("overwrite").parquet(quarantine_target)
    clean.write.mode("overwrite").parquet(clean_target)


def event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telecom rows breaking at least one field rule, each with every broken rule.

    Clean and quarantined rows are written apart; the result is read back.
    """
    target = scratch_path(spark, "event-quarantine")
    write_quarantine(read_table(spark, tables_dir, "telecom_events").select(*EVENT_COLUMNS),
                     f"{target}/clean", f"{target}/quarantined")
    return spark.read.parquet(f"{target}/quarantined")


def late_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered in a file dated after their event day, with days late."""
    events = read_table(spark, tables_dir, "telecom_events").select(*EVENT_COLUMNS)
    event_day = yyyymmdd_to_date(F.col("date"))
    days_late = F.datediff(file_day(F.col("file_name")), event_day)
    return (events.withColumn("days_late", days_late.cast("int"))
            .where(F.col("days_late") >= 1))


LATE_EVENT_ROWS_SQL = """
WITH t AS (
  SELECT *,
    CASE WHEN date BETWEEN 10000101 AND 99991231
         THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS d,
    CAST(try_strptime(regexp_extract(file_name, '^events_([0-9]{8})\\.csv\\.gz$', 1), '%Y%m%d') AS DATE) AS f
  FROM telecom_events
)
SELECT id_source, id_destination, region, date, hour, calls, seconds, sms, file_name,
       CAST(date_diff('day', d, f) AS INTEGER) AS days_late
FROM t WHERE d IS NOT NULL AND f IS NOT NULL AND f > d"""


EVENT_QUARANTINE_SQL = """
WITH t AS (
  SELECT *, list_filter([
    CASE WHEN id_source IS NULL OR id_destination IS NULL THEN 'null_id' END,
    CASE WHEN region IS NULL OR region NOT BETWEEN 1 AND 9 THEN 'bad_region' END,
    CASE WHEN date IS NULL OR date NOT BETWEEN 10000101 AND 99991231
           OR try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NULL THEN 'bad_date' END,
    CASE WHEN hour IS NULL OR hour NOT BETWEEN 0 AND 23 THEN 'bad_hour' END,
    CASE WHEN calls IS NULL OR sms IS NULL OR calls < 0 OR seconds < 0 OR sms < 0 THEN 'bad_count' END,
    CASE WHEN seconds > 0 AND calls = 0 THEN 'seconds_without_calls' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM telecom_events
)
SELECT * FROM t WHERE len(reasons) > 0"""


def conflicting_event_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id_source, id_destination, date, hour) keys delivered with differing values.

    Exact repeats are not conflicts; a key is reported when its rows differ
    in any other column (such as a re-sent hour with another sms count).
    n_rows counts its rows, n_versions its distinct rows, and the sms range
    shows how far the versions disagree.  The distinct rows are counted by
    a two-level aggregation, so a key with many copies is combined on each
    task first.
    """
    events = read_table(spark, tables_dir, "telecom_events").select(*EVENT_COLUMNS)
    key = ["id_source", "id_destination", "date", "hour"]
    versions = events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = versions.groupBy(*key).agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.min("sms").alias("min_sms"), F.max("sms").alias("max_sms"))
    return (per_key.where(F.col("n_versions") > 1)
            .withColumn("n_rows", F.col("n_rows").cast("bigint")))


CONFLICTING_EVENT_KEYS_SQL = """
WITH v AS (
  SELECT id_source, id_destination, region, date, hour, calls, seconds, sms, file_name,
         COUNT(*) AS copies
  FROM telecom_events GROUP BY ALL
)
SELECT id_source, id_destination, date, hour, CAST(SUM(copies) AS BIGINT) AS n_rows,
       COUNT(*) AS n_versions, MIN(sms) AS min_sms, MAX(sms) AS max_sms
FROM v GROUP BY id_source, id_destination, date, hour HAVING COUNT(*) > 1"""


EVENT_KEY = ["id_source", "id_destination", "date", "hour"]
EVENT_VALUES = ["region", "calls", "seconds", "sms"]


def write_clean_events(events: DataFrame, corrections: DataFrame, folder: str) -> DataFrame:
    """One row per user pair and hour that all deliveries agree on, written to ``folder``/clean.

    ``corrections`` replace the events of the same files.  Rows that break a field
    rule go to ``folder``/broken with the rules, and rows whose key was delivered
    with different values to ``folder``/contradictory, since nothing tells which is
    right.  ``folder`` must be new.  Copies are combined on each task before the
    shuffle, so a key or file repeated often stays cheap.
    """
    spark = events.sparkSession
    replaced = corrections.select("file_name").distinct()
    delivered = events.select(*EVENT_COLUMNS).join(replaced, "file_name", "left_anti").unionByName(corrections.select(*EVENT_COLUMNS))
    sound, broken = split_quarantine(delivered)
    broken.write.parquet(f"{folder}/broken")

    ranges = [end(name).alias(f"{end.__name__}_{name}") for name in EVENT_VALUES for end in (F.min, F.max)]
    filled = [F.count(name).alias(f"n_{name}") for name in EVENT_VALUES]
    agreed = reduce(and_, [F.expr(f"n_{name} = 0 OR n_{name} = n AND min_{name} = max_{name}") for name in EVENT_VALUES])
    (sound.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("n"), *ranges, *filled).where(agreed)
     .select(*EVENT_KEY, *[F.col(f"min_{name}").alias(name) for name in EVENT_VALUES]).write.parquet(f"{folder}/clean"))
    clean = spark.read.parquet(f"{folder}/clean")
    sound.join(clean, EVENT_KEY, "left_anti").write.parquet(f"{folder}/contradictory")
    return clean.select("id_source", "id_destination", "date", "hour", *EVENT_VALUES)


def event_clean_table(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The events that reports can trust, with corrected files in and doubtful rows set aside."""
    return write_clean_events(read_table(spark, tables_dir, "telecom_events"), read_table(spark, tables_dir, "telecom_redeliveries"),
                              folder or scratch_path(spark, "clean-events"))


EVENT_CLEAN_TABLE_SQL = f"""
WITH telecom_events AS (
  SELECT * FROM telecom_events WHERE file_name IS NULL OR file_name NOT IN (SELECT file_name FROM telecom_redeliveries)
  UNION ALL BY NAME SELECT * FROM telecom_redeliveries
), broken AS ({EVENT_QUARANTINE_SQL}
), versions AS (
  SELECT DISTINCT id_source, id_destination, date, hour, region, calls, seconds, sms
  FROM (SELECT * FROM telecom_events EXCEPT SELECT * EXCLUDE reasons FROM broken)
)
SELECT * FROM versions QUALIFY COUNT(*) OVER (PARTITION BY id_source, id_destination, date, hour) = 1"""
