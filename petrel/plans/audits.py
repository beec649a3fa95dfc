"""Audits of the raw inputs: the free-destination list and the quote line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.operators.billing import valid_events
from petrel.plans.quote_reports import with_line_checks
from petrel.sources.tables import read_table


def free_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct free-list entry, NULL included, with what it matches.

    n_listed counts its copies in the list; n_events the valid events sent
    to it exactly; padded_copy is true when it differs from its own
    space-trimmed form and that trimmed id is also listed, so the entry is a
    stray copy of another one.
    """
    free = read_table(spark, tables_dir, "free_destinations")
    listed = free.groupBy("id").agg(F.count(F.lit(1)).alias("n_listed"))
    trimmed = free.where(F.col("id").isNotNull()).select(F.trim("id").alias("t")).distinct()
    hits = (valid_events(read_table(spark, tables_dir, "telecom_events"))
            .groupBy(F.col("id_destination").alias("id")).agg(F.count(F.lit(1)).alias("n_events")))
    exact = free.where(F.col("id").isNotNull()).select(F.col("id").alias("t")).distinct()
    audit = (listed.join(hits, "id", "left")
             .join(exact.withColumn("_exact", F.lit(True)), F.trim(F.col("id")) == F.col("t"), "left"))
    return audit.select(
        "id", "n_listed", F.coalesce("n_events", F.lit(0)).alias("n_events"),
        (F.col("id").isNotNull() & (F.col("id") != F.trim(F.col("id")))
         & F.coalesce(F.col("_exact"), F.lit(False))).alias("padded_copy"))


FREE_LIST_AUDIT_SQL = """
WITH listed AS (SELECT id, COUNT(*) AS n_listed FROM free_destinations GROUP BY id),
hits AS (
  SELECT id_destination AS id, COUNT(*) AS n_events FROM telecom_events
  WHERE id_source IS NOT NULL AND id_destination IS NOT NULL GROUP BY id_destination
)
SELECT l.id, l.n_listed, COALESCE(h.n_events, 0) AS n_events,
       COALESCE(l.id IS NOT NULL AND l.id <> trim(l.id)
                AND trim(l.id) IN (SELECT id FROM free_destinations WHERE id IS NOT NULL), false)
         AS padded_copy
FROM listed l LEFT JOIN hits h ON l.id = h.id"""


def quote_line_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delimited quote file: lines, headers, blanks, data lines, clean and bad lines by reason."""
    lines = read_table(spark, tables_dir, "quote_lines")
    blank = F.col("line").rlike(r"^\s*$")
    header = F.col("line_no") == 1
    data = with_line_checks(lines.where(~header & ~blank))
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(header, 1)).alias("n_header"),
        F.count(F.when(~header & blank, 1)).alias("n_blank"))
    checked = data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_data"),
        F.count(F.when(F.size("reasons") == 0, 1)).alias("n_clean"),
        F.count(F.when(F.array_contains("reasons", "field_count"), 1)).alias("n_field_count"),
        F.count(F.when(F.array_contains("reasons", "bad_date"), 1)).alias("n_bad_date"),
        F.count(F.when(F.array_contains("reasons", "bad_price"), 1)).alias("n_bad_price"))
    out = per_file.join(checked, "file_name", "left")
    return out.select("file_name", "n_lines", "n_header", "n_blank",
                      *[F.coalesce(c, F.lit(0)).alias(c) for c in
                        ("n_data", "n_clean", "n_field_count", "n_bad_date", "n_bad_price")])
