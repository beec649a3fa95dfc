"""Stock-quote reports taken straight from the raw quote line tables.

``quote_lines`` holds delimited lines (a header first in each file) and
``quote_fixed_lines`` fixed-width lines; both carry line_id, file_name and
line_no, which give each line's place in its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrel.functions.text import DECIMAL_NUMBER
from petrel.sources.fixed_width import split_fixed_width
from petrel.sources.ingest_config import ColumnSpec
from petrel.sources.tables import read_table
from petrel.workspace import scratch_path, staged

QUOTE_FIELDS = ["stock", "transaction_date", "open_price", "close_price", "max_price",
                "min_price", "variation"]
PRICE_FIELDS = QUOTE_FIELDS[2:]
QUOTE_DATE_FORMAT = "dd-MMM-yyyy"

# Layout of the fixed-width quote files: name, type and width of each field.
FIXED_QUOTE_LAYOUT = (
    ColumnSpec("stock", "string", 6),
    ColumnSpec("transaction_date", "timestamp", 24),
    ColumnSpec("open_price", "float", 7),
    ColumnSpec("close_price", "float", 7),
    ColumnSpec("max_price", "float", 7),
    ColumnSpec("min_price", "float", 7),
    ColumnSpec("variation", "float", 7),
)

LINE_ORDER = ["file_name", "line_no"]


def _is_blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def delimited_data_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither the first line of their file (the header) nor blank."""
    return lines.where((F.col("line_no") != 1) & ~_is_blank(F.col("line")))


def split_csv_line(line: Column, n_fields: int = len(QUOTE_FIELDS)) -> tuple[Column, Column]:
    """(field count, struct of the first ``n_fields`` fields) of one CSV line.

    Commas inside double quotes do not split; a trailing carriage return is
    ignored.  Fields are parsed by Spark's CSV parser.
    """
    body = F.regexp_replace(line, "\r$", "")
    unquoted = F.regexp_replace(body, r'"[^"]*"', "q")
    count = F.size(F.split(unquoted, ",", -1))
    schema = ", ".join(f"{name} STRING" for name in QUOTE_FIELDS[:n_fields])
    fields = F.from_csv(body, schema, {"sep": ",", "escape": '"', "mode": "PERMISSIVE"})
    return count, fields


def with_line_checks(lines: DataFrame) -> DataFrame:
    """Split data lines and add ``reasons``: field_count, or bad_date and bad_price."""
    count, fields = split_csv_line(F.col("line"))
    parsed = lines.withColumn("n_fields", count).withColumn("f", fields)
    date_ok = F.try_to_date(F.col("f.transaction_date"), QUOTE_DATE_FORMAT).isNotNull()
    prices_ok = F.lit(True)
    for name in PRICE_FIELDS:
        value = F.col(f"f.{name}")
        prices_ok = prices_ok & F.coalesce(value.rlike(DECIMAL_NUMBER), F.lit(False))
    reasons = F.when(F.col("n_fields") != len(QUOTE_FIELDS), F.array(F.lit("field_count"))).otherwise(
        F.array_compact(F.array(F.when(~date_ok, F.lit("bad_date")),
                                F.when(~prices_ok, F.lit("bad_price")))))
    return parsed.withColumn("reasons", reasons)


def quote_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delimited quote lines that do not give a clean typed row, with the reasons."""
    checked = with_line_checks(delimited_data_lines(read_table(spark, tables_dir, "quote_lines")))
    return (checked.where(F.size("reasons") > 0)
            .select("line_id", "file_name", "line_no", "line", "reasons"))


def clean_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the clean delimited lines, with line_id and the line's place."""
    checked = with_line_checks(delimited_data_lines(read_table(spark, tables_dir, "quote_lines")))
    clean = checked.where(F.size("reasons") == 0)
    return clean.select(
        F.col("f.stock").alias("stock"),
        F.try_to_date(F.col("f.transaction_date"), QUOTE_DATE_FORMAT).alias("transaction_date"),
        *[F.col(f"f.{name}").try_cast("double").alias(name) for name in PRICE_FIELDS],
        "line_id", *LINE_ORDER)


def upsert_quotes(stored: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge quote rows keyed by (stock, transaction_date); the later line replaces the row.

    Lines are ordered by (file_name, line_no); the newest per key is picked
    with ``max_by``, which combines partially on each task.  Merging the
    same lines again gives the same table.
    """
    rows = updates if stored is None else stored.unionByName(updates)
    value_cols = PRICE_FIELDS + ["line_id"] + LINE_ORDER
    merged = (rows.groupBy("stock", "transaction_date")
              .agg(F.max_by(F.struct(*value_cols), F.struct(*LINE_ORDER)).alias("v")))
    return merged.select("stock", "transaction_date", *[F.col(f"v.{c}").alias(c) for c in value_cols])


def quote_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Clean delimited quotes upserted into a table keyed by stock and trading day."""
    target = target or scratch_path(spark, "quote_upsert")
    merged = upsert_quotes(None, clean_quotes(spark, tables_dir))
    merged.write.mode("overwrite").parquet(target)
    return (spark.read.parquet(target)
            .select("stock", "transaction_date", *PRICE_FIELDS, "line_id"))


def quote_median_close_approx(spark: SparkSession, tables_dir: str,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median close per stock over clean delimited lines, with exact counts."""
    return (clean_quotes(spark, tables_dir).groupBy("stock")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.percentile_approx("close_price", 0.5, accuracy).alias("median_close")))


def fixed_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width quote lines cut into typed fields, with the line's place."""
    lines = read_table(spark, tables_dir, "quote_fixed_lines")
    return split_fixed_width(lines, FIXED_QUOTE_LAYOUT, "line", keep=tuple(LINE_ORDER))


def dated_fixed_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fixed_quotes(spark, tables_dir).where(
        (F.col("stock") != "") & F.col("transaction_date").isNotNull())


def quote_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily open, high, low and close per stock from the intraday quotes.

    Open and close are the prices at the first and last timestamp of the
    day (ties by line order), picked with ``min_by``/``max_by`` so a stock
    with most of the quotes still aggregates partially on every task.
    """
    q = dated_fixed_quotes(spark, tables_dir).withColumn("day", F.to_date("transaction_date"))
    order = F.struct("transaction_date", *LINE_ORDER)
    return (q.groupBy("stock", "day")
            .agg(F.min_by("open_price", order).alias("open"),
                 F.max("max_price").alias("high"),
                 F.min("min_price").alias("low"),
                 F.max_by("close_price", order).alias("close"),
                 F.count(F.lit(1)).alias("n_quotes")))


def quote_feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes of the delimited and the fixed-width feed side by side, per stock and trading day.

    ``status`` names the feed that alone has the day, or says whether both closes agree.
    """
    delimited = quote_upsert(spark, tables_dir).select(
        "stock", F.col("transaction_date").alias("day"),
        F.col("close_price").cast("float").alias("delimited_close"), F.lit(True).alias("in_delimited"))
    fixed = quote_daily_bars(spark, tables_dir).select(
        "stock", "day", F.col("close").alias("fixed_close"), F.lit(True).alias("in_fixed"))
    status = (F.when(F.col("in_fixed").isNull(), "only_delimited")
              .when(F.col("in_delimited").isNull(), "only_fixed")
              .when(F.col("delimited_close").eqNullSafe(F.col("fixed_close")), "same")
              .otherwise("different"))
    return (delimited.join(fixed, ["stock", "day"], "full")
            .select("stock", "day", "delimited_close", "fixed_close", status.alias("status")))


def gap_free_history(closes: DataFrame) -> DataFrame:
    """(stock, day, close, source, daily_return) for every trading day from a stock's first close to its last.

    ``closes`` has a ``close`` and its ``source`` per stock and day.  Trading days
    are those with a close of any stock.  A day without one repeats the last close
    before it, with source ``carried``.  Days are numbered, and every close is
    spread over the numbers up to the next one, so only rows of the result are
    made.  The return is null on the first day and after a close of 0.
    """
    closes = staged(closes, "closes")
    # One row per day of the calendar at most, so the order of all days fits one task.
    days = closes.select("day").distinct().select("day", F.row_number().over(Window.orderBy("day")).alias("number"))
    history = Window.partitionBy("stock").orderBy("number")
    until = F.coalesce(F.lead("number").over(history) - 1, "number")
    spread = (closes.join(days, "day").withColumn("until", until).drop("day")
              .select("stock", "close", "source", F.col("number").alias("since"), F.explode(F.sequence("number", "until")).alias("number")))
    last = F.lag("close").over(history).cast("double")
    return (spread.withColumn("daily_return", F.when(last != 0, F.col("close").cast("double") / last - 1)).join(days, "number")
            .select("stock", "day", "close", F.when(F.col("number") > F.col("since"), "carried").otherwise(F.col("source")).alias("source"),
                    "daily_return"))


def quote_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily closes of both feeds as one history per stock without gaps; the fixed-width feed goes first."""
    both = quote_feed_reconciliation(spark, tables_dir).where("stock != ''")
    return gap_free_history(both.select(
        "stock", "day", F.coalesce("fixed_close", "delimited_close").alias("close"),
        F.when(F.col("fixed_close").isNotNull(), "fixed").otherwise("delimited").alias("source")).where("close IS NOT NULL"))


def quote_latest_per_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent quote of every stock (ties go to the later line)."""
    q = dated_fixed_quotes(spark, tables_dir)
    latest = q.groupBy("stock").agg(
        F.max_by(F.struct(*QUOTE_FIELDS[1:]), F.struct("transaction_date", *LINE_ORDER)).alias("v"))
    return latest.select("stock", *[F.col(f"v.{c}").alias(c) for c in QUOTE_FIELDS[1:]])


def quote_moving_average(spark: SparkSession, tables_dir: str, bars: int = 5) -> DataFrame:
    """Trailing average of the daily close over this and the previous ``bars - 1`` bars.

    The window holds one row per stock and trading day, so a partition is
    bounded by the number of days however many quotes a stock has.
    """
    daily = quote_daily_bars(spark, tables_dir)
    w = Window.partitionBy("stock").orderBy("day").rowsBetween(-(bars - 1), Window.currentRow)
    return daily.select("stock", "day", "close", F.avg("close").over(w).alias("ma5"))


def quote_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once, per layout, with the first line_id."""
    delimited = (delimited_data_lines(read_table(spark, tables_dir, "quote_lines"))
                 .select(F.lit("delimited").alias("layout"), "line", "line_id"))
    fixed = (read_table(spark, tables_dir, "quote_fixed_lines").where(~_is_blank(F.col("line")))
             .select(F.lit("fixed").alias("layout"), "line", "line_id"))
    return (delimited.unionByName(fixed).groupBy("layout", "line")
            .agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_line_id"))
            .where(F.col("n") > 1))


QUOTE_DUPLICATE_LINES_SQL = """
WITH d AS (
  SELECT 'delimited' AS layout, line, line_id FROM quote_lines
  WHERE line_no <> 1 AND NOT regexp_matches(line, '^\\s*$')
  UNION ALL
  SELECT 'fixed', line, line_id FROM quote_fixed_lines WHERE NOT regexp_matches(line, '^\\s*$')
)
SELECT layout, line, COUNT(*) AS n, MIN(line_id) AS first_line_id FROM d
GROUP BY layout, line HAVING COUNT(*) > 1"""

