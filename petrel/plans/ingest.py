"""Config-driven ingest of delimited and fixed-width files into partitioned Parquet.

``job_ingest`` checks a config up front, scans the source by the declared
columns, adds constant columns, spreads the rows over the configured number
of files per partition folder and writes them with the configured codec
and save mode.  Overwrites replace only the partitions present in the new
data.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from petrel.sources.delimited import scan_by_format, scan_delimited
from petrel.sources.fixed_width import scan_fixed_width
from petrel.sources.ingest_config import IngestConfig, config_problem, parse_config
from petrel.sources.sinks import repartition_output, write_dataset
from petrel.sources.tables import read_table
from petrel.workspace import path_exists


def resolve(base_dir: str | None, path: str) -> str:
    """A config path taken relative to ``base_dir`` unless it is absolute or a URI."""
    if base_dir is None or "://" in path or path.startswith("/"):
        return path
    return posixpath.join(base_dir.rstrip("/"), path)


def add_constants(df: DataFrame, constants) -> DataFrame:
    """Add one literal column per (name, value), in order; a same-named column is replaced.

    Each literal keeps its JSON type: INT (BIGINT when large), DOUBLE,
    BOOLEAN, STRING or ARRAY for a list.
    """
    if not constants:
        return df
    return df.withColumns({name: F.lit(value) for name, value in constants})


def scan_source(spark: SparkSession, config: IngestConfig, base_dir: str | None = None,
                parse_dates: bool = False, positions: bool = False) -> DataFrame:
    source = resolve(base_dir, config.source)
    if positions:
        if config.extension != "csv":
            raise ValueError("row positions are read for delimited sources only")
        return scan_delimited(spark, source, config.columns, config.sep, config.header,
                              config.encoding, parse_dates, positions=True)
    if config.fixed_width:
        return scan_fixed_width(spark, source, config.columns, config.header, config.encoding)
    if config.extension == "csv":
        return scan_delimited(spark, source, config.columns, config.sep, config.header,
                              config.encoding, parse_dates)
    return scan_by_format(spark, source, config.extension, config.columns, parse_dates)


def prepare(spark: SparkSession, config: IngestConfig, base_dir: str | None = None,
            parse_dates: bool = False) -> DataFrame:
    """The rows a config writes: scanned source plus constant columns."""
    return add_constants(scan_source(spark, config, base_dir, parse_dates), config.add_columns)


def preview_rows(spark: SparkSession, config: IngestConfig, base_dir: str | None = None,
                 n: int = 20, with_constants: bool = True) -> DataFrame:
    """The first ``n`` ingested rows in file order, then line order: a repeatable preview.

    Planned as a top-n over the row positions, so no full sort is made.
    """
    from petrel.sources.delimited import POSITION_COLUMNS

    rows = scan_source(spark, config, base_dir, positions=True)
    if with_constants:
        rows = add_constants(rows, config.add_columns)
    first = rows.orderBy(*POSITION_COLUMNS).limit(n)
    return first.drop(*POSITION_COLUMNS)


def write_output(df: DataFrame, config: IngestConfig, base_dir: str | None = None) -> str:
    target = resolve(base_dir, config.target)
    out = repartition_output(df, config.number_of_files, config.partition_by)
    write_dataset(out, target, config.partition_by, config.savemode, config.compression)
    return target


def job_ingest(spark: SparkSession, config_text: str, base_dir: str | None = None,
               parse_dates: bool = False, overrides: dict | None = None) -> str:
    """Check a config, then scan, add constants and write; return the target path.

    ``overrides`` replaces top-level fields of the parsed config (for
    example ``{"extension": "json"}``).
    """
    config = parse_config(config_text)
    if overrides:
        config = replace(config, **overrides)
    df = prepare(spark, config, base_dir, parse_dates)
    return write_output(df, config, base_dir)


def read_output(spark: SparkSession, target: str, schema) -> DataFrame:
    """Read a written dataset back with the schema it was written with.

    Giving the schema keeps partition values in their written type, so a
    value such as '007' is not turned into 7.
    """
    df = spark.read.schema(schema).parquet(target)
    return df.select(*schema.fieldNames())


# Checking configs ----------------------------------------------------------------

@pandas_udf(StringType())
def _config_problem_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: config_problem(None if t is None or pd.isna(t) else t))


def check_configs(configs: DataFrame) -> DataFrame:
    """(config_id, name, valid, error) for a table of configs; error names the first problem.

    Each config is checked by the same rules a job applies before it runs.
    """
    checked = configs.withColumn("error", _config_problem_udf(F.col("config_json")))
    return checked.select("config_id", "name", F.col("error").isNull().alias("valid"), "error")


def ingest_config_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored ingest configs are runnable, and why the others are not."""
    return check_configs(read_table(spark, tables_dir, "ingest_configs"))


def value_loss(spark: SparkSession, config: IngestConfig, base_dir: str | None = None) -> DataFrame:
    """(column_name, n_rows, n_empty, n_lost) per declared column of a config's source.

    ``n_lost`` counts fields that hold something but become NULL under the declared
    type.  The source is read once as text and once as the ingest reads it, so the
    figures hold for every format; each pass leaves one row of counts per task.
    """
    def counts(rows: DataFrame, column, total) -> DataFrame:
        names = rows.columns
        found = rows.agg(total.alias("n_rows"), *[F.count(column(F.col(f"`{name}`"))).alias(f"c{k}") for k, name in enumerate(names)])
        return found.select("n_rows", F.explode(F.array(*[
            F.struct(F.lit(name).alias("column_name"), F.col(f"c{k}").alias("n")) for k, name in enumerate(names)])).alias("c"))

    # Text and bytes are taken as they are.
    plain = [spec.name for spec, field in zip(config.columns, scan_source(spark, config, base_dir).schema)
             if field.dataType.typeName() in ("string", "binary")]
    as_text = replace(config, columns=tuple(replace(spec, type="string") for spec in config.columns))
    given = counts(scan_source(spark, as_text, base_dir), lambda field: F.when(field.cast("string") != "", 1), F.count(F.lit(1)))
    typed = counts(scan_source(spark, config, base_dir), lambda field: field, F.lit(0).cast("bigint"))
    both = given.select("c.column_name", "n_rows", F.col("c.n").alias("filled"), F.lit(0).alias("kept")).unionByName(
        typed.select("c.column_name", "n_rows", F.lit(0).alias("filled"), F.col("c.n").alias("kept")))
    sums = both.groupBy("column_name").agg(*[F.sum(name).alias(name) for name in ("n_rows", "filled", "kept")])
    lost = F.when(F.col("column_name").isin(plain), 0).otherwise(F.col("filled") - F.col("kept"))
    return sums.select("column_name", "n_rows", (F.col("n_rows") - F.col("filled")).alias("n_empty"), lost.alias("n_lost"))


def value_loss_of_configs(spark: SparkSession, configs: DataFrame, base_dir: str | None = None) -> DataFrame:
    """:func:`value_loss` with the ``config_id`` of every valid config whose source exists."""
    found = spark.createDataFrame([], "config_id BIGINT, column_name STRING, n_rows BIGINT, n_empty BIGINT, n_lost BIGINT")
    for row in configs.select("config_id", "config_json").collect():
        if config_problem(row["config_json"]):
            continue
        config = parse_config(row["config_json"])
        if path_exists(spark, resolve(base_dir, config.source)):
            found = found.unionByName(value_loss(spark, config, base_dir).withColumn("config_id", F.lit(row["config_id"])))
    return found


@dataclass(frozen=True)
class RunReport:
    config_id: int
    status: str
    rows_written: int | None
    error: str | None = None


def run_configs(spark: SparkSession, configs: DataFrame, base_dir: str,
                targets_dir: str | None = None) -> list[RunReport]:
    """Run every config in config_id order; one failure does not stop the others.

    Configs are job definitions, a handful of small rows, so they are read
    on the driver and each valid one launches its own Spark job.  A config
    is rejected when its check fails (nothing is read or written), failed
    when its run raises, else written with the number of rows that this run wrote.
    """
    reports = []
    for row in configs.select("config_id", "config_json").orderBy("config_id").collect():
        problem = config_problem(row["config_json"])
        if problem:
            reports.append(RunReport(row["config_id"], "rejected", None, problem))
            continue
        config = parse_config(row["config_json"])
        if targets_dir:
                config = replace(config, target=posixpath.join(targets_dir, f"config_{row['config_id']}"))
        try:
            # Nothing runs, and so nothing is counted, if an existing target is to be left alone.
            if config.savemode == "ignore" and path_exists(spark, resolve(base_dir, config.target)):
                reports.append(RunReport(row["config_id"], "written", 0))
                continue
            seen = Observation()
            write_output(prepare(spark, config, base_dir).observe(seen, F.count(F.lit(1)).alias("rows")), config, base_dir)
            written = seen.get["rows"]
            reports.append(RunReport(row["config_id"], "written", written))
        except Exception as err:
            reports.append(RunReport(row["config_id"], "failed", None, str(err).splitlines()[0]))
    return reports


def reports_frame(spark: SparkSession, reports: list[RunReport]) -> DataFrame:
    rows = [(r.config_id, r.status, r.rows_written, r.error) for r in reports]
    return spark.createDataFrame(rows, "config_id BIGINT, status STRING, rows_written BIGINT, error STRING")
