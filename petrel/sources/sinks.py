"""Writing datasets: file counts per partition folder, save modes, codecs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def repartition_output(df: DataFrame, number_of_files: int | None,
                       partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Spread rows so each output folder gets at most ``number_of_files`` files.

    Without partition columns this is a plain round-robin into that many
    tasks.  With them, rows are hashed on the partition columns plus a salt
    in ``[0, number_of_files)`` taken from the row's content, so every
    partition value is written by at most that many tasks while different
    values are written in parallel.  The salt is deterministic, so a
    retried task sends every row where it went before.
    """
    if not number_of_files:
        return df
    n = int(number_of_files)
    if not partition_by:
        return df.repartition(n)
    if n == 1:
        return df.repartition(*[F.col(c) for c in partition_by])
    hashable = [F.col(f.name) for f in df.schema.fields
                if not f.dataType.simpleString().startswith("map")]
    salt = F.pmod(F.xxhash64(*hashable), F.lit(n))
    return df.repartition(*[F.col(c) for c in partition_by], salt)


def write_dataset(df: DataFrame, target: str, partition_by: tuple[str, ...] = (),
                  mode: str = "errorifexists", compression: str | None = None,
                  fmt: str = "parquet", dynamic_overwrite: bool = True) -> None:
    """Write ``df`` to ``target``.

    Overwriting a partitioned dataset replaces only the partitions present
    in ``df`` (dynamic overwrite, set for this write alone); other
    partitions stay, and an empty ``df`` deletes nothing.
    """
    writer = df.write.mode(mode).format(fmt)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if mode == "overwrite" and dynamic_overwrite:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(target)


def write_gzip_parquet(df: DataFrame, target: str) -> None:
    """Overwrite an unpartitioned dataset as gzip Parquet."""
    write_dataset(df, target, mode="overwrite", compression="gzip")


@contextmanager
def open_folders(spark: SparkSession, count: int = 16) -> Iterator[None]:
    """Partitioned writes within keep up to ``count`` files of a task open instead of sorting all its rows by folder.

    This suits tasks that write large parts of few folders, whose rows a sort would hold in memory.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, count)
    try:
        yield
    finally:
        spark.conf.set(name, before)
