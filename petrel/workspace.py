"""Where jobs keep intermediate tables.

Jobs that cut lineage or stage intermediate results write them under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    return path or None


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can reach.

    In local mode, where driver and executors share one machine, a missing
    setting is filled with a fresh folder; on a cluster it must be set.
    """
    path = _configured_dir(spark)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example with SparkContext.setCheckpointDir)"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="petrel-"))
        path = _configured_dir(spark)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run."""
    return f"{shared_dir(spark)}/petrel/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def staged(table: DataFrame, name: str) -> DataFrame:
    """The table, written once under the shared folder and read back.

    What follows starts from the files, so a lost executor costs no more than
    its own tasks, and nothing before is computed twice.
    """
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


class Rounds:
    """The staged tables of a job that works in rounds, each removed once later ones have taken its place."""

    def __init__(self, name: str):
        self._name = name
        self._made: list[tuple[SparkSession, str]] = []

    def staged(self, table: DataFrame) -> DataFrame:
        """As :func:`staged`."""
        spark, path = table.sparkSession, scratch_path(table.sparkSession, self._name)
        self._made.append((spark, path))
        table.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    def drop_all_but(self, count: int) -> None:
        """Remove the tables staged here except the last ``count``, which nothing may read any more."""
        gone, self._made = self._made[:len(self._made) - count], self._made[len(self._made) - count:]
        for spark, path in gone:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
