"""Reading fixed-width text: one string per line cut into typed fields."""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.functions.text import fixed_slice, lenient_cast, parse_day_first_timestamp, trim_strings
from petrel.sources.file_order import with_place
from petrel.sources.ingest_config import ColumnSpec


def field_starts(columns: tuple[ColumnSpec, ...]) -> list[int]:
    """1-based start of each field: 1 plus the sum of the earlier widths."""
    starts, pos = [], 1
    for c in columns:
        starts.append(pos)
        pos += int(c.width)
    return starts


def _field(line: Column, spec: ColumnSpec, start: int) -> Column:
    piece = fixed_slice(line, start, int(spec.width))
    t = spec.type.strip().lower()
    if t == "string":
        return piece
    if t == "timestamp":
        return parse_day_first_timestamp(piece)
    if t == "date":
        return F.trim(piece).try_cast("date")
    if t == "binary":
        return piece.cast("binary")
    return lenient_cast(piece, t)


def split_fixed_width(lines: DataFrame, columns: tuple[ColumnSpec, ...],
                      line_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Cut each untouched line into typed fields in one projection.

    Strings are trimmed of spaces (not tabs); numbers must be plain
    decimals; timestamps are read day-first with any suffix ignored.  The
    raw line is dropped and field order kept; ``keep`` names extra columns
    to carry along.
    """
    line = F.col(line_col)
    fields = [_field(line, c, s).alias(c.name) for c, s in zip(columns, field_starts(columns))]
    return trim_strings(lines.select(*keep, *fields), [c.name for c in columns])


def _spark_charset(encoding: str) -> str:
    """Spark's name of an encoding whose line ends are single bytes."""
    names = {"utf-8": "UTF-8", "iso8859-1": "ISO-8859-1", "ascii": "US-ASCII"}
    name = codecs.lookup(encoding).name
    if name not in names:
        raise ValueError(f"fixed-width text can't be read as {encoding}; supported are {', '.join(names)}")
    return names[name]


def read_lines(spark: SparkSession, path: str, header: bool = False,
               encoding: str = "utf-8") -> DataFrame:
    """One row per line in column ``value``, blank lines included.

    With ``header`` the first line of each file is left out, in the same pass.
    """
    charset = _spark_charset(encoding)
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    if charset != "UTF-8":
        lines = lines.withColumn("value", F.decode(F.col("value").cast("binary"), charset))
    return with_place(lines).where("block > 0 OR number > 1").select("value") if header else lines


def scan_fixed_width(spark: SparkSession, path: str, columns: tuple[ColumnSpec, ...],
                     header: bool = False, encoding: str = "utf-8") -> DataFrame:
    return split_fixed_width(read_lines(spark, path, header, encoding), columns)
