"""Reading delimited text (and other formats) by a declared column list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from petrel.functions.text import lenient_cast, parse_date
from petrel.sources.ingest_config import ColumnSpec

# Declared type name -> Spark type for delimited input.  Names are
# case-sensitive; date, timestamp, number and unknown names read as text.
DELIMITED_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "binary": BinaryType(),
    "boolean": BooleanType(),
    "decimal": DecimalType(10, 0),
    "date": StringType(),
    "timestamp": StringType(),
    "float": FloatType(),
    "double": DoubleType(),
    "number": StringType(),
    "byte": ByteType(),
    "short": ShortType(),
    "integer": IntegerType(),
    "long": LongType(),
}


def declared_type(type_name: str | None) -> DataType:
    """The Spark type of a declared delimited column (text when unknown)."""
    return DELIMITED_TYPES.get(type_name or "", StringType())


def declared_schema(columns: tuple[ColumnSpec, ...]) -> StructType:
    return StructType([StructField(c.name, declared_type(c.type), True) for c in columns])


def text_schema(columns: tuple[ColumnSpec, ...]) -> StructType:
    return StructType([StructField(c.name, StringType(), True) for c in columns])


def _typed(col: Column, spec: ColumnSpec, parse_dates: bool) -> Column:
    if parse_dates and spec.type == "date":
        return parse_date(col, spec.date_format or "yyyy-MM-dd")
    if parse_dates and spec.type == "timestamp":
        return F.try_to_timestamp(col, F.lit(spec.date_format or "yyyy-MM-dd HH:mm:ss"))
    target = declared_type(spec.type)
    if isinstance(target, StringType):
        return col
    return lenient_cast(col, target.simpleString())


def apply_declared_types(df: DataFrame, columns: tuple[ColumnSpec, ...],
                         parse_dates: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast text columns to their declared types; malformed values become NULL.

    Only the bad field of a row turns NULL, never the whole row.  Date and
    timestamp columns stay text unless ``parse_dates`` asks for parsing
    with each column's ``dateFormat``.
    """
    return df.select(*[_typed(F.col(c.name), c, parse_dates).alias(c.name) for c in columns], *keep)


POSITION_COLUMNS = ("_file", "_block", "_row")


def with_position(raw: DataFrame) -> DataFrame:
    """Add where each row came from: file path, split start and row order in the split.

    Ordering by these three columns gives the rows in file order, then
    line order, for any split of the input.
    """
    return raw.select("*", F.col("_metadata.file_path").alias("_file"),
                      F.col("_metadata.file_block_start").alias("_block"),
                      F.monotonically_increasing_id().alias("_row"))


def scan_delimited(spark: SparkSession, path: str, columns: tuple[ColumnSpec, ...], sep: str = ",",
                   header: bool = False, encoding: str = "utf-8",
                   parse_dates: bool = False, positions: bool = False) -> DataFrame:
    """Read delimited files with a declared schema bound by position.

    Fields split on ``sep`` with double-quote quoting, a doubled quote standing for one; the header line of
    each file is skipped when ``header``; blank lines give no row; missing
    and empty fields are NULL; fields past the declared ones are dropped.
    Values are not trimmed.  No schema inference pass is made.
    """
    raw = (spark.read.schema(text_schema(columns))
           .option("sep", sep).option("escape", '"').option("header", header).option("encoding", encoding)
           .option("mode", "PERMISSIVE").option("recursiveFileLookup", "true")
           .csv(path))
    if positions:
        return apply_declared_types(with_position(raw), columns, parse_dates, POSITION_COLUMNS)
    return apply_declared_types(raw, columns, parse_dates)


def scan_by_format(spark: SparkSession, path: str, fmt: str, columns: tuple[ColumnSpec, ...],
                   parse_dates: bool = False) -> DataFrame:
    """Read any Spark file format (json, parquet, orc, ...) by the declared columns.

    Keys or fields not declared are ignored; absent ones are NULL.  Parquet and
    ORC files bring their own types: text in them is read as in other formats,
    and other values are cast to the declared type, or kept if that is text.
    """
    reader = spark.read.format(fmt).option("recursiveFileLookup", "true")
    if fmt.lower() not in ("parquet", "orc"):
        return apply_declared_types(reader.schema(text_schema(columns)).load(path), columns, parse_dates)
    raw = reader.load(path)
    types = {field.name: field.dataType for field in raw.schema.fields}

    def typed(spec: ColumnSpec) -> Column:
        if spec.name not in types:
            return F.lit(None).cast(declared_type(spec.type))
        if isinstance(types[spec.name], StringType):
            return _typed(F.col(spec.name), spec, parse_dates)
        target = declared_type(spec.type)
        return F.col(spec.name) if isinstance(target, StringType) else F.col(spec.name).try_cast(target)

    return raw.select(*[typed(spec).alias(spec.name) for spec in columns])
