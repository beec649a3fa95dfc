"""Reading XML documents from files.

Many small documents: one row per file, the whole text in ``xml``, with a
stable ``doc_id`` hashed from the path.  Large dumps are read one row per record
element, so parallelism comes from the file splits instead of from the number of
files: as documents of one record each, or parsed by Spark's XML reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrel.operators.xml_records import xml_options
from petrel.sources.file_order import with_place


def read_xml_documents(spark: SparkSession, path: str, batch: int = 1) -> DataFrame:
    """(doc_id, file_name, batch, xml): one row per file under ``path`` (a folder or glob).

    An empty file gives an empty document, which validation rejects.
    """
    docs = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    file_path = F.col("_metadata.file_path")
    return docs.select(F.xxhash64(file_path).alias("doc_id"), file_path.alias("file_name"),
                       F.lit(batch).cast("int").alias("batch"), F.col("value").alias("xml"))


def read_numbered_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents kept in a folder per batch, with batch and doc_id taken from the numbers in folder and file name.

    Later numbers win when documents disagree, in whatever order the files are listed.
    """
    docs = read_xml_documents(spark, path)
    return docs.select(F.regexp_extract("file_name", "([0-9]+)[^/0-9]*$", 1).cast("bigint").alias("doc_id"), "file_name",
                       F.regexp_extract("file_name", "([0-9]+)[^/0-9]*/[^/]*$", 1).cast("int").alias("batch"), "xml")


def read_xml_records(spark: SparkSession, path: str, row_tag: str, schema) -> DataFrame:
    """One row per ``row_tag`` element of large XML files, parsed with ``schema`` (a StructType)."""
    options = xml_options(None)
    options["rowTag"] = row_tag
    return spark.read.options(**options).schema(schema).xml(path)


def read_records_as_documents(spark: SparkSession, path: str, row_tag: str) -> DataFrame:
    """(doc_id, file_name, batch, xml): one document for each ``row_tag`` element of large XML files.

    Files are split after every end tag of the element, and each element is put
    back under its file's root tag, so it can be validated alone.  ``batch``
    numbers the files by path and ``doc_id`` rises with the place in the file.
    Elements inside comments are left out.  What cannot be cut cleanly, such as an
    element that holds a comment with another one, comes as a malformed document.

    A first pass finds the root tags and the file splits that begin inside a
    comment.  That is one row per split, no more than Spark's own list of splits,
    so it is sent to all tasks, and the text stays where it is read.
    """
    pieces = spark.read.text(path, lineSep=f"</{row_tag}>", recursiveFileLookup=True).withColumn(
        "file_name", F.col("_metadata.file_path"))
    # Whether a comment is open after a piece; null if the piece neither opens nor closes one.
    opened, closed = (F.length("value") - F.length(F.substring_index("value", mark, -1)) for mark in ("<!--", "-->"))
    pieces = pieces.withColumn("open", F.when(F.col("value").contains("<!--") | F.col("value").contains("-->"), opened > closed))

    first_tag = F.regexp_extract(F.regexp_replace("value", "(?s)<!--.*?-->", ""), r"<[^\s?!][^>]*>", 0)
    at, block = F.monotonically_increasing_id(), F.col("_metadata.file_block_start")
    splits = (pieces.select("file_name", block.alias("block"), "open", at.alias("at"), F.when(block == 0, first_tag).alias("tag"))
              .groupBy("file_name", "block").agg(F.max_by("open", F.when(F.col("open").isNotNull(), F.col("at"))).alias("last"),
                                                 F.min_by("tag", "at").alias("root")))
    in_file = Window.partitionBy("file_name").orderBy("block")
    splits = splits.select(
        "file_name", "block", F.first("root").over(in_file).alias("root"), F.dense_rank().over(Window.orderBy("file_name")).alias("batch"),
        F.coalesce(F.last("last", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
        .alias("open_before")).withColumn("root_name", F.regexp_extract("root", r"<([^\s>]+)", 1))

    rows = with_place(pieces, "open").join(F.broadcast(splits), ["file_name", "block"], "left")
    # Splits depend on the number of cores, which may change between the passes.
    batch = F.when(F.col("batch").isNull(), F.raise_error(F.lit("the files were split anew while they were read; read them again")))
    rows = rows.withColumn("batch", batch.otherwise(F.col("batch")))
    # A comment that began earlier goes up to its end; one that ends later hides the element's end tag.
    text = F.when(F.coalesce("before", "open_before"), F.concat(F.lit("<!--"), "value")).otherwise(F.col("value"))
    rows = rows.withColumn("value", F.regexp_replace(text, "(?s)<!--.*?-->", "")).where(~F.col("value").contains("<!--"))
    element = F.regexp_extract("value", rf"(?s).*(<{row_tag}[\s>].*)", 1)
    return (rows.withColumn("element", element)
            .where((F.col("element") != "") | ~F.col("value").contains(F.concat(F.lit("</"), "root_name")))
            .select((F.col("block") + F.col("number")).alias("doc_id"), "file_name", "batch",
                    F.concat("root", F.when(F.col("element") != "", F.col("element")).otherwise(F.col("value")),
                             F.lit(f"</{row_tag}></"), "root_name", F.lit(">")).alias("xml")))
