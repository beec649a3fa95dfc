"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it
keeps; the last returns the packed token pieces.  Between stages the documents
are written as Parquet under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.llm import queries
from petrel.llm.language_id import fit_languages, identify_language
from petrel.llm.near_duplicates import keep_first_of_groups
from petrel.llm.packing import cut_pieces, place_pieces
from petrel.llm.personal_data import mask_personal_data
from petrel.llm.quality_model import fit_quality, quality_score
from petrel.sources.tables import read_table
from petrel.workspace import staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely of good quality than not, as the labels mark it."""
    weights = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality_score(F.col("text"), weights) >= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents close enough to one of the languages that the labelled ones have."""
    return docs.where(~identify_language(F.col("text"), fit_languages(docs))["rejected"])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates."""
    return keep_first_of_groups(docs)


def mask_private_details(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the length brought up to date."""
    return docs.withColumn("text", mask_personal_data(F.col("text"))).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of 1024."""
    return place_pieces(cut_pieces(docs, queries.tokenizer_file(queries.BYTE_TOKENIZER).decode()))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", mask_private_details),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
