"""The operators of this package over the ``documents``, ``labels`` and ``embeddings`` tables.

Each query takes ``(spark, tables_dir)`` and returns a row for every document,
piece or query vector.  Queries that learn hold back a third or a fourth of the
documents by a checksum of their id, so that accuracy can be measured on those.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.llm.archives import RECORD_ID, merge_captures, read_captures, write_archives
from petrel.llm.language_id import fit_languages, identify_language
from petrel.llm.license_scan import find_licences
from petrel.llm.near_duplicates import group_duplicates
from petrel.llm.packing import cut_pieces, place_pieces
from petrel.llm.personal_data import find_personal_data
from petrel.llm.quality_model import fit_quality, quality_score
from petrel.llm.quality_rules import judge_texts
from petrel.llm.repeats import repeated_runs
from petrel.llm.subword_spans import encoding_digest
from petrel.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_score
from petrel.llm.vector_codes import encode_vector, fit_codebooks
from petrel.llm.vector_search import search_vectors
from petrel.sources.tables import read_table
from petrel.workspace import scratch_path, staged

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, from the given folder or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def held_out(folds: int, fold: int) -> Column:
    """True for documents whose id falls into the fold kept from training; ids that are null never do."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def subword_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    digest = encoding_digest(F.col("text"), tokenizer_file(PIECE_MODEL, tokenizers))
    return docs.select("doc_id", digest.alias("d")).select("doc_id", "d.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out(3, 1)))
    return docs.select("doc_id", held_out(3, 1).alias("held_out"), identify_language(F.col("text"), model).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.rejected")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document; the score is how much the strictest one restricts reuse."""
    base = F.filter("f.notices", lambda x: x["phrase"].isin("cc by", "general public license", "all rights reserved"))

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda x: x["label"]))), ",")

    docs = read_table(spark, tables_dir, "documents").select("doc_id", find_licences(F.col("text")).alias("f"))
    return docs.select("doc_id", "f.n_words", "f.notices", base.alias("base")).select(
        "doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"), F.array_max("base.word").alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.restriction"), F.lit(0.0)).alias("score"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    kinds = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    docs = read_table(spark, tables_dir, "documents").select("doc_id", find_personal_data(F.col("text")).alias("found"))
    return docs.select("doc_id", *map(_count_of, kinds),
                       F.sha2(listed(F.filter("found", lambda x: x["kind"].isin(*kinds))), 256).alias("base_sha256"),
                       listed(F.col("found")).alias("spans"))


def _count_of(kind: str) -> Column:
    return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learnt from the labelled ones that are not held out."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = fit_toxicity(docs.where(~held_out(4, 2)), labels.where(~held_out(4, 2)))
    return docs.select("doc_id", held_out(4, 2).alias("held_out"), toxicity_score(F.col("text"), model).alias("score")).select(
        "*", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labelled ones that are not held out."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    weights = fit_quality(docs, labels.where(~held_out(3, 1)))
    return docs.select("doc_id", held_out(3, 1).alias("held_out"), quality_score(F.col("text"), weights).alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by the smallest id in it.

    Where unlike documents share an id, ``class_content`` tells their groups apart.
    """
    found = group_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.col("first_key").alias("class_id"), "group_texts",
                        F.lower(F.hex("first_content")).alias("class_content"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept.

    Texts of under 50 words, or with more than half of their words in repeated
    windows, always go; the other rules rarely reject a text labelled as good.
    """
    judged = judge_texts(*(read_table(spark, tables_dir, name) for name in ("documents", "labels")))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.size("rejected") == 0))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as token pieces in sequences of 1024."""
    definition = tokenizer_file(BYTE_TOKENIZER, tokenizers).decode()
    return place_pieces(cut_pieces(read_table(spark, tables_dir, "documents"), definition))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth."""
    return search_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of web archives made of all pages, in the order of their capture histories."""
    folder = scratch_path(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)

    def page(record: str) -> Column:
        return F.nullif(F.substring(record, len(RECORD_ID) + 1, 20), F.lit("")).cast("bigint")

    return merge_captures(read_captures(spark, folder)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"),
        "url_key", "captured")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding as a code of eight parts, with its own error and that of its label.

    Errors beyond 64 bits are null.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    codebooks = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes = staged(vectors.select("vec_id", "label", encode_vector(F.col("embedding"), codebooks).alias("c"))
                   .where("c IS NOT NULL").select("vec_id", "label", "c.*"), "vector-codes")
    totals = codes.groupBy(F.col("label").alias("name")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("name"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_repeats(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and digests of all its runs and of the text without repetitions."""
    found = docs.select("doc_id", repeated_runs(F.col("text")).alias("r")).select("doc_id", "r.*")
    longest = F.array_max(F.transform("runs", lambda x: F.struct(x["length"], -x["start"], -x["period"])))
    listed = F.concat(F.array_join(F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"])), "\n"),
                      F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select("doc_id", "runs", "collapsed", longest.alias("longest"), listed.alias("listed")).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        F.col("longest.length"), (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length DIV -longest.col3").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
