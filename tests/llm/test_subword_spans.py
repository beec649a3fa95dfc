"""Subword encoding against the sentencepiece library."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from petrel.llm import queries
from petrel.llm.subword_spans import SpanEncoder, decode_ids, encode_spans


@pytest.fixture(scope="module")
def model(tokenizers):
    return queries.tokenizer_file(queries.PIECE_MODEL, tokenizers)


def with_rules(model: bytes, rules: str) -> bytes:
    """The model with another compiled character map, and with repeated spaces removed."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    normaliser = SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    proto.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(normaliser).normalizer_spec)
    for name in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
        setattr(proto.normalizer_spec, name, True)
    return proto.SerializeToString()


@pytest.mark.parametrize("rules", [None, "nmt_nfkc", "nfkc_cf"])
def test_ids_equal_the_library(model, odd_texts, rules):
    model = with_rules(model, rules) if rules else model
    encoder, library = SpanEncoder(model), SentencePieceProcessor(model_proto=model)
    for text in filter(None, odd_texts):
        ids, begins, ends = encoder.encode(text)
        assert ids == library.encode(text)
        assert (begins[1:] >= begins[:-1]).all() and (ends >= begins).all()


def test_spans_cover_the_source(model):
    text = "Fée 😀  ok\n"
    ids, begins, ends = SpanEncoder(model).encode(text)
    pieces = [text.encode()[a:b] for a, b in zip(begins, ends)]
    assert b"".join(pieces) == text.encode()
    library = SentencePieceProcessor(model_proto=model)
    for i, piece in zip(ids[1:], pieces[1:]):
        if not library.is_byte(i):
            assert library.id_to_piece(i).replace("▁", " ").encode() == piece


def test_replaced_characters_map_to_their_source(model):
    ids, begins, ends = SpanEncoder(with_rules(model, "nmt_nfkc")).encode("a ﬁx")
    assert begins[0] == 0 and ends[-1] == len("a ﬁx".encode())


def test_columns(spark, odd_docs, no_docs, model):
    found = odd_docs.select("text", encode_spans(F.col("text"), model).alias("e"))
    for text, spans, decoded in found.select("text", "e", decode_ids(F.col("e.ids"), model)).collect():
        assert decoded == (text or "").replace("▁", " ") and len(spans.ids) == len(spans.begins) == len(spans.ends)
    assert no_docs.select(encode_spans(F.col("text"), model)).count() == 0


def test_round_trip_of_all_documents(spark, sf0001, model):
    library = SentencePieceProcessor(model_proto=model)
    texts = {row[0]: row[1] or "" for row in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    rows = queries.subword_round_trip(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids) and row.spanned_bytes == len(texts[row.doc_id].encode())
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
