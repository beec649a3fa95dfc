"""Token pieces against the tokenizers library, and the packing against its own rules."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from petrel.llm import queries
from petrel.llm.packing import cut_pieces, fullest, place_pieces, plan_packing


@pytest.fixture(scope="module")
def definition(tokenizers):
    return queries.tokenizer_file(queries.BYTE_TOKENIZER, tokenizers).decode()


def assert_packed(rows, size):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences)


def test_pieces_of_odd_texts(odd_docs, no_docs, odd_texts, definition):
    library = Tokenizer.from_str(definition)
    rows = cut_pieces(odd_docs.coalesce(1), definition, size=100, keep_ids=True).collect()
    pieces = iter(rows)
    for text in odd_texts:
        ids, found, lengths = library.encode(text or "", add_special_tokens=False).ids + [2], [], []
        while len(found) < len(ids):
            row = next(pieces)
            assert row.start == len(found) and row.piece == len(lengths)
            assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
            found += row.ids
            lengths.append(row.length)
        assert found == ids and set(lengths[1:]) <= {100} and lengths[0] <= 100
    assert place_pieces(cut_pieces(no_docs, definition)).count() == 0


def test_very_long_white_space(spark, definition):
    texts = [" " * 2_000_000, "a" + "\n " * 600_000 + "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    library = Tokenizer.from_str(definition)
    for text, row in zip(texts, cut_pieces(docs, definition, size=1 << 22, keep_ids=True).orderBy("doc_id").collect()):
        assert row.ids == library.encode(text, add_special_tokens=False).ids + [2]


def test_all_documents(spark, sf001, tokenizers, definition):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    rows = queries.packed_documents(spark, sf001, tokenizers).collect()
    library, counts = Tokenizer.from_str(definition), Counter()
    for row in rows:
        counts[row.doc_id] += row.length
    assert counts == {key: len(library.encode(text or "", add_special_tokens=False).ids) + 1 for key, text in texts.items()}
    assert assert_packed(rows, 1024) <= 1.01 * sum(counts.values()) / 1024


def test_fullest_combination():
    draw = random.Random(3)
    for _ in range(200):
        counts, room = Counter(draw.randint(1, 20) for _ in range(draw.randint(1, 6))), draw.randint(0, 40)
        sums = {0}
        for length in counts.elements():
            sums |= {total + length for total in sums}
        chosen = fullest(counts, room)
        assert sum(chosen) == max(total for total in sums if total <= room) and not Counter(chosen) - counts


def test_plan_depends_on_the_lengths_not_on_the_pieces():
    counts = {length: 10 ** 9 + length * 37 for length in range(1, 1025)}
    plan = plan_packing(counts, 1024)
    assert len(plan) < 200_000 and len(plan_packing({}, 1024)) == 0
