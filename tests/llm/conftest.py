"""Small document tables for the corpus operators."""

from __future__ import annotations

import os
import random

import pytest

WORDS = [f"{a}{b}{c}" for a in ("ba", "ko", "lu", "mi", "ster") for b in ("ra", "ten", "vo", "") for c in ("n", "sk", "de", "l")]


def sentence(seed: int, length: int) -> str:
    """Made-up prose, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(length))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, symbol-only, very long and unusual texts."""
    return [None, "", " ", "\n\t \n", "!?#", "a", "Ünï ①  ﬁ 😀\r\n", "x" * 300_000, sentence(1, 60_000), "\x00\x01 ok",
            "one two", "one two", "▁ a▁b  c ", "<s> <|endoftext|> </s>"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with ids that repeat or are null, and columns whose names clash with results."""
    rows = [(None if i == 3 else i // 2, text, None, "s", i, 0.5, "x") for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int, "
                                       "score double, key string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
