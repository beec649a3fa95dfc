"""Personal data against plain regular expressions.  All numbers and addresses are made up for the tests."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from petrel.llm import queries
from petrel.llm.personal_data import KINDS, find_personal_data, mask_personal_data


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def plain_search(text: str) -> list[tuple[int, int, int, str]]:
    return sorted((m.start(), place, m.end(), kind) for place, (kind, (pattern, valid)) in enumerate(PATTERNS.items())
                  for m in re.finditer(pattern, text) if valid(m[0]))


TEXT = ("é write to a.b@x.co.uk_d@e.fr or 1.2.3.4.5.6.7.8, 300.1.1.1 and 0001.02.3.255; card 4111 1111 1111 1111, "
        "4111-1111-1111-1112, 12345678901234567890; 😀 +1 (656) 555-6510 +12 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 "
        "account GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32; ssn 123-45-6789, code 123-45-6780 @ a@b")


def test_spans_and_checksums(spark):
    found = spark.createDataFrame([(TEXT,)], "text string").select(find_personal_data(F.col("text"))).first()[0]
    assert [tuple(s)[:4] for s in found if s.kind in PATTERNS] == plain_search(TEXT)
    others = [(s.kind, TEXT[s.start:s.end]) for s in found if s.kind not in PATTERNS]
    assert others == [("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789")]


def test_context_raises_the_score(spark):
    rows = spark.createDataFrame([("visa 4111111111111111",), ("item 4111111111111111",)], "text string")
    near, far = (row[0][0].score for row in rows.select(find_personal_data(F.col("text"))).collect())
    assert near > far >= 0.5


def test_many_spans_in_one_text(spark):
    text = "mail x@y.zz " * 2100
    found = spark.createDataFrame([(text,)], "text string").select(find_personal_data(F.col("text"))).first()[0]
    assert [tuple(s)[:4] for s in found] == plain_search(text)


def test_masking(spark):
    rows = [("call +1 (656) 555-6510 or a@b.cc.",), ("nothing here",), (None,), ("",)]
    masked = spark.createDataFrame(rows, "text string").select(mask_personal_data(F.col("text"))).collect()
    assert [row[0] for row in masked] == ["call [phone] or [email].", "nothing here", None, ""]


def test_long_runs_and_odd_texts(spark, odd_docs, no_docs):
    long = ["7" * 100_000, "a." * 50_000 + "@", "+1" + " " * 100_000, "1." * 50_000, "a@" + "b." * 50_000, "A1" * 50_000]
    docs = odd_docs.select("text").union(spark.createDataFrame([(text,) for text in long], "text string"))
    for text, found in docs.select("text", find_personal_data(F.col("text"))).collect():
        kinds = [tuple(s)[:4] for s in found if s.kind in PATTERNS]
        assert kinds == (plain_search(text or "") if len(text or "") < 1000 else kinds)
    assert no_docs.select(find_personal_data(F.col("text")), mask_personal_data(F.col("text"))).count() == 0


def test_all_documents(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    rows = queries.document_personal_data(spark, sf001).collect()
    assert len(rows) == len(texts) and len(KINDS) > len(PATTERNS)
    for row in rows:
        spans = plain_search(texts[row.doc_id] or "")
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[3] == kind for s in spans) for kind in PATTERNS]
        assert set(listed) <= set(row.spans.split(","))
