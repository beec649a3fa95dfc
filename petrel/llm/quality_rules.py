"""Rules on text statistics, with cutoffs that rarely reject good texts.

For every rule and stratum the cutoff is the strictest one for which labelled
good texts show, by the exact binomial bound, that at most the allowed share of
good texts is rejected.  The confidence is divided over all cutoffs tried.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrel.workspace import staged

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"
STEPS = 50  # cutoffs tried for a rule
# Rule: the statistic, from 0 up, that rejects a text when it is above the cutoff.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "repeats": "try_divide(n_repeat_words, n_words)",
    "copied_lines": "n_dup_lines / (n_words / 10 + 1)",
}
LENGTH_STRATUM = "least(length(cast(n_words AS string)), 5)"


def count_repeated(words: list[bytes]) -> int:
    """Words inside a window of three that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total, covered = 0, 0
    for k, window in enumerate(windows):
        if counts[window] > 1:
            total += k + 3 - max(k, covered)
            covered = k + 3
    return total


def text_statistics(text: Column) -> Column:
    """Struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are runs without ASCII white space; a line counts as copied if it has a
    word and equals an earlier line.  All are 0 for null and empty texts.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.arrow_udf("struct<" + ",".join(f"{name}:bigint" for name in names) + ">")
    def count(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py() or ""
            words = text.encode(errors="replace").split()
            lines = [line for line in text.split("\n") if line.strip(_SPACES)]
            rows.append((len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, SYMBOLS)),
                         len(lines) - len(set(lines)), count_repeated(words)))
        columns = zip(*rows) if rows else [()] * 5
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

    return count(text)


def chance_of_fewer(rejected: int, total: int, rate: float) -> float:
    """Probability that at most ``rejected`` of ``total`` texts are rejected at the given true rate.

    If it is below some doubt, the exact upper bound of the rate at that doubt is
    below ``rate``.
    """
    if rejected >= total * rate:
        return 1.0
    term = math.exp(math.lgamma(total + 1) - math.lgamma(rejected + 1) - math.lgamma(total - rejected + 1)
                    + rejected * math.log(rate) + (total - rejected) * math.log1p(-rate))
    chance = 0.0
    for k in range(rejected, -1, -1):
        chance += term
        term *= k * (1 - rate) / ((total - k + 1) * rate)
        if term < chance * 1e-12:
            break
    return chance


def controlled_cutoffs(counts: dict[tuple[int, str], dict[int, int]], limit: float,
                       doubt: float) -> dict[tuple[int, str], int]:
    """Strictest safe step per (stratum, rule), from how many good texts have each step of the statistic.

    The doubt is shared out evenly over all strata and rules.  Within one of them
    cutoffs are tried from the mildest on, and none after the first that isn't
    safe, which needs no further correction.  A rule without a safe cutoff in a
    stratum is missing: it rejects nothing there.
    """
    out = {}
    for key, steps in counts.items():
        total, rejected = sum(steps.values()), 0
        for step in range(STEPS - 1, -1, -1):
            rejected += steps.get(step + 1, 0)
            if chance_of_fewer(rejected, total, limit / len(RULES)) > doubt / len(counts):
                break
            out[key] = step
    return out


def judge_texts(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
                stratum: str = LENGTH_STRATUM, limit: float = 0.03, doubt: float = 0.05) -> DataFrame:
    """Statistics of every text and ``rejected``, the names of the rules that it breaks.

    With a confidence of 1 - ``doubt``, at most the share ``limit`` of good texts
    (label 1) breaks a rule in any stratum.  The cutoffs rest on all labelled
    texts.  Returns ``key``, the statistics and ``rejected``; other columns of
    ``docs`` are ignored.  ``stratum`` is an SQL expression on the statistics.  Texts without words break no rule.
    """
    found = staged(docs.select(F.col(key).alias("key"), text_statistics(F.col(text)).alias("s")).select("key", "s.*"),
                   "text-statistics")
    group_of = F.expr(stratum)
    steps = {name: F.least(F.ceil(F.coalesce(F.expr(value), F.lit(0)) * STEPS), F.lit(STEPS)).cast("int")
             for name, value in RULES.items()}
    good = labels.where(F.col(label) == 1).select(F.col(key).alias("key")).distinct()
    ruled = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), value.alias("step")) for name, value in steps.items())))
    counts: dict[tuple[int, str], dict[int, int]] = defaultdict(dict)
    for row in (found.join(good, "key").select(group_of.alias("stratum"), ruled.alias("r"))
                .groupBy("stratum", "r.rule", "r.step").count().collect()):
        counts[row[0], row[1]][row[2]] = row[3]
    cutoffs = controlled_cutoffs(counts, limit, doubt)
    broken = [F.when(reduce(lambda a, b: a | b, ((group_of == F.lit(group)) & (steps[name] > F.lit(cutoff))
                                                 for (group, rule), cutoff in sorted(cutoffs.items()) if rule == name),
                            F.lit(False)), F.lit(name)) for name in RULES]
    return found.select(F.col("key").alias(key), *found.columns[1:], F.array_compact(F.array(*broken)).alias("rejected"))
