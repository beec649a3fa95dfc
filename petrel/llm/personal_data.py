"""Personal data in texts: e-mail and IP addresses, payment cards, phone and account numbers.

Patterns propose spans, checksums and number ranges confirm them, and words
just before a span adjust its score.  Everything is built from Spark's own
functions.  No pattern takes more than linear time or nests a call per
character, however long a run of digits or letters is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
LEAST_SCORE = 0.5  # spans below are left out
_CHUNK = 500


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def passes_luhn(digits: Column) -> Column:
    """True if the digits, doubled at every second place from the right, add up to a multiple of 10."""
    def part(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return _total(F.transform(F.split(F.reverse(digits), ""), part)) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """True if an international account number leaves 1 when divided by 97, its first four characters moved last."""
    def add(rest: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(F.split(F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4)), ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """What a kind of personal data looks like.

    ``hint`` is a character sequence without which a text can't hold any; ``score``
    is that of a confirmed span, and ``context`` the words that raise it by 0.3.
    """

    name: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str
    hint: str = ""


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# In the order in which spans with the same start are listed.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda value: F.lit(True), 0.7, "mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda value: value.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$"), 0.6, r"\bip\b|address|server|host", "."),
    Kind("card", r"[0-9](?:[ -]?[0-9])++",
         lambda value: _let(_digits(value), lambda d: F.when(F.length(d).between(14, 19), passes_luhn(d)).otherwise(False)),
         0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda value: F.length(_digits(value)).between(10, 15), 0.6, "phone|call|tel|mobile|fax", "+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         lambda value: passes_mod97(F.replace(value, F.lit(" "), F.lit(""))), 0.7, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"), 0.3, r"\bssn\b|social security", "-"),
)


def _proposals(text: Column, kind: Kind) -> Column:
    """Array of (before, value): each match from the left, and the text between it and the match before."""
    pattern = F.lit(rf"(?s)\G(.*?)({kind.pattern})")
    found = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(1)),
                       lambda whole, before: F.struct(before.alias("before"), whole.substr(
                           F.length(before) + 1, F.length(whole)).alias("value")))
    return F.when(text.contains(kind.hint), found).otherwise(F.array().cast("array<struct<before:string,value:string>>"))


def _running_totals(numbers: Column) -> Column:
    """Sums of the first one, two, three and more numbers; chunks keep the time for long arrays near linear."""
    def within(values: Column) -> Column:
        return F.aggregate(values, F.array().cast("array<int>"),
                           lambda sums, x: F.concat(sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + x)))

    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / _CHUNK).cast("int")),
                         lambda k: F.slice(numbers, k * _CHUNK + 1, _CHUNK))
    return _let(chunks, lambda parts: F.flatten(F.zip_with(
        parts, within(F.transform(parts, _total)),
        lambda part, end: F.transform(within(part), lambda x: x + end - _total(part)))))


def _score(kind: Kind, before: Column) -> Column:
    near = F.lower(F.right(before, F.lit(CONTEXT_CHARS)))
    return F.lit(kind.score) + F.when(near.rlike(kind.context), 0.3).otherwise(0.0)


def _spans(text: Column, kind: Kind, place: int) -> Column:
    def spans(found: Column) -> Column:
        ends = _running_totals(F.transform(found, lambda x: F.length(x["before"]) + F.length(x["value"])))
        placed = F.zip_with(found, ends, lambda x, end: F.struct(
            (end - F.length(x["value"])).alias("start"), F.lit(place).alias("place"), end.alias("end"),
            F.lit(kind.name).alias("kind"),
            F.when(kind.confirms(x["value"]), _score(kind, x["before"])).otherwise(0.0).alias("score")))
        return F.filter(placed, lambda x: x["score"] >= LEAST_SCORE)

    return _let(_proposals(text, kind), spans)


def find_personal_data(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """Array of (start, place, end, kind, score) by start, then by the order of ``kinds``, which is ``place``.

    Starts and ends count code points, the end not included.  Matches of one kind
    don't overlap.  Null and empty texts have none.
    """
    return F.array_sort(F.concat(*(_spans(text, kind, place) for place, kind in enumerate(kinds))))


def mask_personal_data(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """The text with every confirmed span replaced by its kind, as ``[email]``; kinds are masked one after another.

    Null stays null.
    """
    def masker(kind: Kind) -> Callable[[Column], Column]:
        def marked(found: Column) -> Column:
            return F.when(kind.confirms(found["value"]) & (_score(kind, found["before"]) >= LEAST_SCORE),
                          f"[{kind.name}]").otherwise(found["value"])

        def rebuilt(value: Column, found: Column) -> Column:
            done = _total(F.transform(found, lambda x: F.length(x["before"]) + F.length(x["value"])))
            return F.when(F.size(found) == 0, value).otherwise(
                F.concat(F.array_join(F.transform(found, lambda x: F.concat(x["before"], marked(x))), ""),
                         value.substr(done + 1, F.length(value))))

        return lambda value: _let(_proposals(value, kind), lambda found: rebuilt(value, found))

    for kind in kinds:
        text = _let(text, masker(kind))
    return text
