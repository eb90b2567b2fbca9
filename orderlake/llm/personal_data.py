"""Personal data in texts: patterns propose spans, validators confirm, context scores.

Everything is built from Spark's own functions. Patterns are written so that a failed
attempt is never repeated inside the same run of characters, which keeps the search
linear on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spans are reported from this score on.
MIN_SCORE = 0.5
#: Characters before and after a span that are searched for context words.
CONTEXT = 40
_CONTEXT_WEIGHT = 0.3


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    """13 to 19 digits whose Luhn sum is divisible by ten."""
    return F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match))


def _is_iban(match: Column) -> Column:
    """15 to 34 characters that leave 1 modulo 97 with letters as 10 to 35 and the head moved last."""
    plain = F.replace(match, F.lit(" "))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    value = lambda c: F.conv(c, 36, 10).cast("int")
    step = lambda rest, c: (rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda a, c: F.when(c == "", a).otherwise(step(a, c)))
    return F.length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``valid`` confirms what the pattern finds. ``score`` counts without context; one of
    the ``context`` words nearby adds to it.
    """

    pattern: str
    valid: Callable[[Column], Column] = field(default=lambda match: F.lit(True))
    score: float = 0.6
    context: tuple[str, ...] = ()


_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Characters of an IBAN without spaces, and the countries whose numbers have that many.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# The country sets the length, so words and numbers after the IBAN stay outside. No number
# runs on into the word IBAN or a second number of its country: a tax number may stand before.
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})(?:(?:\x20(?!IBAN|\1[0-9]{{2}}))?[A-Z0-9]){{{length - 2}}}" for length, countries in IBAN_LENGTHS.items()
)

#: In the order in which spans are listed.
KINDS = {
    "email": Kind(rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", context=("mail", "contact", "@")),
    "ip": Kind(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        context=("ip", "host", "server", "address"),
    ),
    "card": Kind(r"[0-9](?:[\x20-]?[0-9]){12,}+", _is_card, 0.7, ("card", "visa", "credit", "karte", "carte", "tarjeta")),
    "phone": Kind(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_digits(match)).between(9, 15),
        context=("phone", "call", "tel", "mobile", "fax"),
    ),
    "iban": Kind(
        rf"(?<![A-Za-z0-9])(?=([A-Z]{{2}})[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", _is_iban, 0.9, ("iban", "account", "konto", "compte", "cuenta")
    ),
    # Three groups of digits are too common to count without a word that names them.
    "ssn": Kind(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", score=0.3, context=("ssn", "social security")),
}

SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"


#: Characters of a part of a text. A piece is cut from the parts it touches, so that its
#: cost depends on its own length and not on how far into the text it lies.
_PART = 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _parts(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PART}}}"), F.lit(0))


def _piece(parts: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` (exclusive) of the text that ``parts`` make up."""
    first = F.floor(start / _PART).cast("int")
    touched = F.slice(parts, first + 1, F.ceil(end / _PART).cast("int") - first)
    return F.substring(F.array_join(touched, ""), start % _PART + 1, end - start)


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each value, ``add`` over it and all before it; 0 adds nothing.

    Appending copies an array, so the values are taken in blocks of the square root of
    their number: first over the blocks' totals, then within each block.
    """

    def scan(start: Column, block: Column) -> Column:
        every = F.aggregate(block, F.array(start), lambda done, v: F.concat(done, F.array(add(F.element_at(done, -1), v))))
        return F.slice(every, 2, F.size(block))

    def over(values: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(values))).cast("int")
        first = F.sequence(F.lit(1), F.size(values), width)
        return _bound(F.transform(first, lambda at: F.slice(values, at, width)), over_blocks)

    def over_blocks(blocks: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), scan(F.lit(0), F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), add))))
        return F.flatten(F.zip_with(F.slice(before, 1, F.size(blocks)), blocks, scan))

    return _bound(values, lambda v: F.when(F.size(v) > 0, over(v)).otherwise(v))


def _spans(text: Column, name: str, kind: Kind, matches: Column) -> Column:
    """The confirmed spans of one kind. Texts between the matches give their places."""
    gaps = F.transform(F.split(text, kind.pattern, -1), F.char_length)
    moves = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda match, gap: gap + F.char_length(match))
    ends = _running(moves, lambda a, b: a + b)

    def span(parts: Column, match: Column, end: Column) -> Column:
        start = end - F.char_length(match)
        near = F.lit(False)
        if kind.context:
            before = _piece(parts, F.greatest(start - CONTEXT, F.lit(0)), start)
            near = F.lower(F.concat(before, _piece(parts, end, end + CONTEXT))).rlike("|".join(kind.context))
        score = F.lit(kind.score) + F.when(near, _CONTEXT_WEIGHT).otherwise(0.0)
        return F.when(
            kind.valid(match),
            F.struct(F.lit(name).alias("kind"), start.alias("start"), end.alias("end"), F.least(score, F.lit(1.0)).alias("score")),
        )

    found = _bound(_parts(text), lambda parts: F.array_compact(F.zip_with(matches, ends, lambda m, end: span(parts, m, end))))
    return F.filter(found, lambda s: s["score"] >= MIN_SCORE)


def with_personal_data(docs: DataFrame, column: str, kinds: dict[str, Kind] = KINDS, *, text_col: str = "text") -> DataFrame:
    """``docs`` with a column of spans: kind, start and end in code points, and score.

    Spans are listed by kind in the order of ``kinds``, then by start. Spans of one kind
    do not overlap; those of different kinds may. Null and empty texts have none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = {name: f"{column} {name} matches" for name in kinds}
    matched = docs.withColumns({names[k]: F.regexp_extract_all(text, F.lit(kind.pattern), 0) for k, kind in kinds.items()})
    none = F.array().cast(SPAN)
    each = [
        F.when(F.size(F.col(f"`{names[k]}`")) > 0, _spans(text, k, kind, F.col(f"`{names[k]}`")).cast(SPAN)).otherwise(none)
        for k, kind in kinds.items()
    ]
    return matched.withColumn(column, F.concat(*each)).drop(*names.values())


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replaced(parts: Column, spans: Column, reached: Column) -> Column:
        """``reached`` holds the furthest end up to each span, after a leading 0."""

        def step(s: Column, at: Column) -> Column:
            label = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
            return F.when(s["start"] >= at, F.concat(_piece(parts, at, s["start"]), label)).otherwise("")

        out = F.zip_with(spans, F.slice(reached, 1, F.size(spans)), step)
        return F.concat(F.array_join(out, ""), _piece(parts, F.element_at(reached, -1), F.char_length(text)))

    def with_reached(parts: Column, spans: Column) -> Column:
        ends = _running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        return _bound(F.concat(F.array(F.lit(0)), ends), lambda reached: replaced(parts, spans, reached))

    done = _bound(_parts(text), lambda parts: _bound(ordered, lambda spans: with_reached(parts, spans)))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def masked_documents(docs: DataFrame, *, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """``docs`` with personal data masked in the text and, if named, its length brought up to date."""
    spans = "personal data spans"
    found = with_personal_data(docs, spans, text_col=text_col)
    found = found.withColumn(text_col, masked(F.col(text_col), F.col(f"`{spans}`")))
    if length_col:
        changed = F.size(F.col(f"`{spans}`")) > 0
        kind = docs.schema[length_col].dataType
        found = found.withColumn(length_col, F.when(changed, F.char_length(text_col).cast(kind)).otherwise(F.col(length_col)))
    return found.select(*(F.col(f"`{c}`") for c in docs.columns))
