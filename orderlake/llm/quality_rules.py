"""Rule-based document quality, as one projection of built-in functions.

A table of thresholds names each measure and the range that ordinary prose keeps to.
The table is compiled into columns of a single projection over the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a", "and", "by", "for", "in", "is", "it", "of", "on", "that", "the", "to", "was", "with",
    "dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "pour", "que", "qui", "sur", "un", "une",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "ist", "mit", "nicht", "und", "von", "zu",
    "como", "con", "del", "el", "las", "los", "no", "para", "por", "se", "su", "una", "y",
)


@dataclass(frozen=True)
class Rule:
    """A ratio of two counts of a text, and the range of it that keeps a document."""

    part: str
    whole: str
    least: float = float("-inf")
    most: float = float("inf")


RULES = {
    "word_length": Rule("word_chars", "n_words", 2, 16),
    "symbols": Rule("n_symbols", "n_words", most=0.25),
    "stop_words": Rule("n_stop_words", "n_words", least=0.01),
    "repeated_lines": Rule("n_dup_lines", "n_lines", most=0.5),
}


def _counts(docs: DataFrame) -> DataFrame:
    """Counts per text. Each step is its own projection, so no array is computed twice."""
    text = F.col("text")
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    rows = docs.select("id", words.alias("words"), lines.alias("lines"), F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"))
    rows = rows.select(
        "id",
        "n_symbols",
        F.size("words").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size(F.filter("words", lambda word: word.isin(*STOP_WORDS))).alias("n_stop_words"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    # Hashes of 1, 2, 4 and at last 8 words from each place on.
    span = 1
    while span < WINDOW_WORDS:
        ahead = F.slice("hashes", span + 1, F.greatest(F.size("hashes"), F.lit(1)))
        behind = F.slice("hashes", 1, F.greatest(F.size("hashes") - span, F.lit(0)))
        rows = rows.withColumn("hashes", F.zip_with(behind, ahead, lambda a, b: F.xxhash64(a, b)))
        span *= 2
    return rows


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Words that lie in a window found more than once; only texts with one sort their windows."""
    repeats = F.size("hashes") > F.size(F.array_distinct("hashes"))
    places = F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    rows = rows.withColumn("sorted", F.when(repeats, F.sort_array(places))).drop("hashes")

    def found_twice(place: Column, k: Column) -> Column:
        beside = lambda at: F.coalesce(F.get("sorted", at)["h"] == place["h"], F.lit(False))
        return beside(k - 1) | beside(k + 1)

    starts = F.sort_array(F.transform(F.filter("sorted", found_twice), lambda place: place["i"]))
    rows = rows.withColumn("starts", starts).drop("sorted")
    new_words = F.transform(
        "starts", lambda at, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("starts", k + 1) - at, F.lit(WINDOW_WORDS)))
    )
    total = F.aggregate(new_words, F.lit(0), lambda a, b: a + b)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0))).drop("starts")


def quality_verdicts(
    docs: DataFrame, rules: dict[str, Rule] = RULES, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Counts and verdicts for every row of ``docs``.

    (id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    failed, kept): ``base_failed`` marks texts with few words or mostly repeated ones,
    null and empty texts among them. ``failed`` names the rules of the table that the
    text breaks, and ``kept`` is true if it passes everything.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = _repeated_words(_counts(docs.select(F.col(id_col).alias("id"), text.alias("text"))))
    too_short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words").cast("long") > MAX_REPEATED_PERCENT * F.col("n_words").cast("long")
    share = lambda rule: F.try_divide(F.col(rule.part).cast("double"), F.col(rule.whole))
    passes = {k: F.coalesce(share(r).between(r.least, r.most), F.lit(False)) for k, r in rules.items()}
    base_failed = too_short | repetitive
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select(
        "id",
        *(F.col(c).cast("long").alias(c) for c in counts),
        base_failed.alias("base_failed"),
        F.array_compact(F.array(*(F.when(~ok, F.lit(k)) for k, ok in passes.items()))).alias("failed"),
        (~base_failed & reduce(and_, passes.values(), F.lit(True))).alias("kept"),
    )
