"""Quality rules that clean a document line by line first and then judge what is left.

Each line is tested for prose punctuation, navigation and boilerplate. Failing lines are
removed; a document that loses too large a part of its words is rejected. Everything runs in
built-in column functions over the whole text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that prose rarely has.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
# The mark of a Markdown heading or bullet with text behind it.
LEADING_MARK = rf"^[\x20\t]*(?:#{{1,6}}|\*)[\x20\t]+(?=[^{SYMBOLS}\x20\t])"

# Phrases of page furniture; a short line that consists mostly of them is no content.
BOILERPLATE = [
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy", "enable javascript",
    "log in to", "next page", "previous page", "privacy policy", "read more", "share this", "sign up", "skip to content",
    "subscribe to", "terms of service", "terms of use",
]
BOILERPLATE_LENGTH = 80
# Marks that part the entries of a menu: a line fails with two of them, or with one if it is short.
NAVIGATION_MARKS = "|»›→•·"
NAVIGATION = r" [|»›→•·] .* [|»›→•·] |^.{1,60} [|»›→•·] .{1,60}$"
# Share of the words that a kept document may lose with its failing lines.
MOST_LOST = 0.3


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " ", -1), "")


def _symbols(text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five words that occur twice or more in ``words``."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    windows = lambda hashed: F.transform(starts, lambda start: F.xxhash64(*[F.get(hashed, start + i) for i in range(REPEAT_WINDOW)]))
    hashes = _let(F.transform(words, lambda word: F.xxhash64(word)), windows)

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))

        def repeated(rows: Column) -> Column:
            same = lambda row, other: F.coalesce(F.get(rows, other)["window"] == row["window"], F.lit(False))
            twice = F.filter(rows, lambda row, i: same(row, i - 1) | same(row, i + 1))
            places = F.sort_array(F.transform(twice, lambda row: row["at"]))
            return _let(places, lambda at: F.aggregate(
                F.transform(at, lambda place, i: F.least(F.coalesce(F.get(at, i + 1) - place, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW))),
                F.lit(0), lambda total, width: total + width,
            ))

        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(placed, repeated)).otherwise(0)

    return F.when(F.size(words) > REPEAT_WINDOW, _let(hashes, covered)).otherwise(0)


def failing_line(line: Column) -> Column:
    """Whether a line is decoration, shouting, navigation or boilerplate. Blank lines pass.

    Cheap tests come first, so that prose lines meet few regular expressions.
    """
    gaps = F.length(F.regexp_replace(line, r"[^\x20\x09]+", "")) + 1
    punctuation = line.rlike(f"[{SYMBOLS}]") & (10 * _symbols(F.regexp_replace(line, LEADING_MARK, "")) > 4 * gaps)
    shouting = (F.upper(line) == line) & (F.lower(line) != line) & (F.length(line) >= 20) | line.contains("!! ") & line.rlike(r"!!.*!!.*!!")
    separators = [line.contains(f" {mark} ") for mark in NAVIGATION_MARKS]
    navigation = reduce(Column.__or__, separators) & line.rlike(NAVIGATION)
    phrases = rf"(?i)\b(?:{'|'.join(BOILERPLATE)})\b"
    boilerplate = (F.length(line) <= BOILERPLATE_LENGTH) & line.rlike(phrases) & (2 * F.length(F.regexp_replace(line, phrases, "")) <= F.length(line))
    return punctuation | shouting | navigation | boilerplate


def judge_lines(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``quality``: counts, the cleaned text and the verdict.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one), ``n_repeat_words`` (words in repeated five-word windows), ``base_failed``
    (under 10 words, or over a fifth of them repeated), ``clean_text``, ``clean_words`` and
    ``kept``. A null text counts as empty: it fails, and its cleaned text is null.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    words = _words(text)
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    cleaned = F.array_join(F.filter(F.split(F.col(text_column), "\n", -1), lambda line: ~failing_line(line)), "\n")
    counted = F.struct(
        _symbols(text).cast("long").alias("n_symbols"),
        _let(lines, lambda lined: F.size(lined) - F.size(F.array_distinct(lined))).cast("long").alias("n_dup_lines"),
        _let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), _repeated_words(w).cast("long").alias("n_repeat_words"),
        )).alias("w"),
        _let(cleaned, lambda c: F.struct(c.alias("text"), F.size(_words(F.coalesce(c, F.lit("")))).cast("long").alias("n_words"))).alias("clean"),
    )

    def verdict(q: Column) -> Column:
        total, repeated = q["w"]["n_words"], q["w"]["n_repeat_words"]
        failed = (total < 10) | (100 * repeated > 20 * total)
        return F.struct(
            total.alias("n_words"), q["w"]["word_chars"], q["n_symbols"], q["n_dup_lines"], repeated.alias("n_repeat_words"),
            failed.alias("base_failed"), q["clean"]["text"].alias("clean_text"), q["clean"]["n_words"].alias("clean_words"),
            (~failed & (total - q["clean"]["n_words"] <= MOST_LOST * total)).alias("kept"),
        )

    return docs.withColumn("quality", _let(counted, verdict))
