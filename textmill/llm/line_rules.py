"""Line-first cleaning with Spark's own functions.

Each line with a word is judged alone, by its punctuation, by signs of navigation and by
boilerplate phrases. Lines that fail are removed; a text that loses more than ``MAX_LOST`` of
the characters of its lines, or that fails one of the two rules on the whole text, is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in repeated windows
MAX_LOST = 0.3

#: Prose has a sentence that ends with one of these marks, perhaps inside quotes or brackets: Latin and
#: Chinese ones, then Arabic, Urdu, Devanagari, Armenian, Ethiopic, Burmese and Khmer ones.
SENTENCE_END = r"[.!?;:…。！？؟؛۔।॥։።၊။។][\"'”’»)\]]*([\x20\x09-\x0D]|$)"
#: Two marks of emphasis or three other signs in a row, glued to words again and again.
NOISE = r"([!?]{2,}|[#*$%&=~_+<>]{3,})[\x20\x09-\x0D].*([!?]{2,}|[#*$%&=~_+<>]{3,})"
#: Links or crumbs in a row.
NAVIGATION = r"[\x20\x09][|>»·•][\x20\x09].*[\x20\x09][|>»·•][\x20\x09]|^[\x20\x09]*[|>»·•][\x20\x09]|[\x20\x09][|>»·•][\x20\x09]*$"
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|(use|uses|accept) cookies"
    r"|enable javascript|lorem ipsum|sign (in|up) (to|for)|log in to|subscribe to our|share (this|on) (post|facebook|twitter)"
    r"|click here|skip to (main )?content|back to top|read more)\b"
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def line_passes(line: Column) -> Column:
    return line.rlike(SENTENCE_END) & ~line.rlike(NAVIGATION) & ~line.rlike(NOISE) & ~line.rlike(BOILERPLATE)


def word_list(text: Column) -> Column:
    """Runs of characters that are no ASCII blanks; no array entry for a text without any."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words stand in windows that occur twice or more, the first one included.

    Windows are sorted by hash with their places, so equal ones are neighbours; a text of n
    words takes n log n steps however often it repeats itself.
    """
    places = F.when(F.size(words) >= window, F.sequence(F.lit(0), F.size(words) - window)).otherwise(F.array().cast("array<int>"))
    keys = F.transform(places, lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(window))).alias("key"), i.alias("i")))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, j: F.least(F.lit(window), F.coalesce(F.get(at, j + 1) - x, F.lit(window))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    def twice(found: Column) -> Column:
        same = lambda x, other: F.coalesce(x["key"] == other["key"], F.lit(False))
        held = F.filter(found, lambda x, j: same(x, F.get(found, j - 1)) | same(x, F.get(found, j + 1)))
        return F.sort_array(F.transform(held, lambda x: x["i"]))

    return _let(F.sort_array(keys), lambda found: _let(twice(found), covered))


def judge_texts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Clean and judge every text of ``docs``; a row for each row, with its columns ``keep``.

    Adds ``quality``, a struct of ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words``, ``base_failed`` (under 50 words, or over half of them in repeated
    windows of three), ``clean_text`` and ``kept``. A null or empty text has no words and is
    rejected. A column of ``docs`` named ``quality`` gives way.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*(k for k in dict.fromkeys(keep) if k != "quality"), _once(F.struct(
        text.alias("text"), word_list(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("lines"))).alias("_parts"))
    parts = F.col("_parts")
    counted = rows.withColumn("_parts", _once(F.struct(
        parts["lines"].alias("lines"), F.filter(parts["lines"], line_passes).alias("good"),
        F.size(parts["words"]).cast("long").alias("n_words"),
        F.length(F.array_join(parts["words"], "")).cast("long").alias("word_chars"),
        F.regexp_count(parts["text"], F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        repeated_words(parts["words"]).alias("n_repeat_words"))))
    failed = (parts["n_words"] < MIN_WORDS) | (100 * parts["n_repeat_words"] > MAX_REPEATED * parts["n_words"])
    size = lambda lines: F.length(F.array_join(lines, ""))
    lost = size(parts["good"]) < (1 - MAX_LOST) * size(parts["lines"])
    return counted.withColumn("quality", F.struct(
        parts["n_words"], parts["word_chars"], parts["n_symbols"],
        (F.size(parts["lines"]) - F.size(F.array_distinct(parts["lines"]))).cast("long").alias("n_dup_lines"),
        parts["n_repeat_words"], failed.alias("base_failed"), F.array_join(parts["good"], "\n").alias("clean_text"),
        (~failed & ~lost).alias("kept"))).drop("_parts")


def _once(value: Column) -> Column:
    """A value that later steps read instead of computing it again for each use."""
    return F.explode(F.array(value))
