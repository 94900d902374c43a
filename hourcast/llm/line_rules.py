"""Line-first cleaning: drop bad lines, then reject documents that lose too much text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.work import whole_row

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_LOST_PERCENT = 30
REPEAT_WORDS = 5

# Phrases of page furniture in English, German, French and Spanish.
BOILERPLATE = (
    "all rights reserved|terms of (use|service)|privacy policy|cookie policy|use cookies|enable javascript|"
    "subscribe to our|sign up for|click here|skip to content|alle rechte vorbehalten|datenschutz|impressum|"
    "tous droits réservés|mentions légales|politique de confidentialité|todos los derechos reservados|"
    "política de privacidad|aviso legal"
)


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(tokens: Column, width: int = REPEAT_WORDS) -> Column:
    """Words covered by windows of ``width`` words that occur twice or more in ``tokens``."""
    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda at, i: F.coalesce(F.least(F.get(starts, i + 1) - at, F.lit(width)), F.lit(width))),
            F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated_starts(windows: Column) -> Column:
        same = F.transform(windows, lambda w, i: F.when(
            (F.get(windows, i - 1)["key"] == w["key"]) | (F.get(windows, i + 1)["key"] == w["key"]), w["at"]))
        return F.array_sort(F.filter(same, lambda at: at.isNotNull()))

    def from_keys(keys: Column) -> Column:
        pairs = F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at")))
        repeats = _named(F.sort_array(pairs), lambda windows: _named(repeated_starts(windows), covered))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0).cast("long")).otherwise(repeats)

    def from_codes(codes: Column) -> Column:
        window = F.transform(
            F.sequence(F.lit(0), F.size(codes) - width), lambda i: F.xxhash64(F.slice(codes, i + 1, width)))
        return F.when(F.size(codes) > width, _named(window, from_keys)).otherwise(F.lit(0).cast("long"))

    return _named(F.transform(tokens, lambda word: F.xxhash64(word)), from_codes)


def good_line(line: Column) -> Column:
    """Whether a line reads like running text; ``line`` has its ``text`` and its number of ``symbols``.

    Lines fail that are menus or noise (more than one symbol to 15 characters), shouting (runs of
    exclamation marks), page furniture (short, with a stock phrase), or long without any stop.
    """
    text, size = line["text"], F.length(line["text"])
    noise = line["symbols"] * 15 > size
    shouting = F.contains(text, F.lit("!!")) & (F.regexp_count(text, F.lit("!!")) * 15 > size)
    furniture = (size < 120) & F.lower(text).rlike(BOILERPLATE)
    return ~noise & ~shouting & ~furniture & ((size < 40) | text.rlike(r"[.!?…:;。！？]"))


def quality_report(docs: DataFrame) -> DataFrame:
    """Judge documents by their lines and by a few counts over the whole text.

    Returns one row per row of ``docs``: ``row`` (all its columns), ``n_words``, ``word_chars``
    (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that repeat an earlier
    one), ``n_repeat_words`` (words inside five-word windows that occur more than once),
    ``base_failed`` (under 10 words, or over 20 % repeated words), ``cleaned`` (the text without
    failing lines) and ``kept``. A document is kept if it passes the base rules and its failing
    lines hold at most 30 % of its characters. Null and blank texts have no words and fail.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(
        line.alias("text"), F.regexp_count(line, F.lit(SYMBOLS)).alias("symbols")))
    rows = docs.select(whole_row(docs)).select(
        "row", words(text).alias("tokens"), lines.alias("lines"))
    filled = F.filter("lines.text", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = rows.select(
        "row", F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.aggregate("lines.symbols", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_symbols"),
        _named(filled, lambda each: F.size(each) - F.size(F.array_distinct(each))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("tokens")).alias("n_repeat_words"),
        F.length(text).alias("n_chars"), F.filter("lines", good_line)["text"].alias("good"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.aggregate("good", F.size("good") - 1, lambda total, line: total + F.length(line))
    judged = counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (100 * (F.col("n_chars") - left) <= MAX_LOST_PERCENT * F.col("n_chars")))
    return judged.withColumn("cleaned", F.array_join("good", "\n")).drop("good", "n_chars")
