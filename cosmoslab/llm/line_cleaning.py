"""Line-first cleaning: drop lines that are no prose, then documents that lose too much.

All of it is column expressions; no row leaves the engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoslab.llm.common import SPACES, read_table

SYMBOLS = r"[#*$%&|<>]"

# What ends a sentence, with closing quotes and brackets after it.
SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*$"""
# Bars, arrows and bullets between the entries of a menu, and marks hung on words.
MENU_MARKS = r"(?<![|»›>•·#*$%&!])[|»›>•·#*$%&!]{2,}+(?=\s|$)|[|»›>•·](?=\s|$)"
BOILERPLATE = (r"(?i)lorem ipsum|all rights reserved|javascript|cookie policy|privacy policy|terms of (?:use|service)"
               r"|click here|sign up|log in|read more|share this|subscribe")

MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of the words
MAX_LOST = 50  # per cent of the words that may stand in dropped lines
SHORT_LINE = 10  # words up to which a line, such as a heading, needs no end of a sentence
NOTICE = 25  # words up to which a line with a boilerplate phrase is nothing else


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def _failed(line: Column) -> Column:
    """A line with words that is a menu, boilerplate, or long and without the end of a sentence."""
    words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    menu = F.regexp_count(line, F.lit(MENU_MARKS)) * 4 >= words
    unfinished = (words > SHORT_LINE) & ~F.right(F.rtrim(line), F.lit(4)).rlike(SENTENCE_END)
    return unfinished | ((words <= NOTICE) & line.rlike(BOILERPLATE)) | menu


def clean_lines(df: DataFrame, text: str = "text") -> DataFrame:
    """Add line-level measures, the cleaned text and a verdict to each row.

    New columns: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``
    (long), ``lost_words`` (long, words in lines that fail), ``clean_text`` (the
    other lines), ``base_failed`` and ``kept``. Repeated lines are lines with a
    word that equal an earlier one; repeated words stand in three-word windows
    that occur twice or more. A null text counts as empty and is not kept.
    """
    whole = F.coalesce(text, F.lit(""))
    words, lines, windows = F.col("_words"), F.col("_lines"), F.col("_windows")
    # Windows cut short by the end hold nulls and equal no other.
    window = F.transform(F.arrays_zip(words.alias("a"), F.slice(words, 2, F.size(words)).alias("b"),
                                      F.slice(words, 3, F.size(words)).alias("c")),
                         lambda w, i: F.struct(F.xxhash64(w).alias("h"), i.alias("at")))
    twin = F.filter(F.transform(windows, lambda w, i: F.when(w["h"] == F.get(windows, i + 1)["h"], F.array(
        w["at"], F.get(windows, i + 1)["at"]))), lambda w: w.isNotNull())
    repeated = F.array_distinct(F.flatten(F.transform(F.flatten(twin), lambda at: F.array(at, at + 1, at + 2))))
    with_word = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)),
        "n_dup_lines": F.size(F.col("_with_word")) - F.size(F.array_distinct("_with_word")),
        "n_repeat_words": F.size(repeated),
        "lost_words": F.size(_words(F.array_join(F.filter("_with_word", _failed), "\n"))),
    }
    return (df.withColumns({"_words": _words(whole), "_lines": F.split(whole, "\n")})
            .withColumns({"_windows": F.sort_array(window), "_with_word": with_word})
            .withColumns({name: value.cast("long") for name, value in count.items()})
            .withColumn("clean_text", F.when(F.col(text).isNotNull(), F.array_join(
                F.filter(lines, lambda line: ~_failed(line)), "\n")))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (100 * F.col("lost_words") <= MAX_LOST * F.col("n_words")))
            .drop("_words", "_lines", "_windows", "_with_word"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of line-first cleaning for every document."""
    return clean_lines(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_words")
