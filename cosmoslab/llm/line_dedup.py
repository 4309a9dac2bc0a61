"""Repeated lines of a corpus, equal or within few edits, by a segment-partition join.

A line is cut into one segment more than the edits allowed, so a line within
that distance holds at least one segment unchanged, near its old place. Lines are
indexed by length, segment number and segment; longer or equal lines look up the
few substrings that could be that segment. Matches whose frequent characters agree
in number are confirmed by the banded edit distance. Longer lines may differ by more
edits in one place: they are compared with the earliest line that begins or ends alike.
All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoslab.llm.common import read_table, stored

EDITS = 2
WORDS = 1 << 18  # of 64 bits, in the table that picks out lines by their ids
MOST_EDITS = 12  # of longer lines, about one replaced word
END = 40  # characters at either end by which longer lines with more edits are found
MIN_CHARS = 20  # of lines that are compared by edits; shorter ones must be equal


# (segment number, how much shorter the indexed line is, shift of the segment's place). Of two equally long
# lines, one gains a character before it loses one, so the other finds its segments in place or to the right.
INDEXED = [(number, 0, 0) for number in range(EDITS + 1)]
PROBED = [(number, shorter, shift) for shorter in range(EDITS + 1) for number in range(EDITS + 1)
          for shift in range(max(-number, shorter - EDITS + number), min(number, shorter + EDITS - number) + 1)
          if shorter or shift >= 0]

# Frequent characters whose counts two similar lines must nearly share.
COUNTED = "etaoinsrhldcumg "


def _keys(lines: DataFrame, places: list[tuple[int, int, int]]) -> DataFrame:
    """A row (line_id, counts, key) for each of ``places`` in each line; the last segments of a line take its remainder."""
    place = F.explode(F.array(*(F.struct(*(F.lit(x).alias(c) for x, c in zip(p, ("number", "shorter", "shift"))))
                                for p in places)))
    rows = lines.select("line_id", "counts", "code", "length", place.alias("place")).select(
        "line_id", "counts", "code", "place.number", "place.shift", (F.col("length") - F.col("place.shorter")).alias("length"))
    size, rest = F.floor(F.col("length") / (EDITS + 1)).cast("int"), F.col("length") % (EDITS + 1)
    longer = rest + F.col("number") - (EDITS + 1)  # segments in front that are one character longer, if any
    start = size * F.col("number") + F.greatest(longer, F.lit(0)) + 1 + F.col("shift")
    segment = F.substring("code", start * 4 - 3, (size + F.when(longer >= 0, 1).otherwise(0)) * 4)
    return rows.select("line_id", "counts", F.xxhash64("number", "length", segment).alias("key"))


def _counts(line: Column) -> Column:
    """Counts of the ``COUNTED`` characters, four bits of each."""
    packed = F.lit(0).cast("long")
    for i, character in enumerate(COUNTED):
        count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(character), F.lit("")))
        packed = packed.bitwiseOR(F.shiftleft(count.bitwiseAND(15).cast("long"), 4 * i))
    return packed


def _counts_agree(a: str, b: str) -> Column:
    """True for all lines within ``EDITS`` edits: an edit changes two counts by one at most."""
    count = [[F.shiftrightunsigned(c, 4 * i).bitwiseAND(15) for c in (a, b)] for i in range(len(COUNTED))]
    apart = [(x - y).bitwiseAND(15) for x, y in count]
    apart = [F.least(d, 16 - d) for d in apart]  # at least, since only the last four bits are known
    return sum(apart[1:], apart[0]) <= 2 * EDITS


def _likely(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``line_id`` is in ``wanted``, and some others.

    A table of bits tells, of at most ``WORDS`` rows whatever the input, so that it can go to all
    tasks. It spares the join that follows the shuffle of most rows. If very many lines are
    wanted it lets more through.
    """
    word = F.pmod(F.shiftrightunsigned("line_id", 6), F.lit(WORDS)).alias("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("line_id").bitwiseAND(63).cast("int"))
    bits = wanted.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    return (rows.withColumn("word", word).join(F.broadcast(bits), "word")
            .filter(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits"))


def _segment_pairs(lines: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``line_id`` that share a segment of lines within ``EDITS`` edits."""
    # Four bytes a character, so that segments are cut without counting characters.
    counted = lines.filter(F.length("line") >= MIN_CHARS).withColumn("code", F.encode("line", "UTF-32")).withColumn(
        "length", (F.octet_length("code") / 4).cast("int"))
    index = _keys(counted, INDEXED).select("key", F.col("line_id").alias("a"), F.col("counts").alias("a_counts"))
    probes = _keys(counted, PROBED).select(F.col("key").alias("probe"), F.col("line_id").alias("b"),
                                           F.col("counts").alias("b_counts"))
    same = (F.col("key") == F.col("probe")) & (F.col("a") != F.col("b")) & _counts_agree("a_counts", "b_counts")
    return index.join(probes, same).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _end_pairs(lines: DataFrame) -> DataFrame:
    """(a, b): each long line b with the earliest one that has the same first or last ``END`` characters.

    One replaced word leaves one of both ends as it was. A beginning that very many
    lines share gives one pair for each of them.
    """
    end = F.explode(F.array(F.xxhash64(F.lit(0), F.left("line", F.lit(END))), F.xxhash64(F.lit(1), F.right("line", F.lit(END)))))
    ends = lines.filter(F.length("line") >= 2 * END).select("line_id", "first", end.alias("end"))
    earliest = ends.groupBy("end").agg(F.min(F.struct("first", "line_id")).alias("e"), F.count("*").alias("n")).filter("n > 1")
    return (ends.select("line_id", "end").join(earliest.select("end", F.col("e.line_id").alias("a")), "end")
            .filter("a <> line_id").select("a", F.col("line_id").alias("b")).distinct())


def similar_lines(lines: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``line_id`` whose lines are similar, from rows of distinct (line_id, line, first, counts).

    These are lines within ``EDITS`` edits, and long ones that a tenth of their length in edits,
    ``MOST_EDITS`` at most, parts from the earliest line, by ``first``, that begins or ends like them.
    """
    pairs = stored(_segment_pairs(lines).withColumn("part", F.lit(0)).unionByName(
        _end_pairs(lines).withColumn("part", F.lit(1))), "line-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct()
    texts = _likely(lines.select("line_id", "line"), wanted).join(wanted, "line_id", "left_semi")
    a, b = (texts.select(F.col("line_id").alias(c), F.col("line").alias(f"{c}_line")) for c in "ab")
    most = F.greatest(F.lit(EDITS), F.col("part") * F.least(F.lit(MOST_EDITS), F.floor(F.length("b_line") / 10))).cast("int")
    return (pairs.join(a, "a").join(b, "b")
            .filter(F.call_function("levenshtein", F.col("a_line"), F.col("b_line"), most) >= 0).select("a", "b").distinct())


def _numbered_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, at, line) for each line with a word; ``at`` counts all lines from 0."""
    return docs.select(key, F.posexplode(F.split(text, "\n")).alias("at", "line")).filter(
        F.col("line").rlike(r"[^\x20\x09-\x0D]"))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, repeated) for each document with repeated lines: their numbers from 0, in order.

    A line is repeated when an earlier line, by key and number, equals it or, from
    20 characters on, differs by two edits at most. From 80 characters on, a tenth of its
    length in edits, 12 at most, may also part it from the earliest line that has the same
    first or last 40 characters. The first one is not repeated. Lines
    without a word, and null texts, never are. Rows that repeat a key count as one
    document; a null key comes first.
    """
    lines = _numbered_lines(docs, key, text).withColumns(
        {"line_id": F.xxhash64("line"), "check": F.xxhash64(F.lit(1), "line")})
    distinct = stored(lines.groupBy("line_id", "check").agg(
        F.min(F.struct(key, "at")).alias("first"), F.count("*").alias("n"), F.first("line").alias("line")).withColumn(
            "counts", _counts(F.col("line"))), "lines")
    pairs = similar_lines(distinct.select("line_id", "line", "first", "counts"))
    firsts = distinct.select("line_id", "first")
    later = (pairs.join(firsts.select(F.col("line_id").alias("a"), F.col("first").alias("a_first")), "a")
             .join(firsts.select(F.col("line_id").alias("b"), F.col("first").alias("b_first")), "b")
             .select(F.when(F.col("a_first") > F.col("b_first"), F.col("a")).otherwise(F.col("b")).alias("line_id"))
             .distinct().withColumn("later", F.lit(True)))
    known = (distinct.select("line_id", "check", "first", "n").join(later, "line_id", "left")
             .filter("n > 1 or later").select("line_id", "check", F.when(F.col("later").isNull(), F.col("first")).alias("kept")))
    return (lines.select(key, "at", "line_id", "check").join(known, ["line_id", "check"])
            .filter(~F.struct(key, "at").eqNullSafe(F.col("kept")))
            .groupBy(key).agg(F.sort_array(F.collect_set("at")).alias("repeated")))


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; other columns stay as they are.

    A document of repeated lines alone is left whole: it is a copy, which
    document deduplication judges, and no document disappears here.
    """
    found = repeated_lines(docs, key, text).select(F.col(key).alias("_key"), F.col("repeated").alias("_repeated"))
    rest = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_repeated", i))
    shorter = F.array_join(rest, "\n")
    return (docs.join(found, F.col(key).eqNullSafe(F.col("_key")), "left")
            .withColumn(text, F.when(F.col("_repeated").isNotNull() & shorter.rlike(r"[^\x20\x09-\x0D]"), shorter)
                        .otherwise(F.col(text))).select(docs.columns))


def document_line_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of lines with words, and the numbers of its repeated lines."""
    docs = read_table(spark, root, "documents")
    lines = F.size(F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    counts = docs.select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(lines).cast("long").alias("n_lines"))
    return counts.join(repeated_lines(docs), "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated_lines"))
