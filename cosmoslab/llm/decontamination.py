"""Benchmark passages in a corpus, found by spaced seeds.

A mask picks some words of a window and ignores the others, so a passage is
found even where single words were replaced. The masked windows of the benchmark
are joined with those of the corpus; around each hit the whole passage is then
compared word by word. All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoslab.llm.common import read_table

# Offsets of the words that each mask reads, in windows of nine words.
SPAN = 9
MASKS = ((0, 1, 2, 5, 8), (0, 1, 4, 6, 8), (0, 3, 5, 7, 8))
# Windows of the benchmark that are broadcast at once, about 40 bytes each.
BLOCK = 300_000
MIN_SHARE = 0.6  # of a passage's words that a document must hold in order
LONG_RUN = 13  # words in a row that are enough, whatever their share of the passage
MIN_RUN = 6  # words that must agree for a stretch to count


def _words(text: Column) -> Column:
    """Hashes of the words in lower case, without punctuation."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """A row (*keep, at, seed) for each window and mask; ``at`` counts words from 0."""
    windows = F.arrays_zip(*(F.slice("words", k + 1, F.greatest(F.size("words") - (SPAN - 1), F.lit(0))).alias(f"w{k}")
                             for k in range(SPAN)))
    seeds = F.array(*(F.xxhash64(F.lit(i), *(F.col(f"window.w{k}") for k in mask)) for i, mask in enumerate(MASKS)))
    return (df.select(*keep, F.posexplode(windows).alias("at", "window"))
            .select(*keep, "at", F.explode(seeds).alias("seed")))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id") -> DataFrame:
    """(key, item, matched_words, item_words) for each document that holds a benchmark passage.

    A document holds a passage when 60 % of its words agree in order, in
    stretches that may be shifted against each other, or when 13 words in a row
    agree. Items with equal words
    count as one, named by the least id. Items of fewer than nine words, null
    and empty texts match nothing. Repeated rows of a key give one row.
    """
    items = (benchmark.select(F.col(item), _words(F.col("text")).alias("words"))
             .groupBy("words").agg(F.min(item).alias(item)).filter(F.size("words") >= SPAN))
    seeds = _seeds(items.withColumn("item_words", F.size("words")), [item, "item_words", "words"]).select(
        "seed", item, "item_words", F.col("at").alias("item_at"))
    blocks = -(-seeds.count() // BLOCK) or 1
    corpus = _seeds(docs.select(key, _words(F.col(text)).alias("words")), [key, "words"])
    hits = None
    for b in range(blocks):
        part = seeds.filter(F.pmod(F.xxhash64("seed", item, "item_at"), F.lit(blocks)) == b)
        found = corpus.join(F.broadcast(part), "seed").select(key, item, "item_words", "words", (
            F.col("at") - F.col("item_at")).alias("shift"))
        hits = found if hits is None else hits.unionByName(found)
    start = F.greatest(F.col("shift"), F.lit(0))
    stretch = F.slice("words", start + 1, F.greatest(F.col("item_words") + F.col("shift") - start, F.lit(0)))
    stretches = (hits.select(key, item, "shift", stretch.alias("stretch")).groupBy(key, item, "shift", "stretch").agg(F.count("*").alias("n")))
    offset = F.greatest(-F.col("shift"), F.lit(0))
    marks = F.array_join(F.transform(F.arrays_zip(F.col("stretch").alias("a"), F.slice("words", offset + 1, F.greatest(
        F.size("stretch"), F.lit(0))).alias("b")), lambda p: F.when(p["a"] == p["b"], "+").otherwise("-")), "")
    agree = F.length(F.replace(F.col("marks"), F.lit("-"), F.lit("")))
    return (stretches.join(items, item).select(key, item, F.size("words").alias("item_words"), marks.alias("marks"))
            .select(key, item, "item_words", agree.alias("agree"), F.col("marks").contains("+" * LONG_RUN).alias("long_run"))
            .filter(F.col("agree") >= MIN_RUN).groupBy(key, item)
            .agg(F.first("item_words").alias("item_words"), F.sum("agree").alias("matched_words"), F.max("long_run").alias("long_run"))
            .filter((F.col("matched_words") >= MIN_SHARE * F.col("item_words")) | F.col("long_run"))
            .select(key, item, F.least("matched_words", "item_words").cast("long").alias("matched_words"),
                    F.col("item_words").cast("long").alias("item_words")))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage's item."""
    return benchmark_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
