"""Benchmark passages in a corpus, found through a positional inverted index.

Every window of consecutive benchmark words is looked up by its rarest word.
That word's postings, shifted by its place in the window, give the places where
the window may lie; there the other words are compared at their own offsets.
Frequent words are never looked up, and texts do not move between machines:
blocks of windows of a bounded size are sent to them, one after the other.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.batches import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"     # ASCII characters that are neither digits nor letters
BLOCK = 1_000_000                                # benchmark words that are looked up at once


def split_words(text: Column) -> Column:
    """Words with A-Z lower-cased.  The first and last may be empty, where the
    text begins or ends between words; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    low = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.split(low, BETWEEN, -1)


def _benchmark_terms(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """One row per item word: the item, its words without empty ends, and the place."""
    words = benchmark.select(F.col(item).cast("string").alias("item"), split_words(F.col(text)).alias("terms"))
    words = words.select("item", F.array_remove("terms", "").alias("terms")).distinct()
    return words.select("item", "terms", F.posexplode("terms").alias("place", "term"))


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 2, key: str = "doc_id",
                  text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark windows in every whole text.

    A window is ``window`` consecutive words of an item, or a shorter item as
    a whole.  Returns the key, ``n_words``, ``hits`` (places of the words
    inside matches, from 0), ``items`` (ids of the items with matching
    windows, as text, in order) and ``near_items``: those with a window of whose
    words the two rarest that the corpus has lie as far apart as in the item,
    give or take ``slack`` words.  Null texts and null item ids give no words and no matches.  Rows
    that share a key are reported as one, with the longest one's words.
    """
    terms = stored(_benchmark_terms(benchmark.where(F.col(item).isNotNull()), item, item_text), "benchmark-terms")
    blocks = max(1, -(-terms.count() // BLOCK))
    block = lambda df, by, b: F.broadcast(df.where(F.pmod(F.xxhash64(by), F.lit(blocks)) == b))

    # How often the corpus has each benchmark word.
    vocabulary = terms.select("term").distinct()
    spoken = docs.select(F.explode(split_words(F.col(text))).alias("term"))
    counts = _union(spoken.join(block(vocabulary, "term", b), "term").groupBy("term").count() for b in range(blocks))
    following = (Window.partitionBy("item", "terms").orderBy("place").rowsBetween(0, window - 1))
    windows = (terms.join(counts, "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
               .withColumn("rare", F.array_sort(F.collect_list(F.struct("count", "place", "term")).over(following)))
               .where(f"place <= size(terms) - least({window}, size(terms))")
               .withColumns({"n": F.size("rare"), "rare": F.expr("filter(rare, r -> r.count > 0)")}).where("size(rare) > 0")
               .selectExpr("item", "rare[0].term AS term", "rare[0].place - place AS before", "n",
                           "slice(terms, place + 1, n) AS phrase",
                           "coalesce(get(rare, 1), rare[0]).term AS other",
                           "coalesce(get(rare, 1), rare[0]).place - rare[0].place AS apart"))
    windows = stored(windows, "benchmark-windows") if blocks > 1 else windows
    # An empty term of no item meets the end mark of every document and so keeps it in the result.
    mark = docs.sparkSession.range(1).select(F.lit("").alias("term"))
    looked_up = [block(windows, "phrase", b) for b in range(blocks)]
    looked_up[0] = F.broadcast(looked_up[0].unionByName(mark, allowMissingColumns=True))

    rows = docs.select(F.col(key).alias("key"), split_words(F.col(text)).alias("words")).selectExpr(
        "key", "words", "int(words[0] = '') AS skipped",
        "size(words) - int(words[0] = '') - int(size(words) > 1 AND element_at(words, -1) = '') AS n_words")
    postings = rows.select("key", "words", "skipped", "n_words",
                           F.posexplode(F.concat("words", F.array(F.lit("")))).alias("at", "term"))
    # The lists of a window's other words, shifted by their offsets, are met inside the document.
    postings = postings.where("term != '' OR at = size(words)")
    found = (_union(postings.join(some, "term") for some in looked_up).selectExpr(
        "key", "n_words", "item", "at - before - skipped AS start", "n",
        "at >= before AND slice(words, greatest(at - before, 0) + 1, n) = phrase AS whole",
        f"""array_contains(slice(words, greatest(at + apart - {slack}, 0) + 1,
              greatest(at + apart + {slack} + 1, 0) - greatest(at + apart - {slack}, 0)), other) AS close""")
        .where("item IS NULL OR whole OR close"))
    return (found.groupBy("key").agg(
        F.max("n_words").alias("n_words"),
        F.collect_set(F.when(F.col("whole"), F.struct("start", "n"))).alias("hits"),
        F.array_sort(F.collect_set(F.when(F.col("whole"), F.col("item")))).alias("items"),
        F.array_sort(F.collect_set("item")).alias("near_items"))
        .withColumn("hits", F.expr("array_sort(array_distinct(flatten(transform(hits, "
                                   "h -> sequence(h.start, h.start + h.n - 1)))))"))
        .withColumnRenamed("key", key))
