"""Bounded samples of labelled documents, for models that are fitted on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """True for the third of the documents that no model may learn from."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def stretch(text: Column, seed: Column, max_chars: int) -> Column:
    """``max_chars`` consecutive characters of a text, from a place drawn by ``seed``; a shorter text is kept whole."""
    start = F.pmod(seed, F.greatest(F.length(text) - max_chars, F.lit(0)) + 1).cast("int")
    return F.substring(text, start + 1, F.lit(max_chars))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                   max_chars: int, key: str = "doc_id", text: str = "text") -> tuple[pa.Array, pa.Array]:
    """Texts and 0/1 labels of at most ``per_class`` documents of each class.

    Documents are drawn by a hash of their key.  Of a longer text, a stretch of
    ``max_chars`` characters is learned from, whose place the hash decides.
    Those without a text or a label are left out.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("key IS NOT NULL")
    drawn = [known.where(F.col("label") == c).orderBy(F.xxhash64("key"), "key").limit(per_class) for c in (0, 1)]
    drawn = drawn[0].unionByName(drawn[1])                    # at most 2 * per_class ids
    rows = (docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
            .where("text != ''").join(F.broadcast(drawn), "key")
            .select(stretch(F.col("text"), F.xxhash64("key"), max_chars).alias("text"), "label").toArrow())
    return rows["text"].combine_chunks(), rows["label"].combine_chunks()


def sampled_texts(docs: DataFrame, count: int, max_chars: int, key: str = "doc_id", text: str = "text") -> list[str]:
    """The first ``max_chars`` characters of ``count`` documents drawn by a hash
    of their key, without null and empty texts."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    drawn = rows.select("key").where("key IS NOT NULL").orderBy(F.xxhash64("key"), "key").limit(count)
    return (rows.where("text != ''").join(F.broadcast(drawn), "key", "left_semi")
            .select(F.substring("text", 1, max_chars).alias("text")).toArrow()["text"].to_pylist())
