"""Latest record per key: the keyed tables' last-write-wins rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse import feeds


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep, per distinct ``keys``, the row that sorts first by ``order``.

    ``row_number() = 1`` plans as a partial WindowGroupLimit before the
    exchange, so each map task keeps only its best row per key before
    shuffling: a hot key costs one row per map task, not all its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def upsert(valid: DataFrame, feed: str, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Keyed table of a feed: per row key the texts of the last line by ``order``.

    Keys compare as exact text, so id pairs that build the same key collapse
    into one row; the event time plays no part, so late lines still win when
    they arrived last.
    """
    cols = ["key", *order, *feeds.columns(feed)]
    return latest_per_key(valid.select(*cols), ["key"], [F.desc(c) for c in order])
