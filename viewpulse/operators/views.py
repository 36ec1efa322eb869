"""Typed views over keyed rows of stored texts.

The canonical views type each column by the feed's field specification; the
narrow views drop columns the visitor join does not use; the numeric views
read ids as 64-bit integers and event time as a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse import feeds
from viewpulse.functions.casts import to_bigint, typed
from viewpulse.functions.event_time import event_time

NARROW_DROPS = {
    feeds.BEHAVIOR: ("time_event",),
    feeds.DEMOGRAPHIC: ("time_event", "device", "loc2"),
}


def typed_view(rows: DataFrame, feed: str, *more: Column) -> DataFrame:
    """key plus every stored column cast by its typed rule, then ``more`` columns of the stored rows."""
    return rows.select(
        "key", *[typed(F.col(c), t).alias(c) for c, t in feeds.typed_schema(feed)[1:]], *more
    )


def narrow_view(rows: DataFrame, feed: str) -> DataFrame:
    return typed_view(rows, feed).drop(*NARROW_DROPS[feed])


def numeric_view(rows: DataFrame, feed: str) -> DataFrame:
    """Typed view with BIGINT ids and TIMESTAMP event time.

    Demographic coordinates stay as their stored text.  Every column is bound
    by name to the stored column of the same name.
    """
    out = []
    for c, t in feeds.typed_schema(feed):
        if c == "key":
            out.append(F.col("key"))
        elif c in ("session_id", "visitor_id"):
            out.append(to_bigint(F.col(c)).alias(c))
        elif c == "time_event":
            out.append(event_time(F.col(c)).alias(c))
        elif c in ("loc1", "loc2"):
            out.append(F.col(c))
        else:
            out.append(typed(F.col(c), t).alias(c))
    return rows.select(*out)
