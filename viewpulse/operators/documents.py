"""Search-index documents built from the keyed tables, and their type check.

Documents carry the event time as its stored text: the index reads epoch
seconds, epoch milliseconds and ISO times alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse import feeds
from viewpulse.functions.event_time import event_time
from viewpulse.functions.geo import geo_point
from viewpulse.operators.views import typed_view

# Index field type of every document field; fields not listed are keywords.
FIELD_TYPES = {
    "https": "boolean",
    "content_time": "float",
    "content_total_time": "float",
    "@time": "date",
    "geo": "geo_point",
}


def _typed_with_time(rows: DataFrame, feed: str, more: tuple[str, ...]) -> DataFrame:
    """Typed rows beside ``@time``, the stored time text (JSON null is null)."""
    return typed_view(rows, feed, F.expr("nullif(time_event, 'null')").alias("@time"), *more)


def behavior_documents(rows: DataFrame, *more: str) -> DataFrame:
    """One document per keyed row: the typed row without key, time as text named
    @time, then the columns ``more`` of the stored rows."""
    return _typed_with_time(rows, feeds.BEHAVIOR, more).select(
        F.col("key").alias("doc_id"), "session_id", "visitor_id",
        "@time", "type", "playerkey", "video_id",
        "https", "action", "content_time", "content_total_time", *more)


def demographic_documents(rows: DataFrame, *more: str, lat_first: bool = True) -> DataFrame:
    """One document per keyed row; ``type`` becomes ``type_event`` and the two
    coordinates one 'lat,lon' text named ``geo``.  The columns ``more`` follow."""
    lat, lon = ("loc1", "loc2") if lat_first else ("loc2", "loc1")
    return _typed_with_time(rows, feeds.DEMOGRAPHIC, more).select(
        F.col("key").alias("doc_id"), "session_id", "visitor_id", "@time",
        F.col("type").alias("type_event"), "playerkey", "video_id", "https", "browser", "os",
        "device", "host", geo_point(F.col(lat), F.col(lon)).alias("geo"),
        "country_name", "city", *more)


def _field_ok(name: str, c: Column) -> Column:
    kind = FIELD_TYPES.get(name, "keyword")
    if kind == "float":
        ok = ~F.isnan(c) & (F.abs(c) != float("inf"))
    elif kind == "date":
        ok = event_time(c).isNotNull()
    elif kind == "geo_point":
        parts = F.split(c, ",")
        lat, lon = parts[0].try_cast("double"), F.get(parts, 1).try_cast("double")
        ok = ((F.size(parts) == 2) & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))
    else:
        return F.lit(True)
    # A null field is always allowed.
    return c.isNull() | F.coalesce(ok, F.lit(False))


def first_refused(docs: DataFrame) -> Column:
    """Name of the first field, in document order, that the index would refuse."""
    refused = F.lit(None).cast("string")
    for name in reversed(docs.columns):
        refused = F.when(~_field_ok(name, F.col(f"`{name}`")), F.lit(name)).otherwise(refused)
    return refused


def conform(docs: DataFrame, feed: str) -> DataFrame:
    """feed, doc_id, accepted, the first field that the index would refuse, and
    the whole refused document as JSON."""
    refused = first_refused(docs)
    return docs.select(F.lit(feed).alias("feed"), "doc_id", refused.isNull().alias("accepted"), refused.alias("bad_field"),
                       F.when(refused.isNotNull(), F.to_json(F.struct(*docs.columns))).alias("document"))


DOCUMENTS = {feeds.BEHAVIOR: behavior_documents, feeds.DEMOGRAPHIC: demographic_documents}
