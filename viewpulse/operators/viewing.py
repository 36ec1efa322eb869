"""Viewing behaviour: where sessions stop, time watched, peaks, shared audiences
and visitors who seem to be in two places.

A session here is one (video, visitor, session) text triple.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.geo import usable
from viewpulse.operators.analytics import event_day, finite, top_k
from viewpulse.operators.upsert import latest_per_key

SESSION = ["video_id", "visitor_id", "session_id"]
EARTH_RADIUS_KM = 6371.0


def consecutive(rows: DataFrame, group: list[str], values: list[str], bucket_seconds: int = 3600) -> DataFrame:
    """Each row of a group beside its successor by (time_event, key).

    Columns: ``group``, ``row`` and ``next``, both structs of time_event, key
    and ``values``; ``next`` is null for a group's last row.  Rows are paired
    inside time buckets first, so a busy group is spread over many tasks; the
    last row of a bucket then meets the first row of the next one.
    """
    b = rows.select(*group, F.floor(F.col("time_event") / bucket_seconds).alias("_bucket"),
                    F.struct("time_event", "key", *values).alias("row"))
    w = Window.partitionBy(*group, "_bucket").orderBy("row")
    paired = b.select("*", F.lead("row").over(w).alias("next"), F.row_number().over(w).alias("_pos"))
    ends = paired.where((F.col("_pos") == 1) | F.col("next").isNull()).groupBy(*group, "_bucket").agg(
        F.min("row").alias("_head"), F.max("row").alias("row"))
    across = ends.withColumn("next", F.lead("_head").over(Window.partitionBy(*group).orderBy("_bucket")))
    return (paired.where(F.col("next").isNotNull()).select(*group, "row", "next")
            .unionByName(across.select(*group, "row", "next")))


def session_drop_off(behavior: DataFrame) -> DataFrame:
    """Sessions per video and tenth of the content length at which they stop.

    A session stops at its latest row, even if an earlier one was further on.
    Bucket 10 is the end of the content or beyond; live streams have no length
    and drop out.
    """
    position, length = F.col("content_time").cast("double"), F.col("content_total_time").cast("double")
    b = behavior.where(F.col("time_event").isNotNull() & finite(position) & (position >= 0)
                       & finite(length) & (length > 0))
    last = latest_per_key(b, SESSION, [F.desc("time_event"), F.desc("key")])
    bucket = F.least(F.floor(position / length * 10), F.lit(10)).cast("int")
    counts = last.groupBy("video_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_sessions"))
    return counts.withColumn("share", F.col("n_sessions") / F.sum("n_sessions").over(Window.partitionBy("video_id")))


def daily_watch_time(behavior: DataFrame) -> DataFrame:
    """Seconds watched and visitors per UTC day and video.

    Between two rows of a session the time watched is the smaller of the time
    passed and the advance in position, so neither pauses nor skips count.
    """
    position = F.col("content_time").cast("double")
    b = behavior.where(F.col("time_event").isNotNull() & finite(position) & (position >= 0))
    pairs = consecutive(b.withColumn("content_time", position), SESSION, ["content_time"])
    passed = F.col("next.time_event").cast("bigint") - F.col("row.time_event")
    advance = F.col("next.content_time") - F.col("row.content_time")
    watched = F.when(advance > 0, F.least(passed.cast("double"), advance)).otherwise(0.0)
    per_visitor = pairs.groupBy(event_day(F.col("row.time_event")).alias("day"), "video_id", "visitor_id").agg(
        F.sum(watched).alias("_watched"))
    return per_visitor.groupBy("day", "video_id").agg(
        F.sum("_watched").alias("watch_seconds"), F.count(F.lit(1)).alias("n_visitors"))


def retention_curve(behavior: DataFrame, part_seconds: int = 10) -> DataFrame:
    """Sessions per video that played each part of ``part_seconds`` of its content.

    From a row of a session to the next, the content between their positions
    was played if the position advanced at no more than double speed, give or
    take a second; anything else is a skip.  ``share`` is of all sessions of
    the video, those that played nothing included.
    """
    position, length = F.col("content_time").cast("double"), F.col("content_total_time").cast("double")
    b = behavior.where(F.col("time_event").isNotNull() & finite(length) & (length > 0)
                       & finite(position) & position.between(0, length))
    pairs = consecutive(b.withColumn("content_time", position), SESSION, ["content_time"])
    start, end = F.col("row.content_time"), F.col("next.content_time")
    passed = F.col("next.time_event").cast("bigint") - F.col("row.time_event")
    played = pairs.where((end > start) & (end - start <= 2 * (passed + 1)))
    first, last = F.floor(start / part_seconds), F.ceil(end / part_seconds) - 1
    parts = played.select(*SESSION, F.explode(F.sequence(first, last)).alias("part")).distinct()
    counts = parts.groupBy("video_id", (F.col("part") * part_seconds).cast("int").alias("part_start")).agg(
        F.count(F.lit(1)).alias("n_sessions"))
    sessions = b.select(*SESSION).distinct().groupBy("video_id").agg(F.count(F.lit(1)).alias("_all"))
    return counts.join(sessions, "video_id").select(
        "video_id", "part_start", "n_sessions", (F.col("n_sessions") / F.col("_all")).alias("share"))


def peak_concurrent_sessions(behavior: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """The most sessions open in one second per video, and the first such second.

    A longer gap than ``max_gap_seconds`` closes a session until its next row.
    Rows shrink to distinct seconds of a session, then to changes per second
    of a video, so the running count grows with the time covered, not with
    the rows.
    """
    seconds = behavior.where(F.col("time_event").isNotNull()).select(*SESSION, "time_event").distinct()
    # Times are whole seconds; half a second more keeps a gap of exactly the limit inside.
    gap = f"{max_gap_seconds * 1000 + 500} milliseconds"
    stretches = seconds.groupBy(*SESSION, F.session_window(F.timestamp_seconds("time_event"), gap)).agg(
        F.min("time_event").cast("bigint").alias("_from"), F.max("time_event").cast("bigint").alias("_to"))
    changes = stretches.select("video_id", F.inline(F.array(
        F.struct(F.col("_from").alias("second"), F.lit(1).alias("change")),
        F.struct((F.col("_to") + 1).alias("second"), F.lit(-1).alias("change")))))
    per_second = changes.groupBy("video_id", "second").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("video_id").orderBy("second"))
    peak = F.max(F.struct(F.col("open"), (-F.col("second")).alias("before")))
    return per_second.withColumn("open", running).groupBy("video_id").agg(peak.alias("_p")).select(
        "video_id", F.col("_p.open").alias("peak_sessions"), F.timestamp_seconds(-F.col("_p.before")).alias("peak_time"))


def also_watched(behavior: DataFrame, k: int = 10) -> DataFrame:
    """For each video the ``k`` others with the most similar audience.

    Similarity is the number of shared visitors over the number who watched
    either.  Unknown visitors and videos (the text 'null') are left out.  The
    pairs grow with the square of the videos one visitor watched, never with
    the visitors of a video.
    """
    seen = behavior.where((F.col("visitor_id") != "null") & (F.col("video_id") != "null")).select(
        "visitor_id", "video_id").distinct()
    audience = seen.groupBy("video_id").agg(F.count(F.lit(1)).alias("n"))
    a = seen.withColumnRenamed("video_id", "a")
    b = seen.withColumnRenamed("video_id", "b")
    shared = a.join(b, "visitor_id").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_shared"))
    sized = (shared.join(audience.select(F.col("video_id").alias("a"), F.col("n").alias("n_a")), "a")
             .join(audience.select(F.col("video_id").alias("b"), F.col("n").alias("n_b")), "b"))
    similarity = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    both = sized.select("n_shared", similarity.alias("similarity"), F.inline(F.array(
        F.struct(F.col("a").alias("video_id"), F.col("b").alias("other_video_id")),
        F.struct(F.col("b").alias("video_id"), F.col("a").alias("other_video_id")))))
    ranked = top_k(both, ["video_id"], [F.desc("similarity"), F.asc("other_video_id")], k, "position")
    return ranked.select("video_id", F.col("position").cast("int"), "other_video_id", "n_shared", "similarity")


def impossible_travel(demographic: DataFrame, min_km: float = 100.0, max_km_per_hour: float = 1000.0) -> DataFrame:
    """Consecutive rows of a visitor too far apart for the time between them.

    A pair is reported from ``min_km`` on, when the great-circle distance is
    more than ``max_km_per_hour`` allows.  Unknown visitors (the text 'null')
    and rows without a usable place or time are left out.
    """
    d = demographic.where(F.col("time_event").isNotNull() & usable(F.col("loc1"), F.col("loc2"))
                          & (F.col("visitor_id") != "null"))
    pairs = consecutive(d, ["visitor_id"], ["loc1", "loc2", "country_name"]).where(F.col("next").isNotNull())
    lat1, lat2 = (F.radians(F.col(f"{r}.loc1").cast("double")) for r in ("row", "next"))
    lon1, lon2 = (F.radians(F.col(f"{r}.loc2").cast("double")) for r in ("row", "next"))
    h = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    km = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
    found = pairs.select(
        "visitor_id", F.col("row.key").alias("from_key"), F.col("next.key").alias("to_key"),
        F.col("row.country_name").alias("from_country"), F.col("next.country_name").alias("to_country"),
        km.alias("distance_km"),
        (F.col("next.time_event").cast("bigint") - F.col("row.time_event")).alias("elapsed_seconds"))
    return found.where((F.col("distance_km") >= min_km)
                       & (F.col("distance_km") * 3600 > F.col("elapsed_seconds") * max_km_per_hour))
