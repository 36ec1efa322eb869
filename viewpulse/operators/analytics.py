"""Dashboard analytics over current behavior and demographic rows.

Every summary is a grouping with partial (map-side) aggregation, so a hot
video, player or channel shrinks to one row per map task before the shuffle.
Distinct counts first reduce to the distinct (group, id) pairs, which is what
Spark's distinct aggregation plans as well.  Ranked outputs use
``row_number() <= k``, planned as a partial WindowGroupLimit before the
exchange.  No step collects a group into one task or onto the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Dashboard facets of each feed, as column names.
BEHAVIOR_FACETS = ("action", "video_id", "playerkey", "type", "https")
DEMOGRAPHIC_FACETS = ("browser", "os", "device", "host", "country_name", "city")


def event_ts(time_event: Column) -> Column:
    """UTC timestamp of an epoch-seconds INT time_event."""
    return F.timestamp_seconds(time_event.cast("bigint"))


def event_day(time_event: Column) -> Column:
    """UTC date of an epoch-seconds time_event, whatever the session zone."""
    return F.date_from_unix_date(F.floor(time_event / 86400).cast("int"))


_UNIT_SECONDS = {"minute": 60, "hour": 3600, "day": 86400}


def event_bucket(time_event: Column, unit: str) -> Column:
    """Start of the UTC minute, hour or day of an epoch-seconds time_event."""
    n = _UNIT_SECONDS[unit]
    return F.timestamp_seconds(F.floor(time_event / n) * n)


def finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))


def not_nan(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def top_k(counts: DataFrame, group: list[str], order: list[Column], k: int,
          rank_name: str = "rank") -> DataFrame:
    """Keep ranks 1..k within each group, ranks as int."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (counts.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= k))


def filter_events(behavior: DataFrame, actions: list[str], start: int, end: int) -> DataFrame:
    """Rows whose action is one of ``actions`` exactly and start <= time_event < end.

    Plain predicates on columns, so when the rows come from stored Parquet the
    range and the action list are pushed into the scan.
    """
    return behavior.where(F.col("action").isin(*actions)
                          & (F.col("time_event") >= start) & (F.col("time_event") < end))


def facet_counts(behavior: DataFrame, demographic: DataFrame) -> DataFrame:
    """Rows per facet and value, every facet of both feeds in one result.

    Each side is unpivoted to (facet, value) and counted in one grouping, so
    every facet of a feed comes from a single scan.
    """
    def side(df: DataFrame, facets: tuple[str, ...]) -> DataFrame:
        pairs = F.array(*[
            F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value"))
            for f in facets
        ])
        return df.select(F.inline(pairs))

    both = side(behavior, BEHAVIOR_FACETS).unionByName(side(demographic, DEMOGRAPHIC_FACETS))
    return both.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("n"))


def top_values(behavior: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent videos per content type; ties by video_id ascending."""
    counts = behavior.groupBy("type", "video_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k(counts, ["type"], [F.desc("n"), F.asc("video_id")], k)
    return ranked.select("type", F.col("rank").cast("int"), "video_id", "n")


def unique_audience(behavior: DataFrame) -> DataFrame:
    """Distinct visitors, distinct (visitor, session) pairs and rows per player."""
    sessions = behavior.groupBy("playerkey", "visitor_id", "session_id").agg(
        F.count(F.lit(1)).alias("_n"))
    return sessions.groupBy("playerkey").agg(
        F.count_distinct("visitor_id").alias("n_visitors"),
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("_n").cast("bigint").alias("n_rows"),
    )


def time_histogram(behavior: DataFrame, unit: str = "hour") -> DataFrame:
    """Rows per UTC event-time bucket and action; empty buckets are absent."""
    b = behavior.where(F.col("time_event").isNotNull())
    start = event_bucket(F.col("time_event"), unit)
    return b.groupBy(start.alias(f"{unit}_start"), "action").agg(F.count(F.lit(1)).alias("n"))


def geo_grid(demographic: DataFrame, degrees: float = 1.0) -> DataFrame:
    """Rows and distinct visitors per latitude/longitude cell of ``degrees``."""
    from viewpulse.functions.geo import usable

    d = demographic.where(usable(F.col("loc1"), F.col("loc2")))
    lat = F.floor(F.col("loc1") / F.lit(degrees)).cast("int")
    lon = F.floor(F.col("loc2") / F.lit(degrees)).cast("int")
    return d.groupBy(lat.alias("lat_cell"), lon.alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("visitor_id").alias("n_visitors"),
    )


def playback_stats(behavior: DataFrame) -> DataFrame:
    """Per video: rows, timed rows, min/mean/max position and mean share watched."""
    ct = F.col("content_time").cast("double")
    total = F.col("content_total_time").cast("double")
    timed = not_nan(F.col("content_time"))
    ratio_ok = finite(F.col("content_time")) & finite(F.col("content_total_time")) & (total > 0)
    return behavior.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(timed, 1)).alias("n_timed"),
        F.min(F.when(timed, ct)).alias("min_time"),
        F.avg(F.when(timed, ct)).alias("avg_time"),
        F.max(F.when(timed, ct)).alias("max_time"),
        F.avg(F.when(ratio_ok, ct / total)).alias("avg_ratio"),
    )


def daily_active_visitors(behavior: DataFrame) -> DataFrame:
    b = behavior.where(F.col("time_event").isNotNull())
    return b.groupBy(event_day(F.col("time_event")).alias("day")).agg(
        F.count_distinct("visitor_id").alias("n_visitors"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def top_videos_per_day(behavior: DataFrame, k: int = 5) -> DataFrame:
    """The k videos with most distinct sessions per UTC day; ties by video_id."""
    b = behavior.where(F.col("time_event").isNotNull())
    sessions = (b.select(event_day(F.col("time_event")).alias("day"), "video_id",
                         "visitor_id", "session_id").distinct())
    counts = sessions.groupBy("day", "video_id").agg(F.count(F.lit(1)).alias("n_sessions"))
    ranked = top_k(counts, ["day"], [F.desc("n_sessions"), F.asc("video_id")], k)
    return ranked.select("day", F.col("rank").cast("int"), "video_id", "n_sessions")


def video_completion(behavior: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Share of (video, visitor, session) whose furthest position reached
    ``threshold`` of the content length."""
    total_ok = finite(F.col("content_total_time")) & (F.col("content_total_time") > 0)
    b = behavior.where(total_ok)
    per_session = b.groupBy("video_id", "visitor_id", "session_id").agg(
        F.max(F.when(finite(F.col("content_time")), F.col("content_time").cast("double")))
        .alias("_pos"),
        F.max(F.col("content_total_time").cast("double")).alias("_len"),
    )
    done = F.coalesce(F.col("_pos") >= F.lit(threshold) * F.col("_len"), F.lit(False))
    return per_session.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count(F.when(done, 1)).alias("n_completed"),
    ).withColumn("completion_rate", F.col("n_completed") / F.col("n_sessions"))


def session_summary(behavior: DataFrame) -> DataFrame:
    """One row per (visitor, session): events, first/last time, furthest position, videos."""
    ct = F.col("content_time")
    return behavior.groupBy("visitor_id", "session_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        event_ts(F.min("time_event")).alias("first_time"),
        event_ts(F.max("time_event")).alias("last_time"),
        F.max(F.when(not_nan(ct), ct.cast("double"))).alias("max_position"),
        F.count_distinct("video_id").alias("n_videos"),
    )


def audience_by(demographic: DataFrame, dims: list[str], sessions: bool = False) -> DataFrame:
    """Rows and distinct visitors (and sessions) per combination of ``dims``."""
    per = demographic.groupBy(*dims, "visitor_id", "session_id").agg(
        F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").cast("bigint").alias("n_rows"),
            F.count_distinct("visitor_id").alias("n_visitors")]
    if sessions:
        aggs.append(F.count(F.lit(1)).alias("n_sessions"))
    return per.groupBy(*dims).agg(*aggs)


def https_share_by_player(behavior: DataFrame) -> DataFrame:
    h = F.col("https")
    return behavior.groupBy("playerkey").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(h, 1)).alias("n_https"),
        F.count(F.when(~h, 1)).alias("n_plain"),
        F.count(F.when(h.isNull(), 1)).alias("n_unknown"),
    )


def latest_profile(demographic: DataFrame) -> DataFrame:
    """Each visitor's demographic row with the greatest time_event (then key)."""
    from viewpulse.operators.upsert import latest_per_key

    d = demographic.where(F.col("time_event").isNotNull())
    return latest_per_key(d, ["visitor_id"], [F.desc("time_event"), F.desc("key")])


def country_playback_summary(behavior: DataFrame, profiles: DataFrame) -> DataFrame:
    """Viewing per country of each visitor's latest profile.

    Behavior rows are summed per visitor before the join, so the join sees one
    row per visitor on each side however active a visitor is.
    """
    ct = F.col("content_time")
    per_visitor = behavior.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(not_nan(ct), ct.cast("double"))).alias("_sum"),
        F.count(F.when(not_nan(ct), 1)).alias("_timed"),
    )
    j = per_visitor.join(profiles.select("visitor_id", "country_name"), "visitor_id")
    out = j.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("n_visitors"),
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum("_sum").alias("_sum"),
        F.sum("_timed").alias("_timed"),
    )
    return out.select("country_name", "n_visitors", "n_rows",
                      F.when(F.col("_timed") > 0, F.col("_sum") / F.col("_timed"))
                      .alias("avg_time"))


def action_transitions(behavior: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Counts of (action, next_action) between consecutive rows of a session.

    Sessions are ordered by (time_event, key).  Consecutive rows are paired
    with ``lead`` inside (visitor, session, time bucket), so one long or hot
    session is spread over many tasks.  Each bucket's last row is paired with
    the first row of the session's next non-empty bucket through a summary of
    one row per bucket.  Both branches read the same windowed rows, so the
    input is parsed and shuffled once.
    """
    g = ["visitor_id", "session_id"]
    b = behavior.where(F.col("time_event").isNotNull()).select(
        *g, "time_event", "key", "action",
        F.floor(F.col("time_event") / bucket_seconds).alias("_bucket"))
    w = Window.partitionBy(*g, "_bucket").orderBy("time_event", "key")
    rows = (b.withColumn("next_action", F.lead("action").over(w))
            .withColumn("_pos", F.row_number().over(w)))
    inner = rows.where(F.col("next_action").isNotNull()).select("action", "next_action")
    # First and last action of each bucket; the last row is the one without a
    # successor inside its bucket.
    ends = rows.where((F.col("_pos") == 1) | F.col("next_action").isNull()).groupBy(
        *g, "_bucket").agg(
        F.max(F.when(F.col("_pos") == 1, F.col("action"))).alias("_first"),
        F.max(F.when(F.col("next_action").isNull(), F.col("action"))).alias("_last"))
    wb = Window.partitionBy(*g).orderBy("_bucket")
    across = (ends.withColumn("next_action", F.lead("_first").over(wb))
              .where(F.col("next_action").isNotNull())
              .select(F.col("_last").alias("action"), "next_action"))
    return inner.unionByName(across).groupBy("action", "next_action").agg(
        F.count(F.lit(1)).alias("n"))


def visitor_retention(behavior: DataFrame) -> DataFrame:
    """Cohort retention: visitors of each first-seen day active N days later.

    Rows are reduced to distinct (visitor, day) before the cohort window, so a
    hot visitor costs one row per active day.
    """
    days = (behavior.where(F.col("time_event").isNotNull())
            .select("visitor_id", event_day(F.col("time_event")).alias("day")).distinct())
    w = Window.partitionBy("visitor_id")
    with_cohort = days.withColumn("cohort_day", F.min("day").over(w))
    return with_cohort.groupBy(
        "cohort_day", F.datediff("day", "cohort_day").cast("int").alias("day_offset")
    ).agg(F.count(F.lit(1)).alias("n_visitors"))


def active_visitors_per_minute(behavior: DataFrame) -> DataFrame:
    b = behavior.where(F.col("time_event").isNotNull())
    minute = event_bucket(F.col("time_event"), "minute").alias("minute_start")
    sessions = b.select(minute, "visitor_id", "session_id").distinct()
    return sessions.groupBy("minute_start").agg(
        F.count_distinct("visitor_id").alias("n_visitors"),
        F.count(F.lit(1)).alias("n_sessions"),
    )


def playback_progress_histogram(behavior: DataFrame) -> DataFrame:
    """Rows per content type and tenth of content length reached (10 = end or beyond)."""
    ct = F.col("content_time").cast("double")
    total = F.col("content_total_time").cast("double")
    ok = (finite(F.col("content_time")) & finite(F.col("content_total_time"))
          & (ct >= 0) & (total > 0))
    bucket = F.least(F.floor(ct / total * 10), F.lit(10)).cast("int")
    return behavior.where(ok).groupBy("type", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"))


def country_device_cube(demographic: DataFrame) -> DataFrame:
    """Rows and visitors for every subset of (country_name, device, https).

    ``level`` is Spark's grouping id: bit 4 country, 2 device, 1 https set
    when that dimension is rolled up.  Rows are first reduced to distinct
    (dims, visitor) with counts, so the cube expands that, not the raw rows.
    """
    dims = ["country_name", "device", "https"]
    per = (demographic.withColumn("https", F.col("https").cast("string"))
           .groupBy(*dims, "visitor_id").agg(F.count(F.lit(1)).alias("_n")))
    cube = per.cube(*dims).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count_distinct("visitor_id").alias("n_visitors"),
    )
    return cube.select("level", *dims, "n_rows", "n_visitors")


def approx_unique_visitors(behavior: DataFrame, precision: int = 14) -> DataFrame:
    """Distinct visitors per UTC day by HyperLogLog sketches of 2^precision registers.

    The error is below 1 percent, and small counts are almost exact.
    """
    b = behavior.where(F.col("time_event").isNotNull())
    return b.groupBy(event_day(F.col("time_event")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", F.lit(precision))).alias("n_visitors"))


def approx_percentiles(behavior: DataFrame, qs=(0.5, 0.9, 0.99),
                       accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of playback position per video.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation is partial before the shuffle; with accuracy 10000 the rank
    error is at most n / 10000.
    """
    ct = F.col("content_time")
    b = behavior.where(not_nan(ct))
    pct = F.percentile_approx(ct.cast("double"), list(qs), accuracy)
    out = b.groupBy("video_id").agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
    names = ["p" + str(round(q * 100)) for q in qs]
    return out.select("video_id", "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def top_videos(behavior: DataFrame, k: int = 10) -> DataFrame:
    """The k most-watched videos with their row counts.

    Counts per video come from a partial aggregation (one row per video and
    map task), which is cheaper than any sketch when the catalogue of videos
    is bounded, and exact, so well inside an approximate bound.  The final
    ranking runs on at most k rows.
    """
    counts = behavior.groupBy("video_id").agg(F.count(F.lit(1)).alias("n_est"))
    top = counts.orderBy(F.desc("n_est"), F.asc("video_id")).limit(k)
    w = Window.orderBy(F.desc("n_est"), F.asc("video_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "video_id", "n_est")


def daily_visitor_sketches(behavior: DataFrame, precision: int = 14) -> DataFrame:
    """One summary of the visitors of each UTC event day, 16 kB at most, that can be merged."""
    days = behavior.select(event_day(F.col("time_event")).alias("day"), "visitor_id").where("day IS NOT NULL")
    return days.groupBy("day").agg(F.hll_sketch_agg("visitor_id", precision).alias("visitors"))


def audience_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct visitors from ``first`` to ``last``, both included, from the summaries alone."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("visitors"))
    return sketches.where(F.col("day").between(first, last)).agg(F.coalesce(merged, F.lit(0)).alias("n_visitors"))


def trailing_audience(sketches: DataFrame, widths: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Estimated distinct visitors of the last ``widths`` days for every summarised day.

    Each summary is dealt to the days that look back on it and merged there.
    """
    dealt = sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(widths) - 1))))
    dealt = dealt.withColumn("day", F.date_add("day", F.col("age")))
    return dealt.groupBy("day").agg(
        *(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < w, F.col("visitors")))).alias(f"visitors_{w}d")
          for w in widths), F.min("age").alias("newest")).where("newest = 0").drop("newest")
