"""Dashboard and audience reports over the current typed rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators import analytics as A
from viewpulse.operators import joins as J
from viewpulse.operators import viewing as V
from viewpulse.operators import visitors as U
from viewpulse.plans.current import current_behavior, current_demographic
from viewpulse.session import run_folder

# Event-time range of the filtered-events report: 2024-03-10 up to, not
# including, 2024-03-17 (UTC epoch seconds).
FILTER_ACTIONS = ["play", "pause"]
FILTER_START = 1710028800
FILTER_END = 1710633600

# Moment of the return forecast: 2024-03-25 (UTC).
FORECAST_DAY = dt.date(2024, 3, 25)


def filter_events(spark: SparkSession, base: str) -> DataFrame:
    return A.filter_events(current_behavior(spark, base), FILTER_ACTIONS, FILTER_START, FILTER_END)


def facet_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.facet_counts(current_behavior(spark, base), current_demographic(spark, base))


def top_values(spark: SparkSession, base: str) -> DataFrame:
    return A.top_values(current_behavior(spark, base), 10)


def unique_audience(spark: SparkSession, base: str) -> DataFrame:
    return A.unique_audience(current_behavior(spark, base))


def time_histogram(spark: SparkSession, base: str) -> DataFrame:
    return A.time_histogram(current_behavior(spark, base), "hour")


def geo_grid(spark: SparkSession, base: str) -> DataFrame:
    return A.geo_grid(current_demographic(spark, base), 1.0)


def playback_stats(spark: SparkSession, base: str) -> DataFrame:
    return A.playback_stats(current_behavior(spark, base))


def daily_active_visitors(spark: SparkSession, base: str) -> DataFrame:
    return A.daily_active_visitors(current_behavior(spark, base))


def top_videos_per_day(spark: SparkSession, base: str) -> DataFrame:
    return A.top_videos_per_day(current_behavior(spark, base), 5)


def video_completion(spark: SparkSession, base: str) -> DataFrame:
    return A.video_completion(current_behavior(spark, base), 0.95)


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.session_summary(current_behavior(spark, base))


def audience_by_device(spark: SparkSession, base: str) -> DataFrame:
    return A.audience_by(current_demographic(spark, base), ["browser", "os", "device"])


def audience_by_country_city(spark: SparkSession, base: str) -> DataFrame:
    return A.audience_by(current_demographic(spark, base), ["country_name", "city"],
                         sessions=True)


def https_share_by_player(spark: SparkSession, base: str) -> DataFrame:
    return A.https_share_by_player(current_behavior(spark, base))


def visitor_latest_profile(spark: SparkSession, base: str) -> DataFrame:
    return A.latest_profile(current_demographic(spark, base)).select(
        "visitor_id", "time_event", "browser", "os", "device", "host", "country_name",
        "city", "loc1", "loc2")


def behavior_with_profile_asof(spark: SparkSession, base: str) -> DataFrame:
    return J.profile_asof(
        current_behavior(spark, base), current_demographic(spark, base),
        ["key", "visitor_id", "time_event", "action", "video_id"],
        ["country_name", "city", "device", "browser"])


def country_playback_summary(spark: SparkSession, base: str) -> DataFrame:
    profiles = A.latest_profile(current_demographic(spark, base))
    return A.country_playback_summary(current_behavior(spark, base), profiles)


def action_transitions(spark: SparkSession, base: str) -> DataFrame:
    return A.action_transitions(current_behavior(spark, base))


def visitor_retention(spark: SparkSession, base: str) -> DataFrame:
    return A.visitor_retention(current_behavior(spark, base))


def active_visitors_per_minute(spark: SparkSession, base: str) -> DataFrame:
    return A.active_visitors_per_minute(current_behavior(spark, base))


def playback_progress_histogram(spark: SparkSession, base: str) -> DataFrame:
    return A.playback_progress_histogram(current_behavior(spark, base))


def country_device_cube(spark: SparkSession, base: str) -> DataFrame:
    return A.country_device_cube(current_demographic(spark, base))


def approx_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_unique_visitors(current_behavior(spark, base))


def approx_content_time_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_percentiles(current_behavior(spark, base))


def approx_top_videos(spark: SparkSession, base: str) -> DataFrame:
    return A.top_videos(current_behavior(spark, base), 10)


def visitor_join(spark: SparkSession, base: str) -> DataFrame:
    return J.visitor_join(current_behavior(spark, base), current_demographic(spark, base))


def actions_by_country(spark: SparkSession, base: str) -> DataFrame:
    return J.actions_by_country(current_behavior(spark, base), current_demographic(spark, base))


def join_fanout_by_visitor(spark: SparkSession, base: str) -> DataFrame:
    return J.fanout_by_visitor(current_behavior(spark, base), current_demographic(spark, base))


def visitor_join_table(spark: SparkSession, base: str, name: str | None = None) -> DataFrame:
    """Store the visitor join as a new snapshot table and scan it.

    Fails, leaving the existing table unchanged, when ``name`` is taken.
    """
    import uuid

    from viewpulse.sources.catalog import materialize

    name = name or f"visitor_join_{uuid.uuid4().hex[:12]}"
    return materialize(visitor_join(spark, base), name, run_folder(spark, "visitor_join_table"))


def session_drop_off(spark: SparkSession, base: str) -> DataFrame:
    return V.session_drop_off(current_behavior(spark, base))


def daily_watch_time(spark: SparkSession, base: str) -> DataFrame:
    return V.daily_watch_time(current_behavior(spark, base))


def peak_concurrent_sessions(spark: SparkSession, base: str) -> DataFrame:
    return V.peak_concurrent_sessions(current_behavior(spark, base))


def also_watched(spark: SparkSession, base: str) -> DataFrame:
    return V.also_watched(current_behavior(spark, base))


def impossible_travel(spark: SparkSession, base: str) -> DataFrame:
    return V.impossible_travel(current_demographic(spark, base))


def audience_retention_curve(spark: SparkSession, base: str) -> DataFrame:
    return V.retention_curve(current_behavior(spark, base))


def trailing_audience(spark: SparkSession, base: str) -> DataFrame:
    """Distinct visitors of the last day, week and four weeks, from one stored summary per day."""
    folder = run_folder(spark, "daily_visitors")
    A.daily_visitor_sketches(current_behavior(spark, base)).write.parquet(folder)
    return A.trailing_audience(spark.read.schema("day date, visitors binary").parquet(folder))


def _summary(df: DataFrame, job: str) -> DataFrame:
    """A small table that a model reads several times, written once."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def audience_segments(spark: SparkSession, base: str) -> DataFrame:
    return U.segments(_summary(U.viewing_habits(current_behavior(spark, base)), "viewing_habits"))


def visitor_return_forecast(spark: SparkSession, base: str) -> DataFrame:
    return U.return_forecast(_summary(U.visitor_days(current_behavior(spark, base)), "visitor_days"), FORECAST_DAY)
