"""Small made-up rows with the results worked out by hand."""

import datetime as dt
import math

import pytest

from viewpulse.operators import analytics as A
from viewpulse.operators import viewing as V

DAY = 1709251200  # 2024-03-01 00:00 UTC
NAN = float("nan")


def behavior(spark, rows):
    """Rows of (video, visitor, session, seconds into the day, position, length, action)."""
    return spark.createDataFrame(
        [(f"k{i:02}", v, u, s, None if t is None else DAY + t, p, n, a, "pk", "vod", i % 2 == 0)
         for i, (v, u, s, t, p, n, a) in enumerate(rows)],
        "key string, video_id string, visitor_id string, session_id string, time_event int, content_time float, "
        "content_total_time float, action string, playerkey string, type string, https boolean")


def places(spark, rows):
    return spark.createDataFrame(
        [(f"k{i}", u, f"s{i}", None if t is None else DAY + t, lat, lon, c) for i, (u, t, lat, lon, c) in enumerate(rows)],
        "key string, visitor_id string, session_id string, time_event int, loc1 float, loc2 float, country_name string")


@pytest.fixture(scope="module")
def b(spark):
    return behavior(spark, [
        ("v1", "a", "1", 0, 0.0, 100.0, "play"),
        ("v1", "a", "1", 10, 10.0, 100.0, "pause"),
        ("v1", "a", "1", 3700, 12.0, 100.0, "play"),       # paused for an hour
        ("v1", "a", "1", 3710, 95.0, 100.0, "seek"),       # skipped ahead
        ("v1", "a", "1", 3720, 20.0, 100.0, "Play"),       # and back
        ("v1", "b", "1", 5, 100.0, 100.0, "play"),
        ("v1", "b", "1", None, 1.0, 100.0, "play"),
        ("v2", "a", "2", 90000, 3.0, 0.0, "play"),         # live: no length
        ("v2", "b", "2", 90000, NAN, 0.0, "play"),
        ("v3", "null", "3", 7, -1.0, 50.0, "play"),
        ("v3", "c", "3", 7, None, None, "play"),
    ])


def found(df):
    return sorted(map(tuple, df.collect()))


def test_drop_off_at_the_latest_row(b):
    assert found(V.session_drop_off(b)) == [("v1", 2, 1, 0.5), ("v1", 10, 1, 0.5)]


def test_watch_time_without_pauses_and_skips(b):
    day, later = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    assert found(V.daily_watch_time(b)) == [(day, "v1", 22.0, 2), (later, "v2", 0.0, 1)]


def test_peak_sessions(spark, b):
    got = {r.video_id: (r.peak_sessions, int(r.peak_time.replace(tzinfo=dt.timezone.utc).timestamp()) - DAY)
           for r in V.peak_concurrent_sessions(b).selectExpr(
               "video_id", "peak_sessions", "to_utc_timestamp(peak_time, 'UTC') AS peak_time").collect()}
    assert got == {"v1": (2, 5), "v2": (2, 90000), "v3": (2, 7)}
    # A gap of exactly the limit keeps a session open; one second more closes it.
    for gap, open_at_once in ((1800, 2), (1801, 1)):
        rows = [("v", "a", "1", 0, 1.0, 1.0, "x"), ("v", "a", "1", gap, 1.0, 1.0, "x"), ("v", "b", "1", 900, 1.0, 1.0, "x")]
        assert V.peak_concurrent_sessions(behavior(spark, rows)).first().peak_sessions == open_at_once


def test_also_watched(spark):
    seen = [("v1", "a"), ("v2", "a"), ("v1", "b"), ("v2", "b"), ("v3", "b"), ("v1", "b"), ("v4", "d"), ("v5", "null"), ("v1", "null")]
    got = V.also_watched(behavior(spark, [(v, u, "s", 0, 1.0, 1.0, "x") for v, u in seen]))
    assert found(got) == [("v1", 1, "v2", 2, 1.0), ("v1", 2, "v3", 1, 0.5), ("v2", 1, "v1", 2, 1.0),
                          ("v2", 2, "v3", 1, 0.5), ("v3", 1, "v1", 1, 0.5), ("v3", 2, "v2", 1, 0.5)]


def test_impossible_travel(spark):
    got = V.impossible_travel(places(spark, [
        ("a", 0, 0.0, 0.0, "X"), ("a", 3600, 0.0, 10.0, "Y"),          # 1112 km in an hour
        ("b", 0, 0.0, 0.0, "X"), ("b", 7200, 0.0, 10.0, "Y"),          # the same in two
        ("c", 0, 0.0, 0.0, "X"), ("c", 0, 0.0, 0.5, "X"),              # 56 km at once
        ("d", 5, 0.0, 0.0, "X"), ("d", 5, 0.0, 1.0, None),             # 111 km at once
        ("null", 0, 0.0, 0.0, "X"), ("null", 0, 50.0, 0.0, "Y"), ("e", 0, 0.0, 0.0, "X"), ("e", 0, 91.0, 0.0, "Y")])).collect()
    assert sorted((r.visitor_id, r.from_key, r.to_key, r.to_country, r.elapsed_seconds) for r in got) == [
        ("a", "k0", "k1", "Y", 3600), ("d", "k6", "k7", None, 0)]
    assert all(math.isclose(r.distance_km, 6371 * math.radians(10 if r.visitor_id == "a" else 1)) for r in got)


def test_events_by_action_and_time(b):
    got = A.filter_events(b, ["play"], DAY + 5, DAY + 3701).select("key")
    assert found(got) == [("k02",), ("k05",), ("k09",), ("k10",)]


def test_audience_counts(b):
    day, later = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    assert found(A.unique_audience(b)) == [("pk", 4, 6, 11)]
    assert found(A.daily_active_visitors(b)) == [(day, 4, 8), (later, 2, 2)]
    assert found(A.top_videos_per_day(b, 1)) == [(day, 1, "v1", 2), (later, 1, "v2", 2)]
    assert found(A.approx_unique_visitors(b)) == [(day, 4), (later, 2)]
    assert found(A.top_videos(b, 2)) == [(1, "v1", 7), (2, "v2", 2)]
    assert found(A.https_share_by_player(b)) == [("pk", 11, 6, 5, 0)]
    minutes = found(A.active_visitors_per_minute(b).selectExpr("unix_seconds(minute_start)", "n_visitors", "n_sessions"))
    assert minutes == [(DAY, 4, 4), (DAY + 3660, 1, 1), (DAY + 3720, 1, 1), (DAY + 90000, 2, 2)]
    hours = A.time_histogram(b.where("action != 'play'")).selectExpr("unix_seconds(hour_start)", "action", "n")
    assert found(hours) == [(DAY, "pause", 1), (DAY + 3600, "Play", 1), (DAY + 3600, "seek", 1)]


def test_playback(b):
    assert found(A.video_completion(b)) == [("v1", 2, 2, 1.0), ("v3", 1, 0, 0.0)]
    assert found(A.playback_progress_histogram(b)) == [("vod", 0, 2), ("vod", 1, 2), ("vod", 2, 1), ("vod", 9, 1), ("vod", 10, 1)]
    stats = {r.video_id: (r.n_rows, r.n_timed, r.min_time, r.avg_time, r.max_time) for r in A.playback_stats(b).collect()}
    assert stats["v2"] == (2, 1, 3.0, 3.0, 3.0) and stats["v3"] == (2, 1, -1.0, -1.0, -1.0)


def test_places(spark):
    d = places(spark, [("a", 0, -0.5, 10.2, "X"), ("a", 9, -0.1, 10.9, "Y"), ("b", None, 0.0, 10.0, "Z"), ("c", 1, 91.0, 0.0, "X")])
    assert found(A.geo_grid(d)) == [(-1, 10, 2, 1), (0, 10, 1, 1)]
    assert found(A.audience_by(d, ["country_name"], sessions=True)) == [("X", 2, 2, 2), ("Y", 1, 1, 1), ("Z", 1, 1, 1)]
    latest = A.latest_profile(d)
    assert found(latest.select("visitor_id", "key")) == [("a", "k1"), ("c", "k3")]
    b = behavior(spark, [("v", "a", "1", 0, 2.0, 9.0, "x"), ("v", "a", "1", 1, 4.0, 9.0, "x"), ("v", "c", "1", 1, NAN, 9.0, "x")])
    assert found(A.country_playback_summary(b, latest)) == [("X", 1, 1, None), ("Y", 1, 2, 3.0)]


def test_retention_curve_counts_played_parts_once(spark):
    rows = [("v", "a", "1", 0, 5.0, 60.0, "play"), ("v", "a", "1", 10, 15.0, 60.0, "play"),    # parts 0 and 10
            ("v", "a", "1", 20, 20.0, 60.0, "play"),                                             # ends where part 20 begins
            ("v", "a", "1", 21, 55.0, 60.0, "seek"),                                             # a skip
            ("v", "a", "1", 30, 10.0, 60.0, "seek"), ("v", "a", "1", 4000, 12.0, 60.0, "play"),  # part 10 again, hours apart
            ("v", "b", "1", 0, 20.0, 60.0, "play"), ("v", "b", "1", 4, 30.0, 60.0, "play"),      # exactly as fast as allowed
            ("v", "b", "1", 5, 34.5, 60.0, "play"),                                              # too fast
            ("v", "c", "1", 0, 1.0, 60.0, "play"), ("v", "d", "1", 0, 61.0, 60.0, "play"),
            ("v", "c", "2", None, 1.0, 60.0, "play"), ("w", "a", "1", 0, 0.0, NAN, "play"), ("w", "a", "1", 9, 9.0, 0.0, "play")]
    got = sorted(map(tuple, V.retention_curve(behavior(spark, rows)).collect()))
    assert got == [("v", 0, 1, 1 / 3), ("v", 10, 1, 1 / 3), ("v", 20, 1, 1 / 3)]
