"""The history by event day; all records are made up for the tests."""

import datetime as dt

from helpers import BEHAVIOR, log_df, record
from viewpulse.operators.analytics import event_day, filter_events
from viewpulse.plans.history import DayHistory, history_by_day, take_day
from viewpulse.sources import files


def text(df):
    return sorted(map(str, df.collect()))


def test_late_lines_and_keys_that_change_their_day(spark, scratch):
    files.mkdirs(spark, f"{scratch}/_versions")
    history = DayHistory(spark, scratch, "behavior")
    day = dt.date(2024, 3, 1)                                        # when the helper's lines arrive
    first = log_df(spark, [record(BEHAVIOR, time=86400 * 19000), record(BEHAVIOR, time="x-5"), record(BEHAVIOR, time=7)])
    one, two = dt.date(2022, 1, 8), dt.date(1970, 1, 1)
    assert take_day(history, first, "behavior", day) == {one: 1, None: 1, two: 1}
    assert take_day(history, first, "behavior", day) == {one: 1, None: 1, two: 1}
    reader = history.read()
    # The same key, now with a usable time: the row moves from no day to the first day of 1970.
    moved = log_df(spark, [record(BEHAVIOR, session_id="s1-x", time=5), record(BEHAVIOR, time="x-5", visitor_id="v")], 50)
    assert take_day(history, moved, "behavior", day) == {two: 2, None: 1}
    assert reader.count() == 3 and history.read().count() == 4
    assert history.between(0, 10).count() == 2 and history.between(86400, 86400 * 19000).count() == 0
    assert take_day(history, first.limit(0), "behavior", day) == {}


def test_few_late_rows_do_not_rewrite_their_day(spark, scratch):
    files.mkdirs(spark, f"{scratch}/_versions")
    history, day, noon = DayHistory(spark, scratch, "behavior"), dt.date(2024, 3, 1), 86400 * 19000 + 43200
    event_day = dt.date(2022, 1, 8)
    full = log_df(spark, [record(BEHAVIOR, time=noon + i) for i in range(40)])
    assert take_day(history, full, "behavior", day) == {event_day: 40}
    late = log_df(spark, [record(BEHAVIOR, time=noon, action="late"), record(BEHAVIOR, time=noon - 1)], 100)
    for _ in range(2):
        assert take_day(history, late, "behavior", day) == {event_day: 41}
    assert take_day(history, full, "behavior", day) == {event_day: 41}      # all arrived earlier, so nothing changes
    history = DayHistory(spark, scratch, "behavior")
    assert history.read().count() == 41 and history.between(noon, noon + 1).first().action == "late"
    written = spark.read.parquet(f"{scratch}/days").groupBy("run").count()
    assert sorted(r["count"] for r in written.collect()) == [2, 2, 40, 41]
