"""Daily visitor summaries and the meter of arriving lines."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from viewpulse.operators import analytics as A
from viewpulse.plans import reports
from viewpulse.plans.current import current_behavior, parsed


def test_trailing_audience_is_within_five_percent(spark, sf001):
    got = {r.day: r[1:] for r in reports.trailing_audience(spark, sf001).collect()}
    rows = current_behavior(spark, sf001).select(A.event_day(F.col("time_event")).alias("day"), "visitor_id").distinct().toPandas()
    rows = rows[rows.day.notna()]
    assert set(got) == set(rows.day)
    for day, estimates in got.items():
        for width, estimate in zip((1, 7, 28), estimates):
            since = day - dt.timedelta(days=width - 1)
            exact = rows[(rows.day >= since) & (rows.day <= day)].visitor_id.nunique()
            assert abs(estimate - exact) <= 0.05 * exact


def test_any_range_of_days_from_the_summaries(spark):
    rows = [(86400 * (d + 1), f"v{v}") for d in range(10) for v in range(d, d + 100)] + [(None, "x")]
    sketches = A.daily_visitor_sketches(spark.createDataFrame(rows, "time_event int, visitor_id string"))
    between = lambda a, b: A.audience_between(sketches, dt.date(1970, 1, a), dt.date(1970, 1, b)).first().n_visitors
    assert sketches.count() == 10
    assert abs(between(2, 11) - 109) <= 2 and abs(between(4, 4) - 100) <= 2 and between(20, 25) == 0


def want_per_second(spark, base):
    want = {}
    for feed in ("behavior", "demographic"):
        rows = parsed(spark, base, feed).select(F.date_trunc("second", "arrived_at").alias("s"), "reason").collect()
        lines, bad = Counter(r.s for r in rows), Counter(r.s for r in rows if r.reason)
        want |= {(feed, s): (n, bad[s]) for s, n in lines.items()}
    return want


def meter(df):
    rows = df.collect()
    out = {(r.feed, r.second_start): (r.n_lines, r.n_rejected) for r in rows}
    assert len(out) == len(rows)
    return out
