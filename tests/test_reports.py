import math

import pandas as pd
import pytest

from viewpulse.operators import analytics as A
from viewpulse.plans import audits, reports
from viewpulse.plans.current import current_behavior, current_demographic


@pytest.fixture(scope="module")
def beh(spark, odd):
    return current_behavior(spark, odd).cache()


@pytest.fixture(scope="module")
def bp(beh):
    return beh.toPandas()


def test_action_transitions_brute_force(beh, bp):
    got = A.action_transitions(beh, bucket_seconds=600).toPandas()
    got = {(r.action, r.next_action): r.n for r in got.itertuples()}
    want = {}
    t = bp[bp.time_event.notna()].sort_values(["visitor_id", "session_id", "time_event", "key"])
    for _, g in t.groupby(["visitor_id", "session_id"]):
        acts = list(g.action)
        for a, b in zip(acts, acts[1:]):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_visitor_retention_brute_force(beh, bp):
    got = A.visitor_retention(beh).toPandas()
    t = bp[bp.time_event.notna()].copy()
    t["day"] = pd.to_datetime(t.time_event, unit="s").dt.date
    days = t[["visitor_id", "day"]].drop_duplicates()
    days["cohort"] = days.groupby("visitor_id").day.transform("min")
    days["off"] = [(a - b).days for a, b in zip(days.day, days.cohort)]
    want = days.groupby(["cohort", "off"]).size()
    assert {(r.cohort_day, r.day_offset): r.n_visitors for r in got.itertuples()} == want.to_dict()


def test_top_values_ranks(beh, bp):
    got = A.top_values(beh, 10).toPandas()
    counts = bp.groupby(["type", "video_id"]).size().reset_index(name="n")
    for typ, g in counts.groupby("type"):
        g = g.sort_values(["n", "video_id"], ascending=[False, True]).head(10)
        mine = got[got.type == typ].sort_values("rank")
        assert list(mine.video_id) == list(g.video_id)
        assert list(mine["rank"]) == list(range(1, len(g) + 1))


def test_cube_levels(spark, odd):
    d = current_demographic(spark, odd)
    got = A.country_device_cube(d).toPandas()
    dp = d.toPandas()
    assert got[got.level == 7].n_rows.iloc[0] == len(dp)
    assert got[got.level == 7].n_visitors.iloc[0] == dp.visitor_id.nunique()
    by_country = dp.groupby("country_name").size()
    lvl3 = got[got.level == 3].set_index("country_name").n_rows
    assert lvl3.to_dict() == by_country.to_dict()


def test_approximations_within_bounds(beh, bp):
    t = bp[bp.time_event.notna()].copy()
    t["day"] = pd.to_datetime(t.time_event, unit="s").dt.date
    exact = t.groupby("day").visitor_id.nunique()
    approx = A.approx_unique_visitors(beh).toPandas().set_index("day").n_visitors
    assert set(approx.index) == set(exact.index)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n
    pct = A.approx_percentiles(beh).toPandas().set_index("video_id")
    timed = bp[bp.content_time.notna() & ~bp.content_time.apply(lambda x: x != x)]
    for vid, g in timed.groupby("video_id"):
        vals = sorted(g.content_time.astype(float))
        n = len(vals)
        assert pct.loc[vid, "n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == pct.loc[vid, col]]
            assert any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks)


def test_playback_and_sessions(beh, bp):
    stats = A.playback_stats(beh).toPandas().set_index("video_id")
    assert stats.n_rows.sum() == len(bp)
    summary = A.session_summary(beh).toPandas()
    assert summary.n_events.sum() == len(bp)
    assert len(summary) == len(bp[["visitor_id", "session_id"]].drop_duplicates())


def test_reject_summary_shares(spark, odd):
    got = audits.reject_summary(spark, odd).toPandas()
    assert set(got.reason) <= {"no_payload", "bad_json", "duplicate_key", "missing_field",
                               "bad_device", "bad_location"}
    assert (got.share > 0).all() and (got.share < 1).all()


def test_facets_cover_every_row(spark, odd, bp):
    got = reports.facet_counts(spark, odd).toPandas()
    assert got[got.facet == "action"].n.sum() == len(bp)
