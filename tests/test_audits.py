import pandas as pd
from helpers import BEHAVIOR, log_df, record

from viewpulse import feeds
from viewpulse.operators import documents as D
from viewpulse.operators.parse import parse_lines, valid_records
from viewpulse.operators.upsert import upsert
from viewpulse.plans import audits


def test_conform_refuses_non_finite_floats(spark):
    lines = [record(BEHAVIOR), record(BEHAVIOR, time=2, content_time="NaN"),
             record(BEHAVIOR, time=3, content_total_time=None),
             record(BEHAVIOR, time=1700000000123), record(BEHAVIOR, time="2024-03-01T10:00:00Z"),
             record(BEHAVIOR, time="soon"), record(BEHAVIOR, time=None)]
    docs = D.behavior_documents(upsert(valid_records(parse_lines(log_df(spark, lines), feeds.BEHAVIOR)), feeds.BEHAVIOR))
    checked = D.conform(docs, feeds.BEHAVIOR).collect()
    got = {r["doc_id"]: (r["accepted"], r["bad_field"]) for r in checked}
    assert got["u1-s1-1700000000123"] == got["u1-s1-2024-03-01T10:00:00Z"] == got["u1-s1-null"] == (True, None)
    assert got["u1-s1-soon"] == (False, "@time")
    assert {r["doc_id"] for r in checked if r["document"]} == {"u1-s1-soon", "u1-s1-2"}
    assert {r["doc_id"]: r["@time"] for r in docs.collect()}["u1-s1-1700000000123"] == "1700000000123"
    assert got["u1-s1-1700000000"] == (True, None)
    assert got["u1-s1-2"] == (False, "content_time")
    assert got["u1-s1-3"] == (True, None)


def test_overwrites_and_collisions(spark, odd):
    v = audits.tagged_valid(spark, odd).select("feed", "key", "seq", "visitor_id",
                                               "session_id", "time_event").toPandas()
    over = audits.overwritten_records(spark, odd).toPandas().set_index(["feed", "key"])
    counts = v.groupby(["feed", "key"]).seq.agg(["size", "min", "max"])
    counts = counts[counts["size"] >= 2]
    assert set(over.index) == set(counts.index)
    assert (over.loc[counts.index, "winning_seq"].values == counts["max"].values).all()
    coll = audits.key_collision_report(spark, odd).toPandas()
    triples = v.drop_duplicates(["feed", "key", "visitor_id", "session_id", "time_event"])
    n = triples.groupby(["feed", "key"]).size()
    assert set(zip(coll.feed, coll.key)) == set(n[n >= 2].index)


def test_numeric_id_audit_has_four_rows(spark, odd):
    got = audits.numeric_id_audit(spark, odd).toPandas()
    assert len(got) == 4 and set(got.field) == {"visitor_id", "session_id"}
