"""Erasure of visitors; all lines, cells and ids are made up for the tests."""

import datetime as dt

from helpers import BEHAVIOR, DEMOGRAPHIC, log_df, record

from viewpulse.plans.erasure import forget_visitors
from viewpulse.session import checkpoint_root
from viewpulse.sources import files
from viewpulse.sources.tables import CELL_SCHEMA

WHEN = dt.datetime(2024, 3, 1)


def test_everything_of_a_visitor_goes_and_the_rest_stays(spark, scratch):
    gone = [record(BEHAVIOR, visitor_id="u7"), record(BEHAVIOR, visitor_id="u7"), '{"VISITOR_ID" : "u7", broken',
            "visitor_id:u7", "no object, visitor_id: 'u1' and visitor_id='x' visitor_id\": \"a b\" end"]
    kept = [record(BEHAVIOR, visitor_id="u77"), record(BEHAVIOR, video_id="u7"), '{"visitor_id":"u7-x", broken', "visitor_id::u7",
            "visitor_id u7", '{"visitor_id":"u7é"', "", "u7"]
    log_df(spark, gone + kept).write.parquet(f"{scratch}/old/behavior_log.parquet")
    log_df(spark, [record(DEMOGRAPHIC, visitor_id="a b"), record(DEMOGRAPHIC)]).write.parquet(
        f"{scratch}/old/demographic_log.parquet")
    cells = [("k-1", "b", "1", "visitor_id", "u7"), ("k-1", "b", "1", "visitor_id", "other"), ("k-1", "b", "9", "odd", "x"),
             ("k-1", "d", "1", "visitor_id", "other"), ("u7-1", "b", "2", "type", "vod"), ("u7-1", "b", "2", "type", "vod"),
             ("u7-2", "b", "1", "visitor_id", "other"), ("u77-1", "b", "2", "type", "vod"), ("u7", "b", "2", "visitor_id", "u7")]
    spark.createDataFrame([(*c, WHEN) for c in cells], CELL_SCHEMA).select(
        "row_key", "table_name", "family", "qualifier", "value", "version_ts").write.parquet(f"{scratch}/old/store_cells.parquet")

    asked = spark.createDataFrame([("u7",), ("u7",), ("a b",), ("nobody",), (None,)], "visitor_id string")
    got = forget_visitors(spark, f"{scratch}/old", asked, f"{scratch}/new")
    assert sorted(map(tuple, got.collect())) == [("a b", 1, 1, 0), ("nobody", 0, 0, 0), ("u7", 4, 0, 5)]

    assert not files.list_names(spark, f"{checkpoint_root(spark)}/viewpulse/erasure")   # no ids are left behind

    read = lambda name: spark.read.parquet(f"{scratch}/new/{name}.parquet")
    assert sorted(r.line for r in read("behavior_log").collect()) == sorted(kept)
    assert [r.line for r in read("demographic_log").collect()] == [record(DEMOGRAPHIC)]
    assert sorted(tuple(r)[:5] for r in read("store_cells").collect()) == sorted([cells[3], *cells[6:]])


def test_no_requests_change_nothing(spark, odd, scratch):
    assert forget_visitors(spark, odd, spark.createDataFrame([], "visitor_id string"), scratch).count() == 0
    for name in ("behavior_log", "demographic_log", "store_cells"):
        old, new = (spark.read.parquet(f"{d}/{name}.parquet") for d in (odd, scratch))
        assert old.exceptAll(new).count() == 0 and new.exceptAll(old).count() == 0
