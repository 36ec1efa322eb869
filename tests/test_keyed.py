import duckdb
from helpers import BEHAVIOR, DROP, log_df, record

from viewpulse import feeds
from viewpulse.operators.parse import parse_lines, valid_records
from viewpulse.operators.upsert import upsert
from viewpulse.plans.current import keyed
from viewpulse.streaming.ingest import keyed_table


def keyed_rows(spark, lines):
    return upsert(valid_records(parse_lines(log_df(spark, lines), feeds.BEHAVIOR)),
                  feeds.BEHAVIOR)


def test_latest_arrival_wins(spark):
    got = keyed_rows(spark, [record(BEHAVIOR, action="play"), record(BEHAVIOR, action="pause")])
    rows = got.collect()
    assert len(rows) == 1 and rows[0]["action"] == "pause" and rows[0]["seq"] == 2


def test_bad_update_keeps_first(spark):
    rows = keyed_rows(spark, [record(BEHAVIOR), record(BEHAVIOR, video_id=DROP)]).collect()
    assert len(rows) == 1 and rows[0]["seq"] == 1


def test_key_collision_is_one_key(spark):
    a = record(BEHAVIOR, visitor_id="a-b", session_id="c")
    b = record(BEHAVIOR, visitor_id="a", session_id="b-c")
    rows = keyed_rows(spark, [a, b]).collect()
    assert len(rows) == 1 and rows[0]["visitor_id"] == "a" and rows[0]["key"] == "a-b-c-1700000000"


def test_late_line_still_wins(spark):
    rows = keyed_rows(spark, [record(BEHAVIOR, action="play"),
                              record(BEHAVIOR, action="stop")]).collect()
    assert rows[0]["action"] == "stop"


def test_keys_unique_and_latest_on_odd_table(spark, odd):
    got = {r["key"]: r["seq"] for r in keyed(spark, odd, feeds.BEHAVIOR).collect()}
    from line_rules import verdict
    want = {}
    for seq, line in duckdb.sql(f"select seq, line from '{odd}/behavior_log.parquet'").fetchall():
        reason, texts = verdict(line, "behavior")
        if reason is None:
            want[texts["key"]] = max(want.get(texts["key"], -1), seq)
    assert got == want


def test_keyed_table_replay_and_compaction(spark, scratch):
    table = keyed_table(spark, f"{scratch}/t", feeds.BEHAVIOR).create_if_absent()
    first = keyed_rows(spark, [record(BEHAVIOR, action="play"), record(BEHAVIOR, time=1)])
    second = keyed_rows(spark, [record(BEHAVIOR, action="stop")]).selectExpr(
        "key", "seq + 10 as seq", *feeds.columns(feeds.BEHAVIOR))
    table.write_batch(first, "w", 0)
    table.write_batch(second, "w", 1)
    before = sorted(map(tuple, table.read_rows().collect()))
    table.write_batch(second, "w", 1)
    assert sorted(map(tuple, table.read_rows().collect())) == before
    table.create_if_absent()
    assert sorted(map(tuple, table.read_rows().collect())) == before
    table.compact()
    assert sorted(map(tuple, table.read_rows().collect())) == before
    table.write_batch(second, "w", 1)
    table.compact()
    assert sorted(map(tuple, table.read_rows().collect())) == before
    assert {r["action"] for r in table.read_rows().collect()} == {"stop", "play"}


def test_compaction_while_a_batch_is_written_again(spark, scratch):
    table = keyed_table(spark, f"{scratch}/t", feeds.BEHAVIOR).create_if_absent()
    rows = keyed_rows(spark, [record(BEHAVIOR, action="play"), record(BEHAVIOR, time=1)])
    table.write_batch(rows, "w", 0)
    # A second attempt has begun: its folder exists, half full, but is not published.
    rows.limit(1).write.parquet(f"{table.batches}/w/unfinished")
    table.compact()
    table.write_batch(rows, "w", 0)
    assert table.read_rows().count() == 2
    table.compact()
    assert table.read_rows().count() == 2


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_a_snapshot_is_read_without_shuffling_it(spark, scratch):
    table = keyed_table(spark, f"{scratch}/t", feeds.BEHAVIOR).create_if_absent()
    table.write_batch(keyed_rows(spark, [record(BEHAVIOR, time=t) for t in range(40)]), "w", 0)
    table.compact()
    assert exchanges(table.read_rows()) == 0 and table.read_rows().count() == 40
    # Of the newer rows, one is as new as the snapshot's, one older and one has a new key.
    newer = keyed_rows(spark, [record(BEHAVIOR, time=t, action="stop") for t in (0, 30, 99)])
    table.write_batch(newer, "w", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = table.read_rows()
        assert exchanges(got) == 1                              # the newer rows alone
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    want = {(f"u1-s1-{t}", "play") for t in range(40)} | {("u1-s1-99", "stop")}
    want = want - {("u1-s1-0", "play")} | {("u1-s1-0", "stop")}
    assert {(r.key, r.action) for r in got.collect()} == want
    table.compact()
    table.compact()
    assert {(r.key, r.action) for r in table.read_rows().collect()} == want


def test_markers_written_during_a_compaction_count(spark, scratch, monkeypatch):
    table = keyed_table(spark, f"{scratch}/t", feeds.BEHAVIOR).create_if_absent()
    table.write_batch(keyed_rows(spark, [record(BEHAVIOR)]), "w", 0)
    # Two compactions end between a writer's look at the version and its marker.
    version = table._version()
    other = keyed_table(spark, f"{scratch}/t", feeds.BEHAVIOR)
    other.compact()
    other.compact()
    seen = iter([version])
    monkeypatch.setattr(table, "_version", lambda: next(seen, None) or other._version())
    table.write_batch(keyed_rows(spark, [record(BEHAVIOR, time=7)]), "w", 1)
    assert {r.key for r in other.read_rows().collect()} == {"u1-s1-1700000000", "u1-s1-7"}


def test_replacing_a_table_keeps_batches_that_come_meanwhile(spark, scratch):
    table = keyed_table(spark, f"{scratch}/t", feeds.BEHAVIOR).create_if_absent()
    table.write_batch(keyed_rows(spark, [record(BEHAVIOR), record(BEHAVIOR, time=1)]), "w", 0)
    reader = table.read_rows()

    def build():
        table.write_batch(keyed_rows(spark, [record(BEHAVIOR, time=3)]), "w", 1)
        assert table.read_rows().count() == 3                   # still the old rows
        return keyed_rows(spark, [record(BEHAVIOR, time=2)])

    table.replace(build)
    assert {r.key for r in table.read_rows().collect()} == {"u1-s1-2", "u1-s1-3"}
    assert reader.count() == 2                                  # a reader that began before is not disturbed
