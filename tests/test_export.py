"""Exports of keyed tables; all records are made up for the tests."""

import json
import time

from helpers import BEHAVIOR, DEMOGRAPHIC, log_df, record

from viewpulse import feeds
from viewpulse.operators.parse import parse_lines, valid_records
from viewpulse.operators.upsert import upsert
from viewpulse.plans import export
from viewpulse.streaming.export import document_table, read_refused, rebuild_export, start_export
from viewpulse.streaming.ingest import keyed_table

DRAIN = {"availableNow": True}


def write(spark, table, batch, lines, first_seq, feed=feeds.BEHAVIOR):
    rows = upsert(valid_records(parse_lines(log_df(spark, lines, first_seq), feed)), feed)
    table.write_batch(rows, "w", batch)


def documents(target):
    return {r.doc_id: r.action for r in target.read_rows().collect()}


def test_each_run_exports_only_what_changed(spark, scratch):
    source = keyed_table(spark, f"{scratch}/t", feeds.BEHAVIOR).create_if_absent()
    target = document_table(source, feeds.BEHAVIOR, f"{scratch}/e")
    write(spark, source, 0, [record(BEHAVIOR, time=1), record(BEHAVIOR, time=2)], 1)

    def run():
        start_export(source, feeds.BEHAVIOR, f"{scratch}/e", DRAIN).awaitTermination()
        return documents(target)

    assert run() == {"u1-s1-1": "play", "u1-s1-2": "play"}
    # Two batches change one key; a stopped and started export takes it once.
    write(spark, source, 1, [record(BEHAVIOR, time=2, action="pause")], 10)
    write(spark, source, 2, [record(BEHAVIOR, time=2, action="stop"), record(BEHAVIOR, time=3, content_time="NaN")], 20)
    source.compact()
    assert run() == {"u1-s1-1": "play", "u1-s1-2": "stop"}
    written = spark.read.schema(target.schema).option("recursiveFileLookup", "true").parquet(target.batches)
    assert sorted(r.doc_id for r in written.collect()) == ["u1-s1-1", "u1-s1-2", "u1-s1-2"]
    refused = read_refused(spark, source, f"{scratch}/e").collect()
    assert [(r.doc_id, r.seq, r.bad_field) for r in refused] == [("u1-s1-3", 21, "content_time")]
    assert json.loads(refused[0].document)["video_id"] == "v1"
    assert run() == {"u1-s1-1": "play", "u1-s1-2": "stop"}


def test_a_running_export_and_a_rebuild(spark, scratch):
    source = keyed_table(spark, f"{scratch}/t", feeds.DEMOGRAPHIC).create_if_absent()
    target = document_table(source, feeds.DEMOGRAPHIC, f"{scratch}/e")
    running = start_export(source, feeds.DEMOGRAPHIC, f"{scratch}/e", {"processingTime": "1 second"})
    try:
        write(spark, source, 0, [record(DEMOGRAPHIC, time=1)], 1, feeds.DEMOGRAPHIC)
        for _ in range(60):
            if target.read_rows().count():
                break
            time.sleep(1)
        before = target.read_rows()
        rebuild_export(source, feeds.DEMOGRAPHIC, f"{scratch}/e")
        assert before.collect() == target.read_rows().collect()
        assert target.read_rows().first().geo == "41.5,-91.25"
    finally:
        running.stop()


def test_export_jobs_agree_with_the_documents(spark, odd):
    key = lambda df: sorted((r.feed, r.doc_id, r.document) for r in df.collect())
    exported = key(export.periodic_export(spark, odd))
    assert exported == key(export.rebuilt_export(spark, odd))
    checked = export.conform_documents(spark, odd).collect()
    assert [(f, d) for f, d, _ in exported] == sorted((r.feed, r.doc_id) for r in checked if r.accepted)
    refused = spark.table(export.REFUSED_VIEW).collect()
    assert sorted((r.feed, r.doc_id, r.bad_field) for r in refused) == sorted(
        (r.feed, r.doc_id, r.bad_field) for r in checked if not r.accepted)
