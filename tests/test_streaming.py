from pyspark.sql import functions as F

from viewpulse import feeds
from viewpulse.plans.current import keyed
from viewpulse.sources.tables import read_log
from viewpulse.streaming import ingest as I


def split_log(spark, base, feed, folder, parts=4):
    """Write the feed's lines as several files, in seq order, to stream in batches."""
    df = read_log(spark, base, feed)
    bounds = df.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = df.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(f"{folder}/{i}")
    return folder


def run(spark, folder, feed, root):
    lines = I.read_log_stream(spark, f"{folder}/*", feed, max_files_per_trigger=1,
                                file_glob="*.parquet")
    q = I.start_ingest(lines, feed, root, f"{root}/_checkpoint", {"availableNow": True})
    q.awaitTermination()


def test_stream_equals_batch_across_restart(spark, odd, scratch):
    feed = feeds.BEHAVIOR
    src = f"{scratch}/src"
    split_log(spark, odd, feed, src, parts=2)
    root = f"{scratch}/ingest"
    run(spark, src, feed, root)
    # More lines arrive; the restarted query resumes from its checkpoint.
    df = read_log(spark, odd, feed)
    seq_max = df.agg(F.max("seq")).first()[0]
    df.where(F.col("seq") > seq_max - 200).withColumn("seq", F.col("seq") + 10**9) \
        .coalesce(1).write.parquet(f"{src}/late")
    run(spark, src, feed, root)
    run(spark, src, feed, root)
    got = I.keyed_table(spark, f"{root}/keyed", feed).read_rows()
    batch_lines = spark.read.parquet(f"{src}/*")
    from viewpulse.operators.parse import parse_lines, valid_records
    from viewpulse.operators.upsert import upsert
    want = upsert(valid_records(parse_lines(batch_lines, feed)), feed)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    stats = I.read_stats(spark, root).first()
    assert stats["lines"] == batch_lines.count()
    rejects = I.read_rejects(spark, root)
    assert rejects.count() == stats["rejected"]
