"""Feed-health and data-quality reports over parsed lines and keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse import feeds
from viewpulse.functions.casts import to_bigint
from viewpulse.functions.event_time import event_time, time_unit


def tag_feed(parsed: DataFrame, feed: str) -> DataFrame:
    """Common shape of both feeds' verdicts: feed, log columns, reason, key,
    ids, time text and ``texts``, the array of all stored texts."""
    return parsed.select(
        F.lit(feed).alias("feed"), "seq", "arrived_at", "line", "reason", "key",
        "visitor_id", "session_id", "time_event", "action" if feed == feeds.BEHAVIOR
        else F.lit(None).cast("string").alias("action"),
        F.array(*feeds.columns(feed)).alias("texts"),
    )


def reject_summary(tagged: DataFrame) -> DataFrame:
    """Rejected lines per feed and reason, and their share of all the feed's lines."""
    counts = tagged.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("n_lines"))
    total = F.sum("n_lines").over(Window.partitionBy("feed"))
    return (counts.withColumn("share", F.col("n_lines") / total)
            .where(F.col("reason").isNotNull()))


def event_times(valid: DataFrame) -> DataFrame:
    """feed, seq, time_text and the parsed UTC event_time of valid lines."""
    return valid.select("feed", "seq", F.col("time_event").alias("time_text"),
                        event_time(F.col("time_event")).alias("event_time"))


def late_arrivals(valid: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Valid lines that reached the topic more than ``max_delay_seconds`` after
    their event time; delay in whole seconds, rounded down."""
    t = valid.select("feed", "seq", "key", event_time(F.col("time_event")).alias("event_time"),
                     "arrived_at")
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    return t.where(delay_us > max_delay_seconds * 1_000_000).select(
        "feed", "seq", "key", "event_time", "arrived_at",
        F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds"))


def key_collisions(valid: DataFrame) -> DataFrame:
    """Row keys built alike from two or more distinct (visitor, session, time) texts.

    Triples are made distinct first; only colliding keys then gather their
    visitor ids, a list bounded by the ways one key text splits at '-'.
    """
    triples = valid.select("feed", "key", "visitor_id", "session_id", "time_event").distinct()
    return (triples.groupBy("feed", "key").agg(
        F.count(F.lit(1)).alias("n_triples"),
        F.array_sort(F.collect_set("visitor_id")).alias("visitor_ids"))
        .where(F.col("n_triples") >= 2))


def overwritten(valid: DataFrame) -> DataFrame:
    """Keys written by two or more valid lines: versions replaced and the winner."""
    return (valid.groupBy("feed", "key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.sha2(F.to_json("texts"), 256)).alias("n_versions"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("winning_seq"))
        .where(F.col("n_lines") >= 2))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Exact line texts delivered more than once, per feed.

    Lines are counted by hash first, so only repeated ones travel as text.
    """
    hashed = lines.withColumn("_hash", F.sha2("line", 256))
    repeated = hashed.groupBy("feed", "_hash").count().where("count >= 2")
    return (hashed.join(repeated, ["feed", "_hash"], "left_semi").groupBy("feed", "line").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
        .select("feed", "first_seq", "n_copies", "line"))


def time_units(valid: DataFrame) -> DataFrame:
    return valid.groupBy("feed", time_unit(F.col("time_event")).alias("unit")).agg(
        F.count(F.lit(1)).alias("n_lines"))


def numeric_id_audit(spark: SparkSession, valid: DataFrame) -> DataFrame:
    """Valid lines whose visitor or session id is not a 64-bit integer.

    Exactly one row per feed and id field, zero when none is bad.
    """
    ids = valid.select("feed", F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("_id")) for c in ("visitor_id", "session_id")])))
    bad_ids = ids.where(to_bigint(F.col("_id")).isNull())
    counts = bad_ids.groupBy("feed", "field").agg(
        F.count(F.lit(1)).alias("n_bad"), F.count_distinct("_id").alias("n_distinct_bad"))
    frame = spark.createDataFrame(
        [(f, k) for f in feeds.FEEDS for k in ("visitor_id", "session_id")],
        "feed string, field string")
    return frame.join(counts, ["feed", "field"], "left").select(
        "feed", "field",
        F.coalesce("n_bad", F.lit(0)).cast("bigint").alias("n_bad"),
        F.coalesce("n_distinct_bad", F.lit(0)).cast("bigint").alias("n_distinct_bad"))


def store_vs_log(stored: DataFrame, rebuilt: DataFrame, feed: str) -> DataFrame:
    """Key-by-key comparison of two keyed text tables of one feed.

    status is store_only, log_only, same (every text equal, null equal to
    null) or changed; n_diff counts unequal fields of a changed key.
    """
    cols = feeds.columns(feed)
    s = stored.select("key", F.struct(*cols).alias("_s"))
    r = rebuilt.select("key", F.struct(*cols).alias("_r"))
    j = s.join(r, "key", "full_outer")
    n_diff = sum((~F.col("_s")[c].eqNullSafe(F.col("_r")[c])).cast("int") for c in cols)
    status = (F.when(F.col("_r").isNull(), F.lit("store_only"))
              .when(F.col("_s").isNull(), F.lit("log_only"))
              .when(n_diff == 0, F.lit("same")).otherwise(F.lit("changed")))
    return j.select("key", status.alias("status"),
                    F.when(F.col("_s").isNotNull() & F.col("_r").isNotNull(), n_diff)
                    .cast("int").alias("n_diff"))
