"""Search-index export jobs: documents, geo points, type checks and panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse import feeds
from viewpulse.functions.event_time import event_time, utc_day
from viewpulse.functions.geo import geo_point
from viewpulse.operators import documents as D
from viewpulse.plans.current import current_demographic, keyed
from viewpulse.plans.live import DRAIN, run_ingest
from viewpulse.session import run_folder
from viewpulse.sources.catalog import declare_view
from viewpulse.sources.keyed_table import KeyedTable
from viewpulse.streaming.export import document_table, rebuild_export, start_export
from viewpulse.streaming.ingest import keyed_table

REFUSED_VIEW = "refused_documents"


def behavior_documents(spark: SparkSession, base: str) -> DataFrame:
    """Behavior search documents, one per current key (doc_id is the key)."""
    return D.behavior_documents(keyed(spark, base, feeds.BEHAVIOR))


def demographic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Demographic search documents with a 'lat,lon' geo field."""
    return D.demographic_documents(keyed(spark, base, feeds.DEMOGRAPHIC))


def geo_points(spark: SparkSession, base: str) -> DataFrame:
    d = current_demographic(spark, base)
    return d.select("key", geo_point(F.col("loc1"), F.col("loc2")).alias("geo"))


def conform_documents(spark: SparkSession, base: str) -> DataFrame:
    """Check both feeds' documents against the index types.

    Refused documents are kept whole, with the failing field.  The session's
    view ``refused_documents`` shows those of the last check.
    """
    checks = [D.conform(behavior_documents(spark, base), feeds.BEHAVIOR),
              D.conform(demographic_documents(spark, base), feeds.DEMOGRAPHIC)]
    out = checks[0].unionByName(checks[1])
    folder = run_folder(spark, "document_checks")
    out.write.partitionBy("accepted").parquet(folder)
    schema = "feed string, doc_id string, bad_field string, document string, accepted boolean"
    checked = spark.read.schema(schema).parquet(folder)
    declare_view(spark, REFUSED_VIEW, checked.where("NOT accepted").drop("accepted"))
    return checked.select("feed", "doc_id", "accepted", "bad_field")


def _exported(tables: dict[str, KeyedTable]) -> DataFrame:
    """feed, doc_id, seq and the document as JSON, of both feeds' exports."""
    parts = [t.read_rows().select(F.lit(feed).alias("feed"), "doc_id", "seq",
                                  F.to_json(F.struct(*[f"`{c}`" for c in t.schema.fieldNames() if c not in ("doc_id", "seq")]))
                                  .alias("document")) for feed, t in tables.items()]
    return parts[0].unionByName(parts[1])


def periodic_export(spark: SparkSession, base: str) -> DataFrame:
    """Ingest both feeds, export what changed, and read the exported documents.

    This job ends when everything is exported; ``start_export`` keeps running.
    """
    root = run_folder(spark, "export")
    targets = {}
    for feed in feeds.FEEDS:
        run_ingest(spark, base, feed, f"{root}/{feed}")
        source = keyed_table(spark, f"{root}/{feed}/keyed", feed)
        start_export(source, feed, f"{root}/{feed}/export", DRAIN).awaitTermination()
        targets[feed] = document_table(source, feed, f"{root}/{feed}/export")
    return _exported(targets)


def rebuilt_export(spark: SparkSession, base: str) -> DataFrame:
    """Ingest both feeds, export their whole tables anew, and read the documents."""
    root = run_folder(spark, "export")
    targets = {}
    for feed in feeds.FEEDS:
        run_ingest(spark, base, feed, f"{root}/{feed}")
        source = keyed_table(spark, f"{root}/{feed}/keyed", feed)
        rebuild_export(source, feed, f"{root}/{feed}/export")
        targets[feed] = document_table(source, feed, f"{root}/{feed}/export")
    return _exported(targets)


def dashboard_panels(spark: SparkSession, base: str) -> DataFrame:
    """The viewer-behaviour dashboard as one long table of panel values.

    Panels: actions per UTC day, rows per video, https share, mean playback
    position per content type (behavior documents); visitors per country and
    rows per device type (demographic documents).  Each feed's documents are
    unpivoted to (panel, bucket, series) and summarised in one grouping, so
    every panel of a feed comes from one scan.  Columns: panel, bucket,
    series, value.
    """
    b = behavior_documents(spark, base)
    d = demographic_documents(spark, base)
    day = utc_day(event_time(F.col("@time"))).cast("string")
    position = F.when(~F.isnan("content_time"), F.col("content_time").cast("double"))

    def cell(panel, bucket, series, x=None, who=None):
        return F.struct(F.lit(panel).alias("panel"), bucket.cast("string").alias("bucket"),
                        F.lit(series).alias("series"),
                        (x if x is not None else F.lit(None).cast("double")).alias("x"),
                        (who if who is not None else F.lit(None).cast("string")).alias("who"))

    # actions_per_day is split by action: its series is the action text.
    b_cells = b.select(F.inline(F.array(
        F.struct(F.lit("actions_per_day").alias("panel"), day.alias("bucket"),
                 F.col("action").alias("series"), F.lit(None).cast("double").alias("x"),
                 F.lit(None).cast("string").alias("who")),
        cell("videos", F.col("video_id"), "rows"),
        cell("https_share", F.col("https"), "rows"),
        cell("playback", F.col("type"), "mean_position", position),
    )))
    d_cells = d.select(F.inline(F.array(
        cell("countries", F.col("country_name"), "visitors", who=F.col("visitor_id")),
        cell("devices", F.col("device"), "rows"),
    )))
    cells = b_cells.unionByName(d_cells).where(
        (F.col("panel") != "actions_per_day") | F.col("bucket").isNotNull())
    out = cells.groupBy("panel", "bucket", "series").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("x").alias("_avg"),
        F.count_distinct("who").alias("_who"))
    value = (F.when(F.col("panel") == "playback", F.col("_avg"))
             .when(F.col("panel") == "countries", F.col("_who").cast("double"))
             .otherwise(F.col("_n").cast("double")))
    return out.select("panel", "bucket", "series", value.alias("value"))
