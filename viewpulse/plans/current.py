"""Batch plans from the raw feeds to the keyed and typed tables.

The same operators back the streaming ingest; run over all lines at once
they give the table the stream converges to.  Every job of the library that
reads "current rows" starts here, so one Catalyst plan covers parse, latest
per key, casts and whatever the job does next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse import feeds
from viewpulse.operators.parse import parse_lines, valid_records
from viewpulse.operators.upsert import upsert
from viewpulse.operators.views import typed_view
from viewpulse.sources.tables import read_log


def parsed(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """Every line of a feed with its verdict (all log columns kept)."""
    return parse_lines(read_log(spark, base, feed), feed)


def valid(spark: SparkSession, base: str, feed: str) -> DataFrame:
    return valid_records(parsed(spark, base, feed))


def keyed(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """Keyed table of stored texts: latest valid line per row key."""
    return upsert(valid(spark, base, feed), feed)


def current(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """Current typed rows of a feed."""
    return typed_view(keyed(spark, base, feed), feed)


def current_behavior(spark: SparkSession, base: str) -> DataFrame:
    return current(spark, base, feeds.BEHAVIOR)


def current_demographic(spark: SparkSession, base: str) -> DataFrame:
    return current(spark, base, feeds.DEMOGRAPHIC)
