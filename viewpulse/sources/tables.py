"""Readers for the input tables: the two log feeds and the keyed-store dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BEHAVIOR_LOG = "behavior_log"
DEMOGRAPHIC_LOG = "demographic_log"
STORE_CELLS = "store_cells"

# Raw line as it reached the topic: arrival order, arrival time, spool file,
# topic partition and offset, and the text itself.
LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("line", T.StringType()),
])

# One stored cell version of the wide-column store.
CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("version_ts", T.TimestampType()),
])

LOG_TABLES = {"behavior": BEHAVIOR_LOG, "demographic": DEMOGRAPHIC_LOG}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_log(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """The raw lines of one feed (``behavior`` or ``demographic``)."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(base, LOG_TABLES[feed]))


def read_store_cells(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(CELL_SCHEMA).parquet(table_path(base, STORE_CELLS))
