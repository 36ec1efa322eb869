"""Streaming ingest of a feed: raw lines to the keyed table and reject table.

Each micro-batch is parsed once, then written twice through ``foreachBatch``:
rejected lines with their reason to the reject table and the batch's latest
row per key to the keyed table, plus one stats row (lines, rejected).  Every
write goes to a folder named by the writer and batch id, so a batch replayed
after a failure replaces its own output.  The writer id comes from the
checkpoint location, so a restart on the same checkpoint continues the same
folders while a new checkpoint never collides with an old one.  There is no
watermark: late lines are always accepted.

The columns that put lines in their order of arrival also identify a line.
They depend on where lines come from: a log table (``SEQ``), the records of a
topic with any number of partitions (``RECORD``) or spooled files (``FILE``).
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from viewpulse import feeds
from viewpulse.operators.parse import parse_lines, rejected_records, valid_records
from viewpulse.operators.upsert import upsert
from viewpulse.sources import files
from viewpulse.sources.keyed_table import KeyedTable
from viewpulse.sources.tables import LOG_SCHEMA, LOG_TABLES

log = logging.getLogger(__name__)

SEQ = T.StructType().add("seq", "long")
RECORD = T.StructType().add("arrived_at", "timestamp").add("kafka_partition", "integer").add("kafka_offset", "long")
FILE = T.StructType().add("source_file", "string").add("block", "long").add("part", "string").add("row", "long")

# What the trace shows of a valid record.
TRACED = {feeds.BEHAVIOR: "content_total_time", feeds.DEMOGRAPHIC: "line"}

Trace = Callable[[DataFrame, int], None]


def keyed_table(spark: SparkSession, root: str, feed: str, order: T.StructType = SEQ) -> KeyedTable:
    texts = [T.StructField(c, T.StringType()) for c in feeds.columns(feed)]
    schema = T.StructType([T.StructField("key", T.StringType()), *order.fields, *texts])
    return KeyedTable(spark, root, schema, order=order.names)


def writer_id(checkpoint: str) -> str:
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]


def read_log_stream(spark: SparkSession, folder: str, feed: str,
                    max_files_per_trigger: int | None = None,
                    file_glob: str | None = None) -> DataFrame:
    """Stream the feed's Parquet log files from ``folder`` with a fixed schema.

    By default these are the files and tables named after the feed's log
    table; pass ``file_glob`` for a folder that holds only this feed's files.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        return reader.option("pathGlobFilter", file_glob).parquet(folder)
    return reader.parquet(f"{folder.rstrip('/')}/{LOG_TABLES[feed]}*.parquet")


def _print_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for text in b["trace"].to_pylist():
            print(text, flush=True)
        yield b.slice(0, 0)


def print_trace(rows: DataFrame, batch_id: int) -> None:
    """Print every traced text in the task that holds it, to the executor's
    output.  The driver only learns, and logs, how many there were."""
    seen = Observation()
    (rows.observe(seen, F.count(F.lit(1)).alias("records")).select("trace").mapInArrow(_print_texts, "trace string")
     .write.format("noop").mode("overwrite").save())
    log.info("batch %d: %d records traced", batch_id, seen.get["records"])


def ingest_batch(batch: DataFrame, batch_id: int, feed: str, table: KeyedTable,
                 rejects: str, stats: str, writer: str, trace: Trace | None = None) -> None:
    """Write one micro-batch: rejects, keyed rows and a stats row."""
    if batch.isEmpty():
        return
    parsed = parse_lines(batch, feed)
    if not (trace and TRACED[feed] == "line"):                   # only rejects still need the raw text
        parsed = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        part = f"writer={writer}/batch={batch_id}"
        rejected_records(parsed, table.order).write.mode("overwrite").parquet(f"{rejects}/{part}")
        table.write_batch(upsert(valid_records(parsed), feed, table.order), writer, batch_id)
        (parsed.agg(F.count(F.lit(1)).alias("lines"),
                    F.count("reason").alias("rejected"))
         .write.mode("overwrite").parquet(f"{stats}/{part}"))
        if trace:
            trace(valid_records(parsed).select(*table.order, F.col(TRACED[feed]).alias("trace")), batch_id)
    finally:
        parsed.unpersist()


def start_ingest(lines: DataFrame, feed: str, root: str, checkpoint: str,
                 trigger: dict | None = None, query_name: str | None = None,
                 order: T.StructType = SEQ, trace: Trace | None = None) -> StreamingQuery:
    """Start the ingest of one feed into ``root`` (keyed, rejects, stats).

    ``lines`` is a streaming DataFrame with ``line`` and the columns of
    ``order``.  ``trigger`` is passed to ``DataStreamWriter.trigger``; by
    default one micro-batch per second.  ``trace`` gets the valid records of
    every batch, for example ``print_trace``.
    """
    spark = lines.sparkSession
    table = keyed_table(spark, f"{root}/keyed", feed, order).create_if_absent()
    rejects, stats = f"{root}/rejects", f"{root}/stats"
    writer = writer_id(checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, feed, table, rejects, stats, writer, trace)

    w = (lines.writeStream.foreachBatch(run)
         .option("checkpointLocation", checkpoint)
         .trigger(**(trigger or {"processingTime": "1 second"})))
    if query_name:
        w = w.queryName(query_name)
    return w.start()


def read_rejects(spark: SparkSession, root: str, order: T.StructType = SEQ) -> DataFrame:
    """All rejected lines of an ingest, each once even if a batch was replayed."""
    schema = T.StructType([*order.fields]).add("line", "string").add("reason", "string")
    if not files.exists(spark, f"{root}/rejects"):  # no batch had any line
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields]).add("writer", "string").add("batch", "long")
    df = spark.read.schema(stored).option("basePath", f"{root}/rejects").parquet(f"{root}/rejects")
    return df.select(*schema.names).dropDuplicates(order.names)


def read_stats(spark: SparkSession, root: str) -> DataFrame:
    """lines and rejected summed over all batches of an ingest."""
    schema = "lines bigint, rejected bigint, writer string, batch bigint"
    some = files.exists(spark, f"{root}/stats")
    df = spark.read.schema(schema).parquet(f"{root}/stats") if some else spark.createDataFrame([], schema)
    return df.agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
                  F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected"))
