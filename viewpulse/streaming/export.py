"""Periodic export of keyed tables as search documents.

The batches of a keyed table are files that appear and never change, so a file
stream over them is its change feed: every run takes the rows written since
the last one, and the checkpoint carries on after a stop.  The documents go to
a keyed table of their own, which replaces them by id.  Documents that the
index would refuse are kept aside with the field.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from viewpulse.operators.documents import DOCUMENTS, first_refused
from viewpulse.operators.upsert import latest_per_key
from viewpulse.sources import files
from viewpulse.sources.keyed_table import KeyedTable
from viewpulse.streaming.ingest import writer_id

EVERY = {"processingTime": "15 seconds"}


def document_table(source: KeyedTable, feed: str, root: str) -> KeyedTable:
    """The exported documents of a feed, each with the order of the row that it shows."""
    spark = source.spark
    schema = DOCUMENTS[feed](spark.createDataFrame([], source.schema), *source.order).schema
    return KeyedTable(spark, f"{root}/documents", schema, "doc_id", source.order, source.buckets)


def _checked(rows: DataFrame, source: KeyedTable, feed: str) -> DataFrame:
    """Documents of keyed rows with the first refused field in ``bad_field``."""
    docs = DOCUMENTS[feed](rows, *source.order)
    return docs.withColumn("bad_field", first_refused(docs.drop(*source.order)))


def start_export(source: KeyedTable, feed: str, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Export the changed rows of ``source`` to ``root``, by default every 15 seconds.

    A run writes one document per key that changed.  A run repeated after a
    failure replaces its own output.
    """
    target = document_table(source, feed, root).create_if_absent()
    checkpoint = f"{root}/_checkpoint"
    writer = writer_id(checkpoint)
    changes = source.spark.readStream.schema(source.schema).parquet(f"{source.batches}/*/*")

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = latest_per_key(batch, [source.key], [F.desc(c) for c in source.order])
        docs = _checked(rows, source, feed).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            target.write_batch(docs.where("bad_field IS NULL"), writer, batch_id)
            (docs.where("bad_field IS NOT NULL")
             .select("doc_id", *source.order, "bad_field", F.to_json(F.struct(*target.schema.fieldNames())).alias("document"))
             .write.mode("overwrite").parquet(f"{root}/refused/writer={writer}/batch={batch_id}"))
        finally:
            docs.unpersist()

    return (changes.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or EVERY)).start())


def rebuild_export(source: KeyedTable, feed: str, root: str) -> None:
    """Export the whole of ``source`` anew.

    Readers see the old documents until all new ones are written.  A running
    periodic export goes on; what it writes meanwhile stays.
    """
    target = document_table(source, feed, root).create_if_absent()
    target.replace(lambda: _checked(source.read_rows(), source, feed).where("bad_field IS NULL"))


def read_refused(spark: SparkSession, source: KeyedTable, root: str) -> DataFrame:
    """Refused documents: id, order, field and the document as JSON."""
    order = [f for f in source.schema.fields if f.name in source.order]
    schema = T.StructType([T.StructField("doc_id", T.StringType()), *order]).add("bad_field", "string").add("document", "string")
    if not files.exists(spark, f"{root}/refused"):
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields]).add("writer", "string").add("batch", "long")
    return spark.read.schema(stored).parquet(f"{root}/refused").select(*schema.names)
