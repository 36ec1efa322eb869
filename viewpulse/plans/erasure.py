"""Erasure of visitors from both logs and the keyed store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse import feeds
from viewpulse.operators import erasure as E
from viewpulse.plans.current import parsed
from viewpulse.session import run_folder
from viewpulse.sources import files
from viewpulse.sources.tables import LOG_TABLES, STORE_CELLS, read_store_cells, read_table, table_path


def forget_visitors(spark: SparkSession, base: str, requests: DataFrame, target: str) -> DataFrame:
    """Write the tables of ``base`` anew under ``target`` without the visitors in ``requests``.

    ``requests`` has a column ``visitor_id``; nulls and repeated ids count for
    nothing.  The old tables stay as they are.  The receipts are written last:
    once ``target`` holds them, its tables are complete and may take the place
    of the old ones.  Returns the receipts, one row per request with the
    number of erased lines per log and of erased cells.
    """
    work = run_folder(spark, "erasure")
    try:
        receipts = _write_without(spark, base, requests, target, work)
        receipts.write.parquet(table_path(target, "receipts"))
    finally:
        files.remove_own(spark, work)                        # it holds the ids of those who asked
    return spark.read.schema(receipts.schema).parquet(table_path(target, "receipts"))


def _write_without(spark: SparkSession, base: str, requests: DataFrame, target: str, work: str) -> DataFrame:
    """Write the new tables; the receipts, from tables kept under ``work``."""
    requests.select("visitor_id").where("visitor_id IS NOT NULL").distinct().write.parquet(f"{work}/requests")
    requests = spark.read.schema("visitor_id string").parquet(f"{work}/requests")
    lengths = sorted(r.n for r in requests.select(F.length("visitor_id").alias("n")).distinct().collect())

    counts = {LOG_TABLES[f]: f"n_{f}_lines" for f in feeds.FEEDS} | {STORE_CELLS: "n_cells"}
    receipts = requests.select("visitor_id", *(F.lit(0).cast("bigint").alias(c) for c in counts.values()))
    for table, count in counts.items():
        if table == STORE_CELLS:
            place, found = E.cell_place(), E.owned_cells(read_store_cells(spark, base), requests, lengths)
        else:
            feed = next(f for f in feeds.FEEDS if LOG_TABLES[f] == table)
            place, found = E.line_place(), E.owned_lines(parsed(spark, base, feed), requests, lengths)
        found.write.parquet(f"{work}/{table}")
        owned = spark.read.schema(found.schema).parquet(f"{work}/{table}")
        E.without(read_table(spark, base, table), place, owned).write.parquet(table_path(target, table))
        receipts = receipts.unionByName(owned.select("visitor_id", *(
            (F.col("n") if c == count else F.lit(0)).cast("bigint").alias(c) for c in counts.values())))
    return receipts.groupBy("visitor_id").agg(*(F.sum(c).alias(c) for c in counts.values()))
