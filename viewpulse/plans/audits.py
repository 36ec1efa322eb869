"""Feed-health and data-quality jobs over both feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse import feeds
from viewpulse.functions.geo import geo_problem
from viewpulse.operators import audits as Q
from viewpulse.plans.current import current_demographic, keyed, parsed
from viewpulse.plans.store import stored_rows
from viewpulse.sources.tables import read_log


def tagged(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts of both feeds in one shape, tagged with the feed."""
    parts = [Q.tag_feed(parsed(spark, base, f), f) for f in feeds.FEEDS]
    return parts[0].unionByName(parts[1])


def tagged_valid(spark: SparkSession, base: str) -> DataFrame:
    return tagged(spark, base).where(F.col("reason").isNull())


def reject_summary(spark: SparkSession, base: str) -> DataFrame:
    return Q.reject_summary(tagged(spark, base))


def event_time_parse(spark: SparkSession, base: str) -> DataFrame:
    return Q.event_times(tagged_valid(spark, base))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    return Q.late_arrivals(tagged_valid(spark, base), 3600)


def key_collision_report(spark: SparkSession, base: str) -> DataFrame:
    return Q.key_collisions(tagged_valid(spark, base))


def overwritten_records(spark: SparkSession, base: str) -> DataFrame:
    return Q.overwritten(tagged_valid(spark, base))


# DuckDB statement of duplicate_line_report: exact line texts seen twice or more.
DUPLICATE_LINES_SQL = """
SELECT feed, min(seq) AS first_seq, count(*) AS n_copies, line
FROM (SELECT 'behavior' AS feed, seq, line FROM behavior_log
      UNION ALL SELECT 'demographic', seq, line FROM demographic_log)
GROUP BY feed, line HAVING count(*) >= 2
"""


def duplicate_line_report(spark: SparkSession, base: str) -> DataFrame:
    parts = [read_log(spark, base, f).select(F.lit(f).alias("feed"), "seq", "line")
             for f in feeds.FEEDS]
    return Q.duplicate_lines(parts[0].unionByName(parts[1]))


def time_unit_audit(spark: SparkSession, base: str) -> DataFrame:
    return Q.time_units(tagged_valid(spark, base))


def numeric_id_audit(spark: SparkSession, base: str) -> DataFrame:
    return Q.numeric_id_audit(spark, tagged_valid(spark, base))


def geo_out_of_range(spark: SparkSession, base: str) -> DataFrame:
    d = current_demographic(spark, base)
    problem = geo_problem(F.col("loc1"), F.col("loc2"))
    return d.select("key", "loc1", "loc2", problem.alias("problem")).where(
        F.col("problem").isNotNull())


def store_vs_log_diff(spark: SparkSession, base: str) -> DataFrame:
    return Q.store_vs_log(stored_rows(spark, base, feeds.BEHAVIOR),
                          keyed(spark, base, feeds.BEHAVIOR), feeds.BEHAVIOR)
