"""The stored history of both feeds, filled in one run per day of arrival."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse import feeds
from viewpulse.functions.event_time import utc_day
from viewpulse.operators.parse import parse_lines, valid_records
from viewpulse.operators.upsert import upsert
from viewpulse.operators.views import typed_view
from viewpulse.session import run_folder
from viewpulse.sources import files
from viewpulse.sources.day_history import DayHistory
from viewpulse.sources.tables import read_log


def take_day(history: DayHistory, lines: DataFrame, feed: str, run_day: dt.date) -> dict[dt.date | None, int]:
    """One daily run: merge the valid lines that arrived on ``run_day``; rows held per event day they touch."""
    start = dt.datetime.combine(run_day, dt.time(), dt.timezone.utc)
    arrived = lines.where((F.col("arrived_at") >= start) & (F.col("arrived_at") < start + dt.timedelta(days=1)))
    return history.merge(typed_view(upsert(valid_records(parse_lines(arrived, feed)), feed), feed, "seq"))


def history_by_day(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Fill a history of each feed under ``root`` (default: a new folder), day by day of arrival.

    Returns feed, run_day, event_day and n_rows: the rows of each event day
    that a run touched, as the history holds them after that run.
    """
    root = root or run_folder(spark, "history")

    def fill(feed: str) -> list[tuple]:
        files.mkdirs(spark, f"{root}/{feed}/_versions")
        history, staged = DayHistory(spark, f"{root}/{feed}", feed), run_folder(spark, "history_days")
        # All days are parsed at once; ``take_day`` does the same for one.
        valid = valid_records(parse_lines(read_log(spark, base, feed), feed))
        (typed_view(valid, feed, F.col("seq"), utc_day(F.col("arrived_at")).alias("run_day"))
         .write.partitionBy("run_day").parquet(staged))
        arrived = spark.read.schema(f"{history.columns}, run_day date").parquet(staged)
        days = sorted(r.run_day for r in arrived.select("run_day").distinct().collect())
        return [(feed, day, event_day, n) for day in days
                for event_day, n in history.merge(arrived.where(F.col("run_day") == day).drop("run_day")).items()]

    with ThreadPoolExecutor(len(feeds.FEEDS)) as pool:                # the feeds do not depend on each other
        rows = [r for part in pool.map(inheritable_thread_target(spark)(fill), feeds.FEEDS) for r in part]
    return spark.createDataFrame(rows, "feed string, run_day date, event_day date, n_rows bigint")
