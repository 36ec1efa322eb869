"""Typed rows of a feed, stored by event day and updated run by run.

Layout under the root::

    days/day=<date>/run=<id>/     rows of one day that one run wrote
    _versions/v<nnnnnnnnnn>.json   which runs' folders hold each day, and its row counts

A run writes only the days that got rows, each to a new folder.  A day that
got many is written anew as a whole; a day that got few keeps its folder and
has a second one for its late rows, and readers keep the latest row per key.
So a run's cost hardly depends on how long the history is.  Readers follow
the newest version file, so they see all days before or after a run.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import Counter

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse import feeds
from viewpulse.functions.casts import to_int
from viewpulse.operators.analytics import event_day
from viewpulse.operators.upsert import latest_per_key
from viewpulse.sources import files

NO_DAY = "__HIVE_DEFAULT_PARTITION__"       # Spark's folder name for a null day
LOOKED_UP = 500_000                         # late rows whose keys every task may hold to look for earlier ones


def stored_day(key: Column) -> Column:
    """The day that a row is stored under.

    It is read from the end of the row key, which is the event time, so that
    all rows of one key meet.  It is the event day, except for times before
    1970 and unusable times that contain a '-'.
    """
    return event_day(to_int(F.regexp_extract(key, "[^-]*$", 0)))


class DayHistory:
    def __init__(self, spark: SparkSession, root: str, feed: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.columns = ", ".join(f"{c} {t}" for c, t in feeds.typed_schema(feed)) + ", seq bigint"

    def _version(self) -> dict:
        names = files.list_names(self.spark, f"{self.root}/_versions")
        if not names:
            return {"number": 0, "days": {}}
        return json.loads(files.read_text(self.spark, f"{self.root}/_versions/{max(names)}"))

    def _stored(self, folders: list[tuple[str, str]]) -> DataFrame:
        """All rows in the folders of these days and runs."""
        schema = f"{self.columns}, day date, run string"
        if not folders:
            return self.spark.createDataFrame([], schema).drop("run")
        paths = [f"{self.root}/days/day={day}/run={run}" for day, run in folders]
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/days").parquet(*paths).drop("run")

    def _read(self, days: dict[str, dict]) -> DataFrame:
        whole = self._stored([(d, held["run"]) for d, held in days.items() if "late" not in held])
        added = [(d, held[part]) for d, held in days.items() if "late" in held for part in ("run", "late")]
        return whole.unionByName(latest_per_key(self._stored(added), ["day", "key"], [F.desc("seq")])) if added else whole

    def read(self) -> DataFrame:
        """All current rows with ``day``, on which filters select folders."""
        return self._read(self._version()["days"])

    def between(self, start: int, end: int) -> DataFrame:
        """Current rows with ``start`` <= time_event < ``end``, in epoch seconds; reads only their days."""
        rows = self.read().where((F.col("time_event") >= start) & (F.col("time_event") < end))
        if start >= 0:
            first, last = (dt.date(1970, 1, 1) + dt.timedelta(seconds=s) for s in (start, max(start, end - 1)))
            rows = rows.where(F.col("day").between(first, last))
        return rows.drop("day", "seq")

    def merge(self, rows: DataFrame) -> dict[dt.date | None, int]:
        """Take in typed rows with ``seq``; per key the greatest seq stays.

        Returns how many rows the history now holds of every event day that
        occurs in ``rows``.  Merging the same rows again changes nothing.
        """
        version = self._version()
        new = rows.withColumn("day", stored_day(F.col("key"))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            brought = new.groupBy("day", event_day(F.col("time_event")).alias("event_day")).count().collect()
            if not brought:
                return {}
            arrived = Counter()
            for r in brought:
                arrived[str(r.day) if r.day else NO_DAY] += r["count"]
            few = {d: held for d, held in version["days"].items()
                   if d in arrived and 2 * (held.get("added", 0) + arrived[d]) <= sum(held["rows"].values())}
            run = uuid.uuid4().hex
            old = self._read({d: held for d, held in version["days"].items() if d in arrived and d not in few})
            late = self._stored([(d, held["late"]) for d, held in few.items() if "late" in held])
            merged = latest_per_key(old.unionByName(late).unionByName(new), ["day", "key"], [F.desc("seq")])
            # Rebalancing writes few files for a small day and splits a large one.
            (merged.hint("rebalance", "day").withColumn("run", F.lit(run))
             .write.mode("append").partitionBy("day", "run").parquet(f"{self.root}/days"))
            counts = self._counts_with(few, new, arrived)
        finally:
            new.unpersist()
        days = {d: {"run": run, "rows": {}} for d in arrived if d not in few}
        for r in self._read(days).groupBy("day", event_day(F.col("time_event")).alias("event_day")).count().collect():
            days[str(r.day) if r.day else NO_DAY]["rows"][str(r.event_day)] = r["count"]
        days |= {d: {"run": held["run"], "late": run, "added": held.get("added", 0) + arrived[d], "rows": counts[d]}
                 for d, held in few.items()}
        days = version["days"] | days
        number = version["number"] + 1
        if not files.publish_text(self.spark, f"{self.root}/_versions/v{number:010d}.json",
                                  json.dumps({"number": number, "days": days})):
            raise RuntimeError(f"another run published version {number} first")
        return {day: sum(held["rows"].get(str(day), 0) for held in days.values()) for day in {r.event_day for r in brought}}

    def _counts_with(self, days: dict[str, dict], new: DataFrame, arrived: Counter) -> dict[str, Counter]:
        """Rows per event day that each of ``days`` holds once it has taken in its rows of ``new``."""
        if not days:
            return {}
        columns = ["day", "key", F.struct("seq").alias("seq"), F.struct(event_day(F.col("time_event")).alias("day")).alias("event")]
        new = new.where(F.coalesce(F.col("day").cast("string"), F.lit(NO_DAY)).isin(*days)).select(*columns, F.lit(False).alias("old"))
        old = self._stored([(d, held[part]) for d, held in days.items() for part in ("run", "late") if part in held])
        # With the few new keys in every task, the old rows need not be shuffled.
        keys = new.select("key")
        old = old.select(*columns, F.lit(True).alias("old")).join(
            F.broadcast(keys) if sum(arrived[d] for d in days) <= LOOKED_UP else keys, "key", "left_semi")
        moves = (new.unionByName(old).groupBy("day", "key")
                 .agg(F.max_by("event", F.when(F.col("old"), F.col("seq"))).alias("before"), F.max_by("event", "seq").alias("after"))
                 .groupBy("day", "before", "after").count().collect())
        rows = {d: Counter(held["rows"]) for d, held in days.items()}
        for r in moves:
            counts = rows[str(r.day) if r.day else NO_DAY]
            counts[str(r.after.day)] += r["count"]
            if r.before:
                counts[str(r.before.day)] -= r["count"]
        return rows
