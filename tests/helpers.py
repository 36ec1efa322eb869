"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from viewpulse.sources.tables import LOG_SCHEMA

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def log_df(spark: SparkSession, lines: list[str], first_seq: int = 1):
    """A raw-line DataFrame with the log schema from plain lines."""
    rows = [(first_seq + i, T0 + dt.timedelta(seconds=i), "/spool/test.log", 0, i, line)
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


# Made-up base records for the tests, one per feed.
BEHAVIOR = {"session_id": "s1", "visitor_id": "u1", "time": 1700000000, "type": "vod",
            "playerkey": "pk1", "video_id": "v1", "https": True, "action": "play",
            "content_time": 12.5, "content_total_time": 120.0}
DEMOGRAPHIC = {"session_id": "s1", "visitor_id": "u1", "time": 1700000000, "type": "vod",
               "playerkey": "pk1", "video_id": "v1", "https": True,
               "device": {"browser": {"family": "Firefox"}, "os": {"name": "Linux"},
                          "device": {"type": "desktop"}},
               "host": "a.example", "location": [41.5, -91.25],
               "country_name": "Freedonia", "city": "Alpha"}


def record(base: dict, **changes) -> str:
    rec = dict(base)
    for k, v in changes.items():
        if v is _DROP:
            rec.pop(k)
        else:
            rec[k] = v
    return json.dumps(rec, separators=(",", ":"))


_DROP = object()
DROP = _DROP


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
