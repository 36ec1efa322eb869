"""Field specifications of the two telemetry feeds.

Each feed is described once here; parsing, the keyed tables, the wide-column
cell layout, the typed views and the search documents are all derived from
these lists so the copies cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

BEHAVIOR = "behavior"
DEMOGRAPHIC = "demographic"
FEEDS = (BEHAVIOR, DEMOGRAPHIC)


@dataclass(frozen=True)
class Field:
    """One stored field of a feed.

    column: stored column name; json: top-level JSON key it comes from (device
    and location leaves are flattened separately); family: column family of
    the wide-column cell; typed: SQL type of the canonical typed view.
    """

    column: str
    json: str
    family: str
    typed: str


# Stored fields of the behavior feed, in stored column order.
BEHAVIOR_FIELDS = (
    Field("session_id", "session_id", "1", "string"),
    Field("visitor_id", "visitor_id", "1", "string"),
    Field("time_event", "time", "1", "int"),
    Field("type", "type", "2", "string"),
    Field("playerkey", "playerkey", "2", "string"),
    Field("video_id", "video_id", "2", "string"),
    Field("https", "https", "2", "boolean"),
    Field("action", "action", "3", "string"),
    Field("content_time", "content_time", "3", "float"),
    Field("content_total_time", "content_total_time", "3", "float"),
)

# Stored fields of the demographic feed, in stored column order.  browser, os
# and device are the leaves device.browser.family, device.os.name and
# device.device.type; loc1 and loc2 are items 0 and 1 of location.
DEMOGRAPHIC_FIELDS = (
    Field("session_id", "session_id", "1", "string"),
    Field("visitor_id", "visitor_id", "1", "string"),
    Field("time_event", "time", "1", "int"),
    Field("type", "type", "2", "string"),
    Field("playerkey", "playerkey", "2", "string"),
    Field("video_id", "video_id", "2", "string"),
    Field("https", "https", "2", "boolean"),
    Field("browser", "device", "2", "string"),
    Field("os", "device", "2", "string"),
    Field("device", "device", "2", "string"),
    Field("host", "host", "3", "string"),
    Field("loc1", "location", "3", "float"),
    Field("loc2", "location", "3", "float"),
    Field("country_name", "country_name", "3", "string"),
    Field("city", "city", "3", "string"),
)

# Top-level JSON keys every record of a feed must carry (case-sensitive).
REQUIRED_KEYS = {
    BEHAVIOR: (
        "session_id", "visitor_id", "time", "type", "playerkey", "video_id",
        "https", "action", "content_time", "content_total_time",
    ),
    DEMOGRAPHIC: (
        "session_id", "visitor_id", "time", "type", "playerkey", "video_id",
        "https", "device", "host", "location", "country_name", "city",
    ),
}

FIELDS = {BEHAVIOR: BEHAVIOR_FIELDS, DEMOGRAPHIC: DEMOGRAPHIC_FIELDS}

# Reject reasons, in the order they are tested.
REASONS = {
    BEHAVIOR: ("no_payload", "bad_json", "duplicate_key", "missing_field"),
    DEMOGRAPHIC: (
        "no_payload", "bad_json", "duplicate_key", "missing_field",
        "bad_device", "bad_location",
    ),
}


def columns(feed: str) -> list[str]:
    """Stored column names of a feed, in order."""
    return [f.column for f in FIELDS[feed]]


def cells(feed: str) -> list[tuple[str, str]]:
    """(family, qualifier) pairs of a feed's stored cells, in order."""
    return [(f.family, f.column) for f in FIELDS[feed]]


def typed_schema(feed: str) -> list[tuple[str, str]]:
    """(column, SQL type) of the canonical typed table, key first."""
    return [("key", "string")] + [(f.column, f.typed) for f in FIELDS[feed]]
