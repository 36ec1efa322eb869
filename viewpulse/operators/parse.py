"""Parse and validate raw log lines into stored field texts.

One verdict per line: a reject reason, or the stored texts of the record and
its row key.  A record is all or nothing: when any test fails every field is
null.  This is a narrow, per-row transformation (no shuffle) built from
Spark's JSON functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse import feeds
from viewpulse.functions import payload as P


def row_key(visitor_id: Column, session_id: Column, time_text: Column) -> Column:
    """visitor-session-time joined with '-' and no escaping."""
    return F.concat_ws("-", visitor_id, session_id, time_text)


def _null_as_text(c: Column) -> Column:
    # JSON null is stored as the text 'null'.
    return F.coalesce(c, F.lit("null"))


def parse_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Add ``reason``, ``key`` and the stored field texts to each line.

    Input columns are kept (``seq``, ``line`` and any others).  Reasons, in
    the order tested: no_payload (no '{'), bad_json, duplicate_key (a repeated
    top-level key), missing_field, and for the demographic feed bad_device
    (a device leaf absent or not a JSON string) and bad_location (not an array
    of at least two items).
    """
    required = feeds.REQUIRED_KEYS[feed]
    payload = P.strip_log_prefix(F.col("line"))
    norm = P.lenient_json(payload)
    staged = lines.select(
        "*",
        payload.alias("_payload"),
        P.top_level_keys(norm).alias("_keys"),
        P.text_fields(norm, required).alias("_p"),
    )
    staged = staged.withColumn("_numbers", P.rewritten_numbers(P.lenient_json(F.col("_payload")), F.col("_p"), required))

    keys = F.col("_keys")
    reason = (
        F.when(F.col("_payload").isNull(), F.lit("no_payload"))
        .when(keys.isNull() | F.col("_p")[P.UNREADABLE].isNotNull(), F.lit("bad_json"))
        .when(P.has_duplicate_key(keys), F.lit("duplicate_key"))
        .when(P.missing_any(keys, required), F.lit("missing_field"))
    )

    texts: dict[str, Column] = {}
    for f in feeds.FIELDS[feed]:
        if f.json not in ("device", "location"):
            texts[f.column] = F.coalesce(F.get("_numbers", required.index(f.json)), F.col("_p")[f.json], F.lit("null"))

    if feed == feeds.DEMOGRAPHIC:
        staged = staged.withColumn("_dev", P.device_leaves(F.col("_p")["device"]))
        staged = staged.withColumn("_loc", P.location_items(F.col("_p")["location"]))
        reason = (
            reason.when(~F.col("_dev")["ok"], F.lit("bad_device"))
            .when(F.coalesce(F.size("_loc") < 2, F.lit(True)), F.lit("bad_location"))
        )
        texts["browser"] = F.col("_dev")["browser"]
        texts["os"] = F.col("_dev")["os"]
        texts["device"] = F.col("_dev")["device"]
        texts["loc1"] = _null_as_text(F.get(F.col("_loc"), 0))
        texts["loc2"] = _null_as_text(F.get(F.col("_loc"), 1))

    staged = staged.withColumn("_reason", reason)
    ok = F.col("_reason").isNull()
    verdict = [F.col("_reason").alias("reason"),
               F.when(ok, row_key(texts["visitor_id"], texts["session_id"],
                                  texts["time_event"])).alias("key")]
    verdict += [F.when(ok, texts[c]).alias(c) for c in feeds.columns(feed)]
    # The verdict leaves through a one-row generator.  A filter on a generated
    # column is never pushed below the generator, so filtering on ``reason``
    # cannot drag the JSON parse into the scan's filter, where Catalyst would
    # inline it once per use and run it again after the filter.
    return staged.select(*lines.columns, F.inline(F.array(F.struct(*verdict))))


def verdicts(lines: DataFrame, feed: str) -> DataFrame:
    """One row per line: seq, reason, key and the stored texts."""
    return parse_lines(lines, feed).select("seq", "reason", "key", *feeds.columns(feed))


def valid_records(parsed: DataFrame) -> DataFrame:
    """Lines that passed every test."""
    return parsed.where(F.col("reason").isNull())


def rejected_records(parsed: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Lines that failed a test: what identifies them, the raw line unchanged, and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*order, "line", "reason")
