"""Geo point text for the search index: 'lat,lon' from two 32-bit coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_float_text(x: Column) -> Column:
    """Shortest text that reads back to the same 32-bit float, without exponent.

    Spark renders a float with the fewest round-trip digits but switches to an
    exponent below 1e-3 or from 1e7 on; those are re-spelled as plain
    decimals through an exact decimal cast.  Always at least one digit after
    the point: 0 gives '0.0'.
    """
    text = x.cast("string")
    plain = F.regexp_replace(
        text.try_cast("decimal(38,20)").cast("string"), r"(\.[0-9]*?)0+$", "$1"
    )
    plain = F.regexp_replace(plain, r"\.$", ".0")
    plain = F.when(plain.contains("."), plain).otherwise(F.concat(plain, F.lit(".0")))
    return F.when(text.rlike("[eE]"), plain).otherwise(text)


def usable(lat: Column, lon: Column) -> Column:
    """Both coordinates present, not NaN and in range."""
    return (
        lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
        & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    )


def geo_point(lat: Column, lon: Column) -> Column:
    """'lat,lon' when both coordinates are usable, else null."""
    return F.when(
        usable(lat, lon), F.concat(plain_float_text(lat), F.lit(","), plain_float_text(lon))
    )


def geo_problem(lat: Column, lon: Column) -> Column:
    """Why no geo point can be formed: 'missing', 'out_of_range', or null if usable."""
    missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    return (
        F.when(missing, F.lit("missing"))
        .when(~usable(lat, lon), F.lit("out_of_range"))
    )
