"""Column-level functions: payload parsing, stored-text casts, event time, geo."""

from viewpulse.functions.casts import to_bigint, to_boolean, to_float, to_int, typed
from viewpulse.functions.geo import geo_point, geo_problem, plain_float_text
from viewpulse.functions.payload import lenient_json, strip_log_prefix

__all__ = [
    "geo_point", "geo_problem", "lenient_json", "plain_float_text",
     "to_bigint", "to_boolean", "to_float", "to_int",
    "typed",
]
