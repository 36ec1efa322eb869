"""Column functions that turn a raw log line into parsed JSON parts.

All of them are built-in Spark expressions (regular expressions, JSON
functions), so they run inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal in double or single quotes, with backslash escapes.
_STRING_LITERAL = r"""("(?:[^"\\]++|\\[\s\S])*+"|'(?:[^'\\]++|\\[\s\S])*+')"""
# A comma directly before a closing brace or bracket, outside string literals.
_TRAILING_COMMA = _STRING_LITERAL + r"""|,(?=\s*[}\]])"""
# An unquoted object key (after '{' or ','), outside string literals.
_BARE_KEY = _STRING_LITERAL + r"""|(?<=[{,])(\s*)([A-Za-z_$][A-Za-z0-9_$]*)(?=\s*:)"""
# Cheap test for text that may need the rewrite: a comma before a closing
# bracket, or a letter right after '{' or ','.
_MAYBE_LENIENT = r""",\s*[}\]]|[{,]\s*[A-Za-z_$]"""
# A string literal and the empty pair of quotes that quoting bare keys leaves behind it.
_AFTER_LITERAL = _STRING_LITERAL + r"""(?:"")?"""

# Field that holds the text of an object that the JSON reader refuses.
UNREADABLE = "__unreadable"
JSON_OPTIONS = {"allowSingleQuotes": "true", "allowUnquotedFieldNames": "true",
                "columnNameOfCorruptRecord": UNREADABLE}


def strip_log_prefix(line: Column) -> Column:
    """The line from its first '{' to the end, unchanged; null without '{'."""
    pos = F.instr(line, "{")
    return F.when(pos > 0, F.substr(line, pos))


def lenient_json(payload: Column) -> Column:
    """Rewrite lenient JSON into text the strict JSON functions accept.

    Trailing commas before '}' or ']' are dropped and bare object keys get
    double quotes.  String literals (single or double quoted) are matched
    first and copied unchanged, so their contents are never rewritten.
    Single-quoted strings stay as they are: Spark's JSON reader accepts them.
    Only payloads that may hold such syntax are rewritten; the rest pass
    through after one cheap pattern test.
    """
    no_commas = F.regexp_replace(payload, _TRAILING_COMMA, "$1")
    # A string-literal match gets an empty pair of quotes behind it, which the
    # second pass takes away; no JSON text has two literals side by side.
    quoted = F.regexp_replace(no_commas, _BARE_KEY, '$1$2"$3"')
    rewritten = F.regexp_replace(quoted, _AFTER_LITERAL, "$1")
    return F.when(payload.rlike(_MAYBE_LENIENT), rewritten).otherwise(payload)


def top_level_keys(json_text: Column) -> Column:
    """Keys of the outermost object, repeats included; null if not valid JSON."""
    return F.json_object_keys(json_text)


def has_duplicate_key(keys: Column) -> Column:
    return F.size(keys) != F.size(F.array_distinct(keys))


def missing_any(keys: Column, required: tuple[str, ...]) -> Column:
    """True when any of the required keys is absent (case-sensitive)."""
    present = [F.array_contains(keys, F.lit(k)) for k in required]
    cond = present[0]
    for p in present[1:]:
        cond = cond & p
    return ~cond


def text_fields(json_text: Column, names: tuple[str, ...]) -> Column:
    """Parse the object into a struct of JSON value texts.

    Strings come back unchanged, numbers and booleans as their JSON text
    (decimals as the shortest text of the double), objects and arrays as
    compact JSON, and JSON null as SQL null.  ``UNREADABLE`` is null unless the
    text is no JSON object, for example because of a raw line break in a string.
    """
    schema = "struct<" + ", ".join(f"`{n}`: string" for n in (*names, UNREADABLE)) + ">"
    return F.from_json(json_text, schema, JSON_OPTIONS)


# How the JSON reader writes decimal numbers below 0.001 and from 10,000,000 on.
_WITH_EXPONENT = r"^-?[0-9]\.[0-9]+E"


def decimal_text(text: Column) -> Column:
    """The fewest digits that read back as the same double, from a text with an exponent.

    Plain from 0.0001 up to 10^16, with a digit after the point; beyond that
    like 2e+23 or 1.5e-07.
    """
    rounded = F.format_string("%.15e", text.cast("double"))        # the reader may write a digit too many
    short = F.when(rounded.cast("double") == text.cast("double"), F.upper(rounded)).otherwise(text)
    digits = F.regexp_replace(F.regexp_extract(short, "^(.*)E", 1), r"\.?0+$", "")
    power = F.regexp_extract(short, r"E\+?(-?[0-9]+)$", 1).cast("int")
    plain = F.regexp_replace(short.try_cast("decimal(38,21)").cast("string"), r"(\.[0-9]+?)0*$", "$1")
    return F.when(power.between(-4, 15), plain).otherwise(
        F.concat(digits, F.when(power < 0, "e-").otherwise("e+"), F.format_string("%02d", F.abs(power))))


def number_text(value: Column) -> Column:
    """Text of a variant that is a decimal number; null for all others."""
    text = F.try_variant_get(value, "$", "double").cast("string")
    return F.when(F.schema_of_variant(value).rlike("^(DECIMAL|DOUBLE|FLOAT)"),
                  F.when(text.contains("E"), decimal_text(text)).otherwise(text))


def rewritten_numbers(json_text: Column, fields: Column, names: tuple[str, ...]) -> Column:
    """Texts of the fields ``names`` that are decimal numbers, else null, as an array.

    ``fields`` is what ``text_fields`` made of the same text.  The array is null
    for the many objects none of whose texts looks like a number with an
    exponent; only the others are parsed again, to tell numbers from strings.
    """
    values = F.from_json(json_text, "struct<" + ", ".join(f"`{n}`: variant" for n in names) + ">", JSON_OPTIONS)
    texts = F.transform(F.array(values), lambda v: F.transform(F.array(*[v[n] for n in names]), number_text))
    suspect = F.lit(False)
    for n in names:
        suspect = suspect | fields[n].rlike(_WITH_EXPONENT)
    return F.when(suspect, F.get(texts, 0))


# Nested device object, with each leaf kept as a variant so its JSON type can
# be checked.
_DEVICE_SCHEMA = (
    "struct<browser: struct<family: variant>, os: struct<name: variant>, "
    "device: struct<type: variant>>"
)


def device_leaves(device_json: Column) -> Column:
    """Struct (browser, os, device, ok) from the device object's JSON text.

    ok is true only when device.browser.family, device.os.name and
    device.device.type all exist and are JSON strings.
    """
    dev = F.from_json(device_json, _DEVICE_SCHEMA)
    leaves = [dev["browser"]["family"], dev["os"]["name"], dev["device"]["type"]]
    ok = F.lit(True)
    for leaf in leaves:
        ok = ok & F.coalesce(F.schema_of_variant(leaf) == F.lit("STRING"), F.lit(False))
    texts = [F.variant_get(leaf, "$", "string") for leaf in leaves]
    return F.struct(
        texts[0].alias("browser"), texts[1].alias("os"), texts[2].alias("device"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def location_items(location_json: Column) -> Column:
    """Array of item texts from the location array's JSON text; null if not an array."""
    texts = F.transform(F.from_json(location_json, "array<variant>"),
                        lambda v: F.coalesce(number_text(v), F.try_variant_get(v, "$", "string")))
    return F.when(location_json.rlike("[0-9]E"), texts).otherwise(F.from_json(location_json, "array<string>"))
