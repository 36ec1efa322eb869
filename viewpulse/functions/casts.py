"""Schema-on-read casts of stored texts.

Stored values are texts.  The typed views read them with these rules: a bad
value becomes null in its own column and the row stays.  Plain ``cast`` throws
on bad text in ANSI mode and ``try_cast`` is too lenient (it trims spaces,
accepts '1' as true and drops fractions as null), so each rule guards the cast
with an explicit pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^([+-]?[0-9]+)(\.[0-9]*)?$"
# Decimal text a float is read from.
FLOAT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def integer_part(text: Column, sql_type: str) -> Column:
    """Integer part of plain decimal text as ``int`` or ``bigint``; null otherwise.

    '12.7' gives 12, '-3' gives -3; text with letters, spaces or a value
    outside the type's range gives null.
    """
    digits = F.regexp_extract(text, PLAIN_DECIMAL, 1)
    return F.when(text.rlike(PLAIN_DECIMAL), digits.try_cast(sql_type))


def to_int(text: Column) -> Column:
    return integer_part(text, "int")


def to_bigint(text: Column) -> Column:
    return integer_part(text, "bigint")


def to_boolean(text: Column) -> Column:
    """'true' or 'false' in any case; anything else is null."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def to_float(text: Column) -> Column:
    """32-bit float from decimal text; exactly 'NaN' gives NaN; else null."""
    return (
        F.when(text == "NaN", F.lit(float("nan")).cast("float"))
        .when(text.rlike(FLOAT_TEXT), text.try_cast("float"))
    )


CASTS = {"int": to_int, "boolean": to_boolean, "float": to_float, "bigint": to_bigint}


def typed(text: Column, sql_type: str) -> Column:
    """Apply the stored-text rule for ``sql_type``; strings are kept unchanged."""
    if sql_type == "string":
        return text
    return CASTS[sql_type](text)
