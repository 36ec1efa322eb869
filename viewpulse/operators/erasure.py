"""Which lines and stored cells belong to visitors who asked to be forgotten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACE = "__place"


def line_place(line: str = "line") -> Column:
    """Identity of a line: equal lines belong to the same visitors."""
    return F.sha2(F.col(line), 256)


def cell_place() -> Column:
    """Identity of a stored row, which all its cells share."""
    return F.sha2(F.to_json(F.struct("table_name", "row_key")), 256)


def named_ids(line: str, lengths: list[int]) -> Column:
    """Texts of the given lengths that a line states as a visitor's id.

    Such a text follows the name ``visitor_id`` in any case, with only quotes,
    spaces and one colon between, and no letter, digit or '-' comes right after.
    """
    sizes = f"CAST(array({', '.join(map(str, lengths))}) AS array<int>)"
    name = rf"r'(?is)visitor_id(?=[\x22\x27 ]*:([\x22\x27 ]*)(.{{0,{max(lengths, default=0) + 1}}}))'"
    return F.expr(rf"""array_distinct(flatten(zip_with(
        regexp_extract_all({line}, {name}, 1), regexp_extract_all({line}, {name}, 2),
        (gap, rest) -> flatten(transform(sequence(0, length(gap)), at -> transform(
            filter({sizes}, n -> at + n <= length(gap || rest)
                   AND NOT substring(gap || rest, at + n + 1, 1) RLIKE r'[\p{{L}}\p{{N}}-]'),
            n -> substring(gap || rest, at + 1, n)))))))""")


def owned_lines(parsed: DataFrame, requests: DataFrame, lengths: list[int]) -> DataFrame:
    """Lines of the requested visitors, as place, visitor_id and number of rows.

    A valid line belongs to its visitor, a rejected one to each that it names.
    """
    ids = F.when(F.col("reason").isNull(), F.array("visitor_id")).otherwise(named_ids("line", lengths))
    return (parsed.select(line_place().alias(PLACE), F.explode(ids).alias("visitor_id"))
            .join(requests, "visitor_id").groupBy(PLACE, "visitor_id").agg(F.count("*").alias("n")))


def owned_cells(cells: DataFrame, requests: DataFrame, lengths: list[int]) -> DataFrame:
    """Cells of the requested visitors, as place, visitor_id and number of cells.

    A stored row belongs to every visitor whose id is or was in its visitor_id
    cell; without such a cell, to each whose id and a '-' begin its key.
    """
    named = F.when((F.col("family") == "1") & (F.col("qualifier") == "visitor_id"), F.col("value"))
    values = cells.groupBy(cell_place().alias(PLACE), "row_key", named.alias("visitor_id")).agg(F.count("*").alias("n"))
    rows = values.groupBy(PLACE, "row_key").agg(F.sum("n").alias("n"), F.count("visitor_id").alias("named"))
    sizes = F.lit(lengths).cast("array<int>")
    starts = F.transform(F.filter(sizes, lambda n: F.substring("row_key", n + 1, F.lit(1)) == "-"),
                         lambda n: F.substring("row_key", F.lit(1), n))
    unnamed = rows.where("named = 0").select(PLACE, F.explode(starts).alias("visitor_id"))
    owners = values.where("visitor_id IS NOT NULL").select(PLACE, "visitor_id").unionByName(unnamed)
    return owners.join(requests, "visitor_id").join(rows.select(PLACE, "n"), PLACE).select(PLACE, "visitor_id", "n")


def without(rows: DataFrame, place: Column, owned: DataFrame) -> DataFrame:
    """``rows`` unchanged, but for those at a place that somebody owns."""
    return rows.withColumn(PLACE, place).join(owned.select(PLACE).distinct(), PLACE, "left_anti").drop(PLACE)
