"""Jobs over the keyed store dump: bound rows, typed views, merges and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse import feeds
from viewpulse.operators.cells import cells_to_rows, merge_into_store
from viewpulse.operators.documents import DOCUMENTS
from viewpulse.operators.views import narrow_view, numeric_view, typed_view
from viewpulse.plans.current import keyed
from viewpulse.session import checkpoint_root, run_folder
from viewpulse.sources import catalog
from viewpulse.sources.tables import read_store_cells

def _cells_to_rows_sql(feed: str) -> str:
    """DuckDB SQL binding the latest version of each known cell to columns."""
    pairs = ", ".join(f"('{fam}','{q}')" for fam, q in feeds.cells(feed))
    cols = ",\n  ".join(f"max(value) FILTER (WHERE qualifier = '{q}') AS {q}"
                        for _, q in feeds.cells(feed))
    return f"""
WITH cur AS (
  SELECT row_key, family, qualifier, arg_max(value, version_ts) AS value
  FROM store_cells
  WHERE table_name = '{feed}' AND (family, qualifier) IN ({pairs})
  GROUP BY ALL
)
SELECT row_key AS key,
  {cols}
FROM cur GROUP BY row_key
"""


# DuckDB casts of the stored-text rules, per typed-view type.
_SQL_CASTS = {
    "string": "{c}",
    "int": "CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+([.][0-9]*)?$') THEN "
           "TRY_CAST(regexp_extract({c}, '^([+-]?[0-9]+)', 1) AS INTEGER) END",
    "boolean": "CASE lower({c}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "float": "CASE WHEN {c} = 'NaN' THEN 'NaN'::FLOAT WHEN regexp_matches({c}, "
             "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN "
             "TRY_CAST({c} AS FLOAT) END",
}


def _typed_view_sql(feed: str) -> str:
    cols = ", ".join(_SQL_CASTS[t].format(c=c) + f" AS {c}"
                     for c, t in feeds.typed_schema(feed)[1:])
    return f"SELECT key, {cols} FROM ({_cells_to_rows_sql(feed)})"


# DuckDB statement of behavior_cells_to_rows over the store dump: the latest
# version of each known cell, bound to columns by key.
BEHAVIOR_CELLS_TO_ROWS_SQL = _cells_to_rows_sql(feeds.BEHAVIOR)

# DuckDB statement of the typed views over the store dump: the current cells of
# each key bound to columns and cast by the stored-text rules.
BEHAVIOR_TYPED_VIEW_SQL = _typed_view_sql(feeds.BEHAVIOR)
DEMOGRAPHIC_TYPED_VIEW_SQL = _typed_view_sql(feeds.DEMOGRAPHIC)


def stored_rows(spark: SparkSession, base: str, feed: str) -> DataFrame:
    return cells_to_rows(read_store_cells(spark, base), feed)


def behavior_cells_to_rows(spark: SparkSession, base: str) -> DataFrame:
    """Current stored behavior cells bound to text columns, one row per key."""
    return stored_rows(spark, base, feeds.BEHAVIOR)


def behavior_typed(spark: SparkSession, base: str) -> DataFrame:
    return typed_view(stored_rows(spark, base, feeds.BEHAVIOR), feeds.BEHAVIOR)


def demographic_typed(spark: SparkSession, base: str) -> DataFrame:
    return typed_view(stored_rows(spark, base, feeds.DEMOGRAPHIC), feeds.DEMOGRAPHIC)


def behavior_narrow(spark: SparkSession, base: str) -> DataFrame:
    return narrow_view(stored_rows(spark, base, feeds.BEHAVIOR), feeds.BEHAVIOR)


def demographic_narrow(spark: SparkSession, base: str) -> DataFrame:
    return narrow_view(stored_rows(spark, base, feeds.DEMOGRAPHIC), feeds.DEMOGRAPHIC)


def behavior_numeric(spark: SparkSession, base: str) -> DataFrame:
    return numeric_view(stored_rows(spark, base, feeds.BEHAVIOR), feeds.BEHAVIOR)


def demographic_numeric(spark: SparkSession, base: str) -> DataFrame:
    return numeric_view(stored_rows(spark, base, feeds.DEMOGRAPHIC), feeds.DEMOGRAPHIC)


def merge_lines_into_store(spark: SparkSession, base: str) -> DataFrame:
    """Apply all valid lines of both feeds to the store; return its current cells.

    The merged store is written as a new snapshot folder, never over the dump
    being read, and the result is a scan of that snapshot.
    """
    merged = merge_into_store(read_store_cells(spark, base),
                              keyed(spark, base, feeds.BEHAVIOR),
                              keyed(spark, base, feeds.DEMOGRAPHIC))
    folder = run_folder(spark, "store_snapshot")
    merged.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def register_store_views(spark: SparkSession, base: str) -> DataFrame:
    """Drop and redeclare behavior, demographic, behavior_es and demographic_es.

    behavior and demographic are views of the typed tables over the stored
    cells; the two export targets are external JSON tables, so dropping them
    never deletes documents.  Their documents
    stay in fixed folders under the checkpoint root, where a later declaration
    finds them again.  Returns the declared columns.
    """
    names = ["behavior", "demographic", "behavior_es", "demographic_es"]
    catalog.drop_definitions(spark, names)
    catalog.declare_view(spark, "behavior", behavior_typed(spark, base))
    catalog.declare_view(spark, "demographic", demographic_typed(spark, base))
    exports = f"{checkpoint_root(spark)}/viewpulse/exports"
    for feed, name in ((feeds.BEHAVIOR, "behavior_es"), (feeds.DEMOGRAPHIC, "demographic_es")):
        docs = DOCUMENTS[feed](stored_rows(spark, base, feed)).drop("doc_id")
        cols = [(f.name, f.dataType.simpleString()) for f in docs.schema.fields]
        catalog.declare_external(spark, name, f"{exports}/{name}", cols)
    return catalog.describe_columns(spark, names)
