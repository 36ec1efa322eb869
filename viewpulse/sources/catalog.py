"""Catalog operations: declaring tables and views over stored data, snapshots,
and loading delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def drop_definitions(spark: SparkSession, names: list[str]) -> None:
    """Drop table or view definitions if present.

    External tables keep their files.  A managed table would lose them, so it
    is refused and stays as it is.
    """
    for name in names:
        if spark.catalog.dropTempView(name):
            continue
        if spark.catalog.tableExists(name):
            stored = spark.catalog.getTable(name).tableType
            if stored == "MANAGED":
                raise ValueError(f"{name} is a managed table; dropping it would delete its data")
            kind = "VIEW" if stored == "VIEW" else "TABLE"
            spark.sql(f"DROP {kind} IF EXISTS `{name}`")


def declare_view(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Expose a DataFrame plan over stored data under ``name`` without copying it."""
    df.createOrReplaceTempView(name)


def declare_external(spark: SparkSession, name: str, location: str, columns: list[tuple[str, str]],
                     fmt: str = "json") -> None:
    """Declare a table over files at ``location``; dropping it keeps the files."""
    cols = ", ".join(f"`{c}` {t}" for c, t in columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({cols}) USING {fmt} "
              f"LOCATION '{location}'")


def describe_columns(spark: SparkSession, names: list[str]) -> DataFrame:
    """object_name, ordinal (1-based), column_name, data_type of declared objects."""
    rows = []
    for name in names:
        for i, f in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((name, i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "object_name string, ordinal int, column_name string, data_type string")


def materialize(df: DataFrame, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` as a new table; fails, leaving the old one, if ``name`` exists."""
    df.write.format(fmt).option("path", location).mode("errorifexists").saveAsTable(name)
    return df.sparkSession.table(name)


def load_delimited_overwrite(spark: SparkSession, path: str, name: str, location: str,
                             columns: list[str], sep: str = "\x01") -> DataFrame:
    """Replace table ``name`` with the lines of a ``sep``-delimited text file.

    Fields are split on ``sep`` only (no quoting or escaping) and kept as
    text, empty fields included.  The table is overwritten, never appended.
    """
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), sep, -1)
    df = lines.select(*[F.get(parts, i).alias(c) for i, c in enumerate(columns)])
    df.write.format("parquet").option("path", location).mode("overwrite").saveAsTable(name)
    return spark.table(name)
