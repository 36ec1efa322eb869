import duckdb
import pandas as pd
import pytest
from viewpulse.plans import store


def frame(df):
    return df.toPandas().sort_values("key").reset_index(drop=True)


def test_cells_to_rows_matches_duckdb_sql(spark, odd):
    got = frame(store.behavior_cells_to_rows(spark, odd))
    con = duckdb.connect()
    con.sql(f"create view store_cells as select * from '{odd}/store_cells.parquet'")
    want = con.sql(store.BEHAVIOR_CELLS_TO_ROWS_SQL).df().sort_values("key").reset_index(drop=True)
    # Keys whose current cell is tied between different values may differ.
    ties = con.sql("""select row_key from store_cells where table_name = 'behavior'
        group by row_key, family, qualifier, version_ts having count(distinct value) > 1
        """).df()["row_key"]
    got = got[~got.key.isin(ties)].reset_index(drop=True)
    want = want[~want.key.isin(ties)].reset_index(drop=True)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_typed_views_cast_stored_text(spark, odd):
    typed = store.behavior_typed(spark, odd).toPandas().set_index("key")
    texts = store.behavior_cells_to_rows(spark, odd).toPandas().set_index("key")
    ms = texts[texts.time_event.str.len() == 13].index
    assert typed.loc[ms, "time_event"].isna().all()
    numeric = store.behavior_numeric(spark, odd).toPandas().set_index("key")
    assert numeric.loc[ms, "time_event"].notna().all()
    narrow = store.behavior_narrow(spark, odd)
    assert "time_event" not in narrow.columns and narrow.count() == len(typed)


def test_declaring_again_keeps_documents_and_managed_tables(spark, sf001):
    from viewpulse.plans.store import register_store_views

    register_store_views(spark, sf001)
    columns = spark.table("behavior_es").columns
    before = spark.table("behavior_es").count()
    spark.sql("INSERT INTO behavior_es SELECT " + ", ".join("NULL" for _ in columns))
    register_store_views(spark, sf001)
    assert spark.table("behavior_es").count() == before + 1
    spark.sql("DROP TABLE behavior_es")
    spark.range(3).write.saveAsTable("behavior_es")
    try:
        with pytest.raises(ValueError, match="managed"):
            register_store_views(spark, sf001)
        assert spark.table("behavior_es").count() == 3
    finally:
        spark.sql("DROP TABLE behavior_es")
