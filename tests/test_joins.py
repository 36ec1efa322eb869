import pandas as pd
from helpers import BEHAVIOR, DEMOGRAPHIC, log_df
from viewpulse.operators.parse import parse_lines, valid_records
from viewpulse.operators.upsert import upsert
from viewpulse.operators.views import typed_view
from viewpulse.plans import reports


def typed(spark, lines, feed):
    return typed_view(upsert(valid_records(parse_lines(log_df(spark, lines), feed)), feed), feed)


def test_actions_by_country_equals_grouped_join(spark, sf001):
    joined = reports.visitor_join(spark, sf001).toPandas()
    want = (joined.groupby(["country_name", "action"])
            .agg(n_pairs=("visitor_id", "size"), n_visitors=("visitor_id", "nunique"))
            .reset_index().sort_values(["country_name", "action"]).reset_index(drop=True))
    got = (reports.actions_by_country(spark, sf001).toPandas()
           .sort_values(["country_name", "action"]).reset_index(drop=True))
    pd.testing.assert_frame_equal(got, want, check_dtype=False)
    fan = reports.join_fanout_by_visitor(spark, sf001).toPandas()
    assert fan.n_pairs.sum() == len(joined)


def test_snapshot_table_refuses_existing_name(spark, odd):
    import pytest

    first = reports.visitor_join_table(spark, odd, name="vj_snapshot_test")
    n = first.count()
    with pytest.raises(Exception):
        reports.visitor_join_table(spark, odd, name="vj_snapshot_test")
    assert spark.table("vj_snapshot_test").count() == n


def test_register_views_twice_keeps_data(spark, odd):
    from viewpulse.plans import store

    first = store.register_store_views(spark, odd).toPandas()
    n = spark.table("behavior").count()
    second = store.register_store_views(spark, odd).toPandas()
    assert first.equals(second)
    assert spark.table("behavior").count() == n
    cols = second[second.object_name == "behavior_es"].column_name.tolist()
    assert cols == ["session_id", "visitor_id", "@time", "type", "playerkey", "video_id", "https",
                    "action", "content_time", "content_total_time"]
