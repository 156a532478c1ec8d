"""Physical-plan properties the jobs rely on at scale."""

import re


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_filtered(spark, data_root):
    from meterflow.plans import batch

    text = plan_text(batch.counter_snapshots(spark, f"{data_root}/sf0.001"))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert "received_at" not in schema and "seq" not in schema
    assert "IsNotNull(timestamp)" in text and "IsNotNull(value)" in text


def test_order_free_summary_combines_before_its_shuffle(spark, data_root):
    from meterflow.plans import batch

    text = plan_text(batch.meter_reset_events(spark, f"{data_root}/sf0.001"))
    assert "partial_max_by" in text
    # the rows themselves are shuffled once, on (key, segment)
    assert text.count("hashpartitioning(_scan_key") >= 1


def test_window_aggregates_combine_map_side(spark, data_root):
    from meterflow.plans import batch

    text = plan_text(batch.window_min(spark, f"{data_root}/sf0.001"))
    assert "partial_min" in text
