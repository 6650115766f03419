"""Physical plans have the shape each operator exists for: bucketed joins
without a shuffle, filters pushed into the scan, per-task top-n limits and
broadcast lookups."""

from __future__ import annotations

from tidewater.plans import event_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_limits_before_the_shuffle(spark, small_dir):
    plan = event_reports.latest_events_per_user(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_top_k_is_take_ordered(spark, small_dir):
    plan = _plan(event_reports.top_active_users(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_salted_join_broadcasts_hot_keys(spark, small_dir):
    plan = _plan(event_reports.salted_profile_join(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_event_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(event_reports.user_daily_summary(spark, small_dir))
    assert "ReadSchema: struct<value:binary,topic:string>" in plan
    assert "EqualTo(topic,events)" in plan
