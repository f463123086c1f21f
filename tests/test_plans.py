"""Physical plans: pruning and pushdown reach the scan, small parameter tables
are broadcast, and only the estimated fit runs Python."""

from __future__ import annotations

import os

from yieldcast import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_report_scan_reads_only_needed_columns(spark):
    plan = plan_of(jobs.weekly_sell_through(spark, data_dir()))
    schema = plan[plan.index("ReadSchema: struct<") :].split(">")[0]
    assert schema.startswith("ReadSchema: struct<log_id:bigint,week_start:date,impressions_available:bigint")
    assert "ad_unit" not in schema and "user_segment" not in schema and "device_type" not in schema
    assert "Python" not in plan and "ArrowEval" not in plan


def test_campaign_window_does_not_filter_weeks_before_corrections_are_seen(spark):
    # A correction may move a line out of the window, so both versions must be read.
    plan = plan_of(jobs.campaign_window(spark, data_dir()))
    scan = plan[plan.index("PushedFilters: ") :].split("]")[0]
    assert "week_start" not in scan


def test_multipliers_are_broadcast(spark):
    df = jobs.event_uplift(spark, data_dir())
    df.collect()
    assert "BroadcastHashJoin" in plan_of(df)


def test_only_the_estimated_fit_runs_python(spark):
    assert "FlatMapGroupsInPandas" in plan_of(jobs.holt_winters_estimated_fit(spark, data_dir()))
    for name in ["holt_winters_grid_fit", "net_availability", "deal_feasibility", "rfp_match", "log_quality_report"]:
        plan = plan_of(getattr(jobs, name)(spark, data_dir()))
        assert "Pandas" not in plan and "BatchEvalPython" not in plan, name


def test_forecasts_and_elasticity_read_the_log_once(spark):
    for name in ["cell_supply_forecast", "unit_supply_forecast", "unit_price_elasticity", "weekly_restatement"]:
        plan = getattr(jobs, name)(spark, data_dir())._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == 1, name


def test_scenarios_start_from_the_stored_weekly_history(spark):
    plan = jobs.deal_scenarios(spark, data_dir())._jdf.queryExecution().optimizedPlan().toString()
    assert "log_id" not in plan


def test_quality_report_keeps_no_hash_table_of_lines(spark):
    plan = plan_of(jobs.log_quality_report(spark, data_dir()))
    keys = [text.split("]")[0] for text in plan.split("Aggregate(keys=[")[1:]]
    assert keys and not any("log_id" in k for k in keys)
