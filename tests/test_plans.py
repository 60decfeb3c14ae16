"""Physical-plan checks over every batch report job."""

import inspect

import pytest

from storelens.plans import click, delivery, ledger, subscription
# Jobs that write a derived table run it on every plan build; the checks read their sources' plans.
WRITERS = {"clean_orders_job", "clean_runs_job", "topping_bridges_job", "visit_flags_job", "product_funnel_job",
           "closing_balance_job", "closing_balance_filled_job", "history_job", "clean_job", "association_rules_job", "monthly_report_job",
           "payments_job", "order_facts_job"}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(click.visits_by_month_job(spark, small_dir))
    assert "ReadSchema: struct<visit_id:string,event_time:timestamp_ntz>" in plan or (
        "visit_id" in plan and "cookie_id" not in plan
    )


def test_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(subscription.annual_upgrades_job(spark, small_dir))
    assert "PushedFilters: [IsNotNull(plan_id), IsNotNull(start_date), EqualTo(plan_id,3)" in plan


def test_catalogue_join_is_broadcast(spark, small_dir):
    plan = _plan(click.product_funnel_at_least_once_job(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
