"""Physical plan shape of the main jobs: what should and should not be planned."""

import re

import pytest

from revbridge.operators import revenue
from revbridge.plans import checks, datasets, reports

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")

JOBS = {
    "subscription_months": datasets.subscription_months,
    "account_mrr_changes": datasets.account_mrr_changes,
    "mrr_waterfall_detail": datasets.mrr_waterfall_detail,
    "mrr_waterfall_monthly": datasets.mrr_waterfall_monthly,
    "dim_accounts": datasets.dim_accounts,
    "support_ticket_facts": datasets.support_ticket_facts,
    "feature_usage_monthly": datasets.feature_usage_monthly,
    "waterfall_by_segment": reports.waterfall_by_segment,
    "top_accounts_by_mrr": reports.top_accounts_by_mrr,
    "usage_outside_subscription": reports.usage_outside_subscription,
    "subscription_renewal_chains": reports.subscription_renewal_chains,
    "trial_conversion": reports.trial_conversion,
    "quality_test_run": checks.quality_test_run,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_pairwise_joins(spark, sf_small, name):
    plan = _plan(JOBS[name](spark, sf_small))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_bridge_has_no_distinct_expansion(spark, sf_small):
    assert "Expand" not in _plan(datasets.mrr_waterfall_monthly(spark, sf_small))


def test_account_months_are_summed_up_without_a_join(spark, sf_small, monkeypatch):
    """A join would broadcast them, since Spark expects few; and tasks must grow in number, not in size."""
    monkeypatch.setattr(revenue, "ROWS_PER_TASK", 10)
    plan = _plan(datasets.account_monthly_mrr(spark, sf_small))
    rows = datasets.staged_accounts(spark, sf_small).count() + datasets.staged_subscriptions(spark, sf_small).count()
    assert "Join" not in plan and plan.count("Exchange") == 1
    assert f", {1 + rows // 10}), REPARTITION_BY_NUM" in plan


def test_churn_events_meet_movements_without_a_join(spark, sf_small):
    plan = _plan(reports.churn_event_movement_match(spark, sf_small))
    assert "Join [account_id" not in plan


def test_contracts_and_account_months_are_not_broadcast(spark, sf_small):
    plan = _plan(reports.mrr_change_drivers(spark, sf_small))
    assert "SortMergeJoin [account_id" in plan and "BroadcastHashJoin [account_id" not in plan


@pytest.mark.parametrize("job", [
    datasets.mrr_waterfall_detail, datasets.dim_accounts, checks.dq_relationships, datasets.feature_usage_monthly,
    datasets.support_ticket_facts, reports.account_month_activity])
def test_tables_that_grow_with_accounts_are_not_broadcast(spark, sf_small, job):
    """They look small to Spark by their files, but a broadcast holds them whole in the driver's memory."""
    plan = _plan(job(spark, sf_small))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_activity_joins_keep_account_months_partitioned_by_account(spark, sf_small):
    """Dealt anew by account and month, they would fill a fixed number of tasks, which grow with the tables."""
    plan = _plan(reports.account_month_activity(spark, sf_small))
    assert "SortMergeJoin [account_id" in plan and not re.search(r"SortMergeJoin \[account_id#\d+, month_date", plan)


def test_top_accounts_limits_before_shuffle(spark, sf_small):
    assert "WindowGroupLimit" in _plan(reports.top_accounts_by_mrr(spark, sf_small))


def test_subscription_months_need_no_shuffle(spark, sf_small):
    plan = _plan(datasets.subscription_months(spark, sf_small))
    assert "Exchange" not in plan and "Generate" in plan


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    df = reports.late_usage_arrivals(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(usage_date)]" in text
    assert "ReadSchema: struct<usage_date:date,usage_count:bigint,loaded_at:timestamp_ntz>" in text


def _usage_aggregated_below_join(df) -> bool:
    """True when usage rows are aggregated per subscription before any join consumes them."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(lines) if "Join " in line)
    below = lines[join + 1:]
    agg = next(i for i, line in enumerate(below) if "Aggregate [subscription_id" in line)
    usage_scan = next(i for i, line in enumerate(below) if "Relation [usage_id" in line)
    return agg < usage_scan


def test_usage_is_aggregated_before_joining_subscriptions(spark, sf_small):
    assert _usage_aggregated_below_join(datasets.feature_usage_monthly(spark, sf_small))
    assert _usage_aggregated_below_join(reports.feature_adoption_monthly(spark, sf_small))
    assert _usage_aggregated_below_join(reports.approx_feature_reach(spark, sf_small))


SHUFFLE_BUDGET = {
    "mrr_waterfall_detail": 5,
    "mrr_waterfall_monthly": 4,
    "dim_accounts": 4,
    "feature_usage_monthly": 5,
    "support_ticket_facts": 3,
}


@pytest.mark.parametrize("name", sorted(SHUFFLE_BUDGET))
def test_shuffle_budget_without_broadcasts(spark, sf_small, name):
    """With every join side treated as large, the core jobs stay within their number of hash shuffles."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        plan = _plan(JOBS[name](spark, sf_small))
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert plan.count("Exchange hashpartitioning") <= SHUFFLE_BUDGET[name], plan
