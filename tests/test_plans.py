"""Plan shape: built-in expressions only, filters and pruning reach the scan."""

import pytest

from revlens import jobs

REPORTS = ["kpi_snapshot", "mrr_waterfall", "cohort_retention", "revenue_by_segment",
           "account_health_scores", "customer_risk_register", "feature_adoption",
           "support_sla", "plan_movement_funnel", "churn_deep_dive", "monthly_kpis"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, smoke_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, smoke_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_snapshot_filters_reach_parquet(spark, smoke_dir):
    plan = plan_text(jobs.kpi_snapshot(spark, smoke_dir))
    assert "PushedFilters: [IsNotNull(is_trial), IsNotNull(mrr_amount)" in plan
    assert "ReadSchema: struct<account_id:string,start_date:date,end_date:date,mrr_amount:decimal(10,2),is_trial:boolean>" in plan


def test_usage_scan_is_pruned_and_filtered(spark, smoke_dir):
    plan = plan_text(jobs.usage_stats(spark, smoke_dir))
    assert "GreaterThanOrEqual(usage_date,2024-10-02)" in plan
    assert "feature_name" not in plan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_product_of_tables(spark, smoke_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, smoke_dir))
    assert "CartesianProduct" not in plan


def test_cohort_retention_does_not_expand_months(spark, smoke_dir):
    # Only the chosen offsets are tested, so no row per subscription-month.
    plan = plan_text(jobs.cohort_retention(spark, smoke_dir))
    assert "Generate" not in plan and "explode" not in plan


def test_usage_dedup_is_a_hash_distinct_after_one_exchange(spark, smoke_dir):
    plan = plan_text(jobs.feature_adoption(spark, smoke_dir))
    assert "hashpartitioning(usage_id" in plan
    assert "SortAggregate" not in plan
