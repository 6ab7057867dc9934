"""Command-style entry points: each job reads the five tables under a folder
and returns its report as a lazy DataFrame.

Every function takes ``(spark, path)``, where ``path`` is the folder holding
``accounts.parquet``, ``subscriptions.parquet``, ``feature_usage.parquet``,
``support_tickets.parquet`` and ``churn_events.parquet``. Default parameters
are those of :mod:`revlens.config`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from .operators import churn as churn_ops
from .operators import subscriptions as sub_ops
from .operators import support as support_ops
from .operators import usage as usage_ops
from .plans import (
    calendar, churn, churn_paths as paths, cohorts, dashboard, engagement, feature_sets, feedback, forecast, health, lifecycle, lifetime,
    plan_in_force, prediction, product, revenue, segments, support, usage_shifts,
)
from .sources import loading, quality
from .sources.store import TableStore, new_run_id, shared_work_dir
from .streaming.usage_stream import daily_usage_stream as _daily_usage_stream
from .streaming import ticket_errors
from .sources.schema import apply_defaults as _apply_defaults
from .tables import read_table, read_tables, table_path


def _t(spark: SparkSession, path: str):
    return read_tables(spark, path)


# Revenue ------------------------------------------------------------------

def kpi_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return revenue.kpi_snapshot(_t(spark, path))


def monthly_churn_rate(spark: SparkSession, path: str) -> DataFrame:
    return revenue.monthly_churn_rate(_t(spark, path))


def net_revenue_retention(spark: SparkSession, path: str) -> DataFrame:
    return revenue.net_revenue_retention(_t(spark, path))


def mrr_waterfall(spark: SparkSession, path: str) -> DataFrame:
    return revenue.mrr_waterfall(_t(spark, path))


def account_monthly_mrr(spark: SparkSession, path: str) -> DataFrame:
    return revenue.account_monthly_mrr(_t(spark, path))


def mrr_movements(spark: SparkSession, path: str) -> DataFrame:
    return revenue.mrr_movements(_t(spark, path))


def monthly_kpis(spark: SparkSession, path: str) -> DataFrame:
    return revenue.monthly_kpis(_t(spark, path))


def kpi_mom_changes(spark: SparkSession, path: str) -> DataFrame:
    return revenue.kpi_mom_changes(_t(spark, path))


def kpi_trend_labels(spark: SparkSession, path: str) -> DataFrame:
    return revenue.kpi_trend_labels(_t(spark, path))


def kpi_cards(spark: SparkSession, path: str) -> DataFrame:
    return revenue.kpi_cards(_t(spark, path))


def monthly_kpis_by_segment(spark: SparkSession, path: str) -> DataFrame:
    return revenue.monthly_kpis_by_segment(_t(spark, path))


def segment_cube(spark: SparkSession, path: str) -> DataFrame:
    return segments.segment_cube(_t(spark, path))


def mrr_growth_by_tier(spark: SparkSession, path: str) -> DataFrame:
    return revenue.mrr_growth_by_tier(_t(spark, path))


def monthly_churn_series(spark: SparkSession, path: str) -> DataFrame:
    return revenue.monthly_churn_series(_t(spark, path))


def nrr_series(spark: SparkSession, path: str) -> DataFrame:
    return revenue.nrr_series(_t(spark, path))


def churned_mrr_by_reason(spark: SparkSession, path: str) -> DataFrame:
    return revenue.churned_mrr_by_reason(_t(spark, path))


def revenue_by_segment(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_by_segment(_t(spark, path))


def active_mrr_by_industry(spark: SparkSession, path: str) -> DataFrame:
    return revenue.active_mrr_by_industry(_t(spark, path))


def arr_by_referral_source(spark: SparkSession, path: str) -> DataFrame:
    return revenue.arr_by_referral_source(_t(spark, path))


def mrr_concentration_by_tier(spark: SparkSession, path: str) -> DataFrame:
    return revenue.mrr_concentration_by_tier(_t(spark, path))


# Subscription steps ----------------------------------------------------------

def active_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    return sub_ops.active_subscriptions(read_table(spark, path, "subscriptions"))


def account_mrr(spark: SparkSession, path: str) -> DataFrame:
    return sub_ops.account_mrr(read_table(spark, path, "subscriptions"))


def collapse_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    return sub_ops.collapse_subscriptions(read_table(spark, path, "subscriptions"))


def subscription_months(spark: SparkSession, path: str) -> DataFrame:
    return sub_ops.subscription_months(read_table(spark, path, "subscriptions"))


def plan_movements(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return sub_ops.plan_movements(t.subscriptions, t.accounts)


def subscription_survival(spark: SparkSession, path: str) -> DataFrame:
    return lifecycle.subscription_survival(_t(spark, path))


def peak_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    return lifecycle.peak_subscriptions(_t(spark, path))


def renewals_at_risk(spark: SparkSession, path: str) -> DataFrame:
    return lifecycle.renewals_at_risk(_t(spark, path))


# Cohorts ---------------------------------------------------------------------

def cohort_sizes(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.cohort_sizes(_t(spark, path))


def cohort_activity(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.cohort_activity(_t(spark, path))


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.cohort_retention(_t(spark, path))


def cohort_retention_full(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.cohort_retention_full(_t(spark, path))


# Health ------------------------------------------------------------------------

def usage_stats(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return usage_ops.usage_stats(t.feature_usage, t.subscriptions)


def support_stats(spark: SparkSession, path: str) -> DataFrame:
    return support_ops.support_stats(read_table(spark, path, "support_tickets"))


def account_health_scores(spark: SparkSession, path: str) -> DataFrame:
    return health.account_health_scores(_t(spark, path))


def customer_risk_register(spark: SparkSession, path: str) -> DataFrame:
    return health.customer_risk_register(_t(spark, path))


def health_score_history(spark: SparkSession, path: str) -> DataFrame:
    return health.health_score_history(_t(spark, path))


def at_risk_accounts(spark: SparkSession, path: str) -> DataFrame:
    return health.at_risk_accounts(_t(spark, path))


def health_register_colored(spark: SparkSession, path: str) -> DataFrame:
    return health.health_register_colored(_t(spark, path))


# Product -----------------------------------------------------------------------

def feature_totals(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return usage_ops.feature_totals(t.feature_usage, t.subscriptions)


def feature_adoption(spark: SparkSession, path: str) -> DataFrame:
    return product.feature_adoption(_t(spark, path))


def top_features(spark: SparkSession, path: str) -> DataFrame:
    return product.top_features(_t(spark, path))


def feature_usage_monthly(spark: SparkSession, path: str) -> DataFrame:
    return product.feature_usage_monthly(_t(spark, path))


def feature_reach_approx(spark: SparkSession, path: str) -> DataFrame:
    return product.feature_reach_approx(_t(spark, path))


def feature_usage_shifts(spark: SparkSession, path: str) -> DataFrame:
    return usage_shifts.feature_usage_shifts(_t(spark, path))


def paying_but_quiet_accounts(spark: SparkSession, path: str) -> DataFrame:
    return engagement.paying_but_quiet_accounts(_t(spark, path))


# Support -----------------------------------------------------------------------

def tickets_with_plan_in_force(spark: SparkSession, path: str) -> DataFrame:
    return plan_in_force.tickets_with_plan_in_force(_t(spark, path))


def sla_breach_flags(spark: SparkSession, path: str) -> DataFrame:
    return support_ops.sla_breach_flags(read_table(spark, path, "support_tickets"))


def support_sla(spark: SparkSession, path: str) -> DataFrame:
    return support.support_sla(_t(spark, path))


def sla_breach_by_priority(spark: SparkSession, path: str) -> DataFrame:
    return support.sla_breach_by_priority(_t(spark, path))


def support_kpis(spark: SparkSession, path: str) -> DataFrame:
    return support.support_kpis(_t(spark, path))


def ticket_volume_monthly(spark: SparkSession, path: str) -> DataFrame:
    return support.ticket_volume_monthly(_t(spark, path))


def resolution_time_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return support.resolution_time_percentiles(_t(spark, path))


# Churn and accounts --------------------------------------------------------------

def latest_churn(spark: SparkSession, path: str) -> DataFrame:
    return churn_ops.latest_churn(read_table(spark, path, "churn_events"))


def churn_detail(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return churn_ops.churn_detail(t.churn_events, t.accounts)


def churn_paths(spark: SparkSession, path: str) -> DataFrame:
    return paths.churn_paths(_t(spark, path))


def churn_feedback_terms(spark: SparkSession, path: str) -> DataFrame:
    return feedback.churn_feedback_terms(_t(spark, path))


def churn_deep_dive(spark: SparkSession, path: str) -> DataFrame:
    return churn.churn_deep_dive(_t(spark, path))


def churn_reason_share(spark: SparkSession, path: str) -> DataFrame:
    return churn.churn_reason_share(_t(spark, path))


def churn_by_quarter_reason(spark: SparkSession, path: str) -> DataFrame:
    return churn.churn_by_quarter_reason(_t(spark, path))


def churn_reason_tier_matrix(spark: SparkSession, path: str) -> DataFrame:
    return churn.churn_reason_tier_matrix(_t(spark, path))


def reactivation_rate(spark: SparkSession, path: str) -> DataFrame:
    return churn.reactivation_rate(_t(spark, path))


def churn_preceding_plan_change(spark: SparkSession, path: str) -> DataFrame:
    return churn.churn_preceding_plan_change(_t(spark, path))


def plan_movement_funnel(spark: SparkSession, path: str) -> DataFrame:
    return churn.plan_movement_funnel(_t(spark, path))


def upgrades_vs_downgrades(spark: SparkSession, path: str) -> DataFrame:
    return churn.upgrades_vs_downgrades(_t(spark, path))


def accounts_by_tier(spark: SparkSession, path: str) -> DataFrame:
    return churn.accounts_by_tier(_t(spark, path))


def account_overview(spark: SparkSession, path: str) -> DataFrame:
    return churn.account_overview(_t(spark, path))


def date_dimension(spark: SparkSession, path: str) -> DataFrame:
    return calendar.date_dimension(_t(spark, path))


# Data quality -------------------------------------------------------------------

def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_not_null(_t(spark, path))


def check_primary_key(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_primary_key(_t(spark, path))


def check_foreign_key(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_foreign_key(_t(spark, path))


def check_type_bounds(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_type_bounds(_t(spark, path))


def table_row_counts(spark: SparkSession, path: str) -> DataFrame:
    return quality.table_row_counts(_t(spark, path))


def conform_schema(spark: SparkSession, path: str) -> DataFrame:
    """The subscriptions table in its declared names, order and types."""
    return read_table(spark, path, "subscriptions")


# Jobs that write ---------------------------------------------------------------
#
# Their outputs go under the cluster's shared checkpoint folder, in a store
# named after the job and the input folder, so reruns on the same input find
# their earlier commits.

def _store(spark: SparkSession, job: str, path: str) -> TableStore:
    tag = hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{shared_work_dir(spark)}/revlens/{job}/{tag}")


def refresh_dashboard_tables(spark: SparkSession, path: str) -> DataFrame:
    """Write every dashboard dataset as a named table; one row per table."""
    return dashboard.refresh_dashboard_tables(_t(spark, path), _store(spark, "dashboard", path))


def publish_dashboard_tables(spark: SparkSession, path: str) -> DataFrame:
    """Refresh every dashboard dataset and offer it to SQL users by name."""
    return dashboard.publish_dashboard_tables(_t(spark, path), _store(spark, "published_dashboard", path))


def validated_load(spark: SparkSession, path: str) -> DataFrame:
    """Check all declared rules and publish the tables that pass."""
    return loading.validated_load(_t(spark, path), _store(spark, "validated", path))


def publish_tables(spark: SparkSession, path: str) -> DataFrame:
    """Publish the five tables once (exact repeats removed) and register views."""
    return loading.publish_tables(_t(spark, path), _store(spark, "published", path))


def deduplicate_facts(spark: SparkSession, path: str) -> DataFrame:
    """Write usage and tickets without exact repeats; quarantine the repeats."""
    return loading.deduplicate_facts(_t(spark, path), _store(spark, "deduplicated", path))


def export_risk_register(spark: SparkSession, path: str) -> DataFrame:
    """Write the risk register as one CSV file and return the rows read back."""
    store = _store(spark, "exports", path)
    out = loading.export_csv(health.customer_risk_register(_t(spark, path)), store, "customer_risk_register")
    return loading.read_exported_csv(spark, out, loading.REGISTER_SCHEMA)


def churn_prediction(spark: SparkSession, path: str) -> DataFrame:
    """Learn which accounts churn, keep the model and its ranking quality, and score every active account."""
    return prediction.churn_prediction(_t(spark, path), _store(spark, "churn_prediction", path))


def learned_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    """Value every active subscription by how long such subscriptions last; keep the models, account totals and quality."""
    return lifetime.learned_lifetime_value(_t(spark, path), _store(spark, "lifetime_value", path))


def mrr_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Forecast month-end MRR per tier, and keep the forecast's quality on months that are known."""
    return forecast.mrr_forecast(_t(spark, path), _store(spark, "mrr_forecast", path))


def rolling_active_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Accounts active per feature in the days up to each day, from daily sketches that are kept."""
    return engagement.rolling_active_accounts(_t(spark, path), _store(spark, "reach", path))


def features_before_upgrade(spark: SparkSession, path: str) -> DataFrame:
    """Features that accounts used together in a quarter, and how often an upgrade followed."""
    return feature_sets.features_before_upgrade(_t(spark, path), _store(spark, "feature_sets", path))


def upgrade_to_churn(spark: SparkSession, path: str) -> DataFrame:
    """Follow each upgrade for 90 days, and write a summary of the outcomes per tier beside it."""
    store, run_id = _store(spark, "upgrades", path), new_run_id()
    followed_path = store.write("upgrade_to_churn", lifecycle.upgrade_to_churn(_t(spark, path)), run_id)
    followed = spark.read.parquet(followed_path)
    summary = store.write("upgrade_outcomes", lifecycle.upgrade_outcomes(followed), run_id)
    store.commit(run_id, [
        ("upgrade_to_churn", followed_path, followed.count()), ("upgrade_outcomes", summary, store.count_written(summary))
    ])
    return followed


def daily_usage_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream every usage file under ``path`` into daily totals per feature."""
    store = _store(spark, "usage_stream", path)
    return _daily_usage_stream(
        spark, f"{path.rstrip('/')}/feature_usage*.parquet",
        f"{store.root}/totals", f"{store.root}/_checkpoint",
    )


def tickets_after_errors(spark: SparkSession, path: str) -> DataFrame:
    """Stream the usage and ticket files under ``path``, and list tickets that follow errors within a week."""
    folder = path.rstrip("/")
    return ticket_errors.tickets_after_errors(
        read_table(spark, path, "subscriptions"), f"{folder}/feature_usage*.parquet", f"{folder}/support_tickets*.parquet",
        _store(spark, "ticket_errors", path),
    )


def apply_defaults(spark: SparkSession, path: str) -> DataFrame:
    """Churn events as stored, with a refund of 0 only if the file has no refund column at all."""
    return _apply_defaults(spark.read.parquet(table_path(path, "churn_events")), "churn_events")
