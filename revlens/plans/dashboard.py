"""Dashboard refresh: compute every dataset behind the dashboard and publish
each as a named output table."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..sources.store import TableStore, new_run_id
from ..tables import Tables, shared_keys
from . import churn, cohorts, health, product, revenue, support


def dashboard_datasets(t: Tables, report_date=config.REPORT_DATE, prior_date=config.PRIOR_DATE,
                       first_month=config.FIRST_MONTH, last_month=config.LAST_MONTH) -> dict:
    """Name -> zero-argument builder of each dataset that neither gives nor takes rows of another one."""
    return {
        "kpi_snapshot": lambda: revenue.kpi_snapshot(t, report_date, prior_date),
        "kpi_cards": lambda: revenue.kpi_cards(t, last_month),
        "kpi_trend_labels": lambda: revenue.kpi_trend_labels(t, first_month, last_month),
        "mrr_waterfall": lambda: revenue.mrr_waterfall(t, first_month, last_month),
        "mrr_growth_by_tier": lambda: revenue.mrr_growth_by_tier(t, first_month, last_month),
        "active_mrr_by_industry": lambda: revenue.active_mrr_by_industry(t, report_date),
        "revenue_by_segment": lambda: revenue.revenue_by_segment(t, report_date),
        "cohort_retention": lambda: cohorts.cohort_retention(t, report_date),
        "churn_reason_share": lambda: churn.churn_reason_share(t),
        "churn_by_quarter_reason": lambda: churn.churn_by_quarter_reason(t),
        "churn_reason_tier_matrix": lambda: churn.churn_reason_tier_matrix(t),
        "churn_preceding_plan_change": lambda: churn.churn_preceding_plan_change(t),
        "reactivation_rate": lambda: churn.reactivation_rate(t),
        "accounts_by_tier": lambda: churn.accounts_by_tier(t),
        "upgrades_vs_downgrades": lambda: churn.upgrades_vs_downgrades(t),
        "arr_by_referral_source": lambda: revenue.arr_by_referral_source(t, report_date),
        "mrr_concentration_by_tier": lambda: revenue.mrr_concentration_by_tier(t, report_date),
        "support_kpis": lambda: support.support_kpis(t),
    }


def refresh_dashboard_tables(t: Tables, store: TableStore, report_date=config.REPORT_DATE,
                             prior_date=config.PRIOR_DATE, first_month=config.FIRST_MONTH,
                             last_month=config.LAST_MONTH, parallel_writes: int = 4) -> DataFrame:
    """Write one table per dashboard dataset and commit them together.

    The risk register, feature adoption and support performance are written
    first. The at-risk list, the coloured register, the top features and the SLA
    breaches are taken from those tables, so accounts are scored once and repeats
    in usage and tickets are removed once for both. All tables of a
    refresh become visible in a single manifest commit, so readers see the
    previous refresh whole until the new one is complete; a rerun after a
    stop recomputes the same tables into new folders. Independent tables
    are written by ``parallel_writes`` concurrent Spark jobs.
    """
    run_id = new_run_id()

    def put(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, str, int]:
        name, build = item
        path = store.write(name, build(), run_id)
        return name, path, store.count_written(path)

    # Open every table once up front so the worker threads share the reads.
    t = Tables(**dict(t.items()))
    # The register and feature adoption both need each usage record once.
    t.usage_marks = shared_keys(t.feature_usage, "usage_id").persist()
    t.usage_marks.count()
    shared = {
        "customer_risk_register": lambda: health.customer_risk_register(t, report_date),
        "feature_adoption": lambda: product.feature_adoption(t),
        "support_sla": lambda: support.support_sla(t),
    }
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        entries = list(pool.map(put, shared.items()))
        t.usage_marks.unpersist()
        register, adoption, sla = (store.spark.read.parquet(path) for _, path, _ in entries)
        rest = {
            "at_risk_accounts": lambda: register.where(F.col("risk_category") != F.lit("Healthy"))
            .orderBy(F.col("health_score").asc(), F.col("revenue_at_stake_usd").desc(), "account_id"),
            "health_register_colored": lambda: health.with_risk_color(register),
            "top_features": lambda: product.most_used(adoption),
            "sla_breach_by_priority": lambda: sla.select("priority", "total_tickets", "sla_breaches", "sla_breach_pct"),
            **dashboard_datasets(t, report_date, prior_date, first_month, last_month),
        }
        entries += pool.map(put, rest.items())
    return store.commit(run_id, entries)


def publish_dashboard_tables(t: Tables, store: TableStore, **parameters) -> DataFrame:
    """Refresh all datasets and offer each to SQL users under its name, in the store's database.

    Tables are published once the whole refresh is committed. The result has
    the rows that a query of each published name finds.
    """
    names = [r["table_name"] for r in refresh_dashboard_tables(t, store, **parameters).collect()]
    store.publish(names)
    counts = [(name, store.spark.table(f"`{store.database}`.`{name}`").count()) for name in sorted(names)]
    return store.spark.createDataFrame(counts, "table_name string, row_count bigint")
