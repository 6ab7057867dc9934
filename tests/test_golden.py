"""The ten reports on a five-account business with hand-computed outputs."""

import pytest

from revlens import config
from revlens.operators.subscriptions import account_mrr, plan_movements
from revlens.plans import churn, cohorts, health, product, revenue, support
from revlens.sources import quality

from golden_data import EXPECTED, EXPECTED_FIGURES, INPUTS, REGISTER, WATERFALL_MOVES
from helpers import rows_text, tables_from_csv

REPORTS = {
    "kpi_snapshot": revenue.kpi_snapshot,
    "cohort_retention": cohorts.cohort_retention,
    "revenue_by_segment": revenue.revenue_by_segment,
    "account_health_scores": health.account_health_scores,
    "feature_adoption": product.feature_adoption,
    "support_sla": support.support_sla,
    "plan_movement_funnel": churn.plan_movement_funnel,
    "churn_deep_dive": churn.churn_deep_dive,
}


FIGURES = {
    "account_mrr": lambda t: account_mrr(t.subscriptions),
    "active_mrr_by_industry": revenue.active_mrr_by_industry,
    "arr_by_referral_source": revenue.arr_by_referral_source,
    "mrr_concentration_by_tier": revenue.mrr_concentration_by_tier,
    "plan_movements": lambda t: plan_movements(t.subscriptions, t.accounts),
    "top_features": product.top_features,
    "sla_breach_by_priority": support.sla_breach_by_priority,
    "support_kpis": support.support_kpis,
    "churn_reason_share": churn.churn_reason_share,
    "churn_by_quarter_reason": churn.churn_by_quarter_reason,
    "churn_preceding_plan_change": churn.churn_preceding_plan_change,
    "reactivation_rate": churn.reactivation_rate,
    "accounts_by_tier": churn.accounts_by_tier,
    "table_row_counts": quality.table_row_counts,
}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return tables_from_csv(spark, str(tmp_path_factory.mktemp("golden")), INPUTS)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_hand_computed(golden, name):
    assert rows_text(REPORTS[name](golden)) == sorted(EXPECTED[name].splitlines())


@pytest.mark.parametrize("name", sorted(FIGURES))
def test_figures_match_hand_computed(golden, name):
    assert rows_text(FIGURES[name](golden)) == sorted(EXPECTED_FIGURES[name].split())


def test_growth_of_december(golden):
    # MRR goes from 900 to 1,400 with three accounts in both months; nobody churned in November.
    december = "month_start = DATE '2024-12-01'"
    assert rows_text(revenue.kpi_mom_changes(golden).where(december)) == ["2024-12-01,0.555556,0.555556,0.555556,0,0.000000"]
    labels = revenue.kpi_trend_labels(golden).where(december).first()
    assert [labels[f"{k}_label"] for k in ("mrr", "arr", "arpu", "accounts", "churn")] == [
        "▲ 55.6% MoM", "▲ 55.6% MoM", "▲ 55.6% MoM", "▲ +0 this month", "▲ 0.0% improvement"
    ]


def test_waterfall_has_every_month(golden):
    got = rows_text(revenue.mrr_waterfall(golden))
    want = []
    for m in config.month_span("2023-01", "2024-12"):
        moves = WATERFALL_MOVES.get(m.isoformat(), ("0.00",) * 5)
        want.append(",".join([m.isoformat(), *moves]))
    assert got == sorted(want)


def test_register_rows_and_order(golden):
    reg = health.customer_risk_register(golden).drop("account_id")
    assert rows_text(reg, ordered=True) == REGISTER.splitlines()


def test_support_sla_business_order(golden):
    got = [r["priority"] for r in support.support_sla(golden).collect()]
    assert got == ["urgent", "high", "low", "other"]


def test_at_risk_is_register_without_healthy(golden):
    got = [r["account_name"] for r in health.at_risk_accounts(golden).collect()]
    assert got == ["Cedar", "Elm"]


def test_colours_follow_bands(golden):
    got = {r["account_name"]: r["risk_color"] for r in health.health_register_colored(golden).collect()}
    assert got == {"Cedar": "#EF4444", "Elm": "#F59E0B", "Alder": "#22C55E"}
