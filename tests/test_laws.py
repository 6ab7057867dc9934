"""Cross-report identities on the sample tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from revlens import read_tables
from revlens.operators.subscriptions import account_mrr
from revlens.plans import cohorts, health, product, revenue, support
from revlens.tables import Tables

DEC = dt.date(2024, 12, 1)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.fixture(scope="module")
def t(spark, smoke_dir):
    return read_tables(spark, smoke_dir)


def test_movements_sum_to_waterfall(t):
    m = revenue.mrr_movements(t).groupBy("month_start").agg(
        *[F.sum(c).alias(c) for c in ("new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")]
    )
    w = {r[0]: tuple(r[1:5]) for r in revenue.mrr_waterfall(t).collect()}
    assert {r[0]: tuple(r[1:]) for r in m.collect()} == w


def test_month_end_kpis_equal_snapshot(t):
    k = revenue.monthly_kpis(t).where(F.col("month_start") == F.lit(DEC)).first()
    s = revenue.kpi_snapshot(t).first()
    assert (k["mrr"], k["active_accounts"]) == (s["total_mrr"], s["active_accounts"])


def test_cumulative_net_new_equals_month_end_mrr(t):
    # With the first month's opening MRR counted as new, the running net
    # equals the MRR of accounts at each month end.
    w = sorted(revenue.mrr_waterfall(t).collect())
    running = 0
    mrr = {r["month_start"]: r["mrr"] for r in revenue.account_monthly_mrr(t)
           .groupBy("month_start").agg(F.sum("mrr").alias("mrr")).collect()}
    for r in w:
        running += r["net_new_mrr"]
        assert running == mrr[r["reporting_month"]]


def test_series_end_equals_point_reports(t):
    c = revenue.monthly_churn_series(t).where(F.col("month_start") == F.lit(DEC)).first()
    p = revenue.monthly_churn_rate(t).first()
    assert (c["churned_accounts"], c["active_prior"], c["churn_rate_pct"]) == tuple(p)
    n = revenue.nrr_series(t).where(F.col("month_start") == F.lit(DEC)).first()
    q = revenue.net_revenue_retention(t).first()
    assert (n["prior_mrr"], n["retained_mrr"], n["nrr_pct"]) == tuple(q)


def test_tiers_sum_to_monthly_mrr(t):
    g = revenue.mrr_growth_by_tier(t).groupBy("month_start").agg(F.sum("mrr").alias("mrr"))
    k = {r["month_start"]: r["mrr"] for r in revenue.monthly_kpis(t).collect()}
    assert {r[0]: r[1] for r in g.collect()} == k


def test_long_retention_agrees_with_wide(t):
    wide = {r["cohort_month"]: r for r in cohorts.cohort_retention(t).collect()}
    for r in cohorts.cohort_retention_full(t).where(F.col("month_num").isin(0, 1, 2, 3, 6)).collect():
        assert wide[r["cohort_month"]][f"m{r['month_num']}_pct"] == r["retention_pct"]


def test_register_revenue_equals_known_accounts_mrr(t):
    reg = health.customer_risk_register(t).agg(F.sum("revenue_at_stake_usd")).first()[0]
    known = account_mrr(t.subscriptions).join(t.accounts, "account_id", "left_semi")
    assert reg == known.agg(F.sum("mrr_amount")).first()[0]


def test_repartitioned_input_gives_same_results(spark, t):
    shuffled = Tables(**{n: df.repartition(13) for n, df in t.items()})
    for fn in (revenue.kpi_snapshot, revenue.mrr_waterfall, health.customer_risk_register, support.support_sla):
        assert sorted(map(_key, fn(shuffled).collect())) == sorted(map(_key, fn(t).collect()))


def test_percentiles_within_rank_bound(t):
    tk = t.support_tickets.dropDuplicates(["ticket_id"]).where(F.col("resolution_time_hours").isNotNull())
    values = {}
    for r in tk.select("priority", "resolution_time_hours").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in support.resolution_time_percentiles(t).collect():
        vs = sorted(values[r["priority"]])
        n = len(vs)
        assert r["resolved_tickets"] == n
        for q, col in ((0.5, "p50_hrs"), (0.9, "p90_hrs"), (0.99, "p99_hrs")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_feature_reach_within_five_percent(t):
    since = dt.date(2024, 10, 2)
    exact = (
        t.feature_usage.where(F.col("usage_date") >= F.lit(since))
        .join(t.subscriptions.select("subscription_id", "account_id"), "subscription_id")
        .groupBy("feature_name").agg(F.countDistinct("account_id").alias("n"))
    )
    want = {r[0]: r[1] for r in exact.collect()}
    for r in product.feature_reach_approx(t).collect():
        assert abs(r["accounts_approx"] - want[r["feature_name"]]) <= 0.05 * want[r["feature_name"]]
