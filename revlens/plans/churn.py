"""Churn, plan-movement and account-level reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.numeric import money, pct, round_ratio, zero_money
from ..functions.predicates import is_active_at, is_paid, month_start, quarter_start
from ..tables import Tables, distinct_tickets


def _true(c: str) -> Column:
    return F.col(c) == F.lit(True)


def _account_tiers(t: Tables) -> DataFrame:
    return t.accounts.select("account_id", "plan_tier")


def churn_deep_dive(t: Tables, by=("plan_tier", "reason_code")) -> DataFrame:
    """Per account tier and reason: events, accounts, refunds, preceding plan
    changes and reactivations (rate per event).

    ``by`` may name other columns of accounts, with or without ``reason_code``.
    Events are first reduced per (account, reason), so the join to accounts
    carries one row per account and reason however many events an account
    has; a hot account cannot skew it.
    """
    own = [c for c in by if c == "reason_code"]
    accounts = t.accounts.select("account_id", *(c for c in by if c not in own))
    per_acc = t.churn_events.groupBy("account_id", *own).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("refund_amount_usd").alias("refund_sum"),
        F.count("refund_amount_usd").alias("refund_n"),
        F.count_if(_true("preceding_downgrade_flag")).alias("down"),
        F.count_if(_true("preceding_upgrade_flag")).alias("up"),
        F.count_if(_true("is_reactivation")).alias("react"),
    )
    g = per_acc.join(accounts, "account_id").groupBy(*by).agg(
        F.sum("events").alias("churn_events"),
        F.count(F.lit(1)).alias("unique_accounts"),
        F.sum("refund_sum").alias("refund_sum"),
        F.sum("refund_n").alias("refund_n"),
        F.sum("down").alias("preceded_by_downgrade"),
        F.sum("up").alias("preceded_by_upgrade"),
        F.sum("react").alias("reactivations"),
    )
    out = g.select(
        *by,
        F.col("churn_events").cast("bigint"),
        F.col("unique_accounts").cast("bigint"),
        round_ratio("refund_sum", "refund_n", 2, 14).alias("avg_refund_usd"),
        F.col("preceded_by_downgrade").cast("bigint"),
        F.col("preceded_by_upgrade").cast("bigint"),
        F.col("reactivations").cast("bigint"),
        pct("reactivations", "churn_events", 1).alias("reactivation_rate_pct"),
    )
    return out.orderBy(F.col(by[0]).asc_nulls_last(), F.col("churn_events").desc())


def _share_of_all(g: DataFrame, count_col: str) -> Column:
    # The window runs over the aggregated groups (a handful of rows).
    return pct(F.col(count_col), F.sum(count_col).over(Window.partitionBy(F.lit(1))), 1)


def churn_reason_share(t: Tables) -> DataFrame:
    """Events per reason and each reason's share of all events."""
    g = t.churn_events.groupBy("reason_code").agg(F.count(F.lit(1)).cast("bigint").alias("churn_events"))
    return g.select("reason_code", "churn_events", _share_of_all(g, "churn_events").alias("share_pct"))


def churn_by_quarter_reason(t: Tables) -> DataFrame:
    """Events of known accounts per calendar quarter and reason.

    Counted per (account, quarter, reason) before the semi-join to accounts.
    """
    per_acc = t.churn_events.groupBy(
        "account_id", quarter_start("churn_date").alias("churn_quarter"), "reason_code"
    ).agg(F.count(F.lit(1)).alias("n"))
    known = per_acc.join(t.accounts.select("account_id"), "account_id", "left_semi")
    return known.groupBy("churn_quarter", "reason_code").agg(
        F.sum("n").cast("bigint").alias("churn_events")
    )


def churn_reason_tier_matrix(t: Tables, tiers=("Basic", "Pro", "Enterprise")) -> DataFrame:
    """Event counts with reasons as rows and account tiers as columns.

    Conditional sums rather than ``pivot``: the tier list is fixed, so no
    extra job is needed to discover pivot values. Events are counted per
    (account, reason) before the join to accounts.
    """
    per_acc = t.churn_events.groupBy("account_id", "reason_code").agg(F.count(F.lit(1)).alias("n"))
    d = per_acc.join(_account_tiers(t), "account_id")
    tier = F.col("plan_tier")
    known = F.lit(False)
    cols = []
    for name in tiers:
        cols.append(F.coalesce(F.sum(F.when(tier == F.lit(name), F.col("n"))), F.lit(0))
                    .cast("bigint").alias(name.lower()))
        known = known | F.coalesce(tier == F.lit(name), F.lit(False))
    cols.append(F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).cast("bigint").alias("other"))
    return d.groupBy("reason_code").agg(*cols)


def reactivation_rate(t: Tables) -> DataFrame:
    """Share of all churn events flagged as reactivations."""
    g = t.churn_events.agg(
        F.count(F.lit(1)).cast("bigint").alias("churn_events"),
        F.count_if(_true("is_reactivation")).cast("bigint").alias("reactivations"),
    )
    return g.select("churn_events", "reactivations",
                    pct("reactivations", "churn_events", 1).alias("reactivation_rate_pct"))


def churn_preceding_plan_change(t: Tables) -> DataFrame:
    """Events and share preceded by an upgrade only, a downgrade only, both
    or neither (NULL flags count as not set)."""
    up = F.coalesce(_true("preceding_upgrade_flag"), F.lit(False))
    down = F.coalesce(_true("preceding_downgrade_flag"), F.lit(False))
    bucket = (
        F.when(up & down, F.lit("both"))
        .when(up, F.lit("upgrade_only"))
        .when(down, F.lit("downgrade_only"))
        .otherwise(F.lit("neither"))
    )
    g = t.churn_events.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("churn_events")
    )
    return g.select("bucket", "churn_events", _share_of_all(g, "churn_events").alias("share_pct"))


def plan_movement_funnel(t: Tables) -> DataFrame:
    """Upgrade and downgrade counts and whole-subscription MRR by tier,
    industry and start month.

    Flagged subscriptions are reduced per (account, tier, month) before the
    join that brings in the account's industry.
    """
    up, down = _true("upgrade_flag"), _true("downgrade_flag")
    flagged = t.subscriptions.where(is_paid() & (up | down))
    per_acc = flagged.groupBy(
        "account_id", "plan_tier", month_start("start_date").alias("movement_month")
    ).agg(
        F.count_if(up).alias("up_n"),
        F.count_if(down).alias("down_n"),
        F.sum(F.when(up, F.col("mrr_amount"))).alias("up_mrr"),
        F.sum(F.when(down, F.col("mrr_amount"))).alias("down_mrr"),
    )
    g = per_acc.join(t.accounts.select("account_id", "industry"), "account_id").groupBy(
        "plan_tier", "industry", "movement_month"
    ).agg(
        F.sum("up_n").alias("upgrades"),
        F.sum("down_n").alias("downgrades"),
        money(F.sum("up_mrr")).alias("upgrade_mrr"),
        money(F.sum("down_mrr")).alias("downgrade_mrr"),
    )
    out = g.select(
        "plan_tier", "industry", "movement_month",
        F.col("upgrades").cast("bigint"), F.col("downgrades").cast("bigint"),
        (F.col("upgrades") - F.col("downgrades")).cast("bigint").alias("net_expansion"),
        F.coalesce("upgrade_mrr", zero_money()).alias("upgrade_mrr"),
        F.coalesce("downgrade_mrr", zero_money()).alias("downgrade_mrr"),
    )
    return out.orderBy(F.col("movement_month").asc_nulls_last(), F.col("plan_tier").asc_nulls_last())


def upgrades_vs_downgrades(t: Tables, by=("industry",)) -> DataFrame:
    """The movement funnel rolled up per account industry, or by others of its columns."""
    f = plan_movement_funnel(t)
    g = f.groupBy(*by).agg(
        F.sum("upgrades").alias("upgrades"),
        F.sum("downgrades").alias("downgrades"),
        money(F.sum("upgrade_mrr")).alias("upgrade_mrr"),
        money(F.sum("downgrade_mrr")).alias("downgrade_mrr"),
    )
    return g.select(
        *by, F.col("upgrades").cast("bigint"), F.col("downgrades").cast("bigint"),
        (F.col("upgrades") - F.col("downgrades")).cast("bigint").alias("net_expansion"),
        "upgrade_mrr", "downgrade_mrr",
    )


def accounts_by_tier(t: Tables) -> DataFrame:
    """Number of account rows per account plan tier."""
    return t.accounts.groupBy("plan_tier").agg(F.count(F.lit(1)).cast("bigint").alias("accounts"))


def account_overview(t: Tables, as_of=config.REPORT_DATE) -> DataFrame:
    """Per account: profile, active MRR, subscription, ticket and churn counts
    and latest churn date. Each fact is reduced per account before the join."""
    # Active MRR and the subscription count come from one pass over
    # subscriptions, combined per account on the map side.
    subs = t.subscriptions.groupBy("account_id").agg(
        money(F.sum(F.when(is_active_at(as_of), F.col("mrr_amount")))).alias("active_mrr"),
        F.count(F.lit(1)).alias("subscriptions"),
    )
    tix = distinct_tickets(t.support_tickets, "account_id").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tickets")
    )
    ch = t.churn_events.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("churn_events"), F.max("churn_date").alias("last_churn_date")
    )
    a = t.accounts.select("account_id", "industry", "plan_tier")
    j = a.join(subs, "account_id", "left").join(tix, "account_id", "left").join(ch, "account_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "account_id", "industry", "plan_tier",
        F.coalesce("active_mrr", zero_money()).alias("active_mrr"),
        F.coalesce(F.col("subscriptions").cast("bigint"), zero).alias("subscriptions"),
        F.coalesce(F.col("tickets").cast("bigint"), zero).alias("tickets"),
        F.coalesce(F.col("churn_events").cast("bigint"), zero).alias("churn_events"),
        "last_churn_date",
    )
