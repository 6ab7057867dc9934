"""Reusable steps over subscriptions: snapshots, per-account MRR, tiers,
month coverage and month-end MRR series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.numeric import money, zero_money
from ..functions.predicates import is_active_at, is_paid, month_start, tier_rank


def paid_subscriptions(subs: DataFrame) -> DataFrame:
    return subs.where(is_paid())


def active_subscriptions(subs: DataFrame, as_of=config.REPORT_DATE) -> DataFrame:
    """Paid subscriptions active at ``as_of``; ending that day is inactive."""
    return subs.where(is_active_at(as_of)).select(
        "subscription_id", "account_id", "start_date", "end_date", "plan_tier", "mrr_amount"
    )


def account_mrr(subs: DataFrame, as_of=config.REPORT_DATE) -> DataFrame:
    """Active MRR and active-subscription count per account at ``as_of``.

    Partial aggregation collapses an account holding many subscriptions on
    the map side, so a hot account does not skew the shuffle.
    """
    return (
        subs.where(is_active_at(as_of) & F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            money(F.sum("mrr_amount")).alias("mrr_amount"),
            F.count(F.lit(1)).alias("active_subscriptions"),
        )
    )


def account_mrr_at(subs: DataFrame, dates: dict[str, object]) -> DataFrame:
    """Per account, MRR active at each named date in one scan.

    A column is NULL when the account has nothing active on that date.
    Only accounts active on at least one of the dates are returned; rows
    without an account_id form one NULL-keyed group, so totals over
    subscriptions stay complete while callers count only real accounts.
    """
    any_active = None
    aggs = []
    for name, day in dates.items():
        cond = is_active_at(day)
        any_active = cond if any_active is None else (any_active | cond)
        aggs.append(money(F.sum(F.when(cond, F.col("mrr_amount")))).alias(name))
    return subs.where(any_active).groupBy("account_id").agg(*aggs)


def collapse_subscriptions(subs: DataFrame, as_of=config.REPORT_DATE) -> DataFrame:
    """One row per active account: highest-ranked tier and summed MRR.

    Ties in rank go to the greatest tier string; every active row counts in
    the total, equal (tier, MRR) repeats included. ``max`` of a
    (rank, tier) struct aggregates partially, unlike a row-number window.
    """
    top = F.max(F.struct(tier_rank().alias("r"), F.col("plan_tier").alias("t")))
    return (
        subs.where(is_active_at(as_of) & F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(top.alias("top"), money(F.sum("mrr_amount")).alias("total_mrr"))
        .select(
            "account_id",
            F.col("top.t").alias("top_tier"),
            F.col("top.r").cast("int").alias("tier_rank"),
            "total_mrr",
        )
    )


def subscription_months(subs: DataFrame, horizon=config.REPORT_DATE) -> DataFrame:
    """One row per month start a paid subscription touches, both ends included.

    Open subscriptions run to the horizon's month; a reversed interval, a
    NULL start or an open one starting after the horizon gives no rows.
    """
    h = F.lit(config.as_month(horizon))
    lo = month_start("start_date")
    hi = F.coalesce(month_start("end_date"), h)
    series = F.when(lo <= hi, F.sequence(lo, hi, F.expr("interval 1 month")))
    return paid_subscriptions(subs).select(
        "subscription_id", "account_id", F.explode(series).alias("activity_month")
    )


def plan_movements(subs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Paid subscriptions flagged as upgrade or downgrade, with account industry."""
    flagged = (F.col("upgrade_flag") == F.lit(True)) | (F.col("downgrade_flag") == F.lit(True))
    moves = subs.where(is_paid() & flagged).select(
        "subscription_id", "account_id", "plan_tier", "start_date",
        "mrr_amount", "upgrade_flag", "downgrade_flag",
    )
    return moves.join(accounts.select("account_id", "industry"), "account_id").select(
        "subscription_id",
        "account_id",
        "plan_tier",
        "industry",
        month_start("start_date").alias("movement_month"),
        "mrr_amount",
        "upgrade_flag",
        "downgrade_flag",
    )


def month_end_mrr(subs: DataFrame, keys: list[str], months: list) -> DataFrame:
    """Month-end MRR per group as an array aligned with ``months``.

    Element i sums ``mrr_amount`` of the group's paid subscriptions active
    on the last day of ``months[i]`` (0.00 if none). A subscription is
    active at the end of month i exactly when its start month index is <= i
    and its end month index (if any) is > i, so each row gets two integer
    month indexes once and every month is one conditional sum over them:
    one aggregation, one shuffle, map-side combining, no accounts x months
    grid and no range join. Groups are those with any paid subscription.
    """
    first = months[0]
    start_idx = F.months_between(month_start("start_date"), F.lit(first)).cast("int")
    end_idx = F.months_between(month_start("end_date"), F.lit(first)).cast("int")
    big = len(months) + 1
    idx = paid_subscriptions(subs).select(
        *keys, "mrr_amount",
        start_idx.alias("_s"),
        F.coalesce(end_idx, F.lit(big)).alias("_e"),
    )
    s_, e_ = F.col("_s"), F.col("_e")
    sums = [F.sum(F.when((s_ <= i) & (e_ > i), F.col("mrr_amount"))) for i in range(len(months))]
    arr = F.transform(F.array(*sums), lambda x: F.coalesce(x, zero_money()))
    return idx.groupBy(*keys).agg(arr.alias("mrr"))


def _active_on(day) -> Column:
    d = F.lit(day)
    return (F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") > d))
