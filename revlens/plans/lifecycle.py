"""How long subscriptions last, which ones end soon, and what follows an upgrade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.numeric import money, pct, round_ratio, zero_money
from ..functions.predicates import is_active_at, is_paid, lookup, month_start
from ..tables import Tables, distinct_tickets, distinct_usage
from .health import risk_category, scored_accounts

PERIOD_DAYS = 30
FOLLOW_UP_DAYS = 90


def subscription_survival(t: Tables, as_of=config.REPORT_DATE, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Per tier and period after the start: subscriptions at risk, those that ended, and the share still running.

    A subscription is at risk in each period that is over at ``as_of`` and that
    it began. Subscriptions are counted by their last such period first, so
    only those counts are spread over the periods before.
    """
    day = F.lit(config.as_date(as_of))
    whole = F.floor((F.datediff(day, "start_date") + 1) / period_days)
    ended_in = F.floor(F.datediff("end_date", "start_date") / period_days)
    tier = F.when(F.col("plan_tier").isin(*config.ASSUMED_MONTHLY_CHURN), F.col("plan_tier")).otherwise("Other")
    last = (
        t.subscriptions.where(is_paid() & F.col("start_date").isNotNull())
        .where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
        .select(tier.alias("tier"), F.least(whole - 1, ended_in).cast("int").alias("last"),
                F.coalesce(ended_in < whole, F.lit(False)).alias("over"))
        .where("last >= 0")
        .groupBy("tier", "last").agg(F.count("*").alias("n"), F.count_if("over").alias("n_over"))
    )
    periods = (
        last.select("*", F.explode(F.sequence(F.lit(0), "last")).alias("period"))
        .groupBy("tier", "period")
        .agg(F.sum("n").alias("at_risk"), F.sum(F.when(F.col("period") == F.col("last"), F.col("n_over")).otherwise(0)).alias("ended"))
    )
    so_far = Window.partitionBy("tier").orderBy("period")
    assumed = lookup("tier", config.ASSUMED_MONTHLY_CHURN, config.DEFAULT_MONTHLY_CHURN)
    return periods.select(
        "tier", "period", "at_risk", "ended", pct("ended", "at_risk", 2).alias("churn_pct"),
        F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far).alias("survival"),
        (assumed * 100).cast("decimal(5,2)").alias("assumed_churn_pct"),
    )


def peak_subscriptions(t: Tables, as_of=config.REPORT_DATE) -> DataFrame:
    """Per account: the most paid subscriptions it held on one day up to ``as_of``, since when, for how many days, and how many it holds now.

    Starts and ends are added up per account and day first. A running total
    over those days then gives what was held, without a row for each day, and
    an account with very many subscriptions has no more rows than days.
    """
    day = F.lit(config.as_date(as_of))
    events = F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("change"), F.col("mrr_amount").alias("mrr_change")),
        F.struct(F.col("end_date").alias("day"), F.lit(-1).alias("change"), (-F.col("mrr_amount")).alias("mrr_change")),
    )
    changes = (
        t.subscriptions.where(is_paid() & F.col("account_id").isNotNull() & (F.col("start_date") <= day))
        .where(F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date")))
        .select("account_id", F.inline(events)).where(F.col("day") <= day)
        .groupBy("account_id", "day").agg(F.sum("change").alias("change"), F.sum("mrr_change").alias("mrr_change"))
    )
    in_order = Window.partitionBy("account_id").orderBy("day")
    held = changes.select(
        "account_id", "day", F.sum("change").over(in_order).alias("held"), F.sum("mrr_change").over(in_order).alias("mrr"),
        F.datediff(F.coalesce(F.lead("day").over(in_order), F.date_add(day, 1)), "day").alias("days"),
    )
    levels = held.groupBy("account_id", "held").agg(
        F.min(F.struct("day", "mrr")).alias("first"), F.sum("days").alias("days"), F.max("day").alias("last_day")
    )
    return levels.groupBy("account_id").agg(
        F.max(F.struct("held", "first", "days")).alias("peak"), F.max_by("held", "last_day").alias("subscriptions_now")
    ).select(
        "account_id", F.col("peak.held").alias("peak_subscriptions"), F.col("peak.first.day").alias("reached_on"),
        F.col("peak.days").alias("days_at_peak"), money("peak.first.mrr").alias("mrr_at_peak"), "subscriptions_now",
    )


def renewals_at_risk(t: Tables, as_of=config.REPORT_DATE) -> DataFrame:
    """Revenue of active contracts with an end date, by the month they end and their account's risk band."""
    renews = F.coalesce("auto_renew_flag", F.lit(False))
    ending = (
        t.subscriptions.where(is_active_at(as_of) & F.col("end_date").isNotNull())
        .groupBy("account_id", month_start("end_date").alias("end_month"))
        .agg(F.count("*").alias("n"), F.sum("mrr_amount").alias("mrr"), F.sum(F.when(~renews, F.col("mrr_amount"))).alias("leaving"))
    )
    bands = scored_accounts(t, as_of).select("account_id", risk_category(F.col("health_score")).alias("risk_category"))
    return ending.join(bands, "account_id").groupBy("end_month", "risk_category").agg(
        F.sum("n").alias("subscriptions"), F.count("*").alias("accounts"), money(F.sum("mrr")).alias("mrr"),
        F.coalesce(money(F.sum("leaving")), zero_money()).alias("mrr_not_renewing"),
    )


def upgrade_to_churn(t: Tables, as_of=config.REPORT_DATE, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """What followed each upgrade within ``days``: churn, usage, errors and support tickets.

    Usage is reduced to a row per subscription and day and tickets to one per
    account and day before they meet the upgrades. Tickets meet each distinct
    upgrade day of an account once, so an account with very many upgrades
    doesn't multiply them.
    """
    day = F.lit(config.as_date(as_of))
    # A set of days, however many events an account has.
    churn_days = t.churn_events.where(F.col("churn_date") <= day).groupBy("account_id").agg(
        F.collect_set("churn_date").alias("churn_days")
    )
    due = F.date_add("upgrade_date", days)
    upgrades = (
        t.subscriptions.where(is_paid() & F.col("upgrade_flag") & (F.col("start_date") <= day))
        .select("subscription_id", "account_id", "plan_tier", F.col("start_date").alias("upgrade_date"))
        .join(churn_days, "account_id", "left")
        .withColumn("churn_date", F.array_min(F.filter("churn_days", lambda d: (d > F.col("upgrade_date")) & (d <= due))))
        .withColumn("until", F.coalesce("churn_date", F.least(due, day)))
        .drop("churn_days")
    )
    usage = (
        distinct_usage(t.feature_usage.where(F.col("usage_date") <= day), "subscription_id", "usage_date", "usage_count", "error_count")
        .groupBy("subscription_id", "usage_date").agg(F.sum("usage_count").alias("uses"), F.sum("error_count").alias("errors"))
        .join(upgrades.select("subscription_id", "upgrade_date", "until"), "subscription_id")
        .where(F.col("usage_date").between(F.col("upgrade_date"), F.col("until")))
        .groupBy("subscription_id").agg(F.sum("uses").alias("uses"), F.sum("errors").alias("errors"))
    )
    submitted = F.to_date("submitted_at")
    tickets = (
        distinct_tickets(t.support_tickets.withColumn("day", submitted).where(F.col("day") <= day),
                         "account_id", "day", "satisfaction_score", "escalation_flag")
        .groupBy("account_id", "day").agg(
            F.count("*").alias("n"), F.count_if("escalation_flag").alias("escalated"),
            F.sum(F.coalesce("satisfaction_score", F.lit(config.NEUTRAL_CSAT))).alias("csat"))
        .join(upgrades.select("account_id", "upgrade_date", "until").distinct(), "account_id")
        .where(F.col("day").between(F.col("upgrade_date"), F.col("until")))
        .groupBy("account_id", "upgrade_date").agg(F.sum("n").alias("n"), F.sum("escalated").alias("escalated"), F.sum("csat").alias("csat"))
    )
    outcome = F.when(F.col("churn_date").isNotNull(), "churned").when(due > day, "unknown").otherwise("retained")
    return (
        upgrades.join(usage, "subscription_id", "left").join(tickets, ["account_id", "upgrade_date"], "left")
        .select(
            "subscription_id", "account_id", "plan_tier", "upgrade_date", "churn_date", outcome.alias("outcome"),
            *(F.coalesce(F.col(c), F.lit(0)).alias(name) for c, name in
              [("uses", "total_usage"), ("errors", "total_errors"), ("n", "tickets"), ("escalated", "escalations")]),
            round_ratio("csat", "n", 2, 14).alias("avg_csat"),
        )
    )


def upgrade_outcomes(followed: DataFrame) -> DataFrame:
    """Upgrades of each tier by outcome, with their mean usage, errors and tickets."""
    return followed.groupBy("plan_tier", "outcome").agg(
        F.count("*").alias("upgrades"),
        *(F.avg(c).alias(f"avg_{c}") for c in ("total_usage", "total_errors", "tickets", "escalations")),
    )
