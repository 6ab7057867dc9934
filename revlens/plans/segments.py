"""Revenue, churn and plan changes for every combination of account attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.numeric import money, round_ratio, zero_money
from ..functions.predicates import is_active_at, is_paid
from ..tables import Tables

ATTRIBUTES = ("industry", "plan_tier", "country", "referral_source")


def segment_cube(t: Tables, attributes=ATTRIBUTES, as_of=config.REPORT_DATE) -> DataFrame:
    """Accounts, revenue, plan changes and churn for every subset of ``attributes``, subtotals included.

    ``grouped_by`` names the subset, so that a NULL attribute of a group can be
    told from one that the subset leaves out. Facts are reduced to one row per
    account and then per combination of all attributes; only those few rows
    are multiplied by the subsets.
    """
    active = is_active_at(as_of)
    revenue = t.subscriptions.where(is_paid()).groupBy("account_id").agg(
        money(F.sum(F.when(active, F.col("mrr_amount")))).alias("mrr"),
        F.count_if("upgrade_flag").alias("upgrades"),
        F.count_if("downgrade_flag").alias("downgrades"),
    )
    churn = t.churn_events.groupBy("account_id").agg(
        F.count("*").alias("churn_events"), F.count_if("is_reactivation").alias("reactivations")
    )
    finest = (
        t.accounts.select("account_id", *attributes)
        .join(revenue, "account_id", "left").join(churn, "account_id", "left")
        .groupBy(*attributes).agg(
            F.count("*").alias("accounts"), F.count("mrr").alias("active_accounts"), money(F.sum("mrr")).alias("mrr"),
            F.sum("upgrades").alias("upgrades"), F.sum("downgrades").alias("downgrades"),
            F.sum("churn_events").alias("churn_events"), F.count("churn_events").alias("churned_accounts"),
            F.sum("reactivations").alias("reactivations"),
        )
    )
    counts = ["accounts", "active_accounts", "upgrades", "downgrades", "churn_events", "churned_accounts", "reactivations"]
    grouped_by = F.concat_ws(",", *(F.when(F.grouping(a) == 0, F.lit(a)) for a in attributes))
    cube = finest.cube(*attributes).agg(
        grouped_by.alias("grouped_by"), F.coalesce(money(F.sum("mrr")), zero_money()).alias("mrr"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts),
    )
    return cube.select(
        "grouped_by", *attributes, "accounts", "active_accounts", "mrr",
        round_ratio("mrr", "active_accounts", 2).alias("arpu"),
        "upgrades", "downgrades", "churn_events", "churned_accounts", "reactivations",
    )
