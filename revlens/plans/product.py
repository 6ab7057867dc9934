"""Product reports: feature adoption, top features, monthly usage and reach."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.predicates import is_paid, month_start
from ..operators.usage import feature_totals, usage_totals
from ..tables import Tables


def feature_adoption(t: Tables) -> DataFrame:
    """Per feature and tier over paid subscriptions, with a global usage rank.

    The rank's window has no partition, but it runs over the aggregated
    (feature, tier) rows only, whose count is bounded by the catalogue of
    features times tiers, never by the usage volume.
    """
    ft = feature_totals(t.feature_usage, t.subscriptions, t.usage_marks)
    rank = F.rank().over(Window.orderBy(F.col("total_usage").desc()))
    return ft.select(
        "feature_name", "plan_tier", "event_count", "total_usage", "avg_duration_secs",
        "avg_errors", "is_beta_feature", rank.cast("int").alias("usage_rank"),
    )


def top_features(t: Tables, k: int = config.TOP_FEATURES_K) -> DataFrame:
    """The k features with the most paid usage, summed over tiers."""
    paid = t.subscriptions.where(is_paid()).select("subscription_id")
    return most_used(usage_totals(t.feature_usage, paid, ["feature_name"], ["usage_count"]), k)


def most_used(usage: DataFrame, k: int = config.TOP_FEATURES_K) -> DataFrame:
    """The k features with the largest sum of ``total_usage``, for instance over the rows of :func:`feature_adoption`.

    ``orderBy().limit(k)`` plans as a per-partition top-k and a k-row merge.
    """
    per = usage.groupBy("feature_name").agg(F.sum("total_usage").cast("bigint").alias("total_usage"))
    order = [F.col("total_usage").desc(), F.col("feature_name").asc_nulls_last()]
    rank = F.row_number().over(Window.orderBy(*order))
    return per.orderBy(*order).limit(k).select(rank.cast("int").alias("rank"), "feature_name", "total_usage")


def feature_usage_monthly(t: Tables) -> DataFrame:
    """Monthly usage per feature: records, uses, duration, errors, accounts.

    Distinct accounts are counted from distinct (month, feature, account)
    rows rather than with a per-group set.
    """
    per_acc = usage_totals(
        t.feature_usage.withColumn("month_start", month_start("usage_date")), t.subscriptions.select("subscription_id", "account_id"),
        ["month_start", "feature_name", "account_id"], ["usage_count", "usage_duration_secs", "error_count"],
        few_alike=True,
    )
    return per_acc.groupBy("month_start", "feature_name").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("total_usage").cast("bigint").alias("total_usage"),
        F.sum("total_duration_secs").cast("bigint").alias("total_duration_secs"),
        F.sum("total_errors").cast("bigint").alias("total_errors"),
        F.count("account_id").cast("bigint").alias("accounts"),
    )


def feature_reach_approx(t: Tables, since=None, rsd: float = 0.01) -> DataFrame:
    """Per feature since a lookback start: exact records, approximate accounts.

    The account count is a HyperLogLog++ sketch (relative standard deviation
    ``rsd``), merged partially across tasks: memory per feature is fixed no
    matter how many accounts use it.
    """
    start = config.as_date(since) if since else config.REPORT_DATE - _dt.timedelta(days=config.LOOKBACK_DAYS)
    accounts = t.subscriptions.select("subscription_id", "account_id")
    return usage_totals(t.feature_usage, accounts, ["feature_name", "account_id"], [], start).groupBy("feature_name").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.approx_count_distinct("account_id", rsd).cast("bigint").alias("accounts_approx"),
    )
