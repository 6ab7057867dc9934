"""Reusable steps over feature usage."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.numeric import round_ratio
from ..functions.predicates import is_paid
from ..tables import deal_out, distinct_by_key, join_by_rows


# Totals that each usage column gives; a distinct can't be pruned, so callers
# name the columns they need before it.
def _totals() -> dict[str, list[Column]]:
    return {
        "usage_count": [F.sum("usage_count").alias("total_usage")],
        "usage_duration_secs": [
            F.sum("usage_duration_secs").alias("total_duration_secs"),
            F.count("usage_duration_secs").alias("duration_records"),
        ],
        "error_count": [F.sum("error_count").alias("total_errors"), F.count("error_count").alias("error_records")],
        "is_beta_feature": [F.count_if(F.col("is_beta_feature") == F.lit(True)).alias("beta_events")],
    }


def usage_totals(usage: DataFrame, subs: DataFrame, keys: list[str], measures: list[str], since=None, few_alike: bool = False,
                 marks: DataFrame | None = None) -> DataFrame:
    """Records and totals of ``measures`` per ``keys``, with each usage_id once.

    ``keys`` are columns of ``usage`` or of ``subs``, which has the
    subscription_id and the columns to add to a record; records of other
    subscriptions drop. Records are shuffled once, to meet their subscription,
    also where one subscription has very many of them.

    Say ``few_alike`` if few records share their ``keys``. They are then dealt out
    before they are added up, because adding up within the join would keep
    nearly every record in memory and remove almost none. ``marks`` are the
    shared keys of ``usage``, if they are known.
    """
    if since is not None:
        usage = usage.where(F.col("usage_date") >= F.lit(config.as_date(since)))
    own = [k for k in keys if k not in subs.columns]
    records = distinct_by_key(usage.select("usage_id", "subscription_id", *own, *measures), "usage_id", marks)
    totals = _totals()
    joined = join_by_rows(records, subs, "subscription_id", "usage_id", usage).select(*keys, *measures)
    if few_alike:
        joined = deal_out(joined, *keys, rows=usage.count())
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"), *(total for m in measures for total in totals[m])
    )


def usage_stats(usage: DataFrame, subs: DataFrame, since=None, marks: DataFrame | None = None) -> DataFrame:
    """Per account: records, usage and errors since ``since`` (no upper bound).

    Usage of any subscription counts (trial, unpaid or ended); rows naming
    no subscription drop.
    """
    if since is None:
        since = config.REPORT_DATE - _dt.timedelta(days=config.LOOKBACK_DAYS)
    accounts = subs.where(F.col("account_id").isNotNull()).select("subscription_id", "account_id")
    g = usage_totals(usage, accounts, ["account_id"], ["usage_count", "error_count"], since, marks=marks)
    return g.select(
        "account_id",
        F.col("records").alias("usage_records"),
        F.col("total_usage").cast("bigint"),
        F.col("total_errors").cast("bigint"),
        F.col("error_records").cast("bigint"),
        round_ratio("total_errors", "error_records", 6, 20).alias("avg_errors"),
    )


def feature_totals(usage: DataFrame, subs: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Adoption totals per (feature, subscription tier) over paid subscriptions."""
    paid = subs.where(is_paid()).select("subscription_id", "plan_tier")
    g = usage_totals(usage, paid, ["feature_name", "plan_tier"], list(_totals()), marks=marks)
    return g.select(
        "feature_name",
        "plan_tier",
        F.col("records").alias("event_count"),
        F.col("total_usage").cast("bigint"),
        round_ratio("total_duration_secs", "duration_records", 1, 14).alias("avg_duration_secs"),
        round_ratio("total_errors", "error_records", 2, 14).alias("avg_errors"),
        F.col("beta_events").cast("bigint"),
        F.when(F.col("beta_events") > 0, 1).otherwise(0).cast("int").alias("is_beta_feature"),
    )
