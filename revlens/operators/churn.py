"""Reusable steps over churn events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.predicates import month_start, quarter_start


def _latest_struct():
    """The latest event: greatest churn_date, ties to the greatest id.

    ``max`` over a struct aggregates partially, so an account with very many
    events never gathers them in one place.
    """
    return F.max(
        F.when(
            F.col("churn_date").isNotNull(),
            F.struct("churn_date", "churn_event_id", "reason_code"),
        )
    )


def latest_churn(churn: DataFrame) -> DataFrame:
    """Date and reason of each account's most recent churn, over all dates."""
    g = churn.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        _latest_struct().alias("last"), F.count(F.lit(1)).alias("churn_events")
    )
    return g.where(F.col("last").isNotNull()).select(
        "account_id",
        F.col("last.churn_event_id").alias("churn_event_id"),
        F.col("last.churn_date").alias("churn_date"),
        F.col("last.reason_code").alias("reason_code"),
        "churn_events",
    )


def latest_churn_dates(churn: DataFrame) -> DataFrame:
    """Per account, the greatest churn_date over all its events."""
    return (
        churn.where(F.col("churn_date").isNotNull() & F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max("churn_date").alias("last_churn_date"))
    )


def churn_detail(churn: DataFrame, accounts: DataFrame) -> DataFrame:
    """Churn events with the account's tier and industry, month and quarter.

    Events of unknown accounts drop (inner join). accounts is unique per key,
    so a hot account on the event side is the only skew, which adaptive
    execution splits.
    """
    acc = accounts.select("account_id", "plan_tier", "industry")
    return churn.join(acc, "account_id").select(
        "churn_event_id",
        "account_id",
        "plan_tier",
        "industry",
        "reason_code",
        "churn_date",
        month_start("churn_date").alias("churn_month"),
        quarter_start("churn_date").alias("churn_quarter"),
        "refund_amount_usd",
        "preceding_upgrade_flag",
        "preceding_downgrade_flag",
        "is_reactivation",
    )
