"""A daily date dimension for BI models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import Tables


def date_dimension(t: Tables) -> DataFrame:
    """Gap-free daily calendar spanning every business date in the tables.

    The range runs from the earliest to the latest of signup, subscription
    start and end, usage, ticket submission and closing, and churn dates; each day carries its
    month, quarter, year, ISO weekday and month-end flag. The bounds come
    from one-row aggregates, so only the day series itself (one row per day)
    is generated.
    """
    bounds = [
        t.accounts.agg(F.min("signup_date").alias("lo"), F.max("signup_date").alias("hi")),
        t.subscriptions.agg(F.min(F.least("start_date", "end_date")).alias("lo"),
                            F.max(F.greatest("start_date", "end_date")).alias("hi")),
        t.feature_usage.agg(F.min("usage_date").alias("lo"), F.max("usage_date").alias("hi")),
        t.support_tickets.agg(F.min(F.to_date(F.least("submitted_at", "closed_at"))).alias("lo"),
                              F.max(F.to_date(F.greatest("submitted_at", "closed_at"))).alias("hi")),
        t.churn_events.agg(F.min("churn_date").alias("lo"), F.max("churn_date").alias("hi")),
    ]
    span = bounds[0]
    for b in bounds[1:]:
        span = span.unionByName(b)
    days = span.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).select(
        F.explode(F.when(F.col("lo").isNotNull(), F.sequence("lo", "hi"))).alias("date")
    )
    return days.select(
        "date",
        F.trunc("date", "month").alias("month_start"),
        F.trunc("date", "quarter").alias("quarter_start"),
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        ((F.dayofweek("date") + 5) % 7 + 1).alias("iso_weekday"),
        (F.col("date") == F.last_day("date")).alias("is_month_end"),
    )
