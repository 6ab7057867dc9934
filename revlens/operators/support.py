"""Reusable steps over support tickets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.numeric import round_ratio
from ..functions.predicates import breached, sla_hours
from ..tables import distinct_tickets


def default_since() -> _dt.date:
    return config.REPORT_DATE - _dt.timedelta(days=config.LOOKBACK_DAYS)


def support_stats(tickets: DataFrame, since=None) -> DataFrame:
    """Per account: tickets, imputed CSAT total and mean, escalated share.

    Tickets submitted from ``since`` 00:00 on, no upper bound; an unrated
    ticket counts as a neutral score. Tickets without an account are a group
    of their own.
    """
    start = _dt.datetime.combine(config.as_date(since or default_since()), _dt.time())
    t = distinct_tickets(
        tickets.where(F.col("submitted_at") >= F.lit(start).cast("timestamp_ntz")),
        "account_id", "satisfaction_score", "escalation_flag",
    )
    g = t.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum(F.coalesce(F.col("satisfaction_score"), F.lit(config.NEUTRAL_CSAT))).alias("csat_total"),
        F.count_if(F.col("escalation_flag") == F.lit(True)).alias("escalations"),
    )
    return g.select(
        "account_id",
        F.col("tickets").cast("bigint"),
        F.col("csat_total").cast("bigint"),
        F.col("escalations").cast("bigint"),
        round_ratio("csat_total", "tickets", 6, 20).alias("avg_csat"),
        round_ratio("escalations", "tickets", 6, 20).alias("escalation_share"),
    )


def sla_breach_flags(tickets: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """Per distinct ticket: its SLA hours, whether it breached, whether open."""
    t = distinct_tickets(tickets, "priority", "resolution_time_hours", "closed_at")
    hours = sla_hours("priority", thresholds)
    return t.select(
        "ticket_id",
        "priority",
        hours.alias("sla_hours"),
        breached("resolution_time_hours", hours).alias("breached"),
        F.col("closed_at").isNull().alias("is_open"),
    )
