"""Support reports: SLA performance per priority, monthly ticket volume and
resolution-time percentiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.numeric import pct, round_ratio
from ..functions.predicates import breached, sla_hours
from ..tables import Tables, distinct_tickets

def median_bounds(counts: DataFrame, key: str, value: str, cnt: str) -> DataFrame:
    """The two middle values per ``key`` from value counts.

    ``counts`` holds one row per (key, value) with ``cnt`` occurrences; rows
    with a NULL value must carry ``cnt`` = 0. The ordered window per key
    runs over distinct values only, never over rows, and the median is the
    exact mean of the two returned values (equal for an odd count), never
    an interpolated double. Returns ``counts`` with ``_lo`` / ``_hi``
    columns that are non-NULL only on the rows holding the middle values.
    """
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        "*",
        F.sum(cnt).over(w).alias("_cum"),
        F.sum(cnt).over(Window.partitionBy(key)).alias("_n"),
    )
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    prev = F.col("_cum") - F.col(cnt)

    def covers(rank: Column) -> Column:
        return (prev < rank) & (rank <= F.col("_cum"))

    return ranked.select(
        *counts.columns,
        F.when(covers(lo_rank), F.col(value)).alias("_lo"),
        F.when(covers(hi_rank), F.col(value)).alias("_hi"),
    )


def _priority_order(c: Column) -> Column:
    order = {p: i for i, p in enumerate(config.SLA_HOURS)}
    out = None
    for p, i in order.items():
        out = F.when(c == F.lit(p), F.lit(i)) if out is None else out.when(c == F.lit(p), F.lit(i))
    return out


def support_sla(t: Tables, thresholds: dict | None = None) -> DataFrame:
    """Per priority: volume, mean and median resolution, first response,
    imputed CSAT, escalation rate, SLA breaches and open tickets."""
    tk = distinct_tickets(
        t.support_tickets, "priority", "resolution_time_hours", "first_response_time_minutes",
        "satisfaction_score", "escalation_flag", "closed_at",
    )
    hours = sla_hours("priority", thresholds)
    res = F.col("resolution_time_hours")
    # One row per (priority, resolution hours) carrying every per-ticket
    # total: both the per-priority sums and the median's ordered window run
    # on these rows, whose number is bounded by distinct hour values.
    per_value = tk.groupBy("priority", "resolution_time_hours").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("first_response_time_minutes").alias("frt_sum"),
        F.count("first_response_time_minutes").alias("frt_n"),
        F.sum(F.coalesce(F.col("satisfaction_score"), F.lit(config.NEUTRAL_CSAT))).alias("csat_sum"),
        F.count_if(F.col("escalation_flag") == F.lit(True)).alias("escalations"),
        F.count_if(breached("resolution_time_hours", hours)).alias("sla_breaches"),
        F.count_if(F.col("closed_at").isNull()).alias("open_tickets"),
    )
    rated = per_value.select("*", F.when(res.isNotNull(), F.col("tickets")).otherwise(F.lit(0)).alias("res_n"))
    j = median_bounds(rated, "priority", "resolution_time_hours", "res_n").groupBy("priority").agg(
        F.sum("tickets").alias("total_tickets"),
        F.sum(res * F.col("res_n")).alias("res_sum"),
        F.sum("res_n").alias("res_n"),
        F.sum("frt_sum").alias("frt_sum"),
        F.sum("frt_n").alias("frt_n"),
        F.sum("csat_sum").alias("csat_sum"),
        F.sum("escalations").alias("escalations"),
        F.sum("sla_breaches").alias("sla_breaches"),
        F.sum("open_tickets").alias("open_tickets"),
        F.max("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
    )
    out = j.select(
        "priority",
        F.col("total_tickets").cast("bigint"),
        round_ratio("res_sum", "res_n", 1, 12).alias("avg_resolution_hrs"),
        round_ratio(F.col("_lo") + F.col("_hi"), F.lit(2), 1, 12).alias("median_resolution_hrs"),
        round_ratio("frt_sum", "frt_n", 0, 12).alias("avg_first_response_mins"),
        round_ratio("csat_sum", "total_tickets", 2, 5).alias("avg_csat"),
        pct("escalations", "total_tickets", 1).alias("escalation_rate_pct"),
        F.col("sla_breaches").cast("bigint"),
        pct("sla_breaches", "total_tickets", 1).alias("sla_breach_pct"),
        F.col("open_tickets").cast("bigint"),
    )
    return out.orderBy(_priority_order(F.col("priority")).asc_nulls_last(), F.col("priority").asc_nulls_last())


def sla_breach_by_priority(t: Tables, thresholds: dict | None = None) -> DataFrame:
    """Breach count and rate per priority."""
    tk = distinct_tickets(t.support_tickets, "priority", "resolution_time_hours")
    hours = sla_hours("priority", thresholds)
    g = tk.groupBy("priority").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.count_if(breached("resolution_time_hours", hours)).alias("sla_breaches"),
    )
    return g.select(
        "priority", F.col("total_tickets").cast("bigint"), F.col("sla_breaches").cast("bigint"),
        pct("sla_breaches", "total_tickets", 1).alias("sla_breach_pct"),
    )


def support_kpis(t: Tables) -> DataFrame:
    """Overall mean resolution time, escalation rate and open tickets."""
    tk = distinct_tickets(t.support_tickets, "resolution_time_hours", "escalation_flag", "closed_at")
    g = tk.agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.sum("resolution_time_hours").alias("res_sum"),
        F.count("resolution_time_hours").alias("res_n"),
        F.count_if(F.col("escalation_flag") == F.lit(True)).alias("escalations"),
        F.count_if(F.col("closed_at").isNull()).alias("open_tickets"),
    )
    return g.select(
        F.col("total_tickets").cast("bigint"),
        round_ratio("res_sum", "res_n", 1, 12).alias("avg_resolution_hrs"),
        pct("escalations", "total_tickets", 1).alias("escalation_rate_pct"),
        F.col("open_tickets").cast("bigint"),
    )


def ticket_volume_monthly(t: Tables, thresholds: dict | None = None) -> DataFrame:
    """Tickets per submission month and priority, with breaches, escalations
    and open tickets."""
    tk = distinct_tickets(
        t.support_tickets, "priority", "resolution_time_hours", "escalation_flag", "closed_at", "submitted_at"
    )
    hours = sla_hours("priority", thresholds)
    return tk.groupBy(
        F.trunc(F.to_date("submitted_at"), "month").alias("month_start"), "priority"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets"),
        F.count_if(breached("resolution_time_hours", hours)).cast("bigint").alias("sla_breaches"),
        F.count_if(F.col("escalation_flag") == F.lit(True)).cast("bigint").alias("escalations"),
        F.count_if(F.col("closed_at").isNull()).cast("bigint").alias("open_tickets"),
    )


def resolution_time_percentiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of resolution hours per priority.

    ``percentile_approx`` keeps a bounded quantile sketch per priority and
    merges partial sketches, so its memory does not grow with ticket volume;
    its rank error is at most n / ``accuracy``.
    """
    tk = distinct_tickets(t.support_tickets, "priority", "resolution_time_hours").where(
        F.col("resolution_time_hours").isNotNull()
    )
    g = tk.groupBy("priority").agg(
        F.count(F.lit(1)).cast("bigint").alias("resolved_tickets"),
        F.percentile_approx("resolution_time_hours", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select(
        "priority", "resolved_tickets",
        *[F.col("q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(("p50_hrs", "p90_hrs", "p99_hrs"))],
    )
