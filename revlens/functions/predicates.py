"""Business predicates and lookups as Column expressions.

Written against raw columns and date literals so Catalyst can push the
comparisons into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config


def is_paid() -> Column:
    """Not a trial and positive MRR; NULL flags or amounts are not paid."""
    return (F.col("is_trial") == F.lit(False)) & (F.col("mrr_amount") > 0)


def is_active_at(day) -> Column:
    """Paid and covering ``day`` on the half-open interval [start, end)."""
    d = F.lit(config.as_date(day))
    return (
        is_paid()
        & (F.col("start_date") <= d)
        & (F.col("end_date").isNull() | (F.col("end_date") > d))
    )


def month_start(c: Column | str) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def quarter_start(c: Column | str) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "quarter")


def lookup(c: Column | str, mapping: dict, default=None) -> Column:
    """Exact-match lookup (case and spaces count) as a CASE chain."""
    key = F.col(c) if isinstance(c, str) else c
    out = None
    for k, v in mapping.items():
        out = F.when(key == F.lit(k), F.lit(v)) if out is None else out.when(key == F.lit(k), F.lit(v))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def tier_rank(c: Column | str = "plan_tier") -> Column:
    return lookup(c, config.TIER_RANK, config.DEFAULT_TIER_RANK).cast("int")


def sla_hours(c: Column | str = "priority", thresholds: dict | None = None) -> Column:
    return lookup(c, thresholds or config.SLA_HOURS, None).cast("int")


def breached(hours: Column | str = "resolution_time_hours", limit: Column | None = None) -> Column:
    """Strictly over the limit; NULL hours or no limit never breach."""
    h = F.col(hours) if isinstance(hours, str) else hours
    lim = sla_hours() if limit is None else limit
    return F.coalesce(h > lim, F.lit(False))


def since(c: str, start: _dt.date | _dt.datetime) -> Column:
    return F.col(c) >= F.lit(start)
