"""Default parameters of the reports.

Every report takes these as keyword arguments; the values here are the
business defaults: a two-year reporting window ending 2024-12-31, a
90-day health lookback and the scoring, risk and SLA constants.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

REPORT_DATE = _dt.date(2024, 12, 31)
PRIOR_DATE = _dt.date(2024, 11, 30)
FIRST_MONTH = "2023-01"
LAST_MONTH = "2024-12"
LOOKBACK_DAYS = 90

# Health-score weights: usage, CSAT, errors, escalation.
HEALTH_WEIGHTS = (Decimal("0.40"), Decimal("0.30"), Decimal("0.15"), Decimal("0.15"))
# Usage records that earn a full usage score, CSAT assumed for an unrated
# ticket, and score points lost per average error.
USAGE_TARGET = 100
NEUTRAL_CSAT = 3
ERROR_PENALTY = 10

# Plan tiers ranked for "highest tier"; any other tier ranks 1.
TIER_RANK = {"Enterprise": 3, "Pro": 2}
DEFAULT_TIER_RANK = 1

# Risk bands on the rounded health score: below LOW is high risk,
# LOW..HIGH inclusive is medium risk, above HIGH is healthy.
RISK_CUTOFFS = (Decimal("40"), Decimal("70"))

# Lifetime value = MRR x gross margin / assumed monthly churn of the tier.
GROSS_MARGIN = Decimal("0.80")
ASSUMED_MONTHLY_CHURN = {"Enterprise": Decimal("0.01"), "Pro": Decimal("0.03")}
DEFAULT_MONTHLY_CHURN = Decimal("0.05")

# Resolution-time SLA in hours per ticket priority (exact, case-sensitive).
SLA_HOURS = {"urgent": 4, "high": 8, "medium": 24, "low": 48}

# Dashboard status colours: good, warning, bad.
COLOR_GOOD = "#22C55E"
COLOR_WARN = "#F59E0B"
COLOR_BAD = "#EF4444"

TOP_FEATURES_K = 10

# Session settings these jobs are designed for on a cluster. Adaptive
# execution sizes shuffle partitions from the data, converts joins to
# broadcasts only when a side's measured size is under the threshold, and
# splits skewed join partitions; the initial partition count should be high
# enough that each partition fits executor memory at full scale.
RECOMMENDED_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
COHORT_OFFSETS = (0, 1, 2, 3, 6)


def as_date(value) -> _dt.date:
    """Accept a date, a datetime or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def as_month(value) -> _dt.date:
    """First day of a month given as ``YYYY-MM``, ``YYYY-MM-DD`` or a date."""
    if isinstance(value, str) and len(value) == 7:
        value = value + "-01"
    d = as_date(value)
    return d.replace(day=1)


def add_months(month: _dt.date, n: int) -> _dt.date:
    idx = month.year * 12 + month.month - 1 + n
    return _dt.date(idx // 12, idx % 12 + 1, 1)


def month_span(first, last) -> list[_dt.date]:
    """Inclusive list of month starts from ``first`` to ``last``."""
    f, l = as_month(first), as_month(last)
    n = (l.year - f.year) * 12 + l.month - f.month + 1
    return [add_months(f, i) for i in range(max(n, 0))]


def month_end(month: _dt.date) -> _dt.date:
    return add_months(month, 1) - _dt.timedelta(days=1)
