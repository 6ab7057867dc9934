"""Signup-cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.numeric import pct
from ..functions.predicates import month_start
from ..operators.subscriptions import paid_subscriptions, subscription_months
from ..tables import Tables


def signup_cohorts(accounts: DataFrame) -> DataFrame:
    return accounts.select("account_id", month_start("signup_date").alias("cohort_month"))


def cohort_sizes(t: Tables) -> DataFrame:
    """Accounts per signup-month cohort, paying or not (NULL month included)."""
    return (
        signup_cohorts(t.accounts)
        .groupBy("cohort_month")
        .agg(F.countDistinct("account_id").cast("bigint").alias("cohort_size"))
    )


def cohort_activity(t: Tables, horizon=config.REPORT_DATE) -> DataFrame:
    """Distinct retained accounts per cohort and month offset (>= 0).

    Covered months are made distinct per account first (map-side combining
    absorbs accounts with many subscriptions), so each (account, month) row
    joins its cohort once and a plain count gives distinct accounts.
    """
    months = (
        subscription_months(t.subscriptions, horizon)
        .select("account_id", "activity_month")
        .distinct()
    )
    j = months.join(signup_cohorts(t.accounts), "account_id")
    off = F.months_between("activity_month", "cohort_month").cast("int")
    return (
        j.select("cohort_month", off.alias("month_num"))
        .where(F.col("month_num") >= 0)
        .groupBy("cohort_month", "month_num")
        .agg(F.count(F.lit(1)).cast("bigint").alias("retained_accounts"))
    )


def cohort_retention_full(t: Tables, horizon=config.REPORT_DATE) -> DataFrame:
    """Retention of every cohort at every month offset, long form."""
    act = cohort_activity(t, horizon)
    sizes = cohort_sizes(t)
    return act.join(sizes, "cohort_month").select(
        "cohort_month", "month_num", "cohort_size", "retained_accounts",
        pct("retained_accounts", "cohort_size", 1).alias("retention_pct"),
    )


def _paid_spans(subs: DataFrame, horizon) -> DataFrame:
    """Distinct (account, first month, last month) of paid subscriptions.

    Months are month starts; an open subscription runs to the horizon's
    month and a reversed or start-less span is dropped, as in
    :func:`subscription_months`. The distinct is combined map-side and
    hashed on all three columns, so an account holding very many
    subscriptions shrinks to its distinct spans before it meets accounts.
    """
    lo = month_start("start_date")
    hi = F.coalesce(month_start("end_date"), F.lit(config.as_month(horizon)))
    return (
        paid_subscriptions(subs)
        .where(F.col("account_id").isNotNull())
        .select("account_id", lo.alias("first_month"), hi.alias("last_month"))
        .where(F.col("first_month") <= F.col("last_month"))
        .distinct()
    )


def cohort_retention(t: Tables, horizon=config.REPORT_DATE, offsets=config.COHORT_OFFSETS) -> DataFrame:
    """Share of each cohort retained at the chosen offsets, one column each.

    Retained at offset k means holding a paid subscription that touches the
    month k months after the signup month. Only the chosen offsets are
    tested, so subscriptions are never expanded into months: each distinct
    span sets one flag per offset, flags are OR-ed per account and counted
    per cohort. A cohort with any retained month from signup on gets a row;
    an offset nobody reached is NULL rather than 0.
    """
    c = F.col("cohort_month")
    first, last = F.col("first_month"), F.col("last_month")

    def covers(k: int) -> Column:
        m = F.add_months(c, k)
        return (first <= m) & (m <= last)

    spans = _paid_spans(t.subscriptions, horizon).join(
        signup_cohorts(t.accounts).where(c.isNotNull()), "account_id"
    )
    per_account = spans.groupBy("account_id", "cohort_month").agg(
        F.bool_or(last >= c).alias("_any"),
        *[F.bool_or(covers(k)).alias(f"_m{k}") for k in offsets],
    )
    per_cohort = (
        per_account.groupBy("cohort_month")
        .agg(
            F.count_if("_any").alias("_any"),
            *[F.count_if(F.col(f"_m{k}")).alias(f"_m{k}") for k in offsets],
        )
        .where(F.col("_any") > 0)
    )
    return (
        per_cohort.join(cohort_sizes(t), "cohort_month")
        .select(
            "cohort_month",
            "cohort_size",
            *[
                F.when(F.col(f"_m{k}") > 0, pct(f"_m{k}", "cohort_size", 1)).alias(f"m{k}_pct")
                for k in offsets
            ],
        )
        .orderBy("cohort_month")
    )
