"""Account health scores and the customer risk register."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from .. import config
from ..functions.numeric import dec, round_ratio, try_round_ratio
from ..functions.predicates import is_active_at, lookup
from ..operators.churn import latest_churn
from ..operators.subscriptions import collapse_subscriptions, month_end_mrr
from ..operators.support import support_stats
from ..operators.usage import usage_stats
from ..tables import Tables, distinct_tickets, distinct_usage

D5_2 = DecimalType(5, 2)


def _since(as_of, lookback_days: int) -> _dt.date:
    return config.as_date(as_of) - _dt.timedelta(days=lookback_days)


def _with_scores(rows: DataFrame, t: Tables, since, weights) -> DataFrame:
    """Attach the four components and the weighted score per account.

    Usage and tickets are each reduced per account *before* they meet the
    account rows, which avoids a usage x ticket fan-out.
    """
    us = usage_stats(t.feature_usage, t.subscriptions, since, t.usage_marks).select(
        "account_id", F.col("total_usage").alias("U"), F.col("total_errors").alias("E"),
        F.col("error_records").alias("r_raw"),
    )
    ss = support_stats(t.support_tickets, since).select(
        "account_id", F.col("tickets").alias("n_raw"), F.col("csat_total").alias("C_raw"),
        F.col("escalations").alias("X_raw"),
    )
    j = rows.join(us, "account_id", "left").join(ss, "account_id", "left")
    return score_components(j, rows.columns, weights)


def score_components(j: DataFrame, keep: list[str], weights=config.HEALTH_WEIGHTS) -> DataFrame:
    """Health components and score from per-account activity totals.

    ``j`` carries ``U`` (usage), ``E`` (errors) over ``r_raw`` rated records,
    and ``C_raw`` (imputed CSAT total) and ``X_raw`` (escalations) over
    ``n_raw`` tickets; NULLs mean no activity. The weighted score is rounded
    once, from a single exact fraction over ``n·r``:

        w1·min(100,U)·n·r + w2·20·C·r + w3·max(0, 100·r − 10·E)·n
        + w4·100·(n − X)·r

    An account without usage takes U = E = 0, r = 1; without tickets
    C = neutral, X = 0, n = 1.
    """
    has_err = F.coalesce(F.col("r_raw"), F.lit(0)) > 0
    has_tix = F.col("n_raw").isNotNull()
    target, penalty, neutral = config.USAGE_TARGET, config.ERROR_PENALTY, config.NEUTRAL_CSAT
    parts = j.select(
        *keep,
        F.least(F.coalesce(F.col("U"), F.lit(0)), F.lit(target)).cast("bigint").alias("_u"),
        F.when(has_err, F.col("E")).otherwise(F.lit(0)).cast("bigint").alias("_e"),
        F.when(has_err, F.col("r_raw")).otherwise(F.lit(1)).cast("bigint").alias("_r"),
        F.when(has_tix, F.col("n_raw")).otherwise(F.lit(1)).cast("bigint").alias("_n"),
        F.when(has_tix, F.col("C_raw")).otherwise(F.lit(neutral)).cast("bigint").alias("_c"),
        F.when(has_tix, F.col("X_raw")).otherwise(F.lit(0)).cast("bigint").alias("_x"),
    )
    lu, le, lr, ln, lc, lx = (F.col(k) for k in ("_u", "_e", "_r", "_n", "_c", "_x"))

    # Exact forms in decimal(38,0), which no count can overflow.
    u, e, r, n, c, x = (F.col(k).cast("decimal(38,0)") for k in ("_u", "_e", "_r", "_n", "_c", "_x"))
    err_num = F.greatest(r * F.lit(100) - e * F.lit(penalty), F.lit(0).cast("decimal(38,0)"))
    esc_num = (n - x) * F.lit(100)
    w1, w2, w3, w4 = (dec(w) for w in weights)
    # Scale the usage component to 0..100 and the CSAT mean (1..5) to 0..100.
    usage_pts = u * F.lit(100) / F.lit(target) if target != 100 else u
    score_num = w1 * usage_pts * n * r + w2 * F.lit(20) * c * r + w3 * err_num * n + w4 * esc_num * r

    # The same fractions in long arithmetic, much cheaper than decimal(38,0).
    # Each long result is NULL on overflow and the exact form is used
    # instead; the exact forms sit only in that fallback branch, so they are
    # evaluated only for such rows.
    w_scale = max(0, *(-Decimal(w).as_tuple().exponent for w in weights))
    w_int = [Decimal(w).scaleb(w_scale) for w in weights]
    fast = target == 100 and all(w == w.to_integral_value() for w in w_int)

    def mul(*xs) -> Column:
        out = xs[0]
        for v in xs[1:]:
            out = F.try_multiply(out, v)
        return out

    l_err = F.try_subtract(mul(lr, F.lit(100)), mul(le, F.lit(penalty)))
    l_err = F.when(l_err < 0, F.lit(0).cast("bigint")).otherwise(l_err)
    l_esc = mul(F.try_subtract(ln, lx), F.lit(100))
    wl = [F.lit(int(w)) for w in w_int]
    l_num = F.try_add(
        F.try_add(mul(wl[0], lu, ln, lr), mul(wl[1], F.lit(20), lc, lr)),
        F.try_add(mul(wl[2], l_err, ln), mul(wl[3], l_esc, lr)),
    )
    l_den = mul(F.lit(10**w_scale), ln, lr)

    def exact(fast_num: Column, fast_den: Column, num: Column, den: Column) -> Column:
        slow = round_ratio(num, den, 2, 5)
        return F.coalesce(try_round_ratio(fast_num, fast_den, 2, 5), slow) if fast else slow

    return parts.select(
        *keep,
        (lu if fast else usage_pts).cast(D5_2).alias("usage_score"),
        exact(mul(lc, F.lit(20)), ln, c * F.lit(20), n).alias("csat_score"),
        exact(l_err, lr, err_num, r).alias("error_score"),
        exact(l_esc, ln, esc_num, n).alias("escalation_score"),
        exact(l_num, l_den, score_num, n * r).alias("health_score"),
    )


def account_health_scores(
    t: Tables,
    as_of=config.REPORT_DATE,
    lookback_days: int = config.LOOKBACK_DAYS,
    weights=config.HEALTH_WEIGHTS,
) -> DataFrame:
    """Health components and score for each distinct active (account, tier, MRR)."""
    rows = (
        t.subscriptions.where(is_active_at(as_of))
        .select("account_id", "plan_tier", "mrr_amount")
        .distinct()
    )
    return _with_scores(rows, t, _since(as_of, lookback_days), weights)


def risk_category(score: Column, cutoffs=config.RISK_CUTOFFS) -> Column:
    low, high = (dec(c) for c in cutoffs)
    return (
        F.when(score < low, F.lit("High Risk"))
        .when(score <= high, F.lit("Medium Risk"))
        .otherwise(F.lit("Healthy"))
    )


def estimated_ltv(mrr: Column, tier: Column, margin=config.GROSS_MARGIN,
                  churn_by_tier=None, default_churn=config.DEFAULT_MONTHLY_CHURN) -> Column:
    """MRR x margin / assumed monthly churn of the tier, rounded to cents."""
    churn = lookup(tier, churn_by_tier or config.ASSUMED_MONTHLY_CHURN, default_churn)
    return round_ratio(mrr * dec(margin), churn.cast("decimal(10,4)"), 2, 24)


def scored_accounts(
    t: Tables, as_of=config.REPORT_DATE, lookback_days: int = config.LOOKBACK_DAYS, weights=config.HEALTH_WEIGHTS
) -> DataFrame:
    """Each known active account with its top tier, MRR and health score."""
    active = collapse_subscriptions(t.subscriptions, as_of).join(
        t.accounts.select("account_id", "account_name"), "account_id"
    )
    return _with_scores(active, t, _since(as_of, lookback_days), weights)


def customer_risk_register(
    t: Tables,
    as_of=config.REPORT_DATE,
    lookback_days: int = config.LOOKBACK_DAYS,
    weights=config.HEALTH_WEIGHTS,
    cutoffs=config.RISK_CUTOFFS,
    margin: Decimal = config.GROSS_MARGIN,
) -> DataFrame:
    """One row per active account: top tier, score, band, MRR at stake,
    lifetime value and last churn reason; worst score first."""
    scored = scored_accounts(t, as_of, lookback_days, weights)
    last = latest_churn(t.churn_events).select(
        "account_id", F.col("reason_code").alias("last_churn_reason")
    )
    out = scored.join(last, "account_id", "left").select(
        "account_id",
        "account_name",
        F.col("top_tier").alias("plan_tier"),
        "health_score",
        risk_category(F.col("health_score"), cutoffs).alias("risk_category"),
        F.col("total_mrr").cast("decimal(20,2)").alias("revenue_at_stake_usd"),
        estimated_ltv(F.col("total_mrr"), F.col("top_tier"), margin).alias("estimated_ltv_usd"),
        "last_churn_reason",
    )
    return out.orderBy(F.col("health_score").asc(), F.col("revenue_at_stake_usd").desc(), "account_id")


def at_risk_accounts(t: Tables, as_of=config.REPORT_DATE) -> DataFrame:
    """Register rows that are not Healthy, worst first."""
    return customer_risk_register(t, as_of).where(F.col("risk_category") != F.lit("Healthy"))


def with_risk_color(register: DataFrame) -> DataFrame:
    """Add the status colour of each risk band."""
    colors = {
        "Healthy": config.COLOR_GOOD,
        "Medium Risk": config.COLOR_WARN,
        "High Risk": config.COLOR_BAD,
    }
    return register.withColumn("risk_color", lookup("risk_category", colors))


def health_register_colored(t: Tables, as_of=config.REPORT_DATE) -> DataFrame:
    """The register with a status colour per risk band."""
    return with_risk_color(customer_risk_register(t, as_of))


def _covering_month_ends(day, month_ends: list, lookback_days: int):
    """Month ends whose lookback window [end − lookback, end] holds ``day``."""
    ends = F.array(*[F.lit(e) for e in month_ends])
    return F.filter(ends, lambda e: (e >= day) & (F.date_sub(e, lookback_days) <= day))


def health_score_history(
    t: Tables,
    first_month=config.FIRST_MONTH,
    last_month=config.LAST_MONTH,
    lookback_days: int = config.LOOKBACK_DAYS,
    weights=config.HEALTH_WEIGHTS,
    cutoffs=config.RISK_CUTOFFS,
) -> DataFrame:
    """Monthly health score of each active account, for back-testing bands.

    For every month end E of the range and every account present in
    accounts with MRR at E, the score uses usage dated in [E − lookback, E]
    and tickets submitted on those days (each usage_id and ticket_id once),
    with the same components, weights and rounding as the point-in-time
    score. ``churned_within_lookback`` tells whether the account has a churn
    event in (E, E + lookback], so bands can be compared with what followed.

    Usage and tickets are first reduced per (account, day); each daily row
    then feeds only the few month ends whose window covers it (at most
    lookback / 28 + 1), so the fan-out is bounded and partial aggregation
    absorbs busy accounts.
    """
    months = config.month_span(first_month, last_month)
    ends = [config.month_end(m) for m in months]
    lo = ends[0] - _dt.timedelta(days=lookback_days)
    hi = ends[-1]
    grid = month_end_mrr(t.subscriptions.where(F.col("account_id").isNotNull()), ["account_id"], months)
    active = grid.select(
        "account_id",
        F.inline(F.arrays_zip(F.array(*[F.lit(e) for e in ends]).alias("month_end"), F.col("mrr").alias("mrr"))),
    ).where(F.col("mrr") > 0).join(t.accounts.select("account_id"), "account_id", "left_semi")

    usage = t.feature_usage.where((F.col("usage_date") >= F.lit(lo)) & (F.col("usage_date") <= F.lit(hi)))
    u = distinct_usage(usage, "subscription_id", "usage_date", "usage_count", "error_count")
    u_day = (
        u.groupBy("subscription_id", "usage_date").agg(
            F.sum("usage_count").alias("U"), F.sum("error_count").alias("E"),
            F.count("error_count").alias("r_raw"),
        )
        .join(t.subscriptions.select("subscription_id", "account_id"), "subscription_id")
        .where(F.col("account_id").isNotNull())
        .select("account_id", "U", "E", "r_raw",
                F.explode(_covering_month_ends(F.col("usage_date"), ends, lookback_days)).alias("month_end"))
        .groupBy("account_id", "month_end")
        .agg(F.sum("U").alias("U"), F.sum("E").alias("E"), F.sum("r_raw").alias("r_raw"))
    )
    tk = t.support_tickets.withColumn("_day", F.to_date("submitted_at")).where(
        (F.col("_day") >= F.lit(lo)) & (F.col("_day") <= F.lit(hi)) & F.col("account_id").isNotNull()
    )
    tk = distinct_tickets(tk, "account_id", "_day", "satisfaction_score", "escalation_flag")
    t_day = (
        tk.select("account_id", "satisfaction_score", "escalation_flag",
                  F.explode(_covering_month_ends(F.col("_day"), ends, lookback_days)).alias("month_end"))
        .groupBy("account_id", "month_end")
        .agg(
            F.count(F.lit(1)).alias("n_raw"),
            F.sum(F.coalesce(F.col("satisfaction_score"), F.lit(config.NEUTRAL_CSAT))).alias("C_raw"),
            F.count_if(F.col("escalation_flag") == F.lit(True)).alias("X_raw"),
        )
    )
    churn_hi = hi + _dt.timedelta(days=lookback_days)
    ch = (
        t.churn_events.where(
            F.col("account_id").isNotNull()
            & (F.col("churn_date") > F.lit(ends[0])) & (F.col("churn_date") <= F.lit(churn_hi))
        )
        .select("account_id", F.explode(F.filter(
            F.array(*[F.lit(e) for e in ends]),
            lambda e: (F.col("churn_date") > e) & (F.col("churn_date") <= F.date_add(e, lookback_days)),
        )).alias("month_end"))
        .distinct()
        .withColumn("_churned", F.lit(True))
    )
    keys = ["account_id", "month_end"]
    # One row: up to which day churn is known. "No" needs the whole period to lie before it.
    known = t.churn_events.agg(F.max("churn_date").alias("_known_until"))
    j = active.join(u_day, keys, "left").join(t_day, keys, "left").join(ch, keys, "left").crossJoin(F.broadcast(known))
    no_churn = F.when(F.date_add("month_end", lookback_days) <= F.col("_known_until"), F.lit(False))
    scored = score_components(j.withColumn("churned_within_lookback", F.coalesce(F.col("_churned"), no_churn)),
                              ["month_end", "account_id", "mrr", "churned_within_lookback"], weights)
    return scored.select(
        F.trunc("month_end", "month").alias("month_start"),
        "account_id",
        F.col("mrr").cast("decimal(20,2)").alias("mrr"),
        "usage_score", "csat_score", "error_score", "escalation_score", "health_score",
        risk_category(F.col("health_score"), cutoffs).alias("risk_category"),
        "churned_within_lookback",
    )
