"""Revenue reports: snapshot KPIs, churn rate, net revenue retention, the MRR
waterfall, monthly KPI series with month-over-month changes and trend
labels, and revenue by segment, industry, channel and tier."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from .. import config
from ..functions.numeric import money, pct, round_ratio, zero_money
from ..functions.predicates import is_active_at, month_start
from ..operators.churn import latest_churn_dates
from ..operators.subscriptions import account_mrr, account_mrr_at, month_end_mrr
from ..tables import Tables

D20_2 = DecimalType(20, 2)


# --------------------------------------------------------------------------
# Point-in-time snapshot
# --------------------------------------------------------------------------

def _snapshot_parts(t: Tables, report_date, prior_date) -> DataFrame:
    """One row with the subscription-side totals at both dates (one scan)."""
    per = account_mrr_at(t.subscriptions, {"mrr_r": report_date, "mrr_p": prior_date})
    known = F.col("account_id").isNotNull()
    return per.agg(
        money(F.sum("mrr_r")).alias("total_mrr"),
        F.count(F.when(known, F.col("mrr_r"))).alias("active_accounts"),
        money(F.sum("mrr_p")).alias("prior_mrr"),
        F.count(F.when(known, F.col("mrr_p"))).alias("active_prior"),
        money(F.sum(F.when(known & F.col("mrr_p").isNotNull(), F.col("mrr_r")))).alias("retained_mrr"),
    )


def _churned_in(t: Tables, prior_date, report_date) -> DataFrame:
    """One row: accounts whose latest churn over all events is in (P, R]."""
    p, r = F.lit(config.as_date(prior_date)), F.lit(config.as_date(report_date))
    last = latest_churn_dates(t.churn_events)
    return last.agg(
        F.count_if((F.col("last_churn_date") > p) & (F.col("last_churn_date") <= r)).alias(
            "churned_accounts"
        )
    )


def kpi_snapshot(t: Tables, report_date=config.REPORT_DATE, prior_date=config.PRIOR_DATE) -> DataFrame:
    """MRR, ARR, active accounts, ARPU, monthly churn rate and NRR at a date.

    Both inputs reduce to one row before they meet, so the final join is a
    one-row by one-row product.
    """
    s = _snapshot_parts(t, report_date, prior_date)
    c = _churned_in(t, prior_date, report_date)
    return s.crossJoin(c).select(
        F.col("total_mrr").cast(D20_2),
        money(F.col("total_mrr") * F.lit(12)).alias("total_arr"),
        F.col("active_accounts").cast("bigint"),
        round_ratio("total_mrr", "active_accounts", 2).alias("arpu"),
        pct("churned_accounts", "active_prior", 2, 10).alias("monthly_churn_rate_pct"),
        pct("retained_mrr", "prior_mrr", 2, 10).alias("net_revenue_retention_pct"),
    )


def monthly_churn_rate(t: Tables, prior_date=config.PRIOR_DATE, report_date=config.REPORT_DATE) -> DataFrame:
    """Accounts whose latest churn is in (P, R] over accounts active at P."""
    active = (
        t.subscriptions.where(is_active_at(prior_date) & F.col("account_id").isNotNull())
        .select("account_id")
        .distinct()
        .agg(F.count(F.lit(1)).alias("active_prior"))
    )
    c = _churned_in(t, prior_date, report_date)
    return c.crossJoin(active).select(
        F.col("churned_accounts").cast("bigint"),
        F.col("active_prior").cast("bigint"),
        pct("churned_accounts", "active_prior", 2, 10).alias("monthly_churn_rate_pct"),
    )


def net_revenue_retention(t: Tables, prior_date=config.PRIOR_DATE, report_date=config.REPORT_DATE) -> DataFrame:
    """R-MRR of accounts active at both dates over all MRR at P."""
    s = _snapshot_parts(t, report_date, prior_date)
    return s.select(
        "prior_mrr",
        "retained_mrr",
        pct("retained_mrr", "prior_mrr", 2, 10).alias("net_revenue_retention_pct"),
    )


# --------------------------------------------------------------------------
# Month-end series
# --------------------------------------------------------------------------

def _calendar(t: Tables, months: list[_dt.date]) -> DataFrame:
    spark = t.subscriptions.sparkSession
    lo, hi = months[0], months[-1]
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 month"))).alias("month_start")
    )


def _month_pairs(grid: DataFrame, keys: list[str], months: list[_dt.date], prev_zero: bool) -> DataFrame:
    """Rows (keys, month_start, prev_mrr, mrr) from an aligned MRR array.

    With ``prev_zero`` the array covers ``months`` and the first month's
    previous value is 0; otherwise the array has one extra leading month.
    """
    n = len(months)
    month_arr = F.array(*[F.lit(m) for m in months])
    if prev_zero:
        cur = F.col("mrr")
        prev = F.concat(F.array(zero_money()), F.slice("mrr", 1, n - 1)) if n > 1 else F.array(zero_money())
    else:
        cur = F.slice("mrr", 2, n)
        prev = F.slice("mrr", 1, n)
    return grid.select(
        *keys,
        F.inline(
            F.arrays_zip(
                month_arr.alias("month_start"), prev.alias("prev_mrr"), cur.alias("mrr")
            )
        ),
    )


def _with_account(t: Tables) -> DataFrame:
    """Subscriptions that name an account (a NULL account_id is no account)."""
    return t.subscriptions.where(F.col("account_id").isNotNull())


def account_monthly_mrr(t: Tables, first_month=config.FIRST_MONTH, last_month=config.LAST_MONTH) -> DataFrame:
    """Month-end MRR of every ever-paying account for every month, zero-filled."""
    months = config.month_span(first_month, last_month)
    grid = month_end_mrr(_with_account(t), ["account_id"], months)
    return _month_pairs(grid, ["account_id"], months, True).select(
        "account_id", "month_start", F.col("mrr").cast(D20_2)
    )


def _classify(p: Column, c: Column) -> list[Column]:
    z = zero_money()
    return [
        F.when((p == 0) & (c > 0), c).otherwise(z).cast(D20_2).alias("new_mrr"),
        F.when((c > p) & (p > 0), c - p).otherwise(z).cast(D20_2).alias("expansion_mrr"),
        F.when((p > c) & (c > 0), p - c).otherwise(z).cast(D20_2).alias("contraction_mrr"),
        F.when((c == 0) & (p > 0), p).otherwise(z).cast(D20_2).alias("churned_mrr"),
    ]


def mrr_movements(t: Tables, first_month=config.FIRST_MONTH, last_month=config.LAST_MONTH) -> DataFrame:
    """Per account and month: previous and current MRR split into movements."""
    months = config.month_span(first_month, last_month)
    grid = month_end_mrr(_with_account(t), ["account_id"], months)
    rows = _month_pairs(grid, ["account_id"], months, True)
    p, c = F.col("prev_mrr"), F.col("mrr")
    return rows.select(
        "account_id", "month_start", p.cast(D20_2).alias("prev_mrr"), c.cast(D20_2).alias("mrr"),
        *_classify(p, c),
    )


def mrr_waterfall(t: Tables, first_month=config.FIRST_MONTH, last_month=config.LAST_MONTH) -> DataFrame:
    """Monthly new, expansion, contraction and churned MRR and their net.

    Totals of :func:`mrr_movements`; the per-account rows are produced and
    summed inside one stage (map-side partial aggregation), so only one row
    per month and task crosses the shuffle.
    """
    m = mrr_movements(t, first_month, last_month)
    sums = [money(F.sum(c)).alias("total_" + c) for c in
            ("new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")]
    out = m.groupBy("month_start").agg(*sums)
    return out.select(
        F.col("month_start").alias("reporting_month"),
        "total_new_mrr", "total_expansion_mrr", "total_contraction_mrr", "total_churned_mrr",
        money(
            F.col("total_new_mrr") + F.col("total_expansion_mrr")
            - F.col("total_contraction_mrr") - F.col("total_churned_mrr")
        ).alias("net_new_mrr"),
    )


def _churned_by_month(t: Tables, months: list[_dt.date]) -> DataFrame:
    """Distinct accounts with any churn event in each month of the range."""
    lo, hi = months[0], config.month_end(months[-1])
    ev = t.churn_events.where(
        (F.col("churn_date") >= F.lit(lo)) & (F.col("churn_date") <= F.lit(hi))
    ).where(F.col("account_id").isNotNull()).select("account_id", month_start("churn_date").alias("month_start"))
    return ev.distinct().groupBy("month_start").agg(F.count(F.lit(1)).alias("churned_accounts"))


def _kpi_frame(t: Tables, months: list[_dt.date]) -> DataFrame:
    """month_start, mrr, active_accounts, churned_accounts for ``months``."""
    grid = month_end_mrr(t.subscriptions, ["account_id"], months)
    rows = _month_pairs(grid, ["account_id"], months, True)
    agg = rows.groupBy("month_start").agg(
        money(F.sum("mrr")).alias("mrr"),
        F.count_if((F.col("mrr") > 0) & F.col("account_id").isNotNull()).alias("active_accounts"),
    )
    cal = _calendar(t, months)
    return (
        cal.join(agg, "month_start", "left")
        .join(_churned_by_month(t, months), "month_start", "left")
        .select(
            "month_start",
            F.coalesce(F.col("mrr"), zero_money()).alias("mrr"),
            F.coalesce(F.col("active_accounts"), F.lit(0)).cast("bigint").alias("active_accounts"),
            F.coalesce(F.col("churned_accounts"), F.lit(0)).cast("bigint").alias("churned_accounts"),
        )
    )


def monthly_kpis(t: Tables, first_month=config.FIRST_MONTH, last_month=config.LAST_MONTH) -> DataFrame:
    """Per month: month-end MRR, ARR, active accounts, ARPU, churned accounts."""
    months = config.month_span(first_month, last_month)
    k = _kpi_frame(t, months)
    return k.select(
        "month_start",
        F.col("mrr").cast(D20_2),
        money(F.col("mrr") * F.lit(12)).alias("arr"),
        "active_accounts",
        round_ratio("mrr", "active_accounts", 6, 26).alias("arpu"),
        "churned_accounts",
    )


def _with_previous(k: DataFrame, *segment: str) -> DataFrame:
    """Each month with the previous month's KPIs (NULL for the first month).

    ``k`` holds one row per month of a gap-free range (for each ``segment``),
    so the previous month is the previous row; taking it with ``lag`` computes
    ``k`` once instead of joining it to a second copy of itself. The window
    sees one row per month of the range, never facts.
    """
    w = Window.partitionBy(*segment).orderBy("month_start")
    is_prev = F.lag("month_start").over(w) == F.add_months("month_start", -1)
    return k.select(
        "*",
        *[
            F.when(is_prev, F.lag(c).over(w)).alias(p)
            for c, p in [("mrr", "p_mrr"), ("active_accounts", "p_accounts"),
                         ("churned_accounts", "p_churned")]
        ],
    )


def _change(num: Column, den: Column) -> Column:
    """DAX-style fractional change: 0 when the base is zero or missing."""
    return F.coalesce(round_ratio(num, den, 6, 20), F.lit(0).cast(DecimalType(20, 6)))


def _changes(k: DataFrame) -> DataFrame:
    """Exact numerators and denominators of the five month-over-month changes."""
    mc, mp = F.col("mrr"), F.col("p_mrr")
    nc, np_ = F.col("active_accounts"), F.col("p_accounts")
    cc, cp = F.col("churned_accounts"), F.col("p_churned")
    base_ok = np_.isNotNull() & (np_ > 0) & (mp > 0)
    # ARPU change = (Mc/Nc - Mp/Np) / (Mp/Np) = (Mc·Np - Mp·Nc) / (Mp·Nc);
    # a month without accounts has ARPU blank, which subtracts as 0 (-100%).
    arpu_num = F.when(base_ok & (nc > 0), mc * np_ - mp * nc).when(base_ok, F.lit(-1))
    arpu_den = F.when(base_ok & (nc > 0), mp * nc).when(base_ok, F.lit(1))
    return k.select(
        "*",
        F.when(mp > 0, mc - mp).alias("mrr_num"), F.when(mp > 0, mp).alias("mrr_den"),
        arpu_num.alias("arpu_num"), arpu_den.alias("arpu_den"),
        (nc - F.coalesce(np_, F.lit(0))).alias("accounts_diff"),
        F.when(cp > 0, cc - cp).alias("churn_num"), F.when(cp > 0, cp).alias("churn_den"),
    )


def _kpi_changes(t: Tables, months: list[_dt.date]) -> DataFrame:
    k = _kpi_frame(t, months)
    return _changes(_with_previous(k))


def kpi_mom_changes(t: Tables, first_month=config.FIRST_MONTH, last_month=config.LAST_MONTH) -> DataFrame:
    """Month-over-month change of MRR, ARR, ARPU, accounts and churned accounts."""
    months = config.month_span(first_month, last_month)
    ch = _kpi_changes(t, months)
    mrr = _change(F.col("mrr_num"), F.col("mrr_den"))
    return ch.select(
        "month_start",
        mrr.alias("mrr_change"),
        mrr.alias("arr_change"),
        _change(F.col("arpu_num"), F.col("arpu_den")).alias("arpu_change"),
        F.col("accounts_diff").cast("bigint").alias("accounts_change"),
        _change(F.col("churn_num"), F.col("churn_den")).alias("churn_change"),
    )


def monthly_kpis_by_segment(
    t: Tables, segment=("industry", "plan_tier"), first_month=config.FIRST_MONTH, last_month=config.LAST_MONTH
) -> DataFrame:
    """The monthly KPIs and their changes for each combination of account attributes.

    Subscriptions and churn events are reduced to one row per account before
    they meet accounts. An account then adds one value per month to its
    segment inside the partial aggregation, which also fills months without
    any revenue.
    """
    months = config.month_span(first_month, last_month)
    lo, hi = months[0], config.month_end(months[-1])
    churned = (
        t.churn_events.where((F.col("churn_date") >= F.lit(lo)) & (F.col("churn_date") <= F.lit(hi)))
        .groupBy("account_id").agg(F.collect_set(month_start("churn_date")).alias("churn_months"))
    )
    per_month = (
        t.accounts.select("account_id", *segment)
        .join(month_end_mrr(_with_account(t), ["account_id"], months), "account_id", "left")
        .join(churned, "account_id", "left")
        .select(*segment, "mrr", "churn_months", F.posexplode(F.array(*map(F.lit, months))).alias("i", "month_start"))
        .select(*segment, "month_start", F.get("mrr", F.col("i")).alias("mrr"),
                F.array_contains("churn_months", F.col("month_start")).alias("churned"))
    )
    k = per_month.groupBy("month_start", *segment).agg(
        F.coalesce(money(F.sum("mrr")), zero_money()).alias("mrr"),
        F.count_if(F.col("mrr") > 0).alias("active_accounts"),
        F.count_if("churned").alias("churned_accounts"),
    )
    mrr_change = _change(F.col("mrr_num"), F.col("mrr_den"))
    return _changes(_with_previous(k, *segment)).select(
        "month_start", *segment, "mrr", money(F.col("mrr") * F.lit(12)).alias("arr"), "active_accounts",
        round_ratio("mrr", "active_accounts", 6, 26).alias("arpu"), "churned_accounts",
        mrr_change.alias("mrr_change"), mrr_change.alias("arr_change"),
        _change(F.col("arpu_num"), F.col("arpu_den")).alias("arpu_change"),
        F.col("accounts_diff").alias("accounts_change"),
        _change(F.col("churn_num"), F.col("churn_den")).alias("churn_change"),
    )


def _abs_pct_text(num: Column, den: Column) -> Column:
    """|100·num/den| with one decimal, as text without separators."""
    v = F.coalesce(round_ratio(F.abs(num) * F.lit(100), F.abs(den), 1, 20),
                   F.lit(0).cast(DecimalType(20, 1)))
    return v.cast("string")


def _nonneg(num: Column) -> Column:
    # The denominators are positive, so the sign of the change is the
    # sign of its numerator; a missing base means a change of 0.
    return F.coalesce(num >= 0, F.lit(True))


def _color(good: Column) -> Column:
    return F.when(good, F.lit(config.COLOR_GOOD)).otherwise(F.lit(config.COLOR_BAD))


def _mom_label(num: Column, den: Column) -> tuple[Column, Column]:
    up = _nonneg(num)
    text = F.concat(F.when(up, F.lit("▲ ")).otherwise(F.lit("▼ ")), _abs_pct_text(num, den), F.lit("% MoM"))
    return text, _color(up)


LABEL_NAMES = [
    "mrr_label", "mrr_color", "arr_label", "arr_color", "arpu_label", "arpu_color",
    "accounts_label", "accounts_color", "churn_label", "churn_color",
]


def _label_columns() -> list[Column]:
    return [c.alias(n) for c, n in zip(_label_exprs(), LABEL_NAMES)]


def kpi_trend_labels(t: Tables, first_month=config.FIRST_MONTH, last_month=config.LAST_MONTH) -> DataFrame:
    """Trend label text and status colour of the five KPIs for each month."""
    months = config.month_span(first_month, last_month)
    return _kpi_changes(t, months).select("month_start", *_label_columns())


def kpi_cards(t: Tables, month=config.LAST_MONTH) -> DataFrame:
    """Five cards for one month: value, change, label and colour per KPI."""
    m = config.as_month(month)
    months = [config.add_months(m, -1), m]
    k = _kpi_frame(t, months)
    ch = _changes(_with_previous(k)).where(F.col("month_start") == F.lit(m))
    v26 = DecimalType(26, 2)
    mrr_change = _change(F.col("mrr_num"), F.col("mrr_den"))
    arpu_value = round_ratio("mrr", "active_accounts", 2, 26)

    def card(kpi, value, change, label, color):
        return F.struct(
            F.lit(kpi).alias("kpi"), value.cast(v26).alias("value"),
            change.cast(DecimalType(20, 6)).alias("change"),
            label.alias("label"), color.alias("color"),
        )

    mrr_l, mrr_c, _, _, arpu_l, arpu_c, acc_l, acc_c, churn_l, churn_c = _label_exprs()
    cards = F.array(
        card("mrr", F.col("mrr"), mrr_change, mrr_l, mrr_c),
        card("arr", F.col("mrr") * F.lit(12), mrr_change, mrr_l, mrr_c),
        card("arpu", arpu_value, _change(F.col("arpu_num"), F.col("arpu_den")), arpu_l, arpu_c),
        card("active_accounts", F.col("active_accounts"), F.col("accounts_diff"), acc_l, acc_c),
        card("churned_accounts", F.col("churned_accounts"),
             _change(F.col("churn_num"), F.col("churn_den")), churn_l, churn_c),
    )
    return ch.select(F.inline(cards))


def _label_exprs() -> list[Column]:
    """The ten label/colour expressions of :func:`_label_columns`, unaliased."""
    mrr_l, mrr_c = _mom_label(F.col("mrr_num"), F.col("mrr_den"))
    arpu_l, arpu_c = _mom_label(F.col("arpu_num"), F.col("arpu_den"))
    n = F.col("accounts_diff")
    acc_up = n >= 0
    acc_l = F.when(acc_up, F.concat(F.lit("▲ +"), n.cast("string"), F.lit(" this month"))).otherwise(
        F.concat(F.lit("▼ -"), F.abs(n).cast("string"), F.lit(" this month"))
    )
    cn, cd = F.col("churn_num"), F.col("churn_den")
    better = F.coalesce(cn <= 0, F.lit(True))
    churn_l = F.when(better, F.concat(F.lit("▲ "), _abs_pct_text(cn, cd), F.lit("% improvement"))).otherwise(
        F.concat(F.lit("▼ Churn up "), _abs_pct_text(cn, cd), F.lit("%"))
    )
    return [mrr_l, mrr_c, mrr_l, mrr_c, arpu_l, arpu_c, acc_l, _color(acc_up), churn_l, _color(better)]


def mrr_growth_by_tier(t: Tables, first_month=config.FIRST_MONTH, last_month=config.LAST_MONTH) -> DataFrame:
    """Month-end MRR per subscription tier, every month for every paid tier."""
    months = config.month_span(first_month, last_month)
    grid = month_end_mrr(t.subscriptions, ["plan_tier"], months)
    return _month_pairs(grid, ["plan_tier"], months, True).select(
        "month_start", "plan_tier", F.col("mrr").cast(D20_2)
    )


def monthly_churn_series(t: Tables, first_month=config.FIRST_MONTH, last_month=config.LAST_MONTH) -> DataFrame:
    """Monthly churn rate by the snapshot rule, for every month of a range."""
    months = config.month_span(first_month, last_month)
    ext = [config.add_months(months[0], -1), *months]
    grid = month_end_mrr(t.subscriptions, ["account_id"], ext)
    rows = _month_pairs(grid, ["account_id"], months, False)
    active = rows.groupBy("month_start").agg(
        F.count_if((F.col("prev_mrr") > 0) & F.col("account_id").isNotNull()).alias("active_prior")
    )
    last = latest_churn_dates(t.churn_events)
    lo, hi = months[0], config.month_end(months[-1])
    churned = (
        last.where((F.col("last_churn_date") >= F.lit(lo)) & (F.col("last_churn_date") <= F.lit(hi)))
        .groupBy(month_start("last_churn_date").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("churned_accounts"))
    )
    out = _calendar(t, months).join(active, "month_start", "left").join(churned, "month_start", "left")
    ch = F.coalesce(F.col("churned_accounts"), F.lit(0)).cast("bigint")
    ap = F.coalesce(F.col("active_prior"), F.lit(0)).cast("bigint")
    return out.select(
        "month_start", ch.alias("churned_accounts"), ap.alias("active_prior"),
        pct(ch, ap, 2, 10).alias("churn_rate_pct"),
    )


def nrr_series(t: Tables, first_month=config.FIRST_MONTH, last_month=config.LAST_MONTH) -> DataFrame:
    """Net revenue retention from each previous month end to this month end."""
    months = config.month_span(first_month, last_month)
    ext = [config.add_months(months[0], -1), *months]
    grid = month_end_mrr(t.subscriptions, ["account_id"], ext)
    rows = _month_pairs(grid, ["account_id"], months, False)
    p, c = F.col("prev_mrr"), F.col("mrr")
    agg = rows.groupBy("month_start").agg(
        money(F.sum(F.when(p > 0, p))).alias("prior_mrr"),
        money(F.sum(F.when((p > 0) & (c > 0) & F.col("account_id").isNotNull(), c))).alias("retained_mrr"),
    )
    out = _calendar(t, months).join(agg, "month_start", "left")
    return out.select(
        "month_start", "prior_mrr", "retained_mrr",
        pct("retained_mrr", "prior_mrr", 2, 10).alias("nrr_pct"),
    )


def churned_mrr_by_reason(t: Tables, first_month=config.FIRST_MONTH, last_month=config.LAST_MONTH) -> DataFrame:
    """Per month and churn reason: events, accounts and the MRR they held.

    Each (account, month, reason) with a churn event in the month carries the
    account's MRR at the previous month end (0 if it held none). Events are
    reduced per (account, month, reason) before they meet the per-account
    month-end MRR array, so neither side of the join is skewed by an account
    with many events or subscriptions; the prior MRR is read from the array
    by month index instead of a range join.
    """
    months = config.month_span(first_month, last_month)
    ext = [config.add_months(months[0], -1), *months]
    grid = month_end_mrr(_with_account(t), ["account_id"], ext)
    lo, hi = months[0], config.month_end(months[-1])
    ev = (
        t.churn_events.where(
            F.col("account_id").isNotNull()
            & (F.col("churn_date") >= F.lit(lo)) & (F.col("churn_date") <= F.lit(hi))
        )
        .groupBy("account_id", month_start("churn_date").alias("month_start"), "reason_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    idx = F.months_between("month_start", F.lit(lo)).cast("int") + 1
    prior = F.coalesce(F.element_at("mrr", idx), zero_money())
    j = ev.join(grid, "account_id", "left").select("month_start", "reason_code", "n", prior.alias("prior"))
    return j.groupBy("month_start", "reason_code").agg(
        F.sum("n").cast("bigint").alias("churn_events"),
        F.count(F.lit(1)).cast("bigint").alias("churned_accounts"),
        money(F.sum("prior")).alias("mrr_at_churn"),
    )


# --------------------------------------------------------------------------
# Revenue by dimension
# --------------------------------------------------------------------------

def revenue_by_segment(t: Tables, as_of=config.REPORT_DATE, by=("industry", "plan_tier")) -> DataFrame:
    """Customers, MRR, ARPU and ARR of active subscriptions by industry and tier, or by other columns.

    ``by`` names columns of accounts, and ``plan_tier``, the subscription's
    tier. Subscriptions are first reduced to one row per (account, tier), so the
    join to accounts carries at most a few rows per account.
    """
    own = [c for c in by if c == "plan_tier"]
    per = (
        t.subscriptions.where(is_active_at(as_of))
        .groupBy("account_id", *own)
        .agg(money(F.sum("mrr_amount")).alias("mrr"))
    )
    seg = (
        per.join(t.accounts.select("account_id", *(c for c in by if c not in own)), "account_id")
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("customers"), money(F.sum("mrr")).alias("segment_mrr"))
    )
    return seg.select(
        *by, F.col("customers").cast("bigint"), "segment_mrr",
        round_ratio("segment_mrr", "customers", 2).alias("arpu"),
        money(F.col("segment_mrr") * F.lit(12)).alias("segment_arr"),
    )


def active_mrr_by_industry(t: Tables, as_of=config.REPORT_DATE) -> DataFrame:
    """Active MRR and accounts per account industry."""
    per = account_mrr(t.subscriptions, as_of)
    return (
        per.join(t.accounts.select("account_id", "industry"), "account_id")
        .groupBy("industry")
        .agg(money(F.sum("mrr_amount")).alias("active_mrr"), F.count(F.lit(1)).alias("accounts"))
    )


def arr_by_referral_source(t: Tables, as_of=config.REPORT_DATE) -> DataFrame:
    """Active ARR, accounts and ARR per account by acquisition channel."""
    per = account_mrr(t.subscriptions, as_of)
    g = (
        per.join(t.accounts.select("account_id", "referral_source"), "account_id")
        .groupBy("referral_source")
        .agg(F.count(F.lit(1)).alias("accounts"), money(F.sum("mrr_amount") * F.lit(12)).alias("active_arr"))
    )
    return g.select(
        "referral_source", "accounts", "active_arr",
        round_ratio("active_arr", "accounts", 2).alias("arr_per_account"),
    )


def mrr_concentration_by_tier(t: Tables, as_of=config.REPORT_DATE) -> DataFrame:
    """Each subscription tier's active MRR and its share of all active MRR.

    The share's window runs over the aggregated tiers only (a handful of
    rows), never over subscriptions.
    """
    g = (
        t.subscriptions.where(is_active_at(as_of))
        .groupBy("plan_tier")
        .agg(money(F.sum("mrr_amount")).alias("active_mrr"))
    )
    total = F.sum("active_mrr").over(Window.partitionBy(F.lit(1)))
    return g.select("plan_tier", "active_mrr", pct(F.col("active_mrr"), total, 1).alias("share_pct"))
