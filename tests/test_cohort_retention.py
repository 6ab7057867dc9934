"""Cohort retention against a brute-force month walk.

The accounts and subscriptions below are made up for the test. They hold the
awkward cases: a reversed span, an open subscription, a trial, a zero MRR, a
NULL signup date, a NULL account, a subscription of an unknown account, one
ending after the horizon, activity only before signup, and a cohort nobody
retains.
"""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from revlens import config
from revlens.plans import cohorts

from golden_data import INPUTS
from helpers import rows_text, tables_from_csv

HORIZON = dt.date(2024, 12, 31)

# account_id, signup_date
ACCOUNTS = [
    ("B1", "2024-01-15"), ("B2", "2024-01-31"), ("B3", "2024-01-02"),
    ("B4", None), ("B5", "2024-03-01"), ("B6", "2024-03-10"),
    ("B7", "2024-05-20"), ("B8", "2024-05-01"), ("B9", "2024-12-05"),
]

# subscription_id, account_id, start_date, end_date, mrr_amount, is_trial
SUBSCRIPTIONS = [
    ("T1", "B1", "2024-01-20", "2024-02-10", "10.00", "false"),
    ("T2", "B1", "2024-01-25", "2024-02-28", "10.00", "false"),
    ("T3", "B2", "2023-12-01", None, "25.00", "false"),
    ("T4", "B4", "2024-02-01", None, "30.00", "false"),
    ("T5", "B5", "2023-05-01", "2023-08-15", "40.00", "false"),
    ("T6", "B6", "2024-03-10", None, "50.00", "true"),
    ("T7", "B7", "2024-09-01", "2024-06-01", "60.00", "false"),
    ("T8", "B7", "2024-05-20", None, "0.00", "false"),
    ("T9", "B8", "2024-06-15", "2024-07-01", "70.00", "false"),
    ("T10", "B8", "2024-11-03", None, "80.00", "false"),
    ("T11", None, "2024-01-01", None, "90.00", "false"),
    ("T12", "B99", "2024-01-01", None, "95.00", "false"),
    ("T13", "B9", "2024-12-01", "2025-03-01", "15.00", "false"),
]


def _month(d: str | None) -> dt.date | None:
    return None if d is None else dt.date.fromisoformat(d).replace(day=1)


def brute_force(offsets) -> list[str]:
    """Walk every month of every paid span and check each offset."""
    horizon = HORIZON.replace(day=1)
    cohort = {a: _month(s) for a, s in ACCOUNTS}
    sizes: dict = {}
    for c in cohort.values():
        sizes[c] = sizes.get(c, 0) + 1
    held: dict[str, set] = {}
    for _, acc, start, end, mrr, trial in SUBSCRIPTIONS:
        if acc is None or trial == "true" or Decimal(mrr) <= 0 or start is None:
            continue
        m, last = _month(start), _month(end) or horizon
        while m <= last:
            held.setdefault(acc, set()).add(m)
            m = config.add_months(m, 1)
    out = []
    for c in sorted(k for k in sizes if k is not None):
        members = [a for a, ac in cohort.items() if ac == c]
        if not any(m >= c for a in members for m in held.get(a, ())):
            continue
        cells = []
        for k in offsets:
            n = sum(config.add_months(c, k) in held.get(a, ()) for a in members)
            pct = (Decimal(100 * n) / sizes[c]).quantize(Decimal("0.1"), ROUND_HALF_UP)
            cells.append(str(pct) if n else "NULL")
        out.append(",".join([c.isoformat(), str(sizes[c]), *cells]))
    return sorted(out)


def _csv(header: str, rows) -> str:
    return "\n".join([header, *(",".join("" if v is None else v for v in r) for r in rows)]) + "\n"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    acc_header = INPUTS["accounts"].splitlines()[0]
    sub_header = INPUTS["subscriptions"].splitlines()[0]
    accounts = [(a, f"name {a}", "FinTech", "US", s, "organic", "Basic", "5", "false", "false")
                for a, s in ACCOUNTS]
    subs = [(sid, acc, start, end, "Pro", "5", mrr, mrr, trial, "false", "false", "false", "monthly", "true")
            for sid, acc, start, end, mrr, trial in SUBSCRIPTIONS]
    inputs = dict(INPUTS, accounts=_csv(acc_header, accounts), subscriptions=_csv(sub_header, subs))
    return tables_from_csv(spark, str(tmp_path_factory.mktemp("cohorts")), inputs)


@pytest.mark.parametrize("offsets", [config.COHORT_OFFSETS, (0, 2, 11)])
def test_matches_brute_force(tables, offsets):
    got = rows_text(cohorts.cohort_retention(tables, horizon=HORIZON, offsets=offsets))
    assert got == brute_force(offsets)


def test_wide_form_agrees_with_long_form(tables):
    long = {(r["cohort_month"], r["month_num"]): r["retention_pct"]
            for r in cohorts.cohort_retention_full(tables, horizon=HORIZON).collect()}
    for r in cohorts.cohort_retention(tables, horizon=HORIZON).collect():
        for k in config.COHORT_OFFSETS:
            assert r[f"m{k}_pct"] == long.get((r["cohort_month"], k))
