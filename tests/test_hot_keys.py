"""Usage totals when one subscription and one account hold most rows.

The usage and subscriptions below are generated for the test: subscription
H1 holds a third of all usage records, account HOT holds most subscriptions,
and some records are repeated copies. Results must equal a brute-force
computation over the de-duplicated rows.
"""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from revlens.operators.usage import feature_totals, usage_stats

SINCE = dt.date(2024, 10, 1)


@pytest.fixture(scope="module")
def data():
    rng = random.Random(11)
    subs = [("H1", "HOT", "Pro", "100.00", False)]
    subs += [(f"S{i}", "HOT" if i % 4 else f"A{i}", rng.choice(["Basic", "Pro", "Enterprise"]),
              rng.choice(["0.00", "50.00", "120.00"]), rng.random() < 0.2) for i in range(40)]
    usage = []
    for i in range(900):
        sub = "H1" if i % 3 == 0 else f"S{rng.randrange(40)}"
        day = dt.date(2024, 9, 1) + dt.timedelta(days=rng.randrange(120))
        err = None if rng.random() < 0.1 else rng.randrange(5)
        row = (f"U{i}", sub, day, rng.choice(["f1", "f2", "f3"]), rng.randrange(1, 30),
               rng.randrange(10, 900), err, rng.random() < 0.3)
        usage.append(row)
        if i % 10 == 0:
            usage.append(row)  # an exact copy, counted once
    return subs, usage


def _frames(spark, data):
    subs, usage = data
    s = spark.createDataFrame(
        [(sid, acc, tier, Decimal(mrr), trial) for sid, acc, tier, mrr, trial in subs],
        "subscription_id string, account_id string, plan_tier string, mrr_amount decimal(10,2), is_trial boolean",
    )
    u = spark.createDataFrame(
        usage,
        "usage_id string, subscription_id string, usage_date date, feature_name string, "
        "usage_count int, usage_duration_secs int, error_count int, is_beta_feature boolean",
    ).repartition(5)
    return s, u


def _ratio(num: int, den: int, places: int) -> Decimal | None:
    if not den:
        return None
    return (Decimal(num) / Decimal(den)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def test_usage_stats_with_a_hot_subscription(spark, data):
    subs, usage = data
    s, u = _frames(spark, data)
    account = {sid: acc for sid, acc, *_ in subs}
    unique = {r[0]: r for r in usage}.values()
    tot = defaultdict(lambda: [0, 0, 0, 0])
    for _, sub, day, _, cnt, _, err, _ in unique:
        if day >= SINCE:
            t = tot[account[sub]]
            t[0] += 1
            t[1] += cnt
            if err is not None:
                t[2] += err
                t[3] += 1
    want = {a: (n, c, e, en, _ratio(e, en, 6)) for a, (n, c, e, en) in tot.items()}
    got = {
        r["account_id"]: (r["usage_records"], r["total_usage"], r["total_errors"], r["error_records"],
                          r["avg_errors"])
        for r in usage_stats(u, s, SINCE).collect()
    }
    assert got == want
    assert got["HOT"][0] > len(unique) / 3


def test_feature_totals_with_a_hot_subscription(spark, data):
    subs, usage = data
    s, u = _frames(spark, data)
    paid = {sid: tier for sid, _, tier, mrr, trial in subs if not trial and Decimal(mrr) > 0}
    unique = {r[0]: r for r in usage}.values()
    tot = defaultdict(lambda: [0, 0, 0])
    for _, sub, _, feature, cnt, _, _, beta in unique:
        if sub in paid:
            t = tot[(feature, paid[sub])]
            t[0] += 1
            t[1] += cnt
            t[2] += int(beta)
    got = {
        (r["feature_name"], r["plan_tier"]): [r["event_count"], r["total_usage"], r["beta_events"]]
        for r in feature_totals(u, s).collect()
    }
    assert got == dict(tot)
