"""Health score: the long-integer path and its decimal fallback agree with
the exact fraction, including counts whose products overflow a long."""

from decimal import ROUND_HALF_UP, Decimal

from revlens import config
from revlens.plans.health import score_components


def _exact(U, E, r, n, C, X) -> Decimal:
    w1, w2, w3, w4 = config.HEALTH_WEIGHTS
    r = r if r else 1
    if n is None:
        n, C, X = 1, config.NEUTRAL_CSAT, 0
    U, E = U or 0, E or 0
    num = (w1 * min(100, U) * n * r + w2 * 20 * C * r
           + w3 * max(0, 100 * r - 10 * E) * n + w4 * 100 * (n - X) * r)
    return (Decimal(num) / Decimal(n * r)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_score_is_exact_with_and_without_overflow(spark):
    big = 10**10  # n * r overflows a long, so the decimal form is used
    rows = [
        ("small", 37, 5, 4, 3, 11, 1),
        ("no_activity", None, None, None, None, None, None),
        ("tie", 100, 0, 1, 2, 7, 1),
        ("huge", 10**12, 3 * big, big, big, 3 * big + 1, big // 3),
        ("huge_errors", 5, 10**17, big, 7, 20, 2),
    ]
    df = spark.createDataFrame(rows, "account_id string, U long, E long, r_raw long, n_raw long, C_raw long, X_raw long")
    got = {r["account_id"]: r["health_score"] for r in score_components(df, ["account_id"]).collect()}
    want = {k: _exact(U, E, r, n, C, X) for k, U, E, r, n, C, X in rows}
    assert got == want
