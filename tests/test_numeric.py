"""Exact half-away-from-zero ratios against Python's decimal arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from revlens.functions.numeric import dec, pct, round_ratio


def expected(n: Decimal, d: Decimal, k: int):
    if d == 0:
        return None
    sign = -1 if (n < 0) != (d < 0) else 1
    num, den = abs(n), abs(d)
    # Exact rational rounding using integers.
    scale = 10 ** max(-num.as_tuple().exponent, -den.as_tuple().exponent, 0)
    ni, di = int(num * scale), int(den * scale)
    r = (2 * ni * 10**k + di) // (2 * di)
    return (Decimal(sign * r).scaleb(-k)).quantize(Decimal(1).scaleb(-k), rounding=ROUND_HALF_UP)


def test_round_ratio_matches_exact_arithmetic(spark):
    rng = random.Random(7)
    cases = []
    for _ in range(400):
        n = Decimal(rng.randint(-10**9, 10**9)).scaleb(-2)
        d = Decimal(rng.choice([0, 1, 2, 3, 7, 8, 40, 200, 333, rng.randint(1, 10**6)]))
        if rng.random() < 0.3:
            d = -d
        cases.append((n, d))
    # Exact ties: x.xx5 must round away from zero.
    cases += [(Decimal("0.05"), Decimal(2)), (Decimal("-0.05"), Decimal(2)), (Decimal("4.70"), Decimal(2))]
    df = spark.createDataFrame(cases, "n decimal(20,2), d decimal(20,0)")
    got = df.select("n", "d", round_ratio(F.col("n"), F.col("d"), 2).alias("r")).collect()
    for row in got:
        assert row["r"] == expected(row["n"], row["d"], 2), (row["n"], row["d"])


def test_ties_round_away_from_zero(spark):
    df = spark.range(1).select(
        round_ratio(F.lit(1), F.lit(8), 2).alias("a"),      # 0.125 -> 0.13
        round_ratio(F.lit(-1), F.lit(8), 2).alias("b"),     # -0.125 -> -0.13
        round_ratio(F.lit(47), F.lit(20), 1).alias("c"),    # 2.35 -> 2.4
        round_ratio(F.lit(1), F.lit(0), 2).alias("z"),
    )
    r = df.first()
    assert (str(r["a"]), str(r["b"]), str(r["c"]), r["z"]) == ("0.13", "-0.13", "2.4", None)


def test_narrow_literal_keeps_fraction_in_comparison(spark):
    df = spark.createDataFrame([(Decimal("70.37"),)], "s decimal(5,2)")
    assert df.select((F.col("s") <= dec("70")).alias("le")).first()["le"] is False


def test_ratio_of_large_sums(spark):
    df = spark.createDataFrame([(5 * 10**17, 10**9), (-(9 * 10**18), 10**12)], "n bigint, d bigint")
    got = df.select(round_ratio("n", "d", 2), pct("n", "d", 1, 20)).collect()
    assert [tuple(map(str, r)) for r in got] == [("500000000.00", "50000000000.0"), ("-9000000.00", "-900000000.0")]
