"""Exact median from value counts against Python's statistics.median."""

import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from revlens.plans.support import median_bounds


def test_median_bounds_matches_python(spark):
    rng = random.Random(7)
    rows = []
    for key in ["a", "b", "c", None]:
        for _ in range(rng.randint(1, 60)):
            v = None if rng.random() < 0.15 else Decimal(rng.randint(0, 40)) / 4
            rows.append((key, v))
    rows += [("only_nulls", None), ("only_nulls", None), ("single", Decimal("2.50"))]
    df = spark.createDataFrame(rows, "k string, v decimal(10,2)")
    counts = df.groupBy("k", "v").agg(F.count(F.lit(1)).alias("c"))
    counts = counts.select("k", "v", F.when(F.col("v").isNotNull(), F.col("c")).otherwise(0).alias("c"))
    got = {
        r["k"]: (None if r["lo"] is None else (r["lo"] + r["hi"]) / 2)
        for r in median_bounds(counts, "k", "v", "c").groupBy("k")
        .agg(F.max("_lo").alias("lo"), F.max("_hi").alias("hi")).collect()
    }
    want = {}
    for key in {k for k, _ in rows}:
        vals = [v for k, v in rows if k == key and v is not None]
        want[key] = statistics.median(vals) if vals else None
    assert got == want
