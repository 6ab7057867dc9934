"""Which sequences of events are followed by churn more often than usual."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import add_months, as_month
from ..functions.predicates import is_paid, quarter_start
from ..tables import Tables

STEPS = ["upgrade", "downgrade", "ticket", "escalation", "error", "beta_error", "churn"]
FIRST_QUARTER, LAST_QUARTER = "2023-01", "2024-07"
WORD_DAYS = 46  # two long integers hold a bit for each day of a quarter
QUARTER_DAYS = 2 * WORD_DAYS


def _days_of_steps(events: DataFrame, keys: list[str], date: str, steps: dict[str, Column]) -> DataFrame:
    """Per ``keys`` and quarter, the days on which each step was taken, as bits."""
    day = F.datediff(date, quarter_start(date))
    bits = events.withColumn("day", day).select(
        *keys, quarter_start(date).alias("quarter"), *(taken.alias(step) for step, taken in steps.items()),
        F.expr(f"IF(day < {WORD_DAYS}, shiftleft(1L, day), 0L)").alias("early"),
        F.expr(f"IF(day < {WORD_DAYS}, 0L, shiftleft(1L, day - {WORD_DAYS}))").alias("late"),
    )
    return bits.groupBy(*keys, "quarter").agg(*(F.bit_or(F.when(F.col(s), F.col(half))).alias(f"{s}_{half}") for s in steps for half in ("early", "late")))


def held_patterns(days: np.ndarray, most: int = 3) -> Iterator[tuple[tuple[int, ...], np.ndarray]]:
    """Each sequence of up to ``most`` steps, and which cases hold it.

    ``days`` tells for each case, step and day whether the step was taken then.
    Steps of a sequence are on later and later days; taking each as early as
    possible finds a sequence if there is one.
    """
    cases, steps, length = days.shape
    # The first day from each one on with the step; ``length`` if there is none.
    later = np.full((cases, steps, length + 2), length)
    for day in reversed(range(length)):
        later[:, :, day] = np.where(days[:, :, day], day, later[:, :, day + 1])
    every = np.arange(cases)
    ends = {(): np.full(cases, -1)}
    for size in range(1, most + 1):
        ends = {(*before, s): later[every, s, end + 1] for before, end in ends.items() for s in range(steps)}
        for pattern, end in ends.items():
            yield pattern, end < length


def churn_paths(t: Tables, first_quarter=FIRST_QUARTER, last_quarter=LAST_QUARTER) -> DataFrame:
    """How often accounts that went through up to three steps in a quarter churned in the next one.

    A case is an account with a paid subscription on the last day of a quarter.
    All events are reduced to the days of each account and quarter first, so an
    account with very many events has one small row. Tasks then count patterns
    over their cases, and only those counts are shuffled.
    """
    first, last = as_month(first_quarter), as_month(last_quarter)
    quarters = [q for i in range(0, 1200, 3) if (q := add_months(first, i)) <= last]
    true = F.lit(True)
    subs = t.subscriptions.where(is_paid())
    plan_changes = subs.where("upgrade_flag OR downgrade_flag")
    errors = t.feature_usage.where(F.col("error_count") > 0)
    beta = F.coalesce("is_beta_feature", F.lit(False))
    sources = [
        _days_of_steps(plan_changes, ["account_id"], "start_date", {"upgrade": F.col("upgrade_flag"), "downgrade": F.col("downgrade_flag")}),
        _days_of_steps(t.support_tickets.withColumn("date", F.to_date("submitted_at")), ["account_id"], "date", {"ticket": true, "escalation": F.col("escalation_flag")}),
        _days_of_steps(errors, ["subscription_id"], "usage_date", {"error": ~beta, "beta_error": beta})
        .join(t.subscriptions.select("subscription_id", "account_id"), "subscription_id").drop("subscription_id"),
        _days_of_steps(t.churn_events, ["account_id"], "churn_date", {"churn": true}),
        t.churn_events.select("account_id", F.add_months(quarter_start("churn_date"), -3).alias("quarter"), true.alias("churned")).distinct(),
        subs.select("account_id", "start_date", "end_date", F.explode(F.array(*map(F.lit, quarters))).alias("quarter"))
        .where("start_date < add_months(quarter, 3) AND (end_date IS NULL OR end_date >= add_months(quarter, 3))")
        .select("account_id", "quarter", true.alias("paying")).distinct(),
    ]
    words = [f"{s}_{half}" for s in STEPS for half in ("early", "late")]
    cases = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
        .where(F.col("account_id").isNotNull() & F.col("quarter").isin(quarters)).groupBy("account_id", "quarter")
        .agg(F.max("paying").alias("paying"), F.coalesce(F.max("churned"), F.lit(False)).alias("churned"),
             *(F.coalesce(F.bit_or(w), F.lit(0).cast("long")).alias(w) for w in words))
        .where("paying")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            churned = batch["churned"].to_numpy(zero_copy_only=False)
            bits = np.stack([batch[w].to_numpy() for w in words], axis=1)
            days = (bits[:, :, None] >> np.arange(WORD_DAYS) & 1).astype(bool).reshape(len(bits), len(STEPS), QUARTER_DAYS)
            for pattern, held in [((), np.ones(len(bits), bool)), *held_patterns(days)]:
                name = " > ".join(STEPS[s] for s in pattern)
                found[name] = found.get(name, 0) + np.array([held.sum(), (held & churned).sum()])
        counts = np.array(list(found.values()), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), *map(pa.array, counts.T)], names=["pattern", "cases", "churned_cases"])

    counts = cases.select("churned", *words).mapInArrow(count, "pattern string, cases bigint, churned_cases bigint")
    counts = counts.groupBy("pattern").agg(F.sum("cases").alias("cases"), F.sum("churned_cases").alias("churned_cases"))
    # The empty pattern counts all cases. There are a few hundred patterns at most.
    everything = Window.partitionBy(F.lit(0))
    every, lost = (F.max(F.when(F.col("pattern") == "", F.col(c))).over(everything) for c in ("cases", "churned_cases"))
    usual = F.nullif(lost / every, F.lit(0.0))
    return counts.select("*", (F.col("churned_cases") / F.col("cases") / usual).alias("lift")).where("pattern <> '' AND cases > 0")
