"""Plans in force, churn paths, usage levels and lifetimes on a small business, made-up series and stored rows."""

import os
from itertools import combinations
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens import read_tables
from revlens.plans import lifetime
from revlens.plans.churn_paths import churn_paths
from revlens.plans.plan_in_force import tickets_with_plan_in_force
from revlens.plans.usage_shifts import feature_usage_shifts, steady_periods
from revlens.sources.store import TableStore
from revlens.tables import Tables

from golden_data import INPUTS
from helpers import rows_text, tables_from_csv


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return tables_from_csv(spark, str(tmp_path_factory.mktemp("golden_h")), INPUTS)


def test_tickets_of_the_small_business(golden):
    # T6 comes before its subscription ends, T4 and T5 while it runs; T3's ends a week later.
    assert rows_text(tickets_with_plan_in_force(golden)) == [
        "T1,A1,2024-10-02,urgent,2,200.00,Basic,False",
        "T2,A1,2024-12-01,urgent,2,200.00,Basic,False",
        "T3,A3,2024-12-02,urgent,1,400.00,Pro,True",
        "T4,A2,2024-09-01,low,1,300.00,Pro,False",
        "T5,A2,2024-09-02,low,1,300.00,Pro,False",
        "T6,A2,2024-12-20,high,1,300.00,Pro,True",
        "T7,A4,2024-11-20,other,0,0.00,NULL,False",
    ]


def test_plan_on_the_days_it_changes(golden):
    """S5 ends and S6 starts on 2024-12-10: that day has the new plan only."""
    ticket = golden.support_tickets.where("ticket_id = 'T3'")
    for day, want in (("2024-12-09", "1,400.00"), ("2024-12-10", "1,150.00"), ("2024-10-05", "1,400.00"), ("2024-10-04", "0,0.00")):
        moved = ticket.withColumn("submitted_at", F.lit(f"{day} 23:59:59").cast("timestamp_ntz"))
        t = Tables(**{**dict(golden.items()), "support_tickets": moved})
        assert rows_text(tickets_with_plan_in_force(t).select("subscriptions", "mrr")) == [want]


def test_churn_paths_of_the_small_business(golden):
    # A1 paid at the end of two quarters and did nothing in them. A2 had tickets on two days of the third quarter and churned
    # in the next one, as the only one of three cases.
    got = {r["pattern"]: (r["cases"], r["churned_cases"], r["lift"]) for r in churn_paths(golden).collect()}
    assert got == {"ticket": (1, 1, 3.0), "ticket > ticket": (1, 1, 3.0)}


def test_periods_match_every_division():
    numbers = np.random.default_rng(4)
    for _ in range(30):
        values = np.repeat(numbers.normal(0, 3, 4), numbers.integers(2, 6, 4)) + numbers.normal(0, 0.5)
        values = values + numbers.normal(0, 0.3, len(values))
        count, noise = len(values), np.mean(np.diff(values) ** 2) / 2

        def cost(starts):
            parts = np.split(values, starts[1:])
            return sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * noise * log(count) * len(parts)

        divisions = [
            [0, *inner] for size in range(count // 3) for inner in combinations(range(3, count - 2), size)
            if (np.diff([0, *inner, count]) >= 3).all()
        ]
        assert steady_periods(values, 3) == min(divisions, key=cost)


def test_constant_and_short_series_are_one_period():
    assert steady_periods(np.zeros(731)) == steady_periods(np.full(100, 2.5)) == steady_periods(np.arange(20.0)) == [0]


def test_planted_level_changes_are_found(spark, golden):
    usage = spark.range(731).selectExpr(
        "concat('U', id) AS usage_id", "'S1' AS subscription_id", "date_add(DATE '2023-01-01', CAST(id AS INT)) AS usage_date",
        "'jumps' AS feature_name", "CAST(IF(id < 300, 20, 60) + id % 5 AS INT) AS usage_count",
        "1 AS usage_duration_secs", "0 AS error_count", "false AS is_beta_feature",
    )
    flat = usage.selectExpr(
        "concat('F', usage_id) AS usage_id", "subscription_id", "usage_date", "CAST(NULL AS STRING) AS feature_name", "10 + usage_count % 5 AS usage_count",
        "usage_duration_secs", "error_count", "is_beta_feature",
    )
    t = Tables(**{**dict(golden.items()), "feature_usage": usage.unionByName(flat).unionByName(usage.limit(9))})
    got = {(r["feature_name"], str(r["start_date"]), str(r["end_date"])) for r in feature_usage_shifts(t).collect()}
    assert got == {("jumps", "2023-01-01", "2023-10-27"), ("jumps", "2023-10-28", "2024-12-31"), (None, "2023-01-01", "2024-12-31")}


def test_learned_lifetimes_beat_assumed_rates(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "lifetimes"))
    values = lifetime.learned_lifetime_value(read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")), store)
    quality = store.read("lifetime_quality").first()
    assert quality["learned_error"] < min(quality["assumed_error"], quality["constant_error"])
    assert values.where("expected_months < 6 * (1 - end_probability) OR end_probability NOT BETWEEN 0 AND 1").count() == 0
    assert values.where("(ended IS NULL) <> (as_of = DATE '2024-12-31')").count() == 0
    assert store.read("account_values").count() == values.select("as_of", "account_id").distinct().count()


def test_lifetimes_ignore_what_comes_later(spark, smoke_dir):
    subs = read_tables(spark, smoke_dir).subscriptions
    day = F.lit("2024-06-30").cast("date")
    cut = subs.where(F.col("start_date") <= day).withColumn("end_date", F.when(F.col("end_date") <= day, F.col("end_date")))
    assert rows_text(lifetime.observed_periods(subs, "2024-06-30")) == rows_text(lifetime.observed_periods(cut, "2024-06-30"))


def test_lifetimes_of_a_business_without_ends(golden):
    young = golden.subscriptions.where("subscription_id IN ('S1', 'S3')")
    for rows in (young, young.where("false")):
        scored = lifetime.expected_lifetimes(rows, lifetime.learn_lifetimes(rows, "2024-07-02"), "2024-07-02")
        assert scored.where("end_probability > 0 AND end_probability < 1").count() == rows.count()
