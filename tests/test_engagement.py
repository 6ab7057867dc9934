"""Account activity, features before upgrades, tickets after errors and the revenue forecast on stored rows."""

import os
import shutil
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from revlens import read_tables
from revlens.plans import engagement, feature_sets, forecast
from revlens.sources.store import TableStore
from revlens.streaming.ticket_errors import tickets_after_errors
from revlens.tables import Tables

from golden_data import INPUTS
from helpers import rows_text, tables_from_csv


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return tables_from_csv(spark, str(tmp_path_factory.mktemp("golden_e")), INPUTS)


def test_quiet_accounts_of_the_small_business(golden):
    # A1 was used on 2024-10-02, 11-11 and 12-20; A5 on 2024-12-03 only, by its trial.
    assert rows_text(engagement.paying_but_quiet_accounts(golden)) == [
        "A1,1200.00,3,1,40,2024-12-20,11,False", "A3,150.00,2,1,75,2024-12-15,16,False", "A5,50.00,1,1,0,2024-12-03,28,True",
    ]


def test_longest_run_counts_neighbouring_days(spark, golden):
    days = ["2024-01-30", "2024-01-31", "2024-02-01", "2024-02-01", "2024-02-10", "2024-02-11"]
    usage = golden.feature_usage.where("usage_id = 'U1'").drop("usage_date").crossJoin(
        spark.createDataFrame([(d,) for d in days], "d string").select(F.col("d").cast("date").alias("usage_date"))
    )
    t = Tables(**{**dict(golden.items()), "feature_usage": usage})
    row = engagement.paying_but_quiet_accounts(t).where("account_id = 'A1'").first()
    assert (row["used_days"], row["longest_run"], row["longest_pause"], str(row["last_used"])) == (5, 3, 9, "2024-02-11")


def test_reach_is_close_to_exact_counts(spark, odd_dir, tmp_path):
    t = read_tables(spark, odd_dir)
    store = TableStore(spark, str(tmp_path / "reach"))
    rows = engagement.rolling_active_accounts(t, store).where("dayofmonth(day) = 9").collect()
    users = defaultdict(set)
    used = t.feature_usage.join(t.subscriptions.select("subscription_id", "account_id"), "subscription_id").where("account_id IS NOT NULL")
    for r in used.select("usage_date", "feature_name", "account_id").distinct().collect():
        users[r[0], False, r[1]].add(r[2])
        users[r[0], True, None].add(r[2])
    assert len(rows) > 500
    for r in rows:
        for span in (1, 7, 30):
            exact = len(set().union(*(users.get((r["day"] - timedelta(days=i), r["all_features"], r["feature_name"]), ()) for i in range(span))))
            assert abs(r[f"accounts_{span}d"] - exact) <= max(1, 0.02 * exact)
    november = engagement.active_accounts_between(store.read("daily_reach"), "2024-11-01", "2024-11-30").where("all_features").first()
    exact = used.where("usage_date BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'").select("account_id").distinct().count()
    assert abs(november["accounts"] - exact) <= max(1, 0.02 * exact)


def test_parts_of_a_listed_set_are_listed(spark, odd_dir, tmp_path):
    rows = feature_sets.features_before_upgrade(read_tables(spark, odd_dir), TableStore(spark, str(tmp_path / "sets")), least_percent=5).collect()
    cases = {tuple(f for f in r[:3] if f is not None): r["cases"] for r in rows}
    assert len(cases) == len(rows) > 100
    for names, count in cases.items():
        assert all(cases[names[:i] + names[i + 1 :]] >= count for i in range(len(names)) if len(names) > 1)


def test_no_usage_gives_no_sets(spark, golden, tmp_path):
    t = Tables(**{**dict(golden.items()), "feature_usage": golden.feature_usage.where("false")})
    assert feature_sets.features_before_upgrade(t, TableStore(spark, str(tmp_path / "sets"))).count() == 0


def test_streamed_tickets_match_one_batch_in_any_order(spark, smoke_dir, tmp_path):
    t, land = read_tables(spark, smoke_dir), tmp_path / "landing"

    def arrive(table, part, number):
        part.write.parquet(str(tmp_path / f"{table}{number}"))
        os.makedirs(land, exist_ok=True)
        for f in os.listdir(tmp_path / f"{table}{number}"):
            if f.endswith(".parquet"):
                shutil.copy(tmp_path / f"{table}{number}" / f, land / f"{table}_{number}_{f}")

    def read(folder):
        return tickets_after_errors(
            t.subscriptions, str(land / "usage_*.parquet"), str(land / "tickets_*.parquet"), TableStore(spark, str(tmp_path / folder)), 1
        )

    late_usage, usage = t.feature_usage.randomSplit([0.5, 0.5], seed=3)
    late_tickets, tickets = t.support_tickets.randomSplit([0.5, 0.5], seed=4)
    arrive("usage", usage, 1)
    arrive("tickets", tickets, 1)
    first = read("stream").count()
    # The rest comes after a restart, with some records that came before.
    arrive("usage", late_usage.unionByName(usage.limit(500)), 2)
    arrive("tickets", late_tickets.unionByName(tickets.limit(50)), 2)
    resumed, at_once = rows_text(read("stream")), rows_text(read("batch"))
    assert resumed == at_once == rows_text(read("stream")) and len(resumed) > first > 0


def test_forecast_beats_repeating_the_last_month(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "forecast"))
    subs = read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    rows = forecast.mrr_forecast(subs, store)
    quality = store.read("forecast_quality").first()
    assert quality["forecast_error"] <= 0.75 * quality["repeat_error"]
    assert rows.where("forecast_mrr < 0 OR (actual_mrr IS NULL) <> (as_of = DATE '2024-12-31')").count() == 0
    assert rows.count() == rows.select("as_of", "month_start", "plan_tier").distinct().count()
    assert {r[0] for r in rows.groupBy("as_of", "plan_tier").count().select("count").collect()} == {6}
