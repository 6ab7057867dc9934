"""Renewals, churn prediction and CSV exports on stored rows and on a small made-up business."""

from collections import defaultdict
from decimal import Decimal

import pytest

from pyspark.sql import functions as F
from revlens import jobs, read_tables
from revlens.operators.subscriptions import active_subscriptions
from revlens.plans import feedback, lifecycle, prediction, revenue
from revlens.sources import loading
from revlens.sources.store import TableStore
from revlens.tables import Tables

from golden_data import INPUTS
from helpers import rows_text, tables_from_csv


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return tables_from_csv(spark, str(tmp_path_factory.mktemp("golden_l")), INPUTS)


def test_renewals_follow_the_risk_register(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    bands = {r["account_id"]: r["risk_category"] for r in jobs.customer_risk_register(spark, odd_dir).collect()}
    want = defaultdict(lambda: [0, set(), Decimal(0)])
    for r in active_subscriptions(t.subscriptions).where("end_date IS NOT NULL").collect():
        if r["account_id"] in bands:
            row = want[r["end_date"].replace(day=1), bands[r["account_id"]]]
            row[0], row[2] = row[0] + 1, row[2] + r["mrr_amount"]
            row[1].add(r["account_id"])
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in lifecycle.renewals_at_risk(t).collect()}
    assert got == {k: (n, len(accounts), mrr) for k, (n, accounts, mrr) in want.items()}


def test_peaks_of_the_small_business(golden):
    # A3 replaces one subscription by another on the same day, so it never holds two.
    assert rows_text(lifecycle.peak_subscriptions(golden)) == [
        "A1,3,2024-12-05,27,1200.00,3", "A2,1,2024-07-15,169,300.00,0", "A3,1,2024-10-05,88,400.00,1", "A5,1,2024-12-31,1,50.00,1"
    ]


def test_upgrades_of_the_small_business(golden):
    # S8 also upgrades; its account's churn on 2024-12-15 comes before that.
    assert rows_text(lifecycle.upgrade_to_churn(golden)) == [
        "S2,A1,Enterprise,2024-12-05,NULL,unknown,70,2,0,0,NULL",
        "S8,A5,Basic,2024-12-31,NULL,unknown,0,0,0,0,NULL",
    ]


def test_feedback_words_count_once_per_event(golden):
    assert rows_text(feedback.churn_feedback_terms(golden)) == [
        "features,api,1,1,1.0", "features,export,1,1,1.0", "features,no,1,1,1.0"
    ]


def test_segments_add_up_to_all_known_accounts(spark, golden):
    by_segment = revenue.monthly_kpis_by_segment(golden)
    total = by_segment.groupBy("month_start").agg(*(F.sum(c).alias(c) for c in ("mrr", "active_accounts", "churned_accounts")))
    assert rows_text(total) == rows_text(revenue.monthly_kpis(golden).select(*total.columns))


def test_churn_prediction_ignores_what_comes_later(spark, smoke_dir):
    t = read_tables(spark, smoke_dir)
    known = prediction.churn_history(t, "2024-06-30").drop("churned")
    day = F.lit("2024-06-30").cast("date")
    cut = Tables(
        accounts=t.accounts, subscriptions=t.subscriptions.where(F.col("start_date") <= day)
        .withColumn("end_date", F.when(F.col("end_date") <= day, F.col("end_date"))),
        feature_usage=t.feature_usage.where(F.col("usage_date") <= day),
        support_tickets=t.support_tickets.where(F.to_date("submitted_at") <= day),
        churn_events=t.churn_events.where(F.col("churn_date") <= day),
    )
    assert rows_text(known) == rows_text(prediction.churn_history(cut, "2024-06-30").drop("churned"))


def test_churn_prediction_keeps_its_model(spark, smoke_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "models"))
    scored = prediction.churn_prediction(read_tables(spark, smoke_dir), store)
    assert scored.where("churn_probability BETWEEN 0 AND 1").count() == scored.count() > 0
    assert (tmp_path / "models" / "churn_model").exists()
    assert store.read("ranking_quality").count() == 1


def test_exports_with_bad_values_stay_unloaded(spark, tmp_path):
    # Made up for the test: a day that doesn't exist, text for a number and a number that is too large.
    for name, text in INPUTS.items():
        text = text.replace("S1,A1,2024-06-10", "S1,A1,2024-02-30").replace("S2,A1,2024-12-05,,Enterprise,5,1000.00", "S2,A1,2024-12-05,,Enterprise,n/a,123456789.00")
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    store = TableStore(spark, str(tmp_path / "loaded"))
    report = loading.load_csv_exports(spark, str(tmp_path), store)
    assert report.count() == 50
    assert rows_text(report.where("unparsable + out_of_range > 0")) == [
        "subscriptions,mrr_amount,10,0,1,False", "subscriptions,seats,10,1,0,False", "subscriptions,start_date,10,1,0,False"
    ]
    assert set(store.current()) == {"accounts", "feature_usage", "support_tickets", "churn_events", "bad_values"}
    assert rows_text(store.read("bad_values")) == [
        "subscriptions,S1,start_date,2024-02-30", "subscriptions,S2,mrr_amount,123456789.00", "subscriptions,S2,seats,n/a"
    ]
