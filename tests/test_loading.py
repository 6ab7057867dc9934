"""Defaults, text imports, the CSV round trip, catalog tables and the calendar."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from revlens import jobs, read_tables
from revlens.sources import loading
from revlens.sources.schema import apply_defaults
from revlens.sources.store import TableStore


def test_refund_default_only_without_the_column(spark):
    without = spark.createDataFrame([("CH-1",)], "churn_event_id string")
    assert apply_defaults(without, "churn_events").first()["refund_amount_usd"] == Decimal("0.00")
    stored = spark.createDataFrame([("CH-1", None), ("CH-2", Decimal("5.00"))], "churn_event_id string, refund_amount_usd decimal(10,2)")
    assert [r[1] for r in apply_defaults(stored, "churn_events").collect()] == [None, Decimal("5.00")]


def test_values_that_do_not_parse_are_null(spark, tmp_path):
    # Made up for the test: a bad date, a bad number and one too large for its type.
    path = tmp_path / "churn_events.csv"
    path.write_text("churn_event_id,churn_date,refund_amount_usd\nCH-1,2024-02-31,x\nCH-2,2024-02-01,99999999999\nCH-3,2024-02-01,1.50\n")
    rows = loading.load_csv(spark, str(path), "churn_events").orderBy("churn_event_id").collect()
    assert [(r["churn_date"], r["refund_amount_usd"]) for r in rows] == [
        (None, None), (dt.date(2024, 2, 1), None), (dt.date(2024, 2, 1), Decimal("1.50"))
    ]


def test_export_keeps_empty_texts_and_nulls_apart(spark, tmp_path):
    # Made up for the test.
    names = ["", None, '""', " a ", "x,\"y\"\nz", "NULL"]
    df = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "account_id string, account_name string")
    path = loading.export_csv(df.orderBy("account_id"), TableStore(spark, str(tmp_path / "out")), "names")
    back = loading.read_exported_csv(spark, path, df.schema)
    assert [r["account_name"] for r in back.orderBy("account_id").collect()] == names


def test_published_tables_are_visible_to_other_sessions(spark, smoke_dir, tmp_path):
    tables = read_tables(spark, smoke_dir)
    named = TableStore(spark, str(tmp_path / "published"), database="revlens")
    own = TableStore(spark, str(tmp_path / "published_too"))
    loading.publish_tables(tables, named)
    loading.publish_tables(tables, own)
    other = spark.newSession()
    assert other.table("revlens.accounts").count() == tables.accounts.distinct().count()
    assert other.table(f"{own.database}.accounts").count() == tables.accounts.distinct().count()


def test_every_stored_date_is_in_the_calendar(spark, smoke_dir):
    days = jobs.date_dimension(spark, smoke_dir)
    t = read_tables(spark, smoke_dir)
    stored = (
        t.subscriptions.select(F.explode(F.array("start_date", "end_date")).alias("date"))
        .union(t.support_tickets.select(F.explode(F.array(F.to_date("submitted_at"), F.to_date("closed_at")))))
        .union(t.churn_events.select("churn_date")).union(t.accounts.select("signup_date")).union(t.feature_usage.select("usage_date"))
    )
    assert stored.where("date IS NOT NULL").join(days, "date", "left_anti").count() == 0


def test_churn_is_unknown_past_the_stored_events(spark, smoke_dir):
    last = read_tables(spark, smoke_dir).churn_events.agg(F.max("churn_date")).first()[0]
    late = jobs.health_score_history(spark, smoke_dir).where(F.date_add(F.last_day("month_start"), 90) > F.lit(last))
    assert late.count() > 0
    assert late.where(~F.col("churned_within_lookback")).count() == 0


def test_usage_reports_read_only_their_columns(spark, smoke_dir):
    plan = jobs.feature_reach_approx(spark, smoke_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert not any(c in plan.split("Project", 1)[1].split("Relation")[0] for c in ("usage_duration_secs", "is_beta_feature"))
