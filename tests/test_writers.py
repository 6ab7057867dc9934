"""Jobs that write: export round trip, idempotent publish, validated load on
injected defects, de-duplication, the dashboard refresh and the usage stream."""

import csv
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens import tables
from revlens.plans import churn, dashboard, health, product, revenue, support
from revlens.sources import loading
from revlens.sources.schema import FOREIGN_KEYS, PRIMARY_KEY, TABLES, bounded_columns, required_columns
from revlens.sources.store import TableStore
from revlens.streaming.usage_stream import daily_usage_stream
from revlens.tables import Tables, read_tables

from golden_data import INPUTS
from helpers import row_key, rows_text, tables_from_csv


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return tables_from_csv(spark, str(tmp_path_factory.mktemp("golden_w")), INPUTS)


def test_export_round_trip_keeps_text(spark, golden, tmp_path):
    # Made-up names with a comma, a quote, a line break and padding.
    accounts = golden.accounts.withColumn(
        "account_name",
        F.when(F.col("account_id") == "A1", F.lit('Alder, "the" Co.\nLtd'))
        .when(F.col("account_id") == "A3", F.lit("  Cedar ")).otherwise(F.col("account_name")),
    )
    t = Tables(**{**{n: df for n, df in golden.items()}, "accounts": accounts})
    store = TableStore(spark, str(tmp_path))
    reg = health.customer_risk_register(t)
    path = loading.export_csv(reg, store, "register")
    back = loading.read_exported_csv(spark, path, loading.REGISTER_SCHEMA)
    assert rows_text(back, ordered=True) == rows_text(reg, ordered=True)
    header = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).readline()
    assert header.strip() == ",".join(loading.REGISTER_SCHEMA.fieldNames())


def test_publish_twice_changes_nothing(spark, golden, tmp_path):
    store = TableStore(spark, str(tmp_path))
    doubled = Tables(**{n: (df.unionAll(df) if n == "feature_usage" else df) for n, df in golden.items()})
    first = sorted(map(tuple, loading.publish_tables(doubled, store).collect()))
    again = sorted(map(tuple, loading.publish_tables(doubled, store).collect()))
    assert first == again
    assert dict(first)["feature_usage"] == 7
    assert spark.sql("SELECT COUNT(*) FROM feature_usage").first()[0] == 7


def test_validated_load_finds_injected_defects(spark, golden, tmp_path):
    # Injected defects: a NULL industry, a repeated usage row and an orphan ticket.
    accounts = golden.accounts.withColumn(
        "industry", F.when(F.col("account_id") == "A2", F.lit(None)).otherwise(F.col("industry")))
    usage = golden.feature_usage.unionAll(golden.feature_usage.where(F.col("usage_id") == "U1"))
    tickets = golden.support_tickets.withColumn(
        "account_id", F.when(F.col("ticket_id") == "T1", F.lit("A9")).otherwise(F.col("account_id")))
    t = Tables(accounts=accounts, subscriptions=golden.subscriptions, feature_usage=usage,
               support_tickets=tickets, churn_events=golden.churn_events)
    store = TableStore(spark, str(tmp_path))
    got = {r["table_name"]: (r["rows_read"], r["bad_rows"], r["loaded"])
           for r in loading.validated_load(t, store).collect()}
    assert got == {
        "accounts": (5, 1, False),
        "subscriptions": (10, 0, True),
        "feature_usage": (8, 2, False),
        "support_tickets": (7, 1, False),
        "churn_events": (5, 0, True),
    }
    assert set(store.current()) == {"subscriptions", "churn_events", "_violations"}


def test_deduplicate_sets_repeats_aside(spark, golden, tmp_path):
    usage = golden.feature_usage.unionAll(golden.feature_usage.where(F.col("usage_id").isin("U1", "U2")))
    usage = usage.unionAll(golden.feature_usage.where(F.col("usage_id") == "U1"))
    t = Tables(**{**{n: df for n, df in golden.items()}, "feature_usage": usage})
    store = TableStore(spark, str(tmp_path))
    rep = {r["table_name"]: tuple(r)[1:] for r in loading.deduplicate_facts(t, store).collect()}
    assert rep["feature_usage"] == (10, 7, 3, 0)
    assert store.read("feature_usage_repeats").count() == 3


def test_refresh_writes_every_dataset(spark, golden, tmp_path):
    store = TableStore(spark, str(tmp_path))
    counts = {r[0]: r[1] for r in dashboard.refresh_dashboard_tables(golden, store).collect()}
    assert len(counts) == 25
    assert counts["customer_risk_register"] == 3 and counts["at_risk_accounts"] == 2
    assert store.read("at_risk_accounts").count() == 2
    assert counts["mrr_waterfall"] == 24


def test_refresh_looks_for_repeated_usage_once(spark, golden, tmp_path, monkeypatch):
    searched, shared_keys = [], tables.shared_keys

    def search(df, key):
        searched.append(key)
        return shared_keys(df, key)

    monkeypatch.setattr(tables, "shared_keys", search)
    monkeypatch.setattr(dashboard, "shared_keys", search, raising=False)
    repeated = Tables(**{**dict(golden.items()), "feature_usage": golden.feature_usage.unionAll(golden.feature_usage)})
    store = TableStore(spark, str(tmp_path))
    dashboard.refresh_dashboard_tables(repeated, store)
    assert searched == ["usage_id"]
    assert rows_text(store.read("feature_adoption")) == rows_text(product.feature_adoption(golden))
    assert rows_text(store.read("customer_risk_register")) == rows_text(health.customer_risk_register(golden))


def test_refresh_equals_the_reports_it_derives(spark, odd_dir, tmp_path):
    t = read_tables(spark, odd_dir)
    store = TableStore(spark, str(tmp_path))
    dashboard.refresh_dashboard_tables(t, store)
    for name, report in {
        "top_features": product.top_features, "sla_breach_by_priority": support.sla_breach_by_priority,
        "at_risk_accounts": health.at_risk_accounts, "health_register_colored": health.health_register_colored,
    }.items():
        written, direct = store.read(name), report(t)
        assert written.dtypes == direct.dtypes and rows_text(written) == rows_text(direct), name


def test_stream_matches_batch_in_any_file_order(spark, smoke_dir, tmp_path):
    usage = read_tables(spark, smoke_dir).feature_usage
    land = tmp_path / "landing"
    # Split into several files, late rows and repeats spread across them.
    parts = usage.randomSplit([0.3, 0.3, 0.4], seed=3)
    for i, p in enumerate(reversed(parts)):
        p.write.parquet(str(land / f"batch{i}"))
        for f in os.listdir(land / f"batch{i}"):
            if f.endswith(".parquet"):
                shutil.copy(land / f"batch{i}" / f, land / f"usage_{i}_{f}")
    got = daily_usage_stream(spark, str(land / "usage_*.parquet"), str(tmp_path / "out"),
                             str(tmp_path / "ckpt"), max_files_per_trigger=1)
    want = (usage.dropDuplicates(["usage_id"]).groupBy("usage_date", "feature_name")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("usage_count").alias("total_usage"),
                 F.sum("error_count").alias("total_errors"),
                 F.count_if(F.col("is_beta_feature")).alias("beta_records")))
    assert sorted(map(row_key, got.collect())) == sorted(map(row_key, want.collect()))
    # A restart with nothing new changes nothing.
    again = daily_usage_stream(spark, str(land / "usage_*.parquet"), str(tmp_path / "out"),
                               str(tmp_path / "ckpt"), max_files_per_trigger=1)
    assert sorted(map(row_key, again.collect())) == sorted(map(row_key, got.collect()))


def test_published_tables_show_the_latest_refresh_of_their_own_input(spark, golden, tmp_path):
    store, other = (TableStore(spark, str(tmp_path / name)) for name in ("one", "two"))
    first = rows_text(dashboard.publish_dashboard_tables(golden, store))
    assert len(first) == 25 and rows_text(dashboard.publish_dashboard_tables(golden, store)) == first
    fewer = Tables(**{**dict(golden.items()), "accounts": golden.accounts.where("account_id <> 'A1'")})
    dashboard.publish_dashboard_tables(fewer, other)
    another_session = spark.newSession()
    for published, size in ((store, 3), (other, 2)):
        assert another_session.table(f"{published.database}.customer_risk_register").count() == size
    # Written but not committed: what is published stays.
    store.write("customer_risk_register", golden.accounts, "stopped")
    store.publish(["customer_risk_register"])
    assert another_session.sql(f"SELECT * FROM {store.database}.customer_risk_register").count() == 3


def test_reports_by_other_columns(golden):
    assert rows_text(revenue.revenue_by_segment(golden, by=("country",))) == ["US,3,1400.00,466.67,16800.00"]
    assert rows_text(churn.churn_deep_dive(golden, by=("industry",)).select("industry", "churn_events", "unique_accounts")) == [
        "DevTools,2,2", "EdTech,1,1", "FinTech,2,1"
    ]
    assert rows_text(churn.upgrades_vs_downgrades(golden, by=("plan_tier",)).select("plan_tier", "upgrades", "downgrades")) == [
        "Basic,1,1", "Enterprise,1,0", "Pro,0,1"
    ]


def test_validated_load_equals_a_row_by_row_check(spark, odd_dir, tmp_path):
    t = read_tables(spark, odd_dir)
    # Made-up defects on top: copies, one key for many rows with different parents, and a name over its length.
    hot = t.feature_usage.withColumn("usage_id", F.when(F.crc32("subscription_id") % 3 == 0, F.lit("hot")).otherwise(F.col("usage_id")))
    tiers = t.subscriptions.withColumn("plan_tier", F.when(F.crc32("subscription_id") % 50 == 0, F.repeat(F.lit("x"), F.lit(51))).otherwise(F.col("plan_tier")))
    t = Tables(**{**dict(t.items()), "feature_usage": hot, "subscriptions": tiers})
    store = TableStore(spark, str(tmp_path))
    got = {r["table_name"]: (r["rows_read"], r["bad_rows"]) for r in loading.validated_load(t, store).collect()}
    rules = {(r["table_name"], r["rule"]): r["violating_rows"] for r in store.read("_violations").collect()}
    parents = {child: (fk, {r[0] for r in t.get(parent).select(pk).collect()}) for child, fk, parent, pk in FOREIGN_KEYS}
    for table in TABLES:
        rows = t.get(table).collect()
        held = Counter(r[PRIMARY_KEY[table]] for r in rows)
        fk, known = parents.get(table, (PRIMARY_KEY[table], set(held)))
        broken = [(
            any(r[c] is None for c in required_columns(table)),
            r[PRIMARY_KEY[table]] is None or held[r[PRIMARY_KEY[table]]] > 1,
            r[fk] is not None and r[fk] not in known,
            any(len(r[c] or "") > n for c, n in bounded_columns(table)),
        ) for r in rows]
        assert got[table] == (len(rows), sum(map(any, broken))), table
        assert [rules[table, rule] for rule in loading.RULES] == [sum(b[i] for b in broken) for i in range(4)], table


def test_export_joins_sorted_parts(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    numbers = spark.range(5000).select((F.lit(4999) - F.col("id")).alias("n"), F.lit('a "b",\nc').alias("text, quoted"))
    with_parts = numbers.repartitionByRange(7, "n").sortWithinPartitions("n")
    path = loading.export_csv(with_parts, store, "numbers")
    (file,) = [f for f in os.listdir(path) if f.endswith(".csv") and not f.startswith(".")]
    with open(os.path.join(path, file), newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows == [["n", "text, quoted"], *[[str(n), 'a "b",\nc'] for n in range(5000)]]
    assert store.current()["numbers"] == (path, 5000)
    empty = loading.export_csv(numbers.where("n < 0"), store, "none")
    assert [open(os.path.join(empty, f)).read() for f in os.listdir(empty) if f.endswith(".csv")] == ['n,"text, quoted"\n']
