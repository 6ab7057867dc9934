"""Work on keys is split by the number of rows, not by a fixed number of tasks."""

from pyspark.sql import functions as F

from revlens import jobs, tables
from revlens.tables import ROWS_PER_TASK, deal_out, join_by_rows, shared_keys, split_by_shared_key


def test_more_rows_are_dealt_to_more_tasks(spark):
    assert deal_out(spark.range(100), "id").rdd.getNumPartitions() == 8
    assert deal_out(spark.range(20 * ROWS_PER_TASK), "id").rdd.getNumPartitions() == 20


def test_few_single_keys_are_taken_for_shared_ones(spark):
    # The first half of the keys stands twice.
    keys = spark.range(1_000_000)
    rows = keys.unionAll(keys.where("id < 500000"))
    single, shared = split_by_shared_key(rows, "id", shared_keys(rows, "id"))
    assert single.where("id < 500000").count() == 0
    assert shared.where("id < 500000").count() == 1_000_000
    assert shared.where("id >= 500000").count() < 500


def test_monthly_usage_is_split_by_its_records(spark, smoke_dir, monkeypatch):
    want = sorted(map(tuple, jobs.feature_usage_monthly(spark, smoke_dir).collect()), key=str)
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    report = jobs.feature_usage_monthly(spark, smoke_dir)
    tasks = -(-tables.read_table(spark, smoke_dir, "feature_usage").count() // 100)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert any("month_start" in line and line.endswith(f", {tasks}") for line in plan.splitlines() if "RepartitionByExpression" in line)
    assert sorted(map(tuple, report.collect()), key=str) == want


def test_joined_records_are_split_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    # Half of 4,000 records have parent 0, one has none and the others have 500 parents.
    parent = F.when(F.col("id") == 1, None).when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    records = spark.range(4000).select(F.col("id").alias("record"), parent.alias("parent"), F.col("id").alias("amount"))
    parents = spark.range(1000).select(F.col("id").alias("parent"), (F.col("id") * 2).alias("twice"))
    joined = join_by_rows(records, parents, "parent", "record", records)
    tasks = joined.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in tasks) < 500
    want = [(p, n, 2 * p) for n in range(4000) if n != 1 for p in [0 if n % 2 == 0 else n % 1000]]
    assert sorted(map(tuple, joined.collect())) == sorted(want)


def test_usage_reports_are_the_same_when_dealt_out(spark, smoke_dir, monkeypatch):
    reports = [jobs.feature_adoption, jobs.usage_stats]
    want = [sorted(map(str, report(spark, smoke_dir).collect())) for report in reports]
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    dealt = [report(spark, smoke_dir) for report in reports]
    for report in dealt:
        plan = report._jdf.queryExecution().optimizedPlan().toString()
        assert any("subscription_id" in line for line in plan.splitlines() if "RepartitionByExpression" in line)
    assert [sorted(map(str, report.collect())) for report in dealt] == want
