"""Tickets that follow product errors of the same account, kept up to date from two streams.

Usage and tickets arrive as files, in any order and batch size. One stream
keeps running totals of error records per subscription and day, the other one
each ticket once. Both forget nothing, so records that arrive long after their
ticket still count. The result joins these two small tables, not raw usage;
progress lives in the checkpoint folders, so a restart neither loses nor
double-counts records.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schema import schema_of
from ..sources.store import TableStore, new_run_id

WITHIN_DAYS = 7
_DAY = ["subscription_id", "usage_date"]


def _files(spark: SparkSession, table: str, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _drain(updates: DataFrame, mode: str, folder: str) -> None:
    """Append each batch's rows under its number; a repeated batch appends the same rows again."""
    def append(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch_id", F.lit(number).cast("bigint")).write.mode("append").parquet(f"{folder}/rows")

    stream = updates.writeStream.outputMode(mode).foreachBatch(append).option("checkpointLocation", f"{folder}/progress")
    stream.trigger(availableNow=True).start().awaitTermination()


def _latest(spark: SparkSession, folder: str, key: list[str], schema: str) -> DataFrame:
    """The last update of each key; no rows before the first batch."""
    try:
        rows = spark.read.parquet(f"{folder}/rows")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in rows.columns if c not in (*key, "batch_id")]
    return rows.groupBy(*key).agg(F.max(F.struct("batch_id", *values)).alias("last")).select(*key, *(f"last.{v}" for v in values))


def tickets_following(errors: DataFrame, tickets: DataFrame, subs: DataFrame, within_days: int = WITHIN_DAYS) -> DataFrame:
    """Tickets with errors of their account on their day or up to ``within_days`` before.

    Errors are summed per account and day before tickets look up each of their
    days, so neither many errors nor many tickets of an account multiply.
    """
    daily = errors.join(subs.where("account_id IS NOT NULL").select("subscription_id", "account_id"), "subscription_id").groupBy(
        "account_id", F.col("usage_date").alias("day")
    ).agg(F.sum("records").alias("records"), F.sum("errors").alias("errors"))
    days = F.sequence(F.date_sub("ticket_date", within_days), F.col("ticket_date"))
    asked = tickets.where("ticket_date IS NOT NULL").select("ticket_id", "account_id", F.explode(days).alias("day"))
    return asked.join(daily, ["account_id", "day"]).groupBy("ticket_id", "account_id").agg(
        F.sum("records").alias("error_records"), F.sum("errors").alias("errors"), F.max("day").alias("last_error_date")
    )


def tickets_after_errors(
    subs: DataFrame, usage_source: str, ticket_source: str, store: TableStore, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in all files that have landed, write the current result to the store, and return it."""
    spark = store.spark
    usage = _files(spark, "feature_usage", usage_source, max_files_per_trigger).where("error_count > 0")
    totals = usage.dropDuplicates(["usage_id"]).groupBy(*_DAY).agg(F.count("*").alias("records"), F.sum("error_count").alias("errors"))
    _drain(totals, "update", f"{store.root}/errors")
    tickets = _files(spark, "support_tickets", ticket_source, max_files_per_trigger).where("account_id IS NOT NULL")
    tickets = tickets.select("ticket_id", "account_id", F.to_date("submitted_at").alias("ticket_date")).dropDuplicates(["ticket_id"])
    _drain(tickets, "append", f"{store.root}/tickets")
    run_id = new_run_id()
    result = tickets_following(
        _latest(spark, f"{store.root}/errors", _DAY, "subscription_id string, usage_date date, records bigint, errors bigint"),
        _latest(spark, f"{store.root}/tickets", ["ticket_id"], "ticket_id string, account_id string, ticket_date date"), subs,
    )
    path = store.write("tickets_after_errors", result, run_id)
    store.commit(run_id, [("tickets_after_errors", path, store.count_written(path))])
    return spark.read.parquet(path)
