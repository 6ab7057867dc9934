"""Daily usage totals kept up to date from a stream of usage files.

Usage records arrive as Parquet files in a landing folder, in any order and
batch size. The stream drops any usage_id it has seen before (state keyed by
usage_id, spread over the state-store partitions), keeps running totals per
(usage_date, feature_name) and appends each micro-batch's updated groups to
an output table. Late records, even months after their day, update their
own day. Progress lives in the checkpoint folder, so a restart after a stop
neither loses nor double-counts records.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.schema import schema_of

GROUP = ["usage_date", "feature_name"]
TOTALS = ["records", "total_usage", "total_errors", "beta_records"]


def usage_totals_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming running totals per usage day and feature, repeats ignored."""
    reader = spark.readStream.schema(schema_of("feature_usage"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    usage = reader.parquet(source)
    return (
        usage.dropDuplicates(["usage_id"])
        .groupBy(*GROUP)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("usage_count").alias("total_usage"),
            F.sum("error_count").alias("total_errors"),
            F.count_if(F.col("is_beta_feature") == F.lit(True)).alias("beta_records"),
        )
    )


def _append_updates(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch appends the same rows again under the same id;
        # readers take one row per group from the highest id, so a replay
        # cannot double-count.
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(output)
    return write


def start_daily_usage_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; ``available_now`` drains what has landed and stops."""
    totals = usage_totals_stream(spark, source, max_files_per_trigger)
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_append_updates(output))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_usage_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current totals: the latest update of each (usage_date, feature_name)."""
    try:
        updates = spark.read.parquet(output)
    except AnalysisException:
        return spark.createDataFrame(
            [], "usage_date date, feature_name string, records bigint, total_usage bigint, "
                "total_errors bigint, beta_records bigint"
        )
    latest = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.col("batch_id").desc()))
    return (
        updates.withColumn("_rn", latest)
        .where(F.col("_rn") == 1)
        .select(*GROUP, *[F.col(c).cast("bigint").alias(c) for c in TOTALS])
    )


def daily_usage_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain every landed usage file through the stream and return the totals."""
    q = start_daily_usage_stream(spark, source, output, checkpoint, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_usage_totals(spark, output)
