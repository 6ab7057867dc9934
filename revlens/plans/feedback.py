"""What customers write when they leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..tables import Tables

#: Letters, combining marks and digits of any script.
WORD = r"([\p{L}\p{M}\p{Nd}]+)"


def churn_feedback_terms(t: Tables) -> DataFrame:
    """How much commoner each word is in the feedback for one churn reason than in all feedback.

    An event counts once for each of its words, and only events with a word
    count at all.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("feedback_text", F.lit(WORD)), F.lower))
    events = t.churn_events.select("reason_code", words.alias("words")).where(F.size("words") > 0)
    reasons = events.groupBy(F.col("reason_code").alias("reason")).agg(F.count("*").alias("reason_events"))
    reasons = reasons.withColumn("all_events", F.sum("reason_events").over(Window.partitionBy()))
    counted = (
        events.select("reason_code", F.explode("words").alias("word"))
        .groupBy("reason_code", "word").agg(F.count("*").alias("events"))
        .withColumn("word_events", F.sum("events").over(Window.partitionBy("word")))
    )
    lift = (F.col("events") / F.col("reason_events")) / (F.col("word_events") / F.col("all_events"))
    return counted.join(reasons, F.col("reason_code").eqNullSafe(F.col("reason"))).select(
        "reason_code", "word", "events", "reason_events", lift.alias("lift")
    )
